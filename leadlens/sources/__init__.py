"""Readers and writers: parquet tables, raw CSV export files, versioned store, CSV export."""
