"""Structured Streaming jobs: the lead upsert and request scoring as streams."""
