"""Load the input tables of a data folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("lead_rows", "booking_rows", "export_files", "score_requests", "advisor_replies",
          "us_states", "area_codes", "scorecard_points")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))
