"""Streaming jobs run to completion over the data currently in their source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlens.session import shared_dir
from leadlens.sources.tables import load, table_path
from leadlens.streaming import lead_upsert
from leadlens.streaming import score_requests as request_stream


def stream_source(data_dir: str, name: str) -> str:
    """A glob naming the table's files: the streaming file source reads folders or globs, not one file path."""
    path = table_path(data_dir, name)
    return path[:-1] + "[" + path[-1] + "]"


def stream_lead_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lead export rows into the leads table, resuming from the last checkpoint."""
    source = stream_source(data_dir, "lead_rows")
    root = lead_upsert.stream_root(shared_dir(spark, "streams/lead_upsert"), source)
    q = lead_upsert.run(spark, source, load(spark, data_dir, "lead_rows").schema, root)
    q.awaitTermination()
    return lead_upsert.latest(spark, root)


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream scoring requests through the request scorer into an append-only output table."""
    source = stream_source(data_dir, "score_requests")
    root = lead_upsert.stream_root(shared_dir(spark, "streams/score_requests"), source)
    q = request_stream.run(spark, source, load(spark, data_dir, "score_requests").schema, root)
    q.awaitTermination()
    return request_stream.output(spark, root)
