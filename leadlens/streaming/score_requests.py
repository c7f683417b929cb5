"""Score lead requests continuously as they arrive.

Scoring is stateless, so the stream is the batch scoring expression applied to
each micro-batch; the parquet file sink and the checkpoint together make the
output exactly-once across stops and restarts (the sink's log lists only
committed files, so a replayed batch never appears twice).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlens.operators.advisor import score_requests


def run(spark: SparkSession, source: str, schema, root: str, max_files_per_trigger: int | None = None,
        available_now: bool = True):
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    scored = score_requests(reader.parquet(source))
    writer = (scored.writeStream.format("parquet").option("path", f"{root}/output")
              .option("checkpointLocation", f"{root}/checkpoint").outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def output(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/output")
