"""Time from inquiry to event for won leads (the data has no close date)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions import buckets as B


def won_with_days(leads: DataFrame) -> DataFrame:
    return leads.where((F.col("outcome") == 1) & F.col("days_until_event").isNotNull())


def time_to_conversion(won: DataFrame) -> DataFrame:
    d = F.col("days_until_event")
    out = won.agg(F.count("*").alias("n"), F.avg(d).alias("mean"),
                  F.percentile(d, 0.5).alias("median"), F.min(d).alias("min"), F.max(d).alias("max"),
                  F.percentile(d, 0.9).alias("p90"), F.count(F.when(d < 0, 1)).alias("negatives"))
    return out.withColumn("negative_share", F.try_divide(F.col("negatives").cast("double"), F.col("n")))


def time_to_conversion_histogram(spark: SparkSession, won: DataFrame) -> DataFrame:
    edges = B.TIME_TO_EVENT_EDGES
    counts = (won.withColumn("bucket_order", B.bucket_order(F.col("days_until_event"), edges))
              .where(F.col("bucket_order").isNotNull()).groupBy("bucket_order").agg(F.count("*").alias("leads")))
    frame = B.bucket_frame(spark, edges, "bucket", "bucket_order")
    return (F.broadcast(frame).join(counts, "bucket_order", "left")
            .select("bucket", "bucket_order", F.coalesce("leads", F.lit(0)).alias("leads")))


def duration_stats(df: DataFrame):
    d = F.col("days_until_event")
    return [F.avg(d).alias("mean_days"), F.percentile(d, 0.5).alias("median_days"),
            F.coalesce(F.stddev_samp(d), F.lit(0.0)).alias("std_days"), F.count("*").alias("count")]


def time_to_conversion_by_type(won: DataFrame, min_count: int = 3, column: str = "clean_booking_type") -> DataFrame:
    return (won.where(F.col(column).isNotNull()).groupBy(column)
            .agg(*duration_stats(won)).where(F.col("count") >= min_count))


def time_to_conversion_by_outcome(leads: DataFrame) -> DataFrame:
    """Mean, median, sample deviation and count of days to event for won and for lost leads."""
    d = leads.where(F.col("outcome").isNotNull() & F.col("days_until_event").isNotNull())
    return d.groupBy("outcome").agg(*duration_stats(d))


def top_types_with_other(won: DataFrame, n: int = 5) -> DataFrame:
    """Duration summary of the n most frequent booking types, the rest recomputed as one 'Other' row."""
    counts = won.groupBy("clean_booking_type").agg(F.count("*").alias("_n"))
    top = counts.orderBy(F.col("_n").desc(), F.col("clean_booking_type")).limit(n).select("clean_booking_type")
    flagged = won.join(top.withColumn("_top", F.lit(True)), "clean_booking_type", "left")
    label = F.when(F.col("_top"), F.col("clean_booking_type")).otherwise(F.lit("Other"))
    return flagged.groupBy(label.alias("clean_booking_type")).agg(*duration_stats(flagged))


def summary_with_total(won: DataFrame, min_count: int = 3) -> DataFrame:
    """Per-type rows plus an 'All' row computed from every won lead, not from the groups."""
    overall = won.agg(*duration_stats(won)).select(F.lit("All").alias("clean_booking_type"), "*")
    return time_to_conversion_by_type(won, min_count).unionByName(overall)
