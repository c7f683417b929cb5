"""Conversion aggregates over decided leads (``outcome`` 1 won, 0 lost).

All are hash aggregations: Spark computes partial counts map-side, so a
category holding a large share of leads costs no more than any other.
Ordered outputs are small aggregated series (one row per category, bucket,
week or month) and are numbered with ``ranking.global_index`` rather than a
single-task window when their size grows with the data.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.functions import buckets as B
from leadlens.functions.calendar import MONTHS, WEEKDAYS, week_start
from leadlens.operators.ranking import global_index
from leadlens.session import materialize

Z95 = 1.959964


def won_count() -> Column:
    return F.count(F.when(F.col("outcome") == 1, 1))


def rate(won: Column | str = "won", total: Column | str = "total") -> Column:
    w = F.col(won) if isinstance(won, str) else won
    t = F.col(total) if isinstance(total, str) else total
    return F.try_divide(w.cast("double"), t.cast("double"))


def rank_by(df: DataFrame, order, name: str = "rank") -> DataFrame:
    """1-based rank in a total order, computed without a single-task window.

    The rows are written once, as ranking reads them several times.
    """
    return global_index(materialize(df), order, name).withColumn(name, (F.col(name) + 1).cast("int"))


def kpi_summary(decided: DataFrame) -> DataFrame:
    won = F.col("outcome") == 1
    return decided.agg(
        F.count("*").alias("total"),
        F.count(F.when(won, 1)).alias("won"),
        F.count(F.when(F.col("outcome") == 0, 1)).alias("lost"),
        F.avg(F.when(won & (F.col("actual_deal_value") > 0), F.col("actual_deal_value"))).alias("avg_won_deal"),
        F.avg(F.when(won, F.col("days_since_inquiry"))).alias("avg_won_age_days"),
    ).select("total", "won", "lost", F.coalesce(rate("won", "total"), F.lit(0.0)).alias("rate"),
             "avg_won_deal", F.col("avg_won_age_days").cast("double"))


def conversion_by(decided: DataFrame, column: str, min_count: int = 1) -> DataFrame:
    """total, won and rate per non-null value with at least ``min_count`` leads."""
    return (decided.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(F.count("*").alias("total"), won_count().alias("won"))
            .where(F.col("total") >= min_count)
            .withColumn("rate", rate()))


def conversion_by_bucket(spark: SparkSession, decided: DataFrame, column: str, edges) -> DataFrame:
    """Every bucket of the preset in order, empty ones with total 0 and rate NULL."""
    order = B.bucket_order(F.col(column), edges)
    counts = (decided.withColumn("bin_order", order).where(F.col("bin_order").isNotNull())
              .groupBy("bin_order").agg(F.count("*").alias("total"), won_count().alias("won")))
    frame = B.bucket_frame(spark, edges)
    return (F.broadcast(frame).join(counts, "bin_order", "left")
            .select("bin", "bin_order", F.coalesce("total", F.lit(0)).alias("total"),
                    F.coalesce("won", F.lit(0)).alias("won"))
            .withColumn("rate", rate()))


def _calendar_frame(spark: SparkSession, unit: str) -> DataFrame:
    if unit == "month":
        rows = [(m, i) for i, m in enumerate(MONTHS, start=1)]
    elif unit == "weekday":
        rows = [(d, i) for i, d in enumerate(WEEKDAYS, start=1)]
    elif unit == "hour":
        rows = [(str(h), h) for h in range(24)]
    else:
        raise ValueError(f"unknown calendar unit {unit!r}")
    schema = T.StructType([T.StructField("period", T.StringType()), T.StructField("period_order", T.IntegerType())])
    return spark.createDataFrame(rows, schema)


def conversion_by_calendar(spark: SparkSession, decided: DataFrame, unit: str = "month") -> DataFrame:
    """Conversion by event month, inquiry weekday or inquiry hour, all values present."""
    if unit == "month":
        key = F.month("event_date")
    elif unit == "weekday":
        key = F.weekday("inquiry_date") + 1
    else:
        key = F.hour("inquiry_date")
    counts = (decided.withColumn("period_order", key.cast("int")).where(F.col("period_order").isNotNull())
              .groupBy("period_order").agg(F.count("*").alias("total"), won_count().alias("won")))
    return (F.broadcast(_calendar_frame(spark, unit)).join(counts, "period_order", "left")
            .select("period", "period_order", F.coalesce("total", F.lit(0)).alias("total"),
                    F.coalesce("won", F.lit(0)).alias("won"))
            .withColumn("rate", rate()))


def outcome_crosstab(decided: DataFrame, column: str = "booking_type", min_total: int = 5) -> DataFrame:
    t = F.trim(F.col(column))
    category = F.when(F.col(column).isNull() | (t == ""), "Unknown").otherwise(t)
    return (decided.groupBy(category.alias("category"))
            .agg(won_count().alias("won"), F.count(F.when(F.col("outcome") == 0, 1)).alias("lost"))
            .withColumn("total", F.col("won") + F.col("lost"))
            .where(F.col("total") >= min_total)
            .withColumn("rate", rate()))


def wilson(p: Column, n: Column, z: float = Z95):
    n = n.cast("double")
    centre = p + F.lit(z * z) / (2 * n)
    spread = F.lit(z) * F.sqrt(p * (1 - p) / n + F.lit(z * z) / (4 * n * n))
    denom = 1 + F.lit(z * z) / n
    return (centre - spread) / denom, (centre + spread) / denom


def conversion_interval(decided: DataFrame, column: str = "marketing_source", min_count: int = 10) -> DataFrame:
    overall = decided.agg(rate(won_count(), F.count("*")).alias("o")).first()["o"]
    by = conversion_by(decided, column, min_count).withColumnRenamed("total", "n")
    lo, hi = wilson(F.col("rate"), F.col("n"))
    return by.select("value", "n", "won", "rate", lo.alias("ci_low"), hi.alias("ci_high"),
                     (F.col("n") < 30).alias("small_sample"),
                     (F.col("rate") - F.lit(overall)).alias("diff_from_overall"))


def best_worst(crosstab: DataFrame, decided_total: int) -> DataFrame:
    """Best and worst category by rate, with lift over the pooled rate."""
    pooled_row = crosstab.agg(F.sum("won").alias("w"), F.sum("total").alias("t")).first()
    pooled = (pooled_row["w"] / pooled_row["t"]) if pooled_row["t"] else None
    cand = crosstab.where((F.col("category") != "Other") &
                          ((F.col("category") != "Unknown") | (F.col("total") >= 0.2 * decided_total)))
    best = cand.orderBy(F.col("rate").desc(), F.col("total").desc(), F.col("category").asc()).limit(1) \
        .withColumn("rank", F.lit("best"))
    worst = cand.orderBy(F.col("rate").asc(), F.col("total").desc(), F.col("category").asc()).limit(1) \
        .withColumn("rank", F.lit("worst"))
    lift = F.try_divide(F.col("rate"), F.lit(pooled).cast("double")) if pooled else F.lit(None).cast("double")
    return (best.unionByName(worst)
            .select("rank", "category", "rate", "total", lift.alias("lift"))
            .withColumn("recommend", F.coalesce(F.col("lift") > 1.5, F.lit(False))))


REPORT_DIMENSIONS = ["referral_source", "marketing_source", "clean_booking_type", "state",
                     "event_month", "inquiry_weekday", "guests_bin", "days_until_bin"]


def conversion_report(decided: DataFrame, dimensions=REPORT_DIMENSIONS) -> DataFrame:
    """Overall rate plus conversion per (dimension, value) in one scan.

    Each lead is expanded into one (dimension, value) pair per dimension and
    the pairs are aggregated together, which is one shuffle for all dimensions.
    """
    pairs = [F.struct(F.lit("overall").alias("dimension"), F.lit(None).cast("string").alias("value"))]
    pairs += [F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dimensions]
    exploded = decided.select(F.explode(F.array(*pairs)).alias("p"), "outcome").select("p.*", "outcome")
    return (exploded.where((F.col("dimension") == "overall") | F.col("value").isNotNull())
            .groupBy("dimension", "value")
            .agg(F.count("*").alias("total"), won_count().alias("won"))
            .withColumn("rate", rate()))


def conversion_by_locality(decided: DataFrame) -> DataFrame:
    loc = F.when(F.coalesce(F.col("phone_local"), F.lit(False)), "local").otherwise("non-local")
    return (decided.where(F.col("area_code").isNotNull()).groupBy(loc.alias("locality"))
            .agg(F.count("*").alias("total"), won_count().alias("won")).withColumn("rate", rate()))


def weekly_trend(decided: DataFrame) -> DataFrame:
    """Leads, won and rate per Monday week, with empty weeks between first and last filled."""
    d = decided.where(F.col("inquiry_date").isNotNull()).withColumn("week_start", week_start("inquiry_date"))
    counts = d.groupBy("week_start").agg(F.count("*").alias("leads"), won_count().alias("won"))
    span = counts.agg(F.min("week_start").alias("a"), F.max("week_start").alias("b"))
    weeks = span.select(F.explode(F.sequence("a", "b", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    return (weeks.join(counts, "week_start", "left")
            .select("week_start", F.coalesce("leads", F.lit(0)).alias("leads"),
                    F.coalesce("won", F.lit(0)).alias("won"))
            .withColumn("rate", F.coalesce(rate("won", "leads"), F.lit(0.0))))


def relative_change(cur: Column, prev: Column) -> Column:
    return F.when(prev.isNull(), None).when(prev == 0, 0.0).otherwise((cur - prev) / prev)


def period_change(trend: DataFrame) -> DataFrame:
    """Week-over-week change of volume and rate on the (calendar-bounded) weekly series."""
    w = Window.orderBy("week_start")
    prev_leads = F.lag("leads").over(w)
    prev_rate = F.lag("rate").over(w)
    return trend.select("week_start", "leads", "rate",
                        relative_change(F.col("leads").cast("double"), prev_leads.cast("double")).alias("volume_change"),
                        relative_change(F.col("rate"), prev_rate).alias("rate_change"))


def top_categories(report: DataFrame, dimension: str = "state", metric: str = "rate", k: int = 10,
                   direction: str = "top", min_total: int = 1) -> DataFrame:
    rows = report.where((F.col("dimension") == dimension) & (F.col("total") >= min_total))
    m = F.col(metric)
    order = [m.desc() if direction == "top" else m.asc(), F.col("total").desc(), F.col("value").asc()]
    top = rows.orderBy(*order).limit(k)
    return (top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("position", "value", "total", "won", "rate"))


def top_n_with_other(decided: DataFrame, column: str = "referral_source", n: int = 5) -> DataFrame:
    """The n largest categories, the rest folded into one 'Other' row from summed counts.

    A category of that name among the largest joins this row.
    """
    counts = (decided.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("category"))
              .agg(F.count("*").alias("total"), won_count().alias("won")))
    top = counts.orderBy(F.col("total").desc(), F.col("category").asc()).limit(n)
    rest = (counts.join(top.select("category"), "category", "left_anti")
            .agg(F.sum("total").alias("total"), F.sum("won").alias("won"))
            .where(F.col("total") > 0)
            .select(F.lit("Other").alias("category"), "total", "won"))
    rows = top.unionByName(rest).groupBy("category").agg(F.sum("total").alias("total"), F.sum("won").alias("won"))
    return rows.withColumn("rate", rate())


def compare_periods(decided: DataFrame, start_date: _dt.date, end_date: _dt.date) -> DataFrame:
    """Conversion in [start, end] against the equally long range just before it."""
    days = (end_date - start_date).days + 1
    prev_start = start_date - _dt.timedelta(days=days)
    d = F.to_date("inquiry_date")
    cur = d.between(F.lit(start_date), F.lit(end_date))
    prev = d.between(F.lit(prev_start), F.lit(start_date - _dt.timedelta(days=1)))
    out = decided.where(F.col("inquiry_date").isNotNull()).agg(
        F.count(F.when(cur, 1)).alias("current_total"),
        F.avg(F.when(cur, F.col("outcome"))).alias("current_rate"),
        F.count(F.when(prev, 1)).alias("previous_total"),
        F.avg(F.when(prev, F.col("outcome"))).alias("previous_rate"))
    return out.select("current_total", F.col("current_rate").cast("double"), "previous_total",
                      F.col("previous_rate").cast("double"),
                      (F.col("current_rate") - F.col("previous_rate")).cast("double").alias("rate_change"))


def season_contrast(monthly: DataFrame) -> DataFrame:
    o = F.col("period_order")
    out = monthly.agg(F.avg(F.when(o.between(6, 9), F.col("rate"))).alias("summer_rate"),
                      F.avg(F.when(o.isin(12, 1, 2, 3), F.col("rate"))).alias("winter_rate"))
    diff = F.col("summer_rate") - F.col("winter_rate")
    return out.select("summer_rate", "winter_rate", diff.alias("difference"),
                      F.coalesce(F.abs(diff) > 0.05, F.lit(False)).alias("notable"))


def daily_volume(leads: DataFrame, start_date=None, end_date=None) -> DataFrame:
    d = F.to_date("inquiry_date")
    df = leads.where(F.col("inquiry_date").isNotNull())
    if start_date is not None:
        df = df.where(d >= F.lit(start_date))
    if end_date is not None:
        df = df.where(d <= F.lit(end_date))
    return df.groupBy(d.alias("day")).agg(F.count("*").alias("leads"))


def daily_volume_summary(volume: DataFrame) -> DataFrame:
    return volume.agg(F.coalesce(F.sum("leads"), F.lit(0)).alias("total_leads"),
                      F.count("*").alias("active_days"),
                      F.avg("leads").alias("mean_per_active_day"))
