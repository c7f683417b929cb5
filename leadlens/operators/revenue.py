"""Deal value and revenue aggregates over bookings.

Money is summed as DECIMAL(18,2), so totals are exact to the cent and do not
depend on the order in which partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.calendar import month_name
from leadlens.operators.conversion import rank_by
from leadlens.operators.ranking import descending, medians
from leadlens.session import materialize

MONEY = "decimal(18,2)"


def money_sum(c: str):
    return F.sum(F.col(c).cast(MONEY)).cast(MONEY)


def deal_value_by(bookings: DataFrame, column: str = "booking_type", won_only: bool = False) -> DataFrame:
    b = bookings.where(F.col("actual_deal_value").isNotNull() & F.col(column).isNotNull())
    if won_only:
        b = b.where(F.lower(F.trim(F.col("status"))).isin("definite", "tentative"))
    agg = (b.groupBy(F.col(column).alias("value"))
           .agg(F.avg("actual_deal_value").alias("mean_value"), money_sum("actual_deal_value").alias("total_value"),
                F.count("*").alias("deals")))
    return rank_by(agg, [descending("mean_value"), F.col("value")]).select(
        "value", "mean_value", "total_value", "deals", "rank")


def revenue_over_time(bookings: DataFrame, freq: str = "month") -> DataFrame:
    """Revenue, deals and mean deal per week (Monday), month or quarter of event date."""
    unit = {"week": "week", "month": "month", "quarter": "quarter"}[freq]
    b = bookings.where(F.col("event_date").isNotNull() & F.col("actual_deal_value").isNotNull())
    return (b.groupBy(F.to_date(F.date_trunc(unit, "event_date")).alias("period_start"))
            .agg(money_sum("actual_deal_value").alias("revenue"), F.count("*").alias("deals"))
            .withColumn("mean_deal", F.col("revenue").cast("double") / F.col("deals")))


def revenue_totals(series: DataFrame) -> DataFrame:
    return series.agg(F.sum("revenue").cast(MONEY).alias("total_revenue"),
                      F.avg(F.col("revenue").cast("double")).alias("mean_revenue_per_period"),
                      F.count("*").alias("periods"))


def revenue_period_change(series: DataFrame) -> DataFrame:
    """Change against the previous period on the calendar-bounded series."""
    prev = F.lag("revenue").over(Window.orderBy("period_start"))
    change = F.when(prev.isNull() | (prev == 0), None).otherwise(
        (F.col("revenue") - prev).cast("double") / prev.cast("double"))
    return (series.select("period_start", "revenue", change.alias("change"))
            .withColumn("direction", F.when(F.col("change").isNull(), None)
                        .when(F.col("change") > 0.05, "up").when(F.col("change") < -0.05, "down")
                        .otherwise("flat")))


def price_per_guest_stats(leads: DataFrame) -> DataFrame:
    """Mean, median and count of price per guest overall, by event month and by booking type."""
    sets = F.array(
        F.struct(F.lit("overall").alias("grouping"), F.lit(None).cast("string").alias("value")),
        F.struct(F.lit("event_month").alias("grouping"), month_name("event_date").alias("value")),
        F.struct(F.lit("booking_type").alias("grouping"), F.col("booking_type").alias("value")))
    x = (leads.where(F.col("price_per_guest").isNotNull())
         .select(F.explode(sets).alias("g"), "price_per_guest").select("g.*", "price_per_guest"))
    x = materialize(x.where((F.col("grouping") == "overall") | F.col("value").isNotNull())
                    .withColumn("key", F.concat_ws("=", "grouping", "value")))
    sizes = x.groupBy("key", "grouping", "value").agg(F.avg("price_per_guest").alias("mean"), F.count("*").alias("count"))
    return sizes.join(medians(x, "key", "price_per_guest"), "key").select("grouping", "value", "mean", "median", "count")
