"""Every version of each lead, with the time it held."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.operators.upsert import ARRIVAL, LEAD_EXPORT_COLUMNS, LEAD_FIELDS, LEAD_KEY_PREFIXES, typed_rows

FIELDS = [name for name, _ in LEAD_FIELDS]


def lead_history(lead_rows: DataFrame) -> DataFrame:
    """One row per lead and version, from the first load of the lead on.

    A version begins with the load that changes a field.  Rows of one load act
    together, and what they leave blank keeps its earlier value.  A lead has no
    more states than there were loads, so its window stays small however often
    its rows repeat.
    """
    rows = typed_rows(lead_rows, LEAD_FIELDS, LEAD_KEY_PREFIXES, LEAD_EXPORT_COLUMNS, extra=ARRIVAL)
    in_load = F.struct("export_id", "line_no")
    loads = rows.groupBy(F.col("key").alias("box_key"), "loaded_at").agg(
        *(F.max_by(c, F.when(F.col(c).isNotNull(), in_load)).alias(c) for c in FIELDS))
    by_load = Window.partitionBy("box_key").orderBy("loaded_at")
    so_far = by_load.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = loads.select("box_key", "loaded_at", *(F.last(c, ignorenulls=True).over(so_far).alias(c) for c in FIELDS))
    states = states.withColumn("before", F.lag(F.struct(*FIELDS)).over(by_load)).withColumn("load", F.row_number().over(by_load))
    changed = F.array(*(F.when(~F.col(c).eqNullSafe(F.col("before")[c]), F.lit(c)) for c in sorted(FIELDS)))
    return (states.withColumn("changed", F.array_compact(changed)).where((F.col("load") == 1) | (F.size("changed") > 0))
            .select("box_key", F.row_number().over(by_load).cast("int").alias("version"), F.col("loaded_at").alias("valid_from"),
                    F.lead("loaded_at").over(by_load).alias("valid_to"), "changed", *FIELDS))


def leads_as_of(history: DataFrame, at: Column) -> DataFrame:
    """The leads table as it stood at a given time."""
    held = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(held).select("box_key", *FIELDS)
