"""Distributed numbering and running sums without a single-task window.

A window with no PARTITION BY (or one partitioned by a hot key) sorts all its
rows in one task.  These helpers cut the total order into ranges instead:
boundaries are taken from a seeded sample of the sort keys and fixed as
literals, each row's range is found with a binary-search expression, rows are
numbered (or cumulated) within their range, and the sizes (or totals) of all
earlier ranges, one small row per range, are added.  Every step is a
deterministic function of the data, so any re-evaluation gives the same
numbers, and because boundaries include the tie-breaking columns, a key
holding a large share of the rows is spread over many ranges.

Sort keys are ascending expressions; use ``descending`` and ``nulls_last``
to build keys for other orders.  A total order (ties broken) gives exact,
stable results.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.session import materialize

SAMPLES_PER_RANGE = 20
#: Bins that a range of values is cut into, to see in which of them a rank lies.
BINS = 512


def descending(c: Column | str) -> Column:
    """Ascending key for a descending numeric order."""
    c = F.col(c) if isinstance(c, str) else c
    return -c


def nulls_last(c: Column | str) -> list[Column]:
    """Ascending keys that put NULLs after every value."""
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNull(), c]


def _keys(order_cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_cols]


def _ranges(df: DataFrame, keys: list[Column], ranges: int | None = None) -> tuple[DataFrame, int]:
    """Add ``_r``, the index of each row's key range (0-based, in key order)."""
    spark = df.sparkSession
    keyed = df.withColumn("_key", F.struct(*[k.alias(f"k{i}") for i, k in enumerate(keys)]))
    n = keyed.count()
    target = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    target = max(1, min(target, n // SAMPLES_PER_RANGE))
    if target == 1:
        return keyed.withColumn("_r", F.lit(0)), 1
    fraction = min(1.0, target * SAMPLES_PER_RANGE / n)
    # The sample is sorted by Spark itself, so boundary order is exactly Spark's key order.
    sample = [r["_key"] for r in keyed.select("_key").sample(False, fraction, seed=42).orderBy("_key").collect()]
    if len(sample) < 2:
        return keyed.withColumn("_r", F.lit(0)), 1
    cuts = [sample[(i * len(sample)) // target] for i in range(1, target)]
    bounds = []
    for c in cuts:
        if not bounds or c != bounds[-1]:
            bounds.append(c)
    key_type = keyed.schema["_key"].dataType
    lits = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(b, key_type.fields)])
            for b in bounds]

    def search(lo: int, hi: int) -> Column:
        # Range index for keys between bounds[lo-1] and bounds[hi]: count of bounds <= key.
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(F.col("_key") >= lits[mid], search(mid + 1, hi)).otherwise(search(lo, mid))

    return keyed.withColumn("_r", search(0, len(bounds))), len(bounds) + 1


def global_index(df: DataFrame, order_cols, name: str = "idx", ranges: int | None = None) -> DataFrame:
    """Add ``name`` = 0-based position of each row in the ascending order of ``order_cols``."""
    keys = _keys(order_cols)
    ranged, _ = _ranges(df, keys, ranges)
    local = ranged.withColumn("_j", F.row_number().over(Window.partitionBy("_r").orderBy(*keys)) - 1)
    sizes = ranged.groupBy("_r").agg(F.count("*").alias("_n"))
    offsets = sizes.select("_r", F.coalesce(F.sum("_n").over(
        Window.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return (local.join(F.broadcast(offsets), "_r")
            .withColumn(name, (F.col("_off") + F.col("_j")).cast("bigint"))
            .drop("_r", "_j", "_off", "_key"))


def dense_index(values: DataFrame, order_cols, name: str = "idx") -> DataFrame:
    """Number distinct rows 0..n-1 in ``order_cols`` order (rows must be distinct)."""
    return global_index(values, order_cols, name)


def global_running_sum(df: DataFrame, order_cols, sum_cols, prefix: str = "cum_",
                       reset_by: str | None = None, ranges: int | None = None) -> DataFrame:
    """Running totals of ``sum_cols`` in ascending ``order_cols`` order, inclusive of each row.

    With ``reset_by`` (which must be the first ordering column) the totals
    restart at each value of that column.
    """
    keys = _keys(order_cols)
    ranged, _ = _ranges(df, keys, ranges)
    w = Window.partitionBy("_r").orderBy(*keys).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged
    for c in sum_cols:
        local = local.withColumn(f"_loc_{c}", F.sum(c).over(w))
    totals = ranged.groupBy("_r").agg(*[F.sum(c).alias(f"_tot_{c}") for c in sum_cols])
    before = Window.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_r", *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}")
                                    for c in sum_cols])
    out = local.join(F.broadcast(offsets), "_r")
    for c in sum_cols:
        out = out.withColumn(f"{prefix}{c}", F.col(f"_off_{c}") + F.col(f"_loc_{c}"))
    out = out.drop("_r", "_key", *[f"_loc_{c}" for c in sum_cols], *[f"_off_{c}" for c in sum_cols])
    if reset_by is not None:
        base = out.groupBy(reset_by).agg(*[F.min(F.col(f"{prefix}{c}") - F.col(c)).alias(f"_base_{c}")
                                           for c in sum_cols])
        out = out.join(base, reset_by)
        for c in sum_cols:
            out = out.withColumn(f"{prefix}{c}", F.col(f"{prefix}{c}") - F.col(f"_base_{c}"))
        out = out.drop(*[f"_base_{c}" for c in sum_cols])
    return out


def medians(df: DataFrame, group: str, value: str) -> DataFrame:
    """Exact (group, median) of a double column for each non-null group, whatever the number of distinct values.

    Rows are first counted by value; the two middle ranks are then looked up in
    running counts over all groups, so that no task holds the values of one.
    """
    counts = materialize(df.where(F.col(group).isNotNull() & F.col(value).isNotNull())
                         .groupBy(F.col(group).alias("group"), F.col(value).cast("double").alias("value"))
                         .agg(F.count("*").alias("n")))
    running = global_running_sum(counts, ["group", "value"], ["n"])
    sizes = counts.groupBy("group").agg(F.sum("n").alias("size"))
    before = running.groupBy("group").agg(F.min(F.col("cum_n") - F.col("n")).alias("before"))
    ranked = (running.join(sizes, "group").join(before, "group")
              .withColumn("last", F.col("cum_n") - F.col("before")))
    reached = lambda rank: F.min(F.when(F.col("last") >= rank, F.col("value")))
    lower, upper = F.floor((F.col("size") + 1) / 2), F.floor(F.col("size") / 2) + 1
    return (ranked.groupBy("group").agg(reached(lower).alias("lower"), reached(upper).alias("upper"))
            .select(F.col("group").alias(group), (F.col("lower") * 0.5 + F.col("upper") * 0.5).alias("median")))


def _ranked_values(df: DataFrame, ranks: dict[tuple[str, int], tuple[float, float]]) -> dict[tuple[str, int], float]:
    """The value at each (column, rank), ranks counted from 0; given are its column's least and greatest value.

    All ranks are searched at once.  Each pass counts the rows by bin within the
    range where a rank must lie and goes on with the values of one bin, until that
    holds a single value.  A few hundred counts a rank reach the driver.
    """
    open_ = {key: (low, high, key[1]) for key, (low, high) in ranks.items()}
    found = {}
    while True:
        found |= {key: low for key, (low, high, _) in open_.items() if low == high}
        open_ = {key: at for key, at in open_.items() if key not in found}
        if not open_:
            return found
        searched = [(column, low, high) for (column, _), (low, high, _) in open_.items()]

        def count(batches: Iterator[pd.DataFrame], searched=searched) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for i, (column, low, high) in enumerate(searched):
                    values = batch[column].to_numpy("f8")
                    values = values[(values >= low) & (values <= high)]
                    # The greatest value has a bin of its own, so every pass narrows the range.
                    bins = np.searchsorted(np.linspace(low, high, BINS + 1), values, side="right")
                    counts = pd.Series(values).groupby(bins).agg(["size", "min", "max"]).reset_index()
                    yield counts.set_axis(["bin", "n", "low", "high"], axis=1).assign(search=i)

        counts = (df.mapInPandas(count, "search int, bin int, n long, low double, high double").groupBy("search", "bin")
                  .agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high")).toPandas())
        for (key, (_, _, rank)), (_, bins) in zip(list(open_.items()), counts.sort_values(["search", "bin"]).groupby("search")):
            upto = bins["n"].cumsum().to_numpy()
            at = int(np.searchsorted(upto, rank, side="right"))
            open_[key] = (bins["low"].iloc[at], bins["high"].iloc[at], rank - int(upto[at] - bins["n"].iloc[at]))


def exact_quantiles(df: DataFrame, columns: Sequence[str], shares: Sequence[float]) -> dict[str, list[float] | None]:
    """For each numeric column its quantiles, interpolated between neighbouring ranks; None if it has no values.

    Nulls and NaN don't count.  No task or driver holds the values of a column.
    """
    number = lambda c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
    values = materialize(df.select(*(number(c).alias(c) for c in columns)))
    sizes = values.agg(*(f(c).alias(f"{name}_{c}") for c in columns for name, f in (("n", F.count), ("low", F.min), ("high", F.max)))).first()
    places = {c: [share * (sizes[f"n_{c}"] - 1) for share in shares] for c in columns if sizes[f"n_{c}"]}
    ranks = {(c, rank): (sizes[f"low_{c}"], sizes[f"high_{c}"]) for c, ps in places.items()
             for p in ps for rank in (int(np.floor(p)), int(np.ceil(p)))}
    at = _ranked_values(values, ranks)
    between = lambda c, p: at[c, int(np.ceil(p))] if p == int(p) else (
        (np.ceil(p) - p) * at[c, int(np.floor(p))] + (p - np.floor(p)) * at[c, int(np.ceil(p))])
    return {c: [float(between(c, p)) for p in places[c]] if c in places else None for c in columns}


def consecutive_pairs(df: DataFrame, key: str, order_cols, value: str) -> DataFrame:
    """For each key, pairs (previous value, value) of consecutive rows in order.

    Rows are numbered globally by (key, order); row i pairs with row i+1 of the
    same key through an equi-join on the number, which has unique keys on both
    sides, so a key holding a large share of all rows is spread evenly.
    """
    idx = global_index(df.select(key, *_keys(order_cols), value), [F.col(key), *_keys(order_cols)], "_i")
    left = idx.select(F.col(key).alias("_k"), F.col("_i"), F.col(value).alias("from_value"))
    right = idx.select(F.col(key).alias("_k2"), (F.col("_i") - 1).alias("_i"), F.col(value).alias("to_value"))
    return (left.join(right, "_i").where(F.col("_k") == F.col("_k2"))
            .select(F.col("_k").alias(key), "from_value", "to_value"))
