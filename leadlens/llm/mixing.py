"""Mixing the sources of a corpus to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.llm.corpus import settle

#: Parts into which documents of one source and size are dealt, so that no task numbers them all.
SLICES = 1024


def source_targets(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                   limit: float = 2.0) -> DataFrame:
    """Add each source's `target` to the rows (source, source_size).

    Sources by name, null last, take the weights in turn and split `share`
    times the size of all.  No target exceeds `limit` times its source; what
    lies above goes to the others by weight.  With caps in the order of
    cap / weight, the common level per unit of weight is the largest that any
    row gets from what the rows before it leave.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*(F.lit(float(w)) for w in weights))
    rows = (sizes.withColumn("weight", F.get(turn, (F.row_number().over(by_name) - 1) % len(weights)))
            .withColumn("cap", F.col("source_size") * F.lit(float(limit))))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest, everything = (by_cap.rowsBetween(Window.unboundedPreceding, -1),
                                by_cap.rowsBetween(0, Window.unboundedFollowing),
                                by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    return (rows.withColumn("level", left / F.sum("weight").over(rest))
            .withColumn("target", F.least("cap", F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, size: Column, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                limit: float = 2.0, seed: int = 42) -> DataFrame:
    """How often the mix takes each document: (row, size, source_size, target, copies).

    `row` holds the document's columns.  Within a source, documents stand in
    the order of size; each adds target / source_size expected copies to a
    running sum that starts at one random offset, and is taken once for each
    integer that the sum passes.  Taken sizes therefore miss the target by no
    more than the largest document.  The running sum is the rank times the
    rate: ranks come from counts per (source, size, slice), so neither a large
    source nor many documents of one size meet in a task.

    A null source is a source of its own; a source without any size has the
    target 0 and is left out.  Rows that repeat are taken as documents of
    their own.  The result depends on the rows and the seed only.
    """
    part = F.pmod(F.xxhash64("doc_id"), F.lit(SLICES))
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    keys = settle(docs.select("source", key.alias("key"), size.alias("size"), part.alias("slice")))
    slices = keys.groupBy("source", "key", "size", "slice").agg(F.count("*").alias("n"))
    groups = slices.groupBy("source", "key", "size").agg(F.sum("n").alias("n"))
    sizes = groups.groupBy("source", "key").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    targets = source_targets(sizes, weights, share, limit).withColumn("key", key).drop("source")
    smaller = Window.partitionBy("key").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("key", "size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (groups.select("key", "size", F.coalesce(F.sum("n").over(smaller), F.lit(0)).alias("start"))
              .join(targets, "key"))
    cells = (slices.select("key", "size", "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("skip"))
             .join(starts, ["key", "size"]))

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    nth = F.row_number().over(Window.partitionBy("key", "size", "slice").orderBy("doc_id"))
    last = F.col("start") + F.col("skip") + F.col("nth")
    passed = F.floor(last * rate + offset) - F.floor((last - 1) * rate + offset)
    rows = docs.select(F.struct("*").alias("row"), "doc_id", key.alias("key"), size.alias("size"), part.alias("slice"))
    return (rows.join(cells, ["key", "size", "slice"]).withColumn("nth", nth)
            .select("row", "size", "source_size", "target", F.least(passed, F.ceil(rate)).alias("copies")))


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """The mixed corpus itself: each document as often as it was taken, numbered by `copy`.

    If documents have a column of that name, the number's name gets underscores in front.
    """
    taken, name = mixed.where("copies > 0"), "copy"
    while name in {column.lower() for column in taken.select("row.*").columns}:
        name = f"_{name}"
    return taken.select("row.*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias(name))
