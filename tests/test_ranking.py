"""Distributed numbering and running sums agree with a local computation, also when
the data spans many shuffle partitions and keys are heavily repeated."""

from __future__ import annotations

import statistics

import numpy as np
from pyspark.sql import functions as F

from leadlens.operators.ranking import consecutive_pairs, descending, global_index, global_running_sum, medians


def _frame(spark, n=60000):
    # One key holds a third of all rows, the rest are spread.
    return (spark.range(n).withColumn("k", F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 997))
            .withColumn("v", (F.col("id") * 7919) % 101).repartition(17))


def test_global_index_is_a_permutation(spark):
    df = _frame(spark)
    out = global_index(df, [F.col("k"), F.col("id")], "i").toPandas()
    assert sorted(out["i"].tolist()) == list(range(len(out)))
    want = out.sort_values(["k", "id"])["i"].tolist()
    assert want == list(range(len(out)))


def test_running_sum_matches_cumsum(spark):
    df = _frame(spark)
    out = global_running_sum(df, [descending("k"), F.col("id")], ["v"]).toPandas()
    out = out.sort_values(["k", "id"], ascending=[False, True])
    assert np.array_equal(out["cum_v"].to_numpy(), out["v"].cumsum().to_numpy())
    reset = global_running_sum(df, [F.col("k"), F.col("id")], ["v"], reset_by="k").toPandas()
    reset = reset.sort_values(["k", "id"])
    assert np.array_equal(reset["cum_v"].to_numpy(), reset.groupby("k")["v"].cumsum().to_numpy())


def test_consecutive_pairs_of_a_hot_key(spark):
    df = _frame(spark, 30000)
    pairs = consecutive_pairs(df, "k", ["id"], "v").toPandas()
    local = df.toPandas().sort_values(["k", "id"])
    local["prev"] = local.groupby("k")["v"].shift()
    want = local.dropna(subset=["prev"])
    assert len(pairs) == len(want)
    got = sorted(zip(pairs["k"], pairs["from_value"], pairs["to_value"]))
    assert got == sorted(zip(want["k"], want["prev"].astype(int), want["v"]))


def test_medians_match_sorted_values(spark):
    """A group with most of the rows, ties, even and odd sizes, a single row, and nulls."""
    rows = [("hot", float(i * 7919 % 1000) / 8) for i in range(3001)] + [("even", 1.0), ("even", 2.5), ("ties", 3.0)] * 2
    rows += [("one", -1.5), ("none", None), (None, 4.0)]
    values: dict[str, list[float]] = {}
    for group, value in rows:
        if group is not None and value is not None:
            values.setdefault(group, []).append(value)
    got = medians(spark.createDataFrame(rows, "name string, x double"), "name", "x").collect()
    assert {r["name"]: r["median"] for r in got} == {g: statistics.median(v) for g, v in values.items()}


def test_medians_of_no_rows(spark):
    assert medians(spark.createDataFrame([], "name string, x double"), "name", "x").collect() == []
