"""Correlations, least-squares trend lines and approximate sketches.

Correlations come from matrix products that each partition forms over its rows,
with zeros and a mask where values are missing, so every pair of columns uses the
rows in which both are present.  Values are taken from their column's mean first,
which keeps the products exact enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.session import materialize

#: Below this share of a column's squares, a variance is rounding: the values are constant.
ROUNDING = 1e-12


def pair_stats(df: DataFrame, pairs) -> dict:
    """(count, covariance, deviation of x, deviation of y) per column pair (x, y) over rows where both are present.

    Sample statistics; None where fewer than two rows are left.  Only sums, four a
    column pair, reach the driver.
    """
    columns = sorted({c for pair in pairs for c in pair})
    size = len(columns)
    values = materialize(df.select(*(F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns))))
    means = np.array([m or 0.0 for m in values.agg(*(F.avg(c) for c in values.columns)).first()])

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((4, size, size))
        for batch in batches:
            x = batch.to_numpy("f8") - means
            known = ~np.isnan(x)
            x, known = np.where(known, x, 0.0), known.astype("f8")
            total += [known.T @ known, x.T @ known, (x * x).T @ known, x.T @ x]
        yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})

    cells = values.mapInPandas(products, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros(4 * size * size)
    total[cells["cell"].to_numpy("i8")] = cells["value"]
    n, sums, squares, both = total.reshape(4, size, size)

    def deviation(i: int, j: int) -> float:
        """Of column i where column j is present."""
        left = squares[i, j] - sums[i, j] ** 2 / n[i, j]
        return float(np.sqrt(left / (n[i, j] - 1))) if left > ROUNDING * squares[i, j] else 0.0

    stats, at = {}, {c: i for i, c in enumerate(columns)}
    for a, b in pairs:
        i, j = at[a], at[b]
        count = int(n[i, j])
        if count < 2:
            stats[a, b] = (count, None, None, None)
        else:
            covariance = (both[i, j] - sums[i, j] * sums[j, i] / count) / (count - 1)
            stats[a, b] = (count, float(covariance), deviation(i, j), deviation(j, i))
    return stats


def _r(stat):
    if stat is None:
        return None
    n, cov, sx, sy = stat
    if n is None or n < 2 or not sx or not sy or cov is None:
        return None
    return max(-1.0, min(1.0, cov / (sx * sy)))


def target_correlation(df: DataFrame, features, target: str = "outcome", max_null_share: float = 0.5,
                       min_abs: float = 0.01) -> DataFrame:
    """Pearson r of each usable feature with the target, strongest first."""
    spark = df.sparkSession
    aggs = [F.count("*").alias("__rows")]
    for f in features:
        x = F.col(f).cast("double")
        aggs += [F.count(x).alias(f"{f}__nn"), F.min(x).alias(f"{f}__min"), F.max(x).alias(f"{f}__max")]
    row = df.agg(*aggs).first()
    stats = pair_stats(df, [(f, target) for f in features])
    rows = []
    for f in features:
        if row["__rows"] == 0 or row[f"{f}__nn"] < (1 - max_null_share) * row["__rows"]:
            continue
        if row[f"{f}__min"] == row[f"{f}__max"]:
            continue
        r = _r(stats.get((f, target)))
        if r is None or abs(r) <= min_abs:
            continue
        rows.append((f, r, abs(r), "positive" if r > 0 else "negative"))
    rows.sort(key=lambda t: (-t[2], t[0]))
    ranked = [t + (i,) for i, t in enumerate(rows, start=1)]
    return spark.createDataFrame(ranked, "feature string, r double, abs_r double, direction string, rank int")


def correlation_matrix(df: DataFrame, columns) -> DataFrame:
    """Pairwise-complete Pearson r for every ordered pair, diagonal included."""
    spark = df.sparkSession
    cols = list(columns)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    stats = pair_stats(df, pairs)
    out = []
    for a, b in pairs:
        st = stats.get((a, b))
        r = _r(st)
        if a == b and r is not None:
            r = 1.0
        n = st[0] if st else 0
        out.append((a, b, r, n))
        if a != b:
            out.append((b, a, r, n))
    return spark.createDataFrame(out, "a string, b string, r double, pairs bigint")


def trendline(df: DataFrame, feature: str, target: str = "outcome") -> DataFrame:
    x = F.col(feature).cast("double")
    y = F.col(target).cast("double")
    both = x.isNotNull() & y.isNotNull()
    xm, ym = F.when(both, x), F.when(both, y)
    agg = df.agg(F.count(F.when(both, 1)).alias("n"), F.regr_slope(ym, xm).alias("slope"),
                 F.regr_intercept(ym, xm).alias("intercept"), F.regr_r2(ym, xm).alias("r2"),
                 F.var_pop(xm).alias("vx"))
    ok = (F.col("n") >= 2) & (F.col("vx") > 0)
    return agg.select(F.lit(feature).alias("feature"), F.when(ok, F.col("slope")).alias("slope"),
                      F.when(ok, F.col("intercept")).alias("intercept"), F.when(ok, F.col("r2")).alias("r2"), "n")


def approx_quantiles(df: DataFrame, group: str, value: str, probs=(0.25, 0.5, 0.75, 0.9),
                     accuracy: int = 10000) -> DataFrame:
    """Exact counts and approximate quantiles per group (Greenwald-Khanna sketch, rank error 1/accuracy)."""
    q = F.percentile_approx(F.col(value), list(probs), accuracy)
    names = [f"q{int(round(p * 100))}" for p in probs]
    agg = df.groupBy(group).agg(F.count("*").alias("n"), q.alias("_q"))
    return agg.select(group, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct(df: DataFrame, group: str, columns: dict[str, Column], rsd: float = 0.01) -> DataFrame:
    """Exact row counts and HyperLogLog++ distinct counts per group."""
    aggs = [F.count("*").alias("rows")] + [F.approx_count_distinct(c, rsd).alias(n) for n, c in columns.items()]
    return df.groupBy(group).agg(*aggs)
