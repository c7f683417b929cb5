"""Right-closed buckets ``(lo, hi]`` with labels and a bucket order."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.functions.parse import col_

INF = math.inf

# Default bucket edges per measure.
GUESTS_EDGES = [0, 50, 100, 200, INF]
DAYS_UNTIL_EDGES = [0, 7, 30, 90, INF]
DAYS_SINCE_EDGES = [0, 7, 14, 30, INF]
PRICE_EDGES = [0, 50, 100, 150, INF]
TIME_TO_EVENT_EDGES = [0, 1, 3, 7, 14, 30, 60, 90, INF]


# Further presets, right-closed; the first edge list of each measure above is the default.
PRESETS = {
    "guests": [GUESTS_EDGES, [0, 50, 100, 200, 500, INF], [0, 50, 100, 200, 500, 1000, 99999],
               [0, 50, 100, 150, 200, 300, INF]],
    "days_until": [DAYS_UNTIL_EDGES, [-1, 0, 7, 30, 90, 180, 365, 10000], [0, 7, 30, INF]],
    "days_since": [DAYS_SINCE_EDGES, [0, 1, 3, 7, 30, INF], [-1, 1, 7, 30, 90, 180, 365, 10000]],
    "price": [PRICE_EDGES, [0, 50, 100, 200, INF]],
    "staff_ratio": [[0, 0.01, 0.02, 0.05, INF]],
    "staff": [[-1, 0, 1, 2, 3, 5, 999], [0, 1, 2, 3, 5, INF]],
    "deal_value": [[0, 1000, 2500, 5000, 10000, 25000, INF]],
    "time_to_event": [TIME_TO_EVENT_EDGES],
}


def _fmt(x: float) -> str:
    return str(int(x)) if float(x).is_integer() else repr(float(x))


def bucket_labels(edges) -> list[str]:
    labels = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        labels.append(f"{_fmt(lo)}+" if hi == INF else f"{_fmt(lo)}-{_fmt(hi)}")
    return labels


def bucket_order(c: Column | str, edges, include_lowest: bool = False) -> Column:
    """1-based index of the bucket holding the value; NULL at or below the lowest edge,
    unless ``include_lowest`` puts the lowest edge itself into the first bucket."""
    c = col_(c)
    expr = None
    for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:]), start=1):
        low = (c >= lo) if (include_lowest and i == 1) else (c > lo)
        cond = low if hi == INF else (low & (c <= hi))
        expr = F.when(cond, i) if expr is None else expr.when(cond, i)
    return expr.cast("int")


def bucket_label(c: Column | str, edges, include_lowest: bool = False) -> Column:
    order = bucket_order(c, edges, include_lowest)
    labels = F.array(*[F.lit(x) for x in bucket_labels(edges)])
    return F.when(order.isNotNull(), F.element_at(labels, order))


def bucket_frame(spark: SparkSession, edges, label: str = "bin", order: str = "bin_order") -> DataFrame:
    """The preset's buckets as a small fixed-size DataFrame, for keeping empty buckets."""
    rows = [(lab, i) for i, lab in enumerate(bucket_labels(edges), start=1)]
    schema = T.StructType([T.StructField(label, T.StringType()), T.StructField(order, T.IntegerType())])
    return spark.createDataFrame(rows, schema)
