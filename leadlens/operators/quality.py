"""Data-quality reports: column profiles, completeness, numeric summaries,
value counts, duplicates, outliers, plausibility rules, diversity, histograms.

Reports over many columns run as one global aggregation with one aggregate
per (column, measure): every partition computes partial buffers and a single
small merge produces the row that is then unpivoted, so the data itself is
never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.functions.text import email_norm
from leadlens.operators.ranking import exact_quantiles
from leadlens.session import materialize


def _unpivot_row(row, names, fields, name_col: str = "column_name"):
    """Turn one aggregated row with columns ``<name>__<field>`` into rows per name."""
    return [tuple([n] + [row[f"{n}__{f}"] for f in fields]) for n in names]


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: Spark type name, non-null and null counts, null percentage."""
    spark = df.sparkSession
    aggs = [F.count("*").alias("__rows")] + [F.count(F.col(c)).alias(f"{c}__nn") for c in df.columns]
    row = df.agg(*aggs).first()
    n = row["__rows"]
    out = [(c, t, row[f"{c}__nn"], n - row[f"{c}__nn"], (100.0 * (n - row[f"{c}__nn"]) / n) if n else 0.0)
           for c, t in df.dtypes]
    schema = "column_name string, type string, non_null bigint, nulls bigint, null_pct double"
    return spark.createDataFrame(out, schema)


def profile_summary(df: DataFrame, won: Column | None = None) -> DataFrame:
    """Table rows, won leads, columns per type and overall missing share."""
    spark = df.sparkSession
    aggs = [F.count("*").alias("rows")] + [F.count(F.col(c)).alias(f"nn_{i}") for i, c in enumerate(df.columns)]
    if won is not None:
        aggs.append(F.count(F.when(won, 1)).alias("won"))
    row = df.agg(*aggs).first()
    cells = row["rows"] * len(df.columns)
    missing = sum(row["rows"] - row[f"nn_{i}"] for i in range(len(df.columns)))
    items = [("rows", None, float(row["rows"])), ("missing_share", None, (missing / cells) if cells else 0.0)]
    if won is not None:
        items.append(("won", None, float(row["won"])))
    types: dict[str, int] = {}
    for _, t in df.dtypes:
        types[t] = types.get(t, 0) + 1
    items += [("columns", t, float(k)) for t, k in sorted(types.items())]
    return spark.createDataFrame(items, "item string, label string, value double")


def usable(df: DataFrame, c: str) -> Column:
    """Non-null, non-blank text or finite number."""
    dtype = dict(df.dtypes)[c]
    col = F.col(c)
    if dtype == "string":
        return col.isNotNull() & (F.trim(col) != "")
    if dtype in ("double", "float"):
        return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != float("inf"))
    return col.isNotNull()


def grade(pct: Column) -> Column:
    return (F.when(pct < 25, "Critical").when(pct < 50, "Poor").when(pct < 75, "Fair").otherwise("Good"))


def field_completeness(df: DataFrame, fields, affects: dict[str, list[str]]) -> DataFrame:
    spark = df.sparkSession
    present = [f for f in fields if f in df.columns]
    row = df.agg(F.count("*").alias("__n"),
                 *[F.count(F.when(usable(df, f), 1)).alias(f) for f in present]).first()
    n = row["__n"]
    rows = [(f, (100.0 * row[f] / n if n else 0.0) if f in present else 0.0, sorted(affects.get(f, [])))
            for f in fields]
    schema = T.StructType([T.StructField("field", T.StringType()), T.StructField("completeness", T.DoubleType()),
                           T.StructField("affects", T.ArrayType(T.StringType()))])
    out = spark.createDataFrame(rows, schema)
    return out.select("field", "completeness", grade(F.col("completeness")).alias("grade"), "affects")


def describe_numeric(df: DataFrame, columns) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per column."""
    spark = df.sparkSession
    df = materialize(df.select(*columns))
    quartiles = exact_quantiles(df, columns, (0.25, 0.5, 0.75))
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__std"), F.min(x).alias(f"{c}__min"),
                 F.max(x).alias(f"{c}__max")]
    row = df.agg(*aggs).first()
    out = []
    for c in columns:
        q = quartiles[c] or [None, None, None]
        out.append((c, row[f"{c}__count"], row[f"{c}__mean"], row[f"{c}__std"], row[f"{c}__min"],
                    q[0], q[1], q[2], row[f"{c}__max"]))
    schema = ("column_name string, count bigint, mean double, std double, min double, q25 double, "
              "median double, q75 double, max double")
    return spark.createDataFrame(out, schema)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    total = df.count()
    return (df.groupBy(F.col(column).cast("string").alias("value")).agg(F.count("*").alias("count"))
            .withColumn("share", F.col("count") / F.lit(float(total)) if total else F.lit(None).cast("double")))


def find_duplicates(rows: DataFrame, leads: DataFrame) -> DataFrame:
    """Export rows repeated in full, and normalized emails on more than one lead."""
    full = (rows.groupBy(*rows.columns).agg(F.count("*").alias("copies")).where("copies >= 2")
            .select(F.lit("row").alias("kind"),
                    F.concat_ws(":", F.col("export_id").cast("string"), F.col("line_no").cast("string")).alias("subject"),
                    "copies"))
    emails = (leads.select(email_norm(F.col("email")).alias("e")).where("e IS NOT NULL")
              .groupBy("e").agg(F.count("*").alias("copies")).where("copies > 1")
              .select(F.lit("email").alias("kind"), F.col("e").alias("subject"), "copies"))
    return full.unionByName(emails)


def iqr_outliers(leads: DataFrame, column: str = "number_of_guests") -> DataFrame:
    x = F.col(column).cast("double")
    leads = materialize(leads.select("box_key", column))
    stats = leads.agg(F.count("*").alias("n"), F.count(x).alias("nn")).first()
    quartiles = exact_quantiles(leads, [column], (0.25, 0.75))[column]
    schema = "box_key string, value double, low double, high double"
    if stats["nn"] * 2 < stats["n"] or quartiles is None:
        return leads.sparkSession.createDataFrame([], schema)
    q1, q3 = quartiles
    low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    return (leads.where((x < low) | (x > high))
            .select("box_key", x.alias("value"), F.lit(low).alias("low"), F.lit(high).alias("high")))


def trim_to_fence(df: DataFrame, column: str, lo_clamp: float = 30.0, hi_clamp: float = 180.0) -> DataFrame:
    """Keep rows up to the upper IQR fence of a duration, the fence clamped to [lo_clamp, hi_clamp]."""
    x = F.col(column).cast("double")
    q = df.agg(F.percentile(x, F.array(F.lit(0.25), F.lit(0.75))).alias("q")).first()["q"]
    if q is None:
        return df
    fence = min(max(q[1] + 1.5 * (q[1] - q[0]), lo_clamp), hi_clamp)
    return df.where(x <= fence)


def anomaly_rules(leads: DataFrame, table_columns) -> dict[str, Column]:
    d = F.col("days_until_event")
    g = F.col("number_of_guests")
    any_null = F.lit(False)
    for c in table_columns:
        any_null = any_null | F.col(c).isNull()
    return {"negative_lead_time": d < 0, "lead_time_over_365": d > 365, "guests_over_1000": g > 1000,
            "zero_guests": g == 0, "any_null": any_null}


def rule_anomalies(leads: DataFrame, table_columns) -> tuple[DataFrame, DataFrame]:
    """Counts of leads breaking each rule, and the breaking leads as (rule, box_key)."""
    rules = anomaly_rules(leads, table_columns)
    flagged = leads.select("box_key", F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()])
                           .alias("_rules"))
    breaking = flagged.select("box_key", F.explode(F.array_compact("_rules")).alias("rule"))
    spark = leads.sparkSession
    names = spark.createDataFrame([(r,) for r in rules], "rule string")
    counts = F.broadcast(names).join(breaking.groupBy("rule").agg(F.count("*").alias("leads")), "rule", "left")
    return counts.select("rule", F.coalesce("leads", F.lit(0)).alias("leads")), breaking


def low_diversity(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-blank (trimmed) values per text column; low when at most one."""
    parts = []
    for name, df in tables.items():
        text_cols = [c for c, t in df.dtypes if t == "string"]
        if not text_cols:
            continue
        aggs = [F.count_distinct(F.when(F.trim(F.col(c)) != "", F.trim(F.col(c)))).alias(c) for c in text_cols]
        row = df.agg(*aggs).first()
        parts += [(name, c, row[c]) for c in text_cols]
    spark = next(iter(tables.values())).sparkSession
    out = spark.createDataFrame(parts, "table_name string, column_name string, distinct_values bigint")
    return out.withColumn("low", F.col("distinct_values") <= 1)


def histogram(df: DataFrame, value: str, bins: int, lo: float | None = None, hi: float | None = None,
              group: str | None = None, groups=None) -> DataFrame:
    """Equal-width histogram with every (group, bin) present; the maximum goes to the last bin."""
    spark = df.sparkSession
    x = F.col(value).cast("double")
    data = df.where(x.isNotNull())
    if lo is None or hi is None:
        mm = data.agg(F.min(x).alias("a"), F.max(x).alias("b")).first()
        lo = mm["a"] if lo is None else lo
        hi = mm["b"] if hi is None else hi
    schema = "group int, bin int, lower double, upper double, count bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    width = (hi - lo) / bins
    b = F.lit(1) if width == 0 else F.least(F.floor((x - lo) / width).cast("int") + 1, F.lit(bins))
    b = F.greatest(b, F.lit(1))
    g = F.col(group).cast("int") if group else F.lit(None).cast("int")
    counts = data.groupBy(g.alias("group"), b.alias("bin")).agg(F.count("*").alias("count"))
    grid_rows = [(gv, i, lo + (i - 1) * width, lo + i * width) for gv in (groups or [None])
                 for i in range(1, bins + 1)]
    grid = spark.createDataFrame(grid_rows, "group int, bin int, lower double, upper double")
    cond = (grid["bin"] == counts["bin"]) & grid["group"].eqNullSafe(counts["group"])
    return (F.broadcast(grid).join(counts, cond, "left")
            .select(grid["group"], grid["bin"], "lower", "upper", F.coalesce(counts["count"], F.lit(0)).alias("count")))
