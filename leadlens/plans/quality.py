"""Data-quality and statistics jobs over the leads and bookings tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions.text import email_norm, outcome, phone10
from leadlens.operators import prepare, quality, stats
from leadlens.operators.upsert import LEAD_EXPORT_COLUMNS, LEAD_FIELDS, LEAD_KEY_PREFIXES, typed, with_keys
from leadlens.plans import inputs
from leadlens.plans.sql_base import DECIDED_CTES, EMAIL_NORM_SQL, LEADS_SQL, floor_days_sql
from leadlens.session import shared_dir
from leadlens.sources import store
from leadlens.sources.tables import load

NUMERIC_LEAD_COLUMNS = ["bartenders_needed", "number_of_guests", "total_serve_time", "total_bartender_time", "budget"]
COMPLETENESS_FIELDS = ["event_type", "booking_type", "referral_source", "event_date", "inquiry_date",
                       "number_of_guests", "actual_deal_value", "marketing_source", "state", "city"]
# Which analyses read each critical field, so a weak field shows what it degrades.
FIELD_DEPENDENTS = {
    "event_type": ["categorize_event_type", "impute_by_rule", "score_adjustable", "conversion_by_category"],
    "booking_type": ["canonicalize_booking_type", "outcome_crosstab", "best_worst_category", "conversion_report",
                     "deal_value_by_category", "time_to_conversion_by_type", "category_half_lives"],
    "referral_source": ["learn_referral_tiers", "add_keyword_features", "score_weighted", "top_n_with_other",
                        "conversion_report"],
    "event_date": ["add_durations", "add_calendar", "conversion_by_calendar", "revenue_over_time",
                   "time_to_conversion"],
    "inquiry_date": ["add_durations", "conversion_trend_weekly", "daily_volume", "compare_periods",
                     "filter_leads"],
    "number_of_guests": ["add_ratios", "bucketize_leads", "score_weighted", "kmeans_segments", "iqr_outliers"],
    "actual_deal_value": ["kpi_summary", "add_ratios", "deal_value_by_category", "revenue_over_time",
                          "price_per_guest_stats"],
    "marketing_source": ["conversion_by_category", "conversion_interval", "briefing_stats",
                         "approx_lead_time_quantiles"],
    "state": ["phone_locality", "strong_regions", "top_categories", "conversion_report"],
    "city": ["strong_regions", "conversion_by_category"],
}
TARGET_FEATURES = ["number_of_guests", "bartenders_needed", "total_serve_time", "total_bartender_time", "budget",
                   "days_until_event", "days_since_inquiry", "price_per_guest", "staff_ratio", "actual_deal_value"]


def _table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return inputs.leads(spark, data_dir) if table == "leads" else inputs.bookings(spark, data_dir)


def profile_columns(spark: SparkSession, data_dir: str, table: str = "leads") -> DataFrame:
    """Type, non-null and null counts and null percentage of every column of a table."""
    return quality.profile_columns(_table(spark, data_dir, table))


def profile_summary(spark: SparkSession, data_dir: str, table: str = "leads") -> DataFrame:
    """Rows, won leads, columns per type and overall missing share of a table."""
    df = _table(spark, data_dir, table)
    won = outcome(F.col("status")) == 1 if table == "leads" else None
    return quality.profile_summary(df, won)


def _profile_sql() -> str:
    cols = ["box_key"] + [c for c, _ in LEAD_FIELDS] + ["last_loaded_at"]
    types = {"date": "timestamp_ntz", "count": "bigint", "number": "double", "text": "string"}
    tmap = {"box_key": "string", "last_loaded_at": "timestamp_ntz", **{c: types[k] for c, k in LEAD_FIELDS}}
    parts = [f"SELECT '{c}' AS column_name, '{tmap[c]}' AS type, count({c}) AS non_null, "
             f"count(*) - count({c}) AS nulls, "
             f"coalesce(100.0 * (count(*) - count({c})) / nullif(count(*), 0), 0.0) AS null_pct FROM leads"
             for c in cols]
    return f"WITH leads AS ({LEADS_SQL}) " + " UNION ALL ".join(parts)


PROFILE_COLUMNS_SQL = _profile_sql()


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable-value share of each critical field, graded, with the analyses it affects."""
    df = inputs.enriched(spark, data_dir)
    return quality.field_completeness(df, COMPLETENESS_FIELDS, FIELD_DEPENDENTS)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, minimum, exact quartiles and maximum per numeric column."""
    return quality.describe_numeric(inputs.leads(spark, data_dir), NUMERIC_LEAD_COLUMNS)


DESCRIBE_NUMERIC_SQL = f"WITH leads AS ({LEADS_SQL}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS median, "
    f"quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM leads" for c in NUMERIC_LEAD_COLUMNS)


def value_counts(spark: SparkSession, data_dir: str, column: str = "state") -> DataFrame:
    """Frequency and share of all leads per value of a column."""
    return quality.value_counts(inputs.leads(spark, data_dir), column)


VALUE_COUNTS_SQL = f"""WITH leads AS ({LEADS_SQL})
SELECT state AS value, count(*) AS count, count(*) / (SELECT count(*) FROM leads) AS share FROM leads GROUP BY 1"""


def find_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows repeated in full and emails shared by several leads."""
    return quality.find_duplicates(load(spark, data_dir, "lead_rows"), inputs.leads(spark, data_dir))


FIND_DUPLICATES_SQL = f"""WITH leads AS ({LEADS_SQL}),
r AS (SELECT CAST(export_id AS VARCHAR) || ':' || CAST(line_no AS VARCHAR) AS subject, count(*) AS copies
      FROM lead_rows GROUP BY {", ".join(["exported_at", "loaded_at"] + LEAD_EXPORT_COLUMNS)} HAVING count(*) >= 2),
e AS (SELECT {EMAIL_NORM_SQL} AS subject, count(*) AS copies FROM leads
      WHERE {EMAIL_NORM_SQL} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
SELECT 'row' AS kind, subject, copies FROM r UNION ALL SELECT 'email', subject, copies FROM e"""


def iqr_outliers(spark: SparkSession, data_dir: str, column: str = "number_of_guests") -> DataFrame:
    """Leads strictly outside the 1.5 IQR fences of a numeric column."""
    return quality.iqr_outliers(inputs.leads(spark, data_dir), column)


IQR_OUTLIERS_SQL = f"""WITH leads AS ({LEADS_SQL}),
q AS (SELECT quantile_cont(number_of_guests, 0.25) AS q1, quantile_cont(number_of_guests, 0.75) AS q3,
        count(*) AS n, count(number_of_guests) AS nn FROM leads),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high, n, nn FROM q)
SELECT box_key, CAST(number_of_guests AS DOUBLE) AS value, low, high FROM leads, f
WHERE nn * 2 >= n AND (number_of_guests < low OR number_of_guests > high)"""

ANOMALY_TABLE = "rule_anomaly_leads"


def rule_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads breaking each plausibility rule; the breaking leads are written per rule."""
    leads = inputs.leads(spark, data_dir)
    table_columns = leads.columns
    counts, breaking = quality.rule_anomalies(prepare.add_durations(leads), table_columns)
    store.write_version(breaking, shared_dir(spark, ANOMALY_TABLE))
    return counts


def _any_null_sql() -> str:
    cols = ["box_key"] + [c for c, _ in LEAD_FIELDS] + ["last_loaded_at"]
    return " OR ".join(f"{c} IS NULL" for c in cols)


RULE_ANOMALIES_SQL = f"""WITH leads AS ({LEADS_SQL}),
d AS (SELECT *, {floor_days_sql('inquiry_date', 'event_date')} AS dd FROM leads)
SELECT 'negative_lead_time' AS rule, count(*) FILTER (WHERE dd < 0) AS leads FROM d
UNION ALL SELECT 'lead_time_over_365', count(*) FILTER (WHERE dd > 365) FROM d
UNION ALL SELECT 'guests_over_1000', count(*) FILTER (WHERE number_of_guests > 1000) FROM d
UNION ALL SELECT 'zero_guests', count(*) FILTER (WHERE number_of_guests = 0) FROM d
UNION ALL SELECT 'any_null', count(*) FILTER (WHERE {_any_null_sql()}) FROM d"""


def low_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text columns of leads and bookings holding at most one distinct non-blank value."""
    return quality.low_diversity({"leads": inputs.leads(spark, data_dir),
                                  "bookings": inputs.bookings(spark, data_dir)})


def histogram(spark: SparkSession, data_dir: str, mode: str = "column", column: str = "number_of_guests") -> DataFrame:
    """Equal-width histogram of a lead column (30 bins), or of scaled scores by outcome (19 bins)."""
    if mode == "column":
        return quality.histogram(inputs.leads(spark, data_dir), column, 30)
    from leadlens.plans.scoring import scaled_weighted_scores

    scored = scaled_weighted_scores(spark, data_dir).where("outcome IS NOT NULL")
    return quality.histogram(scored, "score", 19, 0.0, 1.0, group="outcome", groups=[0, 1])


HISTOGRAM_SQL = f"""WITH leads AS ({LEADS_SQL}),
m AS (SELECT min(number_of_guests) AS lo, max(number_of_guests) AS hi FROM leads),
w AS (SELECT lo, (hi - lo) / 30.0 AS width FROM m),
b AS (SELECT CASE WHEN width = 0 THEN 1 ELSE greatest(least(CAST(floor((number_of_guests - lo) / width) AS INTEGER) + 1, 30), 1) END AS bin,
        count(*) AS n FROM leads, w WHERE number_of_guests IS NOT NULL GROUP BY 1),
g AS (SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * width AS lower, lo + i * width AS upper FROM range(1, 31) t(i), w)
SELECT CAST(NULL AS INTEGER) AS "group", g.bin, lower, upper, coalesce(n, 0) AS count FROM g LEFT JOIN b USING (bin)"""


def _decided_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.enriched(spark, data_dir).where("outcome IS NOT NULL")


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each usable numeric feature with the outcome, strongest first."""
    return stats.target_correlation(_decided_features(spark, data_dir), TARGET_FEATURES)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of every pair of numeric features and the outcome."""
    return stats.correlation_matrix(_decided_features(spark, data_dir), TARGET_FEATURES + ["outcome"])


def feature_trendline(spark: SparkSession, data_dir: str, feature: str = "number_of_guests") -> DataFrame:
    """Least-squares line of the outcome on one feature."""
    return stats.trendline(_decided_features(spark, data_dir), feature)


FEATURE_TRENDLINE_SQL = f"""WITH {DECIDED_CTES},
p AS (SELECT CAST(number_of_guests AS DOUBLE) AS x, CAST(outcome AS DOUBLE) AS y FROM dec WHERE number_of_guests IS NOT NULL)
SELECT 'number_of_guests' AS feature,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_r2(y, x) END AS r2, count(*) AS n FROM p"""


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of days until event per marketing source."""
    df = prepare.add_durations(inputs.leads(spark, data_dir)).where(
        F.col("days_until_event").isNotNull() & F.col("marketing_source").isNotNull())
    return stats.approx_quantiles(df, "marketing_source", "days_until_event")


def approx_distinct_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct normalized emails and phones per marketing source, over all export rows."""
    rows = with_keys(load(spark, data_dir, "lead_rows"), LEAD_KEY_PREFIXES, LEAD_EXPORT_COLUMNS)
    typed_rows = rows.select(typed("marketing_source", "text"), typed("email", "text"), typed("phone_number", "text"))
    typed_rows = typed_rows.where(F.col("marketing_source").isNotNull())
    return stats.approx_distinct(typed_rows, "marketing_source",
                                 {"emails": email_norm(F.col("email")), "phones": phone10(F.col("phone_number"))})

