"""Per-lead derivations: labels, durations, calendar, ratios, imputation, buckets.

Each function adds columns to a leads DataFrame without changing its rows,
so a chain of them is a single projection that Catalyst fuses into one
whole-stage-codegen span.  Global statistics (medians, modes) come back to
the Spark driver as a handful of scalars and are applied as literals.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions import buckets as B
from leadlens.functions.calendar import month_name, season, weekday_name
from leadlens.functions.categories import clean_booking_type, event_category, is_corporate, referral_tier
from leadlens.functions.parse import clock_minutes, floor_days
from leadlens.functions.text import area_code, email_norm, outcome, phone10, trigger_outcome

DEFAULT_AS_OF = _dt.datetime(2025, 7, 31)

# Critical fields whose presence grades a lead's completeness.
CRITICAL_FIELDS = ["event_type", "booking_type", "referral_source", "event_date",
                   "inquiry_date", "number_of_guests", "actual_deal_value"]


def ntz_lit(ts: _dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def as_of_lit(as_of: _dt.datetime | None) -> Column:
    return ntz_lit(as_of or DEFAULT_AS_OF)


def label_outcomes(leads: DataFrame, status: str = "status", trigger_fallback: bool = False) -> DataFrame:
    """outcome 1/0/NULL from the status; optionally fall back to the lead trigger when undecided."""
    o = outcome(F.col(status))
    if trigger_fallback:
        o = F.coalesce(o, trigger_outcome(F.col("lead_trigger")))
    return (leads.withColumn("outcome", o)
            .withColumn("won", o == 1)
            .withColumn("lost", o == 0))


def add_durations(leads: DataFrame, as_of: _dt.datetime | None = None,
                  fill_until: int | None = None, fill_since: int | None = None) -> DataFrame:
    """Floored whole days inquiry→event and inquiry→as_of; optional fills for nulls."""
    until = floor_days("inquiry_date", "event_date")
    since = floor_days(F.col("inquiry_date"), as_of_lit(as_of))
    if fill_until is not None:
        until = F.coalesce(until, F.lit(fill_until).cast("bigint"))
    if fill_since is not None:
        since = F.coalesce(since, F.lit(fill_since).cast("bigint"))
    return leads.withColumn("days_until_event", until).withColumn("days_since_inquiry", since)


def add_calendar(leads: DataFrame) -> DataFrame:
    return (leads.withColumn("inquiry_weekday", weekday_name("inquiry_date"))
            .withColumn("inquiry_hour", F.hour("inquiry_date").cast("int"))
            .withColumn("event_month", month_name("event_date"))
            .withColumn("event_season", season("event_date")))


def add_ratios(leads: DataFrame) -> DataFrame:
    """price_per_guest and staff_ratio; NULL for a zero or missing divisor."""
    guests = F.col("number_of_guests").cast("double")
    return (leads.withColumn("price_per_guest", F.try_divide(F.col("actual_deal_value").cast("double"), guests))
            .withColumn("staff_ratio", F.try_divide(F.col("bartenders_needed").cast("double"), guests)))


def add_service_hours(leads: DataFrame) -> DataFrame:
    start = clock_minutes("service_start_time")
    end = clock_minutes("service_end_time")
    diff = end - start
    return leads.withColumn("service_hours", (F.when(diff < 0, diff + 1440).otherwise(diff) / 60.0))


def add_contacts(leads: DataFrame) -> DataFrame:
    p = phone10(F.col("phone_number"))
    return (leads.withColumn("phone10", p)
            .withColumn("area_code", area_code(p))
            .withColumn("email_norm", email_norm(F.col("email"))))


def add_keyword_features(leads: DataFrame) -> DataFrame:
    return (leads.withColumn("is_corporate", is_corporate(F.col("booking_type")))
            .withColumn("referral_tier", referral_tier(F.col("referral_source"))))


def add_clean_booking_type(leads: DataFrame) -> DataFrame:
    return leads.withColumn("clean_booking_type", clean_booking_type(F.col("booking_type")))


def add_event_category(df: DataFrame) -> DataFrame:
    return df.withColumn("event_category", event_category(F.col("event_type")))


def bucketize(leads: DataFrame) -> DataFrame:
    """Default right-closed buckets for guests, lead time, lead age and price per guest."""
    specs = [("guests", "number_of_guests", B.GUESTS_EDGES),
             ("days_until", "days_until_event", B.DAYS_UNTIL_EDGES),
             ("days_since", "days_since_inquiry", B.DAYS_SINCE_EDGES),
             ("price", "price_per_guest", B.PRICE_EDGES)]
    for name, col, edges in specs:
        leads = (leads.withColumn(f"{name}_bin", B.bucket_label(F.col(col), edges))
                 .withColumn(f"{name}_order", B.bucket_order(F.col(col), edges)))
    return leads


def impute_by_rule(leads: DataFrame) -> DataFrame:
    """Fill event_type from guests and booking_type from event_type, flagging fills."""
    g = F.col("number_of_guests")
    from_guests = (F.when(g > 150, "Wedding").when(g > 100, "Corporate Event")
                   .when(g > 50, "Holiday Celebration").when(g.isNotNull(), "Birthday Party"))
    et = F.coalesce(F.col("event_type"), from_guests)
    from_event = (F.when(et.contains("Wedding"), "Full Service").when(et.contains("Corporate"), "Bar Service")
                  .when(et.contains("Birthday"), "Venue Only").when(et.isNotNull(), "Catering"))
    return (leads
            .withColumn("event_type_imputed", F.col("event_type").isNull() & from_guests.isNotNull())
            .withColumn("booking_type_imputed", F.col("booking_type").isNull() & from_event.isNotNull())
            .withColumn("event_type", et)
            .withColumn("booking_type", F.coalesce(F.col("booking_type"), from_event)))


def impute_from_observed(leads: DataFrame, column: str = "referral_source", seed: int = 42,
                         min_values: int = 3) -> DataFrame:
    """Fill blanks with one of the distinct observed values, chosen by hash(key, seed).

    The observed values get a dense index 0..n-1 (see ``dense_index``), each lead
    with a missing value picks ``pmod(xxhash64(box_key, seed), n)`` and an
    equi-join on that index brings the value.  Other leads get numbers below zero,
    which no value has, so that they don't all meet in the partition of nulls.
    """
    from leadlens.operators.ranking import dense_index

    c = F.col(column)
    present = F.trim(c) != ""
    observed = leads.where(present).select(c.alias("_value")).distinct()
    indexed = dense_index(observed, ["_value"], "_idx")
    n = indexed.count()
    flag = f"{column.split('_')[0]}_imputed"
    if n < min_values:
        return leads.withColumn(flag, F.lit(False))
    missing = c.isNull() | ~present
    pick = F.when(missing, F.pmod(F.xxhash64(F.col("box_key"), F.lit(seed)), F.lit(n))).otherwise(
        F.lit(-1) - F.pmod(F.xxhash64(F.col("box_key"), F.lit(seed)), F.lit(1 << 20)))
    joined = leads.withColumn("_idx", pick).join(indexed, "_idx", "left")
    return (joined.withColumn(column, F.when(missing, F.col("_value")).otherwise(c))
            .withColumn(flag, missing)
            .drop("_idx", "_value"))


def median_of(df: DataFrame, column: str):
    return df.agg(F.percentile(F.col(column).cast("double"), 0.5)).first()[0]


def mode_of(df: DataFrame, column: str):
    """Most frequent non-null value, ties by the smallest value."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).count()
    return counts.agg(F.min_by(column, F.struct((-F.col("count")).alias("n"), F.col(column)))).first()[0]


def impute_statistic(leads: DataFrame) -> DataFrame:
    """Median fill for counts, mode fill for the marketing source, zero fill for budget."""
    stats = leads.agg(F.percentile(F.col("number_of_guests").cast("double"), 0.5).alias("g"),
                      F.percentile(F.col("bartenders_needed").cast("double"), 0.5).alias("b")).first()
    mode = mode_of(leads, "marketing_source")
    return (leads
            .withColumn("number_of_guests_filled",
                        F.coalesce(F.col("number_of_guests").cast("double"), F.lit(stats["g"]).cast("double")))
            .withColumn("bartenders_needed_filled",
                        F.coalesce(F.col("bartenders_needed").cast("double"), F.lit(stats["b"]).cast("double")))
            .withColumn("marketing_source_filled", F.coalesce(F.col("marketing_source"), F.lit(mode)))
            .withColumn("budget_zero", F.coalesce(F.col("budget"), F.lit(0.0))))


def collapse_rare(leads: DataFrame, column: str = "referral_source", min_count: int = 10) -> DataFrame:
    """Relabel values seen on fewer than ``min_count`` leads as 'Other'.

    Counts are a partial aggregation joined back on the value; adaptive
    execution broadcasts the counts when small and splits a hot value otherwise.
    """
    counts = (leads.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_v"))
              .agg(F.count("*").alias("_n")))
    j = leads.join(counts, leads[column] == counts["_v"], "left")
    return (j.withColumn("value", F.col(column))
            .withColumn("value_collapsed", F.when(F.col(column).isNull(), None)
                        .when(F.col("_n") >= min_count, F.col(column)).otherwise("Other"))
            .drop("_v", "_n"))


def row_completeness(enriched: DataFrame) -> DataFrame:
    """Share of the seven critical fields present (blank text counts as missing), graded."""
    present = []
    for c in CRITICAL_FIELDS:
        col = F.col(c)
        if dict(enriched.dtypes)[c] == "string":
            ok = col.isNotNull() & (F.trim(col) != "")
        else:
            ok = col.isNotNull()
        present.append(F.when(ok, 1).otherwise(0))
    score = sum(present[1:], present[0]) / F.lit(float(len(CRITICAL_FIELDS)))
    return (enriched.withColumn("data_completeness_score", score)
            .withColumn("data_quality", F.when(F.col("data_completeness_score") < 0.5, "Poor")
                        .when(F.col("data_completeness_score") < 0.75, "Fair").otherwise("Good")))


def filter_condition(start_date=None, end_date=None, outcome_label=None, states=None,
                     grade=None, min_completeness=None) -> Column:
    """AND of the given filters; a NULL value fails any filter on it."""
    cond = F.lit(True)
    if start_date is not None:
        cond = cond & (F.col("inquiry_date") >= ntz_lit(_dt.datetime.combine(_as_date(start_date), _dt.time())))
    if end_date is not None:
        nxt = _dt.datetime.combine(_as_date(end_date), _dt.time()) + _dt.timedelta(days=1)
        cond = cond & (F.col("inquiry_date") < ntz_lit(nxt))
    if outcome_label is not None:
        cond = cond & (F.col("outcome") == (1 if outcome_label.lower() == "won" else 0))
    if states is not None:
        cond = cond & F.lower(F.trim(F.col("state"))).isin([s.strip().lower() for s in states])
    if grade is not None:
        cond = cond & (F.col("data_quality") == grade)
    if min_completeness is not None:
        cond = cond & (F.col("data_completeness_score") >= float(min_completeness))
    return F.coalesce(cond, F.lit(False))


def _as_date(x) -> _dt.date:
    if isinstance(x, _dt.datetime):
        return x.date()
    if isinstance(x, _dt.date):
        return x
    return _dt.date.fromisoformat(str(x))


def filter_leads(leads: DataFrame, **params) -> DataFrame:
    return leads.where(filter_condition(**params))
