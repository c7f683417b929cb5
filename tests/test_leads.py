"""Per-lead jobs against their expected-result SQL, plus edge rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from leadlens.functions import buckets as B
from leadlens.functions.categories import clean_booking_type, event_category
from leadlens.functions.parse import clock_minutes, floor_days, parse_count, parse_number, parse_timestamp
from leadlens.functions.text import area_code, email_norm, outcome, phone10
from leadlens.plans import leads as L

CASES = [
    ("label_outcomes", L.label_outcomes, L.LABEL_OUTCOMES_SQL),
    ("normalize_contacts", L.normalize_contacts, L.NORMALIZE_CONTACTS_SQL),
    ("canonicalize_booking_type", L.canonicalize_booking_type, L.CANONICALIZE_BOOKING_TYPE_SQL),
    ("categorize_event_type", L.categorize_event_type, L.CATEGORIZE_EVENT_TYPE_SQL),
    ("add_durations", L.add_durations, L.ADD_DURATIONS_SQL),
    ("add_calendar", L.add_calendar, L.ADD_CALENDAR_SQL),
    ("add_ratios", L.add_ratios, L.ADD_RATIOS_SQL),
    ("add_service_hours", L.add_service_hours, L.ADD_SERVICE_HOURS_SQL),
    ("impute_by_rule", L.impute_by_rule, L.IMPUTE_BY_RULE_SQL),
    ("impute_statistic", L.impute_statistic, L.IMPUTE_STATISTIC_SQL),
    ("add_keyword_features", L.add_keyword_features, L.ADD_KEYWORD_FEATURES_SQL),
    ("bucketize_leads", L.bucketize_leads, L.BUCKETIZE_LEADS_SQL),
    ("collapse_rare_categories", L.collapse_rare_categories, L.COLLAPSE_RARE_CATEGORIES_SQL),
    ("row_completeness", L.row_completeness, L.ROW_COMPLETENESS_SQL),
    ("filter_leads", L.filter_leads, L.FILTER_LEADS_SQL),
    ("phone_locality", L.phone_locality, L.PHONE_LOCALITY_SQL),
    ("enrich_with_bookings", L.enrich_with_bookings, L.ENRICH_WITH_BOOKINGS_SQL),
    ("match_contacts", L.match_contacts, L.MATCH_CONTACTS_SQL),
    ("reconcile_bookings", L.reconcile_bookings, L.RECONCILE_BOOKINGS_SQL),
    ("contact_lead_history", L.contact_lead_history, L.CONTACT_LEAD_HISTORY_SQL),
    ("status_transitions", L.status_transitions, L.STATUS_TRANSITIONS_SQL),
    ("read_leads_filtered", L.read_leads_filtered, L.READ_LEADS_FILTERED_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_expected_sql(spark, odd, name, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)


def _one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("y")).first()["y"]


def test_parsers(spark):
    assert _one(spark, parse_number(F.col("x")), "$1,250.50") == 1250.5
    assert _one(spark, parse_count(F.col("x")), "30.0") == 30
    assert _one(spark, parse_number(F.col("x")), "n/a") is None
    assert _one(spark, parse_timestamp(F.col("x")), "0000-00-00") is None
    assert _one(spark, parse_timestamp(F.col("x")), "12/31/2022 12:05 AM") == dt.datetime(2022, 12, 31, 0, 5)
    assert _one(spark, clock_minutes(F.col("x")), "1:00 AM") == 60


def test_floor_days(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 11, 4, 21, 34), dt.datetime(2024, 11, 19))],
                               "a timestamp_ntz, b timestamp_ntz")
    r = df.select(floor_days("a", "b").alias("f"), floor_days("b", "a").alias("r")).first()
    assert (r["f"], r["r"]) == (14, -15)


def test_outcome_labels(spark):
    got = [_one(spark, outcome(F.col("x")), v) for v in [" Definite ", "definte", "LOST", "lead", None, "win"]]
    assert got == [1, 1, 0, None, None, 1]


def test_contacts(spark):
    assert _one(spark, phone10(F.col("x")), "+1 (415) 555-0100") == "4155550100"
    assert _one(spark, area_code(phone10(F.col("x"))), "+1 (415) 555-0100") == "415"
    assert _one(spark, phone10(F.col("x")), "#ERROR!") is None
    assert _one(spark, area_code(phone10(F.col("x"))), "555-0100") is None
    assert _one(spark, email_norm(F.col("x")), "  Foo@Bar.Example ") == "foo@bar.example"
    assert _one(spark, email_norm(F.col("x")), "n/a") is None


def test_categories(spark):
    got = [_one(spark, clean_booking_type(F.col("x")), v)
           for v in ["Wedding_2025", "wedding rehearsal", "bar_only", None, "Quinceañera 2025"]]
    assert got == ["Wedding", "Wedding", "Bar Only", "Unknown", "Quinceañera"]
    assert _one(spark, event_category(F.col("x")), "Company meeting") == "Corporate"
    assert _one(spark, event_category(F.col("x")), "Quince") == "Quince"


def test_bucket_orders(spark):
    df = spark.createDataFrame([(x,) for x in [0, 50, 51, 200, 201, None]], "g long")
    got = [r[0] for r in df.select(B.bucket_order(F.col("g"), B.GUESTS_EDGES)).collect()]
    assert got == [None, 1, 2, 3, 4, None]
    assert B.bucket_labels(B.GUESTS_EDGES) == ["0-50", "50-100", "100-200", "200+"]


def test_impute_from_observed_is_deterministic(spark, odd):
    a = L.impute_from_observed(spark, odd, seed=7)
    b = L.impute_from_observed(spark, odd, seed=7)
    assert a.exceptAll(b).count() == 0
    observed = {r[0] for r in L.read_leads_filtered(spark, odd).select("referral_source")
                .where("trim(referral_source) <> ''").distinct().collect()}
    filled = {r[0] for r in a.where("referral_imputed").select("referral_source").distinct().collect()}
    assert filled <= observed and a.where("referral_source IS NULL").count() == 0
