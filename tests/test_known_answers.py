"""Operators on a few made-up leads whose results can be worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from leadlens.operators import conversion, joins, prepare, quality, scoring

LEADS = ("box_key string, inquiry_date timestamp_ntz, outcome int, state string, data_quality string, "
         "data_completeness_score double")


@pytest.fixture(scope="module")
def leads(spark):
    day = dt.datetime
    return spark.createDataFrame([
        ("a", day(2024, 3, 1, 0, 0), 1, "Texas", "Good", 1.0), ("b", day(2024, 3, 31, 23, 59), 0, " texas ", "Fair", 0.6),
        ("c", day(2024, 4, 1, 0, 0), 1, "Ohio", "Good", 0.8), ("d", None, None, None, "Poor", 0.2)], LEADS)


@pytest.mark.parametrize("filters, kept", [
    ({}, "abcd"), ({"start_date": "2024-03-01", "end_date": "2024-03-31"}, "ab"), ({"outcome_label": "won"}, "ac"),
    ({"outcome_label": "lost"}, "b"), ({"states": ["TEXAS"]}, "ab"), ({"grade": "Good"}, "ac"), ({"min_completeness": 0.6}, "abc"),
    ({"states": ["texas", "ohio"], "outcome_label": "won", "start_date": "2024-03-02"}, "c")])
def test_filter_leads(leads, filters, kept):
    assert sorted(r.box_key for r in prepare.filter_leads(leads, **filters).collect()) == list(kept)


def test_field_completeness(spark):
    df = spark.createDataFrame([("x", 1.0), (" ", float("nan")), (None, None), ("y", 2.0), ("z", None)], "city string, budget double")
    rows = quality.field_completeness(df, ["city", "budget", "absent"], {"city": ["b", "a"]}).collect()
    assert [tuple(r) for r in rows] == [("city", 60.0, "Fair", ["a", "b"]), ("budget", 40.0, "Poor", []), ("absent", 0.0, "Critical", [])]


def test_conversion_by_locality(spark):
    df = spark.createDataFrame([("212", True, 1), ("212", True, 0), ("212", True, 0), ("999", None, 1), ("415", False, 0), (None, True, 1)],
                               "area_code string, phone_local boolean, outcome int")
    assert {tuple(r) for r in conversion.conversion_by_locality(df).collect()} == {("local", 3, 1, 1 / 3), ("non-local", 2, 1, 0.5)}


def test_real_category_named_other_joins_the_folded_row(spark):
    rows = [("a", 1)] * 4 + [("Other", 1)] * 3 + [("b", 0)] * 2 + [("c", 0)]
    df = spark.createDataFrame(rows, "referral_source string, outcome int")
    assert {tuple(r) for r in conversion.top_n_with_other(df, n=2).collect()} == {("a", 4, 4, 1.0), ("Other", 6, 3, 0.5)}


def test_leads_without_contacts_match_by_key_alone(spark):
    schema = "box_key string, email string, phone_number string, last_loaded_at timestamp_ntz, actual_deal_value double"
    when = dt.datetime(2024, 1, 1)
    leads = spark.createDataFrame([("k1", None, None, when, 0.0), ("k2", None, None, when, 0.0), ("k3", "P@x.org ", None, when, 0.0),
                                   ("k4", None, "(415) 555-0100", when, 0.0)], schema)
    bookings = spark.createDataFrame([("k1", None, None, when, 10.0), ("o1", "p@x.org", None, when, 20.0),
                                      ("o2", None, "415.555.0100", when, 30.0), ("o3", None, None, when, 40.0)], schema)
    assert {tuple(r) for r in joins.match_contacts(leads, bookings).collect()} == {
        ("k1", "key", "k1"), ("k2", None, None), ("k3", "email", "o1"), ("k4", "phone", "o2")}
    assert {(r.link, r.bookings, float(r.revenue)) for r in joins.reconcile_bookings(bookings, leads).collect()} == {
        ("key", 1, 10.0), ("email", 1, 20.0), ("phone", 1, 30.0), ("orphan", 1, 40.0)}


def test_contributions_add_up_to_the_score(spark):
    columns = {c: [1.5, 40.0, 0.0][i % 3] for i, c in enumerate(scoring.WEIGHTED_INPUTS)}
    df = spark.createDataFrame([("a", *columns.values())], ", ".join(["box_key string", *(f"{c} double" for c in columns)]))
    row = scoring.explain_weighted(df).first()
    terms = scoring.weighted_terms(df)
    parts = df.select(*(t.alias(n) for n, t in terms.items())).first().asDict()
    assert row.score == pytest.approx(sum(parts.values()))
    assert [p.contribution for p in row.top_positive] == sorted((v for v in parts.values() if v > 0), reverse=True)[:3]
    assert [p.contribution for p in row.top_negative] == sorted(v for v in parts.values() if v < 0)[:3]
