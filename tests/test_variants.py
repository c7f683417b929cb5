"""Variants: boolean text, trigger fallback, bucket presets, plain title case, duration reports,
fence trimming and tier presets."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from leadlens.functions import buckets as B
from leadlens.functions.categories import title_without_year
from leadlens.functions.parse import parse_boolean
from leadlens.operators import prepare, quality, scoring, timing
from leadlens.plans import conversion as P
from leadlens.plans import scoring as SP


def test_parse_boolean(spark):
    df = spark.createDataFrame([(v,) for v in [" Yes", "t", "1", "NO", "f", "0", "maybe", None]], "v string")
    assert [r[0] for r in df.select(parse_boolean("v")).collect()] == [True, True, True, False, False, False, None, None]


def test_trigger_fallback(spark):
    df = spark.createDataFrame([("Lead", "Hot"), ("lead", " cold "), ("Lost", "Hot"), (None, "whatever")],
                               "status string, lead_trigger string")
    plain = [r["outcome"] for r in prepare.label_outcomes(df).collect()]
    fb = [r["outcome"] for r in prepare.label_outcomes(df, trigger_fallback=True).collect()]
    assert plain == [None, None, 0, None] and fb == [1, 0, 0, None]


def test_include_lowest_and_presets(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (3.0,)], "d double")
    edges = B.PRESETS["time_to_event"][0]
    assert [r[0] for r in df.select(B.bucket_order("d", edges)).collect()] == [None, 1, 2]
    assert [r[0] for r in df.select(B.bucket_order("d", edges, include_lowest=True)).collect()] == [1, 1, 2]
    assert all(all(a < b for a, b in zip(e[:-1], e[1:])) for ps in B.PRESETS.values() for e in ps)


def test_title_without_year(spark):
    df = spark.createDataFrame([("wedding reception 2025",), (None,)], "b string")
    assert [r[0] for r in df.select(title_without_year("b")).collect()] == ["Wedding Reception", None]


def test_top_types_with_other_recomputes(spark, odd):
    won = P._won(spark, odd)
    rows = {r["clean_booking_type"]: r for r in P.time_to_conversion_top_types(spark, odd).collect()}
    assert sum(r["count"] for r in rows.values()) == won.count()
    if "Other" in rows:
        top = [k for k in rows if k != "Other"]
        other = won.where(~F.col("clean_booking_type").isin(top)).agg(F.avg("days_until_event")).first()[0]
        assert math.isclose(rows["Other"]["mean_days"], other)


def test_by_outcome_counts(spark, odd):
    rows = P.time_to_conversion_by_outcome(spark, odd).collect()
    assert {r["outcome"] for r in rows} <= {0, 1}


def test_trim_to_fence(spark):
    df = spark.createDataFrame([(float(x),) for x in list(range(1, 40)) + [500.0]], "d double")
    kept = quality.trim_to_fence(df, "d")
    assert kept.agg(F.max("d")).first()[0] < 500 and kept.count() == 39


def test_closed_half_lives_clipped(spark, odd):
    rows = SP.closed_lead_half_lives(spark, odd).collect()
    assert rows and all(7.0 <= r["half_life"] <= 90.0 for r in rows)


def test_tier_presets():
    assert scoring.tiers_from_threshold(0.5) == (0.5, 0.33, 0.165)
    assert scoring.tiers_from_points(40, 0.5) == (20, 10, 5)
    assert scoring.TIER_PRESETS["percent"][2] is None


def test_score_monitoring_jobs(spark, odd):
    months = SP.score_by_month(spark, odd).collect()
    assert all(1 <= r["month_order"] <= 12 and 0 <= r["mean_score"] <= 100 for r in months)
    corr = SP.score_feature_correlation(spark, odd).collect()
    assert all(-1 <= r["r"] <= 1 for r in corr)
    rows = P.time_to_conversion_by_event_class(spark, odd).collect()
    assert all(r["count"] >= 3 for r in rows)
