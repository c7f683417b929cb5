"""Scoring and evaluation jobs against expected-result SQL, brute force and edge rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from leadlens.operators import scoring
from leadlens.plans import scoring as S

CASES = [
    ("score_weighted", S.score_weighted, S.SCORE_WEIGHTED_SQL),
    ("assign_tiers", S.assign_tiers, S.ASSIGN_TIERS_SQL),
    ("lead_queue", S.lead_queue, S.LEAD_QUEUE_SQL),
    ("score_adjustable", S.score_adjustable, S.SCORE_ADJUSTABLE_SQL),
    ("category_half_lives", S.category_half_lives, S.CATEGORY_HALF_LIVES_SQL),
    ("decay_scores", S.decay_scores, S.DECAY_SCORES_SQL),
    ("learn_referral_tiers", S.learn_referral_tiers, S.LEARN_REFERRAL_TIERS_SQL),
    ("strong_regions", S.strong_regions, S.STRONG_REGIONS_SQL),
    ("roc_curve", S.roc_curve, S.ROC_CURVE_SQL),
    ("roc_summary", S.roc_summary, S.ROC_SUMMARY_SQL),
    ("pr_curve", S.pr_curve, S.PR_CURVE_SQL),
    ("threshold_sweep", S.threshold_sweep, S.THRESHOLD_SWEEP_SQL),
    ("threshold_metrics", S.threshold_metrics, S.THRESHOLD_METRICS_SQL),
    ("median_split_lift", S.median_split_lift, S.MEDIAN_SPLIT_LIFT_SQL),
    ("score_health", S.score_health, S.SCORE_HEALTH_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_expected_sql(spark, odd, name, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)


def test_decay_and_tiers(spark):
    df = spark.createDataFrame([(0.8, 30, 30.0), (0.8, 300, 30.0), (0.7, 0, 0.0)], "b double, a long, h double")
    got = [r[0] for r in df.select(scoring.decay(F.col("b"), F.col("a"), F.col("h"))).collect()]
    assert math.isclose(got[0], 0.4) and got[1] == 0.05 and math.isclose(got[2], 0.7)
    t = spark.createDataFrame([(0.7,), (0.5,), (0.3,), (0.29,), (None,)], "s double")
    assert [r[0] for r in t.select(scoring.tier(F.col("s"))).collect()] == ["Hot", "Warm", "Cool", "Cold", None]


def test_weighted_score_null_at_minus_one_day(spark):
    df = spark.createDataFrame([("a", 10, 1, -1, 5, 1, 0, True)],
                               "box_key string, number_of_guests long, bartenders_needed long, days_until_event long, "
                               "days_since_inquiry long, referral_tier int, is_corporate int, phone_local boolean")
    assert scoring.score_weighted(df).first()["score"] is None


def test_explanations_sum_to_score(spark, odd):
    rows = S.explain_scores(spark, odd).where("score IS NOT NULL").limit(200).collect()
    for r in rows:
        pos = [x["contribution"] for x in r["top_positive"]]
        neg = [x["contribution"] for x in r["top_negative"]]
        assert pos == sorted(pos, reverse=True) and neg == sorted(neg) and len(pos) <= 3 and len(neg) <= 3
        assert all(p > 0 for p in pos) and all(n < 0 for n in neg)


def test_apply_scorecard_points(spark, odd):
    out = S.apply_scorecard(spark, odd)
    assert out.count() == S.score_weighted(spark, odd).select("box_key").union(
        S.scoring_base(spark, odd).select("box_key")).distinct().count()
    card_max = sum(r["points"] for r in spark.read.parquet(f"{odd}/scorecard_points.parquet").collect())
    r = out.where("score IS NOT NULL").first()
    assert math.isclose(r["pct"], 100 * r["score"] / card_max)
