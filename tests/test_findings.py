"""The findings table against the jobs whose figures it quotes."""

from __future__ import annotations

import pytest

from leadlens.plans import conversion, findings, quality, scoring


@pytest.fixture(scope="module")
def found(spark, sf0001):
    rows = findings.key_findings(spark, sf0001).collect()
    return {(r["finding"], r["subject"]): r["value"] for r in rows}


def test_overall_rate_and_score_figures(spark, sf0001, found):
    assert found["overall_rate", None] == pytest.approx(conversion.kpi_summary(spark, sf0001).first()["rate"])
    assert found["score_auc", "score_weighted"] == pytest.approx(scoring.roc_summary(spark, sf0001).first()["auc"])
    assert found["score_lift", "score_weighted"] == pytest.approx(scoring.median_split_lift(spark, sf0001).first()["lift"])


def test_tiers_and_predictor(spark, sf0001, found):
    tiers = {r["tier"]: r["leads"] for r in scoring.assign_tiers_counts(spark, sf0001).collect() if r["tier"]}
    assert {subject: value for (name, subject), value in found.items() if name == "tier_count"} == tiers
    rising = [r for r in quality.target_correlation(spark, sf0001).collect() if r["r"] is not None and r["r"] > 0]
    best = max(rising, key=lambda r: r["abs_r"])
    assert found["top_predictor", best["feature"]] == pytest.approx(best["r"])
