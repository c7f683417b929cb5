"""Data-quality and statistics jobs against expected-result SQL, brute force and laws."""

from __future__ import annotations

import math

import numpy as np
import pytest

from compare import assert_same, duck
from leadlens.plans import quality as Q

CASES = [
    ("profile_columns", Q.profile_columns, Q.PROFILE_COLUMNS_SQL),
    ("describe_numeric", Q.describe_numeric, Q.DESCRIBE_NUMERIC_SQL),
    ("value_counts", Q.value_counts, Q.VALUE_COUNTS_SQL),
    ("find_duplicates", Q.find_duplicates, Q.FIND_DUPLICATES_SQL),
    ("iqr_outliers", Q.iqr_outliers, Q.IQR_OUTLIERS_SQL),
    ("rule_anomalies", Q.rule_anomalies, Q.RULE_ANOMALIES_SQL),
    ("histogram", Q.histogram, Q.HISTOGRAM_SQL),
    ("feature_trendline", Q.feature_trendline, Q.FEATURE_TRENDLINE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_expected_sql(spark, odd, name, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)


def _features(spark, odd):
    return Q._decided_features(spark, odd).select(*Q.TARGET_FEATURES, "outcome").toPandas()


def test_correlations_match_brute_force(spark, odd):
    pdf = _features(spark, odd).astype(float)
    mat = {(r["a"], r["b"]): r for r in Q.correlation_matrix(spark, odd).collect()}
    cols = Q.TARGET_FEATURES + ["outcome"]
    for a in cols:
        for b in cols:
            both = pdf[[a]].dropna() if a == b else pdf[[a, b]].dropna()
            x, y = both[a], both[b] if a != b else both[a]
            r = mat[(a, b)]
            assert r["pairs"] == len(both)
            if len(both) >= 2 and x.std() > 0 and y.std() > 0:
                want = 1.0 if a == b else float(np.corrcoef(x, y)[0, 1])
                assert math.isclose(r["r"], want, abs_tol=1e-9)
            else:
                assert r["r"] is None
    assert mat[("number_of_guests", "outcome")]["r"] == mat[("outcome", "number_of_guests")]["r"]


def test_target_correlation_drops_unusable(spark, odd):
    pdf = _features(spark, odd).astype(float)
    got = {r["feature"]: r for r in Q.target_correlation(spark, odd).collect()}
    for f in Q.TARGET_FEATURES:
        col = pdf[f]
        usable = col.notna().sum() >= 0.5 * len(col) and col.dropna().nunique() > 1
        if not usable:
            assert f not in got
            continue
        both = pdf[[f, "outcome"]].dropna()
        r = float(np.corrcoef(both[f], both["outcome"])[0, 1])
        if abs(r) <= 0.01:
            assert f not in got
        else:
            assert math.isclose(got[f]["r"], r, abs_tol=1e-9)
    ranks = sorted(got.values(), key=lambda x: x["rank"])
    assert [x["rank"] for x in ranks] == list(range(1, len(ranks) + 1))
    assert all(ranks[i]["abs_r"] >= ranks[i + 1]["abs_r"] for i in range(len(ranks) - 1))


def test_constant_column_gives_no_error(spark):
    from leadlens.operators import stats
    df = spark.createDataFrame([(1.0, 0), (1.0, 1), (1.0, 1)], "c double, outcome int")
    assert stats.target_correlation(df, ["c"]).count() == 0
    r = {(x["a"], x["b"]): x["r"] for x in stats.correlation_matrix(df, ["c", "outcome"]).collect()}
    assert r[("c", "outcome")] is None and r[("c", "c")] is None


def test_field_completeness_grades(spark, odd):
    rows = {r["field"]: r for r in Q.field_completeness(spark, odd).collect()}
    assert set(rows) == set(Q.COMPLETENESS_FIELDS)
    for r in rows.values():
        c = r["completeness"]
        want = "Critical" if c < 25 else "Poor" if c < 50 else "Fair" if c < 75 else "Good"
        assert 0 <= c <= 100 and r["grade"] == want


def test_low_diversity_flags(spark, odd):
    rows = Q.low_diversity(spark, odd).collect()
    assert {r["table_name"] for r in rows} == {"leads", "bookings"}
    assert all(r["low"] == (r["distinct_values"] <= 1) for r in rows)


def test_approx_quantiles_within_rank_error(spark, odd):
    from leadlens.operators import prepare
    from leadlens.plans import inputs
    got = {r["marketing_source"]: r for r in Q.approx_lead_time_quantiles(spark, odd).collect()}
    pdf = prepare.add_durations(inputs.leads(spark, odd)).select("marketing_source", "days_until_event") \
        .dropna().toPandas()
    for src, grp in pdf.groupby("marketing_source"):
        vals = np.sort(grp["days_until_event"].to_numpy())
        n = len(vals)
        r = got[src]
        assert r["n"] == n
        for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75), ("q90", 0.9)):
            v = r[name]
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right")
            assert hi > lo
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_approx_distinct_within_error(spark, odd):
    from pyspark.sql import functions as F
    from leadlens.functions.text import email_norm, phone10
    from leadlens.operators.upsert import typed
    from leadlens.sources.tables import load
    rows = load(spark, odd, "lead_rows").select(typed("marketing_source", "text"), typed("email", "text"),
                                                typed("phone_number", "text")).where("marketing_source IS NOT NULL")
    exact = {r[0]: r for r in rows.groupBy("marketing_source").agg(
        F.count("*"), F.countDistinct(email_norm(F.col("email"))), F.countDistinct(phone10(F.col("phone_number")))
    ).collect()}
    for r in Q.approx_distinct_contacts(spark, odd).collect():
        e = exact[r["marketing_source"]]
        assert r["rows"] == e[1]
        for got, want in ((r["emails"], e[2]), (r["phones"], e[3])):
            assert abs(got - want) <= max(0.05 * want, 2)
