"""Jobs that look ahead, against expected-result SQL, direct counts and a plain version of the likelihood."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck, rows_of_spark
from leadlens.operators import forecast, survival
from leadlens.operators.history import FIELDS
from leadlens.operators.upsert import upsert_leads
from leadlens.plans import inputs
from leadlens.plans import planning as P
from leadlens.sources.tables import load


@pytest.mark.parametrize("job,sql", [(P.revenue_forecast, P.REVENUE_FORECAST_SQL), (P.price_guidance, P.PRICE_GUIDANCE_SQL)],
                         ids=["forecast", "prices"])
def test_matches_expected_sql(spark, odd, sf0001, job, sql):
    for folder in (odd, sf0001):
        assert_same(job(spark, folder), duck(folder), sql, digits=4)


def test_history_reads_back_any_past_state(spark, odd):
    saved = P.lead_history(spark, odd)
    rows = load(spark, odd, "lead_rows")
    times = sorted(r[0] for r in rows.select("loaded_at").distinct().collect())
    for at in (times[0] - dt.timedelta(days=1), times[len(times) // 2], times[-1]):
        want = upsert_leads(rows.where(F.col("loaded_at") <= F.lit(at).cast("timestamp_ntz"))).select("box_key", *FIELDS)
        assert rows_of_spark(P.read_leads_as_of(spark, at)) == rows_of_spark(want)
    versions: dict = {}
    for r in saved.orderBy("box_key", "version").collect():
        versions.setdefault(r["box_key"], []).append(r)
    for held in versions.values():
        assert [r["version"] for r in held] == list(range(1, len(held) + 1))
        assert [r["valid_to"] for r in held] == [r["valid_from"] for r in held[1:]] + [None]
        for old, new in zip([None, *held], held):
            assert new["changed"] == sorted(c for c in FIELDS if new[c] != (old[c] if old else None))
            assert old is None or new["changed"]


def test_chance_looks_at_greater_ages_only(spark):
    rows = [("a", 5, 1), ("a", 5, None), ("a", 9, 0), ("a", 12, 1), ("a", 12, None), ("b", 1, None), ("a", None, 1)]
    leads = spark.createDataFrame(rows, "clean_booking_type string, age long, outcome int")
    got = {tuple(r)[:2]: r["chance"] for r in forecast.chance_by_age(leads).collect()}
    assert got == {("a", 5): 0.5, ("a", 9): 1.0, ("a", 12): 0.0, ("b", 1): 0.0}


def test_hazards_maximize_the_likelihood(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(400, 2))
    day = np.floor(rng.exponential(40 / np.exp(x @ [0.8, -0.4]))).astype(int)
    won = (rng.random(400) < 0.7) & (day < 90)
    rows = [(int(d), bool(w), [float(v) for v in row]) for d, w, row in zip(day, won, x)]
    fitted = survival.fit_hazards(spark.createDataFrame(rows, "day long, won boolean, x array<double>"), 2)

    def slope(beta):
        weight = np.exp(x @ beta)
        return sum(x[i] - weight[day >= day[i]] @ x[day >= day[i]] / weight[day >= day[i]].sum() for i in np.flatnonzero(won))

    assert np.abs(slope(fitted.coefficients)).max() < 1e-5 and np.abs(fitted.coefficients - [0.8, -0.4]).max() < 0.25
    weight = np.exp(x @ fitted.coefficients)
    assert fitted.baseline == pytest.approx([won[day == d].sum() / weight[day >= d].sum() for d in fitted.days])
    lead = spark.createDataFrame([("k", 10, [1.0, 0.0]), ("old", 5000, [0.0, 0.0])], "box_key string, age_days long, x array<double>")
    got = {r["box_key"]: r["chance"] for r in survival.chance_within(lead, fitted).collect()}
    ahead = fitted.baseline[(fitted.days > 10) & (fitted.days <= 40)].sum()
    assert got == pytest.approx({"k": 1 - np.exp(-ahead * np.exp(fitted.coefficients[0])), "old": 0.0})


def test_win_timing_covers_open_leads(spark, sf0001):
    rows = P.win_timing(spark, sf0001).collect()
    assert len(rows) == inputs.labelled(spark, sf0001).where("outcome IS NULL AND inquiry_date IS NOT NULL").count()
    assert all(0 <= r["chance_30"] <= 1 and r["hazard_ratio"] > 0 for r in rows)
