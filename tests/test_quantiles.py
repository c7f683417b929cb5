"""Exact quantiles by narrowing ranges against numpy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from leadlens.operators import ranking


@pytest.mark.parametrize("bins", [2, 512])
def test_quantiles_match_numpy(spark, monkeypatch, bins):
    monkeypatch.setattr(ranking, "BINS", bins)
    rng = np.random.default_rng(4)
    columns = {
        "spread": rng.normal(size=500), "days": rng.integers(-30, 400, 500).astype(float), "same": np.full(500, 7.25),
        "skewed": 10.0 ** rng.integers(-9, 12, 500), "neighbours": np.where(rng.random(500) < 0.5, 1.0, np.nextafter(1.0, 2)),
        "mostly_one": np.where(np.arange(500) < 490, 3.0, rng.normal(size=500)), "one": np.r_[5.5, [np.nan] * 499], "none": np.full(500, np.nan)}
    rows = [tuple(None if math.isnan(v) and i % 2 else float(v) for v in row) for i, row in enumerate(zip(*columns.values()))]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns)).repartition(5)
    shares = (0.0, 0.25, 0.5, 0.9, 1.0)
    got = ranking.exact_quantiles(df, list(columns), shares)
    assert got.pop("none") is None
    for name, values in got.items():
        assert values == pytest.approx(np.nanquantile(columns[name], shares).tolist(), rel=1e-12)


def test_no_rows(spark):
    assert ranking.exact_quantiles(spark.createDataFrame([], "a double"), ["a"], (0.5,)) == {"a": None}
