"""Isotonic calibration of raw scores to probabilities."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Raw scores are counted in so many equal steps from 0 to 1.
STEPS = 1000


@dataclass
class Calibration:
    """A rising curve through (raw score, share of label 1)."""

    at: np.ndarray
    share: np.ndarray

    @classmethod
    def none(cls) -> Calibration:
        return cls(np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def __call__(self, raw: np.ndarray) -> np.ndarray:
        return np.interp(raw, self.at, self.share)


def pool_violators(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to the values: neighbours that fall are averaged."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, w, n = blocks.pop()
            u, x, m = blocks[-1]
            blocks[-1] = [(u * x + v * w) / (x + w), x + w, n + m]
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def fit_calibration(scored: DataFrame) -> Calibration:
    """Fit the curve to rows (raw from 0 to 1, label); the driver gets the counts of each step alone."""
    step = F.least(F.floor(F.col("raw") * STEPS), F.lit(STEPS - 1)).alias("step")
    counts = (scored.groupBy(step).agg(F.count("*").alias("n"), F.avg("label").alias("share"), F.avg("raw").alias("at"))
              .orderBy("step").toPandas())
    if counts.empty:
        return Calibration.none()
    return Calibration(counts["at"].to_numpy(), pool_violators(counts["share"].to_numpy(), counts["n"].to_numpy()))
