"""When open leads are won: a proportional-hazards model of the days from inquiry to win."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Hazards:
    """Coefficients, and the baseline hazard of each day on which a lead was won."""

    coefficients: np.ndarray
    days: np.ndarray
    baseline: np.ndarray


def fit_hazards(points: DataFrame, width: int, steps: int = 50) -> Hazards:
    """Maximize Cox's partial likelihood, with Breslow's ties, by Newton steps.

    `points` has day, won and the array x of `width` covariates.  Each step sums
    the leads of a day on the executors; only these sums, as many as there are
    days, are put together here.
    """
    pairs = [(i, j) for i in range(width) for j in range(i, width)]
    x = [F.element_at("x", i + 1) for i in range(width)]
    wins = points.where("won").groupBy("day").agg(F.count("*").alias("n"), *(F.sum(c).alias(f"x{i}") for i, c in enumerate(x)))
    wins = wins.orderBy("day").toPandas().to_numpy(float)
    if not len(wins):
        return Hazards(np.zeros(width), np.zeros(0), np.zeros(0))
    days, n, won = wins[:, 0], wins[:, 1], wins[:, 2:].sum(axis=0)

    def at_risk(beta: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sums of the weights, weighted covariates and their products over the leads still open on each day of a win."""
        weight = F.exp(sum((c * float(b) for c, b in zip(x, beta)), F.lit(0.0)))
        sums = points.withColumn("w", weight).groupBy("day").agg(
            F.sum("w").alias("w"), *(F.sum(F.col("w") * c).alias(f"x{i}") for i, c in enumerate(x)),
            *(F.sum(F.col("w") * x[i] * x[j]).alias(f"x{i}_{j}") for i, j in pairs)).orderBy("day").toPandas().to_numpy(float)
        still = np.cumsum(sums[::-1, 1:], axis=0)[::-1][np.searchsorted(sums[:, 0], days)]
        products = np.zeros((len(days), width, width))
        for at, (i, j) in enumerate(pairs):
            products[:, i, j] = products[:, j, i] = still[:, 1 + width + at]
        return still[:, 0], still[:, 1:1 + width], products

    beta, step, best = np.zeros(width), np.zeros(width), -np.inf
    for _ in range(steps):
        total, first, second = at_risk(beta + step)
        likelihood = won @ (beta + step) - n @ np.log(total)
        if likelihood < best - 1e-9 * abs(best):
            step = step / 2
            continue
        beta, best = beta + step, likelihood
        mean = first / total[:, None]
        slope = won - n @ mean
        bend = np.einsum("t,tij->ij", n, second / total[:, None, None] - mean[:, :, None] * mean[:, None, :])
        step = np.linalg.lstsq(bend, slope, rcond=1e-10)[0]
        if np.abs(step).max(initial=0) < 1e-9:
            break
    return Hazards(beta, days, n / total)


def chance_within(leads: DataFrame, hazards: Hazards, days: int = 30) -> DataFrame:
    """hazard_ratio, and the chance of a win within the next `days`, for leads with age_days and covariates x."""
    spark = leads.sparkSession
    daily = spark.createDataFrame([(int(d), float(h)) for d, h in zip(hazards.days, hazards.baseline)], "day long, hazard double")
    ahead = (daily.select(F.explode(F.sequence(F.col("day") - days, F.col("day") - 1)).alias("age_days"), "hazard")
             .groupBy("age_days").agg(F.sum("hazard").alias("ahead")))
    ratio = F.exp(sum((F.element_at("x", i + 1) * float(b) for i, b in enumerate(hazards.coefficients)), F.lit(0.0)))
    return (leads.withColumn("hazard_ratio", ratio).join(ahead, "age_days", "left")
            .withColumn("chance", -F.expm1(-F.coalesce("ahead", F.lit(0.0)) * F.col("hazard_ratio"))).drop("ahead"))
