"""Document quality: ridge regression on random Fourier features of text statistics, calibrated to a probability."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.llm.calibration import Calibration, fit_calibration
from leadlens.llm.corpus import remainder, settle, sum_cells, whole_text, with_labels

#: What `text_statistics` returns, in order.
STATISTICS = ("log_words", "log_lines", "word_length", "distinct_words", "repeated_words", "distinct_lines",
              "upper", "digits", "commas_and_stops", "other_marks", "beyond_ascii")
#: Byte classes: 1 upper case, 2 digits, 3 usual punctuation, 4 other marks, 5 beyond ASCII, 0 the rest.
BYTE_CLASS = np.zeros(256, np.int64)
BYTE_CLASS[33:127] = 4
BYTE_CLASS[48:58] = 2
BYTE_CLASS[65:91] = 1
BYTE_CLASS[97:123] = 0
BYTE_CLASS[[ord(c) for c in ".,;:'-"]] = 3
BYTE_CLASS[128:] = 5


def text_statistics(text: str) -> list[float]:
    """Statistics of a whole text; all 0 for one without words."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, size = len(words), len(data)
    lines = [x for x in data.split(b"\n") if x]
    kinds = np.bincount(np.frombuffer(data, "u1"), minlength=256)
    kinds = np.bincount(BYTE_CLASS, weights=kinds, minlength=6) / size
    return [np.log1p(n), np.log1p(len(lines)), min(size / n, 50.0), len(set(words)) / n,
            sum(map(eq, words, words[1:])) / n, len(set(lines)) / len(lines), *kinds[1:]]


def _statistics_of(texts: pd.Series) -> np.ndarray:
    return np.array([text_statistics(t) for t in texts], float).reshape(-1, len(STATISTICS))


def statistics(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_statistics_of(texts)))

    return of(text)


@dataclass
class FourierMap:
    """Random features whose inner products approach a Gaussian kernel over standardised statistics."""

    mean: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, mean: np.ndarray, spread: np.ndarray, features: int, width: float, seed: int) -> FourierMap:
        rng = np.random.default_rng(seed)
        return cls(mean, np.maximum(spread, 1e-6), rng.normal(0, 1 / width, (len(mean), features)),
                   rng.uniform(0, 2 * np.pi, features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.mean) / self.spread, -8, 8)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(scaled), 1))])


@dataclass
class QualityModel:
    features: FourierMap
    weights: np.ndarray
    calibration: Calibration

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(self.features(statistics) @ self.weights, 0, 1)

    def score(self, text: Column) -> Column:
        """Probability that the text is a good one."""

        @F.pandas_udf("double")
        def of(texts: pd.Series) -> pd.Series:
            return pd.Series(self.calibration(self.raw(_statistics_of(texts))), dtype=float)

        return of(text)


def normal_equations(rows: DataFrame, features: FourierMap) -> tuple[np.ndarray, np.ndarray]:
    """Z'Z and Z'y, summed in each partition and then by cell; the driver gets the sums alone."""
    side = len(features.phases) + 1
    upper = np.triu_indices(side + 1)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((side + 1, side + 1))
        for batch in batches:
            if len(batch):
                z = np.column_stack([features(np.stack(batch["statistics"])), batch["label"]])
                total += z.T @ z
        yield pd.DataFrame({"cell": np.arange(len(upper[0])), "value": total[upper]})

    table = np.zeros((side + 1, side + 1))
    table[upper] = sum_cells(rows.mapInPandas(partial, "cell int, value double"), len(upper[0]))
    table += np.triu(table, 1).T
    return table[:side, :side], table[:side, side]


def fit_quality(docs: DataFrame, labels: DataFrame, features: int = 160, width: float = 3.0, ridge: float = 1e-4,
                seed: int = 42) -> QualityModel | None:
    """Learn from all labelled documents but the held-out ones; None if there are none.

    A third of the rows to learn from sets the calibration, the others the weights.
    """
    known = docs.select("doc_id", statistics(whole_text()).alias("statistics"))
    rows = settle(with_labels(known, labels, "quality").select("statistics", "label", remainder("doc_id", 4).alias("fold")))
    fit = rows.where("fold <> 3")
    at = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    moments = fit.agg(F.count("*"), *map(F.avg, at), *map(F.stddev_pop, at)).first()
    if not moments[0]:
        return None
    mean, spread = np.array(moments[1:], float).reshape(2, -1)
    waves = FourierMap.draw(mean, spread, features, width, seed)
    zz, zy = normal_equations(fit, waves)
    weights = np.linalg.solve(zz + ridge * moments[0] * np.eye(len(zy)), zy)
    model = QualityModel(waves, weights, Calibration.none())

    @F.pandas_udf("double")
    def raw(statistics: pd.Series) -> pd.Series:
        return pd.Series(model.raw(np.stack(statistics)) if len(statistics) else [], dtype=float)

    model.calibration = fit_calibration(rows.where("fold = 3").select(raw("statistics").alias("raw"), "label"))
    return model


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """One row a document: doc_id, held_out, score, predicted (1 if the score reaches the threshold).

    The score depends on the whole text alone; a null text counts as empty.
    Repeated rows get equal scores.  Without labels nothing speaks against a
    document, and all score 1.
    """
    model = fit_quality(docs, labels)
    score = model.score(whole_text()) if model else F.lit(1.0)
    return (docs.select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents whose score reaches the threshold; columns stay as they are."""
    model = fit_quality(docs, labels)
    return docs.where(model.score(whole_text()) >= threshold) if model else docs
