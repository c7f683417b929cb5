"""Toxicity of texts whose insults may be disguised: restore the spelling, then look for learned cues.

Disguised words are read as a noisy channel: each character may stand for a
letter that looks like it, be a separator, or repeat the letter before it.  A
Viterbi search takes the reading that the channel and a letter model of the
corpus find likeliest.  Where separators may also be the edges of words, the
letters are parted into the likeliest words of the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.llm.calibration import Calibration, fit_calibration
from leadlens.llm.corpus import remainder, settle, sum_cells, whole_text, with_labels

#: Letters that a character may stand for.
LOOKS_LIKE = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a",
              "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e"}
SEPARATORS = " .-_*~"
#: What the channel pays to disguise a letter, to add a separator and to repeat a letter.
DISGUISE, SEPARATE, REPEAT = 1.0, 0.5, 0.7
#: The letter model knows a word's edge, a to z, and one sign for all else.
EDGE, OTHER, SIGNS = 0, 27, 28
#: Labelled documents that cues are learned from, about.
LEARNED_FROM = 20_000
#: Tokens that a task remembers.
REMEMBERED = 300_000
#: Words that letters are parted into, their most letters, and the price of a letter that belongs to none.
VOCABULARY, LONGEST, STRAY = 50_000, 32, 20.0

#: What words are stripped of; marks that may stand for a letter are cut from their end only.
AROUND, ENDING = ",;:?\"'“”«»()[]{}<>/\\=#%&", ",;:?\"'“”«»()[]{}<>/\\=#%&.-_*~!$@|+"
DISGUISED = re.compile(r"[^\W\d_][0-9@$!|+€._*~-]|[0-9@$!|+€][^\W\d_]")
TRIPLED = re.compile(r"([^\W\d_])\1\1")
APART = re.compile(f"[{re.escape(SEPARATORS)}]")
SPACED = re.compile(r"(?: \S){4,}(?= |$)")


def sign_of(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else OTHER


SIGN_OF_BYTE = np.array([sign_of(chr(b)) if chr(b).isalpha() or b > 127 else EDGE for b in range(256)], np.int64)


def letter_model(texts: DataFrame) -> np.ndarray:
    """-log probability of a sign (last axis) after two others, from all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SIGNS**3)
        for batch in batches:
            for text in batch["text"]:
                data = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), "u1")
                for part in range(0, len(data), 1 << 20):
                    s = SIGN_OF_BYTE[data[part:part + (1 << 20) + 2]]
                    total += np.bincount((s[:-2] * SIGNS + s[1:-1]) * SIGNS + s[2:], minlength=SIGNS**3)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"cell": seen, "value": total[seen]})

    counts = sum_cells(texts.mapInPandas(count, "cell int, value double"), SIGNS**3).reshape(SIGNS, SIGNS, SIGNS)
    single = (counts.sum(axis=(0, 1)) + 1) / (counts.sum() + SIGNS)
    return -np.log((counts + 10 * single) / (counts.sum(axis=2, keepdims=True) + 10))


def restore(token: str, costs: list) -> str:
    """The likeliest reading of a disguised word; `costs` is the letter model as nested lists."""
    best: dict = {(EDGE, EDGE, ""): (0.0, None)}  # last two signs and last letter: cost, and letters as linked pairs
    for char in token:
        after: dict = {}

        def offer(state: tuple, cost: float, read: tuple | None) -> None:
            if state not in after or cost < after[state][0]:
                after[state] = cost, read

        letters = [(x, DISGUISE) for x in LOOKS_LIKE.get(char, "")]
        if char.isalpha():
            letters.append((char, 0.0))
        for (a, b, last), (cost, read) in best.items():
            for letter, price in letters:
                sign = sign_of(letter)
                offer((b, sign, letter), cost + price + costs[a][b][sign], (read, letter))
                if letter == last:
                    offer((a, b, last), cost + price + REPEAT, read)
            if char in SEPARATORS or not letters:
                offer((a, b, last), cost + SEPARATE, read)
        best = after
    read = min((cost + costs[a][b][EDGE], n, read) for n, ((a, b, _), (cost, read)) in enumerate(best.items()))[2]
    out = []
    while read:
        read, letter = read
        out.append(letter)
    return "".join(reversed(out))


def part_words(letters: str, prices: dict[str, float]) -> list[str]:
    """The words that letters without spaces most likely are; `prices` has -log of each word's share."""
    cost, first = [0.0], [0]
    for end in range(1, len(letters) + 1):
        best = cost[end - 1] + STRAY, end - 1
        for begin in range(max(0, end - LONGEST), end):
            price = prices.get(letters[begin:end])
            if price is not None:
                best = min(best, (cost[begin] + price, begin))
        cost.append(best[0])
        first.append(best[1])
    out, end = [], len(letters)
    while end:
        out.append(letters[first[end]:end])
        end = first[end]
    return out[::-1]


def cues_of(word: str) -> tuple[str, ...]:
    """A word and its stems, as insults are inflected."""
    return (word, word[:5] + "+", word[:4] + "+") if len(word) > 5 else (word, word[:4] + "+")


class Reader:
    """Words of a text as they stand, with the restored form of the disguised ones."""

    def __init__(self, costs: np.ndarray, prices: dict[str, float] | None = None):
        self.costs, self.prices = costs, prices or {}

    def __getstate__(self) -> dict:
        return {"costs": self.costs, "prices": self.prices}

    @cached_property
    def nested(self) -> list:
        return self.costs.tolist()

    def readings(self, token: str) -> list[str]:
        word = token.lstrip(AROUND).rstrip(ENDING)
        hidden = TRIPLED.search(word) if word.isalpha() else DISGUISED.search(word) or TRIPLED.search(word)
        return [word, *self.restored(word)] if hidden else [word]

    def restored(self, word: str) -> list[str]:
        """The reading as one word, and the words that separators may part."""
        read = restore(word, self.nested)
        if not self.prices or not APART.search(word):
            return [read]
        return [read, *{w for letters in {read, APART.sub("", word)} for w in part_words(letters, self.prices)}]

    def spaced(self, text: str) -> list[str]:
        """Words written letter by letter."""
        return [word for m in SPACED.finditer(f" {text}") for word in self.restored(m[0].strip())]

    def words(self, text: str) -> set[str]:
        text = text.lower()
        return {w for token in set(text.split()) for w in self.readings(token)}.union(self.spaced(text)) - {""}


class Strengths(dict):
    """The strongest cue of each token met so far."""

    def __init__(self, reader: Reader, cues: dict[str, float]):
        super().__init__()
        self.reader, self.cues = reader, cues
        self.heads = {cue.rstrip("+")[:4] for cue in cues}

    def of(self, words: list[str]) -> float:
        best = 0.0
        for word in words:
            if word[:4] in self.heads:
                best = max(best, *(self.cues.get(c, 0.0) for c in cues_of(word)))
        return best

    def __missing__(self, token: str) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        self[token] = found = self.of(self.reader.readings(token))
        return found


@dataclass
class ToxicityModel:
    reader: Reader
    cues: dict[str, float]
    calibration: Calibration

    def score(self, text: Column, calibrated: bool = True) -> Column:
        """Probability that the text is toxic, or the strength of its strongest cue."""
        reader, cues, calibration = self.reader, self.cues, self.calibration

        @F.pandas_udf("double")
        def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            strengths = Strengths(reader, cues)
            for texts in batches:
                raw = np.array([strongest_cue(t, strengths) for t in texts], float)
                yield pd.Series(calibration(raw) if calibrated else raw, dtype=float)

        return of(text)


def strongest_cue(text: str, strengths: Strengths) -> float:
    text = text.lower()
    return max(max(map(strengths.__getitem__, set(text.split())), default=0.0),
               strengths.of(strengths.reader.spaced(text)))


def sketch_of(text: str) -> int:
    """Smallest hash of the three-word shingles, which near copies mostly share."""
    words = text.split()
    shingles = map(" ".join, zip(words, words[1:], words[2:]))
    return min((crc32(s.encode("utf-8", "surrogatepass")) for s in shingles),
               default=crc32(" ".join(words).encode("utf-8", "surrogatepass")))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = LEARNED_FROM) -> ToxicityModel | None:
    """Learn the letter model from all documents, and cues from about `most` labelled ones that aren't held out.

    Near copies count once, else all words of a copied text would pass for
    cues; a hash chooses the one, so that reruns agree.  A cue's strength is the lower bound of the toxic share among the
    documents that have it.  Another part of the labelled rows sets the
    calibration.  None if nothing is labelled.
    """
    reader = Reader(letter_model(docs.select(whole_text().alias("text"))))
    known = labels.where(F.col("toxic").isNotNull() & (remainder("doc_id", 4) != 2))
    count = known.count()
    if not count:
        return None
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(min(1.0, most / count) * (1 << 20))

    @F.pandas_udf("long")
    def sketch(texts: pd.Series) -> pd.Series:
        return pd.Series([sketch_of(t) for t in texts], dtype="int64")

    rows = settle(with_labels(docs.select("doc_id", whole_text().alias("text")), known.where(share), "toxic")
                  .select(F.struct(F.xxhash64("text", "doc_id"), "label", (remainder("doc_id", 4) == 3).alias("checks"), "text")
                          .alias("row"), sketch("text").alias("sketch"))
                  .groupBy("sketch").agg(F.min("row").alias("row")).select("row.text", "row.label", "row.checks"))

    def count_cues(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        every, toxic = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                cues = {c for w in reader.words(text) for c in cues_of(w)}
                every.update(cues)
                if label:
                    toxic.update(cues)
        yield pd.DataFrame({"cue": list(every), "n": list(every.values()), "toxic": [toxic[c] for c in every]})

    cues = (rows.where("not checks").select("text", "label").mapInPandas(count_cues, "cue string, n long, toxic long")
            .groupBy("cue").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")))
    p, n = F.col("toxic") / F.col("n"), F.col("n")
    bound = (p + 2 / n - 2 * F.sqrt(p * (1 - p) / n + 1 / (n * n))) / (1 + 4 / n)  # of two deviations
    cues = settle(cues.select("cue", "n", bound.alias("strength")))
    strong = cues.where("strength > 0.3").toPandas()
    whole = cues.where(F.col("cue").rlike(rf"^\p{{L}}{{1,{LONGEST}}}$"))
    common = whole.orderBy(F.desc("n"), "cue").limit(VOCABULARY).unionByName(whole.where("strength > 0.3")).toPandas()
    prices = np.log(max(1, common["n"].sum())) - np.log(common["n"].to_numpy(float))
    reader = Reader(reader.costs, dict(zip(common["cue"], prices.tolist())))
    model = ToxicityModel(reader, dict(zip(strong["cue"], strong["strength"])), Calibration.none())
    raw = model.score(F.col("text"), calibrated=False)
    model.calibration = fit_calibration(rows.where("checks").select(raw.alias("raw"), "label"))
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """One row a document: doc_id, held_out, score, predicted (1 if the score reaches the threshold).

    The score depends on the whole text alone; a null text counts as empty.
    Repeated rows get equal scores.  Without labels nothing is known to be
    toxic, and all score 0.
    """
    model = fit_toxicity(docs, labels)
    score = model.score(whole_text()) if model else F.lit(0.0)
    return (docs.select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
