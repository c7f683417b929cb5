"""Score texts with a log-bilinear language model trained by noise-contrastive estimation.

Words belong to classes: each of the most frequent words is a class of its own,
the others share classes by their last letters.  The model gives the
probability of a word's class from the two classes before it, and that of a
word within a shared class from the class before it: words that are frequent
enough have vectors of their own there, the others weigh as their counts.
Products of matrices give the scores of all classes after all pairs of classes,
and of all words of a class after each class, so every probability is
normalised exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.corpus import remainder, settle, sum_cells, whole_text

#: The token that ends a text; no word holds white space.
END = b"\n"
OWN_CLASSES, SHARED_CLASSES = 192, 64
CLASSES = OWN_CLASSES + SHARED_CLASSES
#: Words whose counts every task gets; the counts of the others are joined.
FREQUENT_WORDS = 200_000
#: Words of shared classes that occur this often have vectors of their own.
LEARNED_FROM = 10
#: Distinct words that a task counts before it hands them on.
COUNTED = 500_000


def to_tokens(text: str) -> list[bytes]:
    """Words with A-Z lower-cased, then the end."""
    return [*text.encode("utf-8", "surrogatepass").lower().split(), END]


def count_tokens(texts: DataFrame) -> DataFrame:
    """(word, n) over all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(to_tokens(text))
                if len(counts) >= COUNTED:
                    yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    return texts.mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int) -> pd.DataFrame:
    """Words above the lowest count that no more than `most` words reach, the most frequent first."""
    step = F.floor(F.log2("n") * 16)
    steps = counts.groupBy(step.alias("step")).agg(F.count("*").alias("words")).orderBy(F.desc("step")).toPandas()
    reached = steps["step"][steps["words"].cumsum() <= most]
    if reached.empty:
        return pd.DataFrame({"word": [], "n": np.zeros(0, np.int64)})
    got = counts.where(step >= int(reached.min())).toPandas()
    got["word"] = got["word"].map(bytes)
    return got.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)


@dataclass
class Vocabulary:
    """Counts and classes of the training tokens."""

    words: pd.DataFrame
    total: int
    distinct: int
    shared_size: np.ndarray
    index: dict[bytes, int] = field(init=False)

    def __post_init__(self):
        words = self.words["word"].tolist()
        self.index = {w: i for i, w in enumerate(words)}
        own = np.arange(len(words)) < OWN_CLASSES
        self.class_of = np.where(own, np.arange(len(words)), [self.shared_class(w) for w in words]).astype("u1")
        logs = np.log10(self.words["n"].to_numpy(float) + 1)
        self.base = logs - self.base_size
        self.within = np.where(own, 0.0, logs)
        learned = ~own & (self.words["n"].to_numpy() >= LEARNED_FROM)
        self.vector_of = np.where(learned, np.arange(len(words)) - OWN_CLASSES + 1, 0).astype("u4")  # 0: none of its own

    @staticmethod
    def shared_class(word: bytes) -> int:
        return OWN_CLASSES + crc32(word[-2:]) % SHARED_CLASSES

    @property
    def base_size(self) -> float:
        """log10 of what a count + 1 is divided by."""
        return float(np.log10(self.total + self.distinct + 1))

    @classmethod
    def of(cls, counts: DataFrame) -> Vocabulary:
        words = frequent_words(counts, FREQUENT_WORDS)
        shared = (F.crc32(F.substring("word", -2, 2)) % SHARED_CLASSES).alias("shared")
        sizes = counts.groupBy(shared).agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
        size = np.ones(SHARED_CLASSES)
        size[sizes["shared"].to_numpy(int)] += (sizes["n"] + sizes["words"]).to_numpy(float)
        for word, n in words.head(OWN_CLASSES).itertuples(index=False):
            size[cls.shared_class(word) - OWN_CLASSES] -= n + 1
        return cls(words, int(sizes["n"].sum()), int(sizes["words"].sum()), np.log10(size))


def code_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each text as the classes of its tokens, with what the frequent words add to its scores, and its rare words."""

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find, shared = vocabulary.index.get, Vocabulary.shared_class
        for batch in batches:
            rows = []
            for text in batch["text"]:
                tokens = to_tokens(text)
                at = np.array([find(w, -1) for w in tokens], np.int64)
                known = at[at >= 0]
                rare = [tokens[i] for i in np.flatnonzero(at < 0).tolist()]
                classes, vectors = np.zeros(len(at), "u1"), np.zeros(len(at), "u4")
                vectors[at >= 0] = vocabulary.vector_of[known]
                classes[at >= 0] = vocabulary.class_of[known]
                own = np.array([shared(w) for w in rare], np.int64)
                classes[at < 0] = own
                rows.append((len(at), len(known), vocabulary.base[known].sum() - len(rare) * vocabulary.base_size,
                             vocabulary.within[known].sum(), classes.tobytes(), vectors.tobytes(), rare))
            coded = pd.DataFrame(rows, columns=["n_tokens", "n_known", "base", "within", "classes", "vectors", "rare"])
            yield pd.concat([batch[["doc_id", "fold"]].reset_index(drop=True), coded], axis=1)

    return docs.mapInPandas(code, "doc_id string, fold long, n_tokens long, n_known long, base double, within double, "
                                  "classes binary, vectors binary, rare array<binary>")


def contexts(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token the classes two and one before it, and its own; ends stand before the first."""
    end = np.zeros(2, np.int64)
    parts = [np.frombuffer(t, "u1") for t in texts]
    first, second = np.concatenate([end, *parts])[:-2], np.concatenate([end, *parts])[1:-1]
    own = np.concatenate(parts).astype(np.int64)
    starts = np.cumsum([0, *map(len, parts)])[:-1]
    ends = np.array([p[-1] for p in parts])
    first[starts] = second[starts] = ends
    longer = starts[np.array([len(p) for p in parts]) > 1]
    first[longer + 1] = ends[np.array([len(p) for p in parts]) > 1]
    return first, second, own


@dataclass
class ClassModel:
    """score(c | b, a) = (far[a] + near[b]) . target[c] + bias[c]"""

    far: np.ndarray
    near: np.ndarray
    target: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, share: np.ndarray, width: int, seed: int) -> ClassModel:
        rng = np.random.default_rng(seed)
        draw = lambda: rng.normal(0, 0.1, (len(share), width)).astype("f4")
        return cls(draw(), draw(), draw(), np.log(share).astype("f4"))

    def flat(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in (self.far, self.near, self.target, self.bias)])

    def filled(self, flat: np.ndarray) -> ClassModel:
        n, parts = self.far.size, flat.astype("f4")
        return ClassModel(*(parts[i * n:(i + 1) * n].reshape(self.far.shape) for i in range(3)), parts[3 * n:])

    @cached_property
    def table(self) -> np.ndarray:
        """log10 probability of each class (last axis) after each two classes; one matrix product a class."""
        rows = []
        for far in self.far:
            scores = (far + self.near) @ self.target.T + self.bias
            scores -= scores.max(axis=1, keepdims=True)
            rows.append((scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))) / np.float32(np.log(10)))
        return np.stack(rows)

    def learn(self, first: np.ndarray, second: np.ndarray, own: np.ndarray, noise: np.ndarray, slopes: ClassModel,
              rng: np.random.Generator, ratio: int = 16, rate: float = 0.1) -> None:
        """One step: tell the tokens from `ratio` noise tokens each, drawn by `noise`.

        The noise tokens are shared by the batch.  Step sizes shrink with the squared slopes so far.
        """
        drawn = rng.choice(len(noise), 32, p=noise)
        log_noise = np.log(noise * ratio).astype("f4")
        context = self.far[first] + self.near[second]
        real = np.einsum("ij,ij->i", context, self.target[own]) + (self.bias - log_noise)[own]
        false = context @ self.target[drawn].T + (self.bias - log_noise)[drawn]
        up = 1 / (1 + np.exp(np.clip(real, -30, 30)))
        down = np.float32(-ratio / len(drawn)) / (1 + np.exp(np.clip(-false, -30, 30)))
        to_context = up[:, None] * self.target[own] + down @ self.target[drawn]
        to_target, to_bias = _sum_rows(own, up[:, None] * context, len(noise)), np.bincount(own, up, len(noise)).astype("f4")
        np.add.at(to_target, drawn, down.T @ context)
        np.add.at(to_bias, drawn, down.sum(axis=0))
        for name, slope in (("far", _sum_rows(first, to_context, len(noise))),
                            ("near", _sum_rows(second, to_context, len(noise))), ("target", to_target), ("bias", to_bias)):
            slope /= len(own)
            past = getattr(slopes, name)
            past += slope * slope
            getattr(self, name)[...] += rate * slope / np.sqrt(past + 1e-8)


def _sum_rows(where: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sum of the rows that belong to each place."""
    order = np.argsort(where.astype("u1"), kind="stable")  # by counting, as classes fit a byte
    places, start = np.unique(where[order], return_index=True)
    out = np.zeros((size, rows.shape[1]), "f4")
    out[places] = np.add.reduceat(rows[order], start)
    return out


def train_classes(coded: DataFrame, rounds: int = 1, width: int = 24, batch_size: int = 8192, seed: int = 42) -> ClassModel:
    """Train on all tokens: each partition goes on from the common model, and the results are averaged by tokens."""

    def shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(CLASSES)
        for batch in batches:
            for classes in batch["classes"]:
                total += np.bincount(np.frombuffer(classes, "u1"), minlength=CLASSES)
        yield pd.DataFrame({"cell": np.arange(CLASSES), "value": total})

    count = sum_cells(coded.select("classes").mapInPandas(shares, "cell int, value double"), CLASSES) + 1
    share = count / count.sum()
    model = ClassModel.start(share, width, seed)
    for turn in range(rounds):

        def learn(batches: Iterator[pd.DataFrame], start: ClassModel = model, turn: int = turn) -> Iterator[pd.DataFrame]:
            own, rng, seen = start.filled(start.flat().copy()), np.random.default_rng(seed + turn), 0
            slopes = start.filled(np.full(start.flat().size, 1e-6))
            for batch in batches:
                for part in range(0, len(batch), 500):
                    tokens = contexts(batch["classes"].iloc[part:part + 500])
                    order = rng.permutation(len(tokens[0]))
                    for lot in np.array_split(order, -(-len(order) // batch_size)):
                        own.learn(*(t[lot] for t in tokens), share, slopes, rng)
                    seen += len(order)
            flat = np.append(own.flat().astype(float), 1.0) * seen
            yield pd.DataFrame({"cell": np.arange(len(flat)), "value": flat})

        flat = sum_cells(coded.select("classes").mapInPandas(learn, "cell int, value double"), model.flat().size + 1)
        if not flat[-1]:
            break
        model = model.filled(flat[:-1] / flat[-1])
    return model


def count_after(coded: DataFrame) -> DataFrame:
    """(vector, before, n): how often each word with a vector, and each shared class (as -1, -2, ...), follows each class."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in range(0, len(batch), 500):
                some = batch.iloc[part:part + 500]
                _, before, own = contexts(some["classes"])
                vectors = np.concatenate([np.frombuffer(v, "u4") for v in some["vectors"]]).astype(np.int64)
                for what in (vectors, np.minimum(OWN_CLASSES - 1 - own, 0)):
                    found, n = np.unique(what[what != 0] * CLASSES + before[what != 0], return_counts=True)
                    yield pd.DataFrame({"vector": found // CLASSES, "before": found % CLASSES, "n": n})

    counts = coded.select("classes", "vectors").mapInPandas(count, "vector long, before int, n long")
    return counts.groupBy("vector", "before").agg(F.sum("n").alias("n"))


@dataclass
class WordModel:
    """score(w | c, b) = context[b] . target[w] + log(count of w + 1), among the words w of a shared class c"""

    context: np.ndarray
    target: np.ndarray
    total: np.ndarray  # log of what the words of a class (column) sum to after each class (row); 0 for classes of one word

    def score(self, before: np.ndarray, own: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """What is added to log10(count + 1) of each token."""
        out = -self.total[before, own]
        at = np.flatnonzero(vectors)
        for lot in np.array_split(at, len(at) // 100_000 + 1):
            out[lot] += np.einsum("ij,ij->i", self.context[before[lot]], self.target[vectors[lot]])
        return out / np.log(10)


def train_words(coded: DataFrame, vocabulary: Vocabulary, near: np.ndarray, ratio: int = 16, steps: int = 12) -> WordModel:
    """Tell each word from noise words of its class, given the class before it.

    With the contexts fixed, each word is a regression of its own, over as many
    rows as there are classes.  Noise is not drawn but counts as often as it is
    expected, `ratio` times for each token.
    """
    context = np.column_stack([near / np.sqrt((near ** 2).mean() + 1e-12), np.ones(CLASSES)])
    width = context.shape[1]
    learned = np.flatnonzero(vocabulary.vector_of)
    weight = vocabulary.words["n"].to_numpy(float)[learned] + 1
    group = vocabulary.class_of[learned].astype(int) - OWN_CLASSES
    share = weight / 10 ** vocabulary.shared_size[group]
    counts = settle(count_after(coded))
    shared = counts.where("vector < 0").toPandas()
    after = np.zeros((SHARED_CLASSES, CLASSES))
    after[-1 - shared["vector"].to_numpy(int), shared["before"].to_numpy(int)] = shared["n"]
    squares = (context[:, :, None] * context[:, None, :]).reshape(CLASSES, -1)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in range(0, len(batch), 2000):
                some = batch.iloc[part:part + 2000]
                word = some["vector"].to_numpy(int) - 1
                real = np.zeros((len(some), CLASSES))
                real[np.repeat(np.arange(len(some)), some["before"].map(len)), np.concatenate(some["before"].tolist())] = (
                    np.concatenate(some["n"].tolist()))
                noise = ratio * share[word][:, None] * after[group[word]]
                target = np.zeros((len(some), width))
                for _ in range(steps):
                    true = 1 / (1 + ratio * np.exp(-np.clip(target @ context.T, -30, 30)))
                    slope = (real * (1 - true) - noise * true) @ context - target
                    bend = (((real + noise) * true * (1 - true)) @ squares).reshape(-1, width, width) + np.eye(width)
                    step = np.linalg.solve(bend, slope[:, :, None])[:, :, 0]
                    target += step / np.maximum(np.abs(step @ context.T).max(axis=1, keepdims=True) / 2, 1)
                yield pd.DataFrame({"vector": some["vector"], "target": list(target.astype("f4"))})

    of_word = (counts.where("vector > 0").groupBy("vector").agg(F.collect_list(F.struct("before", "n")).alias("seen"))
               .select("vector", "seen.before", "seen.n"))
    fitted = of_word.mapInPandas(fit, "vector long, target array<float>").toPandas()
    target = np.zeros((len(learned) + 1, width), "f4")
    if len(fitted):
        target[fitted["vector"].to_numpy(int)] = np.stack(fitted["target"].tolist())
    total = np.zeros((CLASSES, CLASSES))
    for c in range(SHARED_CLASSES):
        summed = np.full(CLASSES, 10 ** vocabulary.shared_size[c])
        members = np.flatnonzero(group == c)
        for lot in np.array_split(members, len(members) // 10_000 + 1):
            summed += np.expm1(context @ target[lot + 1].T) @ weight[lot]
        total[:, OWN_CLASSES + c] = np.log(summed)
    return WordModel(context.astype("f4"), target, total)


def score_texts(docs: DataFrame) -> DataFrame:
    """One row a document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    The model and the counts come from all documents but a seventh, which is
    held out.  `base_score` is the log10 probability under smoothed word
    counts, `score` that under the model.  A null text counts as empty and has
    one token, its end.  Rows that repeat are scored, and counted, each.
    """
    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), remainder("doc_id", 7).alias("fold"),
                       whole_text().alias("text"))
    counts = settle(count_tokens(rows.where("fold <> 2").select("text")))
    vocabulary = Vocabulary.of(counts)
    coded = settle(code_texts(rows, vocabulary)).withColumn("row", F.monotonically_increasing_id())
    model = train_classes(coded.where("fold <> 2"))
    words = train_words(coded.where("fold <> 2"), vocabulary, model.near)

    @F.pandas_udf("double")
    def model_score(texts: pd.Series, vectors: pd.Series) -> pd.Series:
        sums = []
        for part in range(0, len(texts), 500):
            some = texts.iloc[part:part + 500]
            starts = np.cumsum([0, *map(len, some)])[:-1]
            first, second, own = contexts(some)
            of_words = words.score(second, own, np.concatenate([np.frombuffer(v, "u4") for v in vectors.iloc[part:part + 500]]))
            sums.append(np.add.reduceat(model.table[first, second, own] + of_words, starts, dtype=float))
        return pd.Series(np.concatenate(sums) if sums else [], dtype=float)

    rare = (coded.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row")
            .agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs")))
    id_type = docs.schema["doc_id"].dataType
    logs = F.coalesce("rare_logs", F.lit(0.0))
    return (coded.drop("rare").withColumn("classes", model_score("classes", "vectors")).join(rare, "row", "left")
            .select(F.col("doc_id").cast(id_type).alias("doc_id"), (F.col("fold") == 2).alias("held_out"), "n_tokens",
                    (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
                    F.lit(vocabulary.total).cast("long").alias("train_tokens"), (F.col("base") + logs).alias("base_score"),
                    (F.col("classes") + F.col("within") + logs).alias("score")))
