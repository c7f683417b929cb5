"""Collocations: phrases of two and three words that occur together more often than their parts suggest."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.llm.corpus import settle, whole_text

#: A phrase is one number: 21 bits for the id of each of its up to three words; 0 stands for no word.
BITS = 21
#: A trie level follows six bits of a word's id: first the first word's lowest twelve bits, then the second word's.
LEVELS = (2 * BITS, 2 * BITS + 6, BITS, BITS + 6)
FAN = 64
#: Phrases that a hash container holds before it bursts into FAN containers one level down.
BURST = 1 << 16
#: Phrases that a task holds before it spills the largest subtrees.
HELD = 2_000_000
#: Words that a task knows before it starts over with new ids, words counted at a time, bytes of text read at a time.
VOCABULARY, STEP, SLICE = 1 << 20, 1 << 19, 1 << 22
#: A to Z to lower case; marks and line ends to \n, where pieces end; tab to space.
SIMPLER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz\n\n\n\n\n\n\n\n\n ")
#: Bits of the filter that tells which pairs of words are frequent: 8 MB, whatever the corpus.
FILTER = 26
RUNS = "lang string, head string, tail string, n long"


def _hashes(words: Iterable[bytes | str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), "u8", len(words))


def _bits(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The filter's bit for each pair of word hashes."""
    mixed = (first ^ (second >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + second
    return ((mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - FILTER)


class Node:
    """A container of phrases and their counts, or, once burst, the root of FAN nodes."""

    def __init__(self, level: int = 0):
        self.level, self.children = level, None
        self.codes, self.counts = np.zeros(0, "i8"), np.zeros(0, "i8")

    def add(self, codes: np.ndarray, counts: np.ndarray) -> None:
        if self.children is None:
            slots, self.codes = pd.factorize(np.concatenate([self.codes, codes]))
            self.counts = np.bincount(slots, np.concatenate([self.counts, counts]), len(self.codes)).astype("i8")
            if len(self.codes) <= BURST or self.level == len(LEVELS):
                return
            codes, counts, self.codes, self.counts = self.codes, self.counts, self.codes[:0], self.counts[:0]
            self.children = [Node(self.level + 1) for _ in range(FAN)]
        digits = (codes >> LEVELS[self.level]) % FAN
        order = np.argsort(digits, kind="stable")
        ends = np.searchsorted(digits[order], np.arange(FAN + 1))
        for child, start, end in zip(self.children, ends, ends[1:]):
            if start < end:
                child.add(codes[order[start:end]], counts[order[start:end]])

    def size(self) -> int:
        return len(self.codes) + sum(child.size() for child in self.children or ())

    def phrases(self) -> tuple[np.ndarray, np.ndarray]:
        parts = [(self.codes, self.counts), *(child.phrases() for child in self.children or ())]
        return np.concatenate([codes for codes, _ in parts]), np.concatenate([counts for _, counts in parts])


class PhraseTrie:
    """Counts the phrases of one language and gives them away in sorted runs when it holds too many.

    Without a filter it counts words and pairs, with one the triples whose two
    pairs the filter knows.
    """

    def __init__(self, lang: str, pairs: np.ndarray | None):
        self.lang, self.pairs = lang, pairs
        self.forget()

    def forget(self) -> None:
        self.root, self.ids = Node(), defaultdict(count().__next__)
        self.ids[b"\n"]  # gets id 0

    def count(self, tokens: list[bytes]) -> Iterator[pa.RecordBatch]:
        """Count the phrases that start at each token."""
        for at in range(0, len(tokens), STEP):
            if len(self.ids) > VOCABULARY:
                yield from self.spill(-1)
            part = pa.array(tokens[at:at + STEP + 2], pa.large_binary()).dictionary_encode()
            words, places = part.dictionary.to_pylist(), part.indices.to_numpy()
            ids = np.zeros(len(part) + 2, "i8")
            ids[:len(part)] = np.array([self.ids[word] for word in words], "i8")[places]
            starts = min(STEP, len(part))
            one, two, three = (ids[i:i + starts] for i in range(3))
            word, pair = one > 0, (one > 0) & (two > 0)
            codes = (one << 2 * BITS) | (two << BITS)
            if self.pairs is None:
                # The phrase of no words stands for all words.
                codes = np.concatenate([one[word] << 2 * BITS, codes[pair], [0]])
                self.root.add(codes, np.append(np.ones(len(codes) - 1, "i8"), word.sum()))
            else:
                hashes = np.append(_hashes(words)[places], np.zeros(2, "u8"))
                frequent = self.pairs[_bits(hashes[:-1], hashes[1:])]
                triple = pair & (three > 0) & frequent[:starts] & frequent[1:starts + 1]
                self.root.add((codes | three)[triple], np.ones(triple.sum(), "i8"))

    def spill(self, keep: int) -> Iterator[pa.RecordBatch]:
        """Give away the largest subtrees until no more than `keep` phrases are left; -1 starts over."""
        words = list(self.ids)
        words[0] = b""
        rank = np.empty(len(words), "i8")
        rank[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
        text = pa.array(words, pa.large_binary()).cast(pa.large_string())
        nodes = self.root.children or [self.root]
        sizes = [node.size() for node in nodes]
        left = sum(sizes)
        for i in sorted(range(len(nodes)), key=sizes.__getitem__, reverse=True):
            if left <= keep:
                return
            yield from self.run(text, rank, *nodes[i].phrases())
            nodes[i].__init__(nodes[i].level)
            left -= sizes[i]
        self.forget()

    def run(self, text: pa.Array, rank: np.ndarray, codes: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        """The phrases in order of their words: `head` holds the first two, `tail` the third."""
        parts = [codes >> shift & (1 << BITS) - 1 for shift in (2 * BITS, BITS, 0)]
        order = np.argsort(rank[parts[0]] << 2 * BITS | rank[parts[1]] << BITS | rank[parts[2]])
        one, two, three = (part[order] for part in parts)
        sizes = pc.binary_length(text).to_numpy()
        # Arrow strings of one batch may not pass 2 GB.
        ends = np.cumsum(sizes[one] + sizes[two] + sizes[three] + 16) // (SLICE * 4)
        for rows in np.split(np.arange(len(order)), np.flatnonzero(np.diff(ends)) + 1):
            first, second, third = (text.take(pa.array(part[rows])) for part in (one, two, three))
            pair = pc.binary_join_element_wise(first, second, pa.scalar(" ", pa.large_string()))
            head = pc.if_else(pa.array(two[rows] > 0), pair, first).cast(pa.string())
            tail = pc.if_else(pa.array(three[rows] > 0), third, None).cast(pa.string())
            lang = pa.array([self.lang]).take(pa.array(np.zeros(len(rows), "i8")))
            yield pa.RecordBatch.from_arrays([lang, head, tail, pa.array(counts[order[rows]])], ["lang", "head", "tail", "n"])


def _tokens(texts: list[str]) -> list[bytes]:
    """Words in lower case, with \n wherever a piece ends."""
    joined = "\n".join(texts).encode().translate(SIMPLER).replace(b"\n", b" \n ")
    return list(filter(None, joined.split(b" ")))


def _count_runs(batches: Iterator[pa.RecordBatch], pairs: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    tries: dict[str, PhraseTrie] = {}
    for batch in batches:
        rows = batch.to_pandas()
        part = rows["text"].str.len().cumsum() // SLICE
        for (lang, _), texts in rows["text"].groupby([rows["lang"], part]):
            trie = tries.setdefault(lang, PhraseTrie(lang, pairs))
            yield from trie.count(_tokens(texts.tolist()))
            if sum(t.root.size() for t in tries.values()) > HELD:
                yield from max(tries.values(), key=lambda t: t.root.size()).spill(HELD // 8)
    for trie in tries.values():
        yield from trie.spill(-1)


def count_phrases(docs: DataFrame, pairs: Broadcast | None = None) -> DataFrame:
    """(lang, head, tail, n): how often each word and pair occurs, the empty phrase counting all words; or, given the
    frequent pairs, each triple made of such.

    Tasks send sorted runs of phrases with their counts; runs meet in the
    partition of their first two words, so a frequent first word is spread out.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), whole_text().alias("text"))

    def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _count_runs(batches, pairs and np.unpackbits(pairs.value, bitorder="little").view(bool))

    runs = texts.mapInArrow(count_runs, RUNS).repartition("lang", "head")
    return runs.groupBy("lang", "head", "tail").agg(F.sum("n").alias("n"))


def pair_filter(pairs: DataFrame) -> np.ndarray:
    """Packed bits of the pairs (head: both words): a pair whose bit is not set is not among them."""

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = batch["head"].str.split(" ")
            bits = _bits(_hashes(words.str[0]), _hashes(words.str[1])).astype("i8")
            yield pd.DataFrame({"cell": bits >> 5, "value": 1 << (bits & 31)})

    found = pairs.select("head").mapInPandas(cells, "cell long, value long").groupBy("cell").agg(F.bit_or("value").alias("value"))
    found, packed = found.toPandas(), np.zeros(1 << FILTER - 5, "<u4")
    packed[found["cell"]] = found["value"]
    return packed.view("u1")


def _weakest_cuts(counts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Each candidate with the cut that binds its parts least: l and r count the parts, score is floor(10^6 a a / (l r))."""
    words = F.split("phrase", " ")
    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")
    join = lambda *part: F.array_join(F.slice("words", *part), " ")
    cuts = candidates.select("lang", "phrase", "a", words.alias("words")).select("*", cut).select(
        "lang", "phrase", "a", "k", join(F.lit(1), F.col("k")).alias("left"),
        join(F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    parts = lambda side, n: counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(n))
    cuts = cuts.join(parts("left", "l"), ["lang", "left"]).join(parts("right", "r"), ["lang", "right"])
    exact = "decimal(16,0)"
    score = F.expr(f"(cast(a as {exact}) * cast(a as {exact}) * 1000000BD) div (cast(l as {exact}) * cast(r as {exact}))")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _first(rows: DataFrame, top: int) -> DataFrame:
    """Rank the best `top` phrases of each language; 64 parts of a language are cut to that many first."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    rank = lambda *by: F.row_number().over(Window.partitionBy("lang", *by).orderBy(*order))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    rows = rows.withColumn("rank", rank("part")).where(F.col("rank") <= top)
    return rows.withColumn("rank", rank().cast("long")).where(F.col("rank") <= top)


def find_collocations(docs: DataFrame, least: int = 10, share: int = 50, top: int = 2000) -> DataFrame:
    """The `top` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Phrases have two or three words within a piece of text and occur `least`
    times.  One that occurs mostly (`share` percent) inside a longer one is left
    out.  n counts the words of the language; a null language is `und`, a null
    text is empty, and repeated rows count each.  Counts are exact: a triple is
    as frequent as its pairs at most, so only triples of frequent pairs are counted.
    """
    counts = settle(count_phrases(docs).where((F.col("n") >= least) | (F.col("head") == "")))
    pairs = docs.sparkSession.sparkContext.broadcast(pair_filter(counts.where(F.contains("head", F.lit(" ")))))
    triples = settle(count_phrases(docs, pairs).where(F.col("n") >= least))
    phrase = F.concat_ws(" ", "head", "tail").alias("phrase")
    counts = counts.unionByName(triples).select("lang", phrase, F.col("n").alias("a"))
    size = F.size(F.split("phrase", " "))
    candidates = counts.where(size > 1)
    words = F.split("phrase", " ")
    inner = F.explode(F.array(*(F.array_join(F.slice(words, i, 2), " ") for i in (1, 2)))).alias("phrase")
    longer = candidates.where(size == 3).select("lang", "a", inner).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    candidates = candidates.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < share * F.col("a")))
    totals = counts.where("phrase = ''").select("lang", F.col("a").alias("n"))
    return _first(_weakest_cuts(counts, candidates), top).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
