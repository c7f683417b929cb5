"""Find benchmark items inside documents, edited ones too.

A window of words is embedded by a random walk: at step j the walk reads the
word under it and moves on or stays, as bit j of that word's hash says.  Equal
words at equal steps keep two walks together, so a few edits change few
coordinates of the embedding, and edit distance becomes Hamming distance.
Sampled coordinates then serve as search keys, and several samples reach the
recall.  Every match is verified by its edit distance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.corpus import NO_ID, settle, whole_text

#: Items with fewer words leave no room for edits and are searched for as they stand.
LEAST_WORDS = 5
#: Words embedded at a time.
CHUNK = 1 << 18
#: Bits for each key in the filter that tasks get, and its bound: 64 MB.
BITS_PER_KEY, MOST_BITS = 64, 1 << 29
#: Keys that a filter of that size tells apart well; more are looked up in several passes.
MOST_KEYS = MOST_BITS // 8
#: Bytes of the filter that one task puts together.
PAGE = 1 << 13
APART = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
#: Characters of scripts without spaces between words (Thai to Khmer, kana, Han), each taken for a word, and their marks.
UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff"
                      "\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff])")
WIDE_MARKS = re.compile("[\u3000-\u3004\u3008-\u303f\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")


@dataclass(frozen=True)
class Sampling:
    """Windows that start at every `stride`-th word; each of `repeats` walks of `steps` steps gives a key.

    A key takes the first coordinate and three others, of which `gap` steps lie between neighbours.
    """

    stride: int
    steps: int
    repeats: int
    least: int
    gap: int

    def coordinates(self, repeat: int) -> list[int]:
        rng = np.random.default_rng(1000 * self.steps + repeat)
        return [0, *sorted(rng.choice(np.arange(2, self.steps, self.gap), 3, replace=False).tolist())]


#: By the words that an item has at least.  The shorter it is, the fewer words in a row stay free of edits.
LONG, MEDIUM, SHORT = KINDS = Sampling(4, 18, 6, 17, 3), Sampling(2, 14, 6, 12, 3), Sampling(1, 6, 4, LEAST_WORDS, 1)


def to_words(text: str) -> list[bytes]:
    """Lower-cased runs of letters and digits; single characters where a script has no spaces."""
    if not text.isascii() and UNSPACED.search(text):
        text = UNSPACED.sub(r" \1 ", WIDE_MARKS.sub(" ", text))
    return text.lower().encode("utf-8", "surrogatepass").translate(APART).split()


def _mix(x: np.ndarray, salt: int) -> np.ndarray:
    x = (x + np.uint64(salt * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def window_keys(words: np.ndarray, starts: np.ndarray, how: Sampling) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each repeat, the key of the window at each start and the last word that it read.

    Words past the end read as the last one.
    """
    last = len(words) - 1
    for repeat in range(how.repeats):
        moves, sampled = _mix(words, repeat + 1), how.coordinates(repeat)
        at, key = starts.copy(), np.full(len(starts), how.steps * 100 + repeat, np.uint64)
        for step in range(sampled[-1] + 1):
            if step in sampled:
                key = (key ^ words[at]) * np.uint64(0xD6E8FEB86659FD93)
                key ^= key >> np.uint64(32)
            at += ((moves[at] >> np.uint64(step)) & np.uint64(1)).astype(at.dtype)
            np.minimum(at, last, out=at)
        yield key, at


def sequence_keys(words: np.ndarray, size: int) -> np.ndarray:
    """A key for each `size` words in a row."""
    count = max(0, len(words) - size + 1)
    key = np.full(count, size, np.uint64)
    for i in range(size):
        key = (key ^ words[i:i + count]) * np.uint64(0xD6E8FEB86659FD93)
        key ^= key >> np.uint64(32)
    return key


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, words), np.uint64, len(words))


def _item_sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.assign(size=[len(to_words(text)) for text in batch["text"]])


def _item_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for item, text in zip(batch["item"], batch["text"]):
            words = to_words(text)
            if len(words) < LEAST_WORDS:
                keys = [sequence_keys(_hashes(words), len(words))]
            else:
                hashes = np.append(_hashes(words), np.uint64(0))
                how = next(kind for kind in KINDS if len(words) >= kind.least)
                starts = np.arange(len(words), dtype=np.int32)
                keys = [key[at < len(words)] for key, at in window_keys(hashes, starts, how)]
            yield pd.DataFrame({"key": np.unique(np.concatenate(keys)).view("i8"), "item": item})


def _pages(rows: pd.DataFrame) -> pd.DataFrame:
    page = np.zeros(PAGE, "u1")
    page[rows["at"].to_numpy("i8") % PAGE] = rows["value"].to_numpy("u1")
    return pd.DataFrame({"page": rows["page"].iloc[:1], "octets": [page.tobytes()]})


class KeyFilter:
    """A Bloom filter over the items' keys: bounded, and passes every key that is there.

    Tasks put its pages together, so the driver gets one row a page.
    """

    def __init__(self, keys: DataFrame, count: int):
        self.size = 1 << int(min(max(BITS_PER_KEY * count, 8 * PAGE), MOST_BITS) - 1).bit_length()
        probe = F.explode(F.array(*(F.shiftrightunsigned("key", 11 * i).bitwiseAND(F.lit(self.size - 1))
                                    for i in range(3)))).alias("bit")
        octets = (keys.select(probe).groupBy(F.shiftright("bit", 3).alias("at"))
                  .agg(F.bit_or(F.expr("shiftleft(1, cast(bit & 7 as int))")).alias("value")))
        pages = (octets.withColumn("page", F.floor(F.col("at") / PAGE)).groupBy("page")
                 .applyInPandas(_pages, "page long, octets binary"))
        self.octets = np.zeros(self.size // 8, "u1")
        for page, content in pages.toLocalIterator():
            self.octets[page * PAGE:(page + 1) * PAGE] = np.frombuffer(content, "u1")

    def passed(self, keys: np.ndarray) -> np.ndarray:
        """Positions of the keys that may be there."""
        left = np.arange(len(keys))
        for i in range(3):
            bit = (keys[left] >> np.uint64(11 * i)) & np.uint64(self.size - 1)
            left = left[(self.octets[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype("u1")) & 1 == 1]
        return left


def find_regions(filter_: KeyFilter, kinds: list[Sampling], sizes: list[int], reach: int):
    """Function for mapInPandas over (id, mark, text): stretches of text around windows whose keys pass the filter.

    `sizes` are the lengths of the items that are searched for as they stand.
    Hits less than `reach` words apart share a stretch, which goes on for `reach` words to either side.
    """

    def regions(docs: list[tuple], words: list[bytes], ends: list[int]) -> Iterator[tuple]:
        hashes, found = np.append(_hashes(words), np.uint64(0)), []
        for how in kinds:
            starts = np.arange(0, len(words), how.stride, dtype=np.int32)
            for key, _ in window_keys(hashes, starts, how):
                hit = filter_.passed(key)
                found.append((starts[hit], key[hit]))
        for size in sizes:
            key = sequence_keys(hashes[:-1], size)
            hit = filter_.passed(key)
            found.append((hit, key[hit]))
        at, key = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(at, kind="stable")
        at, key = at[order], key[order]
        owner = np.searchsorted(ends, at, "right")
        cuts = np.flatnonzero((np.diff(owner) > 0) | (np.diff(at) > reach)) + 1
        for lot in np.split(np.arange(len(at)), cuts):
            if len(lot):
                doc = owner[lot[0]]
                begin = ends[doc - 1] if doc else 0
                first, past = max(begin, at[lot[0]] - reach), min(ends[doc], at[lot[-1]] + reach)
                yield *docs[doc], int(first - begin), b" ".join(words[first:past]), np.unique(key[lot]).view("i8")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, docs, words, ends = [], [], [], []
            for doc, mark, text in zip(batch["id"], batch["mark"], batch["text"]):
                if own := to_words(text):
                    docs.append((doc, mark))
                    words += own
                    ends.append(len(words))
                if len(words) >= CHUNK:
                    rows += regions(docs, words, ends)
                    docs, words, ends = [], [], []
            if words:
                rows += regions(docs, words, ends)
            yield pd.DataFrame(rows, columns=["id", "mark", "first", "passage", "keys"])

    return run


def nearest_passage(item: list[bytes], passage: list[bytes]) -> tuple[int, int]:
    """Fewest word edits that turn some part of the passage into the item, and where that part ends."""
    number = {w: i for i, w in enumerate(set(item))}
    text = np.array([number.get(w, -1) for w in passage], np.int64)
    across = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for i, word in enumerate(item, 1):
        below = np.minimum(row[1:] + 1, row[:-1] + (text != number[word]))
        row = np.minimum.accumulate(np.append(i, below) - across) + across
    end = int(row.argmin())
    return int(row[end]), end


def _verify(share: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row in batch.itertuples():
                item, passage = to_words(row.text), row.passage.encode().split()
                there, most = set(passage), share * len(item)
                if sum(w not in there for w in item) > most:  # each of these costs an edit
                    continue
                edits, end = nearest_passage(item, passage)
                if edits <= most:
                    rows.append((row.id, row.mark, row.item, row.item_id, edits, len(item), row.first + end))
            yield pd.DataFrame(rows, columns=["id", "mark", "item", "item_id", "edits", "item_words", "end_word"])

    return run


def find_leaks(docs: DataFrame, items: DataFrame, share: float = 0.2) -> DataFrame:
    """(id, mark, item_id, edits, item_words, end_word): items of which a document holds a near copy.

    A copy has at most `share` of the item's words edited, and none in items of
    under five words; the best one of each document counts.  `mark` identifies
    the document's row.  Null texts count as empty, repeated items as one if
    their id and text repeat.  Items without an id count one by one.
    """
    ids = F.coalesce(F.col("item_id").cast("long"), F.lit(NO_ID))
    items = items.select(F.xxhash64(ids, whole_text()).alias("item"), ids.alias("item_id"), whole_text().alias("text")).distinct()
    items = settle(items.mapInPandas(_item_sizes, "item long, item_id long, text string, size long").where("size > 0"))
    keys = settle(items.mapInPandas(_item_keys, "key long, item long"))
    size = F.col("size")
    longest, shortest, sizes = items.agg(F.max(size), F.min(F.when(size >= LEAST_WORDS, size)),
                                         F.collect_set(F.when(size < LEAST_WORDS, size))).first()
    reach = int((longest or 0) * (1 + share)) + LONG.steps
    kinds = [LONG, *(kind for kind, longer in ((MEDIUM, LONG), (SHORT, MEDIUM)) if (shortest or 0) < longer.least)]
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), row_mark().alias("mark"),
                       whole_text().alias("text"))
    count = keys.count()
    passes = max(1, -(-count // MOST_KEYS))
    lots = [keys.where(F.pmod("key", F.lit(passes)) == i) for i in range(passes)]
    regions = settle(reduce(DataFrame.unionByName, (
        rows.mapInPandas(find_regions(KeyFilter(lot, count // passes), kinds, sizes, reach),
                         "id long, mark long, first long, passage string, keys array<long>") for lot in lots)))
    hits = regions.select("mark", "first", F.length("passage").alias("length"), F.explode("keys").alias("key")).join(keys, "key")
    pairs = hits.select("mark", "first", "length", "item").distinct()
    stretches = regions.drop("keys").withColumn("length", F.length("passage")).distinct()
    found = (pairs.join(stretches, ["mark", "first", "length"]).join(items, "item")
             .mapInPandas(_verify(share), "id long, mark long, item long, item_id long, edits long, item_words long, end_word long"))
    best = F.min(F.struct("edits", "end_word", "item_words")).alias("best")
    nameless = F.when(F.col("item_id") == NO_ID, F.col("item")).alias("nameless")
    return (found.groupBy("id", "mark", "item_id", nameless).agg(best)
            .select("id", "mark", F.when(F.col("item_id") != NO_ID, F.col("item_id")).alias("item_id"),
                    "best.edits", "best.item_words", "best.end_word"))


def row_mark():
    return F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), whole_text())


def benchmark_leaks(docs: DataFrame, items: DataFrame, share: float = 0.2) -> DataFrame:
    """Contaminated documents and the items they hold: doc_id, item_id, edits, item_words, end_word."""
    return find_leaks(docs, items, share).select(F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id"), "item_id",
                                                 "edits", "item_words", "end_word")


def drop_leaks(docs: DataFrame, items: DataFrame, share: float = 0.2) -> DataFrame:
    """The documents that hold no near copy of an item; columns stay as they are."""
    marks = find_leaks(docs, items, share).select("mark").distinct()
    return (docs.select(F.struct("*").alias("row"), row_mark().alias("mark")).join(marks, "mark", "left_anti")
            .select("row.*"))
