"""Near-duplicate documents by SimHash fingerprints, searched in BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.llm.components import connected_components
from leadlens.llm.corpus import keep_rows, settle, whole_text

#: The bits of each byte value, from the highest.
BYTE_BITS = np.unpackbits(np.arange(256, dtype="u1")[:, None], axis=1).astype(np.int64)
#: Fingerprints searched at a time.
CHUNK = 200_000
#: Frontier rows that a search may hold before it splits its queries.
FRONTIER = 4_000_000
#: Fingerprints in a shard beyond which it is split, and how often parts are split again.
CROWDED, SPLITS = 20_000, 3


def simhash(text: str, size: int, seed: int = 42) -> int:
    """64-bit SimHash of the shingles of `size` words: a bit is set if over half of the hashes have it.

    A-Z are lower-cased and words joined by one space.  Fewer words than a
    shingle takes make one shingle; no words give 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    first = [0, *ends.tolist()]
    size = min(size, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b - 1], seed) for a, b in zip(first, first[size:])], dtype=">u8")
    counts = np.zeros((8, 256), np.int64)
    for part in range(0, len(hashes), 1 << 20):
        octets = hashes[part:part + (1 << 20)].view("u1").reshape(-1, 8) + np.arange(0, 2048, 256)
        counts += np.bincount(octets.ravel(), minlength=2048).reshape(8, 256)
    bits = (counts @ BYTE_BITS).ravel() * 2 > len(hashes)
    return int(np.packbits(bits).view(">i8")[0])


def fingerprint(text: Column, size: int) -> Column:
    """The SimHash as a signed long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, size) for t in texts], dtype="int64")

    return of(text)


def grow_trees(shard: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One BK-tree for each shard: the root of each row, and the edges as sorted keys and children.

    Rows are sorted by shard and distinct in it.  A child hangs from its parent
    by their distance; an edge's key is 65 * parent + distance.  All rows go
    down one level at a time: the first to come by an edge becomes its child.
    """
    root = np.searchsorted(shard, shard)
    at, falling = root.copy(), np.flatnonzero(root != np.arange(len(shard)))
    keys, children = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while len(falling):
        key = at[falling] * 65 + np.bitwise_count(prints[falling] ^ prints[at[falling]])
        edge, first, which = np.unique(key, return_index=True, return_inverse=True)
        keys.append(edge)
        children.append(falling[first])
        at[falling] = falling[first][which]
        falling = falling[at[falling] != falling]
    key, child = np.concatenate(keys), np.concatenate(children)
    order = np.argsort(key)
    return root, key[order], child[order]


def search_trees(prints: np.ndarray, trees: tuple[np.ndarray, np.ndarray, np.ndarray],
                 radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (earlier row, later row) at most `radius` bits apart.

    A row enters its tree at the root.  From a node at distance d, only edges
    from d - radius to d + radius can lead to a match.
    """
    root, keys, children = trees
    todo = [(np.arange(len(prints)), root)]
    while todo:
        row, node = todo.pop()
        if len(row) > FRONTIER:
            half = len(row) // 2
            todo += [(row[:half], node[:half]), (row[half:], node[half:])]
            continue
        apart = np.bitwise_count(prints[row] ^ prints[node]).astype(np.int64)
        near = (apart <= radius) & (node < row)
        if near.any():
            yield node[near], row[near]
        low = np.searchsorted(keys, node * 65 + np.maximum(apart - radius, 0))
        many = np.searchsorted(keys, node * 65 + np.minimum(apart + radius, 64), "right") - low
        if total := int(many.sum()):
            edge = np.arange(total) - np.repeat(np.cumsum(many) - many - low, many)
            row, node = np.repeat(row, many), children[edge]
            ahead = node < row  # a subtree's rows all come after its top
            todo.append((row[ahead], node[ahead]))


def join_rows(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking a and b: every row gets the smallest row that it reaches."""
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label = label[label]
        open_ = label[a] != label[b]
        a, b = a[open_], b[open_]
    return label


def link_shards(radius: int):
    """Function for mapInPandas over rows (shard, fingerprint) sorted by shard: links that join what is near."""

    def linked(shard: np.ndarray, prints: np.ndarray) -> pd.DataFrame:
        same = shard[1:] == shard[:-1]
        company = np.r_[False, same] | np.r_[same, False]
        shard, prints = shard[company], prints[company]
        label = np.arange(len(prints))
        for a, b in search_trees(prints, grow_trees(shard, prints), radius):
            label = join_rows(label, a, b)
        moved = label != np.arange(len(label))
        return pd.DataFrame({"a": prints[label[moved]], "b": prints[moved]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows = [], 0
        for batch in batches:
            if not len(batch):
                continue
            held.append(batch.to_numpy("i8"))
            rows += len(batch)
            if rows >= CHUNK and held[0][0, 0] != held[-1][-1, 0]:
                every = np.concatenate(held)
                cut = np.searchsorted(every[:, 0], every[-1, 0])  # the last shard may go on
                yield linked(every[:cut, 0], every[:cut, 1])
                held, rows = [every[cut:]], len(every) - cut
        if held:
            every = np.concatenate(held)
            yield linked(every[:, 0], every[:, 1])

    return run


def shard_keys(column: str, radius: int, blocks: int) -> Column:
    """Shards of a fingerprint: each choice of `blocks` - `radius` of its blocks, with their bits.

    Two fingerprints with at most `radius` differing bits agree in that many
    blocks at least, and so meet in a shard.
    """
    edges = [64 * i // blocks for i in range(blocks + 1)]
    keys = []
    for n, chosen in enumerate(combinations(range(blocks), blocks - radius)):
        key = F.lit(n).cast("long")
        for i in chosen:
            width = edges[i + 1] - edges[i]
            key = F.shiftleft(key, width).bitwiseOR(
                F.shiftrightunsigned(column, edges[i]).bitwiseAND(F.lit((1 << width) - 1)))
        keys.append(key)
    return F.array(*keys)


def part_keys(radius: int, level: int) -> Column:
    """Parts of a shard that a fingerprint falls into: one for each of `radius` + 1 sets of bits.

    Two fingerprints with at most `radius` differing bits agree in one of the
    sets, and so meet in a part.  A set's bits are spread out, as crowded
    fingerprints may differ in a few neighbouring bits alone; each level has
    other sets.
    """
    sets = radius + 1
    masks = [sum(1 << bit for bit in range(64) if bit // sets**level % sets == n) for n in range(sets)]
    signed = [m - 2**64 if m >> 63 else m for m in masks]
    return F.array(*(F.xxhash64("shard", F.lit(level), F.lit(n), F.col("fingerprint").bitwiseAND(F.lit(m)))
                     for n, m in enumerate(signed)))


def split_crowded(shards: DataFrame, radius: int, most: int) -> DataFrame:
    """The rows (shard, fingerprint) with shards of more than `most` rows split into parts that keep every link."""
    done = []
    for level in range(SPLITS):
        crowded = settle(shards.groupBy("shard").count().where(F.col("count") > most).select("shard"))
        if crowded.isEmpty():
            break
        done.append(shards.join(crowded, "shard", "left_anti"))
        parts = shards.join(crowded, "shard", "left_semi").select(
            F.explode(part_keys(radius, level)).alias("shard"), "fingerprint")
        shards = settle(parts)
    for rows in done:
        shards = shards.unionByName(rows)
    return shards


def near_fingerprints(prints: DataFrame, radius: int, most: int = CROWDED) -> DataFrame:
    """(fingerprint, root) of the distinct fingerprints that have others within the radius, links followed on.

    The number of blocks grows with the number of fingerprints, so that shards
    stay small, and shards of more than `most` fingerprints are split; every
    choice finds the same links.
    """
    count = prints.count()
    blocks = radius + (1 if count < 1 << 21 else 2 if count < 1 << 28 else 3)
    shards = prints.select(F.explode(shard_keys("fingerprint", radius, blocks)).alias("shard"), "fingerprint")
    if count > most:
        shards = split_crowded(shards, radius, most)
    links = (shards.repartition("shard").sortWithinPartitions("shard", "fingerprint")
             .mapInPandas(link_shards(radius), "a long, b long"))
    return connected_components(links).withColumnRenamed("node", "fingerprint")


def _components(docs: DataFrame, size: int, radius: int) -> tuple[DataFrame, DataFrame]:
    """(doc_id, body, fingerprint) of each document and (fingerprint, component_id, first) of each fingerprint."""
    rows = settle(docs.select("doc_id", F.xxhash64(whole_text()).alias("body"),
                              fingerprint(whole_text(), size).alias("fingerprint")))
    smallest = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "body")))
    groups = rows.groupBy("fingerprint").agg(smallest.alias("first"), F.min("body").alias("any"))
    roots = near_fingerprints(groups.select("fingerprint"), radius)
    members = groups.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    tops = members.groupBy("root").agg(F.min("first").alias("first"), F.min("any").alias("any"))
    first = F.coalesce("first", F.struct(F.lit(None).cast("long").alias("doc_id"), F.col("any").alias("body")))
    return rows, members.select("fingerprint", "root").join(tops.select("root", first.alias("first")), "root")


def near_duplicates(docs: DataFrame, size: int = 3, radius: int = 3) -> DataFrame:
    """One row a document: doc_id, fingerprint (hex), component_id.

    Fingerprints with at most `radius` differing bits are linked; the component
    is named by the smallest doc_id that links lead to.  A null text counts as
    empty and has the fingerprint 0, which links like any other.  Rows that
    repeat stay.
    """
    rows, groups = _components(docs, size, radius)
    return rows.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, size: int = 3, radius: int = 3) -> DataFrame:
    """The document with the smallest doc_id of each component; columns stay as they are."""
    _, groups = _components(docs, size, radius)
    body, mark = F.xxhash64(whole_text()), lambda i, b: F.xxhash64(F.coalesce(i.cast("string"), F.lit("")), b)
    keep = groups.select(F.col("first.body").alias("body"), mark(F.col("first.doc_id"), F.col("first.body")).alias("mark"))
    return keep_rows(docs, {"body": body, "mark": mark(F.col("doc_id"), body)}, keep.distinct())
