"""Exact de-duplication against an index of known texts: a minimal perfect hash over their digests."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.llm.corpus import NO_ID, keep_rows, settle, whole_text

#: Digests in a shard of the index, on average.
SHARD_ROWS = 50_000
INDEX = "shard long, widths binary, bits binary, digests binary, winners binary, counts binary"
GROUPS = "digest binary, keep_id long, group_size long"


def text_digest() -> Column:
    return F.unhex(F.sha2(whole_text(), 256))


def _words(digests: np.ndarray) -> np.ndarray:
    """Four 64-bit words of each 32-byte digest."""
    return digests.view("<u8").reshape(-1, 4)


def _place(words: np.ndarray, level: int, width: int) -> np.ndarray:
    """Each digest's bit on a level: every level mixes the words anew."""
    odd = np.uint64((0x9E3779B97F4A7C15 * (2 * level + 1)) % 2**64)
    mixed = (words[:, level % 4] ^ (words[:, (level + 1) % 4] >> np.uint64(7))) * odd
    return (mixed ^ (mixed >> np.uint64(32))) % np.uint64(width)


def perfect_hash(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Widths and bits of the levels, and the slot of each of the distinct digests.

    On each level the digests that have a bit to themselves settle there; the
    others go on to the next.  A digest's slot is the number of set bits before
    its own, so n digests fill the slots 0 to n - 1 without gaps.
    """
    words, left = _words(digests), np.arange(len(digests))
    widths, levels, at, start = [], [], np.zeros(len(digests), np.int64), 0
    while len(left):
        if len(widths) == 256:
            raise ValueError("the digests are not distinct")
        width = 2 * len(left)
        place = _place(words[left], len(widths), width).astype(np.int64)
        alone = np.bincount(place, minlength=width) == 1
        settled = alone[place]
        at[left[settled]] = start + place[settled]
        widths.append(width)
        levels.append(alone)
        left, start = left[~settled], start + width
    bits = np.concatenate(levels) if levels else np.zeros(0, bool)
    return np.array(widths, np.int64), bits, (np.cumsum(bits) - 1)[at] if len(digests) else at


def find_slots(widths: np.ndarray, bits: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """The slot where each digest would be if the index knew it; -1 where no level has its bit."""
    words, left, start = _words(digests), np.arange(len(digests)), 0
    rank, slots = np.cumsum(bits) - 1, np.full(len(digests), -1)
    for level, width in enumerate(widths):
        place = start + _place(words[left], level, int(width)).astype(np.int64)
        found = bits[place]
        slots[left[found]] = rank[place[found]]
        left, start = left[~found], start + width
    return slots


def _digests(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), "u1").reshape(-1, 32)


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    digests = _digests(rows["digest"])
    widths, bits, slots = perfect_hash(digests)
    order = np.argsort(slots)
    columns = (widths, np.packbits(bits), digests[order], rows["keep_id"].to_numpy("i8")[order],
               rows["group_size"].to_numpy("i8")[order])
    return pd.DataFrame([[int(rows["shard"].iloc[0]), *(x.tobytes() for x in columns)]],
                        columns=["shard", "widths", "bits", "digests", "winners", "counts"])


def _merge(new: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    """Known groups with what the new rows add to them, then the new groups that the index doesn't know."""
    if index.empty:
        return new[["digest", "keep_id", "group_size"]]
    entry = index.iloc[0]
    widths = np.frombuffer(entry["widths"], "i8")
    bits = np.unpackbits(np.frombuffer(entry["bits"], "u1"), count=int(widths.sum())).astype(bool)
    known = np.frombuffer(entry["digests"], "u1").reshape(-1, 32)
    winners, counts = (np.frombuffer(entry[c], "i8").copy() for c in ("winners", "counts"))
    fresh = new.iloc[:0]
    if len(new):
        digests = _digests(new["digest"])
        slots = find_slots(widths, bits, digests)
        member = (slots >= 0) & (known[slots] == digests).all(axis=1)
        into = slots[member]
        winners[into] = np.maximum(winners[into], new["keep_id"].to_numpy("i8")[member])
        counts[into] += new["group_size"].to_numpy("i8")[member]
        fresh = new[~member]
    old = pd.DataFrame({"digest": [x.tobytes() for x in known], "keep_id": winners, "group_size": counts})
    return pd.concat([old, fresh[["digest", "keep_id", "group_size"]]])


def _sharded(groups: DataFrame, shards: int) -> DataFrame:
    return groups.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)))


def build_index(groups: DataFrame, shards: int) -> DataFrame:
    """The index of known texts, one row a shard: the hash levels, then per slot the full digest, the id that stays
    and the number of rows.  It can be written as a table and merged with later arrivals."""
    return _sharded(groups, shards).groupBy("shard").applyInPandas(_build, INDEX)


def merge_groups(new: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """All groups of equal texts after an arrival: members join their slot's group, the rest group on their own."""
    left, right = _sharded(new, shards).groupBy("shard"), index.groupBy("shard")
    return left.cogroup(right).applyInPandas(_merge, GROUPS)


def _grouped(texts: DataFrame) -> DataFrame:
    return texts.groupBy("digest").agg(F.max("id").alias("keep_id"), F.sum("n").alias("group_size"))


def equal_texts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct (digest, id, n) rows of the documents, and their groups (digest, keep_id, group_size).

    The documents count as two arrivals: those with ids in the lower half of
    the range are the history that is indexed, the others are looked up in it.
    Rows are reduced to one a text before they are dealt out by digest, so
    texts with many copies load no task.
    """
    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    texts = settle(docs.select(text_digest().alias("digest"), ids.alias("id"))
                   .groupBy("digest", "id").agg(F.count("*").alias("n")))
    span = texts.where(F.col("id") != NO_ID).agg(F.min("id"), F.max("id"), F.count("*")).first()
    middle = (span[0] + span[1]) // 2 if span[2] else 0
    shards = 1 + span[2] // SHARD_ROWS
    index = build_index(_grouped(texts.where(F.col("id") <= middle)), shards)
    return texts, merge_groups(_grouped(texts.where(F.col("id") > middle)), index, shards)


def label_repeats(docs: DataFrame) -> DataFrame:
    """One row a document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when all their characters are; a null text is an empty
    one.  The largest doc_id of a group stays (a null id only if there is no
    other), and one row of it if that row repeats.
    """
    texts, groups = equal_texts(docs)
    copy = F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("copy")
    known = lambda c: F.when(F.col(c) != NO_ID, F.col(c))
    return (texts.join(groups, "digest").select("*", copy)
            .select(known("id").alias("doc_id"), known("keep_id").alias("keep_id"), "group_size",
                    ((F.col("id") == F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_repeats(docs: DataFrame) -> DataFrame:
    """The documents without those whose text another one repeats; columns stay as they are."""
    _, groups = equal_texts(docs)
    keys = {"digest": text_digest(), "id": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))}
    return keep_rows(docs, keys, groups.withColumnRenamed("keep_id", "id"))
