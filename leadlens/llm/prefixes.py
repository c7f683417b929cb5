"""Prefix trie of conversations: which opening turns they share, and what computing shared turns once would save."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.llm.corpus import settle, whole_text

#: Turns in a block: each becomes a column of the rollup.
WIDTH = 4
EMPTY = hashlib.sha256(b"").hexdigest()


def turn_id() -> Column:
    """96 bits of hash over role and text, then the text's length in the last 32 bits."""
    role, text = whole_text("role"), whole_text()
    high = F.shiftleft(F.xxhash64(text, role), 32)
    return F.struct(F.xxhash64(role, text).alias("a"), high.bitwiseOR(F.length(text).cast("long")).alias("b"))


def _key(turn: Column, depth: Column) -> Column:
    """What a turn adds to the key of its node: the key is the XOR over all turns on the way from the root."""
    return F.struct(F.xxhash64(depth, turn["a"], turn["b"]).alias("a"), F.xxhash64(turn["b"], depth, turn["a"]).alias("b"))


def _xor(left: Column, right: Column) -> Column:
    return F.struct(*(left[c].bitwiseXOR(F.coalesce(right[c], F.lit(0).cast("long"))).alias(c) for c in "ab"))


def number_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, place, turn): turns in order, from place 1; place 0 is the root.

    Turns without a number come first; equal numbers are ordered by a hash of
    role and text, so repeated rows are further turns and reruns agree.  A null
    role or text counts as empty, and rows without a conv_id are left out.
    """
    turns = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", turn_id().alias("id"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "id"))
    return turns.select("conv_id", place.alias("place"), F.col("id").alias("turn"))


def with_root(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Start every conversation at the root, a turn of zeros; those without turns too."""
    root = F.struct(*(F.lit(0).cast("long").alias(c) for c in "ab"))
    return turns.unionByName(conversations.select("conv_id", F.lit(0).alias("place"), root.alias("turn")))


def _blocks(turns: DataFrame) -> DataFrame:
    """One row for each conversation and WIDTH turns: t0, t1, ..., the node before them, and where the conversation ends."""
    depth = F.row_number().over(Window.partitionBy("conv_id").orderBy("place")) - 1
    placed = turns.select("conv_id", "turn", depth.alias("depth")).withColumn("key", _key(F.col("turn"), F.col("depth")))
    on_the_way = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    so_far = F.struct(*(F.bit_xor(F.col("key")[c]).over(on_the_way).alias(c) for c in "ab"))
    placed = placed.withColumn("node", so_far).withColumn("block", F.floor(F.col("depth") / WIDTH).cast("int"))
    row = F.sort_array(F.collect_list(F.struct("depth", "turn", "key", "node"))).alias("row")
    blocks = placed.groupBy("conv_id", "block").agg(row)
    longest = F.max("block").over(Window.partitionBy("conv_id")) == F.col("block")
    before = _xor(F.col("row")[0]["node"], F.col("row")[0]["key"])
    end = F.when(longest, F.element_at("row", -1))
    return blocks.select("conv_id", "block", before.alias("before"), end["node"].alias("end"), end["depth"].alias("turns"),
                         *(F.get("row", F.lit(i))["turn"].alias(f"t{i}") for i in range(WIDTH)))


def _rollup(blocks: DataFrame, measures: str) -> DataFrame:
    """Aggregate the members of every prefix: one row a node, with its key, its parent's key and its last turn.

    grouping_id() has a bit for each turn that is rolled up.  A prefix longer
    than its conversation ends in a null turn and is no node.
    """
    names = [f"t{i}" for i in range(WIDTH)]
    rolled = blocks.sparkSession.sql(
        f"SELECT block, before, {', '.join(names)}, {WIDTH - 1} - bit_count(grouping_id()) AS slot, {measures} "
        f"FROM {{blocks}} GROUP BY block, before, ROLLUP ({', '.join(names)})", blocks=blocks)
    last = F.get(F.array(*names), F.col("slot"))
    rolled = rolled.where("slot >= 0").withColumn("last", last).where("last IS NOT NULL")
    parent, start = F.col("before"), F.col("block") * WIDTH
    for i, name in enumerate(names):
        parent = F.when(F.col("slot") > i, _xor(parent, _key(F.col(name), start + i))).otherwise(parent)
    depth = start + F.col("slot")
    rolled = rolled.withColumn("depth", depth).withColumn("parent", parent)
    return rolled.withColumn("node", _xor(F.col("parent"), _key(F.col("last"), F.col("depth")))).drop(
        "block", "before", "slot", *names)


def _hash_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 over the ids of each node, which arrive in order; only the running hash is held."""
    node, digest = None, None
    for batch in batches:
        done = []
        for (a, b), ids in batch.groupby(["a", "b"], sort=False)["conv_id"]:
            text = ",".join(map(str, ids)).encode()
            if (a, b) == node:
                digest.update(b"," + text)
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (a, b), hashlib.sha256(text)
        yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=["a", "b", "ends_sha256"])


def _ends(blocks: DataFrame, shared: DataFrame) -> DataFrame:
    """(node, ends_sha256) of the shared nodes where conversations end."""
    ends = blocks.where("end IS NOT NULL").select(F.col("end").alias("node"), "conv_id")
    ends = ends.join(shared.select("node"), "node", "left_semi").select("node.a", "node.b", "conv_id")
    hashed = ends.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id").mapInPandas(
        _hash_runs, "a long, b long, ends_sha256 string")
    return hashed.select(F.struct("a", "b").alias("node"), "ends_sha256")


def _below(blocks: DataFrame, shared: DataFrame) -> DataFrame:
    """(node, leaves, saved) summed over the subtree of each shared node.

    A node belongs to its smallest member, so a member owns one stretch of its
    own path.  The stretches of all members of a node make up its subtree, but
    for the part that the node's own owner has above it.
    """
    down = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    owned = shared.select("node", "conv_id", *(
        F.sum(c).over(window).alias(name) for c in ("leaf", "saving")
        for window, name in ((down, c), (Window.partitionBy("conv_id"), f"all_{c}"))))
    owners = shared.groupBy("conv_id").agg(F.sum("leaf").alias("leaf"), F.sum("saving").alias("saving"))
    members = _rollup(blocks.join(owners, "conv_id"), "sum(leaf) AS leaves, sum(saving) AS saved")
    return owned.join(members.select("node", "leaves", "saved"), "node").select(
        "node", (F.col("leaves") - F.col("all_leaf") + F.col("leaf")).alias("leaves"),
        (F.col("saved") - F.col("all_saving") + F.col("saving")).alias("saved"))


def build_trie(turns: DataFrame) -> DataFrame:
    """One row a node of the trie over (conv_id, place, turn) rows: each distinct sequence of opening turns.

    Returns conv_id (the smallest member), depth, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens and ends_sha256.  Members are the
    conversations that start with the node's turns.  No conversations give no
    nodes; a conversation without turns belongs to the root alone.

    Nodes with one member need no further look: the rest of its conversation is
    a plain chain.  Only shared nodes are joined, and their subtrees summed.
    """
    blocks = settle(_blocks(turns))
    nodes = settle(_rollup(blocks, "min(conv_id) AS conv_id, count(*) AS n_convs, max(turns) AS turns"))
    shared = nodes.where("n_convs > 1")
    parents = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("owner"))
    nodes = nodes.join(parents, "parent", "left")
    children = nodes.where("owner IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("children"), F.sum("n_convs").alias("going_on"))
    # Leaves are counted as members less those that end at shared nodes, plus one for each childless shared node.
    children_or_none = F.coalesce("children", F.lit(0))
    length = F.col("last.b").bitwiseAND(F.lit(2**32 - 1))
    shared = settle(shared.join(children, "node", "left").select(
        "node", "conv_id", "depth", children_or_none.alias("children"),
        (F.when(children_or_none == 0, 1).otherwise(0) - F.col("n_convs") + F.coalesce("going_on", F.lit(0))).alias("leaf"),
        ((F.col("n_convs") - 1) * length).alias("saving")))
    facts = shared.select("node", "children").join(_below(blocks, shared), "node").join(_ends(blocks, shared), "node", "left")
    alone = F.col("n_convs") == 1
    at_end = F.col("turns") == F.col("depth")
    return nodes.join(facts, "node", "left").select(
        "conv_id", F.col("depth").cast("long"),
        F.when(F.col("depth") > 0, F.coalesce("owner", "conv_id")).alias("parent_conv_id"), "n_convs",
        F.when(alone, F.when(at_end, 0).otherwise(1)).otherwise(F.col("children")).cast("long").alias("n_children"),
        F.when(alone, 1).otherwise(F.col("n_convs") + F.col("leaves")).cast("long").alias("n_leaves"),
        F.when(alone, 0).otherwise(F.col("saved")).cast("long").alias("saved_tokens"),
        F.when(alone & at_end, F.sha2(F.col("conv_id").cast("string").cast("binary"), 256))
        .otherwise(F.coalesce("ends_sha256", F.lit(EMPTY))).alias("ends_sha256"))


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """The trie of the conversations as they are."""
    turns = settle(number_turns(conversations))
    return build_trie(with_root(turns, turns.where("place = 1")))


def graft_openings(conversations: DataFrame, group: int, spread: int) -> DataFrame:
    """Turns of the conversations after each took over the opening of its group's first one.

    In every `group` consecutive ids, the conversation with the lowest id lends
    its first turns; how many a conversation takes, 0 to spread - 1, follows
    from the crc32 of its id.  They replace as many of its own.  Where the lender is
    absent or has fewer turns, fewer are taken.
    """
    turns = settle(number_turns(conversations))
    taken = F.crc32(F.col("conv_id").cast("string").cast("binary")) % spread
    own = turns.where(F.col("place") > taken)
    known = turns.where("place = 1").select("conv_id")
    lent = turns.where((F.col("conv_id") % group == 0) & (F.col("place") < spread)).withColumnRenamed("conv_id", "lender")
    takers = known.select("conv_id", (F.col("conv_id") - F.col("conv_id") % group).alias("lender"))
    opening = takers.join(lent, "lender").where(F.col("place") <= taken).select("conv_id", "place", "turn")
    return with_root(own.unionByName(opening), known)
