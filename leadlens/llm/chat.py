"""Preference pairs for chat models: one shared prompt, and two completions that say what to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _segments(turns: Column, side: str) -> Column:
    """Text pieces of one side's turns, with `learned` set on what the assistant says."""
    own = F.filter(turns, lambda t: t[side].isNotNull())
    piece = lambda text, learned: F.struct(text.alias("text"), learned.alias("learned"))
    return F.flatten(F.transform(own, lambda t: F.array(
        piece(F.concat(F.lit("<|"), t[side]["role"], F.lit("|>\n")), F.lit(False)),
        piece(F.concat(t[side]["text"], F.lit("<|end|>\n")), t[side]["role"] == "assistant"))))


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row a pair: pair_id, prompt_turns, prompt, chosen, rejected.

    `turns` holds (pair_id, side, turn, role, text), side being `chosen` or
    `rejected`.  The turns on which both sides agree from the start on make the
    prompt, which is rendered once.  The rest of each side becomes an array of
    (text, learned): joined, its texts are the completion, and a loss mask
    covers all that isn't `learned`.

    A null role reads as user, a null text as empty.  If a turn of a side
    repeats, its smallest (role, text) counts.  Pairs without a difference have
    empty completions; a side without turns has an empty one.  Rows without
    pair_id or turn belong to no pair and are left out.
    """
    said = F.struct(F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    side = lambda name: F.min(F.when(F.col("side") == name, said)).alias(name)
    both = (turns.where("pair_id is not null and turn is not null and side in ('chosen', 'rejected')")
            .groupBy("pair_id", "turn").agg(side("chosen"), side("rejected")))
    fork = F.min(F.when(~F.col("chosen").eqNullSafe(F.col("rejected")), F.col("turn")))
    pairs = both.groupBy("pair_id").agg(
        fork.alias("fork"), F.array_sort(F.collect_list(F.struct("turn", "chosen", "rejected"))).alias("turns"))
    common = F.filter("turns", lambda t: F.col("fork").isNull() | (t["turn"] < F.col("fork")))
    rest = F.filter("turns", lambda t: t["turn"] >= F.col("fork"))
    return (pairs.select("pair_id", common.alias("common"), rest.alias("rest"))
            .select("pair_id", F.size("common").alias("prompt_turns"),
                    F.array_join(F.transform(_segments(F.col("common"), "chosen"), lambda s: s["text"]), "").alias("prompt"),
                    _segments(F.col("rest"), "chosen").alias("chosen"),
                    _segments(F.col("rest"), "rejected").alias("rejected")))
