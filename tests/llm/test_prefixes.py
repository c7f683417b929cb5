"""The trie of conversations against one that plain Python builds. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import pytest

from leadlens.llm.prefixes import build_trie, conversation_trie, graft_openings

TURNS = "conv_id long, turn long, role string, text string, node string, place int, block int"


def turns_of(spark, conversations):
    """Rows of conversations {id: [(role, text)]}; further columns clash with names that the trie uses."""
    rows = [(c, n, role, text, "x", 1, 2) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, TURNS)


def plain_trie(conversations):
    members = defaultdict(list)
    for conv_id in sorted(conversations):
        path = tuple((role or "", text or "") for role, text in conversations[conv_id])
        for depth in range(len(path) + 1):
            members[path[:depth]].append((conv_id, len(path)))
    children, leaves, saved = defaultdict(list), {}, {}
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        chars = len(node[-1][1]) if node else 0
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * chars
    return {(members[n][0][0], len(n), members[n[:-1]][0][0] if n else None, len(members[n]), len(children[n]), leaves[n],
             saved[n], hashlib.sha256(",".join(str(c) for c, size in members[n] if size == len(n)).encode()).hexdigest())
            for n in members}


def got(trie):
    rows = [tuple(r) for r in trie.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_matches_plain_trie(spark):
    hello, yes, long_text = ("user", "hello"), ("assistant", "yes ü"), ("user", "word " * 40_000)
    same = [("user", f"line {i}") for i in range(23)]
    conversations = {
        1: [hello, yes], 2: [hello], 3: [hello, yes, ("user", None)], 4: [hello, yes, (None, "")], 5: [(None, None)],
        6: [long_text, yes], 7: [long_text, hello], 8: same, 9: same, 10: same[:8], 12: same[:9] + [hello], 11: same + [yes],
        # The same turns in another order, and a role that runs into the text, are other nodes.
        13: [yes, hello], 14: [("userh", "ello")], 15: [hello, hello, hello, hello, hello],
    }
    conversations |= {100 + i: [hello, yes, ("user", "more")] for i in range(300)}
    assert got(conversation_trie(turns_of(spark, conversations))) == plain_trie(conversations)


def test_openings_come_from_the_lender(spark):
    say = lambda c, n: [("user", f"{c} says {i}") for i in range(n)]
    conversations = {c: say(c, n) for c, n in ((0, 4), (1, 6), (2, 2), (3, 7), (57, 1), (99, 9), (205, 3), (206, 1), (300, 1), (301, 8))}
    expected = {}
    for c, own in conversations.items():
        taken = zlib.crc32(str(c).encode()) % 6
        expected[c] = conversations.get(c - c % 100, [])[:taken] + own[taken:]
    assert any(not turns for turns in expected.values())
    trie = build_trie(graft_openings(turns_of(spark, conversations), group=100, spread=6))
    assert got(trie) == plain_trie(expected)


def test_turns_without_number_and_repeated_rows(spark):
    rows = [(1, 1, "user", "b"), (1, None, "user", "a"), (1, 1, "user", "b"), (2, 5, "user", "a"), (2, 6, "user", "b"),
            (2, 7, "user", "b"), (None, 1, "user", "a")]
    trie = conversation_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert got(trie) == plain_trie({c: [("user", t) for t in "abb"] for c in (1, 2)})


@pytest.mark.parametrize("build", [conversation_trie, lambda t: build_trie(graft_openings(t, 100, 6))])
def test_no_conversations(spark, build):
    assert build(spark.createDataFrame([], TURNS)).count() == 0
