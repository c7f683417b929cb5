"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from leadlens.llm import phrases
from leadlens.llm.phrases import find_collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_counts(rows):
    counts = defaultdict(Counter)
    for lang, text in rows:
        found = counts["und" if lang is None else lang]
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            found[()] += len(words)
            for size in (1, 2, 3):
                found.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    return counts


def plain_collocations(rows, least=10, share=50, top=2000):
    result = set()
    for lang, counts in plain_counts(rows).items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in candidates.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= share * candidates[q]}
        ranked = []
        for phrase in candidates.keys() - inside:
            a = candidates[phrase]
            score, k = min((1_000_000 * a * a // (counts[phrase[:k]] * counts[phrase[k:]]), k) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        for rank, (score, a, text, left, right) in enumerate(sorted(ranked)[:top], 1):
            result.add((lang, rank, text.decode(), -a, left, right, counts[()], -score))
    return result


def some_text(seed, size):
    """Few words with uneven odds, so that many phrases repeat; some in capitals, with marks and odd spaces between."""
    rng = random.Random(seed)
    words = [w for w in ("of", "the", "New", "york", "ÄRA", "ära", "x y", "e=1", "zu", "日本") for _ in range(rng.randint(1, 9))]
    return "".join(rng.choice(words) + rng.choice([" ", " ", " ", " ", "\t", "  ", ", ", ".\n", "\r\n"]) for _ in range(size))


def test_matches_plain_count(spark):
    rows = [("en", some_text(1, 4000)), ("en", None), ("en", ""), ("en", " .,\n "), (None, some_text(2, 900)), ("und", "the end"),
            ("de", some_text(3, 20_000)), ("", some_text(4, 500)), ("fr", "one two three")]
    rows += [("en", "same words again and again")] * 30 + [("fr", "a b c")] * 9
    docs = spark.createDataFrame([(t, lang, 1, "x", 2) for lang, t in rows],
                                 "text string, lang string, n long, phrase string, a int").repartition(5)
    for settings in ({}, {"least": 3, "share": 90, "top": 7}):
        assert {tuple(r) for r in find_collocations(docs, **settings).collect()} == plain_collocations(rows, **settings)


def test_no_documents(spark):
    assert find_collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_tasks_that_burst_and_spill_count_the_same(monkeypatch):
    for name, value in {"BURST": 20, "HELD": 300, "VOCABULARY": 50, "STEP": 64, "SLICE": 500}.items():
        monkeypatch.setattr(phrases, name, value)
    rng = random.Random(6)
    rows = [(rng.choice("ab"), " ".join(f"w{int(rng.paretovariate(0.6)) % 400}" for _ in range(rng.randint(0, 900)))) for _ in range(40)]
    batches = [pa.RecordBatch.from_pylist([{"lang": lang, "text": t} for lang, t in rows[i:i + 7]]) for i in range(0, 40, 7)]
    found = defaultdict(Counter)
    for pairs in (None, np.ones(1 << phrases.FILTER, bool)):
        for run in phrases._count_runs(iter(batches), pairs):
            in_order = []
            for row in run.to_pylist():
                phrase = tuple(filter(None, row["head"].split(" "))) + ((row["tail"],) if row["tail"] else ())
                found[row["lang"]][phrase] += row["n"]
                in_order.append(phrase)
            assert in_order == sorted(in_order)
    assert {lang: +c for lang, c in found.items()} == {lang: +c for lang, c in plain_counts(rows).items()}
