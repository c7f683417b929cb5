"""Neighbours found through the graph against those that all distances give."""

from __future__ import annotations

import math

import numpy as np
import pytest

from leadlens.llm import neighbours
from leadlens.llm.neighbours import build_graph, build_index, nearest_neighbours, search_index, usable_vectors

VECTORS = "vec_id long, embedding array<float>, shard string, node double, ids int"


def table(spark, rows):
    """Further columns clash with names that the search uses."""
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "x", 1.0, 2)
                                  for i, v in rows], VECTORS)


def true_neighbours(rows, every, top):
    good = [(i, np.array(v, "f4").astype("f8")) for i, v in rows
            if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    result = {}
    for query, vector in good:
        if query % every == 0:
            far = sorted((float(np.sqrt(((v - vector) ** 2).sum())), i) for i, v in good if i != query and len(v) == len(vector))
            result[query] = far[:top]
    return result


def found(result):
    rows = {}
    for query, rank, vec_id, score in sorted(tuple(r) for r in result.collect()):
        rows.setdefault(query, []).append((score, vec_id))
        assert rank == len(rows[query])
    return rows


def same(got, want):
    assert {q: [i for _, i in r] for q, r in got.items()} == {q: [i for _, i in r] for q, r in want.items() if r}
    for query, rows in got.items():
        assert [s for s, _ in rows] == pytest.approx([s for s, _ in want[query]], rel=1e-14)


def test_few_vectors_with_odd_ones(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=5).round(1).tolist()) for i in range(40)]
    rows += [(100 + i, [1, 2, 3, 4, 5]) for i in range(60)]  # more copies than results
    rows += [(200, None), (210, []), (220, [0, 0, 0, 0, -0.0]), (230, [1, None, 1, 1, 1]), (240, [1, math.nan, 1, 1, 1]),
             (250, [1, math.inf, 1, 1, 1]), (None, [1, 1, 1, 1, 1]), (260, [1, 2]), (270, [3, 4]), (280, [1e30] * 5), (290, [7, 7, 7])]
    same(found(nearest_neighbours(table(spark, rows), every=10, top=4)), true_neighbours(rows, 10, 4))


def test_most_neighbours_are_found_in_every_shard(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 32))
    rows = [(i, (centres[i % 20] + rng.normal(size=32) * 0.4).tolist()) for i in range(6000)]
    vectors = usable_vectors(table(spark, rows))
    index = build_index(vectors, shards=3, copies=11)
    hits = search_index(index, vectors.where("vec_id % 100 = 0"), shards=3, top=10)
    want = true_neighbours(rows, 100, 10)
    got = {}
    for query, vec_id, score in hits.collect():
        got.setdefault(query, []).append((score, vec_id))
    shared = [len({i for _, i in sorted(got[q])[:10]} & {i for _, i in want[q]}) / 10 for q in want]
    assert np.mean(shared) >= 0.95


def test_no_vectors(spark):
    assert nearest_neighbours(table(spark, [])).count() == 0
    assert nearest_neighbours(table(spark, [(0, None), (100, [0, 0])])).count() == 0
    assert nearest_neighbours(table(spark, [(0, [1, 2])])).count() == 0


def test_every_point_can_be_reached(monkeypatch):
    monkeypatch.setattr(neighbours, "DEGREE", 4)
    rng = np.random.default_rng(3)
    # Tight groups far apart, where pruning by distance alone would cut some off.
    points = (rng.normal(size=(30, 8)) * 50).repeat(40, axis=0) + rng.normal(size=(1200, 8)) * 0.01
    links = build_graph(points[rng.permutation(1200)].astype("f4"))
    reached, front = {0}, [0]
    while front:
        front = [n for n in {int(x) for at in front for x in links[at] if x >= 0} if n not in reached]
        reached.update(front)
    assert len(reached) == 1200
