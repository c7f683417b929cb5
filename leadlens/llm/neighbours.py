"""Approximate nearest neighbours: a robust-pruned graph over each shard of the vectors, searched by beams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.llm.corpus import settle

#: Distinct vectors in a shard, on average.  A task holds one shard; larger ones mean fewer searches for each query.
SHARD_ROWS = 25_000
#: Links that pruning leaves a node.  It may collect twice as many before it is pruned again.
DEGREE = 24
#: A link is dropped when a kept one ends this much nearer to its target.
RELAX = 1.2
#: Nodes that a search keeps while it builds and while it answers, and how many of them it follows at once.
BUILD_BEAM, BEAM, FOLLOW = 48, 200, 4
#: Bytes for the marks of visited nodes of the searches that run side by side.
MARKS = 1 << 26


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    difference = a - b
    return np.einsum("...d,...d->...", difference, difference)


def beam_search(points: np.ndarray, links: np.ndarray, start: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Nodes and squared distances of the nearest found for each query, nearest first; -1 and infinity where none is left.

    Each search follows the nearest nodes that it hasn't followed yet, until it
    has followed all in its beam.
    """
    count = len(queries)
    nodes, far = np.full((count, beam), -1, "i4"), np.full((count, beam), np.inf, "f4")
    followed = np.ones((count, beam), bool)
    nodes[:, 0], far[:, 0], followed[:, 0] = start, _squares(queries, points[start]), False
    marks = np.zeros((count, len(points)), "u1")
    marks[:, start] = 255
    active = np.arange(count)
    while len(active):
        rows = np.arange(len(active))[:, None]
        at = np.argsort(followed[active], axis=1, kind="stable")[:, :FOLLOW]
        fresh = ~followed[active[:, None], at]
        followed[active[:, None], at] = True
        found = links[nodes[active[:, None], at]]
        found = np.where(fresh[:, :, None], found, -1).reshape(len(active), -1)
        new = (found >= 0) & (marks[active[:, None], found] == 0)
        # Of equal nodes in a row, the last one to leave its number is taken.
        row, column = np.nonzero(new)
        marks[active[row], found[row, column]] = column % 251 + 1
        new[row, column] = marks[active[row], found[row, column]] == column % 251 + 1
        row, column = np.nonzero(new)
        distance = np.full(found.shape, np.inf, "f4")
        distance[row, column] = _squares(points[found[row, column]], queries[active[row]])
        distance = np.concatenate([far[active], distance], axis=1)
        best = np.argsort(distance, axis=1, kind="stable")[:, :beam]
        far[active] = distance[rows, best]
        nodes[active] = np.concatenate([nodes[active], np.where(new, found, -1)], axis=1)[rows, best]
        followed[active] = np.concatenate([followed[active], ~new], axis=1)[rows, best]
        active = active[~followed[active].all(axis=1)]
    return nodes, far


def robust_prune(points: np.ndarray, nodes: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Up to DEGREE links for each node out of its row of `near` (-1: none): the nearest, but none close behind another."""
    far = np.where((near >= 0) & (near != nodes[:, None]), _squares(points[near], points[nodes][:, None]), np.inf)
    order = np.argsort(far, axis=1)
    near, far = np.take_along_axis(near, order, 1), np.take_along_axis(far, order, 1)
    among = points[near]
    norms = np.einsum("ncd,ncd->nc", among, among)
    between = norms[:, :, None] + norms[:, None] - 2 * among @ among.transpose(0, 2, 1)
    links, rows, open_ = np.full((len(nodes), DEGREE), -1, "i4"), np.arange(len(nodes)), np.isfinite(far)
    for i in range(DEGREE):
        first = open_.argmax(axis=1)
        left = open_[rows, first]
        if not left.any():
            break
        links[left, i] = near[rows, first][left]
        open_ &= RELAX**2 * between[rows, first] > far
        open_[rows, first] = False
    return links


def _link_back(points: np.ndarray, links: np.ndarray, nodes: np.ndarray) -> None:
    """Give the targets of new links a link back; prune those that then have too many."""
    row, column = np.nonzero(links[nodes] >= 0)
    source, target = nodes[row], links[nodes[row], column]
    order = np.lexsort((_squares(points[source], points[target]), target))
    source, target = source[order], target[order]
    known = (links[target] == source[:, None]).any(axis=1)
    source, target = source[~known], target[~known]
    heads, first, counts = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(first, counts)
    more = np.full((len(heads), min(int(counts.max(initial=0)), 2 * DEGREE)), -1, "i4")
    fits = place < more.shape[1]
    more[np.repeat(np.arange(len(heads)), counts)[fits], place[fits]] = source[fits]
    both = np.concatenate([links[heads], more], axis=1)
    both = np.take_along_axis(both, np.argsort(both < 0, axis=1, kind="stable"), 1)
    full = (both >= 0).sum(axis=1) > 2 * DEGREE
    links[heads[~full]] = np.pad(both, ((0, 0), (0, 2 * DEGREE)), constant_values=-1)[~full, :2 * DEGREE]
    for part in np.array_split(np.flatnonzero(full), 1 + full.sum() // 1000):
        links[heads[part]] = -1
        links[heads[part], :DEGREE] = robust_prune(points, heads[part], both[part])


def _reached(links: np.ndarray) -> np.ndarray:
    """Which nodes a walk from the first one can reach."""
    reached, front = np.zeros(len(links), bool), np.array([0])
    while len(front):
        reached[front] = True
        front = np.unique(links[front])
        front = front[(front >= 0) & ~reached[front]]
    return reached


def _link_lost(points: np.ndarray, links: np.ndarray) -> None:
    """Give nodes that no search can reach a link from the nearest node that has room for one."""
    beam = BUILD_BEAM
    while beam < 2 * len(points) and not (reached := _reached(links)).all():
        for lost in np.array_split(np.flatnonzero(~reached), 1 + (~reached).sum() // 1000):
            near, _ = beam_search(points, links, 0, points[lost], beam)
            for node, others in zip(lost, near):
                roomy = others[(others >= 0) & (others != node) & (links[others, -1] < 0)]
                if len(roomy):
                    links[roomy[0], np.argmax(links[roomy[0]] < 0)] = node
        beam *= 2


def build_graph(points: np.ndarray) -> np.ndarray:
    """Links of each point, -1 where there are fewer; searches start at the first point.

    Points join in batches that double in size.  Each searches the graph so far,
    links to a diverse choice of what it met, and is linked back.
    """
    count = len(points)
    links = np.full((count, 2 * DEGREE), -1, "i4")
    if count <= 2 * DEGREE:
        every = np.arange(count)
        for i in every:
            links[i, :count - 1] = every[every != i]
        return links
    done = 1
    while done < count:
        nodes = np.arange(done, min(2 * done, done + 1000, count))
        near, _ = beam_search(points, links, 0, points[nodes], BUILD_BEAM)
        links[nodes, :DEGREE] = robust_prune(points, nodes, near)
        _link_back(points, links, nodes)
        done += len(nodes)
    _link_lost(points, links)
    return links


def _scaled(vectors: np.ndarray, middle: np.ndarray, scale: float) -> np.ndarray:
    return ((vectors - middle) / scale).astype("f4")


class Graph:
    """The graph of a shard, with its vectors and the ids of the rows that hold each."""

    def __init__(self, rows: pd.DataFrame):
        self.vectors, self.links, self.ids = np.stack(rows["vector"]), np.stack(rows["links"]), rows["ids"].to_numpy()
        self.middle, self.scale = _frame(self.vectors)
        self.points = _scaled(self.vectors, self.middle, self.scale)

    def search(self, queries: pd.DataFrame, top: int) -> pd.DataFrame:
        """The nearest `top` rows that were found for each query, by exact distance; never the query's own row."""
        found = []
        step = max(1, min(1000, MARKS // len(self.points)))
        for at in range(0, len(queries), step):
            ids = np.concatenate(queries["ids"].to_numpy()[at:at + step])
            vectors = np.stack(queries["vector"].to_numpy()[at:at + step]).astype("f8")
            nodes, _ = beam_search(self.points, self.links, 0, _scaled(vectors, self.middle, self.scale), BEAM)
            row, column = np.nonzero(nodes >= 0)
            nodes = nodes[row, column]
            score = np.sqrt(_squares(self.vectors[nodes].astype("f8"), vectors[row]))
            copies = np.fromiter(map(len, self.ids[nodes]), "i8", len(nodes))
            hits = pd.DataFrame({"query_id": np.repeat(ids[row], copies), "vec_id": np.concatenate(self.ids[nodes]),
                                 "score": np.repeat(score, copies)})
            hits = hits[hits["query_id"] != hits["vec_id"]].sort_values(["query_id", "score", "vec_id"])
            found.append(hits.groupby("query_id").head(top))
        return pd.concat(found)


def _frame(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """Middle and extent, so that single precision is enough to search."""
    middle = vectors.mean(axis=0, dtype="f8")
    return middle, float(np.abs(vectors - middle).max()) or 1.0


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of the rows with an id and a vector of finite numbers that are not all zero."""
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & ~odd & F.exists("embedding", lambda x: x != 0)).select(
        "vec_id", F.col("embedding").alias("vector"))


def build_index(vectors: DataFrame, shards: int, copies: int) -> DataFrame:
    """One row for each node: its shard, its place there, its vector, up to `copies` ids of rows that hold it, its links.

    Equal vectors are one node.  Whoever asks for the nearest k rows sees no more
    than the k + 1 smallest ids of a vector, so those are enough.  Vectors of
    different lengths have shards of their own.
    """
    nth = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    rows = vectors.withColumn("nth", nth).where(F.col("nth") <= copies).select(
        F.size("vector").alias("width"), F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"), "vec_id", "vector")
    kind = vectors.schema["vector"].dataType.simpleString()

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        every, node = np.unique(np.stack(rows["vector"]), axis=0, return_inverse=True)
        # In random order, with the most central point first.
        points = _scaled(every, *_frame(every))
        order = np.random.default_rng(7).permutation(len(every))
        middle = np.argmin(_squares(points[order], points.mean(axis=0)))
        order[[0, middle]] = order[[middle, 0]]
        ids = rows["vec_id"].groupby(node.ravel()).agg(list)
        return pd.DataFrame({"width": rows["width"].iloc[0], "shard": rows["shard"].iloc[0], "node": np.arange(len(every)),
                             "ids": ids.to_numpy()[order], "vector": list(every[order]), "links": list(build_graph(points[order]))})

    return rows.groupBy("width", "shard").applyInPandas(
        link, f"width int, shard int, node int, ids array<long>, vector {kind}, links array<int>")


def search_index(index: DataFrame, queries: DataFrame, shards: int, top: int) -> DataFrame:
    """(query_id, vec_id, score): the nearest `top` rows found for each query in each shard.

    Queries go to all shards of their length.  A task reads a shard's graph
    first and then lets the queries pass, so it never holds them all.
    """
    asked = queries.select(
        F.size("vector").alias("width"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(None).cast("int").alias("node"),
        F.array("vec_id").alias("ids"), "vector", F.lit(None).cast("array<int>").alias("links"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, parts, graph = None, [], None
        for batch in batches:
            is_query = batch["node"].isna()
            for (*key, asks), rows in batch.groupby(["width", "shard", is_query], sort=False):
                if key != shard:
                    shard, parts, graph = key, [], None
                if not asks:
                    parts.append(rows)
                elif parts:
                    graph = graph or Graph(pd.concat(parts))
                    yield graph.search(rows, top)

    rows = index.unionByName(asked).repartition("width", "shard")
    return rows.sortWithinPartitions("width", "shard", F.asc_nulls_last("node")).mapInPandas(
        search, "query_id long, vec_id long, score double")


def nearest_neighbours(vectors: DataFrame, every: int = 100, top: int = 10) -> DataFrame:
    """For each row whose vec_id is divisible by `every`, the nearest `top` of all others: query_id, rank, vec_id, score.

    The score is the Euclidean distance; of equal ones the smaller vec_id comes
    first.  Rows without an id, and vectors that are null, zero or hold a null or
    non-finite number, take no part; vectors of different lengths never meet.
    If a query's id repeats, its smallest vector asks.
    """
    shards = 1 + vectors.count() // SHARD_ROWS
    vectors = usable_vectors(vectors)
    index = settle(build_index(vectors, shards, top + 1))
    queries = vectors.where(F.col("vec_id") % every == 0).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return search_index(index, queries, shards, top).withColumn("rank", rank).where(F.col("rank") <= top).select(
        "query_id", "rank", "vec_id", "score")
