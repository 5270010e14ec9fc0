"""Approximate nearest neighbours by inner product, on one navigable graph per shard."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plant_metrics.llm.storage import stored

LINKS = 12  # per node and layer; twice as many on the lowest
BREADTH = 80  # candidates kept while a node is inserted
SHARDS = 16  # at least so many, and no more rows in each than SHARD_ROWS on average
SHARD_ROWS = 20_000
QUERY_BLOCK = 20_000  # queries searched together; each block takes every graph through a shuffle once


class Graph:
    """A hierarchical navigable small-world graph in flat arrays.

    Node i has ``levels[i] + 1`` layers; its neighbours on layer l are the slots
    from ``first[i] + (l + 1) * LINKS`` on (from ``first[i]``, twice as many, on layer
    0), filled from the left and -1 after. Distances are squared Euclidean ones
    between ``points``.
    """

    def __init__(self, points: np.ndarray, levels: np.ndarray, links: np.ndarray | None = None) -> None:
        self.points, self.levels = points, levels
        self.first = np.concatenate([[0], np.cumsum((levels + 2) * LINKS)])
        self.links = np.full(self.first[-1], -1, np.int32) if links is None else links
        self.norms = (points * points).sum(1)
        self.entry = int(levels.argmax()) if len(levels) else -1
        self._seen, self._turn = np.zeros(len(points), np.int64), 0

    def slots(self, node: int, layer: int) -> np.ndarray:
        at = self.first[node] + (layer + 1) * LINKS * (layer > 0)
        return self.links[at:at + LINKS * (1 + (layer == 0))]

    def distances(self, nodes: np.ndarray, point: np.ndarray) -> np.ndarray:
        return self.norms[nodes] - 2 * (self.points[nodes] @ point)

    def nearest(self, point: np.ndarray, entries: list[tuple[float, int]], layer: int, breadth: int) -> list[tuple[float, int]]:
        """Up to ``breadth`` (distance, node) near ``point`` on a layer, nearest first."""
        self._turn += 1
        seen, turn = self._seen, self._turn
        seen[[n for _, n in entries]] = turn
        ahead, best = list(entries), [(-d, n) for d, n in entries]
        heapq.heapify(ahead)
        heapq.heapify(best)
        while ahead:
            distance, node = heapq.heappop(ahead)
            if distance > -best[0][0] and len(best) >= breadth:
                break
            around = self.slots(node, layer)
            around = around[around >= 0]
            around = around[seen[around] != turn]
            if not len(around):
                continue
            seen[around] = turn
            for d, n in zip(self.distances(around, point).tolist(), around.tolist()):
                if len(best) < breadth:
                    heapq.heappush(best, (-d, n))
                    heapq.heappush(ahead, (d, n))
                elif d < -best[0][0]:
                    heapq.heapreplace(best, (-d, n))
                    heapq.heappush(ahead, (d, n))
        return sorted((-d, n) for d, n in best)

    def descend(self, point: np.ndarray, entry: int, down_to: int) -> list[tuple[float, int]]:
        """The nearest node found on the layers above ``down_to``."""
        at = [(float(self.distances(np.array([entry]), point)[0]), entry)]
        for layer in range(int(self.levels[entry]), down_to, -1):
            at = self.nearest(point, at, layer, 1)
        return at

    def spread(self, found: list[tuple[float, int]], most: int) -> list[int]:
        """Up to ``most`` nodes of ``found``, each nearer to the point than to those before it; then the nearest rest."""
        nodes = np.array([n for _, n in found])
        between = self.norms[nodes][:, None] + self.norms[nodes] - 2 * (self.points[nodes] @ self.points[nodes].T)
        own = np.array([d for d, _ in found])
        own = own - own[0] + between[0, 0] if len(own) else own
        chosen: list[int] = []
        base = own[0] if len(own) else 0
        away = np.full(len(nodes), np.inf)
        for i in range(len(nodes)):
            if away[i] > own[i] - base:
                chosen.append(i)
                np.minimum(away, between[i], out=away)
                if len(chosen) == most:
                    break
        rest = [i for i in range(len(nodes)) if i not in set(chosen)][:most - len(chosen)]
        return nodes[chosen + rest].tolist()

    def insert(self, node: int, entry: int) -> None:
        point, level = self.points[node], int(self.levels[node])
        at = self.descend(point, entry, level)
        for layer in range(min(level, int(self.levels[entry])), -1, -1):
            at = self.nearest(point, at, layer, BREADTH)
            chosen = self.spread([(d + self.norms[node], n) for d, n in at], LINKS)
            self.slots(node, layer)[:len(chosen)] = chosen
            for other in chosen:
                slots = self.slots(other, layer)
                free = int((slots >= 0).sum())
                if free < len(slots):
                    slots[free] = node
                else:
                    rivals = np.append(slots, node)
                    d = self.distances(rivals, self.points[other]) + self.norms[other]
                    order = np.argsort(d, kind="stable")
                    kept = self.spread(list(zip(d[order].tolist(), rivals[order].tolist())), len(slots))
                    slots[:] = kept + [-1] * (len(slots) - len(kept))


def build_graph(points: np.ndarray, seed: int = 5) -> Graph:
    """The graph of all ``points``, inserted one after another."""
    draws = np.random.default_rng(seed).random(len(points))
    graph = Graph(points, (-np.log(1 - draws) / np.log(LINKS)).astype(np.int64))
    entry = 0
    for node in range(1, len(points)):
        graph.insert(node, entry)
        if graph.levels[node] > graph.levels[entry]:
            entry = node
    return graph


def _index(rows: pd.DataFrame) -> pd.DataFrame:
    """One row with the graph of a shard. Equal vectors share a node."""
    rows = rows.sort_values("id")
    vectors = np.array(rows["vector"].tolist(), np.float64)
    distinct, member = np.unique(vectors, axis=0, return_inverse=True)
    order = np.argsort(member, kind="stable")
    # With the missing length as one more coordinate, the largest product is the least distance.
    lengths = (distinct * distinct).sum(1)
    points = np.column_stack([distinct, np.sqrt(lengths.max() - lengths)]).astype(np.float32)
    graph = build_graph(points)
    return pd.DataFrame({
        "shard": [rows["shard"].iloc[0]], "ids": [rows["id"].to_numpy()[order].astype(np.int64).tobytes()],
        "sizes": [np.bincount(member, minlength=len(distinct)).astype(np.int64).tobytes()],
        "vectors": [distinct.tobytes()], "points": [points.tobytes()],
        "levels": [graph.levels.tobytes()], "links": [graph.links.tobytes()]})


_INDEX = "shard int, ids binary, sizes binary, vectors binary, points binary, levels binary, links binary"


def _search(index: pd.DataFrame, queries: pd.DataFrame, k: int, breadth: int) -> pd.DataFrame:
    """The k best rows of one shard for each query."""
    found: list[tuple[int, int, float]] = []
    if len(index) and len(queries):
        shard = index.iloc[0]
        levels, ids = np.frombuffer(shard["levels"], np.int64), np.frombuffer(shard["ids"], np.int64)
        graph = Graph(np.frombuffer(shard["points"], np.float32).reshape(len(levels), -1), levels,
                      np.frombuffer(shard["links"], np.int32))
        vectors = np.frombuffer(shard["vectors"], np.float64).reshape(len(levels), -1)
        ends = np.cumsum(np.frombuffer(shard["sizes"], np.int64))
        starts = np.concatenate([[0], ends[:-1]])
        for own, vector in zip(queries["id"], queries["vector"]):
            exact = np.array(vector, np.float64)
            if len(exact) != vectors.shape[1]:
                continue
            point = np.append(exact, 0).astype(np.float32)
            near = np.array([n for _, n in graph.nearest(point, graph.descend(point, graph.entry, 0), 0, breadth)])
            scores = (vectors[near] * exact).sum(1)
            # k + 1 of a node's rows are enough: they tie, smaller ids win, and one may be the query.
            rows = [(-s, int(i)) for s, n in zip(scores, near) for i in ids[starts[n]:min(ends[n], starts[n] + k + 1)] if i != own]
            found += [(own, i, -s) for s, i in heapq.nsmallest(k, rows)]
    return pd.DataFrame(found, columns=["query_id", "neighbour", "score"])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, breadth: int = 128,
                       key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, ``key``, score): for each query its ``k`` nearest of ``vectors`` found.

    Nearness is the inner product in double precision; ties go to the smaller key and
    a query's own row is left out. Vectors that are null or zero or hold null or
    non-finite components take no part, on either side; nor do queries of another
    length than a shard's vectors. All vectors have one length.

    Rows are dealt to shards by a hash of their key. Each shard's graph is built in
    one task and stored; blocks of queries then search every shard, and each query's
    best are merged.
    """
    def usable(rows: DataFrame) -> DataFrame:
        value = F.col(vector).cast("array<double>")
        fine = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & \
            F.exists(value, lambda x: x != 0)
        return rows.where(F.col(vector).isNotNull() & fine).select(F.col(key).cast("long").alias("id"), value.alias("vector"))

    rows, asked = usable(vectors), usable(queries)
    shards = max(SHARDS, -(-rows.count() // SHARD_ROWS))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    index = stored(rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
                   .groupBy("shard").applyInPandas(_index, _INDEX), "graphs")
    by_block = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    by_shard = (asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
                .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    found = (by_block.groupBy("shard", "block").cogroup(by_shard.groupBy("shard", "block"))
             .applyInPandas(lambda i, q: _search(i, q, k, breadth), "query_id long, neighbour long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "neighbour")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("neighbour").alias(key), "score"))
