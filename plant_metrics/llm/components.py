"""Connected components of large link tables, and of small ones inside a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plant_metrics.llm.storage import stored


def local_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 .. n-1 linked by pairs (a[i], b[i]): the smallest node each can reach."""
    label = np.arange(n)
    while len(a):
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        open_ = low != high
        if not open_.any():
            break
        a, b, low, high = a[open_], b[open_], low[open_], high[open_]
        np.minimum.at(label, high, low)
        while not np.array_equal(label, label[label]):
            label = label[label]
    return label


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a long, b long): the smallest node reachable.

    Each round points every node at its smallest neighbour, follows the pointers
    twice, and keeps only the links that still join different nodes. Nodes that
    merge are gone from the next round, so the links shrink by a factor each time;
    the pointers of all rounds are then composed. Everything is joins and
    minima, so a node with very many links is no single task's load.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "links")
    rounds = []
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        near = both.groupBy("a").agg(F.min("b").alias("b")).select(
            F.col("a").alias("node"), F.least("a", "b").alias("to"))
        onward = near.select(F.col("node").alias("to"), F.col("to").alias("end"))
        pointers = stored(near.join(onward, "to").select("node", F.col("end").alias("to")), "pointers")
        rounds.append(pointers)
        left = pointers.select(F.col("node").alias("a"), F.col("to").alias("a_to"))
        right = pointers.select(F.col("node").alias("b"), F.col("to").alias("b_to"))
        links = stored(links.join(left, "a").join(right, "b").where("a_to <> b_to")
                       .select(F.greatest("a_to", "b_to").alias("a"), F.least("a_to", "b_to").alias("b")).distinct(),
                       "links")
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = rounds[0]
    for later in rounds[1:]:
        step = later.select(F.col("node").alias("to"), F.col("to").alias("end"))
        found = found.join(step, "to", "left").select("node", F.coalesce("end", "to").alias("to"))
    return found.select("node", F.col("to").alias("component"))
