"""Connected components of a link table, by alternating stars.

Each round hangs the larger neighbours of every node on its smallest neighbour,
then the smaller ones. Both steps are a grouped minimum, which combines before the
shuffle, and a join, which Spark can split where one node has very many links. The
link table never grows, and long chains shrink by halves, so a few rounds do.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwire._workers import ship_by_value
from fleetwire.llm.rows import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _star(links: DataFrame) -> DataFrame:
    """One round over links with a > b."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # Stored, so that the join has shuffles of its own, which Spark can split at a hub.
    lowest = stored(both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")), "lowest")
    large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    lowest = large.groupBy("a").agg(F.min("b").alias("low"))
    small = large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return small.unionAll(lowest.select("a", F.col("low").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, from links ``a``, ``b``.

    Only nodes that are not themselves the smallest have a row.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links, "links")
    state = _state(links)
    while state[0]:
        links = stored(_star(links), "links")
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest label reachable from each node once the links a-b are added."""
    while True:
        low = np.minimum(labels[a], labels[b])
        after = labels.copy()
        for side in (a, b):
            np.minimum.at(after, labels[side], low)
            np.minimum.at(after, side, low)
        after = after[after]
        if (after == labels).all():
            return labels
        labels = after


ship_by_value(__name__)
