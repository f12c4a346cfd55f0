"""Group vectors around centroids, exactly and in whole numbers.

Vectors are turned into integers once and stored. Each round then ranks the current
centroids in a vantage-point tree, sends that small tree to the executors, and assigns
every vector by a best-first search of its own: a branch is left out only if none of
its centroids can be as near as the best one found. Distances at the nodes are exact
integers, so equal ones are told apart by the centroid's number and the result does not
depend on how rows are dealt. Tasks return one row of sums per centroid.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwire._workers import ship_by_value
from fleetwire.llm.rows import stored
from fleetwire.sources.tables import read_table

CLUSTERS = 16
ROUNDS = 3
DIMENSIONS = 64
SCALE = 64
SEED = 1
#: Vectors searched at once.
BATCH = 4096
# Share of a bound that rounding of square roots may cost; bounds are eased by it.
_ROUNDING = 1e-9


class VantageTree(NamedTuple):
    """One centroid a node. Row ``n`` of each array describes node ``n``; node 0 is the root.

    ``children`` holds two nodes (-1: none), ``near`` and ``far`` the least and greatest
    distance from the node's centroid to those below each child.
    """

    centroids: np.ndarray
    numbers: np.ndarray
    children: np.ndarray
    near: np.ndarray
    far: np.ndarray


def squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    apart = vectors - others
    return np.einsum("...i,...i->...", apart, apart)


def build_tree(centroids: np.ndarray) -> VantageTree:
    """The inner child of a node holds the nearer half of what lies below it."""
    k = len(centroids)
    order, children = [], np.full((k, 2), -1)
    near, far = np.zeros((k, 2)), np.zeros((k, 2))

    def add(members: np.ndarray) -> int:
        node, rest = len(order), members[1:]
        order.append(members[0])
        distances = np.sqrt(squared_distances(centroids[rest], centroids[members[0]]))
        by_distance = np.argsort(distances, kind="stable")
        for side, part in enumerate(np.array_split(by_distance, 2)):
            if len(part):
                near[node, side], far[node, side] = distances[part].min(), distances[part].max()
                children[node, side] = add(rest[part])
        return node

    add(np.arange(k))
    return VantageTree(centroids[order], np.array(order), children, near, far)


def nearest(vectors: np.ndarray, tree: VantageTree) -> tuple[np.ndarray, np.ndarray, int]:
    """Number and squared distance of each vector's nearest centroid, and the nodes visited.

    Every vector keeps bounds of its own for the nodes it has not visited, and goes on
    with the least one until that exceeds its best distance.
    """
    n, k = len(vectors), len(tree.numbers)
    best = np.full(n, np.iinfo(np.int64).max)
    number = np.full(n, k)
    bounds = np.full((n, k), np.inf)
    bounds[:, 0] = 0
    active, visits = np.arange(n), 0
    while len(active):
        node = bounds[active].argmin(axis=1)
        bound = bounds[active, node]
        # A centroid just as far may have the smaller number, so equal bounds are searched.
        open_ = np.isfinite(bound) & (bound * (1 - _ROUNDING) <= np.sqrt(best[active]))
        active, node, bound = active[open_], node[open_], bound[open_]
        visits += len(active)
        squared = squared_distances(vectors[active], tree.centroids[node])
        better = (squared < best[active]) | ((squared == best[active]) & (tree.numbers[node] < number[active]))
        best[active[better]], number[active[better]] = squared[better], tree.numbers[node[better]]
        bounds[active, node] = np.inf
        distance = np.sqrt(squared)
        for side in (0, 1):
            child = tree.children[node, side]
            gap = np.maximum(tree.near[node, side] - distance, distance - tree.far[node, side])
            gap -= _ROUNDING * (distance + tree.far[node, side])
            has = child >= 0
            bounds[active[has], child[has]] = np.maximum(gap, bound)[has]
    return number, best, visits


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down.

    Leaves out vectors of another length and those with missing, infinite or undefined
    components. Components so large that squared distances would not fit 64 bits fail the job.
    """
    largest = min(2**31 - 1, math.isqrt((2**63 - 1) // dimensions) // 2)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            fits = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False) == dimensions
            batch = batch.filter(pa.array(fits))
            flat = batch.column("embedding").flatten().to_numpy(zero_copy_only=False)
            values = flat.astype(np.float64).reshape(-1, dimensions)
            finite = np.isfinite(values).all(axis=1)  # missing components are NaN by now
            values = np.floor(values[finite] * scale)
            if (np.abs(values) > largest).any():
                raise OverflowError(f"a vector has a component beyond {largest / scale}")
            ends = pa.array(np.arange(len(values) + 1) * dimensions, pa.int32())
            whole = pa.ListArray.from_arrays(ends, pa.array(values.astype(np.int32).ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").filter(pa.array(finite)), whole], ["vec_id", "vector"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>"))
    return rows.mapInArrow(convert, f"vec_id {id_type}, vector array<int>")


def _matrices(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH):
            part = batch.slice(start, BATCH)
            yield part, part.column("vector").flatten().to_numpy().astype(np.int64).reshape(-1, dimensions)


def first_centroids(vectors: DataFrame, clusters: int, seed: int = SEED) -> np.ndarray:
    """The vectors whose seeded id has the smallest digests, in that order; at most ``clusters``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = vectors.where("vec_id is not null").orderBy(digest, "vector").limit(clusters).collect()
    return np.array([row.vector for row in chosen], dtype=np.int64)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid as the rounded-down mean of its vectors; those without any stay."""
    k, dimensions = centroids.shape
    tree = vectors.sparkSession.sparkContext.broadcast(build_tree(centroids))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((k, dimensions), np.int64), np.zeros(k, np.int64)
        for _, matrix in _matrices(batches, dimensions):
            number, _, _ = nearest(matrix, tree.value)
            np.add.at(total, number, matrix)
            count += np.bincount(number, minlength=k)
        columns = [pa.array(np.arange(k)), pa.array(count), *map(pa.array, np.ascontiguousarray(total.T))]
        yield pa.RecordBatch.from_arrays(columns, ["number", "n", *(f"s{i}" for i in range(dimensions))])

    parts = [f"s{i}" for i in range(dimensions)]
    schema = ", ".join(f"{c} bigint" for c in ["number", "n", *parts])
    found = vectors.mapInArrow(sums, schema).groupBy("number").agg(*(F.sum(c).alias(c) for c in ["n", *parts]))
    moved = centroids.copy()
    for row in found.where("n > 0").collect():  # one row a centroid
        moved[row.number] = [row[c] // row.n for c in parts]
    tree.unpersist()
    return moved


def assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and ``distance`` (squared) of every vector."""
    tree = vectors.sparkSession.sparkContext.broadcast(build_tree(centroids))
    dimensions = centroids.shape[1]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, matrix in _matrices(batches, dimensions):
            number, squared, _ = nearest(matrix, tree.value)
            columns = [part.column("vec_id"), pa.array(number, pa.int32()), pa.array(squared)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(search, f"vec_id {id_type}, cluster int, distance bigint")


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS,
    scale: int = SCALE, seed: int = SEED,
) -> tuple[DataFrame, np.ndarray]:
    """Every usable vector with its cluster and squared distance, and the final centroids.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. Repeated rows
    count as often as they stand there. A vector without an id is assigned, but never
    chosen as a first centroid. With fewer vectors than ``clusters`` there are fewer clusters.
    """
    whole = stored(whole_vectors(vectors, dimensions, scale), "whole-vectors")
    centroids = first_centroids(whole, clusters, seed)
    if not len(centroids):
        return assigned(whole.limit(0), np.zeros((1, dimensions), np.int64)), centroids
    for _ in range(rounds):
        centroids = moved_centroids(whole, centroids)
    return assigned(whole, centroids), centroids


def vector_cluster_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every vector, with the sums of squared distances and its centroid's digest."""
    found, centroids = cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    found = stored(found, "vector-clusters")
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    per_cluster = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()  # one row a cluster
    inertia = sum(row.cluster_inertia for row in per_cluster)
    clusters = spark.createDataFrame(
        [(row.cluster, row.cluster_inertia, inertia, digests[row.cluster]) for row in per_cluster],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string",
    )
    return found.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


ship_by_value(__name__)
