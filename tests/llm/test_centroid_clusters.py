"""Clusters equal those of plain loops over Python integers."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetwire.llm import centroid_clusters as cc
from tests.llm import corpus

SCHEMA = "vec_id bigint, embedding array<float>, cluster int, s0 string"


def made_up_vectors(n: int = 300, seed: int = 3) -> list[tuple[int, list[float | None] | None]]:
    """Vectors around a few centres, with ties, repeats and unusable ones."""
    rng = random.Random(seed)
    centres = [[rng.uniform(-0.4, 0.4) for _ in range(64)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, 0.05) for x in rng.choice(centres)]) for i in range(n)]
    rows += [(n + i, [rng.choice([-1.0, 0.0, 1.0])] * 64) for i in range(40)]
    rows += [(900, None), (901, []), (902, [0.1] * 63), (903, [0.1] * 65), (904, [0.1] * 63 + [None])]
    rows += [(905, [math.nan] + [0.1] * 63), (906, [0.1] * 63 + [-math.inf]), (5, rows[5][1]), (907, [-0.0] * 64)]
    return rows


def expected(rows):
    """The same clustering, one vector and one centroid after the other."""
    kept = []
    for vec_id, v in rows:
        if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v):
            kept.append((vec_id, [math.floor(64 * float(np.float32(x))) for x in v]))
    kept.sort(key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in kept[:16]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(3):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [
            [sum(column) // len(groups[i]) for column in zip(*groups[i])] if i in groups else c
            for i, c in enumerate(centroids)
        ]
    found = [(vec_id, *reversed(nearest(v))) for vec_id, v in kept]
    inertia = sum(d for _, _, d in found)
    return sorted(
        (i, c, d, sum(e for _, k, e in found if k == c), inertia,
         hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
        for i, c, d in found
    )


def report(spark, folder, rows):
    df = spark.createDataFrame([(i, v, 7, "x") for i, v in rows], SCHEMA).repartition(6)
    return cc.vector_cluster_report(spark, corpus.write_tables(folder, embeddings=df))


@pytest.mark.parametrize("n", [300, 3])
def test_equals_plain_loops(spark, tmp_path, n):
    rows = made_up_vectors(n)
    assert sorted(map(tuple, report(spark, tmp_path, rows).collect())) == expected(rows)


def test_fewer_vectors_than_clusters_and_none(spark, tmp_path):
    rows = [(i, [i / 10] * 64) for i in range(5)]
    assert sorted(map(tuple, report(spark, tmp_path / "five", rows).collect())) == expected(rows)
    assert report(spark, tmp_path / "none", [(1, None)]).count() == 0
    assert report(spark, tmp_path / "empty", []).count() == 0


def test_search_prunes_and_keeps_ties():
    rng = np.random.default_rng(5)
    centres = rng.integers(-400, 400, (8, 64))
    centroids = np.concatenate([centres + rng.integers(-3, 4, (8, 64)) for _ in range(4)] + [centres[:3], centres[:3]])
    vectors = np.concatenate([centres[rng.integers(0, 8, 500)], (centres[:4] + centres[4:]) // 2])
    number, squared, visits = cc.nearest(vectors, cc.build_tree(centroids))
    all_distances = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (number == all_distances.argmin(axis=1)).all() and (squared == all_distances.min(axis=1)).all()
    assert visits < 0.7 * all_distances.size


def test_too_large_components_fail(spark):
    df = spark.createDataFrame([(1, [3e30] * 64, 1, "x")], SCHEMA)
    with pytest.raises(Exception, match="beyond"):
        cc.whole_vectors(df).agg(F.count("*")).collect()
