"""Hot spots and simplified trips against brute-force versions on small rows."""

import math
from random import Random

import pandas as pd
import pytest

from fleetwire.plans import paths


def _holds(ring, y, x):
    """Whether a ray from the position to the east crosses an odd number of edges."""
    edges = zip(ring, ring[1:] + ring[:1])
    return sum((y1 > y) != (y2 > y) and x < x1 + (x2 - x1) * (y - y1) / (y2 - y1) for (y1, x1), (y2, x2) in edges) % 2 == 1


def _kept(points, tolerance):
    """Indexes of the positions that stay, by plain recursion."""
    def off(p, a, b):
        (y, x), (ay, ax), (by, bx) = p, a, b
        length = (by - ay) ** 2 + (bx - ax) ** 2
        t = max(0, min(1, ((y - ay) * (by - ay) + (x - ax) * (bx - ax)) / length)) if length else 0
        return math.dist((y, x), (ay + t * (by - ay), ax + t * (bx - ax)))

    def between(i, j):
        if j - i < 2:
            return []
        far = max(range(i + 1, j), key=lambda k: (off(points[k], points[i], points[j]), -k))
        return [*between(i, far), far, *between(far, j)] if off(points[far], points[i], points[j]) > tolerance else []

    return sorted({0, len(points) - 1, *between(0, len(points) - 1)})


@pytest.mark.parametrize("stretch_rows", [12, 50_000])
def test_simplified_trips_match_brute_force(spark, tmp_path, stretch_rows):
    rng, rows, want = Random(6), [], set()
    lengths = {("a", 1): 1, ("a", 2): 2, ("b", 1): 150, ("b", 2): 40, ("c", 1): 30}
    for (device, trip), n in lengths.items():
        y = x = 0.0
        points = []
        for _ in range(n):
            y, x = y + rng.uniform(-1, 2), x + rng.uniform(-1, 2)
            points.append((0.0, 0.0) if device == "c" else (y, x))  # device c stands still
        start = len(rows)
        base = max((r[3] for r in rows if r[0] == device), default=-1_000_000) + 1_000_000
        rows += [(device, trip, start + i, base + i * 60_000, *p) for i, p in enumerate(points)]
        want |= {(device, trip, pos + 1, start + i) for pos, i in enumerate(_kept(points, 1.5))}
    tracks = spark.createDataFrame(
        [(r[2], r[0], *r[3:]) for r in rows], "message_id long, device_id string, track_ms long, latitude double, longitude double"
    )
    paths.numbered_trips(tracks).write.parquet(f"{tmp_path}/trips")
    found = paths.simplified(spark.read.parquet(f"{tmp_path}/trips"), f"{tmp_path}/passes", 1.5, stretch_rows).collect()
    assert {(r.device_id, r.session_no, r.pos, r.message_id) for r in found} == want and len(found) == len(want)


def test_only_trips_too_long_for_a_task_are_cut_in_passes(spark, tmp_path):
    # Made-up zigzags; every position stays.
    lengths = {"a": 1, "b": 2, "c": 8, "d": 9}
    rows = [(device, 1, i + 1, 100 * n + i, float(i % 2), float(i)) for device, n in lengths.items() for i in range(n)]
    spark.createDataFrame(rows, paths._KEPT).write.parquet(f"{tmp_path}/trips")
    found = paths.simplified(spark.read.parquet(f"{tmp_path}/trips"), f"{tmp_path}/passes", 0.1, 7).collect()
    assert sorted((r.device_id, r.pos, r.message_id) for r in found) == [(r[0], r[2], r[3]) for r in rows]
    assert {r.device_id for r in spark.read.parquet(f"{tmp_path}/passes/pass=0").collect()} == {"d"}


def test_trips_and_their_rows_are_numbered_from_one_reading(spark, tmp_path):
    minute = 60_000
    # Reports in order: without a time, at equal times, after pauses, and in other chunks of time.
    times = [None, None, 0, 0, minute, 7 * minute, 9 * minute, 12 * minute, 40 * minute, 41 * minute]
    trips = [1, 2, 3, 3, 3, 4, 4, 4, 5, 5]
    rows = [(10 * i + k, device, t, 1.0, 2.0) for k, device in enumerate("xy") for i, t in enumerate(times)]
    columns = "message_id long, device_id string, track_ms long, latitude double, longitude double"
    spark.createDataFrame(rows * 2, columns).write.parquet(f"{tmp_path}/tracks")
    numbered = paths.numbered_trips(spark.read.parquet(f"{tmp_path}/tracks").distinct())
    found = sorted((r.device_id, r.row_no, r.session_no, r.message_id) for r in numbered.collect())
    assert found == [(device, i + 1, trip, 10 * i + k) for k, device in enumerate("xy") for i, trip in enumerate(trips)]
    ran = numbered._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert ran.count("FileScan parquet") == 1


def test_trips_may_go_on_in_the_next_batch():
    rng = Random(3)
    trips = {trip: [(rng.uniform(0, 9), rng.uniform(0, 9)) for _ in range(n)] for trip, n in enumerate([3, 40, 4, 4, 25])}
    # Sorted rows between the ends of each trip, cut into batches without regard to trips.
    rows = pd.DataFrame([
        ("a", trip, i, 100 * trip + i, *points[i], 0, *points[0], len(points) - 1, *points[-1])
        for trip, points in trips.items() for i in range(1, len(points) - 1)
    ], columns=[*paths._KEPT_COLUMNS, *[f"{side}_{c}" for side in "ab" for c in paths._POINT]])
    want = [100 * trip + i for trip, points in trips.items() for i in _kept(points, 1.5)[1:-1]]
    for size in (1, 7, 1000):
        batches = [rows[at : at + size] for at in range(0, len(rows), size)]
        found = pd.concat(paths._finish(1.5)(iter(batches)))
        assert list(found["message_id"]) == want
    assert not list(paths._finish(1.5)(iter([])))
