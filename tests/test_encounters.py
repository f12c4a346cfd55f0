"""Encounters equal a comparison of every position with every other one."""

import math
import random

from pyspark.sql import functions as F

from fleetwire.plans.encounters import encounters, visits


def feet(a, b) -> float:
    (lat1, lon1), (lat2, lon2) = ([math.radians(v) for v in p[2:]] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 20_902_231.0 * math.asin(min(1.0, math.sqrt(h)))


def test_equals_all_pairs_also_at_poles_and_date_line(spark):
    rng = random.Random(11)
    # Made-up places: a depot, the date line (from both sides), both poles.
    places = [(48.1, 11.5), (10.0, 180.0), (10.0, -180.0), (89.9999, 20.0), (89.9999, -160.0), (-90.0, 0.0)]
    rows = []
    for i in range(500):
        lat, lon = rng.choice(places)
        spread = 0.002 / max(0.01, math.cos(math.radians(lat)))
        rows.append((f"D{i % 9}", rng.randrange(0, 900_000), lat + rng.uniform(-0.001, 0.001), lon + rng.uniform(-spread, spread)))
    rows += rows[:50] + [("D1", None, 1.0, 1.0), (None, 1, 1.0, 1.0)]
    want = {}
    whole = [r for r in rows if None not in r]
    for a in whole:
        for b in whole:
            if a[0] < b[0] and abs(a[1] - b[1]) <= 60_000 and feet(a, b) <= 500:
                first, last, least = want.get((a[0], b[0]), (math.inf, 0, math.inf))
                want[a[0], b[0]] = min(first, a[1], b[1]), max(last, a[1], b[1]), min(least, feet(a, b))
    df = spark.createDataFrame(rows, "device_id string, track_ms long, latitude double, longitude double")
    found = encounters(df).withColumns({c: F.unix_millis(c) for c in ("first_met_at", "last_met_at")}).collect()
    assert len(want) > 20
    assert {(r.device_a, r.device_b): (r.first_met_at, r.last_met_at, round(r.min_distance_ft, 4)) for r in found} == {
        pair: (first, last, round(least, 4)) for pair, (first, last, least) in want.items()
    }


def test_no_positions(spark):
    assert encounters(spark.createDataFrame([], "device_id string, track_ms long, latitude double, longitude double")).count() == 0


def test_only_one_of_two_neighbouring_cells_sends_its_positions(spark):
    # Made-up places on a line; cells are four wide and end at 0, 4, 8 and so on.
    rows = [(at,) for border in range(0, 400, 4) for at in (border - 0.25, border + 0.25)]
    found = visits(spark.createDataFrame(rows, "x double"), {"x": 1.0}).collect()
    assert sum(not r.is_visitor for r in found) == len(rows) == 200
    senders = [r.x for r in found if r.is_visitor]
    assert sorted(round(x / 4) * 4 for x in senders) == list(range(0, 400, 4))


def test_repeated_and_missing_positions(spark):
    near = [("A", 0, 10.0, 20.0), ("B", 30_000, 10.0001, 20.0), ("B", 90_000, 10.0, 20.0)]
    odd = [("C", None, 10.0, 20.0), (None, 0, 10.0, 20.0), ("C", 0, None, 20.0), ("C", 0, 10.0, None)]
    columns = "device_id string, track_ms long, latitude double, longitude double"
    once = encounters(spark.createDataFrame(near, columns)).collect()
    assert encounters(spark.createDataFrame(near * 3 + odd, columns)).collect() == once
    assert [(r.device_a, r.device_b) for r in once] == [("A", "B")]
