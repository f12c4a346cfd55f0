"""Places, regions and runs against brute-force versions on small rows."""

from datetime import datetime, timezone
from random import Random

from pyspark.sql import functions as F

from fleetwire.operators import quantiles as Q
from fleetwire.operators import sketches as SK

DAY = 86_400_000


def _inside(ring, lat, lon):
    odd = False
    for (y1, x1), (y2, x2) in zip(ring, ring[1:] + ring[:1]):
        if (y1 > lat) != (y2 > lat) and lon < x1 + (x2 - x1) * (lat - y1) / (y2 - y1):
            odd = not odd
    return odd


def test_ranks_on_counted_values(spark):
    rng = Random(2)
    values = {"hot": [int(rng.gauss(0, 90_000)) for _ in range(4_000)], "one": [7], "ties": [3] * 50 + [9] * 50}
    df = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "key string, v long")
    ranks = {"median": Q.rank_of(0.5), "p95": Q.rank_of(0.95), "top": F.col("_n")}
    got = {r.key: (r.n, r.median, r.p95, r.top) for r in Q.values_at_ranks(Q.value_counts(df, "key", "v"), "key", "v", ranks, bits=8).collect()}
    for key, vs in values.items():
        v, n = sorted(vs), len(vs)
        assert got[key] == (n, v[(n + 1) // 2 - 1], v[(95 * n + 99) // 100 - 1], v[-1])


def test_heavy_hitters_take_their_share_of_all_rows(spark):
    """Half of the rows have no key; there are more keys than the summary follows."""
    n = 200_000
    key = F.when(F.col("id") % 2 == 0, None).when(F.col("id") % 40 == 1, "often").when(F.col("id") % 130 == 3, "seldom")
    df = spark.range(n).select(F.when(F.col("id") % 2 == 0, None).otherwise(F.coalesce(key, F.concat(F.lit("k"), "id"))).alias("key"))
    got = {r.key: r.approx_share for r in SK.heavy_hitters(df, "key", 0.01).collect()}
    assert set(got) == {"often"}
    assert abs(got["often"] - 0.025) < 0.001
    assert SK.heavy_hitters(df.limit(0), "key", 0.01).count() == 0


def test_backoff_doubles_with_each_try(spark):
    from fleetwire.plans.delivery import next_attempts

    at = lambda s: datetime(2026, 3, 2, 12, 0, s, 5, tzinfo=timezone.utc)
    outbox = spark.createDataFrame([(i, "ops/x", "" if i == 4 else "ALERT") for i in range(1, 6)], "message_id long, topic string, line string")
    log = spark.createDataFrame(
        [(1, 1, "failure", at(0)), (2, 1, "failure", at(0)), (2, 2, "timeout", at(9)), (2, 2, "timeout", at(9)),
         (3, 1, "timeout", at(1)), (3, 1, "success", at(2)), (4, 1, "failure", at(0)), (9, 1, "failure", at(0))],
        "message_id long, attempt int, status string, reported_at timestamp",
    )
    got = {r.message_id: (r.tries, r.wait) for r in next_attempts(outbox, log).withColumn(
        "wait", F.unix_micros("next_attempt_at") - F.unix_micros("last_reported_at")).collect()}
    assert got == {1: (1, 30_000_000), 2: (2, 60_000_000)}
