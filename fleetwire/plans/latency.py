"""Jobs on the delay between a device's own clock and arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import topics as TP
from ..operators import messages as M
from ..operators import quantiles as Q
from ..operators import sequences as S
from ..operators import tracks as TR
from ..sources.tables import read_table, written
from . import reference_sql as R

SKEW_LIMIT_MS = 60_000
BUFFERED_MS = 60_000
QUANTILE_ACCURACY = 10_000
# Message ids in a range of landing order: 2 to this power.
LANDING_RANGE_BITS = 18


def track_latencies(messages: DataFrame) -> DataFrame:
    """Valid track rows (one per message id) with ``latency_ms``.

    ``latency_ms`` is arrival in whole epoch milliseconds (truncated) minus
    the sender time; it is negative for a device clock running ahead.
    """
    t = TR.valid_tracks(messages, ["track_ms"], extra=["received_at", "topic"])
    return t.select(
        "message_id",
        "device_id",
        TP.topic_level("topic", 1).alias("region"),
        (F.unix_millis("received_at") - F.col("track_ms")).alias("latency_ms"),
    )


def _latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return track_latencies(read_table(spark, tables_dir, "messages"))


def latency_counts(lat: DataFrame) -> DataFrame:
    """How often each device has each latency."""
    return Q.value_counts(lat, "device_id", "latency_ms")


def _counted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``latency_counts`` of all messages, written once because their readers need them more than once."""
    return written(latency_counts(_latency(spark, tables_dir)), "latency", "counts")


def device_medians(counts: DataFrame) -> DataFrame:
    """``device_id, n, median_ms`` with the median at rank ``ceil(n/2)``."""
    return Q.values_at_ranks(counts, "device_id", "latency_ms", {"median_ms": Q.rank_of(0.5)})


def arrival_latency_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: count, median, 95th percentile and greatest latency.

    The order statistics are exact and found on counted values
    (``values_at_ranks``), so a device with a huge share of the traffic never
    has to fit in one task.
    """
    wanted = {"median_ms": Q.rank_of(0.5), "p95_ms": Q.rank_of(0.95), "max_ms": F.col("_n")}
    return Q.values_at_ranks(_counted(spark, tables_dir), "device_id", "latency_ms", wanted)


def approx_latency_quantiles_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latency quantiles per region from a mergeable sketch.

    ``percentile_approx`` keeps a bounded summary per region and task, with a
    rank error of at most ``n / QUANTILE_ACCURACY``; ``n`` is exact.
    """
    lat = _latency(spark, tables_dir)
    q = F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return lat.groupBy("region").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "region",
        "n",
        F.col("_q")[0].cast("long").alias("q50"),
        F.col("_q")[1].cast("long").alias("q90"),
        F.col("_q")[2].cast("long").alias("q99"),
    )


def clock_skew_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices whose median latency is beyond one minute either way."""
    med = device_medians(_counted(spark, tables_dir))
    return med.filter(F.abs(F.col("median_ms")) > SKEW_LIMIT_MS).select("device_id", "n", "median_ms")


def buffered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device, the track messages that arrived over a minute later than
    the device's median latency (a sign of offline buffering)."""
    counts = _counted(spark, tables_dir)
    med = device_medians(counts).select("device_id", "median_ms")
    delay = F.col("latency_ms") - F.col("median_ms")
    return (
        counts.join(med, "device_id")
        .filter(delay > BUFFERED_MS)
        .groupBy("device_id")
        .agg(F.sum("n_rows").alias("n_buffered"), F.max(delay).alias("max_delay_ms"))
    )


def late_rows(messages: DataFrame, lateness_s: int = 300, length_s: int = 30, slide_s: int = 5) -> DataFrame:
    """Messages that a streaming count over sliding windows would drop as too late.

    A stream reading the messages in landing order (``message_id``) keeps a
    watermark of the greatest arrival seen so far minus ``lateness_s``. A count drops
    a row from every window that ended at or before the watermark; a row is lost once
    the last of its windows has. Spark moves the watermark between micro-batches; this
    report uses the strictest form, where every earlier row has already moved it.

    The running maximum over landing order is a global prefix maximum. It is
    computed per range of ``message_id`` and then offset by the maximum of all
    earlier ranges, so no single task holds the table.
    """
    rows = M.distinct_by_id(messages.select("message_id", "topic", "received_at"))
    rows = rows.withColumn("_all", F.lit(0)).withColumn("_t", F.unix_micros("received_at"))
    rows = rows.withColumn(S.CHUNK, F.shiftright("message_id", LANDING_RANGE_BITS))
    rows = S.with_previous_max(rows, ["_all"], ["message_id"], "_t", "_seen")
    watermark = F.col("_seen") - F.lit(lateness_s * 1_000_000)
    last_end = (F.floor(F.col("_t") / F.lit(slide_s * 1_000_000)) * slide_s + length_s) * 1_000_000
    return rows.filter(last_end <= watermark).select(
        "message_id",
        "topic",
        "received_at",
        F.timestamp_micros(watermark).alias("watermark"),
        ((watermark - F.col("_t")) / F.lit(1_000_000.0)).alias("behind_seconds"),
    )


def late_rows_behind_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed messages that the sliding counts would drop with five minutes of lateness."""
    return late_rows(read_table(spark, tables_dir, "messages"))


# Distinct valid track messages with their latency in ms, ranked per device.
_RANKED_LATENCY_SQL = f"""
    SELECT device_id, lat, row_number() OVER (PARTITION BY device_id ORDER BY lat) AS rk,
           count(*) OVER (PARTITION BY device_id) AS n
    FROM (SELECT DISTINCT message_id, device_id,
                 {R.US.format('received_at')} // 1000 - try_cast(fields[2] AS BIGINT) AS lat
          FROM ({R.tracks(R.TRACK_TOPIC)}) WHERE ok)
"""
_MEDIANS_SQL = f"""
    SELECT device_id, n, max(lat) FILTER (WHERE rk = (n + 1) // 2) AS median_ms,
           max(lat) FILTER (WHERE rk = (95 * n + 99) // 100) AS p95_ms, max(lat) AS max_ms
    FROM ({_RANKED_LATENCY_SQL}) GROUP BY device_id, n
"""

REFERENCE_SQL = {
    "arrival_latency_per_device": _MEDIANS_SQL,
    "clock_skew_devices": f"SELECT device_id, n, median_ms FROM ({_MEDIANS_SQL}) WHERE abs(median_ms) > 60000",
    "buffered_messages": f"""
        SELECT device_id, count(*) AS n_buffered, max(lat - median_ms) AS max_delay_ms
        FROM ({_RANKED_LATENCY_SQL}) JOIN ({_MEDIANS_SQL}) USING (device_id)
        WHERE lat - median_ms > 60000
        GROUP BY device_id
    """,
    "late_rows_behind_watermark": """
        SELECT message_id, topic, received_at, make_timestamp(seen - 300000000) AS watermark,
               (seen - 300000000 - t) / 1e6 AS behind_seconds
        FROM (SELECT message_id, topic, received_at, epoch_us(received_at) AS t,
                     max(epoch_us(received_at)) OVER (ORDER BY message_id
                                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
              FROM (SELECT DISTINCT message_id, topic, received_at FROM messages))
        WHERE t // 5000000 * 5000000 + 30000000 <= seen - 300000000
    """,
}
