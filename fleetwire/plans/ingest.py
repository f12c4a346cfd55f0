"""Jobs over raw landed messages: decoding, keying, routing, profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import topics as TP
from ..operators import messages as M
from ..operators import windows as W
from ..schemas import MESSAGE_COLUMNS
from ..sources.archive import read_range
from ..sources.tables import read_table
from . import reference_sql as R

# Filters shown by the routing report: every track, one region, everything.
ROUTING_FILTERS = ("fleet/+/+/track", "fleet/r1/#", "#")


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "messages")


def decode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message's payload as one UTF-8 line (bad bytes as U+FFFD)."""
    return M.decode_payloads(_messages(spark, tables_dir))


def split_payload_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per message and comma-separated payload field."""
    return M.split_payload_fields(_messages(spark, tables_dir))


def key_by_first_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message keyed by its first payload field (the device id)."""
    return M.key_by_first_field(_messages(spark, tables_dir))


def match_filters(messages: DataFrame, filters: tuple[str, ...]) -> DataFrame:
    """``filter, message_id, topic`` for every message and matching filter.

    All filters are validated up front (an invalid one raises) and checked in
    a single scan: each row carries the array of filters it matches, which is
    exploded.
    """
    for f in filters:
        TP.validate_filter(f)
    hits = F.array(*[F.when(TP.topic_matches("topic", f), F.lit(f)) for f in filters])
    return (
        messages.select("message_id", "topic", F.explode(F.array_compact(hits)).alias("filter"))
        .select("filter", "message_id", "topic")
    )


def topic_filter_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages routed to each of the standard routing filters."""
    return match_filters(_messages(spark, tables_dir), ROUTING_FILTERS)


def assign_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message labelled with the end of its 5-second arrival batch."""
    m = _messages(spark, tables_dir).select("message_id", "received_at")
    return W.assign_batch(m, "received_at", "5 seconds", "batch_end")


def dedup(messages: DataFrame, redelivery_window_s: int = 60) -> DataFrame:
    """One row per logical message.

    Re-landed copies (same ``message_id``) collapse to one row. A broker
    redelivery (``dup`` true) is dropped when an original (``dup`` false)
    with the same topic and payload bytes arrived at most
    ``redelivery_window_s`` seconds before it, or at the same time.

    Originals are first reduced to the least and greatest arrival per topic,
    payload digest and time bucket, with buckets as wide as the window.
    A redelivery in bucket ``b`` is covered when bucket ``b`` has an original
    no later than it, or bucket ``b - 1`` has one no earlier than its time
    minus the window. Each redelivery probes two buckets, so the check is an
    equi-join that never pairs the many copies of one payload with each other,
    and it moves digests instead of payloads.
    """
    width_us = redelivery_window_s * 1_000_000
    unique = M.distinct_by_id(messages.select(*MESSAGE_COLUMNS))
    bucket = F.floor(F.unix_micros("received_at") / F.lit(width_us))
    keyed = unique.select(
        "message_id", "topic", F.sha2("payload", 256).alias("_digest"), "dup", "received_at", bucket.alias("_b")
    )
    originals = (
        keyed.filter(~F.col("dup"))
        .groupBy("topic", "_digest", F.col("_b").alias("_pb"))
        .agg(F.min("received_at").alias("_first"), F.max("received_at").alias("_last"))
    )
    probes = keyed.filter("dup").withColumn("_pb", F.explode(F.array(F.col("_b"), F.col("_b") - 1)))
    window = F.expr(f"INTERVAL {redelivery_window_s} SECONDS")
    covered = F.when(F.col("_pb") == F.col("_b"), F.col("_first") <= F.col("received_at")).otherwise(
        F.col("_last") >= F.col("received_at") - window
    )
    redelivered = probes.join(originals, ["topic", "_digest", "_pb"]).filter(covered).select("message_id")
    return unique.join(redelivered, "message_id", "left_anti")


def dedup_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed messages without re-landed copies and covered redeliveries."""
    return dedup(_messages(spark, tables_dir))


READ_SINCE = "2026-03-02 07:00:00Z"
READ_UNTIL = "2026-03-02 09:00:00Z"


def read_messages_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill read of two hours of messages, 07:00 to 09:00 UTC."""
    return read_range(_messages(spark, tables_dir), READ_SINCE, READ_UNTIL)


def message_kind(topic: str = "topic") -> F.Column:
    """``track``/``status``/... for four-level fleet topics, ``sys`` for broker
    topics, else ``other``."""
    t = F.col(topic)
    return (
        F.when(TP.topic_matches(t, "fleet/+/+/+"), TP.topic_level(t, 3))
        .when(t.startswith(M.SYS_PREFIX), F.lit("sys"))
        .otherwise(F.lit("other"))
    )


def message_size_by_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload size profile per kind of message."""
    m = _messages(spark, tables_dir).select(
        message_kind().alias("kind"), F.octet_length("payload").alias("_len")
    )
    return m.groupBy("kind").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("_len").cast("long").alias("total_bytes"),
        F.min("_len").cast("int").alias("min_bytes"),
        F.max("_len").cast("int").alias("max_bytes"),
        F.avg("_len").alias("mean_bytes"),
    )


def topic_level_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message counts by first topic level, first two levels and in total.

    One ``rollup`` aggregation: partial counts per (level1, level2) are
    combined map-side before the shuffle.
    """
    m = _messages(spark, tables_dir).select(
        TP.topic_level("topic", 0).alias("level1"), TP.topic_level("topic", 1).alias("level2")
    )
    r = m.rollup("level1", "level2").agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_g")
    )
    depth = F.when(F.col("_g") == 0, 2).when(F.col("_g") == 1, 1).otherwise(0)
    return r.select(depth.cast("int").alias("depth"), "level1", "level2", "n")


def receiver_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and payload bytes per receiver and five minutes of arrival."""
    m = _messages(spark, tables_dir)
    return m.groupBy("received_by", W.batch_end("received_at", "5 minutes").alias("window_end")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("payload")).cast("long").alias("bytes")
    )


def retained_state(messages: DataFrame) -> DataFrame:
    """The broker's retained store: last retained payload per topic.

    The last row per topic is the greatest ``(received_at, message_id)``;
    an empty payload clears the topic. ``max_by`` aggregates map-side, so a
    topic retained millions of times still shuffles one row per task.
    """
    r = messages.filter(F.col("retained"))
    last = r.groupBy("topic").agg(
        F.max_by(
            F.struct("message_id", "payload", "received_at"), F.struct("received_at", "message_id")
        ).alias("_last")
    )
    return last.select("topic", "_last.message_id", "_last.payload", "_last.received_at").filter(
        F.octet_length("payload") > 0
    )


def retained_topic_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a new subscriber would receive as retained messages, per topic."""
    return retained_state(_messages(spark, tables_dir))


def parse_broker_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The broker's ``$SYS`` messages as a typed metric time series."""
    from ..operators.tracks import parse_broker_metrics as parse

    return parse(_messages(spark, tables_dir))


_BATCH_END_US = f"({R.US.format('received_at')} // 5000000 + 1) * 5000000"

REFERENCE_SQL = {
    "decode_payloads": f"SELECT message_id, {R.LINE} AS line FROM messages",
    "key_by_first_field": f"SELECT message_id, device_id FROM ({R.KEYED})",
    "split_payload_fields": f"""
        SELECT message_id, (pos - 1)::INTEGER AS pos, fields[pos] AS field
        FROM ({R.KEYED}), unnest(range(1, len(fields) + 1)) AS t(pos)
    """,
    "topic_filter_match": f"""
        SELECT 'fleet/+/+/track' AS filter, message_id, topic FROM messages WHERE {R.TRACK_TOPIC}
        UNION ALL
        SELECT 'fleet/r1/#', message_id, topic FROM messages
        WHERE topic = 'fleet/r1' OR starts_with(topic, 'fleet/r1/')
        UNION ALL
        SELECT '#', message_id, topic FROM messages WHERE NOT starts_with(topic, '$')
    """,
    "assign_batches": f"""
        SELECT message_id, {R.TS.format(R.US.format('received_at'))} AS received_at,
               {R.TS.format(_BATCH_END_US)} AS batch_end
        FROM messages
    """,
    "read_messages_range": """
        SELECT * FROM messages
        WHERE received_at >= TIMESTAMPTZ '2026-03-02 07:00:00+00'
          AND received_at < TIMESTAMPTZ '2026-03-02 09:00:00+00'
    """,
    "topic_level_rollup": """
        SELECT (2 - grouping(level1) - grouping(level2))::INTEGER AS depth, level1, level2, count(*) AS n
        FROM (SELECT string_split(topic, '/')[1] AS level1,
                     CASE WHEN len(string_split(topic, '/')) >= 2 THEN string_split(topic, '/')[2] END AS level2
              FROM messages)
        GROUP BY GROUPING SETS ((level1, level2), (level1), ())
    """,
    "receiver_load": f"""
        SELECT received_by, {R.TS.format(f"({R.US.format('received_at')} // 300000000 + 1) * 300000000")} AS window_end,
               count(*) AS n, sum(octet_length(payload))::BIGINT AS bytes
        FROM messages GROUP BY ALL
    """,
    "retained_topic_state": """
        SELECT topic, message_id, payload, received_at FROM (
            SELECT *, row_number() OVER (PARTITION BY topic ORDER BY received_at DESC, message_id DESC) AS rn
            FROM messages WHERE retained)
        WHERE rn = 1 AND octet_length(payload) > 0
    """,
    "dedup_messages": """
        WITH u AS (SELECT DISTINCT * FROM messages)
        SELECT * FROM u AS a
        WHERE NOT (a.dup AND EXISTS (
            SELECT 1 FROM u AS b
            WHERE NOT b.dup AND b.topic = a.topic AND b.payload = a.payload
              AND epoch_us(a.received_at) - epoch_us(b.received_at) BETWEEN 0 AND 60000000))
    """,
    "message_size_by_kind": """
        SELECT kind, count(*) AS n, sum(b)::BIGINT AS total_bytes, min(b)::INTEGER AS min_bytes,
               max(b)::INTEGER AS max_bytes, avg(b) AS mean_bytes
        FROM (SELECT CASE WHEN len(string_split(topic, '/')) = 4 AND string_split(topic, '/')[1] = 'fleet'
                          THEN string_split(topic, '/')[4]
                          WHEN starts_with(topic, '$SYS/') THEN 'sys' ELSE 'other' END AS kind,
                     octet_length(payload) AS b
              FROM messages)
        GROUP BY kind
    """,
    "parse_broker_metrics": f"""
        SELECT message_id, substr(topic, 6) AS metric, received_at,
               CASE WHEN regexp_full_match(line, '{R.INT_RE}', 's') THEN try_cast(line AS BIGINT) END AS value
        FROM (SELECT *, {R.LINE} AS line FROM messages WHERE starts_with(topic, '$SYS/'))
    """,
}
