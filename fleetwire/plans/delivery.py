"""Jobs on outbound messages: stamping, encoding and delivery outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import payloads as P
from ..functions import topics as TP
from ..operators import tracks as TR
from ..session import new_run_dir, resumable_dir
from ..sources import archive as A
from ..sources import broker as B
from ..sources import ledger as LE
from ..sources.spool import SpoolClient, read_sent
from ..sources.tables import read_table, stream_table
from ..streaming.counts import drain
from . import reference_sql as R

# Send time used by the standard stamping jobs: 2026-03-02T12:00:00Z.
SEND_AT = "2026-03-02 12:00:00Z"
REPLAY_FILTER = "fleet/+/+/replay"

# Among receipts reported at the same time for the same attempt, the more
# final outcome wins: success, then timeout, then failure.
STATUS_RANK = {"success": 3, "timeout": 2, "failure": 1}


def send_at(at: str = SEND_AT) -> Column:
    return F.lit(at).cast(T.TimestampType())


def _outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "outbox")


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "delivery_log")


def stamp_lines(outbox: DataFrame, at: Column) -> DataFrame:
    """``message_id, line`` with every ``TIME`` replaced by ``at`` in epoch ms."""
    return outbox.select("message_id", P.stamp_time("line", at).alias("line"))


def stamp_outbox_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queued lines stamped with the standard send time."""
    return stamp_lines(_outbox(spark, tables_dir), send_at())


def encode_messages(outbox: DataFrame, at: Column) -> DataFrame:
    """Outbound messages: ``message_id, topic, qos, payload`` (UTF-8 bytes of
    the stamped line). Null lines are skipped; a missing QoS becomes 0."""
    return outbox.filter(F.col("line").isNotNull()).select(
        "message_id",
        "topic",
        F.coalesce(F.col("qos"), F.lit(0)).cast("int").alias("qos"),
        P.encode_utf8(P.stamp_time("line", at)).alias("payload"),
    )


def encode_outbox_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outbound messages to publish, stamped with the standard send time."""
    return encode_messages(_outbox(spark, tables_dir), send_at())


def status_rank(status: str = "status") -> Column:
    """Tie-break rank of a status (``STATUS_RANK``); 0 for anything else."""
    ranks = F.create_map(*[F.lit(x) for item in STATUS_RANK.items() for x in item])
    return F.coalesce(ranks[F.col(status)], F.lit(0))


def settle(log: DataFrame) -> DataFrame:
    """Per message: attempts, delivered, first success, final status, last report.

    Every aggregate is insensitive to exact repeats (max, min, any, max_by
    over a total order), so repeated receipts need no separate
    deduplication, and all of them combine map-side.
    """
    is_success = F.col("status") == "success"
    order = F.struct("reported_at", "attempt", status_rank().alias("_rank"))
    return log.groupBy("message_id").agg(
        F.max("attempt").alias("attempts"),
        F.bool_or(is_success).alias("delivered"),
        F.min(F.when(is_success, F.col("reported_at"))).alias("first_success_at"),
        F.max_by("status", order).alias("final_status"),
        F.max("reported_at").alias("updated_at"),
    )


def final_delivery_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settled delivery outcome of each message that has receipts."""
    return settle(_log(spark, tables_dir)).select(
        "message_id", "attempts", "delivered", "first_success_at", "final_status"
    )


def retry_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queued, non-empty lines never tried or tried without success."""
    log = _log(spark, tables_dir)
    per_msg = log.groupBy("message_id").agg(
        F.count_distinct("attempt").alias("_tries"),
        F.bool_or(F.col("status") == "success").alias("_delivered"),
        F.max_by("status", F.struct("reported_at", "attempt", status_rank().alias("_rank"))).alias("_last"),
    )
    cand = _outbox(spark, tables_dir).filter(F.col("line").isNotNull() & (F.col("line") != "")).select(
        "message_id", "topic"
    )
    tries = F.coalesce(F.col("_tries"), F.lit(0)).cast("int")
    return (
        cand.join(per_msg, "message_id", "left")
        .filter(~F.coalesce(F.col("_delivered"), F.lit(False)))
        .select(
            "message_id",
            "topic",
            tries.alias("tries"),
            F.col("_last").alias("last_status"),
            F.when(tries == 0, F.lit("never_tried")).otherwise(F.lit("failed")).alias("reason"),
        )
    )


def topic_prefix(topic: str = "topic") -> Column:
    """First two topic levels joined by a slash; a one-level topic is its own prefix."""
    levels = F.split(F.col(topic), "/", -1)
    return F.when(F.size(levels) >= 2, F.concat_ws("/", levels[0], levels[1])).otherwise(F.col(topic))


def next_attempts(outbox: DataFrame, log: DataFrame, base_s: int = 30) -> DataFrame:
    """When to send each message again that was tried without success.

    The wait after the last receipt is ``base_s`` seconds and doubles with every
    further try, up to the 32nd. Only queued, non-empty lines have a next attempt.
    """
    tried = log.groupBy("message_id").agg(
        F.count_distinct("attempt").cast("int").alias("tries"),
        F.max("reported_at").alias("last_reported_at"),
        F.bool_or(F.col("status") == "success").alias("_delivered"),
    )
    wait_us = F.pow(F.lit(2.0), F.least(F.col("tries") - 1, F.lit(31))).cast("long") * (base_s * 1_000_000)
    return (
        outbox.filter(F.col("line") != "").select("message_id", "topic")
        .join(tried.filter(~F.coalesce("_delivered", F.lit(False))).drop("_delivered"), "message_id")
        .withColumn("next_attempt_at", F.timestamp_micros(F.unix_micros("last_reported_at") + wait_us))
    )


def receipt_retry_backoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next attempt of every failing message, 30 seconds after one try, then doubling."""
    return next_attempts(_outbox(spark, tables_dir), _log(spark, tables_dir))


def delivery_outcomes_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish outcomes per topic prefix, with the share that failed or timed out."""
    log = _log(spark, tables_dir).distinct()
    counts = log.groupBy(topic_prefix().alias("prefix")).agg(
        F.count_distinct("message_id", "attempt").alias("tries"),
        F.count_if(F.col("status") == "success").alias("n_success"),
        F.count_if(F.col("status") == "failure").alias("n_failure"),
        F.count_if(F.col("status") == "timeout").alias("n_timeout"),
    )
    bad = F.col("n_failure") + F.col("n_timeout")
    return counts.withColumn("failure_share", F.try_divide(bad, bad + F.col("n_success")))


def publish_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time from queueing to the first successful send, per delivered line."""
    first = (
        _log(spark, tables_dir)
        .filter(F.col("status") == "success")
        .groupBy("message_id")
        .agg(F.min("reported_at").alias("first_success_at"))
    )
    latency = F.expr("(unix_micros(first_success_at) - unix_micros(created_at)) div 1000")
    return (
        _outbox(spark, tables_dir)
        .select("message_id", "created_at")
        .join(first, "message_id")
        .select("message_id", "created_at", "first_success_at", latency.cast("long").alias("latency_ms"))
    )


def orphan_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts for message ids that are not in the queue."""
    per_msg = _log(spark, tables_dir).distinct().groupBy("message_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("reported_at").alias("first_reported_at"),
        F.max("reported_at").alias("last_reported_at"),
    )
    queued = _outbox(spark, tables_dir).select("message_id")
    return per_msg.join(queued, "message_id", "left_anti")


def replay_roundtrip(outbox: DataFrame, at: Column) -> DataFrame:
    """Stamp and encode queued track replays, then parse them as a receiver
    would: ``message_id, is_valid, device_id, track_time``."""
    replays = outbox.filter(TP.topic_matches("topic", REPLAY_FILTER) & F.col("line").isNotNull())
    wire = replays.select("message_id", P.encode_utf8(P.stamp_time("line", at)).alias("payload"))
    cols = TR.parse_track_columns(P.decode_payload("payload"))
    return wire.select(
        "message_id",
        cols["is_valid"].alias("is_valid"),
        cols["device_id"].alias("device_id"),
        cols["track_time"].alias("track_time"),
    )


def replay_lines_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each queued track replay would arrive as a valid track record."""
    return replay_roundtrip(_outbox(spark, tables_dir), send_at())



# Session settings naming the broker the publishing jobs send to. Without a
# client setting the jobs make a dry run into a spool folder under the
# shared work folder.
BROKER_CLIENT_KEY = "spark.fleetwire.broker.client"
BROKER_OPTION_KEYS = {
    "endpoint": "spark.fleetwire.broker.endpoint",
    "cert_file": "spark.fleetwire.broker.certFile",
    "key_file": "spark.fleetwire.broker.keyFile",
}


def broker_settings(spark: SparkSession, run: str) -> tuple[object, dict, str | None]:
    """``(client, options, spool)`` for a publishing job: the configured
    client (an import path) and its connection options, or the spool client
    on a spool in the job's folder ``run``, whose path is returned as ``spool``."""
    client = spark.conf.get(BROKER_CLIENT_KEY, None)
    if client:
        options = {k: spark.conf.get(key, None) for k, key in BROKER_OPTION_KEYS.items()}
        return client, options, None
    return SpoolClient, {"spool": f"{run}/spool"}, f"{run}/spool"


def publish_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send every queued line, stamped and encoded, to its topic; the job
    fails if any send fails. The result is what the broker was sent when it
    is a spool, else the messages as published."""
    messages = encode_messages(_outbox(spark, tables_dir), send_at())
    client, options, spool = broker_settings(spark, new_run_dir(spark, "publish_outbox"))
    B.publish(messages, client, **options)
    if spool is None:
        return messages
    return read_sent(spark, spool).select("message_id", "topic", "qos", "payload")


def publish_outbox_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send queued lines as the outbox grows, from a checkpointed stream.

    Runs until all that is queued has been sent, and fails when a send fails. With
    ``spark.fleetwire.state.dir`` set, the next run goes on after the last committed
    batch, whose lines are never sent again; a batch that was cut off may repeat its
    messages unchanged. Returns all messages sent so far, as ``publish_outbox`` does.
    """
    outbox = stream_table(spark, tables_dir, "outbox*", _outbox(spark, tables_dir).schema)
    run = resumable_dir(spark, "publish_outbox_stream")
    client, options, spool = broker_settings(spark, run)
    drain(B.publish_stream(encode_messages(outbox, send_at()), client, f"{run}/checkpoint", **options))
    if spool is None:
        return encode_outbox_messages(spark, tables_dir)
    return read_sent(spark, spool).select("message_id", "topic", "qos", "payload")


def publish_with_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send every queued line and keep one receipt per message (success,
    failure or timeout with its time), written once and read back."""
    messages = encode_messages(_outbox(spark, tables_dir), send_at())
    run = new_run_dir(spark, "publish_with_receipts")
    client, options, _ = broker_settings(spark, run)
    return B.publish_receipts(messages, f"{run}/receipts", client, **options)


def publish_confirmed_outbox(outbox: DataFrame, client, options: dict, folder: str) -> DataFrame:
    """Send a stream of queued lines until each is confirmed; ``message_id, attempt, topic, line, status, reported_at``.

    Calling this again with the same folder sends what has been queued since, and what an
    interrupted run had not confirmed.
    """
    ledger = f"{folder}/ledger"
    drain(LE.publish_until_confirmed(encode_messages(outbox, send_at()), ledger, client, f"{folder}/checkpoint", **options))
    tries = LE.read_tries(outbox.sparkSession, ledger)
    return tries.select("message_id", "attempt", "topic", P.decode_payload("payload").alias("line"), "status", "reported_at")


def land_subscriptions(
    spark: SparkSession, topics: list[str], client, options: dict, archive: str, checkpoint: str,
    trigger: dict | None = None,
):
    """Start a stream that subscribes to ``topics`` and lands every received
    message once in the archive at ``archive``; returns the query."""
    return A.land_messages(B.subscribe(spark, topics, client, **options), archive, checkpoint, trigger)


def archive_subscriptions(
    spark: SparkSession, subscriptions: DataFrame, consumer: str, client, options: dict, folder: str
) -> DataFrame:
    """Archive what the broker holds for all valid subscriptions of ``consumer``; the archive as a table.

    Every message is stored under ``folder`` before it is confirmed to the broker, and
    archived once per ``message_id``, however often it is delivered. Calling this again
    with the same folder adds what has come since, also after a failed run.
    """
    own = subscriptions.filter((F.col("client_id") == consumer) & TP.filter_problem("topic_filter").isNull())
    # The connection has to name each of its filters, so one consumer's filters come to the driver.
    filters = [row.topic_filter for row in own.select("topic_filter").distinct().collect()]
    options = dict(options, client_id=consumer, journal=f"{folder}/received")
    drain(land_subscriptions(spark, filters, client, options, f"{folder}/archive", f"{folder}/checkpoint"))
    return A.read_archive(spark, f"{folder}/archive")


# Receipts with exact repeats removed, each with its status tie-break rank.
_RANKED_LOG = """
    SELECT *, CASE status WHEN 'success' THEN 3 WHEN 'timeout' THEN 2 WHEN 'failure' THEN 1 ELSE 0 END AS rk
    FROM (SELECT DISTINCT * FROM delivery_log)
"""
_SEND_MS = "1772452800000"

REFERENCE_SQL = {
    "receipt_retry_backoff": """
        SELECT message_id, any_value(o.topic) AS topic, count(DISTINCT attempt)::INTEGER AS tries,
               max(reported_at) AS last_reported_at,
               max(reported_at) + to_seconds(30 * (1 << (count(DISTINCT attempt) - 1)::INTEGER)) AS next_attempt_at
        FROM outbox o JOIN delivery_log USING (message_id)
        WHERE o.line <> ''
        GROUP BY message_id HAVING count(*) FILTER (WHERE status = 'success') = 0
    """,
    "publish_outbox_stream": f"""
        SELECT message_id, topic, coalesce(qos, 0)::INTEGER AS qos,
               encode(replace(line, 'TIME', '{_SEND_MS}')) AS payload
        FROM outbox WHERE line IS NOT NULL
    """,
    "stamp_outbox_lines": f"SELECT message_id, replace(line, 'TIME', '{_SEND_MS}') AS line FROM outbox",
    "encode_outbox_messages": f"""
        SELECT message_id, topic, coalesce(qos, 0)::INTEGER AS qos,
               encode(replace(line, 'TIME', '{_SEND_MS}')) AS payload
        FROM outbox WHERE line IS NOT NULL
    """,
    "publish_outbox": f"""
        SELECT message_id, topic, coalesce(qos, 0)::INTEGER AS qos,
               encode(replace(line, 'TIME', '{_SEND_MS}')) AS payload
        FROM outbox WHERE line IS NOT NULL
    """,
    "final_delivery_status": f"""
        SELECT message_id, max(attempt)::INTEGER AS attempts, bool_or(status = 'success') AS delivered,
               min(reported_at) FILTER (WHERE status = 'success') AS first_success_at,
               first(status ORDER BY reported_at DESC, attempt DESC, rk DESC) AS final_status
        FROM ({_RANKED_LOG}) GROUP BY message_id
    """,
    "retry_queue": f"""
        WITH per AS (
            SELECT message_id, count(DISTINCT attempt) AS tries, bool_or(status = 'success') AS delivered,
                   first(status ORDER BY reported_at DESC, attempt DESC, rk DESC) AS last_status
            FROM ({_RANKED_LOG}) GROUP BY message_id)
        SELECT o.message_id, o.topic, coalesce(p.tries, 0)::INTEGER AS tries, p.last_status,
               CASE WHEN coalesce(p.tries, 0) = 0 THEN 'never_tried' ELSE 'failed' END AS reason
        FROM outbox o LEFT JOIN per p USING (message_id)
        WHERE o.line IS NOT NULL AND o.line <> '' AND NOT coalesce(p.delivered, false)
    """,
    "delivery_outcomes_by_topic": """
        WITH log AS (
            SELECT *, CASE WHEN len(string_split(topic, '/')) >= 2
                           THEN string_split(topic, '/')[1] || '/' || string_split(topic, '/')[2]
                           ELSE topic END AS prefix
            FROM (SELECT DISTINCT * FROM delivery_log))
        SELECT prefix, count(DISTINCT (message_id, attempt)) AS tries,
               count(*) FILTER (WHERE status = 'success') AS n_success,
               count(*) FILTER (WHERE status = 'failure') AS n_failure,
               count(*) FILTER (WHERE status = 'timeout') AS n_timeout,
               (count(*) FILTER (WHERE status IN ('failure', 'timeout')))::DOUBLE
                 / count(*) FILTER (WHERE status IN ('success', 'failure', 'timeout')) AS failure_share
        FROM log GROUP BY prefix
    """,
    "publish_latency": """
        WITH ok AS (
            SELECT message_id, min(reported_at) AS first_success_at
            FROM delivery_log WHERE status = 'success' GROUP BY message_id)
        SELECT o.message_id, o.created_at, ok.first_success_at,
               trunc((epoch_us(ok.first_success_at) - epoch_us(o.created_at)) / 1000)::BIGINT AS latency_ms
        FROM outbox o JOIN ok USING (message_id)
    """,
    "orphan_receipts": """
        SELECT message_id, count(*) AS n_rows, min(reported_at) AS first_reported_at,
               max(reported_at) AS last_reported_at
        FROM (SELECT DISTINCT * FROM delivery_log)
        WHERE message_id NOT IN (SELECT message_id FROM outbox)
        GROUP BY message_id
    """,
    "replay_lines_roundtrip": f"""
        SELECT message_id, ok AS is_valid, fields[1] AS device_id,
               CASE WHEN ok THEN make_timestamp(try_cast(fields[2] AS BIGINT) * 1000) END AS track_time
        FROM (SELECT *, {R.VALID_TRACK} AS ok FROM (
                  SELECT *, {R.FIELDS} AS fields FROM (
                      SELECT message_id, replace(line, 'TIME', '{_SEND_MS}') AS line FROM outbox
                      WHERE regexp_full_match(topic, 'fleet/[^/]*/[^/]*/replay') AND line IS NOT NULL)))
    """,
}
