"""Row-level operators over landed messages: decode, split, key, route."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import payloads as P
from ..functions import topics as TP

TRACK_FILTER = "fleet/+/+/track"
STATUS_FILTER = "fleet/+/+/status"
DIAG_FILTER = "fleet/+/+/diag"
FLEET_FILTER = "fleet/#"
SYS_PREFIX = "$SYS/"


def with_line(df: DataFrame, payload: str = "payload", out: str = "line") -> DataFrame:
    """Add ``line``: the payload decoded as UTF-8 (bad bytes as U+FFFD)."""
    return df.withColumn(out, P.decode_payload(payload))


def decode_payloads(messages: DataFrame) -> DataFrame:
    """``message_id, line`` for every message, repeats included."""
    return messages.select("message_id", P.decode_payload("payload").alias("line"))


def split_payload_fields(messages: DataFrame) -> DataFrame:
    """One row per message and field: ``message_id, pos, field``.

    A message with no fields gives no rows; ``posexplode`` drops it.
    """
    fields = P.split_fields(P.decode_payload("payload"))
    return messages.select("message_id", F.posexplode(fields).alias("pos", "field"))


def key_by_first_field(messages: DataFrame, out: str = "device_id") -> DataFrame:
    """``message_id`` and the first payload field as the message key."""
    return messages.select("message_id", P.first_field(P.decode_payload("payload")).alias(out))


def route(messages: DataFrame, topic_filter: str) -> DataFrame:
    """Messages whose topic matches ``topic_filter`` (validated first)."""
    return messages.filter(TP.topic_matches("topic", topic_filter))


def fleet_messages(messages: DataFrame) -> DataFrame:
    return route(messages, FLEET_FILTER)


def track_messages(messages: DataFrame) -> DataFrame:
    return route(messages, TRACK_FILTER)


def keyed_fleet_messages(messages: DataFrame, key: str = "device_id") -> DataFrame:
    """Fleet messages with ``line`` and their first-field key; rows without
    fields are skipped."""
    return (
        with_line(fleet_messages(messages))
        .withColumn(key, P.first_field("line"))
        .filter(F.col(key).isNotNull())
    )


def keyed_track_messages(messages: DataFrame, key: str = "device_id") -> DataFrame:
    """Track messages keyed by their first payload field, rows without fields skipped."""
    return (
        track_messages(messages)
        .select("message_id", "received_at", P.first_field(P.decode_payload("payload")).alias(key))
        .filter(F.col(key).isNotNull())
    )


def keyed_by_clean_device(messages: DataFrame) -> DataFrame:
    """Fleet messages keyed by the cleaned device id (``device_id``)."""
    return (
        fleet_messages(messages)
        .withColumn("raw_key", P.first_field(P.decode_payload("payload")))
        .filter(F.col("raw_key").isNotNull())
        .withColumn("device_id", P.clean_device_id("raw_key"))
    )


def distinct_by_id(df: DataFrame) -> DataFrame:
    """One row per ``message_id``.

    Rows sharing a ``message_id`` are identical re-landed copies, so a
    ``distinct`` over the projected columns is a deduplication by id. It is
    a hash aggregate with a map-side partial step, so a message copied many
    times collapses before the shuffle instead of landing in one task.
    """
    return df.distinct()
