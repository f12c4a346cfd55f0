"""Jobs that relate message traffic to the device registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import payloads as P
from ..functions import topics as TP
from ..operators import messages as M
from ..operators import tracks as TR
from ..sources.tables import read_table

SILENCE_MINUTES = 30
# Join keys that the messages of one device are dealt over.
SALTS = 32


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "messages")


def _devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "devices")


def clean_fleet_name(fleet: str = "fleet") -> F.Column:
    """Owning fleet trimmed and lower-cased, so ``HARBOR `` and ``harbor`` agree."""
    return F.lower(F.trim(F.col(fleet)))


def normalize_device_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fleet message's raw key, its cleaned id and whether it is registered.

    The registry has one row per ``device_id``, so the left join never adds
    rows; whether it is broadcast is left to Spark's size estimate.
    """
    keyed = M.keyed_by_clean_device(_messages(spark, tables_dir))
    known = _devices(spark, tables_dir).select("device_id", F.lit(True).alias("_known"))
    return keyed.join(known, "device_id", "left").select(
        "message_id", "raw_key", "device_id", F.coalesce("_known", F.lit(False)).alias("registered")
    )


def enrich_tracks_with_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid track records with registry attributes; unregistered kept."""
    m = M.track_messages(_messages(spark, tables_dir))
    t = TR.parse_tracks(m).filter("is_valid").select(
        "message_id", P.clean_device_id("device_id").alias("device_id"), "track_time"
    )
    dev = _devices(spark, tables_dir).select(
        "device_id", F.lit(True).alias("_known"), "region", clean_fleet_name().alias("fleet"), "model", "firmware"
    )
    return t.join(dev, "device_id", "left").select(
        "message_id", "device_id", "track_time",
        F.coalesce("_known", F.lit(False)).alias("registered"), "region", "fleet", "model", "firmware",
    )


def unknown_device_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload keys on fleet topics that match no registered device.

    Messages are first reduced to one row per key (partial aggregation), so
    the anti-join against the registry sees keys, not messages.
    """
    keyed = M.keyed_fleet_messages(_messages(spark, tables_dir), key="device_key")
    per_key = keyed.groupBy("device_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )
    known = _devices(spark, tables_dir).select(F.col("device_id").alias("device_key"))
    return per_key.join(known, "device_key", "left_anti")


def retired_device_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retired devices that still sent messages at or after retirement.

    A device may send a large share of all messages, so its messages are dealt over
    ``SALTS`` join keys and each retired device, of which there are few, has a row for
    each of them.
    """
    salt = F.pmod(F.hash("message_id"), F.lit(SALTS)).alias("_salt")
    keyed = M.keyed_by_clean_device(_messages(spark, tables_dir)).select("device_id", "received_at", salt)
    retired = _devices(spark, tables_dir).filter(F.col("retired_at").isNotNull()).select(
        "device_id", "retired_at", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt")
    )
    return (
        keyed.join(retired, ["device_id", "_salt"])
        .filter(F.col("received_at") >= F.col("retired_at"))
        .groupBy("device_id", "retired_at")
        .agg(F.count(F.lit(1)).alias("n"), F.max("received_at").alias("last_received_at"))
    )


def silent_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-service devices quiet for the last 30 minutes of data, or never heard.

    The cutoff is a scalar subquery over all messages, evaluated once.
    """
    msgs = _messages(spark, tables_dir)
    last_seen = (
        M.keyed_by_clean_device(msgs)
        .groupBy("device_id")
        .agg(F.max("received_at").alias("last_seen"))
    )
    cutoff = msgs.select(
        F.max("received_at") - F.expr(f"INTERVAL {SILENCE_MINUTES} MINUTES")
    ).scalar()
    in_service = _devices(spark, tables_dir).filter(F.col("retired_at").isNull()).select("device_id")
    return (
        in_service.join(last_seen, "device_id", "left")
        .filter(F.col("last_seen").isNull() | (F.col("last_seen") < cutoff))
        .select("device_id", "last_seen")
    )


def fleet_activity_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and active devices per owning fleet and hour.

    Messages are pre-aggregated to ``(device_id, hour)`` before the registry
    join, so the join moves one row per device and hour.
    """
    keyed = M.keyed_by_clean_device(_messages(spark, tables_dir))
    per_device = keyed.groupBy("device_id", F.date_trunc("hour", "received_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    dev = _devices(spark, tables_dir).select(
        "device_id", F.coalesce(clean_fleet_name(), F.lit("unassigned")).alias("fleet")
    )
    return per_device.join(dev, "device_id").groupBy("fleet", "hour").agg(
        F.sum("_n").alias("n"), F.count(F.lit(1)).alias("devices")
    )


def firmware_invalid_track_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of malformed track payloads per device firmware version.

    Rows are deduplicated by id and reduced to per-device counts before the
    registry join; the device is the third topic level.
    """
    m = M.track_messages(_messages(spark, tables_dir))
    cols = TR.parse_track_columns(P.decode_payload("payload"))
    rows = M.distinct_by_id(
        m.select("message_id", TP.topic_level("topic", 2).alias("device_id"), cols["is_valid"].alias("_ok"))
    )
    per_device = rows.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("_tracks"), F.count_if(~F.col("_ok")).alias("_invalid")
    )
    dev = _devices(spark, tables_dir).select("device_id", "firmware")
    return (
        per_device.join(dev, "device_id")
        .groupBy("firmware")
        .agg(F.sum("_tracks").alias("tracks"), F.sum("_invalid").alias("invalid"))
        .withColumn("invalid_share", F.col("invalid") / F.col("tracks"))
    )
_FLEET_NAME_SQL = "lower(trim(d.fleet))"

REFERENCE_SQL = {
}
