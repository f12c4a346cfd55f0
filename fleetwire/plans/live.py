"""Jobs that send messages from running streams: replayed tracks and speeding alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import payloads as P
from ..operators import messages as M
from ..operators import tracks as TR
from ..schemas import MESSAGES
from ..session import resumable_dir
from ..sources import archive as A
from ..sources import broker as B
from ..sources.spool import read_sent
from ..sources.tables import read_table, stream_table
from ..streaming.counts import drain
from . import reference_sql as R
from .delivery import broker_settings

REPLAY_SHIFT_MS = 6 * 60 * 60 * 1000
SPEEDING_MPH = 65
ALERT_INTERVAL_MS = 600_000


def replays(messages: DataFrame, shift_ms: int) -> DataFrame:
    """Outbound copies of valid track messages, sent ``shift_ms`` later by the sender's clock.

    Only the time changes; quotes, spaces and trailing commas stay. The last topic
    level ``track`` becomes ``replay``.
    """
    line = P.decode_payload("payload")
    device, time = F.substring_index(line, ",", 1), F.get(F.split(line, ",", 3), F.lit(1))
    rest = F.get(F.split(line, ",", 3), F.lit(2))
    moved = (time.try_cast("decimal(38,0)") + F.lit(shift_ms)).cast("string")
    return M.track_messages(messages).filter(TR.parse_track_columns(line)["is_valid"]).select(
        "message_id",
        F.regexp_replace("topic", r"track\z", "replay").alias("topic"),
        F.coalesce("qos", F.lit(0)).alias("qos"),
        P.encode_utf8(F.concat_ws(",", device, moved, rest)).alias("payload"),
    )


def speeding_alerts(messages: DataFrame, devices: DataFrame) -> DataFrame:
    """One outbound alert per registered device and ten minutes with a report above 65 mph.

    On a stream, the alerts already given are remembered across batches, whatever the
    order of messages; that state grows with alerts, not with messages.
    """
    cols = TR.parse_track_columns(P.decode_payload("payload"))
    start = (F.floor(cols["track_ms"] / F.lit(ALERT_INTERVAL_MS)) * ALERT_INTERVAL_MS).alias("start")
    fast = (
        M.track_messages(messages)
        .filter(cols["is_valid"] & (cols["speed_mph"] > SPEEDING_MPH) & cols["track_ms"].isNotNull())
        .select(P.clean_device_id(cols["device_id"]).alias("device_id"), start)
        .dropDuplicates(["device_id", "start"])
    )
    line = F.concat(F.lit("ALERT,"), F.col("start").cast("string"), F.lit(","), "device_id", F.lit(",speed over limit"))
    return fast.join(devices.select("device_id", "region"), "device_id").select(
        F.xxhash64("device_id", "start").alias("message_id"),
        F.concat(F.lit("ops/alerts/"), "region").alias("topic"),
        F.lit(1).alias("qos"),
        P.encode_utf8(line).alias("payload"),
    )


def _send(stream: DataFrame, run: str) -> DataFrame:
    """Publish all of a stream; ``message_id, topic, line`` as the broker received them.

    Messages sent to a real broker cannot be read back, so there the result is empty.
    """
    spark = stream.sparkSession
    client, options, spool = broker_settings(spark, run)
    drain(B.publish_stream(stream, client, f"{run}/checkpoint", **options))
    if spool is None:
        return spark.createDataFrame([], "message_id long, topic string, line string")
    return read_sent(spark, spool).select("message_id", "topic", P.decode_payload("payload").alias("line"))


def replay_recorded_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived track messages sent again as live traffic, six hours later by the sender's clock.

    With ``spark.fleetwire.state.dir`` set, the next run sends only what was archived since.
    """
    run = resumable_dir(spark, "replay_recorded_tracks")
    A.land_batch(read_table(spark, tables_dir, "messages"), f"{run}/archive")
    recorded = A.read_messages(spark, f"{run}/archive", streaming=True)
    return _send(replays(recorded, REPLAY_SHIFT_MS), run)


def publish_speeding_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for speeding devices, sent to the operations topic of their region.

    With ``spark.fleetwire.state.dir`` set, the next run knows which alerts were sent.
    """
    stream = stream_table(spark, tables_dir, "messages*", MESSAGES)
    alerts = speeding_alerts(stream, read_table(spark, tables_dir, "devices"))
    return _send(alerts, resumable_dir(spark, "publish_speeding_alerts")).select("topic", "line")


REFERENCE_SQL = {
    "replay_recorded_tracks": f"""
        SELECT DISTINCT message_id, regexp_replace(topic, 'track$', 'replay') AS topic,
               fields[1] || ',' || (fields[2]::BIGINT + 21600000)
                   || substr(line, length(fields[1]) + length(fields[2]) + 2) AS line
        FROM ({R.tracks(R.TRACK_TOPIC)}) WHERE ok
    """,
    "publish_speeding_alerts": f"""
        SELECT DISTINCT 'ops/alerts/' || d.region AS topic,
               'ALERT,' || (fields[2]::BIGINT // 600000 * 600000) || ',' || d.device_id || ',speed over limit' AS line
        FROM ({R.tracks(R.TRACK_TOPIC)}) m JOIN devices d ON d.device_id = {R.CLEAN.format('m.device_id')}
        WHERE ok AND fields[9]::DOUBLE > 65
    """,
}
