"""Typed parsing of device payloads: track reports, status reports, broker metrics.

Layouts (comma-separated, unquoted):

* track:  device_id, sender epoch ms, sensor, battery level, latitude,
  longitude, distance_ft, duration_min, speed_mph, course_degree
* status: device_id, sender epoch ms, battery level (High/Medium/Low), volts

A row is valid when, after trailing empty fields are removed, it has exactly
the layout's number of fields, a non-empty device, integer time (and sensor)
and plain decimals with nothing around them. Invalid rows are flagged, never
dropped. Validity is checked with one anchored regular expression over the
raw line, which is a single JVM pass per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import payloads as P
from . import messages as M

_INT = P.INTEGER_RE
_DEC = P.DECIMAL_RE
# A valid track line: ten fields; trailing commas allowed (they are removed).
TRACK_LINE_RE = rf"^[^,]+,{_INT},{_INT},[^,]*,(?:{_DEC},){{5}}{_DEC},*\z"
# A valid status line: four fields.
STATUS_LINE_RE = rf"^[^,]+,{_INT},(?:High|Medium|Low),{_DEC},*\z"
BATTERY_LEVELS = ("High", "Medium", "Low")

# Epoch milliseconds must stay within years 0001 to 9999 to be a timestamp.
_MAX_EPOCH_MS = 253402300799999
_MIN_EPOCH_MS = -62135596800000

TRACK_VALUE_COLUMNS = [
    "track_time", "sensor", "battery_level", "latitude", "longitude",
    "distance_ft", "duration_min", "speed_mph", "course_degree",
]
_DECIMAL_FIELDS = [
    ("latitude", 4), ("longitude", 5), ("distance_ft", 6),
    ("duration_min", 7), ("speed_mph", 8), ("course_degree", 9),
]

QUARANTINE_REASONS = ("no_fields", "field_count", "missing_device", "bad_time", "bad_number")


def _epoch_ms_ok(ms: Column) -> Column:
    return ms.isNotNull() & ms.between(_MIN_EPOCH_MS, _MAX_EPOCH_MS)


def parse_track_columns(line: str | Column = "line") -> dict[str, Column]:
    """Column expressions for a track line: validity, key and typed values."""
    ln = F.col(line) if isinstance(line, str) else line
    fields = F.split(ln, ",", -1)
    ms = P.field(fields, 1).try_cast(T.LongType())
    sensor = P.field(fields, 2).try_cast(T.IntegerType())
    # The text alone decides; a value that its type cannot hold is null.
    valid = ln.rlike(TRACK_LINE_RE)
    out = {
        "is_valid": valid,
        "device_id": P.first_field(ln),
        "track_ms": F.when(valid, ms),
        "track_time": F.when(valid & _epoch_ms_ok(ms), F.timestamp_millis(ms)),
        "sensor": F.when(valid, sensor),
        "battery_level": F.when(valid, P.field(fields, 3)),
    }
    for name, idx in _DECIMAL_FIELDS:
        out[name] = F.when(valid, P.field(fields, idx).try_cast(T.DoubleType()))
    return out


def parse_tracks(track_msgs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed track records, one per input row, invalid rows flagged.

    ``track_msgs`` needs ``message_id`` and ``payload``; columns in ``keep``
    are carried through. Output columns follow ``schemas.TRACK``.
    """
    keep = keep or []
    cols = parse_track_columns(P.decode_payload("payload"))
    return track_msgs.select(
        "message_id",
        *keep,
        cols["is_valid"].alias("is_valid"),
        cols["device_id"].alias("device_id"),
        *[cols[c].alias(c) for c in TRACK_VALUE_COLUMNS],
    )


def valid_tracks(messages: DataFrame, columns: Sequence[str] | None = None, extra: Sequence[str] = ()) -> DataFrame:
    """Valid track rows of the fleet, one per distinct ``message_id``.

    Returns ``message_id, device_id``, the typed ``columns`` (all of
    ``TRACK_VALUE_COLUMNS`` and ``track_ms`` by default) and ``extra`` message
    columns. Name only what is needed: deduplication shuffles every column.
    """
    wanted = ["track_ms", *TRACK_VALUE_COLUMNS] if columns is None else columns
    cols = parse_track_columns(P.decode_payload("payload"))
    parsed = M.track_messages(messages).filter(cols["is_valid"]).select(
        "message_id", *extra, cols["device_id"].alias("device_id"), *[cols[c].alias(c) for c in wanted]
    )
    return M.distinct_by_id(parsed)


def failure_reason_of_fields(fields: str | Column) -> Column:
    """First reason a track line fails, or null when it is valid.

    ``no_fields`` (only commas), ``field_count`` (not ten fields),
    ``missing_device``, ``bad_time`` (field 2 not an integer) or
    ``bad_number`` (field 3 not an integer, or fields 5 to 10 not decimals).
    ``fields`` is the split line: splitting once into a column keeps the split
    out of every branch of the ``CASE``.
    """
    fields = F.col(fields) if isinstance(fields, str) else fields
    ms = P.field(fields, 1)
    sensor = P.field(fields, 2)
    decimals_ok = F.lit(True)
    for _, idx in _DECIMAL_FIELDS:
        decimals_ok = decimals_ok & P.is_decimal_text(P.field(fields, idx))
    return (
        F.when(F.size(fields) == 0, F.lit("no_fields"))
        .when(F.size(fields) != 10, F.lit("field_count"))
        .when(P.field(fields, 0) == F.lit(""), F.lit("missing_device"))
        .when(~P.is_integer_text(ms), F.lit("bad_time"))
        .when(~(P.is_integer_text(sensor) & decimals_ok), F.lit("bad_number"))
    )


def parse_status(status_msgs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed battery reports from status messages, invalid rows flagged.

    Output: ``message_id, is_valid, device_id, sent_at, battery_level, volts``
    plus the ``keep`` columns.
    """
    ln = P.decode_payload("payload")
    fields = F.split(ln, ",", -1)
    ms = P.field(fields, 1).try_cast(T.LongType())
    valid = ln.rlike(STATUS_LINE_RE)
    return status_msgs.select(
        "message_id",
        *(keep or []),
        valid.alias("is_valid"),
        P.first_field(ln).alias("device_id"),
        F.when(valid & _epoch_ms_ok(ms), F.timestamp_millis(ms)).alias("sent_at"),
        F.when(valid, P.field(fields, 2)).alias("battery_level"),
        F.when(valid, P.field(fields, 3).try_cast(T.DoubleType())).alias("volts"),
    )


def parse_broker_metrics(messages: DataFrame) -> DataFrame:
    """Broker ``$SYS/...`` messages as a metric series.

    Output: ``message_id, metric, received_at, value``; value is the payload
    read as an integer (optional minus, digits), null otherwise.
    """
    ln = P.decode_payload("payload")
    value = F.when(P.is_integer_text(ln), ln.try_cast(T.LongType()))
    return messages.filter(F.col("topic").startswith(M.SYS_PREFIX)).select(
        "message_id",
        F.substring(F.col("topic"), len(M.SYS_PREFIX) + 1, 1 << 30).alias("metric"),
        "received_at",
        value.alias("value"),
    )
