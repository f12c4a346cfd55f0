"""Fixed schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw inbound messages, as landed.
MESSAGES = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("qos", T.IntegerType()),
        T.StructField("dup", T.BooleanType()),
        T.StructField("retained", T.BooleanType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("received_by", T.StringType()),
    ]
)
MESSAGE_COLUMNS = [f.name for f in MESSAGES.fields]

# The archive adds the UTC arrival date as its partition column.
ARCHIVE = T.StructType(MESSAGES.fields + [T.StructField("received_date", T.DateType())])

# A message to publish.
OUTBOUND = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("qos", T.IntegerType()),
        T.StructField("payload", T.BinaryType()),
    ]
)

# One reported publish outcome.
RECEIPT = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("reported_at", T.TimestampType()),
        T.StructField("detail", T.StringType()),
    ]
)

# Typed position record parsed from a track payload.
TRACK = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("is_valid", T.BooleanType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("track_time", T.TimestampType()),
        T.StructField("sensor", T.IntegerType()),
        T.StructField("battery_level", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("distance_ft", T.DoubleType()),
        T.StructField("duration_min", T.DoubleType()),
        T.StructField("speed_mph", T.DoubleType()),
        T.StructField("course_degree", T.DoubleType()),
    ]
)
