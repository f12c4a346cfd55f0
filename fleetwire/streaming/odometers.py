"""Total reported distance per device, started from the archive and continued live.

Every step (the archive, then each micro-batch) writes the reports that no earlier step has
counted, and their sum per device, to one folder that appears by one rename. A report is
known by its payload, so messages that come from the archive and live as well, or again
after a failure, count once. The reports of a step are compared only with those of the same
range of sender times, and totals are read as the sum of one small table per step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import payloads as P
from ..operators import messages as M
from ..operators import tracks as TR
from ..sources.files import folder_names, rename_folder

_REPORTS = "digest binary, track_ms long, device_id string, feet double"
_TOTALS = "device_id string, n long, total_ft double"
ARCHIVE_STEP = "archive"


def _steps(spark: SparkSession, folder: str) -> list[str]:
    return [name for name in folder_names(spark, folder) if name.startswith("step=")]


def add_reports(messages: DataFrame, folder: str, step: str) -> None:
    """Add the valid track reports of ``messages`` to the totals, once per payload and step."""
    spark = messages.sparkSession
    steps = _steps(spark, folder)
    if f"step={step}" in steps:
        return
    cols = TR.parse_track_columns(P.decode_payload("payload"))
    reports = (
        M.track_messages(messages).filter(cols["is_valid"])
        .select(
            F.unhex(F.md5("payload")).alias("digest"), cols["track_ms"].alias("track_ms"),
            P.clean_device_id(cols["device_id"]).alias("device_id"), cols["distance_ft"].alias("feet"),
        )
        .dropDuplicates(["digest"])
        .persist()
    )
    try:
        low, high = reports.agg(F.min("track_ms"), F.max("track_ms")).first()
        new = reports
        if steps:
            # Times beyond 64 bits are null, and equal payloads have equal times.
            near = F.col("track_ms").between(low, high) | F.col("track_ms").isNull()
            counted = spark.read.schema(_REPORTS).parquet(*(f"{folder}/{s}/reports" for s in steps))
            new = reports.join(counted.filter(near).select("digest"), "digest", "left_anti")
        hidden = f"{folder}/_{step}-{uuid.uuid4().hex}"
        new.sortWithinPartitions("track_ms").write.parquet(f"{hidden}/reports")
    finally:
        reports.unpersist()
    written = spark.read.schema(_REPORTS).parquet(f"{hidden}/reports")
    sums = written.groupBy("device_id").agg(F.count("*").alias("n"), F.sum("feet").alias("total_ft"))
    sums.write.parquet(f"{hidden}/totals")
    rename_folder(spark, hidden, f"{folder}/step={step}")


def start_odometers(
    archived: DataFrame, live: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None
):
    """Count all of ``archived``, then start the stream that goes on with ``live``.

    The two may overlap. After a stop, call this again with the same folders.
    """
    add_reports(archived, folder, ARCHIVE_STEP)
    return (
        live.writeStream.foreachBatch(lambda batch, number: add_reports(batch, folder, str(number)))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_odometers(spark: SparkSession, folder: str) -> DataFrame:
    """Current ``device_id, n, total_ft``."""
    steps = _steps(spark, folder)
    if not steps:
        return spark.createDataFrame([], _TOTALS)
    parts = spark.read.schema(_TOTALS).parquet(*(f"{folder}/{s}/totals" for s in steps))
    return parts.groupBy("device_id").agg(F.sum("n").alias("n"), F.sum("total_ft").alias("total_ft"))

