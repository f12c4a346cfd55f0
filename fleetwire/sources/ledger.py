"""Send messages until the broker confirms them, with a durable ledger of every try.

Messages are dealt to connections by their id. A connection writes its receipts to the
ledger every few messages, and reads its own receipts of the same batch when it starts. A
task that runs again, or a batch that runs again after a restart, therefore goes on with
what was not confirmed, and counts its tries on from there. Only messages whose receipts
were not yet written can be sent twice. Keep the number of connections over a restart.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .._workers import ship_by_value
from ..session import qualified
from .broker import DEFAULT_WAIT_S, SUCCESS, client_class_of, outbound, text_options
from .files import make_folder
from .journal import open_folder, write_whole

ship_by_value(__name__)

#: Confirmed messages after which a connection writes their receipts.
WRITE_EVERY = 200
#: Seconds before a failed send is tried again; doubled for every further try, up to the longest.
RETRY_WAIT_S, LONGEST_WAIT_S = 1.0, 300.0

TRIES = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("topic", T.StringType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("status", T.StringType()),
        T.StructField("reported_at", T.TimestampType()),
        T.StructField("detail", T.StringType()),
    ]
)


def _receipt_schema():
    import pyarrow as pa

    return pa.schema(
        [
            ("message_id", pa.int64()),
            ("attempt", pa.int32()),
            ("topic", pa.string()),
            ("payload", pa.binary()),
            ("status", pa.string()),
            ("reported_at", pa.timestamp("us", tz="UTC")),
            ("detail", pa.string()),
        ]
    )


def _written(filesystem, folder: str) -> dict[int, tuple[int, bool]]:
    """Tries so far, and whether one succeeded, of each message in a connection's receipts."""
    import pyarrow.parquet as pq
    from pyarrow import fs

    tries: dict[int, tuple[int, bool]] = {}
    for info in filesystem.get_file_info(fs.FileSelector(folder, allow_not_found=True)):
        if info.extension == "parquet" and not info.base_name.startswith("_"):
            columns = ["message_id", "attempt", "status"]
            for row in pq.read_table(info.path, columns=columns, filesystem=filesystem).to_pylist():
                count, confirmed = tries.get(row["message_id"], (0, False))
                tries[row["message_id"]] = max(count, row["attempt"]), confirmed or row["status"] == SUCCESS
    return tries


def _tries(client, message: dict, attempt: int, wait_s: float, retry_wait_s: float) -> Iterator[dict]:
    """Send one message until it is confirmed; a receipt for every try."""
    while True:
        attempt += 1
        try:
            status, detail = client.send(
                message["message_id"], message["topic"], message["qos"], message["payload"], wait_s, attempt
            )
        except ConnectionError as error:
            status, detail = "failure", str(error)
        yield {
            "message_id": message["message_id"], "attempt": attempt, "topic": message["topic"],
            "payload": message["payload"], "status": status, "reported_at": datetime.now(timezone.utc), "detail": detail,
        }
        if status == SUCCESS:
            return
        time.sleep(min(LONGEST_WAIT_S, retry_wait_s * 2 ** min(attempt - 1, 20)))


def _connection(options: dict, client_cls, folder: str):
    """Task of one connection: send what its receipts do not show as confirmed."""

    def run(batches):
        import pyarrow as pa

        filesystem, base = open_folder(f"{folder}/connection={TaskContext.get().partitionId()}")
        tries = _written(filesystem, base)
        client = client_class_of(options, client_cls)(options)
        wait_s = float(options.get("wait_s", DEFAULT_WAIT_S))
        retry_wait_s = float(options.get("retry_wait_s", RETRY_WAIT_S))
        receipts, confirmed = [], 0

        def write() -> None:
            if receipts:
                write_whole(filesystem, f"{base}/{uuid.uuid4().hex}.parquet", _receipt_schema(), receipts)
                receipts.clear()

        try:
            for batch in batches:
                for message in batch.to_pylist():
                    attempt, done = tries.get(message["message_id"], (0, False))
                    if done:
                        continue
                    for receipt in _tries(client, message, attempt, wait_s, retry_wait_s):
                        receipts.append(receipt)
                    tries[message["message_id"]] = receipts[-1]["attempt"], True
                    confirmed += 1
                    if confirmed % WRITE_EVERY == 0:
                        write()
        finally:
            write()
            client.close()
        yield pa.RecordBatch.from_pydict({"confirmed": pa.array([confirmed], pa.int64())})

    return run


def send_until_confirmed(
    messages: DataFrame, ledger: str, batch: str, client, connections: int = 8, **options
) -> None:
    """Send every outbound message until it is confirmed. ``batch`` names this set of messages:
    calling this again with the same name sends only what is missing."""
    spark = messages.sparkSession
    opts = text_options(options)
    if isinstance(client, str):
        opts["client"], client = client, None
    task = _connection(opts, client, f"{qualified(spark, ledger)}/batch={batch}")
    dealt = outbound(messages).repartition(connections, "message_id")
    dealt.mapInArrow(task, "confirmed long").agg({"confirmed": "sum"}).collect()


def publish_until_confirmed(
    stream: DataFrame, ledger: str, client, checkpoint: str, trigger: dict | None = None, **options
):
    """Start a checkpointed query that sends a stream of outbound messages until each is confirmed."""
    return (
        stream.writeStream.foreachBatch(lambda df, batch: send_until_confirmed(df, ledger, str(batch), client, **options))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_tries(spark: SparkSession, ledger: str) -> DataFrame:
    """Every try in the ledger (``TRIES`` schema)."""
    make_folder(spark, ledger)
    return spark.read.schema(TRIES).parquet(ledger).select(TRIES.names)
