"""Write web pages to WARC archives, read them back and index the captures.

A record ends with two line breaks, so Spark's text writer makes valid archives
when that is its line separator: files are compressed, written by the executors
and committed as a whole. Pages whose payload was seen before become revisit
records, which name the first capture instead of repeating it.

The index lists captures by URL key, time and page. Each task that reads archives
sorts its captures into a run; runs are range-partitioned over the whole sort key,
so even a URL with a third of all captures is spread, and each range merges its
runs with a loser tree.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwire._workers import ship_by_value
from fleetwire.llm.merging import merge_runs
from fleetwire.session import work_root
from fleetwire.sources.tables import read_table

#: Smallest payload in bytes that a revisit record may stand for.
MIN_REVISIT_BYTES = 0
BREAK = "\r\n"
RECORD_END = BREAK * 2

_CAPTURE = {
    "url_key": pa.string(), "captured_at": pa.string(), "page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(),
    "payload_bytes": pa.int64(), "payload_digest": pa.string(), "refers_to": pa.int64(),
}
_CAPTURE_DDL = (
    "url_key string, captured_at string, page_id bigint, url string, record_type string, "
    "payload_bytes bigint, payload_digest string, refers_to bigint"
)
_SORT_KEY = ("url_key", "captured_at", "page_id")


def base32_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32, 60 bits at a time."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, n), 16, 32), n * 4 // 5, "0") for at, n in ((1, 15), (16, 15), (31, 10))]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def url_key(url: str) -> str:
    """Sortable form of a URL: host labels from the top level down, then the rest."""
    host, rest = re.match(r"(?:[a-zA-Z][\w+.-]*://)?([^/?#]*)(.*)", url, re.S).groups()
    host = host.rpartition("@")[2].lower().removeprefix("www.")
    return ",".join(reversed(host.split("."))) + ")" + (rest.partition("#")[0] or "/")


def write_archives(pages: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to ``folder``.

    Among records with equal payloads of ``min_revisit_bytes`` or more, those with
    the smallest page_id are responses and the others revisit it. A missing page
    has an empty payload; a row without page_id is always a response. ``captured_at``
    is the time written for pages, which carry none of their own.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), base32_digest(payload).alias("digest"), F.octet_length(payload).alias("size"))
    seen = rows.where(F.col("size") >= min_revisit_bytes).select("page_id", "digest")
    first = seen.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last")
    revisits = seen.join(first, "digest").where("page_id > first").select("page_id", "digest", "first").distinct()
    rows = rows.join(revisits, ["page_id", "digest"], "left")

    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(BREAK))
    urn = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    is_revisit = F.col("first").isNotNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}"),
        line("Content-Length", F.col("size").cast("string")),
        F.lit(BREAK),
    )
    block = F.when(is_revisit, http).otherwise(F.concat(http, "payload"))
    refers = F.concat(
        F.lit(f"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{BREAK}"),
        line("WARC-Refers-To", urn(F.col("first"))),
    )
    record = F.concat(
        F.lit(f"WARC/1.1{BREAK}"),
        line("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn(F.col("page_id"))),
        line("WARC-Date", F.lit(captured_at)),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " ")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(is_revisit, refers).otherwise(""),
        F.lit(f"Content-Type: application/http; msgtype=response{BREAK}"),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit(BREAK),
        block,
    )
    # Compressed files are never split, so each is read back in order by one task.
    rows.select(record.alias("value")).write.option("lineSep", RECORD_END).option("compression", "gzip").text(folder)


def _headers(block: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in block.decode().split(BREAK)[1:] if ": " in line)


def _records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header and block of each record; a payload may itself hold the separator."""
    end, buffer, header, wanted = RECORD_END.encode(), bytearray(), None, 0
    for piece in pieces:
        buffer += piece
        buffer += end
        while True:
            if header is None:
                # A payload that ends in line breaks can leave some of them behind a file's last record.
                del buffer[: len(buffer) - len(buffer.lstrip(end))]
                at = buffer.find(end)
                if at < 0:
                    break
                header, start = _headers(bytes(buffer[:at])), at + len(end)
                wanted = start + int(header["Content-Length"])
            if len(buffer) < wanted + len(end):
                break
            yield header, bytes(buffer[start:wanted])
            del buffer[: wanted + len(end)]
            header = None


def _capture(header: dict[str, str], block: bytes) -> tuple:
    page = lambda name: int(number) if (number := header.get(name, "")[len("<urn:page:") : -1]) else None
    http, _, payload = block.partition(RECORD_END.encode())
    size, digest = int(_headers(http)["Content-Length"]), header["WARC-Payload-Digest"].removeprefix("sha1:")
    if header["WARC-Type"] == "response" and (
        len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest
    ):
        raise ValueError(f"damaged record {header['WARC-Record-ID']}")
    url = header["WARC-Target-URI"]
    return url_key(url), header["WARC-Date"], page("WARC-Record-ID"), url, header["WARC-Type"], size, digest, page("WARC-Refers-To")


def _order(row: tuple) -> tuple:
    return row[0], row[1], row[2] is not None, row[2] or 0


def _batch(rows: list[tuple], run: int | None = None) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(_CAPTURE)
    arrays = [pa.array(c, kind) for c, kind in zip(columns, _CAPTURE.values())]
    names = list(_CAPTURE)
    if run is not None:
        arrays, names = [*arrays, pa.array([run] * len(rows), pa.int32())], [*names, "run"]
    return pa.RecordBatch.from_arrays(arrays, names)


def _sorted_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Captures of one task's archives in index order."""
    pieces = (piece for batch in batches for piece in batch.column(0).to_pylist())
    rows = sorted((_capture(*record) for record in _records(pieces)), key=_order)
    yield _batch(rows, TaskContext.get().partitionId())


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One range of the index from the runs that reach into it."""
    runs: dict[int, list[tuple]] = {}
    for batch in batches:
        for *row, run in zip(*(column.to_pylist() for column in batch.columns)):
            runs.setdefault(run, []).append((_order(row), tuple(row)))
    for run in runs.values():
        run.sort(key=lambda entry: entry[0])  # linear: a run arrives in order
    rows = []
    for _, row in merge_runs([iter(run) for _, run in sorted(runs.items())]):
        rows.append(row)
        if len(rows) == 10_000:
            yield _batch(rows)
            rows = []
    yield _batch(rows)


def capture_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every capture in the archives of ``folder``, ordered by URL key, time and page."""
    pieces = spark.read.option("lineSep", RECORD_END).text(folder).select(F.col("value").cast("binary"))
    runs = pieces.mapInArrow(_sorted_run, f"{_CAPTURE_DDL}, run int")
    return runs.repartitionByRange(*_SORT_KEY).mapInArrow(_merged, _CAPTURE_DDL)


def archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and say how each page was stored."""
    folder = f"{work_root(spark)}/fleetwire/llm/archives-{uuid.uuid4().hex}"
    write_archives(read_table(spark, tables_dir, "pages"), folder)
    return capture_index(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


ship_by_value(__name__)
