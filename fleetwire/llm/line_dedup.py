"""Drop lines that an earlier document already holds.

Every line's key hash is range-partitioned together with document id and line
number and sorted within each partition. One pass over a partition then sees the
documents of a key in ascending order: the first keeps its lines, the others lose
theirs. The range also covers document and position, so a line found in a third
of all documents is spread over many partitions; what such a run needs to know
from the partition before is one small row per partition. Only positions travel:
the result is a compressed bitmap per document, and the texts stay where they are
until the bitmaps are applied.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetwire._workers import ship_by_value
from fleetwire.llm.rows import join_by_row, keyed, packed, stored
from fleetwire.sources.tables import read_table

#: Shortest key, in code points, that counts as a repeated line.
MIN_KEY_CHARS = 10
WHITE_SPACE = " \t\n\x0b\x0c\r"

DROPPED, OPEN, HEAD = 0, 1, 2


def _line_keys(min_key_chars: int):
    """Rows (id, body, line, h1, h2): one per line long enough to be compared."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            owners, numbers, digests = [], [], []
            for row, text in enumerate(batch["text"]):
                for number, line in enumerate(text.split("\n")):
                    key = line.strip(WHITE_SPACE)
                    if len(key) >= min_key_chars:
                        owners.append(row)
                        numbers.append(number)
                        # bytes.lower() changes A-Z only
                        digests.append(xxhash.xxh3_128_digest(key.encode().lower()))
            halves = np.frombuffer(b"".join(digests), dtype=np.int64).reshape(-1, 2)
            yield pd.DataFrame(
                {
                    "id": batch["id"].to_numpy()[owners],
                    "body": batch["body"].to_numpy()[owners],
                    "line": np.array(numbers, dtype=np.int32),
                    "h1": halves[:, 0],
                    "h2": halves[:, 1],
                }
            )

    return run


def _mark_later_copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stream one sorted partition and mark the lines that are not first.

    The partition's first run may have begun in the partition before. Its first document
    here may then be a later one too, so that document's lines are only marked OPEN. All
    others of the run come after it. A HEAD row tells the first document seen of the
    first and of the last run.
    """
    last_hash, first_id, in_first_run = None, None, True
    for batch in batches:
        if batch.empty:
            continue
        h1, h2, ids = (batch[c].to_numpy() for c in ("h1", "h2", "id"))
        starts = np.ones(len(batch), dtype=bool)
        starts[1:] = (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])
        goes_on = last_hash == (h1[0], h2[0])
        run = np.cumsum(starts) - 1
        first_ids = ids[starts]
        if goes_on:
            first_ids[0] = first_id
        firsts = first_ids[run]
        is_open = np.full(len(batch), in_first_run) & (run == 0) & (goes_on or last_hash is None)
        marks = batch.assign(kind=np.where(ids == firsts, OPEN, DROPPED).astype(np.int32), first_id=firsts)
        yield marks[is_open | (ids != firsts)]
        if last_hash is None:
            yield marks[:1].assign(kind=HEAD)
        in_first_run = bool(is_open[-1])
        last_hash, first_id = (h1[-1], h2[-1]), firsts[-1]
        last = marks[-1:]
    if last_hash is not None:
        yield last.assign(kind=HEAD)


@F.pandas_udf(T.BinaryType())
def _bitmap(dropped: pd.Series) -> pd.Series:
    def one(lines) -> bytes:
        keep = np.ones((max(lines) // 8 + 1) * 8, dtype=bool)  # whole bytes: packbits pads with 0
        keep[lines] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return dropped.map(one)


@F.pandas_udf(T.StructType().add("text", "string").add("n_lines", "long").add("n_dropped", "long"))
def _keep_lines(texts: pd.Series, bitmaps: pd.Series) -> pd.DataFrame:
    def one(text, bitmap):
        lines = (text or "").split("\n")
        if bitmap is None:
            return text, len(lines), 0
        keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), dtype=np.uint8))
        kept = [line for i, line in enumerate(lines) if i >= len(keep) or keep[i]]
        return "\n".join(kept), len(lines), len(lines) - len(kept)

    return pd.DataFrame(map(one, texts, bitmaps), columns=["text", "n_lines", "n_dropped"])


def line_keep_bitmaps(docs: DataFrame, min_key_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Per document that loses lines: ``id``, ``body`` and ``keep``.

    ``keep`` is a zlib-compressed bitmap, one bit a line, 0 for a dropped line;
    lines past its end stay. Rows without an id or a text neither lose lines nor
    claim them. Repeated rows of one document count as that document.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    lines = keyed(docs).where("id is not null and text is not null").mapInPandas(
        _line_keys(min_key_chars), f"id {id_type}, body bigint, line int, h1 bigint, h2 bigint"
    )
    return keep_bitmaps(later_copies(lines))


def later_copies(lines: DataFrame) -> DataFrame:
    """``id``, ``body`` and ``line`` where an earlier document holds the key (``h1``, ``h2``)."""
    id_type = lines.schema["id"].dataType.simpleString()
    schema = f"kind int, id {id_type}, body bigint, line int, h1 bigint, h2 bigint, first_id {id_type}"
    lines = lines.select("id", "body", "line", "h1", "h2")
    in_order = lines.repartitionByRange("h1", "h2", "id", "line").sortWithinPartitions("h1", "h2", "id", "line")
    marked = stored(in_order.mapInPandas(_mark_later_copies, schema), "line-marks")
    heads = marked.where(F.col("kind") == HEAD).groupBy("h1", "h2").agg(F.min("first_id").alias("holder"))
    # Two rows a partition at most, whatever the input, so the driver can pass them on.
    holders = lines.sparkSession.sparkContext.broadcast({(r.h1, r.h2): r.holder for r in heads.collect()})

    def later(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            first = [holders.value[key] for key in zip(batch["h1"], batch["h2"])]
            yield batch.loc[batch["id"].to_numpy() != np.array(first, dtype=batch["id"].dtype), columns]

    columns = ["id", "body", "line"]
    opened = marked.where(F.col("kind") == OPEN).mapInPandas(later, f"id {id_type}, body bigint, line int")
    return marked.where(F.col("kind") == DROPPED).select(columns).unionAll(opened)


def keep_bitmaps(dropped: DataFrame) -> DataFrame:
    """``id``, ``body`` and ``keep`` from the numbers (``line``) of all dropped lines."""
    per_document = dropped.groupBy("id", "body").agg(F.collect_list("line").alias("lines"))
    return per_document.select("id", "body", _bitmap("lines").alias("keep"))


def without_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Every row of ``docs`` as ``row``, and ``kept``: its text, lines and dropped lines."""
    return join_by_row(packed(docs), bitmaps).select("row", _keep_lines("row.text", "keep").alias("kept"))


def drop_repeated_lines(docs: DataFrame, min_key_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; all rows and columns stay.

    A text whose lines are all repeats becomes the empty string.
    """
    rows = without_lines(docs, line_keep_bitmaps(docs, min_key_chars))
    return rows.select(
        *(F.col("kept.text").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns)
    )


def repeated_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines before and dropped, and a digest of what stays, per document.

    A line's key is the line without surrounding white space and with A-Z in
    lower case. A missing text counts as one empty line.
    """
    docs = read_table(spark, tables_dir, "documents")
    rows = without_lines(docs, line_keep_bitmaps(docs))
    return rows.select(
        "row.doc_id",
        "kept.n_lines",
        "kept.n_dropped",
        F.sha2(F.coalesce("kept.text", F.lit("")), 256).alias("kept_sha256"),
    )


ship_by_value(__name__)
