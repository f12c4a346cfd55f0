"""Remove every byte that lies in a long string found more than once.

A window is a string of 400 bytes. All windows that start near each other share an
anchor: the smallest hash of a short gram within reach of their start. The anchor
depends on nothing but the window's own bytes, so equal windows have equal anchors at
equal distance, wherever they stand. Text is therefore compared by anchors, about one
per hundred bytes:

1. Every window of an anchor holds the anchor's core. A core that occurs once rules
   out all of them.
2. The span of an anchor is the text that all its windows cover. A span that occurs
   twice settles all of them as repeated.
3. Only where a core recurs in different spans, at the ends of a repeated passage,
   is one span of each kind cut into shorter ranges of windows, which are judged the
   same way.
4. The windows that are still open are sorted as suffixes, in a distributed merge sort
   (``suffix_runs``); equal ones become neighbours.

Counts combine before each shuffle, so a passage found in a third of all documents is
no larger in one task than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetwire._workers import ship_by_value
from fleetwire.llm import membership, suffix_runs
from fleetwire.llm.rows import join_by_row, keyed, packed, stored
from fleetwire.sources.tables import read_table

#: Length of a repeated string, in bytes.
MIN_BYTES = 400
#: Windows in a range when undecided ranges are cut.
STEP = 14
#: Bytes of the grams that anchors are chosen by.
GRAM_BYTES = 12

_RANDOM = np.random.default_rng(77)
_BYTE = _RANDOM.integers(0, 2**63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.ones((2, 1), dtype=np.uint64)


def _powers(n: int) -> np.ndarray:
    """Powers of the hash base and of its inverse, up to ``n`` of each."""
    global _POWERS
    if _POWERS.shape[1] < n:
        steps = np.array([[_BASE], [pow(_BASE, -1, 2**64)]], dtype=np.uint64)
        grown = np.repeat(steps, 2 * n, axis=1)
        grown[:, 0] = 1
        _POWERS = np.multiply.accumulate(grown, axis=1)
    return _POWERS


class HashedText:
    """Hashes of any substring of a text from one pass over it."""

    def __init__(self, data: bytes):
        self.size = len(data)
        powers, self.inverse = _powers(self.size + 1)
        self.sums = np.zeros(self.size + 1, dtype=np.uint64)
        np.cumsum(_BYTE[np.frombuffer(data, dtype=np.uint8)] * powers[: self.size], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        h = (self.sums[ends] - self.sums[starts]) * self.inverse[starts]
        h ^= h >> np.uint64(32)
        return h * np.uint64(0xD6E8FEB86659FD93)


def _sliding_minimum(values: np.ndarray, width: int, n: int) -> np.ndarray:
    """Minimum of ``width`` values from each of the first ``n`` positions on."""
    padded = np.full(-(-len(values) // width) * width, 2**64 - 1, dtype=np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:n], behind[width - 1 : width - 1 + n])


def anchored_windows(data: bytes, size: int) -> tuple[np.ndarray, ...]:
    """First and last window start, position, core hash and span hash of every anchor."""
    n, reach = len(data) - size + 1, size // 2
    if n <= 0:
        return (np.zeros(0, dtype=np.int64),) * 5
    text = HashedText(data)
    gram = min(GRAM_BYTES, size - reach + 1)
    at = np.arange(n + reach - 1)
    ranked = text.hashes(at, at + gram) >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64)
    anchors = (_sliding_minimum(ranked, reach, n) & np.uint64(2**32 - 1)).astype(np.int64)
    last = np.append(np.flatnonzero(np.diff(anchors)), n - 1)
    first = np.append(0, last[:-1] + 1)
    own = anchors[last]
    cores = text.hashes(own, own + size - reach + 1)
    return first, last, own, cores.view(np.int64), _span_hashes(text, first, last, own, size)


def _span_hashes(text: HashedText, first: np.ndarray, last: np.ndarray, anchor: np.ndarray, size: int) -> np.ndarray:
    """Hash of the text that a range of windows covers and of its place at the anchor."""
    place = ((last - first) * 65536 + anchor - first).astype(np.uint64)
    return (text.hashes(first, last + size) + place).view(np.int64)


_RANGE = ("first", "last", "anchor", "parent", "core", "span")


def _ranges(batch: pa.RecordBatch, found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """One row per range of windows, from the ranges of each row of ``batch``."""
    rows = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0)] * len(_RANGE)
    arrays = [pa.array(c.astype(np.int32 if i < 3 else np.int64)) for i, c in enumerate(columns)]
    return pa.RecordBatch.from_arrays([batch.column("id").take(rows), batch.column("body").take(rows), *arrays], ["id", "body", *_RANGE])


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, which bounds what a task holds at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _anchors(size: int):
    def of_text(text: str) -> tuple[np.ndarray, ...]:
        first, last, anchor, core, span = anchored_windows(text.encode(), size)
        return first, last, anchor, np.zeros(len(core), dtype=np.int64), core, span

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            yield _ranges(batch, [of_text(t) for t in batch.column("text").to_pylist()])

    return run


def _cut_ranges(size: int, step: int):
    """Cut ranges where the distance to their anchor is a multiple of ``step``."""

    def of_text(text: str, asked: pa.StructArray) -> tuple[np.ndarray, ...]:
        hashed = HashedText(text.encode())
        first, last, anchor, parent = (asked.field(i).to_numpy().astype(np.int64) for i in range(4))
        near, far = (anchor - last) // step, (anchor - first) // step
        counts = far - near + 1
        which = np.repeat(np.arange(len(asked)), counts)
        block = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + near[which]
        anchor = anchor[which]
        # All windows of a block hold this core, also where the range has only some of them.
        core = hashed.hashes(anchor - block * step, anchor - (block + 1) * step + 1 + size)
        first = np.maximum(first[which], anchor - (block + 1) * step + 1)
        last = np.minimum(last[which], anchor - block * step)
        return first, last, anchor, parent[which], core.view(np.int64), _span_hashes(hashed, first, last, anchor, size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            asked = (ranges.values for ranges in batch.column("asked"))
            yield _ranges(batch, [of_text(*row) for row in zip(batch.column("text").to_pylist(), asked)])

    return run


def _open_texts(size: int):
    """The text that each asked range of windows covers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            rows, firsts, texts, cores = [], [], [], []
            for i, (text, asked) in enumerate(zip(batch.column("text").to_pylist(), batch.column("asked"))):
                data = text.encode()
                for r in asked.as_py():
                    rows.append(i)
                    firsts.append(r["first"])
                    texts.append(data[r["first"] : r["last"] + size])
                    cores.append(r["core"])
            owners = [batch.column(c).take(pa.array(rows, pa.int32())) for c in ("id", "body")]
            arrays = [*owners, pa.array(firsts, pa.int32()), pa.array(texts, pa.binary()), pa.array(cores, pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, ["id", "body", "first", "text", "near"])

    return run


def _settle(ranges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ranges that are repeated as a whole, and one of each kind that is undecided."""
    key, columns = ["parent", "core"], ["id", "body", "first", "last"]
    cores = ranges.groupBy(key).agg(F.count("*").alias("n"), F.min("span").alias("low"), F.max("span").alias("high"))
    # Stored, so that the join has shuffles of its own, which Spark can split where a core is very common.
    cores = stored(cores.where("n > 1").select(*key, (F.col("low") < F.col("high")).alias("mixed")), "cores")
    shared = stored(ranges.join(cores, key), "shared-cores")
    mixed = shared.where("mixed")
    kinds = mixed.groupBy(*key, "span").agg(F.count("*").alias("n"), F.min(F.struct(*columns, "anchor")).alias("one"))
    kinds = stored(kinds, "span-kinds")
    copies = mixed.join(kinds.where("n > 1").select(*key, "span"), [*key, "span"])
    return shared.where("not mixed").select(columns).unionAll(copies.select(columns)), kinds.select("core", "one.*")


def _rows_of(docs: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``docs`` that may have a row in ``keys``, and those that have none."""
    bits = membership.bitmap(keys.select(membership.row_bit("id", "body").alias("bit")), "bit")
    there = docs.withColumn("there", membership.may_hold(membership.row_bit("id", "body"), bits))
    return there.where("there").drop("there"), there.where("not there").drop("there")


def _holders(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Texts that hold ``ranges``, each with its own as ``asked``. Equal rows have equal windows; one of them answers."""
    asked = ranges.groupBy("id", "body").agg(F.collect_list(F.struct("first", "last", "anchor", "core")).alias("asked"))
    asked = stored(asked, "undecided-ranges")
    return join_by_row(_rows_of(texts, asked)[0], asked, "inner").dropDuplicates(["id", "body"])


def repeated_windows(docs: DataFrame, size: int = MIN_BYTES) -> DataFrame:
    """``id``, ``body`` and ``runs``: ranges of window starts that are repeated.

    Windows are ``size`` bytes of the UTF-8 text and never cross documents; any other
    start of the same string counts, in the same document too. A repeated row counts as
    one more document. Rows without an id neither lose text nor repeat any.
    """
    texts = keyed(docs).where(F.col("id").isNotNull() & (F.octet_length("text") >= size))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    kind = f"id {id_type}, body bigint, first int, last int, anchor int, parent bigint, core bigint, span bigint"
    runs, undecided = _settle(stored(texts.mapInArrow(_anchors(size), kind), "anchors"))
    cut = _holders(texts, undecided).mapInArrow(_cut_ranges(size, STEP), kind)
    more, undecided = _settle(stored(cut, "ranges"))
    open_texts = _holders(texts, undecided).mapInArrow(
        _open_texts(size), f"id {id_type}, body bigint, first int, text binary, near bigint"
    )
    single = suffix_runs.repeated_strings(stored(open_texts, "open-texts"), size)
    # Stored, because Spark does not split common keys of a join in one stage with the merge.
    single = stored(single, "repeated-windows")
    runs = runs.unionAll(more).unionAll(single.select("id", "body", "first", F.col("first").alias("last")))
    return runs.groupBy("id", "body").agg(F.collect_list(F.struct("first", "last")).alias("runs"))


def _cut(size: int):
    kind = T.StructType().add("kept", "binary").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")

    @F.pandas_udf(kind)
    def run(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, first, last in zip(texts, firsts, lasts):
            data = (text or "").encode()
            if first is None:
                rows.append((data, len(data), 0, 0))
                continue
            edges = np.zeros(len(data) + 1, dtype=np.int64)
            np.add.at(edges, first, 1)
            np.add.at(edges, last + size, -1)
            gone = np.cumsum(edges)[:-1] > 0
            kept = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()
            spans = np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)
            rows.append((kept, len(data), len(data) - len(kept), spans))
        return pd.DataFrame(rows, columns=kind.names)

    return run


def _whole(text: str) -> Column:
    """What ``_cut`` gives for a text that loses nothing."""
    data, none = F.coalesce(F.col(text), F.lit("")).cast("binary"), F.lit(0).cast("long")
    return F.struct(
        data.alias("kept"), F.octet_length(data).cast("long").alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans")
    )


def without_repeated_strings(docs: DataFrame, size: int = MIN_BYTES) -> DataFrame:
    """Every row of ``docs`` as ``row``, and ``cut``: remaining bytes, bytes before, removed, and removed spans.

    The remaining bytes may begin or end inside a character, so they are binary.
    """
    runs = stored(repeated_windows(docs, size), "repeated-runs")
    hit, clean = _rows_of(packed(docs), runs)
    # Whole texts stay out of Python: a second function in the same task would need a second worker.
    return (
        join_by_row(hit, runs).select("row", _cut(size)("row.text", "runs.first", "runs.last").alias("cut"))
        .unionAll(clean.select("row", _whole("row.text").alias("cut")))
    )


def repeated_string_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes before and removed, removed spans, and a digest of what stays, per document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return without_repeated_strings(docs).select(
        "row.doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256")
    )


ship_by_value(__name__)
