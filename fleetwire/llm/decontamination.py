"""Find benchmark passages in documents by winnowed fingerprints.

A benchmark window is ten consecutive words (a shorter item is one window). Its
fingerprint is the smallest hash among its five-word grams. A document is read the
same way: the minimum in each sliding window of grams is its fingerprint, so any
shared span of ten words shares a fingerprint for certain. Only document windows
whose fingerprint occurs in the benchmark go on; they are extended to the whole
window by joining 128-bit hashes of all its words, and overlapping hits are united.

The benchmark's fingerprints are first folded into a bitmap of fixed size that
every task gets. It only spares the join windows that cannot match; a benchmark
large enough to fill it makes the join larger, never the result smaller.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwire._workers import ship_by_value
from fleetwire.llm import membership
from fleetwire.llm.rows import join_by_row, keyed, packed, stored
from fleetwire.sources.tables import read_table

#: Words in a benchmark window, and words in the grams that fingerprint it.
WINDOW_WORDS = 10
GRAM_WORDS = 5

_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("n", pa.int32()), ("g1", pa.int64()), ("g2", pa.int64())]))
_TO_WORDS = bytes(
    ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256)
)
_MULTIPLIERS = np.random.default_rng(20240229).integers(1, 2**63, size=(2, 64), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word; words are ASCII letters, digits and non-ASCII characters."""
    words = (text or "").encode().translate(_TO_WORDS).split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))


def _grams(words: np.ndarray, size: int, seed: int) -> np.ndarray:
    """A hash of every run of ``size`` words."""
    n = max(0, len(words) - size + 1)
    out = np.full(n, size, dtype=np.uint64)
    for i in range(size):
        out += words[i : i + n] * _MULTIPLIERS[seed, i]
    out ^= out >> np.uint64(32)
    return out * np.uint64(0x9E3779B97F4A7C15)


def _windows(words: np.ndarray, size: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint and two hashes of every window of ``size`` words."""
    grams = _grams(words, min(gram, size), 0)
    n = max(0, len(words) - size + 1)
    prints = grams[:n].copy()
    for i in range(1, size - min(gram, size) + 1):
        np.minimum(prints, grams[i : i + n], out=prints)
    return prints, _grams(words, size, 0), _grams(words, size, 1)


def _benchmark_windows(window: int, gram: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, text in zip(batch["id"], batch["text"]):
                words = word_hashes(text)
                if size := min(window, len(words)):
                    prints, g1, g2 = _windows(words, size, gram)
                    yield pd.DataFrame(
                        {
                            "item": item,
                            "n": np.int32(size),
                            "bit": (prints % np.uint64(membership.SIZE)).astype(np.int64),
                            "g1": g1.view(np.int64),
                            "g2": g2.view(np.int64),
                        }
                    )

    return run


def _candidates(sizes: list[int], gram: int, bits: bytes):
    """Per document its word count and the windows that pass the filter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.frombuffer(bits, dtype=np.uint8)
        for batch in batches:
            n_words, spans = [], []
            for text in batch.column("text").to_pylist():
                words = word_hashes(text)
                n_words.append(len(words))
                found = []
                for size in sizes:
                    prints, g1, g2 = _windows(words, size, gram)
                    bit = prints % np.uint64(membership.SIZE)
                    at = np.flatnonzero(membership.found(known, bit))
                    found += zip(at.tolist(), repeat(size), g1[at].view(np.int64).tolist(), g2[at].view(np.int64).tolist())
                spans.append([dict(zip(("start", "n", "g1", "g2"), span)) for span in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("body"), pa.array(n_words, pa.int64()), pa.array(spans, _SPANS)],
                ["id", "body", "n_words", "spans"],
            )

    return run


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, gram: int = GRAM_WORDS
) -> DataFrame:
    """Per row of ``docs``: ``id``, ``body``, ``n_words``, ``n_hit`` and ``items``.

    ``n_hit`` counts words inside any occurrence of a benchmark window, and
    ``items`` lists the benchmark items with such windows. A missing text has no
    words. A benchmark row without words, or without an item_id, hits nothing.
    """
    items = keyed(benchmark, "item_id").where("id is not null")
    item_type = items.schema["id"].dataType.simpleString()
    windows = stored(
        items.mapInPandas(_benchmark_windows(window, gram), f"item {item_type}, n int, bit bigint, g1 bigint, g2 bigint").distinct(),
        "benchmark-windows",
    )
    sizes = sorted(r["n"] for r in windows.select("n").distinct().collect())
    id_type = docs.schema["doc_id"].dataType.simpleString()
    read = stored(
        keyed(docs).mapInArrow(
            _candidates(sizes, gram, membership.bitmap(windows, "bit")),
            f"id {id_type}, body bigint, n_words bigint, "
            "spans array<struct<start: int, n: int, g1: bigint, g2: bigint>>",
        ),
        "document-windows",
    )
    spans = read.select("id", "body", F.inline("spans"))
    hits = (
        spans.join(windows.drop("bit"), ["n", "g1", "g2"])
        .groupBy("id", "body")
        .agg(F.collect_set(F.struct("start", "n")).alias("spans"), F.collect_set("item").alias("items"))
    )
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["n"] - 1)))
    hits = hits.select("id", "body", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"), "items")
    return join_by_row(read.select("id", "body", "n_words"), hits).select(
        "id",
        "body",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast(f"array<{item_type}>")).alias("items"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window."""
    hit = benchmark_hits(docs, benchmark).where("n_hit > 0").select("id", "body").distinct()
    return join_by_row(packed(docs), hit, "left_anti").select("row.*")


def benchmark_hit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words hit and benchmark items found, per document."""
    documents, benchmark = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return benchmark_hits(documents, benchmark).select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


ship_by_value(__name__)
