"""Group documents whose SimHash fingerprints differ in few bits.

Fingerprints are compared once per distinct value, however many copies a text has.
The 64 bits are cut into six blocks; two fingerprints that differ in at most four
bits agree on two blocks or more, so each fingerprint is filed under its 15 pairs
of blocks and meets every partner in some bucket. Buckets that near copies make
large are cut into cells: pairs of hash-dealt parts, each small enough for a task.

Inside a cell, fingerprints are sorted by Gray rank, which puts similar ones side
by side, and indexed as a tree. A node stores the bits on which its whole group
agrees and that no node above it has stored. A search adds up the differences on
the way down and leaves a group as soon as they pass the limit. Cells return a
spanning forest of the links they find, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetwire._workers import ship_by_value
from fleetwire.llm.components import connected_components, merge_labels
from fleetwire.llm.rows import join_by_row, keyed, packed, stored
from fleetwire.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Most fingerprints in one part of a bucket; a cell holds two parts.
PART_SIZE = 2048
#: Children of an index node, and fingerprints searched at once.
FAN_OUT, SEARCHED = 16, 256

_EDGES = [0, 11, 22, 33, 44, 54, 64]


def text_fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """Majority bits of the XXH64 hashes (seed 42) of all word shingles, as an unsigned number.

    Words are parted by ASCII white space and A-Z is lower-cased. A text of fewer
    words is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[a:b], 42) for a, b in spans), dtype="<u8", count=len(words) - size + 1)
    ones = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[part : part + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """``text_fingerprint`` as a column, in a signed long with the same bits."""

    @F.pandas_udf(T.LongType())
    def run(texts: pd.Series) -> pd.Series:
        found = np.array([text_fingerprint(t, shingle) for t in texts], dtype=np.uint64)
        return pd.Series(found.view(np.int64))

    return run(text)


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """Position of each bit pattern in the reflected Gray code."""
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayTree:
    """Index over fingerprints in Gray order, searched by Hamming distance."""

    def __init__(self, bits: np.ndarray):
        self.levels = []
        low, high = bits, bits
        shared = np.full(len(bits), 2**64 - 1, dtype=np.uint64)
        while True:
            self.levels.append((low, shared))
            if len(low) <= FAN_OUT:
                break
            cuts = np.arange(0, len(low), FAN_OUT)
            low, high = np.bitwise_and.reduceat(low, cuts), np.bitwise_or.reduceat(high, cuts)
            shared = ~(low ^ high)
        self.levels.reverse()
        # Each node keeps only the shared bits that its parent has not stored.
        self.own = [self.levels[0][1]] + [
            below[1] & ~np.repeat(above[1], FAN_OUT)[: len(below[1])] for above, below in zip(self.levels, self.levels[1:])
        ]

    def search(self, wanted: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions (in ``wanted``, in the index) of all pairs within ``limit`` bits."""
        top = len(self.levels[0][0])
        who, node = np.repeat(np.arange(len(wanted)), top), np.tile(np.arange(top), len(wanted))
        apart = np.zeros(len(who), dtype=np.uint8)
        for depth, ((pattern, _), own) in enumerate(zip(self.levels, self.own)):
            if depth:
                who, apart = np.repeat(who, FAN_OUT), np.repeat(apart, FAN_OUT)
                node = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                there = node < len(pattern)
                who, node, apart = who[there], node[there], apart[there]
            apart = apart + np.bitwise_count((wanted[who] ^ pattern[node]) & own[node])
            near = apart <= limit
            who, node, apart = who[near], node[near], apart[near]
        return who, node


def _forest(bits: np.ndarray, cells: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (as fingerprints) that join what lies within ``limit`` bits in a cell."""
    order = np.lexsort((gray_rank(bits), cells))
    bits, cells = bits[order], cells[order]
    sizes = np.bincount(cells)
    labels = np.arange(len(bits))
    small = np.flatnonzero(sizes[cells] <= FAN_OUT)
    for lag in range(1, FAN_OUT):
        a, b = small[:-lag], small[lag:]
        near = (cells[a] == cells[b]) & (np.bitwise_count(bits[a] ^ bits[b]) <= limit)
        if near.any():
            labels = merge_labels(labels, a[near], b[near])
    starts = np.cumsum(sizes) - sizes
    for cell in np.flatnonzero(sizes > FAN_OUT):
        start, members = starts[cell], bits[starts[cell] : starts[cell] + sizes[cell]]
        tree, own = GrayTree(members), np.arange(len(members))
        for first in range(0, len(members), SEARCHED):
            a, b = tree.search(members[first : first + SEARCHED], limit)
            own = merge_labels(own, a + first, b)
        labels[start : start + len(members)] = own + start
    child = np.flatnonzero(labels != np.arange(len(bits)))
    return bits[child], bits[labels[child]]


def _links_in_cells(limit: int):
    """Stream a partition sorted by cell; a cell may go on in the next batch."""
    cell_columns = ["pair", "shared", "i", "j"]

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows[cell_columns]
        cells = (keys != keys.shift()).any(axis=1).cumsum().to_numpy() - 1
        a, b = _forest(rows["print"].to_numpy().view(np.uint64), cells, limit)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            if rows.empty:
                continue
            last = (rows[cell_columns] == rows[cell_columns].iloc[-1]).all(axis=1)
            rest = rows[last].reset_index(drop=True)
            if not last.all():
                yield links(rows[~last].reset_index(drop=True))
        if rest is not None:
            yield links(rest)

    return run


def near_links(prints: DataFrame, limit: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``print`` values within ``limit`` bits.

    ``limit`` may be 4 at most: the block pairs guarantee recall up to there.
    """
    if not 0 <= limit <= MAX_BITS:
        raise ValueError(f"limit must be between 0 and {MAX_BITS}")
    blocks = [(1 << high) - (1 << low) for low, high in zip(_EDGES, _EDGES[1:])]
    masks = [int(np.uint64(a | b).view(np.int64)) for a, b in combinations(blocks, 2)]
    filed = prints.select(
        "print",
        F.inline(F.array(*(F.struct(F.lit(k).alias("pair"), F.col("print").bitwiseAND(F.lit(m)).alias("shared")) for k, m in enumerate(masks)))),
    )
    sizes = filed.groupBy("pair", "shared").count().where("count > 1")
    parts = F.ceil(F.col("count") / PART_SIZE).cast("int")
    part = F.pmod(F.xxhash64("print"), parts).cast("int")
    cells = F.transform(
        F.sequence(F.lit(0), parts - 1), lambda other: F.struct(F.least(part, other).alias("i"), F.greatest(part, other).alias("j"))
    )
    dealt = filed.join(sizes, ["pair", "shared"]).select("pair", "shared", "print", F.inline(cells))
    cell = ["pair", "shared", "i", "j"]
    found = dealt.repartition(*cell).sortWithinPartitions(*cell).mapInPandas(_links_in_cells(limit), "a bigint, b bigint")
    return found.distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE_WORDS, limit: int = MAX_BITS) -> DataFrame:
    """Per row of ``docs``: ``id``, ``body``, ``print``, ``root`` and ``component_id``.

    Rows belong together when a chain of fingerprints, each within ``limit`` bits
    of the next, joins them. ``root`` names the group by one of its fingerprints and
    ``component_id`` by its smallest id (null if none of its rows has an id). Missing
    and empty texts have fingerprint 0 and are grouped like any other.
    """
    prints = stored(keyed(docs).select("id", "body", fingerprint(F.col("text"), shingle).alias("print")), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("id").alias("low_id")), "distinct-fingerprints")
    groups = connected_components(near_links(distinct, limit))
    rooted = distinct.join(groups, distinct["print"] == groups["node"], "left").select(
        "print", "low_id", F.coalesce("component", "print").alias("root")
    )
    lowest = rooted.groupBy("root").agg(F.min("low_id").alias("component_id"))
    return prints.join(rooted.join(lowest, "root").select("print", "root", "component_id"), "print")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, limit: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: the one with the smallest id."""
    groups = near_duplicate_groups(docs, shingle, limit)
    first = groups.where(F.col("id").eqNullSafe(F.col("component_id"))).groupBy("root").agg(F.min(F.struct("id", "body")).alias("f"))
    kept = join_by_row(packed(docs), first.select("f.*"), "left_semi")
    # Equal rows of one document are still there together.
    return kept.groupBy("id", "body").agg(F.first("row").alias("row")).select("row.*")


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents")).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


ship_by_value(__name__)
