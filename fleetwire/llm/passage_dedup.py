"""Remove passages that other documents hold in the same or almost the same words.

A passage is a paragraph (one line) of twenty words or more, or several shorter lines in
a row that together have as many, as in wrapped text, lists and verse. Where a row of
short lines is cut depends on the words around the cut alone, so copies are cut alike
wherever they stand. MinHash values over a passage's five-word shingles are cut into
bands, tuned so that of two passages at the similarity limit over 99 in 100 collide in
some band. Colliding passages form provisional groups;
within a group the exact Jaccard similarity of the shingle sets decides which passages
are really linked. Of each linked cluster the document with the smallest id keeps its
passages, and the others lose theirs.

Every distinct passage is compared once, however many copies it has. Large groups are
cut into cells, pairs of hash-dealt parts, and a cell returns a spanning forest of its
links instead of all pairs.

Text may also recur inside longer paragraphs, or with its line breaks moved. For that,
runs of twenty words are chosen by content across all lines, and a document loses the
words of every chosen run that an earlier document holds too. Up to 19 words at either
end of such a repeat may stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetwire._workers import ship_by_value
from fleetwire.llm.components import connected_components, merge_labels
from fleetwire.llm.line_dedup import later_copies
from fleetwire.llm.rows import join_by_row, keyed, packed, stored
from fleetwire.sources.tables import read_table

MIN_WORDS = 20
SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: With 8 bands of 3 values, passages of similarity 0.8 collide with probability 0.997.
BANDS, BAND_VALUES = 8, 3
#: Most passages in one part of a group; a cell holds two parts.
PART_SIZE = 512

_SPACED_WORD = re.compile(rb"\s*\S+")

_RANDOM = np.random.default_rng(11)
_WORD = _RANDOM.integers(1, 2**62, size=SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SCALE = _RANDOM.integers(1, 2**62, size=(BANDS * BAND_VALUES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = _RANDOM.integers(0, 2**63, size=(BANDS * BAND_VALUES, 1), dtype=np.uint64)


def shingles(words: list[bytes]) -> np.ndarray:
    """Distinct hashes of all runs of five words."""
    h = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    n = len(words) - SHINGLE_WORDS + 1
    out = np.zeros(n, dtype=np.uint64)
    for i in range(SHINGLE_WORDS):
        out += h[i : i + n] * _WORD[i]
    return np.unique(out ^ (out >> np.uint64(31)))


def band_keys(found: np.ndarray) -> np.ndarray:
    """One key per band from the smallest hashes under each permutation."""
    mixed = found * _SCALE
    mixed += _SHIFT
    lowest = mixed.min(axis=1).reshape(BANDS, BAND_VALUES)
    keys = lowest[:, 0] * np.uint64(3) + np.arange(BANDS, dtype=np.uint64)
    for column in lowest.T[1:]:
        keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + column
    return keys.view(np.int64)


def passages_of(text: str) -> Iterator[tuple[list[int], list[bytes]]]:
    """Line numbers and words, with A-Z in lower case, of every passage."""
    short: list[tuple[int, list[bytes]]] = []
    for number, line in enumerate(text.encode().lower().split(b"\n")):
        words = line.split()
        if len(words) >= MIN_WORDS:
            yield from _joined(short)
            short = []
            yield [number], words
        elif words:
            short.append((number, words))
    yield from _joined(short)


def _joined(short: list[tuple[int, list[bytes]]]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Cut a row of short lines into passages of twenty words or more.

    A passage ends with the line whose last words have the smallest hash among all line
    ends less than twenty words away, the first of equal ones.
    """
    ends = list(accumulate(len(words) for _, words in short))
    if not ends or ends[-1] < MIN_WORDS:
        return
    ranks = [xxhash.xxh64_intdigest(b" ".join(words[-2:])) for _, words in short]
    start = low = high = 0
    for i, end in enumerate(ends):
        while ends[low] <= end - MIN_WORDS:
            low += 1
        while high < len(ends) and ends[high] < end + MIN_WORDS:
            high += 1
        is_cut = MIN_WORDS <= end <= ends[-1] - MIN_WORDS and low + ranks[low:high].index(min(ranks[low:high])) == i
        if is_cut or i == len(ends) - 1:
            yield [number for number, _ in short[start : i + 1]], [w for _, words in short[start : i + 1] for w in words]
            start = i + 1


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        owners, lines, digests, keys, texts = [], [], [], [], []
        for row, text in enumerate(batch.column("text").to_pylist()):
            for numbers, words in passages_of(text):
                plain = b" ".join(words)
                owners.append(row)
                lines.append(numbers)
                digests.append(xxhash.xxh3_128_digest(plain))
                keys.append(band_keys(shingles(words)))
                texts.append(plain)
        at = pa.array(owners, pa.int32())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id").take(at), batch.column("body").take(at), pa.array(lines, pa.list_(pa.int32())),
                pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64())), pa.array(texts, pa.binary()),
            ],
            ["id", "body", "lines", "passage", "keys", "words"],
        )


def _linked(texts: pd.Series, limit: float) -> np.ndarray:
    """The smallest position that each text reaches over links of ``limit`` or more."""
    sets = [shingles(bytes(t).split()) for t in texts]
    sizes = np.array([len(s) for s in sets])
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    labels, mine = np.arange(len(sets)), np.zeros(ids.max() + 1, dtype=np.int64)
    a, b = [], []
    for i, start in enumerate(starts):
        own = ids[start : start + sizes[i]]
        mine[own] = 1
        common = np.add.reduceat(mine[ids], starts)
        mine[own] = 0
        near = np.flatnonzero(common >= limit * (sizes[i] + sizes - common) - 1e-9)
        near = near[near > i]
        a.append(np.full(len(near), i))
        b.append(near)
    return merge_labels(labels, np.concatenate(a), np.concatenate(b))


def _verified_links(limit: float):
    """Stream a partition sorted by cell and link the passages that are similar enough."""
    cell_columns = ["component", "i", "j"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            cells = list(rest.groupby(cell_columns, sort=False))
            if cells:
                # The last cell may go on in the next batch.
                yield from (links(cell) for _, cell in cells[:-1])
                rest = cells[-1][1]
        if rest is not None and len(rest):
            yield links(rest)

    def links(cell: pd.DataFrame) -> pd.DataFrame:
        labels = _linked(cell["words"], limit)
        child = np.flatnonzero(labels != np.arange(len(labels)))
        names = cell["passage"].to_numpy()
        return pd.DataFrame({"a": names[child], "b": names[labels[child]]})

    return run


def passage_clusters(passages: DataFrame, limit: float = MIN_SIMILARITY) -> DataFrame:
    """``node`` and ``component`` of every passage that is linked to a smaller one."""
    distinct = stored(passages.groupBy("passage").agg(F.first("keys").alias("keys")), "passage-bands")
    banded = distinct.select("passage", F.explode("keys").alias("key"))
    shared = banded.groupBy("key").agg(F.min("passage").alias("low"), F.max("passage").alias("high")).where("low < high")
    colliding = banded.join(shared, "key").select(F.col("passage").alias("a"), F.col("low").alias("b"))
    groups = connected_components(colliding)
    members = groups.unionAll(groups.select(F.col("component").alias("node"), "component").distinct())
    parts = F.ceil(F.col("size") / PART_SIZE).cast("int")
    part = F.pmod(F.xxhash64("node"), parts).cast("int")
    cells = F.transform(
        F.sequence(F.lit(0), parts - 1), lambda other: F.struct(F.least(part, other).alias("i"), F.greatest(part, other).alias("j"))
    )
    # Stored, so that the join has shuffles of its own, which Spark can split at a large group.
    sizes = stored(members.groupBy("component").agg(F.count("*").alias("size")), "group-sizes")
    texts = (
        passages.join(members.select("node"), passages["passage"] == F.col("node"), "left_semi")
        .groupBy("passage")
        .agg(F.first("words").alias("words"))
    )
    dealt = members.join(sizes, "component").select("component", "node", F.inline(cells))
    dealt = dealt.join(texts, dealt["node"] == texts["passage"]).select("component", "i", "j", "passage", "words")
    cell = ["component", "i", "j"]
    links = dealt.repartition(*cell).sortWithinPartitions(*cell).mapInPandas(_verified_links(limit), "a binary, b binary")
    return connected_components(links)


def repeated_passage_lines(docs: DataFrame, limit: float = MIN_SIMILARITY) -> DataFrame:
    """``id``, ``body`` and ``line`` of all lines in passages that documents lose."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    passages = stored(
        keyed(docs)
        .where("id is not null and text is not null")
        .mapInArrow(_passages, f"id {id_type}, body bigint, lines array<int>, passage binary, keys array<bigint>, words binary"),
        "passages",
    )
    clusters = passage_clusters(passages, limit)
    held = passages.groupBy("passage").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    held = held.join(clusters, held["passage"] == clusters["node"], "left").select(
        "passage", "first", "last", F.coalesce("component", "passage").alias("root")
    )
    keepers = held.groupBy("root").agg(F.min("first").alias("keeper"), F.max("last").alias("latest")).where("keeper < latest")
    repeated = held.join(keepers, "root").select("passage", "keeper")
    dropped = passages.select("id", "body", "lines", "passage").join(repeated, "passage").where("id > keeper")
    return dropped.select("id", "body", F.explode("lines").alias("line"))


def run_hashes(h: np.ndarray) -> np.ndarray:
    """Two polynomial hashes of every run of twenty words, put together from runs of 1, 2, 4 ... words."""
    n = len(h) - MIN_WORDS + 1
    runs, done, part, base, width = 0, 0, h[None], _SCALE[:2], 1
    while True:
        if MIN_WORDS & width:
            runs = runs * base + part[:, done : done + n]
            done += width
        if done == MIN_WORDS:
            return runs
        part = part[:, :-width] * base + part[:, width:]
        base, width = base * base, 2 * width


def lowest_in_windows(values: np.ndarray) -> np.ndarray:
    """Positions, in order, of the first smallest value of each window of twenty."""
    bits = np.uint64(len(values).bit_length())
    lowest = (values >> bits << bits) | np.arange(len(values), dtype=np.uint64)
    window, width = min(len(values), MIN_WORDS), 1
    while width < window:
        step = min(width, window - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    lowest &= (np.uint64(1) << bits) - np.uint64(1)
    return lowest[np.concatenate([[True], lowest[1:] != lowest[:-1]])].astype(np.int64)


def parts_of(text: str) -> tuple[np.ndarray, np.ndarray]:
    """First word of each chosen run of twenty words, and two hashes of each run.

    Of any twenty runs that start one word apart, the one with the smallest hash is
    chosen, so equal text of 39 words or more has a chosen run in common wherever it
    stands. The first and last run of a text are chosen too.
    """
    words = text.encode().lower().split()
    n = len(words) - MIN_WORDS + 1
    if n < 1:
        return np.zeros(0, dtype=np.int32), np.zeros((2, 0), dtype=np.int64)
    h = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    runs = run_hashes(h)
    runs ^= runs >> np.uint64(31)
    chosen = np.unique(np.concatenate([[0, n - 1], lowest_in_windows(runs[0])]))
    return chosen.astype(np.int32), runs[:, chosen].view(np.int64)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [parts_of(text) for text in batch.column("text").to_pylist()]
        if found:
            at = pa.array(np.repeat(np.arange(len(found)), [len(starts) for starts, _ in found]))
            h1, h2 = np.concatenate([hashes for _, hashes in found], axis=1)
            starts = np.concatenate([starts for starts, _ in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(at), batch.column("body").take(at), *map(pa.array, (starts, h1, h2))],
                ["id", "body", "line", "h1", "h2"],
            )


def repeated_parts(docs: DataFrame) -> DataFrame:
    """``id``, ``body`` and ``start``, the first of twenty words that an earlier document holds."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    parts = keyed(docs).where("id is not null and text is not null")
    parts = parts.mapInArrow(_parts, f"id {id_type}, body bigint, line int, h1 bigint, h2 bigint")
    return later_copies(parts).withColumnRenamed("line", "start")


def without_parts(text: str, lines: list[int], starts: list[int]) -> tuple[str, int, int, int]:
    """The text that stays, its lines before, how many of them are gone as a whole, and all words gone."""
    dropped, kept, at, left = set(lines), [], 0, 0
    before = text.encode().split(b"\n")
    gone = np.zeros(sum(len(line.split()) for line in before) + 1, dtype=np.int64)
    np.add.at(gone, starts, 1)
    np.add.at(gone, np.asarray(starts, dtype=np.int64) + MIN_WORDS, -1)
    gone = np.cumsum(gone) > 0
    for number, line in enumerate(before):
        n = len(line.split())
        here = gone[at : at + n]
        at += n
        if number in dropped or n and here.all():
            continue
        if here.any():
            line = b"".join(word for word, out in zip(_SPACED_WORD.findall(line), here) if not out).strip()
        kept.append(line)
        left += n - int(here.sum())
    return b"\n".join(kept).decode(), len(before), len(before) - len(kept), at - left


_KEPT = T.StructType().add("text", "string").add("n_lines", "long").add("n_dropped", "long").add("n_words", "long")


@F.pandas_udf(_KEPT)
def _keep_rest(texts: pd.Series, lines: pd.Series, starts: pd.Series) -> pd.DataFrame:
    rows = (
        (text, (text or "").count("\n") + 1, 0, 0) if dropped is None else without_parts(text, dropped, begun)
        for text, dropped, begun in zip(texts, lines, starts)
    )
    return pd.DataFrame(rows, columns=_KEPT.names)


def without_repeats(docs: DataFrame, limit: float = MIN_SIMILARITY) -> DataFrame:
    """Every row of ``docs`` as ``row``, and ``kept``: its text, lines, dropped lines and lost words.

    Rows without an id or a text neither lose passages nor claim them; passages that
    recur only within one document stay.
    """
    none = F.lit(None).cast("int")
    lost = repeated_passage_lines(docs, limit).withColumn("start", none).unionByName(repeated_parts(docs).withColumn("line", none))
    lost = lost.groupBy("id", "body").agg(F.collect_list("line").alias("lines"), F.collect_list("start").alias("starts"))
    return join_by_row(packed(docs), lost).select("row", _keep_rest("row.text", "lines", "starts").alias("kept"))


def repeated_passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words removed, paragraphs before and removed as a whole, and a digest of what stays."""
    return without_repeats(read_table(spark, tables_dir, "documents")).select(
        "row.doc_id",
        F.col("kept.n_words").alias("n_removed_words"),
        F.col("kept.n_lines").alias("n_paragraphs"),
        F.col("kept.n_dropped").alias("n_removed"),
        F.sha2(F.coalesce("kept.text", F.lit("")), 256).alias("kept_sha256"),
    )


ship_by_value(__name__)
