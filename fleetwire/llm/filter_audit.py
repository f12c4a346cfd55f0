"""Show how text filters act together: what each removes, repeats or takes alone.

One pass judges every document by every filter. All that matters after that is how many
documents of a part fail which set of filters, at most 32 counts a part for five filters.
Those counts form a tensor with one axis per filter (passes, fails). Every order in which
the filters may run is then answered by contracting that tensor: along each axis a step
selects what passes, what fails, or all.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetwire._workers import ship_by_value
from fleetwire.sources.tables import read_table

FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITAL_PERCENT = 10
SYMBOLS = b"#$%&*|"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))

PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def failed_text_filters(text: bytes, n_chars: int) -> int:
    """Filters A to D that a text fails, as the bits 1, 2, 4 and 8.

    A: few words. B: many repeated words. C: many capitals A-Z. D: holds a symbol.
    """
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    return (
        (len(words) < MIN_WORDS)
        + 2 * (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words))
        + 4 * (100 * capitals > MAX_CAPITAL_PERCENT * n_chars)
        + 8 * (len(text.translate(None, SYMBOLS)) < len(text))
    )


@F.arrow_udf(T.StructType().add("failed", "integer").add("h1", "long").add("h2", "long"))
def _judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Filters that each text fails by itself, and a 128-bit hash that equal texts share."""
    for batch in batches:
        failed, digests = [], []
        for text in batch:
            text = text.as_py() or ""
            raw = text.encode()
            failed.append(failed_text_filters(raw, len(text)))
            digests.append(xxhash.xxh3_128_digest(raw))
        halves = np.frombuffer(b"".join(digests), dtype=np.int64).reshape(-1, 2)
        columns = [pa.array(failed, pa.int32()), pa.array(halves[:, 0]), pa.array(halves[:, 1])]
        yield pa.StructArray.from_arrays(columns, ["failed", "h1", "h2"])


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``failed`` (set of filters as bits), and the documents, good and toxic ones.

    Filter E (bit 16) fails every copy of a text but the one with the smallest ``doc_id``,
    wherever in the table it stands. Copies are counted before they are exchanged, so a text
    that a third of all documents share is a few rows by then. A missing text is an empty
    one, a missing ``lang`` the part with an empty name. Rows that repeat a document are
    copies of it. A document without an id is the last to be kept. Of several labels of
    one document, one that says good or toxic is enough.
    """
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    judged = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), _judged("text").alias("j"))
    rows = judged.select("doc_id", "part", "j.*").join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    n = [F.count(F.lit(1)).alias("n"), F.sum("good").alias("n_good"), F.sum("toxic").alias("n_toxic")]
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "part", "good", "toxic")).alias("first")
    texts = rows.groupBy("h1", "h2", "failed", "part").agg(*n, first)
    everyone = texts.select("part", "failed", "n", "n_good", "n_toxic", F.lit(16).alias("copy"))
    firsts = texts.groupBy("h1", "h2", "failed").agg(F.min("first").alias("first"))
    # The first of each text moves from the copies to those that pass.
    moves = firsts.select("first.*", "failed", F.explode(F.array(F.lit(0), F.lit(16))).alias("copy"))
    sign = F.when(F.col("copy") == 16, F.lit(-1)).otherwise(F.lit(1)).cast("long")
    moved = moves.select("part", "failed", sign.alias("n"), (sign * F.col("good")), (sign * F.col("toxic")), "copy")
    return (
        everyone.union(moved)
        .groupBy("part", (F.col("failed") + F.col("copy")).alias("failed"))
        .agg(*(F.sum(c).alias(c) for c in ("n", "n_good", "n_toxic")))
    )


def contracted(tensors: np.ndarray, selections: np.ndarray) -> np.ndarray:
    """One row per selection, one column per tensor: the counts it selects along all five axes."""
    return np.einsum("tabcde,ra,rb,rc,rd,re->rt", tensors, *selections.transpose(1, 0, 2))


def audit(counts: pd.DataFrame) -> pd.DataFrame:
    """All orders and steps of one part, from its rows of ``failure_counts``."""
    axes = len(FILTERS)
    flat = np.zeros((3, 2**axes), dtype=np.int64)
    flat[:, counts["failed"].to_numpy()] = counts[["n", "n_good", "n_toxic"]].to_numpy().T
    # The highest bit is the first axis after reshaping, so axes are turned into filter order.
    tensors = flat.reshape(3, *[2] * axes).transpose(0, *range(axes, 0, -1))

    orders = ["".join(order) for order in permutations(FILTERS)]
    steps = [(order, step) for order in orders for step in range(axes)]

    def select(before: tuple, own: tuple, after: tuple) -> np.ndarray:
        chosen = [[before] * step + [own] + [after] * (axes - step - 1) for _, step in steps]
        return np.array([[row[order.index(f)] for f in FILTERS] for (order, _), row in zip(steps, chosen)])

    removed = contracted(tensors, select(PASS, FAIL, ALL))
    failing = contracted(tensors[:1], select(ALL, FAIL, ALL))[:, 0]
    out = pd.DataFrame(
        {
            "part": counts["part"].iloc[0],
            "filter_order": [order for order, _ in steps],
            "step": np.arange(len(steps), dtype=np.int32) % axes + 1,
            "kept": contracted(tensors[:1], select(PASS, PASS, ALL))[:, 0],
            "removed": removed[:, 0],
            "redundant": failing - removed[:, 0],
            "unique_fails": contracted(tensors[:1], select(PASS, FAIL, PASS))[:, 0],
            "good_lost": removed[:, 1],
            "toxic_lost": removed[:, 2],
        }
    )
    own_filter = [order[step] for order, step in steps]
    return out.assign(shapley=out.groupby(own_filter)["removed"].transform("sum"))


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts of every part (``lang``), order of the five filters, and step; no rows for no documents."""
    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in COUNTS)
    return failure_counts(docs, labels).groupBy("part").applyInPandas(audit, schema)


def filter_audit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How five text filters interact on all documents, in every order they may run."""
    return filter_audit(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


ship_by_value(__name__)
