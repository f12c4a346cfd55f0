"""Judge documents by fixed base rules and a calibrated n-gram model.

The base rules reject texts that are too short or repeat themselves. What passes
is scored by logistic regression on hashed word and character n-grams. The model
is trained on labelled rows, its scores are turned into probabilities on rows it
has not seen, and a text stays if the probability of good quality reaches a fixed
threshold. Texts are read once, in Arrow batches, for rules and score together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetwire._workers import ship_by_value
from fleetwire.llm.linear_text import CHAR_SLOTS, WORD_SLOTS, bounded_sample, minimise, score, sigmoid, training_matrix, words_of
from fleetwire.sources.tables import read_table

#: Most labelled rows that the model is fitted and calibrated on.
MAX_LABELLED = 4000
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
MIN_PROBABILITY = 0.5

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_MULTIPLIERS = np.random.default_rng(8).integers(1, 2**62, size=REPEAT_WINDOW, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def repeated_words(words: list[bytes]) -> int:
    """Words inside any run of eight words that the text holds more than once."""
    n = len(words) - REPEAT_WINDOW + 1
    if n < 2:
        return 0
    h = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    runs = np.zeros(n, dtype=np.uint64)
    for i in range(REPEAT_WINDOW):
        runs += h[i : i + n] * _MULTIPLIERS[i]
    _, which, counts = np.unique(runs, return_inverse=True, return_counts=True)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.flatnonzero(counts[which] > 1)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + REPEAT_WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(edges)[:-1]))


def base_counts(text: str, words: list[bytes]) -> tuple[int, ...]:
    """The counts behind the base rules, in the order of ``_COUNTS``."""
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> tuple[np.ndarray, float, float]:
    """Weights, and the slope and offset that calibrate their scores.

    Three quarters of the sample train the model, the rest calibrates it. Without
    labelled rows of both kinds the model says 1 for every text.
    """
    marks = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("mark"))
    x, y = training_matrix(docs, bounded_sample(marks.distinct(), max_labelled))
    if len(set(y.tolist())) < 2:
        return np.zeros(x.shape[1] + 1), 0.0, 50.0
    apart = np.arange(len(y)) % 4 == 3  # rows come sorted by label, so both parts hold both
    seen = y[~apart]
    weights = minimise(x[~apart], lambda s: (sigmoid(s) - seen) / len(seen), slice(0, CHAR_SLOTS + WORD_SLOTS))
    return weights, *calibrate(x[apart] @ weights[:-1] + weights[-1], y[apart])


def calibrate(scores: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Platt scaling: the slope and offset of a logistic curve through the labels.

    Targets are drawn in by one pseudo-count a class, so the curve stays finite
    when the scores part the classes perfectly.
    """
    n1, n0 = (y == 1).sum(), (y == 0).sum()
    target = np.where(y == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    a, b = 1.0, 0.0
    for _ in range(steps):
        p = sigmoid(a * scores + b)
        g, h = p - target, p * (1 - p)
        hessian = np.array([[(h * scores**2).sum(), (h * scores).sum()], [(h * scores).sum(), h.sum()]]) + np.eye(2) * 1e-6
        da, db = np.linalg.solve(hessian, np.array([(g * scores).sum(), g.sum()]))
        a, b = a - np.clip(da, -1, 1), b - np.clip(db, -1, 1)
    return float(a), float(b)


def judged(text: Column, model: tuple[np.ndarray, float, float]) -> Column:
    """A struct with the base counts and ``probability``; a missing text has no words."""
    weights, slope, offset = model
    kind = T.StructType([T.StructField(c, T.LongType()) for c in _COUNTS] + [T.StructField("probability", T.DoubleType())])

    @F.pandas_udf(kind)
    def run(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            text = text or ""
            words = words_of(text)
            rows.append((*base_counts(text, words), sigmoid(slope * score(text, words, weights, False) + offset)))
        return pd.DataFrame(rows, columns=[*_COUNTS, "probability"])

    return run(text)


def quality_rule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, base verdict and final verdict of every document."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    rows = docs.select("doc_id", judged(F.col("text"), fit(docs, labels)).alias("j")).select("doc_id", "j.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return rows.select(
        "doc_id", *_COUNTS, failed.alias("base_failed"), (~failed & (F.col("probability") >= MIN_PROBABILITY)).alias("kept")
    )


ship_by_value(__name__)
