"""Learn document quality from trusted positives and unlabelled web text.

Positive-unlabelled learning: only rows marked as good are trusted, everything
else is unlabelled. With class prior p, the risk is p * E+[loss(+)] plus the
unlabelled risk of calling a text bad, less the part of it that positives cause.
That second part cannot be negative in truth, so when it turns negative on the
training rows the step goes the other way (the non-negative estimator), which
keeps a flexible model from memorising the positives.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetwire._workers import ship_by_value
from fleetwire.llm.linear_text import bounded_sample, minimise, score, sigmoid, training_matrix, words_of
from fleetwire.sources.tables import read_table

#: Most trusted and most unlabelled texts that the model is fitted on.
MAX_TRUSTED = 2000
MAX_UNLABELLED = 4000
#: Documents whose id hash leaves this remainder are held out of training.
FOLDS, HELD_OUT = 3, 1


def held_out(doc_id: Column) -> Column:
    """True for the third of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == HELD_OUT, F.lit(False))


def estimate_prior(x: np.ndarray, marks: np.ndarray) -> float:
    """Share of good texts among the unlabelled ones, from trusted and unlabelled texts alone.

    A model that parts the two kinds is fitted on every other row and scores the rest. Above
    any score, the share of unlabelled texts is at least the prior times that of trusted
    ones. The bound is taken at the score where it is tightest, with an allowance for the
    number of rows (best bin estimation).
    """
    fitted = np.arange(len(marks)) % 2 == 0
    seen = marks[fitted]
    balance = np.where(seen == 1, 0.5 / max(1, (seen == 1).sum()), 0.5 / max(1, (seen == 0).sum()))
    weights = minimise(x[fitted], lambda s: (sigmoid(s) - seen) * balance, slice(None))
    scores = x[~fitted] @ weights[:-1] + weights[-1]
    trusted, web = (np.sort(scores[marks[~fitted] == mark]) for mark in (1, 0))
    if not len(trusted) or not len(web):
        return 0.5
    above_trusted = np.arange(len(trusted), 0, -1) / len(trusted)
    above_web = 1 - np.searchsorted(web, trusted) / len(web)
    doubt = np.sqrt(np.log(40) / 2) * (len(trusted) ** -0.5 + len(web) ** -0.5)
    tightest = np.argmin((above_web + doubt) / above_trusted)
    return float(np.clip(above_web[tightest] / above_trusted[tightest], 0.01, 0.99))


def non_negative_risk(marks: np.ndarray, prior: float):
    """Derivative of the non-negative risk by each score; mark 1 is trusted, 0 unlabelled."""
    trusted = marks == 1
    n_p, n_u = max(1, trusted.sum()), max(1, (~trusted).sum())

    def pull(scores: np.ndarray) -> np.ndarray:
        p = sigmoid(scores)
        cost_of_bad = np.logaddexp(0, scores)  # logistic loss of calling a text bad
        bad_risk = cost_of_bad[~trusted].sum() / n_u - prior * cost_of_bad[trusted].sum() / n_p
        bad_pull = np.where(trusted, -prior * p / n_p, p / n_u)
        if bad_risk < 0:
            return -bad_pull
        return np.where(trusted, prior * (p - 1) / n_p, 0) + bad_pull

    return pull


def fit(docs: DataFrame, labels: DataFrame, max_trusted: int = MAX_TRUSTED, max_unlabelled: int = MAX_UNLABELLED) -> np.ndarray:
    """Model weights, from bounded samples of trusted and of unlabelled texts.

    Labels of held-out documents are not read. Without any trusted text the
    weights are zero and every text scores one half.
    """
    known = labels.where("doc_id is not null").where(~held_out(F.col("doc_id")))
    trusted = bounded_sample(known.where("quality = 1").select("doc_id").distinct(), max_trusted)
    web = bounded_sample(docs.where("doc_id is not null").select("doc_id").distinct(), max_unlabelled)
    sample = trusted.withColumn("mark", F.lit(1)).unionAll(web.withColumn("mark", F.lit(0)))
    x, marks = training_matrix(docs, sample)
    if not (marks == 1).any():
        return np.zeros(x.shape[1] + 1)
    return minimise(x, non_negative_risk(marks, estimate_prior(x, marks)), slice(None))


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """Between 0 and 1, higher for better texts; a missing text scores like an empty one."""

    @F.pandas_udf(T.DoubleType())
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([sigmoid(score(t, words_of(t or ""), weights, True)) for t in texts], dtype=float)

    return run(text)


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score at least one half."""
    return docs.where(quality_score(F.col("text"), fit(docs, labels)) >= 0.5)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and verdict of every document, and whether its label was held out."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    scored = docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), fit(docs, labels)).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


ship_by_value(__name__)
