"""Shared handling of document rows and of intermediate tables.

Operators address a row by its id together with a hash of its text, so two rows
that carry the same id but different texts never receive each other's results,
and equal rows receive equal ones. Whole input rows travel inside one struct,
which keeps input columns of any name apart from the operators' own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwire.session import work_root


def keyed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``body`` (hash of the text) and ``text`` of every row."""
    return docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("body"), F.col(text_col).alias("text")
    )


def packed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``body`` and the whole input row as the struct ``row``."""
    return docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("body"), F.struct(*docs.columns).alias("row")
    )


def join_by_row(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Join on ``id`` and ``body``, where a missing id equals a missing id."""
    right = right.withColumnsRenamed({"id": "right_id", "body": "right_body"})
    matched = left["id"].eqNullSafe(right["right_id"]) & (left["body"] == right["right_body"])
    return left.join(right, matched, how).drop("right_id", "right_body")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on the session's shared storage and read it back.

    Cuts lineage in a way that survives lost executors, and gives Spark the
    table's true size, so that it can choose between broadcast and shuffle.
    """
    spark: SparkSession = df.sparkSession
    path = f"{work_root(spark)}/fleetwire/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
