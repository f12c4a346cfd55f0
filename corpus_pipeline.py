"""Prepare a text corpus for training, stage by stage.

``run`` sends the whole ``documents`` table through the stages. What a stage
returns is written as Parquet and read again as the next one's input, so a lost
executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwire.llm import decontamination, line_dedup, quality_classifier, sentencepiece_codec, simhash
from fleetwire.llm.rows import stored
from fleetwire.sources.tables import read_table


def quality_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return quality_classifier.drop_low_quality(docs, read_table(spark, tables_dir, "labels"))


def line_dedup_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes out lines that an earlier document already holds."""
    return line_dedup.drop_repeated_lines(docs)


def near_dedup_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def decontamination_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def token_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds the token ids of every document."""
    return sentencepiece_codec.with_tokens(docs, sentencepiece_codec.read_model_file())


STAGES = [
    ("quality_classifier", quality_stage),
    ("line_dedup", line_dedup_stage),
    ("simhash_near_dedup", near_dedup_stage),
    ("benchmark_decontamination", decontamination_stage),
    ("sentencepiece_tokens", token_stage),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every stage to the whole ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
