"""The standard Parquet tables, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import new_run_dir

TABLES = ("messages", "devices", "outbox", "delivery_log", "subscriptions")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Table ``name`` of ``tables_dir`` as a stream, whether it is one file or a folder of parts.

    ``name`` may hold wildcards, so that a table can grow by files beside its first one.
    """
    # A file stream takes a single file only from a pattern; braces around one name are one.
    return spark.readStream.schema(schema).parquet(table_path(tables_dir, f"{{{name}}}"))


def written(df: DataFrame, job: str, table: str) -> DataFrame:
    """Write ``df`` as the table ``table`` of a new run of ``job`` and return it read back."""
    path = f"{new_run_dir(df.sparkSession, job)}/{table}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
