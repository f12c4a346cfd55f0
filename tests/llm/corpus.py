"""Small made-up documents with the odd rows that real tables hold."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abdeilnorst") for _ in range(rng.randint(2, 7))) for _ in range(n))


def documents(seed: int = 1, n: int = 60) -> list[tuple[int | None, str | None]]:
    """Paragraphs drawn from a shared pool, plus nulls, blanks, ties, copies and a very long text."""
    rng = random.Random(seed)
    pool = [words(rng, rng.randint(1, 90)) for _ in range(25)]
    texts: list[str | None] = [
        "\n".join(rng.choice(pool) if rng.random() < 0.4 else words(rng, rng.randint(1, 60)) for _ in range(rng.randint(1, 8)))
        for _ in range(n)
    ]
    texts += [None, "", " ", "\n\n", "één ñandú über Straße", texts[0], texts[0].upper(), f"  {texts[1]}\t", "x " * 3000]
    texts.append("\n".join(words(rng, 30) for _ in range(400)) + "\n" + pool[0])
    rows: list[tuple[int | None, str | None]] = list(enumerate(texts))
    rng.shuffle(rows)
    return rows + [rows[0], (7, texts[2]), (None, texts[3])]


def frame(spark: SparkSession, rows, partitions: int = 5) -> DataFrame:
    full = [(i, t, "en", None, None if t is None else len(t)) for i, t in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(partitions)


def write_tables(folder, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
