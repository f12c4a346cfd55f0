"""Bitmaps of fixed size that keep rows out of a join they cannot match.

A bitmap holds the hashes of one side's keys and goes to every task. It never says
no to a key that is there, so the join that follows stays exact; with very many keys
it fills up and lets more rows through.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetwire._workers import ship_by_value

#: Bits of a bitmap (2 MiB).
SIZE = 1 << 24
_BITS_PER_ROW = 32768  # what bitmap_construct_agg packs into one row


def bitmap(keys: DataFrame, bit: str) -> bytes:
    """The positions in column ``bit`` (0 to SIZE - 1) of all rows as one bitmap."""
    position = F.col(bit) + 1  # the built-in functions count from 1
    rows = (
        keys.groupBy(F.bitmap_bucket_number(position).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(position)).alias("bits"))
        .collect()
    )
    parts = {r["bucket"]: bytes(r["bits"]) for r in rows}
    empty = bytes(_BITS_PER_ROW // 8)
    return b"".join(parts.get(i + 1, empty) for i in range(SIZE // _BITS_PER_ROW))


def found(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Whether each of the unsigned ``positions`` is set."""
    return (bits[positions >> np.uint64(3)] >> (positions & np.uint64(7)).astype(np.uint8)) & 1 == 1


def row_bit(*columns: str) -> Column:
    """Bitmap position of a row key."""
    return F.pmod(F.xxhash64(*columns), F.lit(SIZE))


def may_hold(position: Column, bits: bytes) -> Column:
    """False only for rows whose key is not in the bitmap."""

    @F.pandas_udf(T.BooleanType())
    def run(positions: pd.Series) -> pd.Series:
        return pd.Series(found(np.frombuffer(bits, dtype=np.uint8), positions.to_numpy().astype(np.uint64)))

    return run(position)


ship_by_value(__name__)
