"""Trips reduced to the few positions that keep their shape.

A trip keeps its ends. Between two neighbouring kept positions, the one farthest from the
line that joins them is kept too if it lies beyond the tolerance, and both sides are treated
alike until nothing more is kept. Each stretch between kept positions is independent of all
others. Trips that fit a task are finished there; longer ones are first split by Spark into
stretches that do, all of them at once in each pass, so no trip has to fit a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .._workers import ship_by_value
from ..operators import sequences as S
from ..operators import tracks as TR
from ..session import new_run_dir
from ..sources.tables import read_table
from .trips import sessions

#: Degrees that a position may lie off the drawn line.
TOLERANCE = 0.0005
#: Most positions of a stretch that one task finishes.
STRETCH_ROWS = 500_000
NUMBERED = 100_000

_POINT = ["row_no", "latitude", "longitude"]
_TRIP = ["device_id", "session_no"]
_STRETCH = [*_TRIP, "a_row_no"]
_KEPT = "device_id string, session_no int, row_no int, message_id long, latitude double, longitude double"
_KEPT_COLUMNS = [c.split()[0] for c in _KEPT.split(", ")]


def _every_row(previous: Column, row: Column) -> Column:
    return F.lit(True)


def numbered_trips(tracks: DataFrame) -> DataFrame:
    """Reports with their trip (``session_no``) and their place in the device's sequence (``row_no``)."""
    return sessions(tracks, place="row_no").select(*_KEPT_COLUMNS)


def _distance() -> Column:
    """Degrees from a position to the segment between the kept positions ``a`` and ``b``."""
    y, x, ay, ax, by, bx = (F.col(c) for c in ("latitude", "longitude", "a.latitude", "a.longitude", "b.latitude", "b.longitude"))
    dy, dx = by - ay, bx - ax
    along = F.coalesce(F.try_divide((y - ay) * dy + (x - ax) * dx, dy * dy + dx * dx), F.lit(0.0))
    along = F.greatest(F.lit(0.0), F.least(F.lit(1.0), along))
    off_y, off_x = y - (ay + along * dy), x - (ax + along * dx)
    return F.sqrt(off_y * off_y + off_x * off_x)


def _kept(rows: pd.DataFrame, starts: np.ndarray, tolerance: float) -> np.ndarray:
    """Which positions of whole stretches stay. ``starts`` are the stretches' first rows.

    All stretches are cut at once, each at its farthest position, until nothing more is kept.
    """
    kept = np.zeros(len(rows), dtype=bool)
    at = np.arange(len(rows))
    y, x, ay, ax, by, bx = (rows[c].to_numpy() for c in ("latitude", "longitude", "a_latitude", "a_longitude", "b_latitude", "b_longitude"))
    while len(at):
        dy, dx = by - ay, bx - ax
        length = dy * dy + dx * dx
        along = ((y - ay) * dy + (x - ax) * dx) / np.where(length == 0, 1.0, length)
        along = np.clip(along, 0.0, 1.0)
        off_y, off_x = y - (ay + along * dy), x - (ax + along * dx)
        off = np.sqrt(off_y * off_y + off_x * off_x)
        most = np.maximum.reduceat(off, starts)
        sizes = np.diff(np.append(starts, len(at)))
        # Stretches within the tolerance are done.
        is_open = np.repeat(most > tolerance, sizes)
        stretch, most = np.repeat(np.arange(len(starts)), sizes)[is_open], np.repeat(most, sizes)[is_open]
        at, y, x, ay, ax, by, bx = (v[is_open] for v in (at, y, x, ay, ax, by, bx))
        ties = np.flatnonzero(off[is_open] == most)
        far = ties[np.diff(stretch[ties], prepend=-1) > 0]
        kept[at[far]] = True
        middle = np.repeat(far, np.diff(np.append(np.flatnonzero(np.diff(stretch, prepend=-1)), len(at))))
        after, cut = np.arange(len(at)) > middle, np.arange(len(at)) != middle
        ay, ax = np.where(after, y[middle], ay), np.where(after, x[middle], ax)
        by, bx = np.where(after, by, y[middle]), np.where(after, bx, x[middle])
        side = (2 * stretch + after)[cut]
        at, y, x, ay, ax, by, bx = (v[cut] for v in (at, y, x, ay, ax, by, bx))
        starts = np.flatnonzero(np.diff(side, prepend=-1))
    return kept


def _finish(tolerance: float, key: list[str] = _STRETCH):
    """Task over rows sorted by ``key``: the kept ones. A stretch or trip may go on in the next batch.

    Stretches come without their ends, which every row names. Whole trips come with them.
    """
    finished = _kept if key == _STRETCH else _kept_of_trips

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = []
        for batch in chain(batches, [None]):
            if batch is not None and not len(batch):
                continue
            if waiting and (batch is None or _group(waiting[-1], key, -1) != _group(batch, key, 0) or _changes(batch, key).any()):
                rows = pd.concat([*waiting, *([] if batch is None else [batch])], ignore_index=True)
                starts = np.flatnonzero(np.append(True, _changes(rows, key)))
                whole = len(rows) if batch is None else starts[-1]
                starts = starts if batch is None else starts[:-1]
                yield rows.loc[:whole - 1, _KEPT_COLUMNS][finished(rows[:whole], starts, tolerance)]
                waiting = [rows[whole:]]
            elif batch is not None:
                waiting.append(batch)

    return run


def _kept_of_trips(rows: pd.DataFrame, starts: np.ndarray, tolerance: float) -> np.ndarray:
    """Which positions of whole trips stay. ``starts`` are the trips' first rows."""
    sizes = np.diff(np.append(starts, len(rows)))
    ends = {"a": starts, "b": starts + sizes - 1}
    kept = np.zeros(len(rows), dtype=bool)
    kept[[*ends["a"], *ends["b"]]] = True
    between = np.flatnonzero(~kept)
    trip = np.repeat(np.arange(len(starts)), sizes)[between]
    sides = {f"{side}_{c}": rows[c].to_numpy()[at][trip] for side, at in ends.items() for c in ("latitude", "longitude")}
    kept[between] = _kept(rows.iloc[between].assign(**sides), np.flatnonzero(np.diff(trip, prepend=-1)), tolerance)
    return kept


def _group(rows: pd.DataFrame, key: list[str], i: int) -> tuple:
    return tuple(rows[c].iloc[i] for c in key)


def _changes(rows: pd.DataFrame, key: list[str]) -> np.ndarray:
    """For each row but the first, whether it belongs to another group than the row before."""
    return np.logical_or.reduce([rows[c].to_numpy()[1:] != rows[c].to_numpy()[:-1] for c in key])


def _split(stretches: DataFrame, tolerance: float) -> DataFrame:
    """Stretches cut at their farthest position; those within the tolerance are gone.

    The farthest position itself comes back with both neighbours set to itself.
    """
    key = [*_TRIP, "a", "b"]
    farthest = F.min(F.struct((-_distance()).alias("near"), *_POINT)).alias("far")
    cuts = stretches.groupBy(*key).agg(farthest).filter(F.col("far.near") < -tolerance)
    cuts = cuts.select(*_TRIP, F.col("a.row_no").alias("_a"), F.struct(*[F.col(f"far.{c}").alias(c) for c in _POINT]).alias("far"))
    far = F.col("far.row_no")
    return (
        stretches.withColumn("_a", F.col("a.row_no")).join(cuts, [*_TRIP, "_a"])
        .withColumns({
            "a": F.when(F.col("row_no") >= far, F.col("far")).otherwise(F.col("a")),
            "b": F.when(F.col("row_no") <= far, F.col("far")).otherwise(F.col("b")),
        })
        .select(*stretches.columns)
    )


def _finished(rows: DataFrame, tolerance: float, key: list[str]) -> DataFrame:
    """The kept ones of ``rows``, which are stretches or whole trips that fit a task."""
    return rows.repartition(*key).sortWithinPartitions(*key, "row_no").mapInPandas(_finish(tolerance, key), _KEPT)


def _finished_in_passes(rows: DataFrame, folder: str, tolerance: float, stretch_rows: int) -> DataFrame:
    """The kept rows of trips that are too long for a task. ``folder`` takes what each pass leaves."""
    spark, point = rows.sparkSession, F.struct(*_POINT)
    ends = rows.groupBy(*_TRIP).agg(F.min_by(point, "row_no").alias("a"), F.max_by(point, "row_no").alias("b"))
    step, kept, short = rows.join(ends, _TRIP), [], []
    is_end = F.col("row_no").isin(F.col("a.row_no"), F.col("b.row_no"))
    is_long = F.col("b.row_no") - F.col("a.row_no") > stretch_rows
    while True:
        path = f"{folder}/pass={len(kept)}"
        step.write.parquet(path)
        done = spark.read.schema(step.schema).parquet(path)
        kept.append(done.filter(is_end).select(*_KEPT_COLUMNS))
        short.append(done.filter(~is_end & ~is_long))
        long = done.filter(~is_end & is_long)
        if long.isEmpty():
            break
        step = _split(long, tolerance)
    sides = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in "ab" for c in _POINT]
    rest = reduce(DataFrame.unionAll, short).select(*_KEPT_COLUMNS, *sides)
    return reduce(DataFrame.unionAll, kept).unionAll(_finished(rest, tolerance, _STRETCH))


def simplified(rows: DataFrame, folder: str, tolerance: float = TOLERANCE, stretch_rows: int = STRETCH_ROWS) -> DataFrame:
    """The kept rows of ``numbered_trips``, with ``pos`` counting them within their trip.

    ``rows`` is read twice, so pass a stored table. ``folder`` takes intermediate results.
    """
    spark = rows.sparkSession
    is_long = F.max("row_no") - F.min("row_no") > stretch_rows
    rows.groupBy(*_TRIP).agg(is_long.alias("is_long")).filter("is_long").select(*_TRIP).write.parquet(f"{folder}/long_trips")
    long_trips = spark.read.schema(rows.select(*_TRIP).schema).parquet(f"{folder}/long_trips")
    if long_trips.isEmpty():
        kept = _finished(rows, tolerance, _TRIP)
    else:
        in_passes = _finished_in_passes(rows.join(long_trips, _TRIP, "left_semi"), folder, tolerance, stretch_rows)
        kept = _finished(rows.join(long_trips, _TRIP, "left_anti"), tolerance, _TRIP).unionAll(in_passes)
    # Numbering reads its input twice.
    kept.write.parquet(f"{folder}/kept")
    everything = S.with_chunk(spark.read.schema(_KEPT).parquet(f"{folder}/kept"), "row_no", NUMBERED)
    return S.with_run_numbers(everything, _TRIP, ["row_no"], ["row_no"], _every_row, "pos").select(
        *_TRIP, "pos", "message_id", "latitude", "longitude"
    )


def simplified_trip_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip as a line to draw on a map, within half a thousandth of a degree."""
    run = new_run_dir(spark, "simplified_trip_paths")
    tracks = TR.valid_tracks(read_table(spark, tables_dir, "messages"), ["track_ms", "latitude", "longitude"])
    numbered_trips(tracks).write.parquet(f"{run}/trips")
    return simplified(spark.read.parquet(f"{run}/trips"), f"{run}/passes")


ship_by_value(__name__)
