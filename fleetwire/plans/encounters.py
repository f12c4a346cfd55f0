"""Pairs of devices that were at the same place at the same time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import geo
from ..functions import payloads as P
from ..operators import messages as M
from ..operators import tracks as TR
from ..sources.tables import read_table

NEAR_FT = 500.0
NEAR_MS = 60_000
# Wider cells mean fewer copies of each position in the join, and more comparisons in crowded places.
CELL_WIDTH = 4


def _place(latitude: str, longitude: str) -> dict[str, Column]:
    """Feet from the Earth's centre along three axes, so that poles and the date line are places like others."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    radius = F.lit(geo.EARTH_RADIUS_FT)
    return {"x": radius * F.cos(lat) * F.cos(lon), "y": radius * F.cos(lat) * F.sin(lon), "z": radius * F.sin(lat)}


def _cell(axis: str, near: float, shift: float = 0) -> Column:
    return F.floor((F.col(axis) + shift) / (CELL_WIDTH * near))


def _home(reach: dict[str, float]) -> Column:
    return F.xxhash64(*(_cell(axis, near) for axis, near in reach.items()))


def visits(placed: DataFrame, reach: dict[str, float]) -> DataFrame:
    """Each position in its own cell and, as a visitor, in those that its surroundings touch.

    Of two neighbouring cells only the one with the lower hash sends visitors to the other, so
    two positions near each other still share a cell and half of the copies are saved.
    """
    around = placed.withColumn("home", _home(reach))
    for axis, near in reach.items():
        around = around.withColumn(f"{axis}_cell", F.explode(F.sequence(_cell(axis, near, -near), _cell(axis, near, near))))
    around = around.withColumn("cell", F.xxhash64(*(f"{axis}_cell" for axis in reach))).filter(F.col("cell") >= F.col("home"))
    return around.select("cell", (F.col("cell") > F.col("home")).alias("is_visitor"), *placed.columns)


def encounters(positions: DataFrame, near_ft: float = NEAR_FT, near_ms: int = NEAR_MS) -> DataFrame:
    """Pairs of devices that came within ``near_ft`` and ``near_ms`` of each other.

    ``positions`` holds ``device_id, track_ms, latitude, longitude``. Space and time are cut
    into cells ``CELL_WIDTH`` times as wide as what counts as near. Each position is joined with
    those of its own cell and with their visitors, so the join grows with
    what is near each position and not with all of them. Cells are compared by hash; what
    meets by a collision is too far apart to count. Repeated positions change nothing.
    """
    reach = {"x": near_ft + 1, "y": near_ft + 1, "z": near_ft + 1, "track_ms": near_ms}  # a foot for rounding
    placed = positions.dropna().distinct().withColumns(_place("latitude", "longitude"))
    here = placed.select(_home(reach).alias("cell"), *(F.col(c).alias(f"a_{c}") for c in positions.columns))
    around = visits(placed, reach).select("cell", "is_visitor", *(F.col(c).alias(f"b_{c}") for c in positions.columns))

    a, b = F.col("a_device_id"), F.col("b_device_id")
    feet = geo.haversine_ft("a_latitude", "a_longitude", "b_latitude", "b_longitude")
    met = (
        # One position in many cells compresses well, so sizes on disk mislead the choice of a broadcast.
        here.join(around.hint("merge"), "cell")
        # Positions of one cell find each other from both sides, a visitor is found from one side only.
        .filter(((a < b) | (F.col("is_visitor") & (a > b))) & (F.abs(F.col("a_track_ms") - F.col("b_track_ms")) <= near_ms))
        .withColumn("feet", feet)
        .filter(F.col("feet") <= near_ft)
    )
    return met.groupBy(F.least(a, b).alias("device_a"), F.greatest(a, b).alias("device_b")).agg(
        F.timestamp_millis(F.min(F.least("a_track_ms", "b_track_ms"))).alias("first_met_at"),
        F.timestamp_millis(F.max(F.greatest("a_track_ms", "b_track_ms"))).alias("last_met_at"),
        F.min("feet").alias("min_distance_ft"),
    )


def device_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices that reported within 500 feet and 60 seconds of each other, with first and last meeting."""
    cols = TR.parse_track_columns(P.decode_payload("payload"))
    tracks = M.track_messages(read_table(spark, tables_dir, "messages")).filter(cols["is_valid"] & cols["track_time"].isNotNull())
    return encounters(
        tracks.select(
            P.clean_device_id(cols["device_id"]).alias("device_id"), *(cols[c].alias(c) for c in ("track_ms", "latitude", "longitude"))
        )
    )


REFERENCE_SQL = {
}
