"""Geometry on reported positions, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in feet (6,371,008.8 m is about 20,902,231 ft).
EARTH_RADIUS_FT = 20_902_231.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_ft(lat1: str | Column, lon1: str | Column, lat2: str | Column, lon2: str | Column) -> Column:
    """Great-circle distance in feet between two points given in degrees."""
    p1 = F.radians(_col(lat1))
    p2 = F.radians(_col(lat2))
    dp = p2 - p1
    dl = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_FT) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def angle_between(a: str | Column, b: str | Column) -> Column:
    """Smallest angle between two headings in degrees, from 0 to 180."""
    d = F.abs(_col(a) - _col(b)) % F.lit(360.0)
    return F.least(d, F.lit(360.0) - d)
