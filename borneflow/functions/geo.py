"""Coordinate parsing and spherical geometry expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from borneflow.functions.common import ColumnLike, col_of
from borneflow.functions.numbers import DECIMAL_TEXT
from borneflow.functions.text import strip_edges

EARTH_RADIUS_M = 6_371_000.0
EARTH_RADIUS_KM = 6_371.0


def coordinate_items(c: ColumnLike = "coordonneesXY") -> Column:
    """Items of coordinate text: every '[' and ']' removed, split at each
    comma plus the white space after it."""
    return F.split(F.translate(col_of(c), "[]", ""), r",\s*")


def _number(item: Column) -> Column:
    text = strip_edges(item)
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def lon_lat(c: ColumnLike = "coordonneesXY", lat_first: bool = False) -> tuple[Column, Column]:
    """(lon, lat) doubles from coordinate text: items 1 and 2, NULL when
    missing or not a number, further items ignored, no range check."""
    items = coordinate_items(c)
    first, second = _number(F.get(items, 0)), _number(F.get(items, 1))
    return (second, first) if lat_first else (first, second)


def haversine(lon1, lat1, lon2, lat2, radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance between two points given in degrees."""
    lon1, lat1, lon2, lat2 = (col_of(x) for x in (lon1, lat1, lon2, lat2))
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(dlon / 2), 2
    )
    return F.lit(2 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def unit_vector(lon: ColumnLike, lat: ColumnLike) -> tuple[Column, Column, Column]:
    """Point on the unit sphere for (lon, lat) in degrees."""
    lon, lat = F.radians(col_of(lon)), F.radians(col_of(lat))
    return F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)


def chord_for_distance(metres: float, radius: float = EARTH_RADIUS_M) -> float:
    """Straight-line distance on the unit sphere between two points that are
    ``metres`` apart along the great circle."""
    return 2.0 * math.sin(metres / (2.0 * radius))
