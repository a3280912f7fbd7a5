"""Map grid and distance expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_008.8
MERCATOR_MAX_LAT = 85.05


def square_cell(value: Column, cell_deg: float) -> Column:
    """Index of the square-degree grid cell holding a coordinate, as bigint."""
    return F.floor(value / F.lit(cell_deg)).cast("long")


def mercator_cell(lon: Column, lat: Column, zoom: int, cell_px: int) -> tuple[Column, Column]:
    """Web Mercator pixel-grid cell of a point at a zoom level.

    With ``k = 256 * 2**zoom / cell_px`` the cell is
    ``floor((lon + 180) / 360 * k)`` and
    ``floor((1 - ln(tan(pi/4 + phi/2)) / pi) / 2 * k)``, latitude clamped to
    +-85.05 degrees.
    """
    k = 256.0 * (2**zoom) / cell_px
    clamped = F.least(F.greatest(lat, F.lit(-MERCATOR_MAX_LAT)), F.lit(MERCATOR_MAX_LAT))
    phi = F.radians(clamped)
    cell_x = F.floor((lon + F.lit(180.0)) / F.lit(360.0) * F.lit(k)).cast("long")
    cell_y = F.floor(
        (F.lit(1.0) - F.ln(F.tan(F.lit(math.pi / 4) + phi / F.lit(2.0))) / F.lit(math.pi))
        / F.lit(2.0)
        * F.lit(k)
    ).cast("long")
    return cell_x, cell_y


def haversine_metres(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres on a sphere of radius 6,371,008.8 m."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))
