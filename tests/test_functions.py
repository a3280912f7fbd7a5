"""Column functions: distances, grid cells, calendar parts and exact percentages."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from roadpulse.functions.geo import EARTH_RADIUS_M, haversine_metres, mercator_cell, square_cell
from roadpulse.functions.time import utc_date, utc_day_of_week


def test_haversine_matches_known_distances(spark):
    df = spark.createDataFrame([(43.0, -79.0, 44.0, -79.0), (0.0, 0.0, 0.0, 90.0), (43.7, -79.5, 43.7, -79.5)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_metres(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert got[0] == pytest.approx(EARTH_RADIUS_M * math.pi / 180, rel=1e-12)
    assert got[1] == pytest.approx(EARTH_RADIUS_M * math.pi / 2, rel=1e-12)
    assert got[2] == 0.0


@pytest.mark.parametrize("lon,lat", [(-79.5, 43.75), (0.0, 0.0), (179.9, 89.0), (-180.0, -89.0)])
def test_mercator_cell_matches_the_formula(spark, lon, lat):
    zoom, cell_px = 11, 80
    k = 256 * 2**zoom / cell_px
    phi = math.radians(max(-85.05, min(85.05, lat)))
    expected = (math.floor((lon + 180) / 360 * k), math.floor((1 - math.log(math.tan(math.pi / 4 + phi / 2)) / math.pi) / 2 * k))
    cx, cy = mercator_cell(F.lit(lon), F.lit(lat), zoom, cell_px)
    assert tuple(spark.range(1).select(cx, cy).first()) == expected


def test_square_cells_floor_negative_coordinates(spark):
    got = spark.range(1).select(square_cell(F.lit(-0.001), 1 / 64), square_cell(F.lit(1 / 64), 1 / 64)).first()
    assert tuple(got) == (-1, 1)


def test_calendar_parts_are_utc_whatever_the_session_zone(spark):
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        # 2024-01-07 02:30 UTC is a Sunday in UTC but still Saturday in Toronto.
        df = spark.createDataFrame([(dt.datetime(2024, 1, 7, 2, 30),)], "t timestamp")
        spark.conf.set("spark.sql.session.timeZone", "America/Toronto")
        row = df.select(utc_date(F.col("t")).alias("d"), utc_day_of_week(F.col("t")).alias("w")).first()
        assert (row.d, row.w) == (dt.date(2024, 1, 7), 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
