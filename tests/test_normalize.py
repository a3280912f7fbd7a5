"""Feed normalisation and merge against DuckDB, and the documented edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row

from roadpulse.operators import normalize
from roadpulse.schema import FEED_PROPERTY_FIELDS, GEOMETRY_TYPE, PROPERTIES_TYPE
from pyspark.sql.types import IntegerType, StringType, StructField, StructType


FEATURE_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("feature_pos", IntegerType()),
        StructField("properties", PROPERTIES_TYPE),
        StructField("geometry", GEOMETRY_TYPE),
    ]
)


def feature(pos, geometry=None, source="f1", null_properties=False, **props):
    values = None if null_properties else Row(**{f: props.get(f) for f in FEED_PROPERTY_FIELDS})
    return (source, pos, values, geometry)


def frame(spark, rows):
    return spark.createDataFrame(rows, FEATURE_SCHEMA)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-01-05", dt.datetime(2024, 1, 5)),
        ("2024-01-05T23:30:00-05:00", dt.datetime(2024, 1, 6, 4, 30)),
        ("2024-01-05T10:15:30.250Z", dt.datetime(2024, 1, 5, 10, 15, 30, 250000)),
        ("2024-01-05 10:15:30", dt.datetime(2024, 1, 5, 10, 15, 30)),
        ("2024-02-30", None),
        ("20240105", dt.datetime(2024, 1, 5)),
        ("20240105T100000", dt.datetime(2024, 1, 5, 10)),
        ("2024-005", dt.datetime(2024, 1, 5)),
        ("", None),
        ("junk", None),
        ("1704448800000", None),
        ("123456", None),
        ("10:15:00", None),
        ("2024-W01-5", None),
        (" 2024-01-05", None),
        (None, None),
    ],
)
def test_occurrence_date_shapes(spark, text, expected):
    got = normalize.parse_occurrence_dates(frame(spark, [feature(0, occ_date=text)])).collect()[0]
    assert got.occurrence_date == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("13:05:09", "13:05:09"),
        ("13:05:09.250", "13:05:09"),
        ("7:05", "07:05:00"),
        ("00:00:00", "00:00:00"),
        ("23:59:59", "23:59:59"),
        ("", None),
        ("junk", None),
        ("25:00", None),
        ("24:00:00", None),
        ("1:05 PM", None),
        ("unknown", None),
        (None, None),
    ],
)
def test_clock_time_shapes(spark, text, expected):
    got = normalize.normalize_time(frame(spark, [feature(0, time_est=text)])).collect()[0]
    assert got.time_est == expected


POINT_34 = Row(type="Point", coordinates="[3, 4]")


@pytest.mark.parametrize(
    "props,geometry,expected",
    [
        ({"x": "1", "y": "2"}, POINT_34, (1.0, 2.0)),
        ({"x": "0", "y": "0"}, POINT_34, (0.0, 0.0)),
        ({"x": "1"}, POINT_34, (3.0, 4.0)),
        ({}, Row(type="Point", coordinates="[3, 4, 5]"), (3.0, 4.0)),
        ({}, Row(type="Point", coordinates="[3]"), (None, None)),
        ({}, Row(type="Point", coordinates=None), (None, None)),
        ({}, Row(type="LineString", coordinates="[[3, 4], [5, 6]]"), (None, None)),
        ({"x": "1"}, None, (None, None)),
        ({"x": "abc", "y": "2"}, POINT_34, (None, 2.0)),
    ],
)
def test_coordinate_pair_is_chosen_together(spark, props, geometry, expected):
    got = normalize.resolve_coordinates(frame(spark, [feature(0, geometry, **props)])).collect()[0]
    assert (got.x, got.y) == expected


def test_null_properties_still_use_the_geometry(spark):
    got = normalize.resolve_coordinates(frame(spark, [feature(0, POINT_34, null_properties=True)])).collect()[0]
    assert (got.x, got.y) == (3.0, 4.0)


def test_key_rules(spark):
    rows = [
        feature(0, UniqueIdentifier="K1"),
        feature(1, UniqueIdentifier=""),
        feature(2),
        feature(3, null_properties=True),
        feature(4, UniqueIdentifier=" "),
        feature(5, UniqueIdentifier="0"),
        feature(6, UniqueIdentifier="K1 "),
    ]
    got = [r.unique_identifier for r in normalize.require_key(frame(spark, rows)).orderBy("feature_pos").collect()]
    assert got == ["K1", " ", "0", "K1 "]


def test_line_breaks_and_number_words_are_not_accepted(spark):
    from roadpulse.functions import clock_time, instant_from_text, number_from_text

    texts = ["2024-01-05\n", "2024-01-05", "13:05\n", "13:05", "NaN", "1.5d", " -1.5 ", "2e1"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(instant_from_text(df.t).isNotNull(), clock_time(df.t), number_from_text(df.t)).collect()
    assert [r[0] for r in rows] == [False, True] + [False] * 6
    assert [r[1] for r in rows] == [None, None, None, "13:05:00", None, None, None, None]
    assert [r[2] for r in rows] == [None] * 6 + [-1.5, 20.0]


def test_a_point_needs_both_of_its_numbers(spark):
    from roadpulse.operators.normalize import resolve_coordinates

    schema = "source_file string, feature_pos int, properties struct<x:string,y:string>, geometry struct<type:string,coordinates:string>"
    points = ["[null,4]", "[3,null]", "[3,4]", "[3]"]
    df = spark.createDataFrame([("f", i, (None, None), ("Point", c)) for i, c in enumerate(points)], schema)
    assert [(r.x, r.y) for r in resolve_coordinates(df).orderBy("feature_pos").collect()] == [(None, None), (None, None), (3.0, 4.0), (None, None)]
