"""Normalisation of landed feed features into canonical event rows.

Input is one row per landed feature with ``source_file``, ``feature_pos``,
``properties`` (a struct of text fields, possibly NULL) and ``geometry``
(``type`` and raw JSON ``coordinates`` text, possibly NULL), as produced by
``roadpulse.sources.geojson.read_landed`` or stored in ``feed_features``.
Everything here is a narrow projection or filter: no shuffle and no Python.
The coordinates' JSON text is parsed once per feature (``with_coordinates``)
and every coordinate rule reads that parsed column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.parsing import clock_time, instant_from_text, number_from_text
from roadpulse.schema import (
    DATE,
    DETAIL,
    EVENT_COLUMNS,
    FEED_FIELD_FOR_COLUMN,
    KEY,
    LOCATION,
    MUNICIPALITY,
    SUBSTANCE,
    TIME,
    TYPE,
    X,
    Y,
)

ARRIVAL = ["source_file", "feature_pos"]


def prop(column: str) -> Column:
    """The feed property that fills a canonical column; NULL when properties is NULL."""
    return F.col("properties").getField(FEED_FIELD_FOR_COLUMN[column])


def key_text() -> Column:
    return prop(KEY)


def has_key() -> Column:
    """A usable event key: properties present, key non-null and non-empty.

    Blank keys, ``"0"`` and keys with a trailing blank are kept exactly.
    """
    return F.col("properties").isNotNull() & key_text().isNotNull() & (key_text() != F.lit(""))


def feature_project(features: DataFrame) -> DataFrame:
    """Feed fields under canonical names, raw text kept exactly."""
    return features.select(
        *ARRIVAL,
        prop(KEY).alias(KEY),
        prop(DATE).alias("occurrence_date_text"),
        prop(DETAIL).alias(DETAIL),
        prop(LOCATION).alias(LOCATION),
        prop(MUNICIPALITY).alias(MUNICIPALITY),
        prop(SUBSTANCE).alias(SUBSTANCE),
        prop(TYPE).alias(TYPE),
        prop(X).alias("x_text"),
        prop(Y).alias("y_text"),
        prop(TIME).alias("time_est_text"),
    )


def keyed(features: DataFrame) -> DataFrame:
    """Features that carry a usable event key; the rest are dropped silently."""
    return features.where(has_key())


def require_key(features: DataFrame) -> DataFrame:
    """Arrival position and key text of every keyed feature."""
    return keyed(features).select(*ARRIVAL, key_text().alias(KEY))


def occurrence_instant() -> Column:
    return instant_from_text(prop(DATE))


def parse_occurrence_dates(features: DataFrame) -> DataFrame:
    """Occurrence-date text and its UTC instant; NULL for unaccepted shapes."""
    return features.select(*ARRIVAL, prop(DATE).alias("occ_date_text"), occurrence_instant().alias(DATE))


def normalize_time(features: DataFrame) -> DataFrame:
    """Estimated time text and its ``HH:mm:ss`` form; NULL when not a clock time."""
    return features.select(*ARRIVAL, prop(TIME).alias("time_text"), clock_time(prop(TIME)).alias(TIME))


COORDINATES = "_coordinates"


def with_coordinates(features: DataFrame) -> DataFrame:
    """Add the geometry's coordinates parsed once as ``array<double>`` (NULL unless a flat array).

    Every coordinate rule reads this column, so the JSON text of a feature is
    parsed a single time however many rules use it.
    """
    if COORDINATES in features.columns:
        return features
    return features.withColumn(COORDINATES, F.from_json(F.col("geometry.coordinates"), "array<double>"))


def geometry_numbers() -> Column:
    """The parsed coordinates added by ``with_coordinates``."""
    return F.col(COORDINATES)


def has_property_pair() -> Column:
    return prop(X).isNotNull() & prop(Y).isNotNull()


def has_point_pair() -> Column:
    return (
        F.col("geometry").isNotNull()
        & (F.col("geometry.type") == F.lit("Point"))
        & F.get(geometry_numbers(), 0).isNotNull()
        & F.get(geometry_numbers(), 1).isNotNull()
    )


def coordinate_pair() -> Column:
    """The (x, y) pair chosen together: properties if both present, else a Point."""
    nums = geometry_numbers()
    from_props = F.struct(number_from_text(prop(X)).alias(X), number_from_text(prop(Y)).alias(Y))
    from_point = F.struct(F.get(nums, 0).alias(X), F.get(nums, 1).alias(Y))
    empty = F.struct(F.lit(None).cast("double").alias(X), F.lit(None).cast("double").alias(Y))
    return F.when(has_property_pair(), from_props).when(has_point_pair(), from_point).otherwise(empty)


def coordinate_source() -> Column:
    """Where a feature's coordinates come from, or why it has none."""
    return (
        F.when(has_property_pair(), F.lit("properties"))
        .when(has_point_pair(), F.lit("geometry"))
        .when(F.col("geometry").isNull(), F.lit("none_null_geometry"))
        .when(F.coalesce(F.col("geometry.type") != F.lit("Point"), F.lit(True)), F.lit("none_not_point"))
        .otherwise(F.lit("none_short_point"))
    )


def resolve_coordinates(features: DataFrame) -> DataFrame:
    """Longitude and latitude of every feature, or two NULLs."""
    return with_coordinates(features).select(*ARRIVAL, coordinate_pair().alias("_xy")).select(*ARRIVAL, "_xy.x", "_xy.y")


def canonical_columns() -> list[Column]:
    """The ten canonical event columns computed from a feature row (after ``with_coordinates``)."""
    xy = coordinate_pair()
    return [
        key_text().alias(KEY),
        occurrence_instant().alias(DATE),
        prop(DETAIL).alias(DETAIL),
        prop(LOCATION).alias(LOCATION),
        prop(MUNICIPALITY).alias(MUNICIPALITY),
        prop(SUBSTANCE).alias(SUBSTANCE),
        prop(TYPE).alias(TYPE),
        xy.getField(X).alias(X),
        xy.getField(Y).alias(Y),
        clock_time(prop(TIME)).alias(TIME),
    ]


def canonical_features(features: DataFrame) -> DataFrame:
    """Keyed features as canonical event rows, with their arrival position."""
    return with_coordinates(keyed(features)).select(*ARRIVAL, *canonical_columns())


def to_events(canonical: DataFrame) -> DataFrame:
    """Drop the arrival position, keeping the ten canonical columns."""
    return canonical.select(*EVENT_COLUMNS)


# ---------------------------------------------------------------- DuckDB statements

_DATE_TEXT = "properties.occ_date"
_TIME_TEXT = "properties.time_est"
_CLOCK = r"^([01]?\d|2[0-3]):([0-5]\d)(:([0-5]\d)(\.\d+)?)?$"

DATE_SQL = (
    f"CASE WHEN regexp_matches({_DATE_TEXT}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') "
    f"OR regexp_matches({_DATE_TEXT}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}(:\\d{{2}}(\\.\\d+)?)?(Z|[+-]\\d{{2}}:\\d{{2}})?$') "
    f"THEN TRY_CAST({_DATE_TEXT} AS TIMESTAMPTZ) "
    f"WHEN regexp_matches({_DATE_TEXT}, '^\\d{{8}}$') THEN CAST(try_strptime({_DATE_TEXT}, '%Y%m%d') AS TIMESTAMPTZ) "
    f"WHEN regexp_matches({_DATE_TEXT}, '^\\d{{8}}T\\d{{6}}$') THEN CAST(try_strptime({_DATE_TEXT}, '%Y%m%dT%H%M%S') AS TIMESTAMPTZ) "
    f"WHEN regexp_matches({_DATE_TEXT}, '^\\d{{4}}-\\d{{3}}$') THEN CAST(try_strptime({_DATE_TEXT}, '%Y-%j') AS TIMESTAMPTZ) END"
)

TIME_SQL = (
    f"CASE WHEN regexp_matches({_TIME_TEXT}, '{_CLOCK}') THEN printf('%02d:%02d:%02d', "
    f"CAST(regexp_extract({_TIME_TEXT}, '{_CLOCK}', 1) AS INT), CAST(regexp_extract({_TIME_TEXT}, '{_CLOCK}', 2) AS INT), "
    f"coalesce(TRY_CAST(regexp_extract({_TIME_TEXT}, '{_CLOCK}', 4) AS INT), 0)) END"
)

_POINT = (
    "(geometry IS NOT NULL AND geometry.type = 'Point' "
    "AND TRY_CAST(geometry.coordinates AS DOUBLE[])[1] IS NOT NULL AND TRY_CAST(geometry.coordinates AS DOUBLE[])[2] IS NOT NULL)"
)
_PROPS_XY = "(properties.x IS NOT NULL AND properties.y IS NOT NULL)"
X_SQL = (
    f"CASE WHEN {_PROPS_XY} THEN TRY_CAST(properties.x AS DOUBLE) "
    f"WHEN {_POINT} THEN TRY_CAST(geometry.coordinates AS DOUBLE[])[1] END"
)
Y_SQL = (
    f"CASE WHEN {_PROPS_XY} THEN TRY_CAST(properties.y AS DOUBLE) "
    f"WHEN {_POINT} THEN TRY_CAST(geometry.coordinates AS DOUBLE[])[2] END"
)
KEYED_SQL = "properties IS NOT NULL AND properties.UniqueIdentifier IS NOT NULL AND properties.UniqueIdentifier <> ''"

FEATURE_PROJECT_SQL = (
    "SELECT source_file, feature_pos, properties.UniqueIdentifier AS unique_identifier, "
    "properties.occ_date AS occurrence_date_text, properties.CollisionDetail AS occurrence_detail, "
    "properties.LocationCode AS location_code, properties.municipality AS municipality, "
    "properties.drug_alcohol AS involve_drug_or_alcohol, properties.case_type AS road_safety_occurrence_type, "
    "properties.x AS x_text, properties.y AS y_text, properties.time_est AS time_est_text FROM feed_features"
)
REQUIRE_KEY_SQL = (
    f"SELECT source_file, feature_pos, properties.UniqueIdentifier AS unique_identifier "
    f"FROM feed_features WHERE {KEYED_SQL}"
)
PARSE_OCCURRENCE_DATES_SQL = (
    f"SELECT source_file, feature_pos, {_DATE_TEXT} AS occ_date_text, {DATE_SQL} AS occurrence_date FROM feed_features"
)
NORMALIZE_TIME_SQL = f"SELECT source_file, feature_pos, {_TIME_TEXT} AS time_text, {TIME_SQL} AS time_est FROM feed_features"
RESOLVE_COORDINATES_SQL = f"SELECT source_file, feature_pos, {X_SQL} AS x, {Y_SQL} AS y FROM feed_features"

CANONICAL_FEATURES_SQL = (
    f"SELECT source_file, feature_pos, properties.UniqueIdentifier AS unique_identifier, {DATE_SQL} AS occurrence_date, "
    "properties.CollisionDetail AS occurrence_detail, properties.LocationCode AS location_code, "
    "properties.municipality AS municipality, properties.drug_alcohol AS involve_drug_or_alcohol, "
    f"properties.case_type AS road_safety_occurrence_type, {X_SQL} AS x, {Y_SQL} AS y, {TIME_SQL} AS time_est "
    f"FROM feed_features WHERE {KEYED_SQL}"
)
