"""Canonical column names and Spark schemas of the road-safety event data."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TABLE_NAME = "road_safety_events"

KEY = "unique_identifier"
DATE = "occurrence_date"
DETAIL = "occurrence_detail"
LOCATION = "location_code"
MUNICIPALITY = "municipality"
SUBSTANCE = "involve_drug_or_alcohol"
TYPE = "road_safety_occurrence_type"
X = "x"
Y = "y"
TIME = "time_est"

# The ten columns of the events table, in stored order.
EVENT_COLUMNS = [KEY, DATE, DETAIL, LOCATION, MUNICIPALITY, SUBSTANCE, TYPE, X, Y, TIME]
VALUE_COLUMNS = EVENT_COLUMNS[1:]

EVENT_SCHEMA = StructType(
    [
        StructField(KEY, StringType(), True),
        StructField(DATE, TimestampType(), True),
        StructField(DETAIL, StringType(), True),
        StructField(LOCATION, StringType(), True),
        StructField(MUNICIPALITY, StringType(), True),
        StructField(SUBSTANCE, StringType(), True),
        StructField(TYPE, StringType(), True),
        StructField(X, DoubleType(), True),
        StructField(Y, DoubleType(), True),
        StructField(TIME, StringType(), True),
    ]
)

# Feed property names and the canonical column each one fills.
FEED_FIELD_FOR_COLUMN = {
    KEY: "UniqueIdentifier",
    DATE: "occ_date",
    DETAIL: "CollisionDetail",
    LOCATION: "LocationCode",
    MUNICIPALITY: "municipality",
    SUBSTANCE: "drug_alcohol",
    TYPE: "case_type",
    X: "x",
    Y: "y",
    TIME: "time_est",
}

# All property fields a feed feature carries, read as text.
FEED_PROPERTY_FIELDS = [
    "OBJECTID",
    "UniqueIdentifier",
    "occ_date",
    "CollisionDetail",
    "LocationCode",
    "municipality",
    "drug_alcohol",
    "case_type",
    "x",
    "y",
    "time_est",
    "occ_number",
    "GlobalID",
    "EditDate",
]

# The property fields the canonical event columns are made from.
CANONICAL_PROPERTY_FIELDS = [FEED_FIELD_FOR_COLUMN[c] for c in EVENT_COLUMNS]

PROPERTIES_TYPE = StructType([StructField(f, StringType(), True) for f in FEED_PROPERTY_FIELDS])
GEOMETRY_TYPE = StructType(
    [StructField("type", StringType(), True), StructField("coordinates", StringType(), True)]
)


def geojson_schema(property_fields: list[str] = FEED_PROPERTY_FIELDS) -> StructType:
    """Reader schema of one landed GeoJSON response with the given property fields.

    Every scalar is read as text and ``coordinates`` as raw JSON text, so
    loose input never fails a cast. Fields left out are skipped by the
    parser without being converted, which is most of the parsing cost.
    """
    feature = StructType(
        [
            StructField("type", StringType(), True),
            StructField("id", StringType(), True),
            StructField("properties", StructType([StructField(f, StringType(), True) for f in property_fields]), True),
            StructField("geometry", GEOMETRY_TYPE, True),
        ]
    )
    return StructType(
        [
            StructField("type", StringType(), True),
            StructField("features", ArrayType(feature, True), True),
        ]
    )


GEOJSON_SCHEMA = geojson_schema()
# The narrower schema ingestion reads with: only the fields the events table uses.
INGEST_GEOJSON_SCHEMA = geojson_schema(CANONICAL_PROPERTY_FIELDS)
# The fields the validation rules read (key, date, time and the coordinate pair).
QUARANTINE_GEOJSON_SCHEMA = geojson_schema(["UniqueIdentifier", "occ_date", "x", "y", "time_est"])

# Display headers of the historic CSV export and their canonical names.
LEGACY_HEADER_RENAMES = {
    "Occurrence Date": "occurrence_date",
    "Occurrence Detail": "occurrence_detail",
    "UniqueIdentifier": "unique_identifier",
    "Location Code": "location_code",
    "Involve Drug or Alcohol": "involve_drug_or_alcohol",
    "Occurrence Number": "occurrence_number",
    "Road Safety Occurrence Type": "road_safety_occurrence_type",
    "Municipality": "municipality",
}
LEGACY_ROW_NUMBER = "OBJECTID"
