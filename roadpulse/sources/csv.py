"""CSV exchange: the historic export (all text) and exports of the events table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.schema import EVENT_COLUMNS, EVENT_SCHEMA
from roadpulse.sources.tables import use_utc

EXPORT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Quote and escape with '"' (RFC 4180) and keep outer blanks, so dirty text
# such as " Maplecross" survives a round trip unchanged.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def legacy_csv_scan(spark: SparkSession, path: str, null_value: str = "") -> DataFrame:
    """The historic CSV export with its display headers, every column as text.

    No schema is inferred: columns are selected by header name downstream.
    ``null_value`` is the export's marker for a missing value; with the
    default, an empty field reads as NULL.
    """
    return spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").option("nullValue", null_value).csv(path)


def csv_export(df: DataFrame, path: str) -> None:
    """Write the events table as CSV with a header into folder ``path``.

    Timestamps are written in UTC as ``yyyy-MM-dd HH:mm:ss.SSSSSS``; doubles
    in Java's shortest exact form, so they read back to the same values.
    """
    use_utc(df.sparkSession)
    (
        df.select(*EVENT_COLUMNS)
        .write.options(**CSV_OPTIONS)
        .option("timestampFormat", EXPORT_TIMESTAMP_FORMAT)
        .mode("errorifexists")
        .csv(path)
    )


def read_events_csv(spark: SparkSession, path: str) -> DataFrame:
    """An events export read back with the canonical schema."""
    use_utc(spark)
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("timestampFormat", EXPORT_TIMESTAMP_FORMAT)
        .schema(EVENT_SCHEMA)
        .csv(path)
    )
