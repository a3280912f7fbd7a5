"""Legacy export, catalog and CSV export jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import catalog, legacy
from roadpulse.sources.csv import csv_export as write_csv
from roadpulse.sources.csv import read_events_csv
from roadpulse.sources.tables import PROJECT_TABLES, events, legacy_history, read_table
from roadpulse.sources.workspace import work_path


def legacy_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the export written more than once, compared on all columns."""
    return legacy.legacy_duplicate_rows(legacy_history(spark, tables_dir))


def legacy_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared events whose legacy and stored values differ, one row per field."""
    loaded = legacy.legacy_events(legacy_history(spark, tables_dir))
    return legacy.legacy_snapshot_diff(loaded, events(spark, tables_dir))


def catalog_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the data folder's tables by name and profile them."""
    schema = catalog.register({name: read_table(spark, tables_dir, name) for name in PROJECT_TABLES})
    return catalog.catalog_profile(spark, schema, PROJECT_TABLES)


def csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the events table as CSV into a fresh work folder and read it back."""
    target = work_path(spark, "csv-export")
    write_csv(events(spark, tables_dir), target)
    return read_events_csv(spark, target)
