"""Access to the stored tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``:
``event_snapshot`` (the current events table), ``feed_features`` and
``feed_responses`` (landed feed responses, one row per feature and per
response) and ``legacy_history`` (the historic CSV export as text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.schema import EVENT_COLUMNS

PROJECT_TABLES = ["feed_responses", "feed_features", "event_snapshot", "legacy_history"]


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC: dates, weekdays and formatted instants are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table of a data folder."""
    use_utc(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored events table in canonical column order."""
    return read_table(spark, tables_dir, "event_snapshot").select(*EVENT_COLUMNS)


def feed_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_features")


def feed_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_responses")


def recheck_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features asked for again by key, after the regular requests."""
    return read_table(spark, tables_dir, "recheck_features")


def legacy_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "legacy_history")
