"""Normalisation and merge jobs over the landed feed features of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import merge, normalize
from roadpulse.sources.tables import events, feed_features


def feature_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed fields under canonical names, raw text kept exactly."""
    return normalize.feature_project(feed_features(spark, tables_dir))


def require_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival position and key text of every keyed feature."""
    return normalize.require_key(feed_features(spark, tables_dir))


def parse_occurrence_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrence-date text and its UTC instant; NULL for unaccepted shapes."""
    return normalize.parse_occurrence_dates(feed_features(spark, tables_dir))


def normalize_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated time text and its ``HH:mm:ss`` form; NULL when not a clock time."""
    return normalize.normalize_time(feed_features(spark, tables_dir))


def resolve_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longitude and latitude of every feature, or two NULLs."""
    return normalize.resolve_coordinates(feed_features(spark, tables_dir))


def feed_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of every key across all landed features."""
    return merge.latest_per_key(normalize.canonical_features(feed_features(spark, tables_dir)))


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per key: its last-arriving normalised version, taken whole."""
    return feed_batch(spark, tables_dir)


def merge_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert a unique-keyed batch into the stored table, replacing whole rows."""
    return merge.merge_by_key(events(spark, tables_dir), feed_batch(spark, tables_dir))
