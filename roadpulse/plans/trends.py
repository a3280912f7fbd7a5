"""Trend, anomaly, estimate and model jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import approx, models, quality, trends
from roadpulse.sources.tables import events, feed_features, feed_responses


def municipality_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily events per municipality with a trailing ``days``-day average."""
    return trends.municipality_daily_trend(events(spark, tables_dir))


def weekday_anomaly_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose count exceeds their weekday's mean by ``sigmas`` sample deviations."""
    return trends.weekday_anomaly_days(events(spark, tables_dir))


def daily_count_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast daily events per municipality for the next ``horizon_days`` days."""
    return trends.daily_count_forecast(events(spark, tables_dir), horizon_days=14)


def municipality_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipality spellings that differ only by outer blanks, case or Unicode form."""
    return quality.municipality_name_variants(events(spark, tables_dir), feed_features(spark, tables_dir))


def approx_distinct_keys_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct event keys per fetch date (HyperLogLog++, ``rsd`` relative error)."""
    return approx.approx_distinct_keys_per_day(feed_responses(spark, tables_dir), feed_features(spark, tables_dir))


def approx_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of days from occurrence to first fetch."""
    return approx.approx_delay_quantiles(feed_responses(spark, tables_dir), feed_features(spark, tables_dir))


def hotspot_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partition located events into ``k`` spatial clusters (Spark ML k-means)."""
    return models.hotspot_kmeans(events(spark, tables_dir), k=8)


def substance_involvement_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of drug or alcohol involvement for every event."""
    return models.substance_involvement_model(events(spark, tables_dir))


def municipality_type_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly events per municipality and type, against the same week a year earlier."""
    return trends.municipality_type_trend(events(spark, tables_dir))
