"""Report jobs over the stored events table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import quality, reports
from roadpulse.schema import TABLE_NAME
from roadpulse.sources.tables import events


def total_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of stored events; 0 for an empty table."""
    return reports.total_events(events(spark, tables_dir))


def date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest occurrence instants and the span in microseconds."""
    return reports.date_range(events(spark, tables_dir))


def municipality_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct non-null municipality values."""
    return reports.municipality_count(events(spark, tables_dir))


def overview_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's headline figures in one aggregation over one scan."""
    return reports.overview_metrics(events(spark, tables_dir))


def type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per non-null occurrence type, largest first."""
    return reports.type_counts(events(spark, tables_dir))


def substance_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per non-null drug or alcohol category."""
    return reports.substance_counts(events(spark, tables_dir))


def accidents_by_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per municipality, the missing group kept, largest first."""
    return reports.accidents_by_municipality(events(spark, tables_dir))


def accidents_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per location code, missing codes as a group, share of all events."""
    return reports.accidents_by_location(events(spark, tables_dir))


def accidents_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per occurrence type, missing types as a group, share of all events."""
    return reports.accidents_by_type(events(spark, tables_dir))


def accidents_by_substance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per substance category, missing values as a group, share of all events."""
    return reports.accidents_by_substance(events(spark, tables_dir))


def municipality_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per named municipality with its share of all named events."""
    return reports.municipality_share(events(spark, tables_dir))


def type_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per occurrence type with its share of all typed events."""
    return reports.type_share(events(spark, tables_dir))


def location_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per location code with its share of all coded events."""
    return reports.location_share(events(spark, tables_dir))


def substance_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per drug or alcohol category with its share of categorised events."""
    return reports.substance_share(events(spark, tables_dir))


def daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per UTC occurrence date, newest first; undated events left out."""
    return reports.daily_counts(events(spark, tables_dir))


def hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per hour of the estimated local time, ascending."""
    return reports.hourly_counts(events(spark, tables_dir))


def weekday_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per UTC weekday, 0 = Sunday, with the unpadded English name."""
    return reports.weekday_counts(events(spark, tables_dir))


def weekday_counts_padded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard weekday chart: names padded to nine characters, undated group last."""
    return reports.weekday_counts_padded(events(spark, tables_dir))


def hour_weekday_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per (UTC weekday, estimated hour), for a week-by-hour heat table."""
    return reports.hour_weekday_matrix(events(spark, tables_dir))


def type_by_substance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrence type against substance category in long form."""
    return reports.type_by_substance(events(spark, tables_dir))


def top_municipality_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``n`` most frequent (municipality, type) pairs overall."""
    return reports.top_municipality_types(events(spark, tables_dir), n=20)


def recent_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``n`` newest dated events with their key reporting fields."""
    return reports.recent_events(events(spark, tables_dir), n=100)


def browse_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A page of the row browser: undated events first, then newest first."""
    return reports.browse_events(events(spark, tables_dir), n=500)


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``n`` rows of a table for a quick look; not a random sample."""
    return reports.preview_rows(events(spark, tables_dir), n=10)


def lookback_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events dated on or after midnight UTC of ``as_of`` minus ``days``."""
    return reports.lookback_filter(events(spark, tables_dir), as_of="2023-11-30", days=5)


def completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows and the rows having each reporting field, in one pass."""
    return quality.completeness(events(spark, tables_dir))


def incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events missing any of date, detail, municipality or occurrence type."""
    return quality.incomplete_rows(events(spark, tables_dir))


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stored values of the categorical columns, NULL kept as a value."""
    return quality.distinct_values(events(spark, tables_dir))


def filter_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted dropdown lists of municipalities and types, NULL left out."""
    return quality.filter_options(events(spark, tables_dir))


EVENTS_VIEW_QUERY = f"SELECT * FROM {TABLE_NAME} WHERE municipality IS NOT NULL"


def events_view_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the events table by name and run an ad-hoc SQL query on it."""
    events(spark, tables_dir).createOrReplaceTempView(TABLE_NAME)
    return spark.sql(EVENTS_VIEW_QUERY)


EVENTS_VIEW_QUERY_SQL = "SELECT * FROM event_snapshot WHERE municipality IS NOT NULL"
