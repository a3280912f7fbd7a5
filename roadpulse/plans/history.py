"""Jobs over the whole history of events: versions, late revisions, yearly totals, monthly replay."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.time import utc_date
from roadpulse.operators import history
from roadpulse.operators.merge import latest_per_key
from roadpulse.sources.table_store import NO_TAG, VersionedTable
from roadpulse.sources.tables import events, feed_features, feed_responses, legacy_history, recheck_features
from roadpulse.sources.workspace import stored, work_path


def event_version_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every event with the period in which it was current."""
    return history.event_version_timeline(
        events(spark, tables_dir), feed_responses(spark, tables_dir), feed_features(spark, tables_dir)
    )


def late_revision_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch day, changed keys and those of them that the look-back window no longer covers."""
    return history.late_revision_days(
        events(spark, tables_dir),
        feed_responses(spark, tables_dir),
        feed_features(spark, tables_dir),
        recheck_features(spark, tables_dir),
    )


def yearly_safety_report(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Write the complete events table of all sources and report it per municipality and year."""
    complete = history.complete_events(
        legacy_history(spark, tables_dir), events(spark, tables_dir), feed_features(spark, tables_dir)
    )
    table = VersionedTable(spark, table_path or work_path(spark, "complete-events"))
    return history.yearly_safety_report(table.read(table.write(complete)))


def table_version_expiry(spark: SparkSession, tables_dir: str, keep: int = 3) -> DataFrame:
    """Apply the feed to the stored events month by month, then keep the newest versions only.

    Each version is tagged with its month as yyyyMM. Returns the versions left, with their
    month and their number of rows as read back.
    """
    timed = history.timed_features(feed_features(spark, tables_dir), feed_responses(spark, tables_dir))
    versions = history.timed_versions(timed).withColumn("month", F.trunc(utc_date(F.col("fetched_at")), "month"))
    batches = stored(latest_per_key(versions, within=("month",)), "monthly-batches")
    table = VersionedTable(spark, work_path(spark, "monthly-events"))
    table.write(events(spark, tables_dir))
    for (month,) in batches.select("month").distinct().orderBy("month").collect():
        batch = batches.where(F.col("month") == F.lit(month))
        table.upsert(batch, tag=month.year * 100 + month.month, always=True)
    table.expire(keep)
    left = [
        table.read(v).agg(F.count("*").alias("row_count")).select(
            F.lit(v.number).alias("version_no"),
            F.lit(None if v.tag == NO_TAG else f"{v.tag // 100}-{v.tag % 100:02d}-01").cast("date").alias("batch_month"),
            "row_count",
        )
        for v in table.versions()
    ]
    return reduce(DataFrame.unionByName, left)
