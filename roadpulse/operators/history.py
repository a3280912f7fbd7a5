"""How events changed over time: their versions, late revisions and yearly totals.

Versions are first reduced to one row per key and fetch with a map-side partial
step, so the windows below see at most one row per key and response however often
a response repeats a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.shares import exact_percentage
from roadpulse.functions.time import MICROS_PER_DAY, utc_date
from roadpulse.operators.legacy import LEGACY_EVENTS_SQL, legacy_events
from roadpulse.operators.merge import LATEST_PER_KEY_SQL, latest_per_key, merge_by_key
from roadpulse.operators.normalize import (
    ARRIVAL,
    CANONICAL_FEATURES_SQL,
    canonical_columns,
    canonical_features,
    keyed,
    with_coordinates,
)
from roadpulse.operators.quality import normal_name
from roadpulse.schema import DATE, KEY, MUNICIPALITY, SUBSTANCE, VALUE_COLUMNS

INVOLVED = ["alcohol", "drugs", "alcohol and drugs"]


def timed_features(features: DataFrame, responses: DataFrame) -> DataFrame:
    """Features with their response's fetch time and look-back start; those without a response are left out."""
    times = responses.select("source_file", "fetched_at", F.col("requested_since").alias("window_start"))
    return features.join(times, "source_file")


def timed_versions(timed: DataFrame) -> DataFrame:
    """Keyed features as canonical event rows with their arrival position, fetch time and look-back start."""
    return with_coordinates(keyed(timed)).select("fetched_at", "window_start", *ARRIVAL, *canonical_columns())


def _values() -> Column:
    return F.struct(*VALUE_COLUMNS).alias("values")


def event_version_timeline(stored: DataFrame, responses: DataFrame, features: DataFrame) -> DataFrame:
    """Every version of every event with the period in which it was current.

    A key starts with its stored row, if any, followed by its features in fetch order. Of
    several features fetched at once the last counts, and one that changes nothing makes no
    version. ``valid_from`` is NULL for a stored row, ``valid_to`` for the current version, so
    the events as of an instant are the rows whose period holds it.
    """
    arrivals = (
        timed_versions(timed_features(features, responses))
        .groupBy(KEY, F.col("fetched_at").alias("valid_from"))
        .agg(F.max(F.struct(*ARRIVAL, _values())).alias("last"))
        .select(KEY, "valid_from", "last.values")
    )
    entries = stored.select(KEY, F.lit(None).cast("timestamp").alias("valid_from"), _values()).unionByName(arrivals)
    history = Window.partitionBy(KEY).orderBy("valid_from")
    return (
        entries.withColumn("before", F.lag("values").over(history))
        .where(~F.col("values").eqNullSafe(F.col("before")))
        .select(
            KEY,
            F.row_number().over(history).alias("version_no"),
            "valid_from",
            F.lead("valid_from").over(history).alias("valid_to"),
            "values.*",
        )
    )


def late_revision_days(stored: DataFrame, responses: DataFrame, features: DataFrame, rechecks: DataFrame) -> DataFrame:
    """Per fetch day, keys that changed, and those of them dated before the requested look-back window.

    ``rechecks`` are features asked for again by key, with their own ``fetched_at`` and
    ``lookback_since``; revisions that the regular requests miss show up there. A day's last
    version of a key is compared with that of its previous fetch day, else with its stored row.
    """
    again = rechecks.withColumnRenamed("lookback_since", "window_start")
    versions = timed_versions(timed_features(features, responses)).unionByName(timed_versions(again))
    daily = (
        versions.groupBy(KEY, utc_date(F.col("fetched_at")).alias("fetch_date"))
        .agg(F.max(F.struct("fetched_at", *ARRIVAL, "window_start", _values())).alias("last"))
        .select(KEY, "fetch_date", "last.window_start", "last.values")
    )
    no_day = F.lit(None).cast("date")
    known = stored.select(KEY, no_day.alias("fetch_date"), no_day.alias("window_start"), _values())
    before = F.lag("values").over(Window.partitionBy(KEY).orderBy("fetch_date"))
    window_start = F.unix_date("window_start").cast("long") * F.lit(MICROS_PER_DAY)
    return (
        daily.unionByName(known)
        .withColumn("before", before)
        .where(F.col("fetch_date").isNotNull())
        .withColumn("changed", F.col("before").isNotNull() & ~F.col("before").eqNullSafe(F.col("values")))
        .groupBy("fetch_date")
        .agg(
            F.count_if("changed").alias("changed_keys"),
            F.count_if(F.col("changed") & (F.unix_micros(f"values.{DATE}") < window_start)).alias("late_changed_keys"),
        )
    )


def complete_events(legacy: DataFrame, stored: DataFrame, features: DataFrame) -> DataFrame:
    """The events of the historic export, the stored table and the feed; a later source replaces whole rows."""
    return merge_by_key(merge_by_key(legacy_events(legacy), stored), latest_per_key(canonical_features(features)))


def yearly_safety_report(ev: DataFrame) -> DataFrame:
    """Events per municipality and year, with the year before, the share of the year and involvement.

    Spellings of a municipality that differ by outer white space, case or Unicode form are
    one; events that name none form their own group. Every municipality has a row for every
    year between the first and the last dated event. Only counts are held per municipality.
    """
    spellings = (
        ev.where(F.col(DATE).isNotNull())
        .groupBy(MUNICIPALITY, F.year(utc_date(F.col(DATE))).alias("year"))
        .agg(F.count("*").alias("events"), F.count_if(F.col(SUBSTANCE).isin(INVOLVED)).alias("involved"))
    )
    counts = (
        spellings.withColumn(MUNICIPALITY, normal_name(F.col(MUNICIPALITY)))
        .groupBy(MUNICIPALITY, "year")
        .agg(F.sum("events").alias("events"), F.sum("involved").alias("involved"))
    )
    first, last = spellings.agg(F.min("year"), F.max("year")).first()
    years = F.sequence(F.lit(first).cast("int"), F.lit(last).cast("int"))
    by_year = F.map_from_entries(F.collect_list(F.struct("year", F.struct("events", "involved"))))

    def counted(year: Column, field: str) -> Column:
        return F.coalesce(F.try_element_at("by_year", year).getField(field), F.lit(0).cast("long"))

    total = F.sum("event_count").over(Window.partitionBy("year"))
    return (
        counts.groupBy(MUNICIPALITY)
        .agg(by_year.alias("by_year"))
        .select(MUNICIPALITY, "by_year", F.explode(years).alias("year"))
        .select(
            MUNICIPALITY,
            "year",
            counted(F.col("year"), "events").alias("event_count"),
            counted(F.col("year") - 1, "events").alias("previous_count"),
            counted(F.col("year"), "involved").alias("involved_count"),
        )
        .withColumn("total", total)
        .withColumn("percentage", F.when(F.col("total") > 0, exact_percentage(F.col("event_count"), F.col("total"))).otherwise(0.0))
        .select(MUNICIPALITY, "year", "event_count", "previous_count", "percentage", "involved_count")
    )


_VALUES = ", ".join(VALUE_COLUMNS)
_PACKED = "struct_pack(" + ", ".join(f"{c} := {c}" for c in VALUE_COLUMNS) + ")"

EVENT_VERSION_TIMELINE_SQL = f"""
WITH arrivals AS (
  SELECT unique_identifier, fetched_at, {_VALUES}
  FROM ({CANONICAL_FEATURES_SQL}) JOIN feed_responses USING (source_file)
  QUALIFY row_number() OVER (PARTITION BY unique_identifier, fetched_at ORDER BY source_file DESC, feature_pos DESC) = 1),
entries AS (
  SELECT unique_identifier, NULL AS fetched_at, {_VALUES} FROM event_snapshot UNION ALL SELECT * FROM arrivals),
compared AS (
  SELECT *, lag({_PACKED}) OVER (PARTITION BY unique_identifier ORDER BY fetched_at NULLS FIRST) AS before,
    row_number() OVER (PARTITION BY unique_identifier ORDER BY fetched_at NULLS FIRST) AS entry FROM entries),
versions AS (SELECT * FROM compared WHERE entry = 1 OR {_PACKED} IS DISTINCT FROM before)
SELECT unique_identifier,
  CAST(row_number() OVER (PARTITION BY unique_identifier ORDER BY fetched_at NULLS FIRST) AS INT) AS version_no,
  fetched_at AS valid_from,
  lead(fetched_at) OVER (PARTITION BY unique_identifier ORDER BY fetched_at NULLS FIRST) AS valid_to, {_VALUES}
FROM versions"""

LATE_REVISION_DAYS_SQL = f"""
WITH arrivals AS (
  SELECT c.*, fetched_at, requested_since AS since FROM ({CANONICAL_FEATURES_SQL}) c JOIN feed_responses USING (source_file)
  UNION ALL
  SELECT c.*, fetched_at, since FROM ({CANONICAL_FEATURES_SQL.replace("feed_features", "recheck_features")}) c
  JOIN (SELECT DISTINCT source_file, feature_pos, fetched_at, lookback_since AS since FROM recheck_features)
  USING (source_file, feature_pos)),
daily AS (
  SELECT unique_identifier, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day, since, {_VALUES} FROM arrivals
  QUALIFY row_number() OVER (PARTITION BY unique_identifier, day ORDER BY fetched_at DESC, source_file DESC, feature_pos DESC) = 1
  UNION ALL SELECT unique_identifier, NULL, NULL, {_VALUES} FROM event_snapshot),
compared AS (
  SELECT *, lag({_PACKED}) OVER (PARTITION BY unique_identifier ORDER BY day NULLS FIRST) AS before,
    row_number() OVER (PARTITION BY unique_identifier ORDER BY day NULLS FIRST) > 1 AND {_PACKED} IS DISTINCT FROM before AS changed
  FROM daily)
SELECT day AS fetch_date, CAST(count(*) FILTER (changed) AS BIGINT) AS changed_keys,
  CAST(count(*) FILTER (changed AND occurrence_date < CAST(since AS TIMESTAMPTZ)) AS BIGINT) AS late_changed_keys
FROM compared WHERE day IS NOT NULL GROUP BY day"""

YEARLY_SAFETY_REPORT_SQL = f"""
WITH feed AS ({LATEST_PER_KEY_SQL}), legacy AS ({LEGACY_EVENTS_SQL}),
history AS (
  SELECT municipality, occurrence_date, involve_drug_or_alcohol FROM feed
  UNION ALL SELECT municipality, occurrence_date, involve_drug_or_alcohol FROM event_snapshot
  WHERE unique_identifier NOT IN (SELECT unique_identifier FROM feed)
  UNION ALL SELECT municipality, occurrence_date, involve_drug_or_alcohol FROM legacy
  WHERE unique_identifier NOT IN (SELECT unique_identifier FROM feed)
    AND unique_identifier NOT IN (SELECT unique_identifier FROM event_snapshot)),
counts AS (
  SELECT lower(nfc_normalize(trim(municipality))) AS place, CAST(year(occurrence_date AT TIME ZONE 'UTC') AS INT) AS year,
    count(*) AS events, count(*) FILTER (involve_drug_or_alcohol IN ('alcohol', 'drugs', 'alcohol and drugs')) AS involved
  FROM history WHERE occurrence_date IS NOT NULL GROUP BY 1, 2),
years AS (SELECT CAST(unnest(generate_series(min(year), max(year))) AS INT) AS year FROM counts),
grid AS (
  SELECT p.place, y.year, coalesce(c.events, 0) AS events, coalesce(c.involved, 0) AS involved
  FROM (SELECT DISTINCT place FROM counts) p CROSS JOIN years y
  LEFT JOIN counts c ON c.place IS NOT DISTINCT FROM p.place AND c.year = y.year),
shares AS (SELECT *, CAST(sum(events) OVER (PARTITION BY year) AS BIGINT) AS total FROM grid)
SELECT place AS municipality, year, CAST(events AS BIGINT) AS event_count,
  CAST(lag(events, 1, 0) OVER (PARTITION BY place ORDER BY year) AS BIGINT) AS previous_count,
  CASE WHEN total > 0 THEN ((20000 * events + total) // (2 * total)) / 100.0 ELSE 0.0 END AS percentage,
  CAST(involved AS BIGINT) AS involved_count
FROM shares"""
