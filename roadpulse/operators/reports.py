"""Analysis reports over the events table.

Every function takes the canonical events DataFrame (``ev``) and returns a
lazy DataFrame. Counts are partial-then-final hash aggregations, so only one
row per group and map task crosses the shuffle whatever the skew of a value
(about 90% of events share one occurrence type). Shares use a window over the
grouped rows only, never over the events.

Beside several reports sits the DuckDB SQL that states the same result over
the stored ``event_snapshot`` table; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.shares import exact_percentage
from roadpulse.functions.time import utc_date, utc_day_of_week, weekday_name
from roadpulse.schema import (
    DATE,
    EVENT_COLUMNS,
    KEY,
    LOCATION,
    MUNICIPALITY,
    SUBSTANCE,
    TIME,
    TYPE,
)


EVENTS_COUNTED = "_events"


def n_events(df: DataFrame) -> Column:
    """Number of events in a group: rows of the events table, or the summed
    counts of a pre-aggregated table (``count_cube``)."""
    if EVENTS_COUNTED in df.columns:
        return F.coalesce(F.sum(EVENTS_COUNTED), F.lit(0)).cast("long")
    return F.count(F.lit(1))


def count_cube(ev: DataFrame) -> DataFrame:
    """Events counted per municipality, type, substance, location, UTC day and hour.

    The day is kept as an instant at midnight UTC in ``occurrence_date`` and
    the hour as ``HH:00:00`` text in ``time_est``, so every count-based
    report below runs unchanged on this table: one scan and one shuffle of
    the events serve all of them, and each report then shuffles only cube
    rows. Reports needing other columns or exact instants read the events.
    """
    day = F.timestamp_seconds(F.floor(F.unix_seconds(F.col(DATE)) / F.lit(86400)) * F.lit(86400))
    hour = hour_of_time(F.col(TIME))
    return ev.groupBy(
        MUNICIPALITY,
        TYPE,
        SUBSTANCE,
        LOCATION,
        day.alias(DATE),
        F.when(hour.isNotNull(), F.format_string("%02d:00:00", hour)).alias(TIME),
    ).agg(F.count(F.lit(1)).alias(EVENTS_COUNTED))


def breakdown(
    ev: DataFrame,
    by: str,
    *,
    keep_nulls: bool,
    count_name: str,
    share: bool = True,
) -> DataFrame:
    """Rows per distinct value of ``by``, largest first, with an exact share.

    ``keep_nulls`` keeps the missing-value group, sorted last among ties, and
    counts its rows in the share's denominator; otherwise NULL rows are left
    out before counting. The share is ``100 * count / total`` with ``total``
    the sum of the output's counts, rounded exactly (``exact_percentage``).
    """
    rows = ev if keep_nulls else ev.where(F.col(by).isNotNull())
    grouped = rows.groupBy(by).agg(n_events(rows).alias(count_name))
    if share:
        total = F.sum(count_name).over(Window.partitionBy())
        grouped = grouped.withColumn("percentage", exact_percentage(F.col(count_name), total))
    return grouped.orderBy(F.desc(count_name), F.asc_nulls_last(by))


def _share_sql(column: str, count_name: str, keep_nulls: bool) -> str:
    where = "" if keep_nulls else f"WHERE {column} IS NOT NULL "
    return (
        f"SELECT {column}, CAST(count(*) AS BIGINT) AS {count_name}, "
        f"CAST((20000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ()) AS DOUBLE) / 100 "
        f"AS percentage FROM event_snapshot {where}GROUP BY {column} "
        f"ORDER BY {count_name} DESC, {column} ASC NULLS LAST"
    )


def municipality_share(ev: DataFrame) -> DataFrame:
    """Events per named municipality with its share of all named events."""
    return breakdown(ev, MUNICIPALITY, keep_nulls=False, count_name="event_count")


def type_share(ev: DataFrame) -> DataFrame:
    """Events per occurrence type with its share of all typed events."""
    return breakdown(ev, TYPE, keep_nulls=False, count_name="event_count")


def location_share(ev: DataFrame) -> DataFrame:
    """Events per location code with its share of all coded events."""
    return breakdown(ev, LOCATION, keep_nulls=False, count_name="event_count")


def substance_share(ev: DataFrame) -> DataFrame:
    """Events per drug or alcohol category with its share of categorised events."""
    return breakdown(ev, SUBSTANCE, keep_nulls=False, count_name="event_count")


def accidents_by_location(ev: DataFrame) -> DataFrame:
    """Events per location code, missing codes as a group, share of all events."""
    return breakdown(ev, LOCATION, keep_nulls=True, count_name="num_accidents")


def accidents_by_type(ev: DataFrame) -> DataFrame:
    """Events per occurrence type, missing types as a group, share of all events."""
    return breakdown(ev, TYPE, keep_nulls=True, count_name="num_accidents")


def accidents_by_substance(ev: DataFrame) -> DataFrame:
    """Events per substance category, missing values as a group, share of all events."""
    return breakdown(ev, SUBSTANCE, keep_nulls=True, count_name="num_accidents")


def accidents_by_municipality(ev: DataFrame) -> DataFrame:
    """Events per municipality, the missing group kept, largest first."""
    return breakdown(ev, MUNICIPALITY, keep_nulls=True, count_name="num_accidents", share=False)


def type_counts(ev: DataFrame) -> DataFrame:
    """Events per non-null occurrence type, largest first."""
    return breakdown(ev, TYPE, keep_nulls=False, count_name="event_count", share=False)


def substance_counts(ev: DataFrame) -> DataFrame:
    """Events per non-null drug or alcohol category."""
    return ev.where(F.col(SUBSTANCE).isNotNull()).groupBy(SUBSTANCE).agg(
        n_events(ev).alias("event_count")
    )


MUNICIPALITY_SHARE_SQL = _share_sql(MUNICIPALITY, "event_count", False)
TYPE_SHARE_SQL = _share_sql(TYPE, "event_count", False)
LOCATION_SHARE_SQL = _share_sql(LOCATION, "event_count", False)
SUBSTANCE_SHARE_SQL = _share_sql(SUBSTANCE, "event_count", False)
ACCIDENTS_BY_LOCATION_SQL = _share_sql(LOCATION, "num_accidents", True)
ACCIDENTS_BY_TYPE_SQL = _share_sql(TYPE, "num_accidents", True)
ACCIDENTS_BY_SUBSTANCE_SQL = _share_sql(SUBSTANCE, "num_accidents", True)
ACCIDENTS_BY_MUNICIPALITY_SQL = (
    "SELECT municipality, CAST(count(*) AS BIGINT) AS num_accidents FROM event_snapshot "
    "GROUP BY municipality ORDER BY num_accidents DESC, municipality ASC NULLS LAST"
)
TYPE_COUNTS_SQL = (
    "SELECT road_safety_occurrence_type, CAST(count(*) AS BIGINT) AS event_count FROM event_snapshot "
    "WHERE road_safety_occurrence_type IS NOT NULL GROUP BY 1 ORDER BY event_count DESC, 1"
)
SUBSTANCE_COUNTS_SQL = (
    "SELECT involve_drug_or_alcohol, CAST(count(*) AS BIGINT) AS event_count FROM event_snapshot "
    "WHERE involve_drug_or_alcohol IS NOT NULL GROUP BY 1"
)


# ---------------------------------------------------------------- headline figures


def total_events(ev: DataFrame) -> DataFrame:
    """Number of stored events; 0 for an empty table."""
    return ev.agg(n_events(ev).alias("total_events"))


TOTAL_EVENTS_SQL = "SELECT CAST(count(*) AS BIGINT) AS total_events FROM event_snapshot"


def date_range(ev: DataFrame) -> DataFrame:
    """Earliest and latest occurrence instants and the span in microseconds."""
    return ev.agg(F.min(DATE).alias("earliest_date"), F.max(DATE).alias("latest_date")).select(
        "earliest_date",
        "latest_date",
        (F.unix_micros("latest_date") - F.unix_micros("earliest_date")).alias("date_range_us"),
    )


DATE_RANGE_SQL = (
    "SELECT min(occurrence_date) AS earliest_date, max(occurrence_date) AS latest_date, "
    "epoch_us(max(occurrence_date)) - epoch_us(min(occurrence_date)) AS date_range_us FROM event_snapshot"
)


def municipality_count(ev: DataFrame) -> DataFrame:
    """Exact number of distinct non-null municipality values."""
    return ev.agg(F.count_distinct(MUNICIPALITY).alias("count"))


MUNICIPALITY_COUNT_SQL = "SELECT CAST(count(DISTINCT municipality) AS BIGINT) AS count FROM event_snapshot"


def overview_metrics(ev: DataFrame) -> DataFrame:
    """The dashboard's headline figures in one aggregation over one scan."""
    return ev.agg(
        n_events(ev).alias("total"),
        F.min(DATE).alias("_min"),
        F.max(DATE).alias("_max"),
        F.count_distinct(MUNICIPALITY).alias("municipalities"),
    ).select(
        "total",
        F.date_format(utc_date(F.col("_min")), "yyyy-MM-dd").alias("min_date"),
        F.date_format(utc_date(F.col("_max")), "yyyy-MM-dd").alias("max_date"),
        "municipalities",
    )


OVERVIEW_METRICS_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS total, "
    "strftime(min(occurrence_date) AT TIME ZONE 'UTC', '%Y-%m-%d') AS min_date, "
    "strftime(max(occurrence_date) AT TIME ZONE 'UTC', '%Y-%m-%d') AS max_date, "
    "CAST(count(DISTINCT municipality) AS BIGINT) AS municipalities FROM event_snapshot"
)


# ---------------------------------------------------------------- time patterns


def daily_counts(ev: DataFrame) -> DataFrame:
    """Events per UTC occurrence date, newest first; undated events left out."""
    return (
        ev.where(F.col(DATE).isNotNull())
        .groupBy(utc_date(F.col(DATE)).alias("event_date"))
        .agg(n_events(ev).alias("event_count"))
        .orderBy(F.desc("event_date"))
    )


DAILY_COUNTS_SQL = (
    "SELECT CAST(occurrence_date AT TIME ZONE 'UTC' AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS event_count "
    "FROM event_snapshot WHERE occurrence_date IS NOT NULL GROUP BY 1 ORDER BY 1 DESC"
)


def hour_of_time(time_text: Column) -> Column:
    """Hour of an ``HH:mm:ss`` clock-time text, as bigint; NULL if absent."""
    return F.regexp_extract(time_text, r"^(\d{1,2}):", 1).try_cast("bigint")


def hourly_counts(ev: DataFrame) -> DataFrame:
    """Events per hour of the estimated local time, ascending."""
    hour = hour_of_time(F.col(TIME))
    return (
        ev.where(hour.isNotNull())
        .groupBy(hour.alias("hour_of_day"))
        .agg(n_events(ev).alias("event_count"))
        .orderBy("hour_of_day")
    )


HOURLY_COUNTS_SQL = (
    "SELECT CAST(substr(time_est, 1, 2) AS BIGINT) AS hour_of_day, CAST(count(*) AS BIGINT) AS event_count "
    "FROM event_snapshot WHERE time_est IS NOT NULL GROUP BY 1 ORDER BY 1"
)


def weekday_counts(ev: DataFrame) -> DataFrame:
    """Events per UTC weekday, 0 = Sunday, with the unpadded English name."""
    return (
        ev.where(F.col(DATE).isNotNull())
        .groupBy(
            utc_day_of_week(F.col(DATE)).alias("day_of_week"),
            weekday_name(F.col(DATE)).alias("day_name"),
        )
        .agg(n_events(ev).alias("event_count"))
        .orderBy("day_of_week")
    )


WEEKDAY_COUNTS_SQL = (
    "SELECT CAST(dayofweek(occurrence_date AT TIME ZONE 'UTC') AS BIGINT) AS day_of_week, "
    "dayname(occurrence_date AT TIME ZONE 'UTC') AS day_name, CAST(count(*) AS BIGINT) AS event_count "
    "FROM event_snapshot WHERE occurrence_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1"
)


def weekday_counts_padded(ev: DataFrame) -> DataFrame:
    """Dashboard weekday chart: names padded to nine characters, undated group last."""
    return (
        ev.groupBy(
            F.rpad(weekday_name(F.col(DATE)), 9, " ").alias("day_name"),
            utc_day_of_week(F.col(DATE)).alias("dow"),
        )
        .agg(n_events(ev).alias("event_count"))
        .orderBy(F.asc_nulls_last("dow"))
    )


WEEKDAY_COUNTS_PADDED_SQL = (
    "SELECT rpad(dayname(occurrence_date AT TIME ZONE 'UTC'), 9, ' ') AS day_name, "
    "CAST(dayofweek(occurrence_date AT TIME ZONE 'UTC') AS BIGINT) AS dow, CAST(count(*) AS BIGINT) AS event_count "
    "FROM event_snapshot GROUP BY 1, 2 ORDER BY 2 ASC NULLS LAST"
)


def hour_weekday_matrix(ev: DataFrame) -> DataFrame:
    """Events per (UTC weekday, estimated hour), for a week-by-hour heat table."""
    hour = hour_of_time(F.col(TIME))
    return (
        ev.where(F.col(DATE).isNotNull() & hour.isNotNull())
        .groupBy(utc_day_of_week(F.col(DATE)).alias("dow"), hour.alias("hour_of_day"))
        .agg(n_events(ev).alias("event_count"))
    )


HOUR_WEEKDAY_MATRIX_SQL = (
    "SELECT CAST(dayofweek(occurrence_date AT TIME ZONE 'UTC') AS BIGINT) AS dow, "
    "CAST(substr(time_est, 1, 2) AS BIGINT) AS hour_of_day, CAST(count(*) AS BIGINT) AS event_count "
    "FROM event_snapshot WHERE occurrence_date IS NOT NULL AND time_est IS NOT NULL GROUP BY 1, 2"
)


# ---------------------------------------------------------------- cross-tabulations and top-k


def type_by_substance(ev: DataFrame) -> DataFrame:
    """Occurrence type against substance category in long form."""
    return (
        ev.where(F.col(TYPE).isNotNull() & F.col(SUBSTANCE).isNotNull())
        .groupBy(TYPE, SUBSTANCE)
        .agg(n_events(ev).alias("event_count"))
        .orderBy(TYPE, F.desc("event_count"), SUBSTANCE)
    )


TYPE_BY_SUBSTANCE_SQL = (
    "SELECT road_safety_occurrence_type, involve_drug_or_alcohol, CAST(count(*) AS BIGINT) AS event_count "
    "FROM event_snapshot WHERE road_safety_occurrence_type IS NOT NULL AND involve_drug_or_alcohol IS NOT NULL "
    "GROUP BY 1, 2 ORDER BY 1, 3 DESC, 2"
)


def top_municipality_types(ev: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent (municipality, type) pairs overall."""
    return (
        ev.where(F.col(MUNICIPALITY).isNotNull() & F.col(TYPE).isNotNull())
        .groupBy(MUNICIPALITY, TYPE)
        .agg(n_events(ev).alias("event_count"))
        .orderBy(F.desc("event_count"), MUNICIPALITY, TYPE)
        .limit(n)
    )


TOP_MUNICIPALITY_TYPES_SQL = (
    "SELECT municipality, road_safety_occurrence_type, CAST(count(*) AS BIGINT) AS event_count "
    "FROM event_snapshot WHERE municipality IS NOT NULL AND road_safety_occurrence_type IS NOT NULL "
    "GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2 LIMIT 20"
)


def recent_events(ev: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` newest dated events with their key reporting fields."""
    return (
        ev.where(F.col(DATE).isNotNull())
        .orderBy(F.desc(DATE), F.asc(KEY))
        .limit(n)
        .select(KEY, DATE, MUNICIPALITY, TYPE, LOCATION, SUBSTANCE)
    )


RECENT_EVENTS_SQL = (
    "SELECT unique_identifier, occurrence_date, municipality, road_safety_occurrence_type, location_code, "
    "involve_drug_or_alcohol FROM event_snapshot WHERE occurrence_date IS NOT NULL "
    "ORDER BY occurrence_date DESC, unique_identifier LIMIT 100"
)


def browse_events(ev: DataFrame, n: int = 500) -> DataFrame:
    """A page of the row browser: undated events first, then newest first."""
    return ev.orderBy(F.desc_nulls_first(DATE), F.asc(KEY)).limit(n).select(*EVENT_COLUMNS)


BROWSE_EVENTS_SQL = (
    "SELECT * FROM event_snapshot ORDER BY occurrence_date DESC NULLS FIRST, unique_identifier LIMIT 500"
)


def preview_rows(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """``n`` rows of a table for a quick look; not a random sample.

    Without ``order_by`` any ``n`` rows are returned (the cheapest plan: a
    local limit per partition); with it, the first ``n`` in that order.
    """
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)


def lookback_filter(ev: DataFrame, as_of: str, days: int = 5) -> DataFrame:
    """Events dated on or after midnight UTC of ``as_of`` minus ``days``.

    No upper bound; undated events drop out. ``days=0`` is the fixed-date form.
    The comparison is on the stored column, so Parquet row groups are skipped
    by their statistics.
    """
    cutoff = F.to_timestamp(F.date_sub(F.to_date(F.lit(as_of)), days))
    return ev.where(F.col(DATE) >= cutoff)


LOOKBACK_FILTER_SQL = (
    "SELECT * FROM event_snapshot WHERE occurrence_date >= TIMESTAMPTZ '2023-11-25 00:00:00+00'"
)


def shares_from_counts(counts: DataFrame, by: str, count_name: str = "event_count") -> DataFrame:
    """Exact shares over already-counted groups (NULL groups left out), largest first."""
    rows = counts.where(F.col(by).isNotNull() & (F.col(count_name) > 0))
    total = F.sum(count_name).over(Window.partitionBy())
    return rows.select(by, count_name, exact_percentage(F.col(count_name), total).alias("percentage")).orderBy(
        F.desc(count_name), F.asc(by)
    )
