"""Time-series views of the events table: trends, anomalies and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.time import utc_date
from roadpulse.operators.reports import daily_counts, n_events
from roadpulse.schema import DATE, MUNICIPALITY


def municipality_daily_trend(ev: DataFrame, days: int = 7) -> DataFrame:
    """Daily events per municipality with a trailing ``days``-day average.

    Each municipality's calendar runs from its first to its last event date,
    every day included (zero counts filled), so the trailing window is a
    fixed ``rowsBetween`` frame over at most one row per day and
    municipality, never over events.
    """
    daily = (
        ev.where(F.col(MUNICIPALITY).isNotNull() & F.col(DATE).isNotNull())
        .groupBy(MUNICIPALITY, utc_date(F.col(DATE)).alias("event_date"))
        .agg(n_events(ev).alias("n"))
    )
    calendar = (
        daily.groupBy(MUNICIPALITY)
        .agg(F.min("event_date").alias("a"), F.max("event_date").alias("b"))
        .select(MUNICIPALITY, F.explode(F.sequence("a", "b")).alias("event_date"))
    )
    trailing = Window.partitionBy(MUNICIPALITY).orderBy("event_date").rowsBetween(-(days - 1), 0)
    return (
        calendar.join(daily, [MUNICIPALITY, "event_date"], "left")
        .select(MUNICIPALITY, "event_date", F.coalesce("n", F.lit(0)).alias("event_count"))
        .withColumn("avg_7d", F.sum("event_count").over(trailing) / F.lit(float(days)))
    )


MUNICIPALITY_DAILY_TREND_SQL = (
    "WITH d AS (SELECT municipality, CAST(occurrence_date AT TIME ZONE 'UTC' AS DATE) AS dt, count(*) AS n "
    "FROM event_snapshot WHERE municipality IS NOT NULL AND occurrence_date IS NOT NULL GROUP BY 1, 2), "
    "c AS (SELECT municipality, CAST(unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY)) AS DATE) AS dt "
    "FROM d GROUP BY 1), f AS (SELECT c.municipality, c.dt, coalesce(d.n, 0) AS n FROM c LEFT JOIN d USING (municipality, dt)) "
    "SELECT municipality, dt AS event_date, CAST(n AS BIGINT) AS event_count, "
    "sum(n) OVER (PARTITION BY municipality ORDER BY dt ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0 AS avg_7d FROM f"
)


def weekday_anomaly_days(ev: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Days whose count exceeds their weekday's mean by ``sigmas`` sample deviations."""
    per_weekday = Window.partitionBy(F.dayofweek("event_date"))
    return (
        daily_counts(ev)
        .withColumn("weekday_mean", F.avg("event_count").over(per_weekday))
        .withColumn("weekday_sd", F.stddev_samp("event_count").over(per_weekday))
        .withColumn("_days", F.count(F.lit(1)).over(per_weekday))
        .where((F.col("_days") >= 2) & (F.col("event_count") > F.col("weekday_mean") + F.lit(sigmas) * F.col("weekday_sd")))
        .select("event_date", "event_count", "weekday_mean", "weekday_sd")
    )


WEEKDAY_ANOMALY_DAYS_SQL = (
    "WITH d AS (SELECT CAST(occurrence_date AT TIME ZONE 'UTC' AS DATE) AS event_date, count(*) AS n FROM event_snapshot "
    "WHERE occurrence_date IS NOT NULL GROUP BY 1), w AS (SELECT event_date, n, "
    "avg(n) OVER (PARTITION BY dayofweek(event_date)) AS m, stddev_samp(n) OVER (PARTITION BY dayofweek(event_date)) AS s, "
    "count(*) OVER (PARTITION BY dayofweek(event_date)) AS c FROM d) "
    "SELECT event_date, CAST(n AS BIGINT) AS event_count, m AS weekday_mean, s AS weekday_sd FROM w WHERE c >= 2 AND n > m + 3 * s"
)


def daily_count_forecast(ev: DataFrame, horizon_days: int = 14, half_life_weeks: float = 8.0) -> DataFrame:
    """Forecast daily events per municipality for the ``horizon_days`` days after the last event of all.

    The forecast for a day is a weighted mean of the municipality's counts on
    the same weekday, from its first event to the last event in the table;
    days without events count as zero. A week's weight halves every
    ``half_life_weeks`` weeks, so the whole history counts and the latest
    weeks most. ``history_days`` is the number of days behind each figure.
    Only days with events are summed: the weights of all days together are a
    geometric series.
    """
    daily = (
        ev.where(F.col(MUNICIPALITY).isNotNull() & F.col(DATE).isNotNull())
        .groupBy(MUNICIPALITY, utc_date(F.col(DATE)).alias("event_date"))
        .agg(n_events(ev).alias("n"))
    )
    last = daily.agg(F.max("event_date")).first()[0]
    decay = 0.5 ** (1 / half_life_weeks)
    days_back = F.datediff(F.lit(last), "event_date")
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("step")
    sums = daily.groupBy(MUNICIPALITY, (days_back % 7).alias("weekday")).agg(
        F.sum(F.col("n") * F.pow(F.lit(decay), F.floor(days_back / 7))).alias("weighted")
    )
    spans = daily.groupBy(MUNICIPALITY).agg(F.max(days_back).alias("span")).select("*", steps)
    # Days that are 7, 14, ... days before a forecast day fall `weekday` days before the last one, and weeks before that.
    spans = spans.withColumn("weekday", F.pmod(-F.col("step"), F.lit(7)))
    weeks = F.greatest(F.floor((F.col("span") - F.col("weekday")) / 7) + 1, F.lit(0))
    weights = (1 - F.pow(F.lit(decay), F.col("history_days"))) / (1 - decay)
    return (
        spans.withColumn("history_days", weeks)
        .join(sums, [MUNICIPALITY, "weekday"], "left")
        .select(
            MUNICIPALITY,
            F.date_add(F.lit(last), F.col("step")).alias("forecast_date"),
            F.coalesce(F.col("weighted") / F.nullif(weights, F.lit(0.0)), F.lit(0.0)).alias("predicted_count"),
            "history_days",
        )
    )


def municipality_type_trend(ev: DataFrame, weeks_back: int = 52) -> DataFrame:
    """Weekly events per municipality and type, against the same week a year earlier.

    Weeks start on Monday (UTC). ``prior_year_count`` is the count of the
    week ``weeks_back`` weeks before (0 when there were none) and ``change``
    the difference. A week appears if it or the week a year earlier has events,
    up to the last week of the table, so falls to zero show. Both sides are
    aggregates, so the self-join pairs one row per (municipality, type,
    week) with at most one row.
    """
    weekly = (
        ev.where(F.col(MUNICIPALITY).isNotNull() & F.col("road_safety_occurrence_type").isNotNull() & F.col(DATE).isNotNull())
        .groupBy(
            MUNICIPALITY,
            "road_safety_occurrence_type",
            F.date_trunc("week", utc_date(F.col(DATE))).cast("date").alias("week_start"),
        )
        .agg(n_events(ev).alias("event_count"))
    )
    earlier = weekly.select(
        MUNICIPALITY,
        "road_safety_occurrence_type",
        F.date_add("week_start", 7 * weeks_back).alias("week_start"),
        F.col("event_count").alias("prior_year_count"),
    )
    last = weekly.agg(F.max("week_start")).first()[0]
    return (
        weekly.join(earlier.where(F.col("week_start") <= F.lit(last)), [MUNICIPALITY, "road_safety_occurrence_type", "week_start"], "full")
        .withColumn("event_count", F.coalesce("event_count", F.lit(0)).cast("long"))
        .withColumn("prior_year_count", F.coalesce("prior_year_count", F.lit(0)).cast("long"))
        .withColumn("change", F.col("event_count") - F.col("prior_year_count"))
        .select(MUNICIPALITY, "road_safety_occurrence_type", "week_start", "event_count", "prior_year_count", "change")
    )
