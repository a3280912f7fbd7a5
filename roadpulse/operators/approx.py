"""Approximate aggregates with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.time import utc_date
from roadpulse.operators.feed_audit import report_delays
from roadpulse.operators.normalize import key_text, keyed
from roadpulse.schema import KEY

QUANTILES = [0.5, 0.9, 0.99]


def approx_distinct_keys_per_day(responses: DataFrame, features: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct event keys per fetch date (HyperLogLog++, ``rsd`` relative error)."""
    fetch = responses.select("source_file", utc_date(F.col("fetched_at")).alias("fetch_date"))
    return (
        keyed(features)
        .select("source_file", key_text().alias(KEY))
        .join(fetch, "source_file")
        .groupBy("fetch_date")
        .agg(F.approx_count_distinct(KEY, rsd).alias("distinct_keys"))
    )


def approx_delay_quantiles(
    responses: DataFrame, features: DataFrame, quantiles: list[float] = QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """Median, 90th and 99th percentile of days from occurrence to first fetch.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per task;
    with ``accuracy`` 10,000 the rank error is at most N / 10,000.
    """
    delays = report_delays(responses, features)
    return delays.agg(F.percentile_approx("delay_days", quantiles, accuracy).alias("v")).select(
        F.posexplode("v").alias("i", "delay_days")
    ).select(
        F.element_at(F.array(*[F.lit(q) for q in quantiles]), F.col("i") + 1).alias("quantile"),
        F.col("delay_days").cast("long").alias("delay_days"),
    )
