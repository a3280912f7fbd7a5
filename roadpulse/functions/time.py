"""Calendar parts of instants, taken in UTC whatever the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_day_of_week(ts: Column) -> Column:
    """Weekday of an instant in UTC, 0 = Sunday to 6 = Saturday, as bigint."""
    return (F.dayofweek(utc_date(ts)) - F.lit(1)).cast("long")


def weekday_name(ts: Column) -> Column:
    """English weekday name of an instant in UTC, unpadded."""
    return F.date_format(utc_date(ts), "EEEE")
