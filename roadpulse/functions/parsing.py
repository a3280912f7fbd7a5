"""Parsing of the feed's loose text into typed values, as Column expressions.

Each accepted text shape is recognised by an anchored regular expression and
only then handed to a ``try_`` parser, so no input can fail the job and no
shape outside the accepted list is read by accident (a bare ``try_to_timestamp``
would read ``123456`` as a year and ``10:15:00`` as today).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted occurrence-date shapes. They end with \z, since $ would also match before a final line break.
ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?\z"
COMPACT_DATE = r"^\d{8}\z"
COMPACT_DATETIME = r"^\d{8}T\d{6}\z"
ORDINAL_DATE = r"^\d{4}-\d{3}\z"
DIGITS = r"^\d+\z"

# A 24-hour clock time: H:mm or HH:mm, optional :ss and an optional fraction.
CLOCK = r"^([01]?\d|2[0-3]):([0-5]\d)(:([0-5]\d)(\.\d+)?)?\z"

# A plain or exponent number, blanks around it allowed; words such as NaN and suffixes such as 1.5d are not numbers.
NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"


def instant_from_text(text: Column) -> Column:
    """ISO-8601 and compact date text to a UTC instant (``timestamp``).

    Accepts ``yyyy-MM-dd`` alone or followed by ``T`` or a blank and
    ``HH:mm[:ss[.fraction]]`` with an optional ``Z`` or ``+-HH:mm`` offset,
    ``yyyyMMdd``, ``yyyyMMdd'T'HHmmss`` and ``yyyy-DDD``. Text without an
    offset is UTC. Anything else, and impossible dates, give NULL.
    Requires the session time zone to be UTC for offset-free text.
    """
    return (
        F.when(text.rlike(ISO_DATE) | text.rlike(ISO_DATETIME), F.try_to_timestamp(text))
        .when(text.rlike(COMPACT_DATE), F.try_to_timestamp(text, F.lit("yyyyMMdd")))
        .when(text.rlike(COMPACT_DATETIME), F.try_to_timestamp(text, F.lit("yyyyMMdd'T'HHmmss")))
        .when(text.rlike(ORDINAL_DATE), F.try_to_timestamp(text, F.lit("yyyy-DDD")))
    )


def date_text_shape(text: Column) -> Column:
    """Name of the shape of occurrence-date text, for format-drift profiling."""
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(text == "", F.lit("empty"))
        .when(text.rlike(ISO_DATE), F.lit("iso_date"))
        .when(text.rlike(ISO_DATETIME), F.lit("iso_datetime"))
        .when(text.rlike(COMPACT_DATE), F.lit("compact_date"))
        .when(text.rlike(COMPACT_DATETIME), F.lit("compact_datetime"))
        .when(text.rlike(ORDINAL_DATE), F.lit("ordinal_date"))
        .when(text.rlike(DIGITS), F.lit("digits_other"))
        .otherwise(F.lit("other"))
    )


def clock_time(text: Column) -> Column:
    """Clock-time text to zero-padded ``HH:mm:ss``; fractions are truncated.

    NULL for anything that is not a valid 24-hour time (``24:00:00``,
    ``1:05 PM``, empty text, junk). No zone conversion is applied.
    """
    valid = text.rlike(CLOCK)
    hour = F.regexp_extract(text, CLOCK, 1).cast("int")
    minute = F.regexp_extract(text, CLOCK, 2).cast("int")
    second = F.coalesce(F.nullif(F.regexp_extract(text, CLOCK, 4), F.lit("")).cast("int"), F.lit(0))
    return F.when(valid, F.format_string("%02d:%02d:%02d", hour, minute, second))


def number_from_text(text: Column) -> Column:
    """Number text to a double; unreadable text gives NULL."""
    return F.when(text.rlike(NUMBER), text.try_cast("double"))
