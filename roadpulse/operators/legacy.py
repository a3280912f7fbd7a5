"""The historic CSV export: header migration, loading and reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.parsing import instant_from_text
from roadpulse.schema import (
    DATE,
    DETAIL,
    EVENT_COLUMNS,
    KEY,
    LEGACY_HEADER_RENAMES,
    LEGACY_ROW_NUMBER,
    LOCATION,
    MUNICIPALITY,
    SUBSTANCE,
    TYPE,
)

TEXT_COLUMNS = [DETAIL, LOCATION, MUNICIPALITY, SUBSTANCE, TYPE]
COMPARED_COLUMNS = [DATE, DETAIL, LOCATION, MUNICIPALITY, SUBSTANCE, TYPE]


def migrate_legacy_columns(df: DataFrame) -> DataFrame:
    """Rename display headers to canonical names and drop the export row number.

    Absent headers are ignored, so applying it twice changes nothing; other
    columns pass through unchanged.
    """
    return df.withColumnsRenamed(LEGACY_HEADER_RENAMES).drop(LEGACY_ROW_NUMBER)


def _row_number_column(df: DataFrame) -> str:
    return LEGACY_ROW_NUMBER if LEGACY_ROW_NUMBER in df.columns else "object_id"


def legacy_events(df: DataFrame) -> DataFrame:
    """Canonical event rows from the export, one per key.

    Accepts the export with display headers or with snake-case names. Rows
    without a key are dropped; of several rows per key the one with the
    largest row number (read as an integer) wins whole. The date text is
    parsed like the feed's; empty text is NULL; x, y and time are NULL, as
    is any canonical column the export lacks.
    """
    row_number = _row_number_column(df)
    renamed = df.withColumnsRenamed(LEGACY_HEADER_RENAMES)
    missing = [c for c in [DATE, *TEXT_COLUMNS] if c not in renamed.columns]
    renamed = renamed.withColumns({c: F.lit(None).cast("string") for c in missing})
    keyed = renamed.where(F.col(KEY).isNotNull() & (F.col(KEY) != F.lit("")))
    ordered = F.struct(F.col(row_number).try_cast("bigint").alias("_n"), *[F.col(c) for c in [DATE, *TEXT_COLUMNS]])
    latest = keyed.groupBy(KEY).agg(F.max(ordered).alias("_v"))
    return latest.select(
        KEY,
        instant_from_text(F.nullif(F.col(f"_v.{DATE}"), F.lit(""))).alias(DATE),
        *[F.nullif(F.col(f"_v.{c}"), F.lit("")).alias(c) for c in TEXT_COLUMNS],
        F.lit(None).cast("double").alias("x"),
        F.lit(None).cast("double").alias("y"),
        F.lit(None).cast("string").alias("time_est"),
    ).select(*EVENT_COLUMNS)


def legacy_duplicate_rows(legacy: DataFrame) -> DataFrame:
    """Rows of the export written more than once, compared on all columns."""
    return (
        legacy.groupBy(*legacy.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select(F.col(_row_number_column(legacy)).alias("object_id"), KEY, "copies")
    )


def _as_text(c: Column, column: str) -> Column:
    return F.date_format(c, "yyyy-MM-dd HH:mm:ss") if column == DATE else c


def legacy_snapshot_diff(legacy: DataFrame, stored: DataFrame) -> DataFrame:
    """Shared events whose legacy and stored values differ, one row per field."""
    pairs = legacy.select(KEY, F.struct(*COMPARED_COLUMNS).alias("l")).join(
        stored.select(KEY, F.struct(*COMPARED_COLUMNS).alias("s")), KEY
    )
    fields = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                _as_text(F.col(f"l.{c}"), c).alias("legacy_value"),
                _as_text(F.col(f"s.{c}"), c).alias("stored_value"),
                (~F.col(f"l.{c}").eqNullSafe(F.col(f"s.{c}"))).alias("differs"),
            )
            for c in COMPARED_COLUMNS
        ]
    )
    return (
        pairs.select(KEY, F.explode(fields).alias("d"))
        .where(F.col("d.differs"))
        .select(KEY, "d.column_name", "d.legacy_value", "d.stored_value")
    )


LEGACY_DUPLICATE_ROWS_SQL = (
    "SELECT object_id, unique_identifier, CAST(count(*) AS BIGINT) AS copies FROM legacy_history "
    "GROUP BY ALL HAVING count(*) >= 2"
)


def _legacy_events_sql() -> str:
    from roadpulse.operators.normalize import DATE_SQL

    date_sql = DATE_SQL.replace("properties.occ_date", "nullif(v.occurrence_date, '')")
    return (
        "WITH l AS (SELECT unique_identifier, arg_max(struct_pack(occurrence_date := occurrence_date, "
        + ", ".join(f"{c} := {c}" for c in TEXT_COLUMNS)
        + "), TRY_CAST(object_id AS BIGINT)) AS v FROM legacy_history "
        "WHERE unique_identifier IS NOT NULL AND unique_identifier <> '' GROUP BY unique_identifier) "
        f"SELECT unique_identifier, {date_sql} AS occurrence_date, "
        + ", ".join(f"nullif(v.{c}, '') AS {c}" for c in TEXT_COLUMNS)
        + " FROM l"
    )


LEGACY_EVENTS_SQL = _legacy_events_sql()

LEGACY_SNAPSHOT_DIFF_SQL = (
    f"WITH l AS ({LEGACY_EVENTS_SQL}), p AS (SELECT l.unique_identifier AS k, "
    + ", ".join(f"l.{c} AS l_{c}, s.{c} AS s_{c}" for c in COMPARED_COLUMNS)
    + " FROM l JOIN event_snapshot s USING (unique_identifier)) "
    + " UNION ALL ".join(
        (
            f"SELECT k AS unique_identifier, '{c}' AS column_name, "
            + (
                f"strftime(l_{c} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS legacy_value, "
                f"strftime(s_{c} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS stored_value "
                if c == DATE
                else f"l_{c} AS legacy_value, s_{c} AS stored_value "
            )
            + f"FROM p WHERE l_{c} IS DISTINCT FROM s_{c}"
        )
        for c in COMPARED_COLUMNS
    )
)
