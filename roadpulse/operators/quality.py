"""Data-quality and exploration reports over the events table."""

from __future__ import annotations

import sys

import unicodedata

import pandas as pd
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from roadpulse.schema import DATE, DETAIL, LOCATION, MUNICIPALITY, SUBSTANCE, TIME, TYPE, X, Y

# Functions of this module run in Python workers; ship them with each task so
# workers need not have the package installed.
register_pickle_by_value(sys.modules[__name__])

CATEGORY_COLUMNS = [TYPE, LOCATION, MUNICIPALITY, SUBSTANCE]
FILTER_COLUMNS = [MUNICIPALITY, TYPE]


def completeness(ev: DataFrame) -> DataFrame:
    """All rows and the rows having each reporting field, in one pass."""
    return ev.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(DATE).alias("rows_with_date"),
        F.count(TYPE).alias("rows_with_type"),
        F.count(MUNICIPALITY).alias("rows_with_municipality"),
        F.count(X).alias("rows_with_x"),
        F.count(Y).alias("rows_with_y"),
        F.count(TIME).alias("rows_with_time"),
    )


COMPLETENESS_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS total_rows, CAST(count(occurrence_date) AS BIGINT) AS rows_with_date, "
    "CAST(count(road_safety_occurrence_type) AS BIGINT) AS rows_with_type, "
    "CAST(count(municipality) AS BIGINT) AS rows_with_municipality, CAST(count(x) AS BIGINT) AS rows_with_x, "
    "CAST(count(y) AS BIGINT) AS rows_with_y, CAST(count(time_est) AS BIGINT) AS rows_with_time "
    "FROM event_snapshot"
)


def incomplete_rows(ev: DataFrame) -> DataFrame:
    """Events missing any of date, detail, municipality or occurrence type."""
    return ev.where(
        F.col(DATE).isNull() | F.col(DETAIL).isNull() | F.col(MUNICIPALITY).isNull() | F.col(TYPE).isNull()
    )


INCOMPLETE_ROWS_SQL = (
    "SELECT * FROM event_snapshot WHERE occurrence_date IS NULL OR occurrence_detail IS NULL "
    "OR municipality IS NULL OR road_safety_occurrence_type IS NULL"
)


def _column_values(ev: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) pairs of several text columns, from one scan."""
    return ev.select(*columns).unpivot(
        ids=[], values=columns, variableColumnName="column_name", valueColumnName="value"
    )


def distinct_values(ev: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct stored values of the categorical columns, NULL kept as a value.

    One scan, unpivoted, then a distinct aggregation that combines map-side,
    so a dominant value costs one row per task in the shuffle.
    """
    return _column_values(ev, columns or CATEGORY_COLUMNS).distinct()


DISTINCT_VALUES_SQL = " UNION ".join(
    f"SELECT DISTINCT '{c}' AS column_name, {c} AS value FROM event_snapshot" for c in CATEGORY_COLUMNS
)


def filter_options(ev: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Sorted dropdown lists of municipalities and types, NULL left out."""
    return (
        distinct_values(ev, columns or FILTER_COLUMNS)
        .where(F.col("value").isNotNull())
        .orderBy("column_name", "value")
    )


FILTER_OPTIONS_SQL = (
    "SELECT * FROM ("
    + " UNION ".join(
        f"SELECT DISTINCT '{c}' AS column_name, {c} AS value FROM event_snapshot WHERE {c} IS NOT NULL"
        for c in FILTER_COLUMNS
    )
    + ") ORDER BY column_name, value"
)


# ---------------------------------------------------------------- dirty municipality names


def _normal_form(values: pd.Series) -> pd.Series:
    """Outer white space removed, Unicode NFC, lower case."""
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v.strip()).lower())


normal_name = pandas_udf(_normal_form, StringType())


def municipality_name_variants(stored: DataFrame, features: DataFrame) -> DataFrame:
    """Municipality spellings that differ only by outer blanks, case or Unicode form.

    Values from both the stored table and the landed features are counted
    per exact spelling first (a partial-then-final aggregation), so the
    Unicode normalisation, which Spark has no built-in for, runs in an
    Arrow-batched pandas function over distinct spellings only.
    """
    values = stored.select(MUNICIPALITY).unionByName(
        features.select(F.col("properties.municipality").alias(MUNICIPALITY))
    )
    spellings = values.where(F.col(MUNICIPALITY).isNotNull()).groupBy(MUNICIPALITY).agg(F.count(F.lit(1)).alias("rows"))
    named = spellings.withColumn("normal_name", normal_name(F.col(MUNICIPALITY)))
    shared = F.count(F.lit(1)).over(Window.partitionBy("normal_name"))
    return (
        named.withColumn("_variants", shared)
        .where(F.col("_variants") >= 2)
        .select("normal_name", F.col(MUNICIPALITY).alias("variant"), "rows")
    )


MUNICIPALITY_NAME_VARIANTS_SQL = (
    "WITH v AS (SELECT municipality AS v FROM event_snapshot UNION ALL SELECT properties.municipality FROM feed_features), "
    "s AS (SELECT v, count(*) AS n, lower(nfc_normalize(trim(v))) AS nn FROM v WHERE v IS NOT NULL GROUP BY v) "
    "SELECT nn AS normal_name, v AS variant, CAST(n AS BIGINT) AS rows FROM s "
    "WHERE nn IN (SELECT nn FROM s GROUP BY nn HAVING count(*) >= 2)"
)
