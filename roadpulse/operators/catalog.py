"""Profile of registered tables: exact row counts and column descriptions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PROFILE_SCHEMA = (
    "table_schema string, table_name string, ordinal_position int, column_name string, "
    "data_type string, is_nullable string"
)
GLOBAL_SCHEMA = "global_temp"


def register(tables: dict[str, DataFrame]) -> str:
    """Register tables under their own names in the session-wide ``global_temp`` schema."""
    for name, df in tables.items():
        df.createOrReplaceGlobalTempView(name)
    return GLOBAL_SCHEMA


def catalog_profile(spark: SparkSession, schema: str = GLOBAL_SCHEMA, tables: list[str] | None = None) -> DataFrame:
    """Every table of ``schema`` with its exact row count and its columns.

    Column descriptions come from each table's schema (metadata only); row
    counts are one aggregation per table, run by Spark over the data.
    """
    names = tables or sorted(t.name for t in spark.catalog.listTables(schema))
    columns = [
        (schema, name, i + 1, f.name, f.dataType.simpleString(), "YES" if f.nullable else "NO")
        for name in names
        for i, f in enumerate(spark.table(f"{schema}.{name}").schema.fields)
    ]
    described = spark.createDataFrame(columns, PROFILE_SCHEMA)
    counts = reduce(
        DataFrame.unionByName,
        [spark.table(f"{schema}.{name}").agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(name)) for name in names],
    )
    return (
        described.join(counts, "table_name")
        .select("table_schema", "table_name", "row_count", "ordinal_position", "column_name", "data_type", "is_nullable")
        .orderBy("table_schema", "table_name", "ordinal_position")
    )
