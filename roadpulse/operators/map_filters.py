"""Map layers that a dashboard can filter by municipality and event type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.geo import square_cell
from roadpulse.operators.geo import HEAT_CELL_DEG, located
from roadpulse.schema import MUNICIPALITY, TYPE, X, Y

#: The filter choice that takes every event.
ALL = "All"


def _choices(column: str) -> Column:
    """The filter choices that take an event: all events, and its own value."""
    return F.explode(F.when(F.col(column) != ALL, F.array(F.lit(ALL), F.col(column))).otherwise(F.array(F.lit(ALL))))


def filtered_heat_layer(points: DataFrame, cell_deg: float = HEAT_CELL_DEG) -> DataFrame:
    """Located events per grid cell for every municipality choice and type choice.

    The summed coordinates divided by the count give the map centre of a choice. Events are
    counted once per municipality, type and cell before the choices multiply these counts by
    at most four.
    """
    sums = {"event_count": F.count("*"), "sum_lat": F.sum(Y), "sum_lon": F.sum(X)}
    cells = (
        located(points)
        .groupBy(MUNICIPALITY, TYPE, square_cell(F.col(X), cell_deg).alias("cell_x"), square_cell(F.col(Y), cell_deg).alias("cell_y"))
        .agg(*[value.alias(name) for name, value in sums.items()])
    )
    return (
        cells.withColumn("municipality_choice", _choices(MUNICIPALITY))
        .withColumn("type_choice", _choices(TYPE))
        .groupBy("municipality_choice", "type_choice", "cell_x", "cell_y")
        .agg(*[F.sum(name).alias(name) for name in sums])
    )


FILTERED_HEAT_LAYER_SQL = """
WITH located AS (
  SELECT *, CAST(floor(x * 64) AS BIGINT) AS cell_x, CAST(floor(y * 64) AS BIGINT) AS cell_y
  FROM event_snapshot WHERE x IS NOT NULL AND y IS NOT NULL),
places AS (
  SELECT 'All' AS municipality_choice, * FROM located
  UNION ALL SELECT municipality, * FROM located WHERE municipality <> 'All'),
choices AS (
  SELECT 'All' AS type_choice, * FROM places
  UNION ALL SELECT road_safety_occurrence_type, * FROM places WHERE road_safety_occurrence_type <> 'All')
SELECT municipality_choice, type_choice, cell_x, cell_y, CAST(count(*) AS BIGINT) AS event_count,
  sum(y) AS sum_lat, sum(x) AS sum_lon
FROM choices GROUP BY ALL"""
