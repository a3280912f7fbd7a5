"""Nightly report suite and dashboard precomputation over the events table.

Each output is written as its own Parquet folder under a fresh run folder
(``work_path``) or an explicit ``out_dir``. The events are first counted
once into a small cube (``reports.count_cube``) in the run folder, and every
count-based output is derived from it, so the events table is scanned and
shuffled a few times per suite instead of once per report. The returned summary lists every
output with its row count as read back from storage, so a consumer sees what
was written, not what was planned.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import geo, quality, reports, trends
from roadpulse.operators.map_filters import filtered_heat_layer
from roadpulse.schema import MUNICIPALITY, TYPE
from roadpulse.sources.tables import events
from roadpulse.sources.workspace import work_path


def analysis_reports(ev: DataFrame, cube: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every analysis and data-quality report over one events table.

    Count-based reports read ``cube`` (``reports.count_cube`` of ``ev``) when
    given; reports that need exact instants or other columns read ``ev``.
    """
    c = cube if cube is not None else ev
    return {
        "total_events": reports.total_events(c),
        "date_range": reports.date_range(ev),
        "municipality_count": reports.municipality_count(c),
        "municipality_share": reports.municipality_share(c),
        "type_share": reports.type_share(c),
        "location_share": reports.location_share(c),
        "substance_share": reports.substance_share(c),
        "accidents_by_municipality": reports.accidents_by_municipality(c),
        "accidents_by_location": reports.accidents_by_location(c),
        "accidents_by_type": reports.accidents_by_type(c),
        "accidents_by_substance": reports.accidents_by_substance(c),
        "daily_counts": reports.daily_counts(c),
        "hourly_counts": reports.hourly_counts(c),
        "weekday_counts": reports.weekday_counts(c),
        "hour_weekday_matrix": reports.hour_weekday_matrix(c),
        "type_by_substance": reports.type_by_substance(c),
        "top_municipality_types": reports.top_municipality_types(c, 20),
        "recent_events": reports.recent_events(ev, 100),
        "completeness": quality.completeness(ev),
        "incomplete_rows": quality.incomplete_rows(ev),
        "distinct_values": quality.distinct_values(c),
        "municipality_daily_trend": trends.municipality_daily_trend(c),
        "weekday_anomaly_days": trends.weekday_anomaly_days(c),
        "municipality_type_trend": trends.municipality_type_trend(c),
    }


def dashboard_tables(ev: DataFrame, browse_rows: int = 1000, cube: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every table the dashboard shows, for one events table (count charts from ``cube`` when given)."""
    c = cube if cube is not None else ev
    return {
        "overview": reports.overview_metrics(c),
        "filter_options": quality.filter_options(c),
        "municipality_share": reports.municipality_share(c),
        "type_counts": reports.type_counts(c),
        "substance_counts": reports.substance_counts(c),
        "weekday_chart": reports.weekday_counts_padded(c),
        "hourly_chart": reports.hourly_counts(c),
        "timeline": reports.daily_counts(c),
        "row_browser": reports.browse_events(ev, browse_rows),
        "map_points": geo.map_points(ev),
        "map_markers": geo.marker_labels(ev, MUNICIPALITY, TYPE),
        "map_center": geo.map_center(ev),
        "heat_layer": filtered_heat_layer(ev),
        "marker_clusters": geo.marker_clusters(ev, MUNICIPALITY, TYPE),
    }


def write_outputs(spark: SparkSession, outputs: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each output to ``out_dir/<name>`` and summarise what was stored."""
    # The outputs are small and independent, so their jobs share the cluster.
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda item: item[1].write.mode("errorifexists").parquet(f"{out_dir}/{item[0]}"), outputs.items()))
    read_back = [
        spark.read.parquet(f"{out_dir}/{name}")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("output"), "rows", F.lit(f"{out_dir}/{name}").alias("path"))
        for name in outputs
    ]
    return reduce(DataFrame.unionByName, read_back)


def materialised_cube(spark: SparkSession, ev: DataFrame, out_dir: str) -> DataFrame:
    """Write the count cube of ``ev`` once into the run folder and read it back."""
    path = f"{out_dir}/_event_counts"
    reports.count_cube(ev).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def report_suite(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all analysis and data-quality reports, each written as its own output."""
    out_dir = out_dir or work_path(spark, "reports")
    ev = events(spark, tables_dir)
    return write_outputs(spark, analysis_reports(ev, materialised_cube(spark, ev, out_dir)), out_dir)


def dashboard_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Precompute every dashboard table, each written as its own output."""
    out_dir = out_dir or work_path(spark, "dashboard")
    ev = events(spark, tables_dir)
    return write_outputs(spark, dashboard_tables(ev, cube=materialised_cube(spark, ev, out_dir)), out_dir)
