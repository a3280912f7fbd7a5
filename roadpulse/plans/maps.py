"""Map-layer jobs over the stored events table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import geo, incidents
from roadpulse.operators.map_filters import filtered_heat_layer
from roadpulse.schema import MUNICIPALITY, TYPE
from roadpulse.sources.table_store import VersionedTable
from roadpulse.sources.tables import events
from roadpulse.sources.workspace import stored, work_path


def map_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located events under optional exact-match filters, capped at ``limit``."""
    return geo.map_points(events(spark, tables_dir), municipality=None, event_type=None, limit=2000)


def marker_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every located event as a marker: latitude, longitude and an HTML popup."""
    return geo.marker_labels(events(spark, tables_dir))


def map_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean position of located events; no row when there are none."""
    return geo.map_center(events(spark, tables_dir))


def heatmap_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located events per square-degree grid cell."""
    return geo.heatmap_grid(events(spark, tables_dir))


def marker_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markers grouped on a Web Mercator pixel grid at a zoom level."""
    return geo.marker_clusters(events(spark, tables_dir), zoom=11, cell_px=80)


def marker_cluster_pyramid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marker clusters for every zoom level of a map, from one pass over the events."""
    return geo.marker_cluster_pyramid(events(spark, tables_dir))


def hotspot_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected regions of dense grid cells (eight-neighbour adjacency)."""
    return geo.hotspot_regions(events(spark, tables_dir), min_events=25)


def approx_heavy_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid cells holding at least ``share`` of located events, in bounded memory."""
    return geo.approx_heavy_cells(events(spark, tables_dir), share=0.002)


def near_duplicate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of different keys with equal type, close in time and space."""
    return geo.near_duplicate_events(events(spark, tables_dir), max_seconds=600, max_metres=50.0)


def filtered_map_layers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store markers, clusters and heat cells that can be filtered by municipality and type; return the heat cells."""
    out_dir = out_dir or work_path(spark, "map-layers")
    ev = events(spark, tables_dir)
    geo.marker_labels(ev, MUNICIPALITY, TYPE).write.parquet(f"{out_dir}/markers")
    geo.marker_clusters(ev, MUNICIPALITY, TYPE).write.parquet(f"{out_dir}/clusters")
    filtered_heat_layer(ev).write.parquet(f"{out_dir}/heat_cells")
    return spark.read.parquet(f"{out_dir}/heat_cells")


def incident_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored event with the incident that it reports and that incident's number of reports."""
    return incidents.incident_groups(events(spark, tables_dir))


def municipality_gap_fill(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Write the events table with missing municipalities filled from the nearest event; return what was filled."""
    ev = events(spark, tables_dir)
    gaps = stored(incidents.municipality_gaps(ev), "municipality-gaps")
    VersionedTable(spark, table_path or work_path(spark, "filled-events")).write(incidents.with_gaps_filled(ev, gaps))
    return gaps
