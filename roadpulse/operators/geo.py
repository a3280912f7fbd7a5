"""Map layers over located events: points, labels, centre, grids and hotspots."""

from __future__ import annotations

import sys

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.geo import mercator_cell, square_cell
from roadpulse.operators.components import connected_components
from roadpulse.schema import DATE, KEY, MUNICIPALITY, TYPE, X, Y
from roadpulse.sources.workspace import stored

# Functions of this module run in Python workers; ship them with each task so
# workers need not have the package installed.
register_pickle_by_value(sys.modules[__name__])

HEAT_CELL_DEG = 1 / 64


def located(ev: DataFrame) -> DataFrame:
    """Events with both coordinates present."""
    return ev.where(F.col(X).isNotNull() & F.col(Y).isNotNull())


def map_points(
    ev: DataFrame,
    municipality: str | None = None,
    event_type: str | None = None,
    limit: int | None = 2000,
) -> DataFrame:
    """Located events under optional exact-match filters, capped at ``limit``.

    Filter values are Column literals, so any text (apostrophes included)
    matches literally. ``None`` disables a filter or, for ``limit``, the cap.
    The cap keeps the events first by key, so the page is reproducible.
    """
    rows = located(ev)
    if municipality is not None:
        rows = rows.where(F.col(MUNICIPALITY) == F.lit(municipality))
    if event_type is not None:
        rows = rows.where(F.col(TYPE) == F.lit(event_type))
    if limit is not None:
        rows = rows.orderBy(KEY).limit(limit)
    return rows.select(X, Y, MUNICIPALITY, TYPE, DATE)


def marker_labels(points: DataFrame, *by: str) -> DataFrame:
    """Every located event as a marker: latitude, longitude and an HTML popup, with the columns `by` to filter on."""
    date_text = F.coalesce(F.date_format(DATE, "yyyy-MM-dd HH:mm:ss"), F.lit(""))
    popup = F.concat(F.lit("<b>"), F.coalesce(F.col(TYPE), F.lit("")), F.lit("</b><br>"), date_text)
    return located(points).select(KEY, F.col(Y).alias("lat"), F.col(X).alias("lon"), popup.alias("popup_text"), *by)


def map_center(points: DataFrame) -> DataFrame:
    """Mean position of located events; no row when there are none."""
    return (
        located(points)
        .agg(F.avg(Y).alias("center_lat"), F.avg(X).alias("center_lon"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 0)
        .select("center_lat", "center_lon")
    )


def heatmap_grid(points: DataFrame, cell_deg: float = HEAT_CELL_DEG) -> DataFrame:
    """Located events per square-degree grid cell."""
    return (
        located(points)
        .groupBy(square_cell(F.col(X), cell_deg).alias("cell_x"), square_cell(F.col(Y), cell_deg).alias("cell_y"))
        .agg(F.count(F.lit(1)).alias("event_count"))
    )


def marker_clusters(points: DataFrame, *by: str, zoom: int = 11, cell_px: int = 80) -> DataFrame:
    """Markers grouped on a Web Mercator pixel grid at a zoom level, apart for each value of the columns `by`."""
    cx, cy = mercator_cell(F.col(X), F.col(Y), zoom, cell_px)
    return (
        located(points)
        .groupBy(*by, cx.alias("cell_x"), cy.alias("cell_y"))
        .agg(F.count(F.lit(1)).alias("event_count"), F.avg(Y).alias("center_lat"), F.avg(X).alias("center_lon"))
    )


def marker_cluster_pyramid(points: DataFrame, finest_zoom: int = 18, cell_px: int = 80) -> DataFrame:
    """The clusters of `marker_clusters` at every zoom level from 0 to `finest_zoom`, with the area that each covers.

    A cell's four quarters are cells of the next zoom level. So events are read and grouped
    once, by the finest cells, and every coarser level is summed from those. A cluster of one
    event carries its key, so that a map can draw it as a plain marker.
    """
    cx, cy = mercator_cell(F.col(X), F.col(Y), finest_zoom, cell_px)
    sums = {"event_count": F.sum, "sum_lat": F.sum, "sum_lon": F.sum, "south": F.min, "north": F.max, "west": F.min, "east": F.max, "first_key": F.min}
    one = located(points).select(
        cx.alias("cell_x"), cy.alias("cell_y"), F.lit(1).cast("long").alias("event_count"),
        *[F.col(Y).alias(c) for c in ("sum_lat", "south", "north")], *[F.col(X).alias(c) for c in ("sum_lon", "west", "east")], F.col(KEY).alias("first_key"),
    )
    finest = one.groupBy("cell_x", "cell_y").agg(*[f(c).alias(c) for c, f in sums.items()])
    levels = finest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(finest_zoom))))
    # Shifting also halves cells left of the map downwards.
    cell = [F.expr(f"shiftright({c}, {finest_zoom} - zoom)").alias(c) for c in ("cell_x", "cell_y")]
    return (
        levels.select("zoom", *cell, *sums)
        .groupBy("zoom", "cell_x", "cell_y")
        .agg(*[f(c).alias(c) for c, f in sums.items()])
        .select(
            "zoom", "cell_x", "cell_y", "event_count",
            (F.col("sum_lat") / F.col("event_count")).alias("center_lat"), (F.col("sum_lon") / F.col("event_count")).alias("center_lon"),
            "south", "north", "west", "east", F.when(F.col("event_count") == 1, F.col("first_key")).alias("single_key"),
        )
    )


def hotspot_regions(points: DataFrame, min_events: int = 25, cell_deg: float = HEAT_CELL_DEG) -> DataFrame:
    """Connected regions of dense grid cells (eight-neighbour adjacency).

    Dense cells (at least ``min_events`` events) are counted once and linked
    with their neighbours by joins on shifted cell keys. Regions are the
    connected components of these links, however long they stretch; each is
    named by its smallest cell.
    """
    dense = stored(heatmap_grid(points, cell_deg).where(F.col("event_count") >= min_events), "dense-cells")
    cell = F.struct(F.col("cell_x").alias("a"), F.col("cell_y").alias("b"))
    half = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in ((0, 1), (1, -1), (1, 0), (1, 1))])
    shifted = dense.select(cell.alias("a"), F.explode(half).alias("o")).select(
        "a", (F.col("a.a") + F.col("o.dx")).alias("cell_x"), (F.col("a.b") + F.col("o.dy")).alias("cell_y")
    )
    links = shifted.join(dense, ["cell_x", "cell_y"]).select("a", cell.alias("b"))
    regions = connected_components(links)
    return (
        dense.withColumn("id", cell)
        .join(regions, "id", "left")
        .groupBy(F.coalesce("component", "id").alias("label"))
        .agg(F.count(F.lit(1)).alias("n_cells"), F.sum("event_count").alias("event_count"))
        .select(F.col("label.a").alias("anchor_x"), F.col("label.b").alias("anchor_y"), "n_cells", "event_count")
    )


# ---------------------------------------------------------------- heavy cells in bounded memory


def _misra_gries(counts: pd.Series, capacity: int) -> pd.Series:
    """Reduce weighted counters to at most ``capacity`` (Misra-Gries merge step)."""
    if len(counts) <= capacity:
        return counts
    cut = np.partition(counts.to_numpy(), len(counts) - capacity - 1)[len(counts) - capacity - 1]
    reduced = counts - cut
    return reduced[reduced > 0]


def _cell_summaries(capacity: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            if len(batch):
                counts = batch.groupby(["cell_x", "cell_y"]).size()
                counts = summary.add(counts, fill_value=0).astype("int64") if len(summary) else counts
                summary = _misra_gries(counts, capacity)
        cells = np.array(summary.index.to_list(), dtype="int64").reshape(-1, 2)
        yield pd.DataFrame(
            {
                "cell_x": cells[:, 0],
                "cell_y": cells[:, 1],
                "event_count": summary.to_numpy(dtype="int64"),
            }
        )

    return summarise


def approx_heavy_cells(points: DataFrame, share: float = 0.002, cell_deg: float = HEAT_CELL_DEG) -> DataFrame:
    """Grid cells holding at least ``share`` of located events, in bounded memory.

    Each partition keeps a Misra-Gries summary of ``ceil(4 / share)``
    counters, so a task never holds more than that many cells whatever the
    data size. Summaries are summed by cell; the total undercount of any cell
    is at most ``N / (capacity + 1) <= share * N / 4``. A cell is reported
    when its summed estimate reaches ``share * N`` minus that bound, which
    reports every truly heavy cell and none below half the threshold; the
    estimate is centred by adding half the bound.
    """
    capacity = int(np.ceil(4 / share))
    cells = located(points).select(
        square_cell(F.col(X), cell_deg).alias("cell_x"), square_cell(F.col(Y), cell_deg).alias("cell_y")
    )
    summaries = cells.mapInPandas(_cell_summaries(capacity), "cell_x long, cell_y long, event_count long")
    merged = summaries.groupBy("cell_x", "cell_y").agg(F.sum("event_count").alias("est"))
    total = cells.count()
    bound = total / (capacity + 1)
    return (
        merged.where(F.col("est") >= share * total - bound)
        .select("cell_x", "cell_y", F.round(F.col("est") + F.lit(bound / 2)).cast("long").alias("event_count"))
    )


# ---------------------------------------------------------------- near-duplicate reports


def near_duplicate_events(
    ev: DataFrame, max_seconds: int = 600, max_metres: float = 50.0
) -> DataFrame:
    """Pairs of different keys with equal type, close in time and space.

    Candidate pairs come from an equi-join on (type, time bucket, 3-D cell):
    each event is placed on the unit sphere scaled to metres, and the chord
    between two events is never longer than their great-circle distance, so
    events within ``max_metres`` differ by at most that much on each axis.
    Cells twice that size in space and time let each event probe only the
    one neighbouring cell on its nearer side per axis (16 probes), and the
    exact haversine and time tests then filter the candidates. No pair
    outside neighbouring cells is ever formed.
    """
    from roadpulse.functions.geo import EARTH_RADIUS_M, haversine_metres

    cell_m = 2.0 * max_metres
    bucket_s = 2 * max_seconds
    lat, lon = F.radians(Y), F.radians(X)
    coords = {
        "t": F.unix_micros(DATE) / F.lit(1_000_000 * bucket_s),
        "cx": F.lit(EARTH_RADIUS_M) * F.cos(lat) * F.cos(lon) / F.lit(cell_m),
        "cy": F.lit(EARTH_RADIUS_M) * F.cos(lat) * F.sin(lon) / F.lit(cell_m),
        "cz": F.lit(EARTH_RADIUS_M) * F.sin(lat) / F.lit(cell_m),
    }
    base = ev.where(F.col(DATE).isNotNull() & F.col(TYPE).isNotNull() & F.col(X).isNotNull() & F.col(Y).isNotNull())
    scaled = base.select(KEY, TYPE, DATE, X, Y, *[v.alias(f"_{k}") for k, v in coords.items()])
    cells = scaled.select(
        "*", *[F.floor(F.col(f"_{k}")).cast("long").alias(k) for k in coords]
    )
    targets = cells.select(
        F.col(KEY).alias("key_b"), F.col(TYPE).alias("type_b"), F.col(DATE).alias("date_b"),
        F.col(X).alias("x_b"), F.col(Y).alias("y_b"), *[F.col(k).alias(f"{k}_b") for k in coords],
    )
    probes = cells
    for k in coords:
        nearer = F.col(k) + F.when(F.col(f"_{k}") - F.col(k) < 0.5, -1).otherwise(1)
        probes = probes.withColumn(f"{k}_p", F.explode(F.array(F.col(k), nearer)))
    joined = probes.join(
        targets,
        (F.col(TYPE) == F.col("type_b"))
        & (F.col(KEY) < F.col("key_b"))
        & (F.col("t_p") == F.col("t_b"))
        & (F.col("cx_p") == F.col("cx_b"))
        & (F.col("cy_p") == F.col("cy_b"))
        & (F.col("cz_p") == F.col("cz_b")),
    )
    micros = F.abs(F.unix_micros(DATE) - F.unix_micros("date_b"))
    metres = haversine_metres(F.col(Y), F.col(X), F.col("y_b"), F.col("x_b"))
    return (
        joined.select(
            F.col(KEY).alias("key_a"),
            "key_b",
            (micros / F.lit(1_000_000)).cast("long").alias("seconds_apart"),
            metres.alias("metres_apart"),
            micros.alias("_micros"),
        )
        .where((F.col("_micros") <= F.lit(max_seconds * 1_000_000)) & (F.col("metres_apart") <= F.lit(max_metres)))
        .drop("_micros")
    )


MAP_CENTER_SQL = (
    "SELECT avg(y) AS center_lat, avg(x) AS center_lon FROM event_snapshot WHERE x IS NOT NULL AND y IS NOT NULL "
    "HAVING count(*) > 0"
)
HEATMAP_GRID_SQL = (
    "SELECT CAST(floor(x / (1.0/64)) AS BIGINT) AS cell_x, CAST(floor(y / (1.0/64)) AS BIGINT) AS cell_y, "
    "CAST(count(*) AS BIGINT) AS event_count FROM event_snapshot WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY 1, 2"
)
MARKER_CLUSTERS_SQL = (
    "SELECT CAST(floor((x + 180) / 360 * (256 * 2048 / 80)) AS BIGINT) AS cell_x, "
    "CAST(floor((1 - ln(tan(pi() / 4 + radians(least(greatest(y, -85.05), 85.05)) / 2)) / pi()) / 2 * (256 * 2048 / 80)) AS BIGINT) AS cell_y, "
    "CAST(count(*) AS BIGINT) AS event_count, avg(y) AS center_lat, avg(x) AS center_lon "
    "FROM event_snapshot WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY 1, 2"
)
MARKER_CLUSTER_PYRAMID_SQL = (
    "WITH e AS (SELECT *, (x + 180) / 360 AS u, (1 - ln(tan(pi() / 4 + radians(least(greatest(y, -85.05), 85.05)) / 2)) / pi()) / 2 AS v "
    "FROM event_snapshot WHERE x IS NOT NULL AND y IS NOT NULL) "
    "SELECT CAST(z AS INTEGER) AS zoom, CAST(floor(u * (256 * (1 << z) / 80)) AS BIGINT) AS cell_x, CAST(floor(v * (256 * (1 << z) / 80)) AS BIGINT) AS cell_y, "
    "CAST(count(*) AS BIGINT) AS event_count, avg(y) AS center_lat, avg(x) AS center_lon, min(y) AS south, max(y) AS north, min(x) AS west, max(x) AS east, "
    "CASE WHEN count(*) = 1 THEN min(unique_identifier) END AS single_key FROM e, range(19) r(z) GROUP BY 1, 2, 3"
)
MARKER_LABELS_SQL = (
    "SELECT unique_identifier, y AS lat, x AS lon, '<b>' || coalesce(road_safety_occurrence_type, '') || '</b><br>' || "
    "coalesce(strftime(occurrence_date AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), '') AS popup_text "
    "FROM event_snapshot WHERE x IS NOT NULL AND y IS NOT NULL"
)
NEAR_DUPLICATE_EVENTS_SQL = (
    "WITH e AS (SELECT unique_identifier AS k, road_safety_occurrence_type AS t, epoch_us(occurrence_date) AS us, "
    "radians(y) AS la, radians(x) AS lo FROM event_snapshot WHERE occurrence_date IS NOT NULL "
    "AND road_safety_occurrence_type IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL), "
    "p AS (SELECT a.k AS key_a, b.k AS key_b, abs(a.us - b.us) AS dus, "
    "2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin((b.la - a.la) / 2), 2) + cos(a.la) * cos(b.la) * pow(sin((b.lo - a.lo) / 2), 2)))) AS m "
    "FROM e a JOIN e b ON a.t = b.t AND a.k < b.k AND abs(a.us - b.us) <= 600000000) "
    "SELECT key_a, key_b, CAST(dus // 1000000 AS BIGINT) AS seconds_apart, m AS metres_apart FROM p WHERE m <= 50"
)
