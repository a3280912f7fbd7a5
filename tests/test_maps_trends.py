"""Map layers, trends and estimates against DuckDB, brute force and their bounds."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from roadpulse.operators import geo, quality, trends
from roadpulse.plans import maps, trends as trend_jobs
from roadpulse.schema import EVENT_SCHEMA
from roadpulse.sources.tables import events
from tests.oracle import assert_same, duck_rows

CASES = [
    (maps.marker_labels, geo.MARKER_LABELS_SQL),
    (maps.map_center, geo.MAP_CENTER_SQL),
    (maps.heatmap_grid, geo.HEATMAP_GRID_SQL),
    (maps.marker_clusters, geo.MARKER_CLUSTERS_SQL),
    (maps.near_duplicate_events, geo.NEAR_DUPLICATE_EVENTS_SQL),
    (trend_jobs.municipality_daily_trend, trends.MUNICIPALITY_DAILY_TREND_SQL),
    (trend_jobs.weekday_anomaly_days, trends.WEEKDAY_ANOMALY_DAYS_SQL),
    (trend_jobs.municipality_name_variants, quality.MUNICIPALITY_NAME_VARIANTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_layer_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_layer_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_map_points_are_distinct_located_events_under_the_cap(spark, sf001):
    pts = maps.map_points(spark, sf001)
    located = geo.located(events(spark, sf001)).count()
    assert pts.count() == min(2000, located)
    assert pts.where(F.col("x").isNull() | F.col("y").isNull()).count() == 0


def test_map_point_filters_match_apostrophes_literally(spark):
    rows = [
        ("K1", None, None, None, "Saint-Jean d'Arc", None, "Collision", 1.0, 2.0, None),
        ("K2", None, None, None, "Other", None, "Collision", 1.0, 2.0, None),
    ]
    ev = spark.createDataFrame(rows, EVENT_SCHEMA)
    assert geo.map_points(ev, municipality="Saint-Jean d'Arc").count() == 1
    assert geo.map_points(ev, event_type="Collision", limit=None).count() == 2


def test_grid_counts_sum_to_located_events(spark, sf001):
    located = geo.located(events(spark, sf001)).count()
    for job in (maps.heatmap_grid, maps.marker_clusters):
        assert job(spark, sf001).agg(F.sum("event_count")).collect()[0][0] == located


def _brute_force_regions(cells, min_events=25):
    dense = {c for c, n in cells.items() if n >= min_events}
    seen, regions = set(), []
    for c in sorted(dense):
        if c in seen:
            continue
        stack, comp = [c], []
        seen.add(c)
        while stack:
            cx, cy = stack.pop()
            comp.append((cx, cy))
            for dx in (-1, 0, 1):
                for dy in (-1, 0, 1):
                    nb = (cx + dx, cy + dy)
                    if nb in dense and nb not in seen:
                        seen.add(nb)
                        stack.append(nb)
        regions.append((min(comp), len(comp), sum(cells[p] for p in comp)))
    return sorted((a[0], a[1], n, e) for a, n, e in regions)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_hotspot_regions_equal_brute_force_components(spark, folder):
    import os

    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    cells = {(r.cell_x, r.cell_y): r.event_count for r in maps.heatmap_grid(spark, d).collect()}
    got = sorted(tuple(r) for r in maps.hotspot_regions(spark, d).collect())
    assert got == _brute_force_regions(cells)


def test_hotspot_regions_join_diagonal_neighbours(spark):
    # Made-up points: a diagonal chain of three dense cells and one isolated dense cell.
    cell = 1 / 64
    rows = []
    for i, (cx, cy) in enumerate([(0, 0), (1, 1), (2, 2), (10, 0)]):
        for j in range(25):
            rows.append((f"K{i}-{j}", None, None, None, None, None, None, (cx + 0.5) * cell, (cy + 0.5) * cell, None))
    ev = spark.createDataFrame(rows, EVENT_SCHEMA)
    got = sorted(tuple(r) for r in geo.hotspot_regions(ev).collect())
    assert got == [(0, 0, 3, 75), (10, 0, 1, 25)]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_heavy_cells_meet_their_error_bounds(spark, folder):
    import os

    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    exact = {(r.cell_x, r.cell_y): r.event_count for r in maps.heatmap_grid(spark, d).collect()}
    n = sum(exact.values())
    phi = 0.002
    got = {(r.cell_x, r.cell_y): r.event_count for r in maps.approx_heavy_cells(spark, d).collect()}
    for c, true in exact.items():
        if true >= phi * n:
            assert c in got
    for c, est in got.items():
        assert exact.get(c, 0) >= phi * n / 2
        assert abs(est - exact[c]) <= phi * n / 2


def test_heavy_cells_bound_holds_with_tiny_summaries(spark, sf001):
    exact = {(r.cell_x, r.cell_y): r.event_count for r in maps.heatmap_grid(spark, sf001).collect()}
    n = sum(exact.values())
    got = {(r.cell_x, r.cell_y): r.event_count for r in geo.approx_heavy_cells(events(spark, sf001), share=0.05).collect()}
    for c, true in exact.items():
        if true >= 0.05 * n:
            assert c in got
    for c, est in got.items():
        assert abs(est - exact[c]) <= 0.05 * n / 2


def test_near_duplicates_found_across_cell_edges(spark):
    # Made-up reports: pairs straddling grid cells in time and space, and pairs just outside the limits.
    base = dt.datetime(2024, 1, 5, 12, 0, 0)
    metre = 1 / 111_195
    rows = [
        ("A", base, None, None, None, None, "Collision", -79.5, 43.7, None),
        ("B", base + dt.timedelta(seconds=599), None, None, None, None, "Collision", -79.5, 43.7 + 49 * metre, None),
        ("C", base + dt.timedelta(seconds=601), None, None, None, None, "Collision", -79.5, 43.7, None),
        ("D", base, None, None, None, None, "Collision", -79.5, 43.7 + 51 * metre, None),
        ("E", base, None, None, None, None, "Other", -79.5, 43.7, None),
    ]
    got = sorted((r.key_a, r.key_b, r.seconds_apart) for r in geo.near_duplicate_events(spark.createDataFrame(rows, EVENT_SCHEMA)).collect())
    assert got == [("A", "B", 599), ("B", "C", 2), ("B", "D", 599)]


def test_trend_average_counts_days_before_the_first_as_zero(spark):
    rows = [("K1", dt.datetime(2024, 1, 1, 10), None, None, "M", None, None, None, None, None),
            ("K2", dt.datetime(2024, 1, 3, 10), None, None, "M", None, None, None, None, None)]
    got = [tuple(r) for r in trends.municipality_daily_trend(spark.createDataFrame(rows, EVENT_SCHEMA)).orderBy("event_date").collect()]
    assert [(r[2], round(r[3], 6)) for r in got] == [(1, round(1 / 7, 6)), (0, round(1 / 7, 6)), (1, round(2 / 7, 6))]


def test_forecast_covers_two_weeks_per_municipality(spark, sf001):
    fc = trend_jobs.daily_count_forecast(spark, sf001)
    per = fc.groupBy("municipality").agg(F.count(F.lit(1)).alias("n"), F.min("predicted_count").alias("lo")).collect()
    assert per and all(r.n == 14 and r.lo >= 0 for r in per)
    assert fc.select("municipality").distinct().count() == events(spark, sf001).where("municipality IS NOT NULL AND occurrence_date IS NOT NULL").select("municipality").distinct().count()


def test_kmeans_clusters_partition_located_events(spark, sf001):
    clusters = trend_jobs.hotspot_kmeans(spark, sf001).collect()
    assert len(clusters) == 8
    assert sum(r.events for r in clusters) == geo.located(events(spark, sf001)).count()


def test_substance_model_learns_a_planted_relation_on_held_out_rows(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from roadpulse.operators import models

    # Made-up events: night hours are mostly involved, day hours rarely, whatever the
    # municipality; a few rows carry nulls and blank text.
    rows = []
    for i in range(3000):
        night = i % 3 == 0
        hour = 2 if night else 14
        place = "North" if i % 2 == 0 else "South"
        involved = (night and i % 10 != 0) or (not night and i % 23 == 0)
        substance = None if i % 97 == 0 else ("alcohol" if involved else "neither")
        rows.append((f"K{i:05d}", dt.datetime(2024, 1, 1 + i % 28, hour), None, None,
                     "" if i % 211 == 0 else place, substance, None if i % 89 == 0 else "Collision",
                     None, None, f"{hour:02d}:05:00"))
    ev = spark.createDataFrame(rows, EVENT_SCHEMA)
    train, test = ev.randomSplit([0.7, 0.3], seed=3)
    scored = models.substance_involvement_model(test, train=train).where("known_involvement IS NOT NULL")
    auc = BinaryClassificationEvaluator(rawPredictionCol="involvement_probability", labelCol="known_involvement").evaluate(
        scored.withColumn("known_involvement", F.col("known_involvement").cast("double"))
    )
    assert auc > 0.9


def test_substance_model_is_calibrated_on_the_stored_table(spark, sf001):
    from roadpulse.operators import models

    ev = events(spark, sf001)
    scored = models.substance_involvement_model(ev)
    assert scored.count() == ev.count()
    row = scored.where("known_involvement IS NOT NULL").agg(
        F.avg("involvement_probability").alias("p"), F.avg("known_involvement").alias("rate")
    ).collect()[0]
    assert abs(row.p - row.rate) < 0.01


def test_weekly_trend_equals_brute_force(spark, sf001):
    from collections import Counter

    ev = events(spark, sf001)
    rows = ev.where("municipality IS NOT NULL AND road_safety_occurrence_type IS NOT NULL AND occurrence_date IS NOT NULL").collect()
    weekly = Counter()
    for r in rows:
        day = r.occurrence_date.date()
        weekly[(r.municipality, r.road_safety_occurrence_type, day - dt.timedelta(days=day.weekday()))] += 1
    expected = {
        (m, t, w): (weekly.get((m, t, w), 0), weekly.get((m, t, w - dt.timedelta(weeks=52)), 0))
        for m, t, w in {*weekly, *((m, t, w + dt.timedelta(weeks=52)) for m, t, w in weekly)}
        if w <= max(w for _, _, w in weekly)
    }
    got = {(r.municipality, r.road_safety_occurrence_type, r.week_start): (r.event_count, r.prior_year_count)
           for r in trend_jobs.municipality_type_trend(spark, sf001).collect()}
    assert got == expected
    assert any(prior > 0 for _, prior in got.values())
    assert any(n == 0 for n, _ in got.values())


def test_only_the_two_python_steps_use_python(spark, sf001):
    python_jobs = {"municipality_name_variants", "approx_heavy_cells"}
    jobs_to_check = [maps.map_points, maps.marker_labels, maps.map_center, maps.heatmap_grid, maps.marker_clusters,
                     maps.near_duplicate_events, maps.approx_heavy_cells, trend_jobs.municipality_daily_trend,
                     trend_jobs.weekday_anomaly_days, trend_jobs.daily_count_forecast,
                     trend_jobs.municipality_name_variants, trend_jobs.approx_distinct_keys_per_day,
                     trend_jobs.approx_delay_quantiles, trend_jobs.municipality_type_trend]
    for job in jobs_to_check:
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        uses_python = any(node in plan for node in ("Python", "ArrowEval", "MapInPandas"))
        assert uses_python == (job.__name__ in python_jobs), job.__name__


def test_forecast_equals_brute_force_weighted_means(spark, sf001):
    from collections import Counter

    rows = events(spark, sf001).where("municipality IS NOT NULL AND occurrence_date IS NOT NULL").collect()
    daily = Counter((r.municipality, r.occurrence_date.date()) for r in rows)
    end = max(d for _, d in daily)
    expected = {}
    for m in {m for m, _ in daily}:
        first = min(d for name, d in daily if name == m)
        for step in range(1, 15):
            day = end + dt.timedelta(days=step)
            same = [d for d in (end - dt.timedelta(days=i) for i in range((end - first).days + 1)) if d.weekday() == day.weekday()]
            weights = [0.5 ** (i / 8) for i in range(len(same))]
            total = sum(w * daily.get((m, d), 0) for w, d in zip(weights, same))
            expected[(m, day)] = (total / sum(weights) if same else 0, len(same))
    got = {(r.municipality, r.forecast_date): (r.predicted_count, r.history_days) for r in trend_jobs.daily_count_forecast(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[k][0] - expected[k][0]) < 1e-9 and got[k][1] == expected[k][1] for k in expected)


def test_a_municipality_silent_for_a_year_is_forecast_from_the_common_end(spark):
    from roadpulse.operators.trends import daily_count_forecast

    rows = [("quiet", dt.datetime(2023, 1, 2)), ("busy", dt.datetime(2024, 1, 1))]
    ev = spark.createDataFrame(rows, "municipality string, occurrence_date timestamp")
    got = {(r.municipality, r.forecast_date): r.predicted_count for r in daily_count_forecast(ev).collect()}
    assert {d for _, d in got} == {dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(1, 15)}
    assert 0 < got["quiet", dt.date(2024, 1, 8)] < 0.01 and got["busy", dt.date(2024, 1, 8)] == 1


def test_a_long_line_of_cells_is_one_region(spark):
    from roadpulse.operators.geo import hotspot_regions

    cells = [(-70 + i / 64, 45.0) for i in range(50)] + [(-60.0, 40.0)]
    points = spark.createDataFrame([c for c in cells for _ in range(3)], "x double, y double")
    got = sorted((r.n_cells, r.event_count) for r in hotspot_regions(points, min_events=3).collect())
    assert got == [(1, 3), (50, 150)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cluster_pyramid_matches_sql(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(path):
        pytest.skip("folder absent")
    rows = duck_rows(path, geo.MARKER_CLUSTER_PYRAMID_SQL)
    expected = {r[:3]: r[3:] for r in rows}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in maps.marker_cluster_pyramid(spark, path).collect()}
    assert got.keys() == expected.keys()
    for cell, (count, lat, lon, *rest) in got.items():  # means of equal sums may differ in their last digit
        assert [count, *rest] == [expected[cell][0], *expected[cell][3:]] and (lat, lon) == pytest.approx(expected[cell][1:3])


def test_cluster_levels_sum_up(spark, sf001):
    pyramid = maps.marker_cluster_pyramid(spark, sf001).cache()
    located = geo.located(maps.events(spark, sf001)).count()
    assert {(r.zoom, r.n) for r in pyramid.groupBy("zoom").agg(F.sum("event_count").alias("n")).collect()} == {(z, located) for z in range(19)}
    cells = {(r.zoom, r.cell_x, r.cell_y): r for r in pyramid.collect()}
    below = {}
    for (zoom, x, y), r in cells.items():
        below.setdefault((zoom - 1, x >> 1, y >> 1), []).append(r)
    for cell, r in cells.items():
        if cell[0] < 18:
            inner = below[cell]
            assert r.event_count == sum(i.event_count for i in inner) and (r.south, r.east) == (min(i.south for i in inner), max(i.east for i in inner))
        assert (r.single_key is None) == (r.event_count > 1)
    at_11 = {(r.cell_x, r.cell_y): r.event_count for r in maps.marker_clusters(spark, sf001).collect()}
    assert at_11 == {(x, y): r.event_count for (zoom, x, y), r in cells.items() if zoom == 11}
