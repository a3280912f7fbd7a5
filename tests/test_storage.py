"""Table versions, GeoJSON landing files, CSV exchange, legacy export and catalog."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from roadpulse.operators import legacy
from roadpulse.plans import legacy as legacy_jobs
from roadpulse.plans import suites
from roadpulse.schema import EVENT_COLUMNS, EVENT_SCHEMA
from roadpulse.sources.csv import csv_export, legacy_csv_scan, read_events_csv
from roadpulse.sources.tables import events
from tests.oracle import assert_same


def same_rows(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


# ---------------------------------------------------------------- versioned table


def _event(key, month, municipality=None):
    return (key, dt.datetime(2024, month, 3), None, None, municipality, None, None, None, None, None)


# ---------------------------------------------------------------- landed GeoJSON


def _land(folder, name, body):
    path = os.path.join(folder, "landing", "20240105T060000Z", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(body if isinstance(body, str) else json.dumps(body))
    return path


def _feature(key, **extra):
    props = {"UniqueIdentifier": key, "occ_date": "2024-01-05", "municipality": "M1", "x": None, "y": None}
    props.update(extra)
    return {"type": "Feature", "id": 7, "properties": props, "geometry": {"type": "Point", "coordinates": [-79.5, 43.75]}}


@pytest.fixture()
def small_splits(spark):
    """Splits of 4 KB, so that small files are shared by several tasks."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for k in before:
        spark.conf.set(k, "4096")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def _compact(body):
    return json.dumps(body, separators=(",", ":"), ensure_ascii=False)


def test_stream_looks_up_many_landed_files_in_few_tasks(spark, scratch_dir):
    from roadpulse.streaming.ingest import landed_stream

    most = 4 * spark.sparkContext.defaultParallelism
    os.makedirs(f"{scratch_dir}/landing")
    for n in range(most + 40):
        with open(f"{scratch_dir}/landing/{n:04}.geojson", "w") as file:
            file.write('{"type":"FeatureCollection","features":[]}')
    seen = []
    writer = landed_stream(spark, f"{scratch_dir}/landing").writeStream.foreachBatch(lambda text, _: seen.append(text.count()))
    query = writer.option("checkpointLocation", f"{scratch_dir}/cp").trigger(availableNow=True).start()
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert seen == [most + 40]
    assert stages and max(stage.numTasks for stage in stages if stage) <= most


# ---------------------------------------------------------------- CSV and the legacy export


def test_csv_export_reads_back_to_the_same_rows(spark, sf001, scratch_dir):
    ev = events(spark, sf001)
    csv_export(ev, f"{scratch_dir}/csv")
    back = read_events_csv(spark, f"{scratch_dir}/csv")
    text = ["occurrence_detail", "location_code", "municipality", "involve_drug_or_alcohol", "road_safety_occurrence_type", "time_est"]
    blank_as_null = lambda df: df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in text else F.col(c) for c in EVENT_COLUMNS])
    same_rows(blank_as_null(back), blank_as_null(ev))


def test_csv_quotes_commas_quotes_line_breaks_and_blanks(spark, scratch_dir):
    # Made-up detail text with the characters CSV must quote.
    rows = [("K1", dt.datetime(2024, 1, 5, 1, 2, 3, 456789), 'a, "b"\nc', None, " Maplecross ", None, None, -79.123456789, 43.1, "01:02:03")]
    ev = spark.createDataFrame(rows, EVENT_SCHEMA)
    csv_export(ev, f"{scratch_dir}/csv")
    same_rows(read_events_csv(spark, f"{scratch_dir}/csv"), ev)


def test_legacy_headers_rename_idempotently(spark, scratch_dir):
    header = 'OBJECTID,Occurrence Date,UniqueIdentifier,Municipality,Extra Column\n1,2020-01-01,K1,M1,x\n2,01/02/2020,K1,M2,y\n3,,,M3,z\n'
    os.makedirs(f"{scratch_dir}/csv")
    with open(f"{scratch_dir}/csv/export.csv", "w") as handle:
        handle.write(header)
    raw = legacy_csv_scan(spark, f"{scratch_dir}/csv")
    once = legacy.migrate_legacy_columns(raw)
    assert once.columns == ["occurrence_date", "unique_identifier", "municipality", "Extra Column"]
    assert legacy.migrate_legacy_columns(once).columns == once.columns
    loaded = legacy.legacy_events(raw).collect()
    assert [(r.unique_identifier, r.municipality, r.occurrence_date) for r in loaded] == [("K1", "M2", None)]


CASES = [
    (legacy_jobs.legacy_duplicate_rows, legacy.LEGACY_DUPLICATE_ROWS_SQL),
    (legacy_jobs.legacy_snapshot_diff, legacy.LEGACY_SNAPSHOT_DIFF_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_legacy_job_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_legacy_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_catalog_profile_lists_every_column_with_exact_counts(spark, sf001):
    rows = legacy_jobs.catalog_profile(spark, sf001).collect()
    tables = {r.table_name for r in rows}
    assert tables == {"event_snapshot", "feed_features", "feed_responses", "legacy_history"}
    ev = [r for r in rows if r.table_name == "event_snapshot"]
    assert [r.column_name for r in ev] == EVENT_COLUMNS
    assert {r.row_count for r in ev} == {events(spark, sf001).count()}
    geometry = [r for r in rows if r.table_name == "feed_features" and r.column_name == "geometry"][0]
    assert geometry.data_type == "struct<type:string,coordinates:string>" and geometry.is_nullable == "YES"
    assert [(r.table_name, r.ordinal_position) for r in rows] == sorted((r.table_name, r.ordinal_position) for r in rows)


def test_suites_write_every_output(spark, sf0001, scratch_dir):
    summary = {r.output: r.rows for r in suites.report_suite(spark, sf0001, f"{scratch_dir}/reports").collect()}
    assert summary["total_events"] == 1 and summary["municipality_share"] > 0
    assert len(summary) == len(suites.analysis_reports(events(spark, sf0001)))
    board = {r.output: r.rows for r in suites.dashboard_refresh(spark, sf0001, f"{scratch_dir}/board").collect()}
    assert board["row_browser"] == min(1000, events(spark, sf0001).count()) and board["map_center"] == 1


def test_ordered_preview_takes_the_first_rows(spark, sf001):
    from roadpulse.operators.reports import preview_rows

    ev = events(spark, sf001)
    got = [r.unique_identifier for r in preview_rows(ev, 5, order_by=["unique_identifier"]).collect()]
    assert got == sorted(r.unique_identifier for r in ev.select("unique_identifier").collect())[:5]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_from_the_count_cube_equal_reports_from_events(spark, folder):
    from roadpulse.operators.reports import count_cube

    root = os.environ["TEST_DATA_DIR"]
    if not os.path.isdir(os.path.join(root, folder)):
        pytest.skip("folder absent")
    ev = events(spark, os.path.join(root, folder))
    cube = count_cube(ev).cache()
    direct = suites.analysis_reports(ev)
    derived = suites.analysis_reports(ev, cube)
    for name in direct:
        same_rows(derived[name], direct[name])
    board_direct = suites.dashboard_tables(ev)
    board_derived = suites.dashboard_tables(ev, cube=cube)
    for name in board_direct:
        same_rows(board_derived[name], board_direct[name])
    assert cube.count() < ev.count()


def test_command_line_runs_a_job_into_parquet(spark, sf0001, scratch_dir):
    from roadpulse.__main__ import jobs, main
    from roadpulse.plans.reports import municipality_share

    assert {"municipality_share", "report_suite", "hotspot_regions", "merge_by_key"} <= set(jobs())
    assert main(["municipality_share", sf0001, f"{scratch_dir}/out"]) == 0
    same_rows(spark.read.parquet(f"{scratch_dir}/out"), municipality_share(spark, sf0001))
