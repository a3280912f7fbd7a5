"""Report jobs against their DuckDB statements, plus order and edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadpulse.operators import quality, reports
from roadpulse.plans import reports as jobs
from roadpulse.schema import EVENT_SCHEMA
from tests.oracle import assert_same

CASES = [
    (jobs.total_events, reports.TOTAL_EVENTS_SQL, False),
    (jobs.date_range, reports.DATE_RANGE_SQL, False),
    (jobs.municipality_count, reports.MUNICIPALITY_COUNT_SQL, False),
    (jobs.overview_metrics, reports.OVERVIEW_METRICS_SQL, False),
    (jobs.type_counts, reports.TYPE_COUNTS_SQL, True),
    (jobs.substance_counts, reports.SUBSTANCE_COUNTS_SQL, False),
    (jobs.accidents_by_municipality, reports.ACCIDENTS_BY_MUNICIPALITY_SQL, True),
    (jobs.accidents_by_location, reports.ACCIDENTS_BY_LOCATION_SQL, True),
    (jobs.accidents_by_type, reports.ACCIDENTS_BY_TYPE_SQL, True),
    (jobs.accidents_by_substance, reports.ACCIDENTS_BY_SUBSTANCE_SQL, True),
    (jobs.municipality_share, reports.MUNICIPALITY_SHARE_SQL, True),
    (jobs.type_share, reports.TYPE_SHARE_SQL, True),
    (jobs.location_share, reports.LOCATION_SHARE_SQL, True),
    (jobs.substance_share, reports.SUBSTANCE_SHARE_SQL, True),
    (jobs.daily_counts, reports.DAILY_COUNTS_SQL, True),
    (jobs.hourly_counts, reports.HOURLY_COUNTS_SQL, True),
    (jobs.weekday_counts, reports.WEEKDAY_COUNTS_SQL, True),
    (jobs.weekday_counts_padded, reports.WEEKDAY_COUNTS_PADDED_SQL, True),
    (jobs.hour_weekday_matrix, reports.HOUR_WEEKDAY_MATRIX_SQL, False),
    (jobs.type_by_substance, reports.TYPE_BY_SUBSTANCE_SQL, True),
    (jobs.top_municipality_types, reports.TOP_MUNICIPALITY_TYPES_SQL, True),
    (jobs.recent_events, reports.RECENT_EVENTS_SQL, True),
    (jobs.browse_events, reports.BROWSE_EVENTS_SQL, True),
    (jobs.lookback_filter, reports.LOOKBACK_FILTER_SQL, False),
    (jobs.completeness, quality.COMPLETENESS_SQL, False),
    (jobs.incomplete_rows, quality.INCOMPLETE_ROWS_SQL, False),
    (jobs.distinct_values, quality.DISTINCT_VALUES_SQL, False),
    (jobs.filter_options, quality.FILTER_OPTIONS_SQL, True),
    (jobs.events_view_query, jobs.EVENTS_VIEW_QUERY_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf001, job, sql, ordered):
    assert_same(job(spark, sf001), sf001, sql, ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd, job, sql, ordered):
    assert_same(job(spark, odd), odd, sql, ordered)


def _events(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_empty_table_gives_zero_counts_and_null_dates(spark):
    ev = _events(spark, [])
    assert reports.total_events(ev).collect()[0][0] == 0
    assert tuple(reports.date_range(ev).collect()[0]) == (None, None, None)
    assert tuple(quality.completeness(ev).collect()[0]) == (0,) * 7
    assert reports.municipality_share(ev).count() == 0


def test_share_rounds_exact_halves_up(spark):
    # 201 of 20,000 is exactly 1.005 percent: doubles give 1.0, the exact rule 1.01;
    # the other 19,799 are exactly 98.995 percent, which also rounds up.
    rows = [(f"K{i}", None, None, None, "A" if i < 201 else "B", None, None, None, None, None) for i in range(20000)]
    got = {r[0]: r[2] for r in reports.municipality_share(_events(spark, rows)).collect()}
    assert got == {"A": 1.01, "B": 99.0}


def test_hour_comes_from_estimated_time_not_from_the_date(spark):
    ts = dt.datetime(2024, 1, 5, 13, 0, 0)
    rows = [("K1", ts, None, None, None, None, None, None, None, "08:05:00")]
    assert [tuple(r) for r in reports.hourly_counts(_events(spark, rows)).collect()] == [(8, 1)]


def test_padded_weekday_names_and_null_group_last(spark):
    rows = [
        ("K1", dt.datetime(2024, 1, 7, 12), None, None, None, None, None, None, None, None),  # Sunday
        ("K2", dt.datetime(2024, 1, 10, 12), None, None, None, None, None, None, None, None),  # Wednesday
        ("K3", None, None, None, None, None, None, None, None, None),
    ]
    got = [tuple(r) for r in reports.weekday_counts_padded(_events(spark, rows)).collect()]
    assert got == [("Sunday   ", 0, 1), ("Wednesday", 3, 1), (None, None, 1)]


def test_browse_puts_undated_rows_first(spark):
    rows = [
        ("B", dt.datetime(2024, 1, 7), None, None, None, None, None, None, None, None),
        ("A", None, None, None, None, None, None, None, None, None),
        ("C", dt.datetime(2024, 1, 8), None, None, None, None, None, None, None, None),
    ]
    assert [r[0] for r in reports.browse_events(_events(spark, rows), n=3).collect()] == ["A", "C", "B"]


def test_lookback_keeps_six_calendar_dates_and_drops_undated(spark):
    rows = [
        (f"K{d}", dt.datetime(2024, 1, d, 23, 59), None, None, None, None, None, None, None, None)
        for d in range(20, 31)
    ] + [("KN", None, None, None, None, None, None, None, None, None)]
    got = reports.lookback_filter(_events(spark, rows), as_of="2024-01-30", days=5)
    assert sorted(r[0] for r in got.collect()) == [f"K{d}" for d in range(25, 31)]


def test_preview_returns_distinct_stored_rows(spark, sf001):
    ev = jobs.preview_rows(spark, sf001)
    rows = ev.collect()
    assert len(rows) == 10 and len({r[0] for r in rows}) == 10


def test_report_plans_evaluate_no_python(spark, sf001):
    for job, _, _ in CASES:
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert not any(node in plan for node in ("Python", "ArrowEval", "MapInPandas")), job.__name__


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = jobs.type_counts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<road_safety_occurrence_type:string>" in plan
    assert "PushedFilters: [IsNotNull(road_safety_occurrence_type)]" in plan


def test_group_counts_sum_to_rows(spark, sf001):
    ev = jobs.accidents_by_type(spark, sf001)
    assert ev.agg(F.sum("num_accidents")).collect()[0][0] == jobs.total_events(spark, sf001).collect()[0][0]


def test_lookback_cutoff_reaches_the_parquet_scan(spark, sf001):
    plan = jobs.lookback_filter(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(occurrence_date,2023-11-25 00:00:00.0)" in plan.replace("'", "")
