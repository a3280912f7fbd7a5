"""Versions, late revisions, yearly totals, incidents, filled gaps and filterable maps against plain SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadpulse.operators import geo, history, incidents, map_filters
from roadpulse.plans import history as history_jobs
from roadpulse.plans import maps as map_jobs
from roadpulse.schema import EVENT_SCHEMA
from roadpulse.sources.tables import events
from tests.oracle import assert_same

CASES = [
    (history_jobs.event_version_timeline, history.EVENT_VERSION_TIMELINE_SQL),
    (history_jobs.late_revision_days, history.LATE_REVISION_DAYS_SQL),
    (history_jobs.yearly_safety_report, history.YEARLY_SAFETY_REPORT_SQL),
    (map_jobs.filtered_map_layers, map_filters.FILTERED_HEAT_LAYER_SQL),
    (map_jobs.incident_groups, incidents.INCIDENT_GROUPS_SQL),
]


@pytest.mark.parametrize(("job", "sql"), CASES, ids=[job.__name__ for job, _ in CASES])
def test_agrees_with_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_gap_fill_agrees_with_every_distance(spark, sf001):
    got = map_jobs.municipality_gap_fill(spark, sf001).withColumn("metres_apart", F.round("metres_apart", 4))
    assert_same(got, sf001, f"SELECT * REPLACE (round(metres_apart, 4) AS metres_apart) FROM ({incidents.MUNICIPALITY_GAPS_SQL})")


def _event(key, x, y, municipality=None, date="2024-01-01 00:00:00"):
    return {"unique_identifier": key, "x": x, "y": y, "municipality": municipality, "date": date}


def _events(spark, rows):
    made = spark.createDataFrame(rows, "unique_identifier string, x double, y double, municipality string, date string")
    made = made.withColumn("occurrence_date", F.to_timestamp("date")).withColumn("road_safety_occurrence_type", F.lit("Collision"))
    absent = [f.name for f in EVENT_SCHEMA if f.name not in made.columns]
    return made.withColumns({name: F.lit(None).cast("string") for name in absent}).select(*EVENT_SCHEMA.names)


def test_gaps_cross_the_date_line_and_oceans(spark):
    ev = _events(spark, [
        _event("a", 179.99, 10.0), _event("b", -179.99, 10.0, "East"), _event("c", 170.0, 10.0, "West"),
        _event("d", 20.0, -80.0), _event("e", 20.0, 10.0, "  "), _event("f", 200.0, 10.0),
        _event("g", -179.99, 10.0, "Later key"),
    ])
    found = {r.unique_identifier: (r.municipality, r.donor_key) for r in incidents.municipality_gaps(ev).collect()}
    assert found["a"] == ("East", "b")
    assert set(found) == {"a", "d"} and found["d"][0] is not None
    alone = incidents.municipality_gaps(ev.where("municipality IS NULL")).collect()
    assert {r.unique_identifier: r.donor_key for r in alone} == {"a": None, "d": None}


def test_a_chain_of_reports_is_one_incident(spark):
    chain = [_event(f"k{i:02d}", -79.0, 44.0, date=f"2024-01-01 0{i // 6}:{i % 6}0:00") for i in range(30)]
    ev = _events(spark, chain + [_event("copy", -79.0, 44.0), _event("far", -70.0, 44.0), _event("none", None, None)])
    got = {r.unique_identifier: (r.incident_key, r.reports) for r in incidents.incident_groups(ev).collect()}
    assert got["k29"] == ("copy", 31) and got["k00"] == ("copy", 31)
    assert got["far"] == ("far", 1) and got["none"] == ("none", 1)


def test_a_choice_gives_the_centre_of_its_events(spark, sf001):
    ev = events(spark, sf001)
    place = geo.located(ev).where("municipality IS NOT NULL").groupBy("municipality").count().orderBy(F.desc("count")).first()
    cells = map_filters.filtered_heat_layer(ev).where(
        (F.col("municipality_choice") == place["municipality"]) & (F.col("type_choice") == map_filters.ALL)
    )
    got = cells.agg(F.sum("sum_lat") / F.sum("event_count"), F.sum("sum_lon") / F.sum("event_count"), F.sum("event_count")).first()
    want = geo.map_center(ev.where(F.col("municipality") == place["municipality"])).first()
    assert got[0] == pytest.approx(want[0]) and got[1] == pytest.approx(want[1]) and got[2] == place["count"]


def test_monthly_replay_keeps_three_versions(spark, sf0001):
    left = history_jobs.table_version_expiry(spark, sf0001).orderBy("version_no").collect()
    assert len(left) == 3 and [r.version_no for r in left] == list(range(left[0].version_no, left[0].version_no + 3))
    assert all(r.batch_month.day == 1 for r in left)
    assert left[0].row_count <= left[1].row_count <= left[2].row_count
