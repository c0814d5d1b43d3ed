"""Plan checks: models stay in the JVM, filters reach the scan, nothing is a Cartesian product."""

from __future__ import annotations

import re

import pytest

from conftest import table_folder
from transitlake import jobs
from transitlake.operators import staging
from transitlake.plans import cleaning, connections, history, marts, refresh, timetable
from transitlake.plans.publish import Warehouse
from transitlake.sources.tables import read_archives, read_raw

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
CARTESIAN = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def mart_frames(spark, folder):
    r = staging.stg_routes(read_raw(spark, folder, "routes"))
    s = staging.stg_stops(read_raw(spark, folder, "stops"))
    t = staging.stg_trips(read_raw(spark, folder, "trips"))
    st = staging.stg_stop_times(read_raw(spark, folder, "stop_times"))
    return {
        "fct_trip_stops": marts.fct_trip_stops(r, s, t, st),
        "fct_stops_per_route": marts.fct_stops_per_route(r, t, st),
        "fct_busiest_routes": marts.fct_busiest_routes(r, t, st),
        "fct_stop_popularity": marts.fct_stop_popularity(s, st, t),
        "fct_direction_analysis": marts.fct_direction_analysis(t, r, st),
        "fct_route_type_summary": marts.fct_route_type_summary(r),
        "orphan_report": jobs.orphan_report(spark, folder),
        "expectation_suites": jobs.expectation_suites(spark, folder),
    }


@pytest.mark.parametrize("name", ["fct_trip_stops", "fct_stops_per_route", "fct_busiest_routes",
                                  "fct_stop_popularity", "fct_direction_analysis", "fct_route_type_summary",
                                  "orphan_report", "expectation_suites"])
def test_model_plans_stay_in_jvm(spark, name):
    text = plan_text(mart_frames(spark, table_folder("sf0.001"))[name])
    assert not any(node in text for node in PYTHON_NODES), text
    assert not any(node in text for node in CARTESIAN), text


def test_key_filters_reach_the_scan(spark):
    df = staging.stg_stop_times(read_raw(spark, table_folder("sf0.001"), "stop_times")).select("trip_id")
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(trip_id), IsNotNull(stop_id)]" in text
    assert "ReadSchema: struct<trip_id:string,stop_id:string>" in text


@pytest.mark.parametrize("name", ["fct_busiest_routes", "fct_stops_per_route", "fct_stop_popularity",
                                  "fct_direction_analysis"])
def test_fact_marts_have_no_expand(spark, name):
    text = plan_text(mart_frames(spark, table_folder("sf0.001"))[name])
    assert "Expand" not in text


def test_marts_share_one_join_of_stop_times_to_trips(spark):
    r, s, t, st = (stage(read_raw(spark, table_folder("sf0.001"), table)) for table, stage in refresh.STAGING_MODELS.values())
    built = refresh.build_marts(dict(zip(refresh.STAGING_MODELS, (r, s, t, st))))
    calls = "ReadSchema: struct<trip_id:string,stop_id:string>"
    for name in ("fct_busiest_routes", "fct_stop_popularity", "fct_direction_analysis"):
        assert calls not in plan_text(built[name]), name
    # Trips are counted from the stop times' distinct trip ids, which are combined right after the scan.
    lines = plan_text(built["fct_stops_per_route"]).splitlines()
    scans = [i for i, line in enumerate(lines) if calls in line]
    assert len(scans) == 1
    above = [line for line in lines[: scans[0]] if "Aggregate" in line or "Exchange" in line]
    assert "HashAggregate(keys=[trip_id" in above[-1]


def test_rollup_copies_ids_for_each_subset_of_the_line_only(spark):
    """The hours of an id travel together, so subtotals with and without them need no copies of their own."""
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        text = plan_text(jobs.service_rollup(spark, table_folder("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    copies = [line.split("Expand [", 1)[1].split("]], [")[0].count("], [") + 1 for line in text.splitlines() if "Expand [" in line]
    assert copies == [8]


@pytest.fixture()
def no_broadcasts(spark):
    """Plans as for tables of which none is small enough to send to every task."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def staged(spark, folder):
    return (staging.stg_trips(read_raw(spark, table_folder(folder), "trips")),
            staging.stg_stop_times(read_raw(spark, table_folder(folder), "stop_times")))


def test_connections_deal_out_the_calls_twice(spark, no_broadcasts):
    text = plan_text(connections.connections(*staged(spark, "sf0.001")))
    # By trip, by stop and span, and the counts by stop and route; the other two belong to the trips.
    assert text.count("arrival_time:string") == 1
    assert text.count("Exchange hashpartitioning") <= 5


def test_steps_of_a_journey_do_not_shuffle_the_calls(spark, no_broadcasts, monkeypatch):
    t, st = staged(spark, "sf0.001")
    steps, checkpoint = [], type(st).checkpoint
    monkeypatch.setattr(type(st), "checkpoint", lambda df, *args: steps.append(plan_text(df)) or checkpoint(df, *args))
    timetable.earliest_arrivals(t, st)
    assert len(steps) > 1
    # The first step looks up one stop only, the origin.
    for text in steps[1:]:
        assert text.count("Bucketed: true") == 2 and "arrival_time" not in text


def test_cleaning_deals_out_the_stop_times_once(spark, scratch):
    raw = read_raw(spark, table_folder("sf0.001"), "stop_times")
    lost = {}
    for column in cleaning.REFERENCES["stop_times"]:
        raw.select(column).limit(1).write.parquet(f"{scratch}/{column}")
        lost[column] = spark.read.parquet(f"{scratch}/{column}")
    assert plan_text(cleaning.judged_rows(raw, "stop_times", lost)).count("Exchange hashpartitioning") == 1


def test_rows_of_versions_are_stored_by_tasks_of_bounded_size(spark, no_broadcasts, scratch, monkeypatch):
    monkeypatch.setattr("transitlake.session.ROWS_PER_TASK", 100)
    warehouse = Warehouse(spark, f"{scratch}/wh")
    history.timetable_history(spark, read_archives(spark, table_folder("sf0.001")), warehouse, f"{scratch}/s")
    rows = warehouse.read_table(history.VERSION_ROWS)
    assert len(rows.inputFiles()) > rows.count() / 200


def test_marts_join_stop_times_to_trips_by_tasks_of_bounded_size(spark, no_broadcasts, monkeypatch):
    monkeypatch.setattr("transitlake.session.ROWS_PER_TASK", 100)
    st = spark.range(5000).selectExpr("string(id div 10) AS trip_id", "string(id % 7) AS stop_id")
    t = spark.range(500).selectExpr(
        "string(id) AS trip_id", "string(id % 5) AS route_id", "'0' AS direction_id", "'Harbour' AS trip_headsign")
    visits = marts.route_visits(t, st)
    # The trips and the stop times, in 5000 / 100 parts each.
    assert re.findall(r"hashpartitioning\(trip_id#\d+, (\d+)\)", plan_text(visits)) == ["50", "50"]
    assert visits.agg({"n": "sum"}).first()[0] == 5000
