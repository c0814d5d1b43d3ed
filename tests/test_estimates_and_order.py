"""Estimated counts stay within their bounds; positions and top-k follow the order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import table_folder
from tables import raw_tables
from transitlake import jobs
from transitlake.operators import staging
from transitlake.plans import integrity


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_stop_popularity_within_ten_percent(spark, folder):
    path = table_folder(folder)
    exact = {r.stop_id + "|" + str(r.stop_name) + "|" + str(r.stop_lat) + "|" + str(r.stop_lon): r
             for r in jobs.fct_stop_popularity(spark, path).collect()}
    approx = jobs.approx_stop_popularity(spark, path).collect()
    assert len(approx) == len(exact)
    for row in approx:
        ref = exact[row.stop_id + "|" + str(row.stop_name) + "|" + str(row.stop_lat) + "|" + str(row.stop_lon)]
        assert (row.total_visits, row.earliest_arrival, row.latest_departure) == (
            ref.total_visits, ref.earliest_arrival, ref.latest_departure)
        assert abs(row.routes_serving_stop - ref.routes_serving_stop) <= 0.1 * ref.routes_serving_stop


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_network_size_within_five_percent(spark, folder):
    path = table_folder(folder)
    st = jobs.stg_stop_times(spark, path)
    t = jobs.stg_trips(spark, path)
    exact = (st.select(F.count_distinct("trip_id"), F.count_distinct("stop_id")).first(),
             t.select(F.count_distinct("route_id")).first()[0])
    got = jobs.approx_network_size(spark, path).first()
    for estimate, truth in zip(got, (*exact[0], exact[1])):
        assert abs(estimate - truth) <= 0.05 * truth


def test_positions_follow_trip_counts(spark):
    path = table_folder("sf0.01")
    rows = jobs.order_by_count_desc(spark, path).collect()
    positions = sorted(r.position for r in rows)
    assert positions == list(range(1, len(rows) + 1))
    by_position = sorted(rows, key=lambda r: r.position)
    trips = [r.total_trips for r in by_position]
    assert trips == sorted(trips, reverse=True)


def test_top_routes_are_the_largest(spark):
    path = table_folder("sf0.01")
    top = jobs.top_routes(spark, path).collect()
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5]
    per_route = jobs.fct_stops_per_route(spark, path).collect()
    cut = min(r.total_trips for r in top)
    chosen = {(r.route_short_name, r.route_long_name) for r in top}
    assert all(r.total_trips <= cut for r in per_route if (r.route_short_name, r.route_long_name) not in chosen)


def test_service_span_reads_clock_times(spark):
    raw = raw_tables(
        spark,
        stops=[("S1", "A", 43.7, -79.4), ("S2", "B", 43.7, -79.4)],
        stop_times=[("T1", "9:05:00", "9:06:00", "S1", 1), ("T1", "25:10:00", "25:11:00", "S1", 2),
                    ("T2", " 4:30:00 ", "x", "S1", 1), ("T3", "7:60:00", None, "S2", 1)],
    )
    rows = {r.stop_id: tuple(r)[1:] for r in integrity.stop_service_span(
        staging.stg_stops(raw.stops), staging.stg_stop_times(raw.stop_times)).collect()}
    assert rows["S1"] == (4 * 3600 + 30 * 60, 25 * 3600 + 11 * 60, "04:30:00", "25:11:00")
    assert rows["S2"] == (None, None, None, None)
