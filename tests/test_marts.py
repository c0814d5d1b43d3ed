"""The marts on the small network and on hand-made edge cases."""

from __future__ import annotations

from decimal import Decimal

from tables import network_tables, raw_tables
from transitlake.operators import staging
from transitlake.plans import checks, marts
from transitlake.plans.refresh import build_marts


def staged(raw):
    return (staging.stg_routes(raw.routes), staging.stg_stops(raw.stops),
            staging.stg_trips(raw.trips), staging.stg_stop_times(raw.stop_times))


def models_of(raw):
    r, s, t, st = staged(raw)
    views = {"stg_routes": r, "stg_stops": s, "stg_trips": t, "stg_stop_times": st}
    return views, build_marts(views)


def test_network_marts(spark):
    views, m = models_of(network_tables(spark))
    assert [views[v].count() for v in views] == [4, 5, 5, 12]
    trip_stops = m["fct_trip_stops"].collect()
    assert len(trip_stops) == 12 and all(None not in tuple(r) for r in trip_stops)
    assert {(r.route_short_name, r.total_stops, r.total_trips) for r in m["fct_stops_per_route"].collect()} == {
        ("1", 2, 2), ("2", 2, 1), ("N1", 3, 1), ("F", 2, 1)}
    busiest = {r.route_short_name: (r.total_trips, r.unique_stops, r.total_stop_events, r.avg_stops_per_trip)
               for r in m["fct_busiest_routes"].collect()}
    assert busiest == {"1": (2, 2, 4, Decimal("2.00")), "2": (1, 2, 2, Decimal("2.00")),
                       "N1": (1, 3, 4, Decimal("4.00")), "F": (1, 2, 2, Decimal("2.00"))}
    popularity = {r.stop_id: (r.total_visits, r.routes_serving_stop, r.earliest_arrival, r.latest_departure)
                  for r in m["fct_stop_popularity"].collect()}
    assert popularity == {
        "quay": (5, 3, "23:50:00", "9:05:00"),
        "mill": (4, 3, "24:10:00", "9:50:00"),
        "castle": (2, 2, "10:05:00", "24:30:00"),
        "island": (1, 1, "9:30:00", "9:30:00"),
        "depot": (0, 0, None, None),
    }
    direction = {(r.route_short_name, r.direction_label, r.trip_headsign, r.total_trips, r.unique_stops)
                 for r in m["fct_direction_analysis"].collect()}
    assert direction == {("1", "Outbound", "Mill", 1, 2), ("1", "Inbound", "Quay", 1, 2), ("2", "Outbound", "Castle", 1, 2),
                         ("N1", "Outbound", "Ring", 1, 3), ("F", "Outbound", "Island", 1, 2)}
    assert sorted(tuple(r)[1:] for r in m["fct_route_type_summary"].collect()) == [(1, 1), (1, 1), (2, 2)]


def test_network_checks(spark):
    views, m = models_of(network_tables(spark))
    tests = checks.run_model_tests({**views, **m}).collect()
    assert len(tests) == 21 and all(t.status == "pass" for t in tests)
    relations = {"routes": views["stg_routes"], "stops": views["stg_stops"], "trips": views["stg_trips"],
                 "busiest_routes": m["fct_busiest_routes"]}
    report = checks.run_suites(relations, checks.declared_suites()).collect()
    assert len(report) == 23
    failed = sorted((r.suite, r.check_type) for r in report if not r.success)
    assert failed == [("routes", checks.ROW_COUNT), ("stops", checks.ROW_COUNT), ("trips", checks.ROW_COUNT)]
    summary = {r.suite: (r.passed, r.total, r.failed_types)
               for r in checks.suite_summary(checks.run_suites(relations, checks.declared_suites())).collect()}
    assert summary["routes"] == (4, 5, [checks.ROW_COUNT])
    assert summary["busiest_routes"] == (5, 5, [])


def test_repeated_trip_doubles_events_not_distinct_counts(spark):
    raw = raw_tables(
        spark,
        routes=[("R1", None, "1", "One", "3")],
        trips=[("R1", "WD", "T1", "A", "0"), ("R1", "SAT", "T1", "A", "0")],
        stops=[("S1", "Stop", 43.7, -79.4)],
        stop_times=[("T1", "7:00:00", "7:00:00", "S1", 1)],
    )
    r, s, t, st = staged(raw)
    busy = marts.fct_busiest_routes(r, t, st).first()
    assert (busy.total_trips, busy.unique_stops, busy.total_stop_events) == (1, 1, 2)
    pop = marts.fct_stop_popularity(s, st, t).first()
    assert (pop.total_visits, pop.routes_serving_stop) == (2, 1)


def test_average_rounds_half_up_and_empty_route_is_null(spark):
    trips = [("R1", "WD", f"T{k}", "A", "0") for k in range(200)]
    stop_times = [("T0", "7:00:00", "7:00:00", "S0", 0)] + [
        (f"T{k}", "7:00:00", "7:00:00", "S1", 1) for k in range(200)]
    raw = raw_tables(spark, routes=[("R1", None, "1", "One", "3"), ("R2", None, "2", "Two", "3")],
                     trips=trips, stop_times=stop_times)
    r, s, t, st = staged(raw)
    rows = {x.route_short_name: x for x in marts.fct_busiest_routes(r, t, st).collect()}
    assert rows["1"].avg_stops_per_trip == Decimal("1.01")
    assert (rows["2"].total_trips, rows["2"].unique_stops, rows["2"].total_stop_events,
            rows["2"].avg_stops_per_trip) == (0, 0, 0, None)


def test_times_compare_as_text(spark):
    raw = raw_tables(
        spark,
        stops=[("S1", "Stop", 43.7, -79.4)],
        stop_times=[("T1", "9:05:00", "9:05:00", "S1", 1), ("T2", "10:00:00", "10:00:00", "S1", 1),
                    ("T3", "25:10:00", "25:10:00", "S1", 1)],
    )
    r, s, t, st = staged(raw)
    pop = marts.fct_stop_popularity(s, st, t).first()
    assert (pop.earliest_arrival, pop.latest_departure) == ("10:00:00", "9:05:00")
    assert pop.routes_serving_stop == 0 and pop.total_visits == 3


def test_odd_route_types_are_separate_unknown_rows(spark):
    raw = raw_tables(spark, routes=[("R1", None, "1", "a", "6"), ("R2", None, "2", "b", "11"),
                                    ("R3", None, "3", "c", None), ("R4", None, "4", "d", "3")])
    rows = sorted(tuple(x) for x in marts.fct_route_type_summary(staging.stg_routes(raw.routes)).collect())
    assert rows == [("Bus", 1, 1), ("Unknown", 1, 1), ("Unknown", 1, 1), ("Unknown", 1, 1)]


def test_orphans_follow_the_driving_table(spark):
    raw = raw_tables(
        spark,
        routes=[("R1", None, "1", "One", "3"), ("R9", None, "9", "Nine", "3")],
        trips=[("R1", "WD", "T1", "A", "0"), ("RX", "WD", "T2", "B", "1"), (None, "WD", "T3", "C", None)],
        stops=[("S1", "Stop", 43.7, -79.4), ("S2", "Unvisited", 43.7, -79.4)],
        stop_times=[("T1", "7:00:00", "7:00:00", "S1", 1), ("T2", "7:00:00", "7:00:00", "S1", 1),
                    ("TX", "7:00:00", "7:00:00", "S1", 1)],
    )
    r, s, t, st = staged(raw)
    per_route = {(x.route_short_name, x.route_long_name): (x.total_stops, x.total_trips)
                 for x in marts.fct_stops_per_route(r, t, st).collect()}
    assert per_route == {("1", "One"): (1, 1), (None, None): (1, 2)}
    busiest = {x.route_short_name: (x.total_trips, x.total_stop_events)
               for x in marts.fct_busiest_routes(r, t, st).collect()}
    assert busiest == {"1": (1, 1), "9": (0, 0)}
    direction = {(x.route_short_name, x.direction_id): x.total_trips
                 for x in marts.fct_direction_analysis(t, r, st).collect()}
    assert direction == {("1", "0"): 1, (None, "1"): 1}
    pop = {x.stop_id: (x.total_visits, x.routes_serving_stop) for x in marts.fct_stop_popularity(s, st, t).collect()}
    assert pop == {"S1": (3, 2), "S2": (0, 0)}


def test_uniqueness_and_bounds(spark):
    df = spark.createDataFrame([("a", 43.0), ("a", 44.5), ("a", 44.51), (None, None), (None, 43.2)],
                               "id string, lat double")
    assert [tuple(r) for r in checks.repeated_values(df, "id").collect()] == [("a", 3)]
    report = {r.check_type: r.observed for r in checks.run_suite(
        "x", df, [checks.unique("id"), checks.between("lat", 43.0, 44.5)]).collect()}
    assert report == {checks.UNIQUE: 3, checks.BETWEEN: 1}
    empty = df.limit(0)
    result = {r.check_type: r.success for r in checks.run_suite(
        "x", empty, [checks.not_null("id"), checks.unique("id"), checks.row_count(1, 10)]).collect()}
    assert result == {checks.NOT_NULL: True, checks.UNIQUE: True, checks.ROW_COUNT: False}


def test_assert_report_raises_only_when_asked(spark):
    df = spark.createDataFrame([(None,)], "id string")
    report = checks.run_suite("x", df, [checks.not_null("id")])
    assert report.first().success is False
    try:
        checks.assert_report(report)
    except checks.ExpectationsFailed as err:
        assert "not_be_null" in str(err)
    else:
        raise AssertionError("expected a failure")


def test_trips_without_stop_times_average_zero(spark):
    raw = raw_tables(spark, routes=[("R1", None, "1", "One", "3")], trips=[("R1", "WD", "T1", "A", "0")])
    r, s, t, st = staged(raw)
    row = marts.fct_busiest_routes(r, t, st).first()
    assert (row.total_trips, row.unique_stops, row.total_stop_events, row.avg_stops_per_trip) == (
        1, 0, 0, Decimal("0.00"))
