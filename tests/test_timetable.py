"""Timetable reports against a plain evaluation, call by call, of the same tables."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import product

import pandas as pd
import pytest

from compare import bag, diff, spark_rows
from conftest import table_folder
from tables import raw_tables
from transitlake import jobs
from transitlake.operators import staging
from transitlake.plans import timetable
from transitlake.plans.connections import connections
from transitlake.plans.rollup import service_rollup

FOLDERS = ("sf0.001", "odd")


def seconds(text):
    found = re.fullmatch(r"\s*(\d+):([0-5]\d):([0-5]\d)\s*", text or "")
    return int(found[1]) * 3600 + int(found[2]) * 60 + int(found[3]) if found else None


def plain_rows(folder, table, columns):
    frame = pd.read_parquet(f"{table_folder(folder)}/raw_{table}.parquet", columns=columns, dtype_backend="pyarrow")
    return [tuple(None if pd.isna(v) else v for v in row) for row in frame.itertuples(index=False)]


def plain_calls(folder):
    columns = ["trip_id", "stop_id", "stop_sequence", "arrival_time", "departure_time"]
    return {(t, s, q, seconds(a), seconds(d)) for t, s, q, a, d in plain_rows(folder, "stop_times", columns)
            if t is not None and s is not None}


def by_trip(calls):
    trips = defaultdict(list)
    for call in calls:
        trips[call[0]].append(call)
    return trips


def same(df, expected):
    e, a = bag(expected), bag(spark_rows(df)[1])
    assert e == a, diff(e, a)


def plain_faults(calls):
    found = defaultdict(int)
    for trip, own in by_trip(calls).items():
        places = [c[2] for c in own if c[2] is not None]
        for _, _, q, a, d in own:
            broken = {
                "single_call": len(own) == 1,
                "no_sequence": q is None,
                "repeated_sequence": places.count(q) > 1,
                "untimed_end": q is not None and q in (min(places), max(places)) and None in (a, d),
                "departs_early": None not in (a, d) and d < a,
                "goes_back": None not in (q, a) and any(
                    None not in (p, left) and p < q and a < left for _, _, p, _, left in own),
            }
            for rule in broken:
                found[trip, rule] += broken[rule]
    return [(trip, rule, n) for (trip, rule), n in found.items() if n]


@pytest.mark.parametrize("folder", FOLDERS)
def test_faults(spark, folder):
    calls = plain_calls(folder)
    faults = plain_faults(calls)
    same(jobs.validate_timetable(spark, table_folder(folder)), faults)
    broken = {f[0] for f in faults}
    same(spark.table("sound_timetable").select("trip_id", "stop_id", "stop_sequence", "arrival_s", "departure_s"),
         [c for c in calls if c[0] not in broken])
    same(spark.table("faulty_timetable").select("trip_id", "stop_id", "stop_sequence", "arrival_s", "departure_s"),
         [c for c in calls if c[0] in broken])


def plain_filled(calls):
    rows = []
    for own in by_trip(calls).values():
        both = [(t, s, q, a if a is not None else d, d if d is not None else a) for t, s, q, a, d in own]
        timed = [c for c in both if c[2] is not None and c[3] is not None]
        for t, s, q, a, d in both:
            below = [(c[2], c[4]) for c in timed if q is not None and c[2] < q]
            above = [(c[2], c[3]) for c in timed if q is not None and c[2] > q]
            if a is None and below and above:
                (s0, t0), (s1, t1) = max(below), min(above)
                at = t0 + (t1 - t0) * (q - s0) // (s1 - s0)
                rows.append((t, s, q, at, at, True))
            else:
                rows.append((t, s, q, a, d, False))
    return rows


@pytest.mark.parametrize("folder", FOLDERS)
def test_filled_times(spark, folder):
    same(jobs.fill_stop_times(spark, table_folder(folder)), plain_filled(plain_calls(folder)))


def plain_lines(folder):
    return {r for r in plain_rows(folder, "trips", ["trip_id", "route_id", "direction_id", "service_id"]) if r[0] is not None}


@pytest.mark.parametrize("folder", FOLDERS)
def test_headways(spark, folder):
    trips = by_trip(plain_calls(folder))
    lines = defaultdict(list)
    for trip, *line in plain_lines(folder):
        departures = [c[4] for c in trips.get(trip, []) if c[4] is not None]
        if departures:
            lines[tuple(line)].append(min(departures))
    hours = defaultdict(list)
    for line, starts in lines.items():
        starts.sort()
        for start, following in zip(starts, [*starts[1:], None]):
            hours[*line, start // 3600].append(None if following is None else following - start)
    expected = []
    for key, gaps in hours.items():
        known = [g for g in gaps if g is not None]
        expected.append((*key, len(gaps), sum(known) / len(known) if known else None, max(known, default=None)))
    same(jobs.service_headways(spark, table_folder(folder)), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_vehicles(spark, folder):
    trips = by_trip(plain_calls(folder))
    services = defaultdict(list)
    for trip, service in {(line[0], line[3]) for line in plain_lines(folder)}:
        times = [x for c in trips.get(trip, []) for x in c[3:] if x is not None]
        if times and min(times) < max(times):
            services[service].append((min(times), max(times)))
    expected = []
    for service, runs in services.items():
        busy = {at: sum(a <= at < b for a, b in runs) for at, _ in runs}
        most = max(busy.values())
        expected.append((service, len(runs), most, min(at for at, n in busy.items() if n == most)))
    same(jobs.peak_vehicles(spark, table_folder(folder)), expected)


def plain_arrivals(calls, origin, start):
    best, trips = {origin: start}, by_trip(c for c in calls if c[2] is not None)
    changed = True
    while changed:
        changed = False
        for own in trips.values():
            own.sort(key=lambda c: c[2])
            for _, stop, q, _, d in own:
                if d is None or stop not in best or d < best[stop]:
                    continue
                for _, to, p, a, _ in own:
                    if p > q and a is not None and a >= d and a < best.get(to, a + 1):
                        best[to], changed = a, True
    return list(best.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_arrivals(spark, folder):
    running = {line[0] for line in plain_lines(folder) if line[3] == "WKDY"}
    calls = [c for c in plain_calls(folder) if c[0] in running]
    same(jobs.earliest_arrivals(spark, table_folder(folder)), plain_arrivals(calls, "10001", 8 * 3600))


def test_made_up_odd_calls(spark):
    """Estimates that fall, extreme hours and sequences, and a change of trips; made up for the test."""
    times = [
        ("a", "10:00:10", None, "x", -5), ("a", None, "odd", "y", -3), ("a", "10:00:05", "10:00:05", "z", 2),
        ("b", "1:00:00", "1:00:00", "x", -2147483648), ("b", None, None, "y", 0),
        ("b", "2000000000000:00:00", "2000000000000:00:00", "z", 2147483647),
        ("c", "10:00:05", "10:00:05", "z", 1), ("c", "10:20:00", "10:20:00", "w", 2), ("d", None, None, "x", None),
    ]
    tables = raw_tables(spark, trips=[("r", "WKDY", trip, None, None) for trip in "abcd"], stop_times=times)
    st, t = staging.stg_stop_times(tables.stop_times), staging.stg_trips(tables.trips)
    calls = {(trip, stop, q, seconds(a), seconds(d)) for trip, a, d, stop, q in times}
    same(timetable.fill_stop_times(st), plain_filled(calls))
    same(timetable.broken_rules(timetable.checked_calls(timetable.timetable_calls(st))), plain_faults(calls))
    same(timetable.earliest_arrivals(t, st, "x", 0), plain_arrivals(calls, "x", 0))
    nothing = st.limit(0)
    same(timetable.fill_stop_times(nothing), [])
    same(timetable.earliest_arrivals(t, nothing, "x", 60), [("x", 60)])


def test_rollup_counts_hours_of_any_size(spark):
    """Made-up calls: before and after the 63rd hour, without a readable time, and of a trip on two lines."""
    times = [("a", "1:00:00", None, "x", 1), ("a", "62:00:00", None, "y", 2), ("a", "63:00:00", None, "x", 3), ("a", None, "odd", "x", 4),
             ("b", None, "130:00:00", "x", 1), ("b", "2000000000000:00:00", None, "y", 2)]
    lines = [("r", "WKDY", "a", None, "0"), ("s", "WKDY", "a", None, None), ("r", None, "b", None, "0")]
    tables = raw_tables(spark, trips=lines, stop_times=times)
    ids = defaultdict(lambda: (set(), set()))
    for trip, arrival, departure, stop, _ in times:
        at = seconds(arrival) if seconds(arrival) is not None else seconds(departure)
        for route, service, listed, _, direction in lines:
            call = {"route_id": route, "direction_id": direction, "service_id": service, "hour": None if at is None else at // 3600}
            for chosen in product((True, False), repeat=4):
                names = [name for name, used in zip(call, chosen) if used]
                if listed == trip:
                    trips, stops = ids[(",".join(names), *[call[n] if n in names else None for n in call])]
                    trips.add(trip)
                    stops.add(stop)
    expected = [(*group, len(trips), len(stops)) for group, (trips, stops) in ids.items()]
    same(service_rollup(staging.stg_trips(tables.trips), staging.stg_stop_times(tables.stop_times)), expected)


def test_connections_equal_all_pairs_around_full_hours(spark):
    rng = random.Random(5)
    # Made-up calls within minutes of full hours, some without a time, some repeated.
    clock = lambda s: rng.choice([None, *["%d:%02d:%02d" % (s // 3600, s // 60 % 60, s % 60)] * 9])
    trips = [(rng.choice("abc"), rng.choice(["wk", None]), f"t{i % 50}", None, None) for i in range(60)]
    calls = []
    for i in range(400):
        at = rng.choice([0, 3600, 7200, 90000]) + rng.randint(-600, 600)
        calls.append((f"t{rng.randrange(55)}", clock(max(0, at)), clock(max(0, at) + rng.choice([0, 0, 90])), rng.choice("xy"), i))
    tables = raw_tables(spark, trips=trips, stop_times=calls + calls[:50])
    rows = [(stop, route, service, seconds(arrival), seconds(departure))
            for trip, arrival, departure, stop, _ in calls for route, service in {(r, s) for r, s, listed, *_ in trips if listed == trip}]
    for shortest, longest in ((120, 480), (0, 5000)):
        expected = {}
        for stop, route, service, arrival, _ in rows:
            if arrival is not None:
                onward = sum(1 for s, r, v, _, d in rows if (s, v) == (stop, service) and r != route and d is not None
                             and arrival + shortest <= d <= arrival + longest)
                n = expected.setdefault((stop, route, service), [0, 0, 0])
                n[0], n[1], n[2] = n[0] + 1, n[1] + (onward > 0), n[2] + onward
        same(connections(tables.trips, tables.stop_times, shortest, longest), [(*k, *n) for k, n in expected.items()])
