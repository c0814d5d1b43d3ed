"""Route patterns against a plain evaluation, trip by trip."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from test_timetable import plain_rows, same
from conftest import table_folder
from tables import raw_tables
from transitlake import jobs
from transitlake.plans.patterns import common_length, route_patterns


def plain_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
        row = new
    return row[-1]


def test_common_length_equals_the_recurrence():
    rng = random.Random(3)
    for _ in range(300):
        a, b = ([rng.choice("abcde") for _ in range(rng.randint(0, 90))] for _ in range(2))
        assert common_length(a, b) == plain_common(a, b)


def plain_patterns(trips, stop_times):
    places = defaultdict(set)
    for trip, stop, sequence in stop_times:
        if trip is not None and stop is not None:
            places[trip].add((sequence is None, sequence or 0, stop))
    lines = defaultdict(Counter)
    for route, direction, trip in set(trips):
        if trip in places:
            lines[route, direction][tuple(p[2] for p in sorted(places[trip]))] += 1
    rows = []
    for line, patterns in lines.items():
        main = min(patterns, key=lambda p: (-patterns[p], -len(p), p))
        for stops, n in patterns.items():
            common = plain_common(stops, main)
            rows.append((*line, stops, n, stops == main, len(stops) - common, len(main) - common))
    return rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_patterns_equal_plain_evaluation(spark, folder):
    trips = plain_rows(folder, "trips", ["route_id", "direction_id", "trip_id"])
    stop_times = plain_rows(folder, "stop_times", ["trip_id", "stop_id", "stop_sequence"])
    same(jobs.route_patterns(spark, table_folder(folder)), plain_patterns(trips, stop_times))


def test_main_pattern_ties_and_empty_tables(spark):
    # Made-up trips: two patterns with equally many trips and stops, and one that skips a stop.
    calls = {"t1": "ABD", "t2": "ACD", "t3": "AD"}
    tables = raw_tables(
        spark, trips=[("r", "wk", trip, None, None) for trip in calls],
        stop_times=[(trip, None, None, stop, i) for trip, stops in calls.items() for i, stop in enumerate(stops)])
    found = {"".join(r.stops): (r.is_main, r.added, r.omitted) for r in route_patterns(
        tables.trips, tables.stop_times).collect()}
    assert found == {"ABD": (True, 0, 0), "ACD": (False, 1, 1), "AD": (False, 0, 1)}
    assert route_patterns(tables.trips.limit(0), tables.stop_times).count() == 0
