"""Departure boards, like-named stops and delay percentiles against plain loops over the same rows."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from conftest import table_folder
from test_timetable import same, seconds
from transitlake import jobs
from transitlake.plans.deliveries import dated_departures, service_dates
from transitlake.plans.punctuality import delay_percentiles, hourly_summaries
from transitlake.plans.same_stops import same_stops
from transitlake.sources.tables import read_archives


def plain_board(trips, stop_times, services):
    dates, calls = defaultdict(set), defaultdict(set)
    for feed, service, date in services:
        dates[feed, service].add(date)
    for feed, trip, stop, departure in stop_times:
        if None not in (trip, stop, seconds(departure)):
            calls[feed, trip].add((stop, seconds(departure)))
    return {
        (feed, stop, datetime(date.year, date.month, date.day) + timedelta(seconds=at), trip, route, headsign)
        for feed, trip, route, headsign, service in trips if trip is not None
        for date in dates[feed, service] for stop, at in calls[feed, trip]}


TRIP = ["feed_name", "trip_id", "route_id", "trip_headsign", "service_id"]
CALL = ["feed_name", "trip_id", "stop_id", "departure_time"]


def test_board_of_stored_archives(spark):
    path = table_folder("odd")
    board = jobs.dated_departures(spark, path)
    result = jobs._ingest(spark, path)
    rows = [df.collect() for df in (result.raw_table("trips").select(*TRIP), result.raw_table("stop_times").select(*CALL),
                                    service_dates(read_archives(spark, path)))]
    expected = plain_board(*rows)
    assert expected
    same(board, expected)


def test_board_of_made_up_trips(spark):
    """Two services on one date, departures a whole day apart, and times beyond any calendar."""
    trips = [("f", "t", "r", None, "A"), ("f", "t", "r", None, "B"), ("f", "t", None, "x", "A"), ("f", "u", "r", None, None), ("g", "t", "r", None, "A")]
    calls = [("f", "t", "s", "01:10:00"), ("f", "t", "s", "25:10:00"), ("f", "t", None, "08:00:00"), ("f", "u", "s", "08:00:00"),
             ("f", "t", "z", "soon")]
    services = [("f", "A", datetime(2026, 1, 5).date()), ("f", "A", datetime(2026, 1, 6).date()), ("f", "B", datetime(2026, 1, 5).date())]
    frames = [spark.createDataFrame(rows, schema) for rows, schema in (
        (trips, ", ".join(f"{c} string" for c in TRIP)), (calls + [("f", "t", "s", "999999999999:00:00")], ", ".join(f"{c} string" for c in CALL)),
        (services, "feed_name string, service_id string, service_date date"))]
    same(dated_departures(*frames).drop("departs_on"), plain_board(trips, calls, services))


def plain_pairs(stops, at_least=0.7):
    named = []
    for feed, stop, name in stops:
        text = re.sub(r"\s+", " ", (name or "").lower()).strip()
        if stop is not None and text:
            named.append((feed, stop, {text[i:i + 3] for i in range(max(1, len(text) - 2))}))
    found = {}
    for a, s, p in named:
        for b, r, q in named:
            if a < b and (likeness := len(p & q) / len(p | q)) >= at_least:
                found[a, s, b, r] = max(likeness, found.get((a, s, b, r), 0))
    return [(*pair, likeness) for pair, likeness in found.items()]


def test_like_names_of_stored_archives(spark):
    path = table_folder("odd")
    stops = jobs._ingest(spark, path).raw_table("stops").select("feed_name", "stop_id", "stop_name").distinct().collect()
    same(jobs.same_stops(spark, path), plain_pairs(stops))


def test_like_names_of_made_up_stops(spark):
    rng = random.Random(5)
    words = ["Main", "Maine", "Street", "St", "Station", "Église", "North", "at", "a", "  ", "\t"]
    stops = [(rng.choice("abc"), str(rng.randint(0, 150)), " ".join(rng.choices(words, k=rng.randint(0, 6)))) for _ in range(400)]
    stops += [("a", None, "Main"), ("b", "1", None), ("c", "2", "a"), ("b", "3", "A ")]
    df = spark.createDataFrame(stops, "feed_name string, stop_id string, stop_name string")
    expected = plain_pairs(stops)
    assert len({p[4] for p in expected}) > 5
    same(same_stops(df), expected)
    assert same_stops(df.limit(0)).count() == 0


def test_percentiles_from_summaries_made_in_parts(spark):
    rng = random.Random(2)
    start = datetime(2026, 1, 5, 22)
    reports = [(i, start + timedelta(minutes=rng.randint(0, 239)), rng.choice("tttu"), round(rng.gauss(60, 90), 1)) for i in range(30000)]
    trips = spark.createDataFrame([("t", "r"), ("t", None), ("t", "r"), (None, "q")], "trip_id string, route_id string")
    schema = "report_id long, reported_at timestamp_ntz, trip_id string, delay_s double"
    parts = [hourly_summaries(spark.createDataFrame(reports[i::2] + reports[i:9:2], schema), trips) for i in range(2)]
    delays = defaultdict(list)
    for _, at, trip, delay in reports:
        for route in {"t": ("r", None), "u": (None,)}[trip]:
            delays[route, "hour", at.replace(minute=0)].append(delay)
            delays[route, "day", at.replace(hour=0, minute=0)].append(delay)
    rows = delay_percentiles(parts[0].unionByName(parts[1])).collect()
    assert {tuple(r)[:3]: r.reports for r in rows} == {k: len(v) for k, v in delays.items()}
    for row in rows:
        own = delays[tuple(row)[:3]]
        for q, estimate in ((0.5, row.median_delay_s), (0.95, row.p95_delay_s)):
            assert estimate in own
            assert sum(d < estimate for d in own) <= (q + 0.02) * len(own) and sum(d <= estimate for d in own) >= (q - 0.02) * len(own)
