"""Changes between loads and trips per date, against a plain reading of small made-up feeds and of the stored archives."""

from __future__ import annotations

import csv
import io
import re
import zipfile
from collections import defaultdict
from datetime import date, timedelta

import pytest

from compare import bag, diff, spark_rows
from conftest import table_folder
from feeds import archives_df, zip_bytes
from transitlake import jobs
from transitlake.plans.deliveries import feed_changes, service_dates, trips_per_day
from transitlake.plans.ingest import load_report, stage_records
from transitlake.schemas import WANTED_COLUMNS
from transitlake.sources.tables import read_archives

# The words that data frames libraries read as missing values.
MISSING = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A",
           "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
ITEMS = {"routes": 0, "stops": 0, "trips": 2, "stop_times": 0}
NUMBERS = {"stop_lat", "stop_lon", "stop_sequence"}


def records(content: bytes, member: str) -> list[dict]:
    text = zipfile.ZipFile(io.BytesIO(content)).read(member).decode("utf-8-sig", "replace")
    return [{k: None if v in MISSING else v for k, v in row.items() if k is not None} for row in csv.DictReader(io.StringIO(text, newline=""))]


def items(content: bytes, table: str) -> dict:
    """Item id -> the set of its distinct rows."""
    found = defaultdict(set)
    for record in records(content, f"{table}.txt"):
        row = tuple(float(record[c]) if c in NUMBERS and record.get(c) is not None else record.get(c) for c in WANTED_COLUMNS[table])
        if row[ITEMS[table]] is not None:
            found[row[ITEMS[table]]].add(row)
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_changes_of_stored_archives(spark, folder):
    path = table_folder(folder)
    archives = {r.archive_id: r for r in read_archives(spark, path).collect()}
    loads = [r for r in jobs.ingest_feed(spark, path).collect() if r.status == "loaded"]
    expected, held = [], {}
    for load in sorted(loads, key=lambda r: (archives[r.archive_id].received_at, r.archive_id)):
        now = items(archives[load.archive_id].content, load.table_name)
        earlier, before = held.get((load.feed_name, load.table_name), (None, {}))
        both = now.keys() & before.keys()
        changed = sum(now[k] != before[k] for k in both)
        expected.append((load.feed_name, load.table_name, load.archive_id, earlier, len(now.keys() - before.keys()),
                         len(before.keys() - now.keys()), changed, len(both) - changed))
        held[load.feed_name, load.table_name] = load.archive_id, now
    e, a = bag(expected), bag(spark_rows(jobs.feed_changes(spark, path))[1])
    assert e == a, diff(e, a)


def test_changes_of_made_up_loads(spark, scratch):
    head = "stop_id,stop_name,stop_lat,stop_lon\n"
    texts = ["1,A,43.50,0\n2,B,1,1\n2,B,1,1\n", "2,B,1.0,1\n1,A,43.5,-0.0\n3,,,\n", "", "3,C,,\n"]
    archives = archives_df(spark, [(i, "city", zip_bytes({"stops.txt": head + t})) for i, t in enumerate(texts)])
    staged = stage_records(archives, f"{scratch}/staged")
    rows = feed_changes(load_report(archives, staged), staged).collect()
    assert sorted(tuple(r)[2:] for r in rows) == [(0, None, 2, 0, 0, 0), (1, 0, 1, 0, 0, 2), (2, 1, 0, 3, 0, 0), (3, 2, 1, 0, 0, 0)]


def test_comparing_loads_holds_no_texts_but_ids(spark, scratch):
    archives = archives_df(spark, [(0, "city", zip_bytes({"stops.txt": "stop_id,stop_name\n1,A\n"}))])
    staged = stage_records(archives, f"{scratch}/staged")
    plan = feed_changes(load_report(archives, staged), staged)._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"HashAggregate\(keys=\[([^\]]*)\]", plan)
    assert keys and not any(re.search(r"\bc\d#", k) for k in keys)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trips_per_day_of_stored_archives(spark, folder):
    path = table_folder(folder)
    archives = {r.archive_id: r for r in read_archives(spark, path).collect()}
    calendars = {}
    for row in sorted(archives.values(), key=lambda r: (r.received_at, r.archive_id)):
        try:
            calendars[row.feed_name] = records(row.content, "calendar.txt")
        except (zipfile.BadZipFile, KeyError):
            continue
    running = defaultdict(set)
    for load in jobs.latest_feed_snapshot(spark, path).where("table_name = 'trips'").collect():
        trips = records(archives[load.archive_id].content, "trips.txt")
        for line in calendars.get(load.feed_name, []):
            if line.get("service_id") is None:
                continue
            try:
                first, last = (date(int(v[:4]), int(v[4:6]), int(v[6:])) for v in (line["start_date"], line["end_date"]))
            except (TypeError, ValueError, KeyError):
                continue
            mine = {t["trip_id"] for t in trips if t.get("service_id") == line["service_id"] and t.get("trip_id") is not None}
            for day in (first + timedelta(n) for n in range((last - first).days + 1)):
                if mine and line.get(day.strftime("%A").lower()) == "1":
                    running[load.feed_name, day] |= mine
    e, a = bag((*k, len(v)) for k, v in running.items()), bag(spark_rows(jobs.trips_per_day(spark, path))[1])
    assert e == a, diff(e, a)


def test_made_up_calendar_lines(spark):
    """Overlapping lines, an absent weekday column, invalid dates and a trip listed under two services."""
    text = ("start_date,end_date,service_id,monday,tuesday\n20260105,20260113,A,1,0\n20260105,20260106,A,1,1\n"
            "20260105,20260105,B,1,1\n20260230,20260301,C,1,1\n20260106,20260105,C,1,1\n20260105,20260106,NA,1,1\n")
    archives = archives_df(spark, [(1, "city", zip_bytes({"calendar.txt": "service_id\n"})), (2, "city", zip_bytes({"calendar.txt": text})),
                                   (3, "city", b"no archive"), (4, "city", zip_bytes({"x/calendar.txt": text}))])
    trips = spark.createDataFrame([("city", "t1", "A"), ("city", "t1", "B"), ("city", "t2", "B"), ("city", "t3", "C"), ("city", None, "A")],
                                  "feed_name string, trip_id string, service_id string")
    rows = {(r.service_date.isoformat(), r.trips) for r in trips_per_day(trips, service_dates(archives)).collect()}
    assert rows == {("2026-01-05", 2), ("2026-01-06", 1), ("2026-01-12", 1)}
