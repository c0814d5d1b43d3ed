"""Delay reports, silences and transfers against plain loops. All reports, trips and stops are made up."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import pytest

from conftest import table_folder
from tables import raw
from transitlake import jobs
from transitlake.plans.punctuality import reports_to_calls
from transitlake.plans.transfers import walking_transfers
from transitlake.sources.tables import read_raw
from transitlake.streaming import silences

DAY0 = datetime(2026, 3, 1)
REPORTS = "report_id long, reported_at timestamp_ntz, trip_id string, delay_s double"


def test_each_report_meets_the_last_call_due(spark):
    rng = random.Random(2)
    calls = [(f"t{rng.randint(0, 5)}", clock, None if i % 9 == 0 else clock, f"s{rng.randint(0, 9)}", rng.choice([None, *range(4)]))
             for i in range(90) for clock in [f"{rng.randint(0, 27)}:{rng.choice(['05', '30'])}:00"]]
    calls += [("t9", None, "soon", "s1", 1), (None, "8:00:00", None, "s1", 1), ("t0", None, "25:10:00", "s9", 7), ("t8", " 6:00:00", None, "s1", 2)]
    reports = [(i, DAY0 + timedelta(seconds=rng.randint(0, 400_000), microseconds=rng.choice([0, 1])), f"t{rng.randint(0, 9)}", 1.5) for i in range(300)]
    reports += [(900, DAY0 + timedelta(hours=1, minutes=10), "t0", 0.0), (901, DAY0 + timedelta(hours=6), "t8", 0.0), (902, DAY0, "t8", 0.0)]

    def seconds(text):
        parts = (text or "").strip().split(":")
        return sum(int(p) * f for p, f in zip(parts, (3600, 60, 1))) if len(parts) == 3 else None

    expected = set()
    for report in reports:
        due = []
        for trip, arrival, departure, stop, sequence in calls:
            second = seconds(arrival) if seconds(arrival) is not None else seconds(departure)
            if trip == report[2] and second is not None:
                due += [(t, -1 if sequence is None else sequence, stop) for d in range(-3, 6)
                        if (t := DAY0 + timedelta(days=d, seconds=second)) <= report[1]]
        at, sequence, stop = max(due, default=(None, -1, None))
        expected.add((*report, stop, None if sequence == -1 else sequence, at))
    found = reports_to_calls(spark.createDataFrame(reports + reports[:9], REPORTS), raw(spark, "stop_times", calls)).collect()
    assert set(map(tuple, found)) == expected and len(found) == len(expected)


def plain_silences(reports):
    by, found = {}, set()
    for vehicle, at in reports:
        by.setdefault(vehicle, set()).add(at)
    latest = max(at for _, at in reports)
    for vehicle, times in by.items():
        times = sorted(times)
        found |= {(vehicle, a, b) for a, b in zip(times, times[1:]) if b - a >= silences.LIMIT}
        found |= {(vehicle, times[-1], None)} if latest - times[-1] >= silences.LIMIT else set()
    return found


def test_silences_are_told_batch_by_batch_and_corrected(spark, scratch):
    rng = random.Random(6)
    reports = [(rng.randint(0, 5), DAY0 + timedelta(minutes=rng.choice([5, 15, 1]) * rng.randint(0, 300), seconds=rng.choice([0, 0, 1]))) for _ in range(400)]
    reports += [(9, DAY0 + timedelta(minutes=m)) for m in (0, 15, 29, 60)]
    stream = spark.readStream.schema("vehicle_id long, reported_at timestamp_ntz").option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in*")
    seen = []
    for i in range(3):  # late reports come in any part; each part is a run of its own
        part = reports[i::3]
        seen += part
        spark.createDataFrame(part, "vehicle_id long, reported_at timestamp_ntz").repartition(2).write.parquet(f"{scratch}/in{i}")
        watch = silences.SilenceWatch(spark, f"{scratch}/watch")
        watch.run(stream)
        assert set(map(tuple, watch.silences().collect())) == plain_silences(seen)
    # A batch that is taken in again changes nothing.
    watch.take_in(spark.createDataFrame(reports[:50], "vehicle_id long, reported_at timestamp_ntz"), 7)
    assert set(map(tuple, watch.silences().collect())) == plain_silences(reports)


def metres(a, b):
    (p, q), (r, s) = [tuple(map(math.radians, x)) for x in (a, b)]
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


@pytest.mark.parametrize("folder,cell_part", [("odd", 2000), ("odd", 3), ("made up", 5)])
def test_transfers_equal_all_pairs(spark, folder, cell_part):
    if folder == "odd":
        stops = read_raw(spark, table_folder(folder), "stops")
    else:
        rng = random.Random(1)
        stops = raw(spark, "stops", [(f"{i % 150}", None, 44.45 + rng.random() / 15, -79 + rng.random() / 60) for i in range(220)]
                    + [("x", "", 44.0, None), (None, "", 44.46, -79.0), ("01", "", 44.46, -79.0), ("1", "", 44.46, -79.0)])
    places = {(r.stop_id, r.stop_lat, r.stop_lon) for r in stops.collect()
              if None not in (r.stop_id, r.stop_lat, r.stop_lon) and 43 <= r.stop_lat <= 44.5 and -80 <= r.stop_lon <= -78}
    expected = {}
    for a, *at in places:
        for b, *other in places:
            if a < b and (d := metres(at, other)) <= 300:
                expected[a, b] = min(d, expected.get((a, b), d))
    found = {(r.stop_a, r.stop_b): r.distance_m for r in walking_transfers(stops, cell_part=cell_part).collect()}
    assert found == pytest.approx(expected, abs=1e-3) and found
    assert walking_transfers(stops.limit(0)).count() == 0


def test_transfers_job(spark):
    assert jobs.walking_transfers(spark, table_folder("sf0.001")).columns == ["stop_a", "stop_b", "distance_m"]
