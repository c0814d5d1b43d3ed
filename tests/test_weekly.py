"""Weekly runs against applying each week's loads in turn, in one session or over several."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from compare import bag, diff, spark_rows
from conftest import table_folder
from feeds import archives_df, network_feed, zip_bytes
from transitlake import jobs
from transitlake.plans.publish import Warehouse
from transitlake.plans.weekly import weekly_refresh
from transitlake.sources.tables import read_archives


def plain_runs(archives, report):
    received = {r.archive_id: r.received_at for r in archives}
    sunday = {i: (t - timedelta(days=(t.weekday() + 1) % 7)).date() for i, t in received.items()}
    rows, held = [], {}
    for week in sorted(set(sunday.values())):
        new = {}
        for load in sorted(report, key=lambda r: (received[r.archive_id], r.archive_id)):
            if sunday[load.archive_id] == week and load.status == "loaded":
                new[load.feed_name, load.table_name] = load.archive_id, load.rows_loaded
        held |= new
        rows += [(week, *key, *load, "replaced" if key in new else "kept") for key, load in held.items()]
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_runs_over_two_sessions(spark, scratch, folder):
    archives = read_archives(spark, table_folder(folder))
    rows = archives.drop("content").collect()
    expected = bag(plain_runs(rows, jobs.ingest_feed(spark, table_folder(folder)).collect()))
    middle = sorted(r.received_at for r in rows)[len(rows) // 2]
    weekly_refresh(spark, archives.where(F.col("received_at") < F.lit(middle)), Warehouse(spark, f"{scratch}/wh"), f"{scratch}/a")
    for _ in range(2):  # the repetition finds nothing new
        warehouse = Warehouse(spark, f"{scratch}/wh")
        actual = bag(spark_rows(weekly_refresh(spark, archives, warehouse, f"{scratch}/b"))[1])
        assert actual == expected, diff(expected, actual)


def test_only_changed_feeds_are_rebuilt(spark, scratch):
    feed = zip_bytes(network_feed())
    warehouse = Warehouse(spark, f"{scratch}/wh")
    weekly_refresh(spark, archives_df(spark, [(1, "city", feed), (2, "town", feed)]), warehouse, f"{scratch}/a")
    later = archives_df(spark, [(3, "town", zip_bytes({"routes.txt": "route_id\nX\n"}), 20000), (4, "city", b"no archive", 20001)])
    version = warehouse.current("fct_busiest_routes")
    runs = {tuple(r)[1:] for r in weekly_refresh(spark, later, warehouse, f"{scratch}/b").where("archive_id = 3").collect()}
    assert runs == {("town", "routes", 3, 1, "replaced")}
    counts = {r.feed_name: r["count"] for r in warehouse.read_table("fct_busiest_routes").groupBy("feed_name").count().collect()}
    assert counts == {"city": 4, "town": 1}
    stored = warehouse.current("fct_busiest_routes")
    assert stored != version
    weekly_refresh(spark, later, warehouse, f"{scratch}/c")
    assert warehouse.current("fct_busiest_routes") == stored


def test_a_delivery_that_turns_up_late_replaces_nothing_newer(spark, scratch):
    stops = lambda name: zip_bytes({"stops.txt": f"stop_id,stop_name\n1,{name}\n"})
    late = zip_bytes({"stops.txt": "stop_id,stop_name\n1,Mill\n", "routes.txt": "route_id\nX\n"})
    given = archives_df(spark, [(1, "city", late, 10), (2, "city", stops("Quay"), 20), (3, "city", stops("Road"), 20000)])
    warehouse = Warehouse(spark, f"{scratch}/wh")
    for ids in ("archive_id = 2", "archive_id in (1, 2)", "true"):
        runs = weekly_refresh(spark, given.where(ids), warehouse, f"{scratch}/a")
        last = runs.agg(F.max("week_start")).first()[0]
        reported = {r.table_name: r.archive_id for r in runs.where(F.col("week_start") == last).collect()}
        held = {r.table_name: r.archive_id for r in warehouse.read_table("feed_snapshot").collect()}
        assert reported == held
        name = warehouse.read_table("raw_stops").first().stop_name
        assert name == {2: "Quay", 3: "Road"}[held["stops"]]
    assert held == {"stops": 3, "routes": 1}
