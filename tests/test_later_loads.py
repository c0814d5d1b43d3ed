"""Loads after the first: what bad deliveries leave in place, and how a stream goes on."""

from __future__ import annotations

import io
import zipfile
from datetime import datetime

from tables import network_tables
from transitlake import jobs
from transitlake.plans.ingest import ingest
from transitlake.plans.publish import Warehouse
from transitlake.schemas import ARCHIVE_SCHEMA, raw_schema

# Invented members; the archives below are damaged on purpose.
STOPS = "stop_id,stop_name,stop_lat,stop_lon\n{id},Quay,43.1,-79.2\n"
ROUTES = "route_id,route_short_name,route_long_name,route_type\nR{id},9,Quay - Mill,3\n"


def packed(**members: str) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(f"{name}.txt", text)
    return out.getvalue()


def damaged(content: bytes) -> bytes:
    """Overwrite compressed bytes of the first member; the directory stays sound."""
    start = content.index(b"stops.txt") + len("stops.txt")
    return content[:start] + b"\xff" * 12 + content[start + 12 :]


def deliveries(spark, *rows):
    return spark.createDataFrame(
        [(i, feed, f"{i}.zip", datetime(2026, 1, 1, 0, i), bytearray(content)) for i, feed, content in rows], ARCHIVE_SCHEMA)


def stop_ids(result) -> set:
    return {(r.feed_name, r.stop_id) for r in result.raw_table("stops").collect()}


def test_bad_deliveries_keep_earlier_rows(spark, scratch):
    warehouse = Warehouse(spark, f"{scratch}/wh")
    first = deliveries(spark, (1, "north", packed(stops=STOPS.format(id=1), routes=ROUTES.format(id=1))),
                       (2, "south", packed(stops=STOPS.format(id=2))))
    assert stop_ids(ingest(spark, first, warehouse, f"{scratch}/a")) == {("north", "1"), ("south", "2")}
    second = deliveries(spark, (3, "north", b"<html>error</html>"), (4, "south", packed(stops=STOPS.format(id=4))))
    result = ingest(spark, second, warehouse, f"{scratch}/b")
    assert stop_ids(result) == {("north", "1"), ("south", "4")}
    assert {r.archive_id for r in result.report.collect()} == {3, 4}
    held = {(r.feed_name, r.table_name): r.archive_id for r in result.snapshot.collect()}
    assert held == {("north", "stops"): 1, ("north", "routes"): 1, ("south", "stops"): 4}
    assert warehouse.remove_old_versions("raw_stops", keep=1) == []  # its files hold the rows of "north"


def test_damaged_member_fails_alone(spark, scratch):
    bad = damaged(packed(stops=STOPS.format(id=1), routes=ROUTES.format(id=1)))
    quotes = STOPS.format(id=3) + '3,"' + "x" * 200_000 + "\n"
    given = deliveries(spark, (1, "north", bad), (2, "south", packed(stops=STOPS.format(id=2))), (3, "west", packed(stops=quotes)))
    result = ingest(spark, given, Warehouse(spark, f"{scratch}/wh"), f"{scratch}/s")
    status = {(r.archive_id, r.table_name): r.status for r in result.report.collect()}
    assert status[1, "stops"] == "failed" and status[1, "routes"] == "loaded"
    assert status[2, "stops"] == "loaded"
    assert ("south", "2") in stop_ids(result)


def test_stream_job_reads_a_folder_of_files_and_resumes(spark, scratch):
    path = f"{scratch}/feed_archives.parquet"
    columns = ["archive_id", "table_name", "status", "rows_loaded"]
    rows = lambda df: sorted(df.select(*columns).collect(), key=str)
    deliveries(spark, (1, "north", packed(stops=STOPS.format(id=1)))).write.parquet(path)
    assert rows(jobs.feed_stream_ingest(spark, scratch)) == rows(jobs.ingest_feed(spark, scratch))
    deliveries(spark, (2, "south", packed(stops=STOPS.format(id=2)))).write.mode("append").parquet(path)
    assert rows(jobs.feed_stream_ingest(spark, scratch)) == rows(jobs.ingest_feed(spark, scratch))


def test_view_shows_a_replaced_table(spark, scratch):
    def write(trip: str) -> None:
        row = ("r", "s", trip, "h", "0", datetime(2026, 1, 1))
        spark.createDataFrame([row], raw_schema("trips")).write.mode("overwrite").parquet(f"{scratch}/raw_trips.parquet")

    write("t1")
    assert [r.trip_id for r in jobs.materialize_view(spark, scratch).collect()] == ["t1"]
    write("t2")
    assert [r.trip_id for r in spark.table("stg_trips").collect()] == ["t2"]


def test_staging_views_show_replaced_tables(spark, scratch):
    for table, raw in network_tables(spark).as_dict().items():
        raw.write.parquet(f"{scratch}/raw_{table}.parquet")
    jobs.refresh_models(spark, scratch)
    network_tables(spark).routes.limit(1).write.mode("overwrite").parquet(f"{scratch}/raw_routes.parquet")
    assert spark.table("stg_routes").count() == 1
