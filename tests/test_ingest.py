"""Loading archives: statuses, cleaning rules, typing and per-feed replacement."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feeds import archives_df, csv_text, network_feed, zip_bytes
from transitlake.plans.ingest import ingest, load_report, stage_records
from transitlake.plans.publish import Warehouse
from transitlake.sources import archives as zips


def run_ingest(spark, scratch, deliveries):
    archives = archives_df(spark, deliveries)
    result = ingest(spark, archives, Warehouse(spark, f"{scratch}/wh"), f"{scratch}/staged")
    report = {(r.archive_id, r.table_name): (r.status, r.rows_loaded) for r in result.report.collect()}
    return result, report


def test_network_loads_every_table(spark, scratch):
    result, report = run_ingest(spark, scratch, [(1, "city", zip_bytes(network_feed()))])
    assert report == {
        (1, "routes"): ("loaded", 4),
        (1, "stops"): ("loaded", 5),
        (1, "trips"): ("loaded", 5),
        (1, "stop_times"): ("loaded", 12),
    }
    stops = result.raw_table("stops")
    assert stops.count() == 5
    assert stops.where("stop_id = 'mill'").first().stop_lat == 43.65
    assert result.raw_table("stop_times").select(F.count_distinct("loaded_at")).first()[0] == 1
    assert result.raw_table("stop_times").schema["stop_sequence"].dataType.typeName() == "integer"


def test_columns_are_matched_by_name(spark, scratch):
    # Reordered columns, an extra column and a missing one.
    routes = "route_color,route_type,route_short_name,route_id\nFF0000,3,10,007\n"
    result, report = run_ingest(spark, scratch, [(1, "city", zip_bytes({"routes.txt": routes}))])
    row = result.raw_table("routes").first()
    assert (row.route_id, row.agency_id, row.route_short_name, row.route_long_name, row.route_type) == (
        "007", None, "10", None, "3")
    assert report[(1, "routes")] == ("loaded", 1)


def test_missing_value_words_become_null(spark, scratch):
    stops = csv_text(
        ["stop_id", "stop_name", "stop_lat", "stop_lon"],
        [["1", "NA", "43.7", "-79.4"], ["2", "", "43.7", "-79.4"], ["3", " ", "43.7", "-79.4"],
         ["4", "Null", "nan", "-79.4"], ["5", "N/A", "", "NULL"]],
    )
    result, _ = run_ingest(spark, scratch, [(1, "city", zip_bytes({"stops.txt": stops}))])
    names = {r.stop_id: (r.stop_name, r.stop_lat, r.stop_lon) for r in result.raw_table("stops").collect()}
    assert names["1"][0] is None and names["2"][0] is None
    assert names["3"][0] == " "
    assert names["4"][0] == "Null" and names["4"][1] is None
    assert names["5"] == (None, None, None)


def test_quoting_bom_and_crlf(spark, scratch):
    # A byte-order mark, CRLF line ends, a quoted comma, a doubled quote and a line break in quotes.
    text = ('﻿stop_id,stop_name,stop_lat,stop_lon\r\n'
            '1,"Main St, North",43.7,-79.4\r\n'
            '2,"The ""Hub""",43.7,-79.4\r\n'
            '3,"Two\nLines",43.7,-79.4\r\n')
    result, _ = run_ingest(spark, scratch, [(1, "city", zip_bytes({"stops.txt": text}))])
    names = {r.stop_id: r.stop_name for r in result.raw_table("stops").collect()}
    assert names == {"1": "Main St, North", "2": 'The "Hub"', "3": "Two\nLines"}


def test_empty_records_are_dropped(spark, scratch):
    # A line of bare commas and a record filled only in an unwanted column.
    text = "stop_id,stop_name,zone,stop_lat,stop_lon\n,,,,\n,,Z1,,\n1,A,,43.7,-79.4\n\n"
    result, report = run_ingest(spark, scratch, [(1, "city", zip_bytes({"stops.txt": text}))])
    assert report[(1, "stops")] == ("loaded", 1)
    assert [r.stop_id for r in result.raw_table("stops").collect()] == ["1"]


@pytest.mark.parametrize(
    "member, bad",
    [
        ("stops.txt", "stop_id,stop_name,stop_lat,stop_lon\n1,A,north,-79.4\n"),
        ("stops.txt", "stop_id,stop_name,stop_lat,stop_lon\n1,A,\"43,7\",-79.4\n"),
        ("stops.txt", "stop_id,stop_name,stop_lat,stop_lon\n1,A,1d,-79.4\n"),
        ("stop_times.txt", "trip_id,arrival_time,departure_time,stop_id,stop_sequence\nT1,7:00:00,7:00:00,1,x\n"),
        ("stop_times.txt", "trip_id,arrival_time,departure_time,stop_id,stop_sequence\nT1,7:00:00,7:00:00,1,1.0\n"),
        ("stop_times.txt", "trip_id,arrival_time,departure_time,stop_id,stop_sequence\nT1,7:00:00,7:00:00,1,3000000000\n"),
    ],
)
def test_bad_number_fails_member_and_keeps_old_rows(spark, scratch, member, bad):
    good = network_feed()
    broken = {member: bad}
    result, report = run_ingest(spark, scratch, [(1, "city", zip_bytes(good)), (2, "city", zip_bytes(broken))])
    table = member[:-4]
    assert report[(2, table)] == ("failed", None)
    assert result.raw_table(table).count() == (5 if table == "stops" else 12)
    snap = {r.table_name: r.archive_id for r in result.snapshot.collect()}
    assert snap[table] == 1


def test_valid_number_forms(spark, scratch):
    text = ("stop_id,stop_name,stop_lat,stop_lon,x\n"
            "1,A, 43.5 ,-79,\n2,B,+4.35e1,-.5,\n3,C,Infinity,-inf,\n4,D,1.,7,\n")
    result, report = run_ingest(spark, scratch, [(1, "city", zip_bytes({"stops.txt": text}))])
    assert report[(1, "stops")] == ("loaded", 4)
    got = {r.stop_id: (r.stop_lat, r.stop_lon) for r in result.raw_table("stops").collect()}
    assert got["1"] == (43.5, -79.0) and got["2"] == (43.5, -0.5)
    assert got["3"] == (float("inf"), float("-inf")) and got["4"] == (1.0, 7.0)


def test_missing_subfolder_header_only_and_invalid(spark, scratch):
    good = network_feed()
    later = {"gtfs/routes.txt": good["routes.txt"], "stops.txt": "stop_id,stop_name,stop_lat,stop_lon\n"}
    deliveries = [
        (1, "city", zip_bytes(good)),
        (2, "city", zip_bytes(later)),
        (3, "city", b"<html>502 Bad Gateway</html>"),  # an error page, not a ZIP
        (4, "city", b""),
        (5, "city", zip_bytes(good)[:200]),  # a cut-short transfer
    ]
    result, report = run_ingest(spark, scratch, deliveries)
    assert report[(2, "routes")] == ("missing", None)
    assert report[(2, "stops")] == ("loaded", 0)
    assert report[(2, "trips")] == ("missing", None)
    for archive in (3, 4, 5):
        assert {report[(archive, t)] for t in ("routes", "stops", "trips", "stop_times")} == {("invalid", None)}
    assert result.raw_table("routes").count() == 4
    assert result.raw_table("stops").count() == 0
    assert result.raw_table("trips").count() == 5


def test_late_delivery_and_redelivery_order(spark, scratch):
    # Archive 2 arrives after archive 3 although it is older; received order decides.
    first = network_feed()
    small = {"routes.txt": "route_id,route_short_name\nX1,1\n"}
    deliveries = [(1, "city", zip_bytes(first), 0), (3, "city", zip_bytes(small), 10),
                  (2, "city", zip_bytes(first), 20), (4, "town", zip_bytes(small), 5),
                  (5, "town", zip_bytes(small), 5)]
    result, report = run_ingest(spark, scratch, deliveries)
    snap = {(r.feed_name, r.table_name): (r.archive_id, r.rows) for r in result.snapshot.collect()}
    assert snap[("city", "routes")] == (2, 4)
    assert snap[("town", "routes")] == (5, 1)  # same arrival: larger archive_id is applied last
    routes = result.raw_table("routes")
    assert routes.where("feed_name = 'town'").count() == 1
    assert routes.where("feed_name = 'city'").count() == 4


def test_rerun_replaces_rather_than_appends(spark, scratch):
    archives = archives_df(spark, [(1, "city", zip_bytes(network_feed()))])
    warehouse = Warehouse(spark, f"{scratch}/wh")
    ingest(spark, archives, warehouse, f"{scratch}/staged1")
    again = ingest(spark, archives, warehouse, f"{scratch}/staged2")
    assert again.raw_table("stop_times").count() == 12


def test_fields_keep_text_exactly(spark):
    text = 'route_id,route_short_name,x\n007, 12 ,"a,b"\n008,,\n'
    archives = archives_df(spark, [(1, "city", zip_bytes({"routes.txt": text}))])
    fields = {(r.record_no, r.field): r.value for r in zips.member_fields(archives).collect()}
    assert fields == {(1, "route_id"): "007", (1, "route_short_name"): " 12 ", (1, "x"): "a,b",
                      (2, "route_id"): "008", (2, "route_short_name"): "", (2, "x"): ""}


def test_manifest_lists_entries_exactly(spark):
    archives = archives_df(spark, [(1, "a", zip_bytes({"gtfs/Routes.txt": "x\n", "stops.txt": "y\n"})),
                                   (2, "a", b"not a zip")])
    rows = sorted((r.archive_id, r.is_valid, r.member) for r in zips.manifest(archives).collect())
    assert rows == [(1, True, "gtfs/Routes.txt"), (1, True, "stops.txt"), (2, False, None)]


def test_report_matches_staged_counts(spark, scratch):
    archives = archives_df(spark, [(1, "city", zip_bytes(network_feed()))])
    staged = stage_records(archives, f"{scratch}/staged")
    report = load_report(archives.select("archive_id", "feed_name", "received_at"), staged)
    assert report.where("status = 'loaded'").count() == 4


def test_ragged_rows_and_bad_bytes_use_the_fallback_reader(spark, scratch):
    # A short record, a long record and a byte sequence that is not UTF-8.
    text = b"stop_id,stop_name,stop_lat,stop_lon\n1,A\n2,B,43.7,-79.4,extra\n3,\xff\xfe,43.7,-79.4\n"
    result, report = run_ingest(spark, scratch, [(1, "city", zip_bytes({"stops.txt": text}))])
    assert report[(1, "stops")] == ("loaded", 3)
    rows = {r.stop_id: (r.stop_name, r.stop_lat) for r in result.raw_table("stops").collect()}
    assert rows["1"] == ("A", None) and rows["2"] == ("B", 43.7)
    assert rows["3"][0] is not None and rows["3"][1] == 43.7


def test_load_history_marks_the_current_load(spark, scratch):
    from transitlake.plans.ingest import load_history

    small = {"routes.txt": "route_id\nX\n"}
    result, _ = run_ingest(spark, scratch, [(1, "city", zip_bytes(network_feed()), 0),
                                            (2, "city", zip_bytes(small), 5), (3, "city", b"", 9)])
    history = {(r.archive_id, r.table_name): (r.status, r.is_current)
               for r in load_history(result.report, result.snapshot).collect()}
    assert history[(1, "routes")] == ("loaded", False)
    assert history[(2, "routes")] == ("loaded", True)
    assert history[(1, "stops")] == ("loaded", True)
    assert history[(2, "stops")] == ("missing", False)
    assert history[(3, "trips")] == ("invalid", False)


def test_fields_of_ragged_member(spark):
    text = "route_id,route_short_name\n1\n2,b\n"
    archives = archives_df(spark, [(1, "city", zip_bytes({"routes.txt": text}))])
    fields = {(r.record_no, r.field): r.value for r in zips.member_fields(archives).collect()}
    assert fields == {(1, "route_id"): "1", (1, "route_short_name"): None,
                      (2, "route_id"): "2", (2, "route_short_name"): "b"}


def test_large_member_with_a_late_ragged_row(spark):
    # A member bigger than one Arrow block whose short record comes near the end.
    lines = ["trip_id,arrival_time,departure_time,stop_id,stop_sequence"]
    lines += [f"T{i},7:00:00,7:01:00,S{i % 50},{i}" for i in range(400_000)]
    lines.insert(399_000, "Tshort,8:00:00")
    archives = archives_df(spark, [(1, "city", zip_bytes({"stop_times.txt": "\n".join(lines) + "\n"}))])
    records = zips.member_records(archives).where("record_no >= 1")
    stats = records.agg({"record_no": "max", "*": "count"}).first()
    assert stats[0] == 400_001 and stats[1] == 400_001
    assert records.select("record_no").distinct().count() == 400_001
    short = records.where("c1 = 'Tshort'").first()
    assert short.record_no == 399_000 and short.c3 is None and short.c5 is None
    assert records.where("record_no = 400001").first().c1 == "T399999"
