"""The timetable history against a plain walk through each feed's loads, in one run and in several."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import table_folder
from feeds import archives_df, zip_bytes
from transitlake.plans import history
from transitlake.plans.deliveries import ITEM_IDS, comparable_rows
from transitlake.plans.ingest import load_report, stage_records
from transitlake.plans.publish import Warehouse
from transitlake.sources.tables import read_archives


def plain(archives, scratch):
    """(versions, rows of each version) from every load's items in turn."""
    staged = stage_records(archives, f"{scratch}/plain")
    report = load_report(archives.select("archive_id", "feed_name", "received_at"), staged).collect()
    held = {}
    for table in ITEM_IDS:
        for r in comparable_rows(staged, table).collect():
            held.setdefault((r.archive_id, table), {}).setdefault(r["item"], set()).add(tuple(r)[3:])
    versions, rows, now = {}, {}, {}
    for load in sorted((r for r in report if r.status == "loaded"), key=lambda r: (r.received_at, r.archive_id)):
        table, items = (load.feed_name, load.table_name), held.get((load.archive_id, load.table_name), {})
        current = now.setdefault(table, {})
        for item in [i for i in current if items.get(i) != current[i][1]]:
            key, _ = current.pop(item)
            versions[key][2] = load.received_at
        for item, said in items.items():
            if item not in current:
                key = (*table, item, load.archive_id)
                current[item] = key, said
                versions[key] = [None, load.received_at, None]
                rows[key] = said
            versions[current[item][0]][0] = load.archive_id
    return {(*k, *v) for k, v in versions.items()}, {(*k, *r) for k, said in rows.items() for r in said}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_one_run_equals_several(spark, scratch, folder):
    archives = read_archives(spark, table_folder(folder))
    versions, rows = plain(archives, scratch)
    times = sorted(r.received_at for r in archives.select("received_at").collect())
    for name, parts in (("once", [times[-1]]), ("parts", [times[len(times) // 3], times[-2], times[-1], times[-1]])):
        warehouse = Warehouse(spark, f"{scratch}/{name}")
        for until in parts:
            found = history.timetable_history(spark, archives.where(F.col("received_at") <= F.lit(until)), warehouse, f"{scratch}/s")
        assert sorted(map(tuple, found.collect()), key=str) == sorted(versions, key=str)
        assert sorted(map(tuple, history.version_rows(warehouse).collect()), key=str) == sorted(rows, key=str)


def test_late_deliveries_and_empty_members(spark, scratch):
    stops = lambda *ids: zip_bytes({"stops.txt": "stop_id,stop_name\n" + "".join(f"{i},Quay {i}\n" for i in ids)})
    archives = archives_df(spark, [(1, "city", stops(1, 2)), (2, "city", stops(1)), (3, "city", b"no archive"), (4, "city", stops(1, 2, 2)),
                                   (5, "city", stops()), (6, "city", stops(2)), (7, "town", stops(1))])
    warehouse = Warehouse(spark, f"{scratch}/wh")
    history.timetable_history(spark, archives.where("archive_id not in (2, 6)"), warehouse, f"{scratch}/s")
    found = {tuple(r)[2:5]: r.valid_to is None for r in history.timetable_history(spark, archives, warehouse, f"{scratch}/s").where("feed_name = 'city'").collect()}
    assert found == {("1", 1, 4): False, ("2", 1, 1): False, ("2", 4, 4): False, ("2", 6, 6): True}
