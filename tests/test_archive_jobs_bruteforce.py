"""Archive jobs equal a plain Python reading of every delivered archive (zipfile + pandas)."""

from __future__ import annotations

import io
import zipfile
from collections import Counter

import pandas as pd
import pytest

from conftest import table_folder
from test_ingest_bruteforce import WANTED, expected_report
from transitlake import jobs
from transitlake.sources.tables import read_archives

FOLDERS = ["sf0.001", "odd"]
MEMBERS = [f"{t}.txt" for t in WANTED]
TOKENS = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
          "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}


def archives_of(spark, folder):
    return read_archives(spark, table_folder(folder)).toPandas()


def open_zip(content):
    try:
        return zipfile.ZipFile(io.BytesIO(content))
    except Exception:
        return None


def text_frame(data: bytes) -> pd.DataFrame:
    """Every field of a member as text, empty fields as empty text."""
    return pd.read_csv(io.BytesIO(data), dtype=str, encoding="utf-8-sig", keep_default_na=False,
                       na_filter=False, skip_blank_lines=True)


@pytest.mark.parametrize("folder", FOLDERS)
def test_manifest_member_bytes_and_missing(spark, folder):
    archives = archives_of(spark, folder)
    manifest, members, missing = Counter(), Counter(), Counter()
    for row in archives.itertuples():
        zf = open_zip(row.content)
        if zf is None:
            manifest[(row.archive_id, False, None)] += 1
            continue
        for name in zf.namelist() or [None]:
            manifest[(row.archive_id, True, name)] += 1
        for member in MEMBERS:
            if member in zf.namelist():
                data = zf.read(member)
                members[(row.archive_id, member, data, len(data))] += 1
            else:
                missing[(row.archive_id, member, member[:-4])] += 1
    path = table_folder(folder)
    assert Counter(tuple(r) for r in jobs.feed_manifest(spark, path).collect()) == manifest
    assert Counter((r.archive_id, r.member, bytes(r.content), r.n_bytes)
                   for r in jobs.zip_member_scan(spark, path).collect()) == members
    assert Counter(tuple(r) for r in jobs.missing_member_skip(spark, path).collect()) == missing


@pytest.mark.parametrize("folder", FOLDERS)
def test_fields_conform_and_tokens(spark, folder):
    archives = archives_of(spark, folder)
    fields, conformed, tokens = Counter(), Counter(), Counter()
    for row in archives.itertuples():
        zf = open_zip(row.content)
        if zf is None:
            continue
        for member in MEMBERS:
            if member not in zf.namelist():
                continue
            frame = text_frame(zf.read(member))
            header = list(frame.columns)
            wanted = WANTED[member[:-4]]
            for i, rec in enumerate(frame.itertuples(index=False), start=1):
                values = list(rec)
                for name, value in zip(header, values):
                    fields[(row.archive_id, member, i, name, value)] += 1
                for pos, name in enumerate(wanted, start=1):
                    value = values[header.index(name)] if name in header else None
                    conformed[(row.archive_id, member, i, pos, name, value)] += 1
                    tokens[(row.archive_id, member, i, name, None if value in TOKENS else value)] += 1
    path = table_folder(folder)
    assert Counter(tuple(r) for r in jobs.csv_text_scan(spark, path).collect()) == fields
    assert Counter(tuple(r) for r in jobs.conform_columns(spark, path).collect()) == conformed
    assert Counter(tuple(r) for r in jobs.null_tokens(spark, path).collect()) == tokens


@pytest.mark.parametrize("folder", FOLDERS)
def test_counts_typed_stops_and_snapshot(spark, folder):
    archives = archives_of(spark, folder)
    report = expected_report(archives)
    drop, typed = Counter(), Counter()
    for row in archives.itertuples():
        zf = open_zip(row.content)
        if zf is None:
            continue
        for member in MEMBERS:
            if member not in zf.namelist():
                continue
            table = member[:-4]
            full = pd.read_csv(io.BytesIO(zf.read(member)), dtype=str, encoding="utf-8-sig",
                               usecols=lambda c, cols=WANTED[table]: c in cols)
            kept = full.dropna(how="all")
            drop[(row.archive_id, member, len(full), len(kept))] += 1
            if table == "stops" and report[(row.archive_id, "stops")][0] == "loaded":
                for col in WANTED["stops"]:
                    if col not in kept:
                        kept[col] = None
                for rec in kept.itertuples():
                    typed[(row.archive_id,
                           None if pd.isna(rec.stop_id) else rec.stop_id,
                           None if pd.isna(rec.stop_name) else rec.stop_name,
                           None if pd.isna(rec.stop_lat) else float(rec.stop_lat),
                           None if pd.isna(rec.stop_lon) else float(rec.stop_lon))] += 1
    path = table_folder(folder)
    assert Counter(tuple(r) for r in jobs.drop_empty_rows(spark, path).collect()) == drop

    def norm(values):
        return tuple("nan" if isinstance(v, float) and v != v else v for v in values)

    assert Counter(norm(r) for r in jobs.typed_bulk_load(spark, path).collect()) == Counter(
        norm(k) for k in typed.elements())
    loads = {(a, t): n for (a, t), (s, n) in report.items() if s == "loaded"}
    assert {(r.archive_id, r.table_name): r.rows for r in jobs.load_row_count(spark, path).collect()} == loads
    stamps = jobs.stamp_loaded_at(spark, path).collect()
    assert {(r.archive_id, r.table_name): r.rows for r in stamps} == loads
    assert all(r.distinct_stamps == (1 if r.rows else 0) for r in stamps)
    assert all((r.loaded_at is None) == (r.rows == 0) for r in stamps)
    order = archives.sort_values(["received_at", "archive_id"])
    latest = {}
    for row in order.itertuples():
        for table in WANTED:
            status, rows = report[(row.archive_id, table)]
            if status == "loaded":
                latest[(row.feed_name, table)] = (row.archive_id, row.received_at.to_pydatetime(), rows)
    snap = {(r.feed_name, r.table_name): (r.archive_id, r.received_at, r.rows)
            for r in jobs.latest_feed_snapshot(spark, path).collect()}
    assert snap == latest
