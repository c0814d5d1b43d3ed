"""The load report and stored tables equal a plain pandas reading of every archive."""

from __future__ import annotations

import io
import math
import re
import zipfile

import pandas as pd
import pytest

from conftest import table_folder
from transitlake import jobs
from transitlake.sources.tables import read_archives

WANTED = {
    "routes": ["route_id", "agency_id", "route_short_name", "route_long_name", "route_type"],
    "stops": ["stop_id", "stop_name", "stop_lat", "stop_lon"],
    "trips": ["route_id", "service_id", "trip_id", "trip_headsign", "direction_id"],
    "stop_times": ["trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence"],
}
NUMBERS = {"stops": ["stop_lat", "stop_lon"], "stop_times": ["stop_sequence"]}


def _float_ok(text: str) -> bool:
    if re.search(r"[_dDfFxX]", text):
        return False
    try:
        float(text)
        return True
    except ValueError:
        return False


def _int_ok(text: str) -> bool:
    try:
        value = int(text.strip())
    except ValueError:
        return False
    return -(2**31) <= value < 2**31 and "_" not in text


def expected_report(archives: pd.DataFrame) -> dict:
    out = {}
    for archive_id, content in zip(archives.archive_id, archives.content):
        try:
            zf = zipfile.ZipFile(io.BytesIO(content))
        except Exception:
            zf = None
        for table, columns in WANTED.items():
            key = (int(archive_id), table)
            if zf is None:
                out[key] = ("invalid", None)
                continue
            member = f"{table}.txt"
            if member not in zf.namelist():
                out[key] = ("missing", None)
                continue
            frame = pd.read_csv(io.BytesIO(zf.read(member)), dtype=str, encoding="utf-8-sig",
                                usecols=lambda c, cols=columns: c in cols)
            frame = frame.dropna(how="all")
            bad = False
            for col in NUMBERS.get(table, []):
                if col in frame:
                    check = _int_ok if col == "stop_sequence" else _float_ok
                    bad |= not all(check(v) for v in frame[col].dropna())
            out[key] = ("failed", None) if bad else ("loaded", len(frame))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_report_matches_pandas(spark, folder):
    path = table_folder(folder)
    archives = read_archives(spark, path).toPandas()
    expected = expected_report(archives)
    actual = {(r.archive_id, r.table_name): (r.status, r.rows_loaded)
              for r in jobs.ingest_feed(spark, path).collect()}
    assert actual == expected


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_stored_stops_match_pandas(spark, folder):
    path = table_folder(folder)
    archives = read_archives(spark, path).toPandas().sort_values(["received_at", "archive_id"])
    report = expected_report(archives)
    latest = {}
    for row in archives.itertuples():
        if report[(row.archive_id, "stops")][0] == "loaded":
            latest[row.feed_name] = row
    expected = []
    for feed, row in latest.items():
        zf = zipfile.ZipFile(io.BytesIO(row.content))
        frame = pd.read_csv(io.BytesIO(zf.read("stops.txt")), dtype=str, encoding="utf-8-sig",
                            usecols=lambda c: c in WANTED["stops"]).dropna(how="all")
        for col in WANTED["stops"]:
            if col not in frame:
                frame[col] = None
        for rec in frame.itertuples():
            lat = None if pd.isna(rec.stop_lat) else float(rec.stop_lat)
            lon = None if pd.isna(rec.stop_lon) else float(rec.stop_lon)
            expected.append((feed, row.archive_id, None if pd.isna(rec.stop_id) else rec.stop_id,
                             None if pd.isna(rec.stop_name) else rec.stop_name, lat, lon))
    actual = [tuple(r) for r in jobs.full_refresh(spark, path).collect()]

    def key(t):
        return tuple("" if v is None or (isinstance(v, float) and math.isnan(v)) else str(v) for v in t)

    assert sorted(actual, key=key) == sorted(expected, key=key)
