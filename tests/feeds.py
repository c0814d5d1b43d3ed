"""Builders for small feeds and archive tables used by the tests.

All names, ids and times here are made up for the tests.
"""

from __future__ import annotations

import io
import zipfile
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

import network
from transitlake.schemas import ARCHIVE_SCHEMA, TABLE_MEMBERS, WANTED_COLUMNS


def zip_bytes(members: dict[str, str | bytes]) -> bytes:
    """A ZIP archive holding ``members`` (name -> text or bytes)."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(name, data if isinstance(data, bytes) else data.encode("utf-8"))
    return buf.getvalue()


def csv_text(header: list[str], rows: list[list[object]]) -> str:
    import csv

    buf = io.StringIO()
    writer = csv.writer(buf, lineterminator="\n")
    writer.writerow(header)
    for row in rows:
        writer.writerow(row)
    return buf.getvalue()


def network_feed() -> dict[str, str]:
    """The members of a feed that delivers the small network."""
    rows = {"routes": network.ROUTES, "stops": network.STOPS, "trips": network.TRIPS, "stop_times": network.STOP_TIMES}
    return {TABLE_MEMBERS[table]: csv_text(list(WANTED_COLUMNS[table]), [list(r) for r in rows[table]]) for table in rows}


BASE_TIME = datetime(2026, 3, 1, 6, 0, 0)


def archives_df(spark: SparkSession, deliveries: list[tuple]) -> DataFrame:
    """Archive rows from (archive_id, feed_name, content bytes[, minutes after BASE_TIME])."""
    rows = []
    for item in deliveries:
        archive_id, feed, content = item[:3]
        minutes = item[3] if len(item) > 3 else archive_id
        rows.append((archive_id, feed, f"inbox/{feed}/gtfs.zip", BASE_TIME + timedelta(minutes=minutes), content))
    return spark.createDataFrame(rows, ARCHIVE_SCHEMA)
