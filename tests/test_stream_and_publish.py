"""Continuous ingestion equals the batch load; publishing is all-or-nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feeds import archives_df, network_feed, zip_bytes
from conftest import table_folder
from transitlake.plans.ingest import ingest
from transitlake.plans.publish import Warehouse
from transitlake.sources.tables import read_archives
from transitlake.streaming.feed_stream import FeedStream, parquet_inbox, run_until_caught_up


def _inbox(archives, folder, parts):
    """Write deliveries as ``parts`` Parquet files in arrival order, one write per file."""
    ordered = archives.orderBy("received_at", "archive_id").toPandas()
    size = -(-len(ordered) // parts)
    spark = archives.sparkSession
    for i in range(parts):
        chunk = ordered.iloc[i * size:(i + 1) * size]
        if len(chunk):
            spark.createDataFrame(chunk, archives.schema).coalesce(1).write.parquet(f"{folder}/part{i:03d}")


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("parts", [1, 4])
def test_stream_equals_batch(spark, scratch, parts):
    archives = read_archives(spark, table_folder("sf0.001"))
    batch = ingest(spark, archives, Warehouse(spark, f"{scratch}/wh"), f"{scratch}/staged")
    _inbox(archives, f"{scratch}/inbox", parts)
    stream = FeedStream(spark, f"{scratch}/stream")
    deliveries = parquet_inbox(spark, f"{scratch}/inbox/*", files_per_batch=1)
    report = run_until_caught_up(stream, deliveries)
    cols = ["archive_id", "feed_name", "table_name", "status", "rows_loaded"]
    assert _rows(report, cols) == _rows(batch.report, cols)
    snap_cols = ["feed_name", "table_name", "archive_id", "rows"]
    assert _rows(stream.current_snapshot(), snap_cols) == _rows(batch.snapshot, snap_cols)
    stop_cols = ["feed_name", "stop_id", "stop_name", "stop_lat", "stop_lon"]
    assert _rows(stream.raw_table("stops"), stop_cols) == _rows(batch.raw_table("stops"), stop_cols)


def test_stream_restart_reports_each_archive_once(spark, scratch):
    first = archives_df(spark, [(1, "city", zip_bytes(network_feed()), 0)])
    second = archives_df(spark, [(2, "city", zip_bytes({"routes.txt": "route_id\nX\n"}), 5),
                                 (3, "town", b"broken", 6)])
    first.write.parquet(f"{scratch}/inbox/a")
    stream = FeedStream(spark, f"{scratch}/stream")
    run_until_caught_up(stream, parquet_inbox(spark, f"{scratch}/inbox/*", files_per_batch=1))
    second.write.parquet(f"{scratch}/inbox/b")
    restarted = FeedStream(spark, f"{scratch}/stream")
    report = run_until_caught_up(restarted, parquet_inbox(spark, f"{scratch}/inbox/*", files_per_batch=1))
    counts = report.groupBy("archive_id").count().collect()
    assert sorted((r.archive_id, r["count"]) for r in counts) == [(1, 4), (2, 4), (3, 4)]
    assert restarted.raw_table("routes").where("feed_name = 'city'").count() == 1
    assert restarted.raw_table("stops").where("feed_name = 'city'").count() == 5


def test_failed_publish_keeps_previous_version(spark, scratch):
    warehouse = Warehouse(spark, f"{scratch}/wh")
    first = spark.range(5).withColumnRenamed("id", "n")
    warehouse.publish_table(first, "numbers")
    broken = spark.range(5).select(
        F.when(F.col("id") < 3, F.col("id")).otherwise(F.raise_error(F.lit("boom"))).alias("n"))
    with pytest.raises(Exception):
        warehouse.publish_table(broken, "numbers")
    assert sorted(r.n for r in warehouse.read_table("numbers").collect()) == [0, 1, 2, 3, 4]
    warehouse.publish_table(first, "numbers")
    assert warehouse.read_table("numbers").count() == 5
