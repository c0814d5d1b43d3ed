"""Ingesting archives continuously as they are delivered.

Deliveries are read as a stream (any streaming DataFrame with the archive
columns, such as a Parquet inbox folder). Each micro-batch runs the batch
loader's steps on its archives (see ``plans.ingest``) and writes, below one
stream folder:

* ``staged/attempt=A``  - the batch's decoded records, removed once the batch is done,
* ``report/attempt=A``  - its load report rows,
* ``tables/<table>/attempt=A/feed_name=F`` - rows of loads that became current,
* ``snapshot/attempt=A`` - which archive each feed's tables now hold,
* ``_batches``          - one line per finished batch: (batch_id, attempt).

``A`` is unique per attempt at a batch, so a replayed batch never overwrites
or duplicates earlier files; readers take the last finished attempt of every
batch. Progress is kept in the stream's checkpoint, so a restart resumes
after the last committed batch. The snapshot is carried from batch to batch
with the same (received_at, archive_id) rule as the batch loader, so the
result does not depend on how deliveries are split into batches.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.plans.ingest import load_report, snapshot, stage_records, typed_rows
from transitlake.session import path_exists, remove_own_folder
from transitlake.schemas import ARCHIVE_SCHEMA, RAW_TABLES, WANTED_COLUMNS, raw_schema

BATCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("finished_at", T.TimestampNTZType()),
    ]
)
REPORT_COLUMNS = ("archive_id", "feed_name", "table_name", "status", "rows_loaded")
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("feed_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("archive_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("rows", T.LongType()),
        T.StructField("source_attempt", T.StringType()),
    ]
)


class FeedStream:
    """State and outputs of one continuous ingestion, kept below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- reading the outputs -------------------------------------------------

    def finished_attempts(self) -> DataFrame:
        """(batch_id, attempt) of the last finished attempt of every batch."""
        log = self.spark.read.schema(BATCH_LOG_SCHEMA).json(f"{self.root}/_batches")
        return log.groupBy("batch_id").agg(F.max_by("attempt", "finished_at").alias("attempt"))

    def _has_batches(self) -> bool:
        return path_exists(self.spark, f"{self.root}/_batches")

    def report(self) -> DataFrame:
        """The load report of every delivery processed so far."""
        schema = T.StructType(
            [T.StructField(c, T.LongType() if c in ("archive_id", "rows_loaded") else T.StringType())
             for c in REPORT_COLUMNS]
            + [T.StructField("attempt", T.StringType())]
        )
        if not self._has_batches():
            return self.spark.createDataFrame([], schema).drop("attempt")
        reports = self.spark.read.schema(schema).parquet(f"{self.root}/report")
        return reports.join(self.finished_attempts().select("attempt"), "attempt", "left_semi").select(
            *REPORT_COLUMNS
        )

    def current_snapshot(self, before_batch: int | None = None) -> DataFrame | None:
        """The snapshot after the last finished batch (before ``before_batch`` if given)."""
        if not self._has_batches():
            return None
        done = self.finished_attempts()
        if before_batch is not None:
            done = done.where(F.col("batch_id") < before_batch)
        last = done.orderBy(F.col("batch_id").desc()).limit(1).collect()
        if not last:
            return None
        return self.spark.read.schema(SNAPSHOT_SCHEMA).parquet(
            f"{self.root}/snapshot/attempt={last[0]['attempt']}"
        )

    def raw_table(self, table: str) -> DataFrame:
        """Each feed's current rows of ``table`` (feed_name plus the raw columns)."""
        schema = raw_schema(table)
        current = self.current_snapshot()
        stored_schema = T.StructType(
            [T.StructField("feed_name", T.StringType()), *schema.fields,
             T.StructField("attempt", T.StringType())]
        )
        if current is None:
            return self.spark.createDataFrame([], stored_schema).drop("attempt")
        pick = current.where(F.col("table_name") == table).select(
            F.col("source_attempt").alias("attempt"), "feed_name"
        )
        rows = self.spark.read.schema(stored_schema).parquet(f"{self.root}/tables/{table}")
        return rows.join(pick, ["attempt", "feed_name"], "left_semi").select(
            "feed_name", *schema.fieldNames()
        )

    # -- processing one micro-batch -----------------------------------------

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Load one micro-batch of archives and advance the snapshot."""
        attempt = f"b{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        staged = stage_records(batch, f"{self.root}/staged/attempt={attempt}")
        meta = batch.select("archive_id", "feed_name", "received_at")
        report_path = f"{self.root}/report/attempt={attempt}"
        load_report(meta, staged).select(*REPORT_COLUMNS, "received_at").write.mode(
            "errorifexists"
        ).parquet(report_path)
        report = self.spark.read.parquet(report_path)

        candidates = snapshot(report).withColumn("source_attempt", F.lit(attempt))
        previous = self.current_snapshot(before_batch=batch_id)
        if previous is not None:
            candidates = candidates.unionByName(previous)
        order = F.struct("received_at", "archive_id")
        merged = candidates.groupBy("feed_name", "table_name").agg(
            F.max_by("archive_id", order).alias("archive_id"),
            F.max(order)["received_at"].alias("received_at"),
            F.max_by("rows", order).alias("rows"),
            F.max_by("source_attempt", order).alias("source_attempt"),
        )
        snapshot_path = f"{self.root}/snapshot/attempt={attempt}"
        merged.select(*SNAPSHOT_SCHEMA.fieldNames()).write.mode("errorifexists").parquet(snapshot_path)
        current = self.spark.read.schema(SNAPSHOT_SCHEMA).parquet(snapshot_path)

        for table in RAW_TABLES:
            winners = current.where(
                (F.col("table_name") == table) & (F.col("source_attempt") == attempt)
            ).select("archive_id", "feed_name")
            rows = (
                typed_rows(staged, table)
                .join(winners, "archive_id", "inner")
                .select("feed_name", *WANTED_COLUMNS[table], F.localtimestamp().alias("loaded_at"))
            )
            rows.write.mode("errorifexists").partitionBy("feed_name").parquet(
                f"{self.root}/tables/{table}/attempt={attempt}"
            )

        self.spark.createDataFrame(
            [(int(batch_id), attempt, datetime.now())], BATCH_LOG_SCHEMA
        ).coalesce(1).write.mode("append").json(f"{self.root}/_batches")
        remove_own_folder(self.spark, f"{self.root}/staged/attempt={attempt}")

    # -- running -------------------------------------------------------------

    def start(self, deliveries: DataFrame, available_now: bool = True, processing_time: str | None = None):
        """Start the streaming query over ``deliveries``; returns the StreamingQuery."""
        writer = (
            deliveries.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", f"{self.root}/_checkpoint")
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()


def parquet_inbox(
    spark: SparkSession, folder: str, glob: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Deliveries dropped as Parquet files into ``folder``, read as a stream."""
    reader = spark.readStream.schema(ARCHIVE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def run_until_caught_up(stream: FeedStream, deliveries: DataFrame) -> DataFrame:
    """Process every delivery available now, then return the full load report."""
    query = stream.start(deliveries, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return stream.report()
