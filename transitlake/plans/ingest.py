"""Loading delivered feed archives into per-feed typed raw tables.

The load is one distributed job rather than a loop over archives:

1. ``stage_records``: every archive is decoded once on the executors (ZIP +
   CSV, see ``sources.archives``); the wanted columns are conformed by header
   name, missing-value words become NULL, empty records are flagged and each
   number is checked. The result is written once to a staging folder in the
   shared folder, which cuts the lineage so nothing is decoded twice.
2. ``load_report``: per archive and table, the load status ('invalid',
   'missing', 'failed', 'loaded') and the rows it loads.
3. ``snapshot``: per feed and table, the last loaded archive in delivery order
   (received_at, then archive_id). Replacing a table with each load in turn
   leaves exactly that archive's rows, so only the winning loads are written.
4. ``ingest``: the winning rows are typed, stamped with ``loaded_at`` and
   published as the next version of each raw table, partitioned by feed. Feeds
   whose table did not load keep their stored files.

Missing, failed and invalid loads never touch a table; a load replaces all of
a feed's rows for its table; a rerun publishes a new version instead of
appending, so rows are never duplicated.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.functions.nulls import null_if_token
from transitlake.functions.numbers import (
    float_from_text,
    int_from_text,
    is_valid_float_text,
    is_valid_int_text,
)
from transitlake.plans.publish import Warehouse
from transitlake.session import new_run_id, remove_own_folder
from transitlake.schemas import (
    MEMBER_TABLES,
    RAW_TABLES,
    TYPED_COLUMNS,
    WANTED_COLUMNS,
    raw_schema,
)
from transitlake.sources.archives import UNREADABLE, VALUE_COLUMNS, single_row_scans, split_records

STATUS_INVALID = "invalid"
STATUS_MISSING = "missing"
STATUS_FAILED = "failed"
STATUS_LOADED = "loaded"

STAGED_COLUMNS = ("archive_id", "is_valid", "table_name", "record_no", *VALUE_COLUMNS, "kept", "bad")


def _member_map(mapping: dict[str, str]) -> Column:
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.create_map(*pairs)


def _by_table(column_for) -> Column:
    """CASE table_name WHEN t THEN column_for(t) ... END."""
    expr = None
    for table in RAW_TABLES:
        value = column_for(table)
        cond = F.col("table_name") == F.lit(table)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def _value(table: str, column: str) -> Column:
    """The c-column holding ``column`` of ``table`` in staged records."""
    return F.col(VALUE_COLUMNS[WANTED_COLUMNS[table].index(column)])


def _number_check(table: str) -> Column:
    """True when every typed column of ``table`` holds a valid number (or NULL)."""
    checks = []
    for name in WANTED_COLUMNS[table]:
        kind = TYPED_COLUMNS.get(name)
        if kind is None:
            continue
        col = _value(table, name)
        checks.append(is_valid_int_text(col) if kind.typeName() == "integer" else is_valid_float_text(col))
    out = F.lit(True)
    for check in checks:
        out = out & check
    return out


def clean_records(records: DataFrame) -> DataFrame:
    """Parsed records with missing-value words nulled, emptiness and number checks.

    Adds ``table_name``; ``kept`` is false for records whose wanted columns are
    all NULL (and for marker rows), ``bad`` is true for kept records holding an
    unparseable number and for the marker of a member that cannot be read.
    """
    with_table = records.withColumn(
        "table_name", _member_map(MEMBER_TABLES)[F.col("member")]
    ).select(
        "archive_id",
        "is_valid",
        "table_name",
        "record_no",
        *[null_if_token(F.col(c)).alias(c) for c in VALUE_COLUMNS],
    )
    kept = (F.col("record_no") >= 1) & F.coalesce(*[F.col(c) for c in VALUE_COLUMNS]).isNotNull()
    return with_table.withColumn("kept", F.coalesce(kept, F.lit(False))).withColumn(
        "bad", (F.col("kept") & ~_by_table(_number_check)) | F.coalesce(F.col("record_no") == UNREADABLE, F.lit(False))
    )


def stage_records(archives: DataFrame, path: str) -> DataFrame:
    """Decode and clean every archive once, write the records to ``path``, read them back.

    The staged records are partitioned by table, so each raw table's load reads
    only its own part.
    """
    staged = clean_records(split_records(archives)).select(*STAGED_COLUMNS)
    with single_row_scans(archives.sparkSession):
        staged.write.mode("errorifexists").partitionBy("table_name").parquet(path)
    return archives.sparkSession.read.schema(staged.schema).parquet(path).select(*STAGED_COLUMNS)


def member_stats(staged: DataFrame) -> DataFrame:
    """Per archive and present member: records parsed, records kept, bad kept records."""
    return (
        staged.where(F.col("table_name").isNotNull())
        .groupBy("archive_id", "table_name")
        .agg(
            F.count_if(F.col("record_no") >= 1).alias("records"),
            F.count_if("kept").alias("kept_records"),
            F.count_if("bad").alias("bad_records"),
        )
    )


def load_report(archives: DataFrame, staged: DataFrame) -> DataFrame:
    """Per archive and table: status and rows loaded, with the archive's feed and arrival."""
    tables = archives.select(
        "archive_id",
        "feed_name",
        "received_at",
        F.explode(F.array(*[F.lit(t) for t in RAW_TABLES])).alias("table_name"),
    )
    validity = staged.where(F.col("table_name").isNull() & F.col("record_no").isNull()).select(
        "archive_id", "is_valid"
    )
    stats = member_stats(staged)
    status = (
        F.when(~F.col("is_valid"), F.lit(STATUS_INVALID))
        .when(F.col("records").isNull(), F.lit(STATUS_MISSING))
        .when(F.col("bad_records") > 0, F.lit(STATUS_FAILED))
        .otherwise(F.lit(STATUS_LOADED))
    )
    return (
        tables.join(validity, "archive_id", "left")
        .join(stats, ["archive_id", "table_name"], "left")
        .select(
            "archive_id",
            "feed_name",
            "table_name",
            "received_at",
            status.alias("status"),
            F.when(status == STATUS_LOADED, F.col("kept_records")).cast("bigint").alias("rows_loaded"),
        )
    )


def snapshot(report: DataFrame) -> DataFrame:
    """Per feed and table, the archive whose load the table holds after all deliveries.

    Loads apply in (received_at, archive_id) order, so the last loaded archive wins.
    """
    loaded = report.where(F.col("status") == STATUS_LOADED)
    order = F.struct("received_at", "archive_id")
    return loaded.groupBy("feed_name", "table_name").agg(
        F.max_by("archive_id", order).alias("archive_id"),
        F.max_by("received_at", order).alias("received_at"),
        F.max_by("rows_loaded", order).alias("rows"),
    )


def not_outdated(loaded: DataFrame, held: DataFrame) -> DataFrame:
    """The loads of a snapshot that replace what tables hold: a delivery that turns up late replaces nothing newer."""
    order = lambda side: F.struct(F.col(f"{side}.received_at"), F.col(f"{side}.archive_id"))
    same = [F.col(f"new.{c}") == F.col(f"old.{c}") for c in ("feed_name", "table_name")]
    return loaded.alias("new").join(held.alias("old"), [*same, order("old") > order("new")], "left_anti")


def load_history(report: DataFrame, current: DataFrame) -> DataFrame:
    """Every table load attempt per feed, with whether its rows are the table's current rows.

    One row per archive and table: feed_name, table_name, archive_id,
    received_at, status, rows_loaded and is_current (true only for the load
    whose rows the feed's table holds now). Derived with a join to the
    snapshot rather than a window over each feed, so a feed with most of the
    deliveries does not land in one task.
    """
    holder = current.select("feed_name", "table_name", F.col("archive_id").alias("current_archive"))
    return report.join(holder, ["feed_name", "table_name"], "left").select(
        "feed_name",
        "table_name",
        "archive_id",
        "received_at",
        "status",
        "rows_loaded",
        F.coalesce(F.col("archive_id") == F.col("current_archive"), F.lit(False)).alias("is_current"),
    )


def typed_rows(staged: DataFrame, table: str) -> DataFrame:
    """Kept records of ``table`` with the raw table's column names and types (no loaded_at)."""
    columns = []
    for name in WANTED_COLUMNS[table]:
        col = _value(table, name)
        kind = TYPED_COLUMNS.get(name)
        if kind is None:
            columns.append(col.alias(name))
        elif kind.typeName() == "integer":
            columns.append(int_from_text(col).alias(name))
        else:
            columns.append(float_from_text(col).alias(name))
    return staged.where((F.col("table_name") == table) & F.col("kept")).select(
        "archive_id", *columns
    )


def member_loads(staged: DataFrame, report: DataFrame, table: str) -> DataFrame:
    """Typed rows of every successful load of ``table``, each load stamped once.

    ``loaded_at`` is the time the load runs; all rows of one load share it.
    """
    loaded = report.where(
        (F.col("status") == STATUS_LOADED) & (F.col("table_name") == table)
    ).select("archive_id", "feed_name")
    return (
        typed_rows(staged, table)
        .join(loaded, "archive_id", "inner")
        .withColumn("loaded_at", F.localtimestamp())
    )


@dataclass(frozen=True)
class IngestResult:
    """What one ingest run produced."""

    report: DataFrame
    snapshot: DataFrame
    warehouse: Warehouse

    def raw_table(self, table: str) -> DataFrame:
        """The current raw table of all feeds (``feed_name`` plus the raw columns)."""
        schema = T.StructType([T.StructField("feed_name", T.StringType()), *raw_schema(table).fields])
        return self.warehouse.read_table(f"raw_{table}", schema)


def ingest(
    spark: SparkSession,
    archives: DataFrame,
    warehouse: Warehouse,
    staging_root: str,
) -> IngestResult:
    """Load every archive; publish each feed's raw tables, the report and the snapshot.

    A feed's table is replaced only if one of these archives loads it and was not
    received before the archive whose rows it holds; the others keep the rows of
    earlier runs. The report covers these archives, the snapshot all tables.

    Decoded records are staged in a new folder below ``staging_root``, which is
    removed again once every table is published.
    """
    staging_path = f"{staging_root.rstrip('/')}/{new_run_id()}"
    staged = stage_records(archives, staging_path)
    meta = archives.select("archive_id", "feed_name", "received_at")
    report = warehouse.publish_table(load_report(meta, staged), "load_report")
    loaded = snapshot(report)
    earlier = None if warehouse.current("feed_snapshot") is None else warehouse.read_table("feed_snapshot", loaded.schema)
    if earlier is not None:
        loaded = not_outdated(loaded, earlier)
    loaded = loaded.checkpoint()
    # One short row per feed and table.
    feeds: dict[str, list[str]] = {table: [] for table in RAW_TABLES}
    for row in loaded.select("table_name", "feed_name").collect():
        feeds[row["table_name"]].append(row["feed_name"])

    def replace(table: str) -> None:
        winners = loaded.where(F.col("table_name") == table).select("archive_id", "feed_name")
        rows = (
            typed_rows(staged, table)
            .join(winners, "archive_id", "inner")
            .select("feed_name", *WANTED_COLUMNS[table], F.localtimestamp().alias("loaded_at"))
        )
        warehouse.replace_partitions(rows, f"raw_{table}", "feed_name", feeds[table])

    with ThreadPoolExecutor(max_workers=len(RAW_TABLES)) as pool:
        list(pool.map(replace, RAW_TABLES))
    # Published last, so it never names a load whose rows are not stored.
    held = loaded
    if earlier is not None:
        held = loaded.unionByName(earlier.join(loaded, ["feed_name", "table_name"], "left_anti"))
    current = warehouse.publish_table(held, "feed_snapshot")
    remove_own_folder(spark, staging_path)
    return IngestResult(report, current, warehouse)
