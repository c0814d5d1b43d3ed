"""The history of every route, stop, trip and trip timetable over a feed's deliveries.

A version is an unbroken run of loads that hold an item with the same rows. The
stored history ends with the versions still open; new deliveries continue from
those alone, so earlier archives are not read again. Items are compared by a
checksum over their distinct rows, which never brings an item's rows together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.plans.deliveries import CHECKSUM, comparable_rows, item_checksums
from transitlake.plans.ingest import STATUS_LOADED, load_report, stage_records
from transitlake.plans.publish import Warehouse
from transitlake.schemas import RAW_TABLES
from transitlake.session import new_run_id, remove_own_folder, task_count
from transitlake.sources.archives import VALUE_COLUMNS

# One table holds the versions and, in rows without a table_name, the deliveries applied so far,
# so that both are replaced as one.
STATE = "timetable_history"
VERSION_ROWS = "timetable_version_rows"
TABLE = ["feed_name", "table_name"]
VERSION = [*TABLE, "item_id", "first_archive_id", "last_archive_id", "valid_from", "valid_to"]


def continue_history(held: DataFrame | None, report: DataFrame, checksums: DataFrame) -> DataFrame:
    """The versions after new loads, from those ``held`` before.

    ``report`` lists the new loads, all later than those of ``held``; missing,
    failed and invalid archives end nothing.
    """
    in_order = Window.partitionBy(*TABLE).orderBy("received_at", "archive_id")
    loads = report.where(F.col("status") == STATUS_LOADED).select(
        *TABLE, "archive_id", "received_at", F.row_number().over(in_order).alias("place"), F.lead("received_at").over(in_order).alias("ends"))
    seen = checksums.join(loads, ["archive_id", "table_name"]).select(
        *TABLE, "item_id", *CHECKSUM, "place", F.col("archive_id").alias("last_archive_id"), "ends",
        F.col("archive_id").alias("first_archive_id"), F.col("received_at").alias("valid_from"))
    closed = None
    if held is not None:
        # An open version was in the last load before these, which takes place 0.
        first = loads.where("place = 1").select(*TABLE, F.col("received_at").alias("ends"))
        still_open = held.where("valid_to is null").join(first, TABLE, "left").withColumn("place", F.lit(0))
        seen = seen.unionByName(still_open.select(*seen.columns))
        closed = held.where("valid_to is not null").select(*VERSION, *CHECKSUM)

    item = Window.partitionBy(*TABLE, "item_id").orderBy("place")
    before = lambda name: F.lag(name).over(item)
    same = (before("place") == F.col("place") - 1) & (before("sum_a") == F.col("sum_a")) & (before("sum_b") == F.col("sum_b"))
    versions = (
        seen.withColumn("starts", (~F.coalesce(same, F.lit(False))).cast("int")).withColumn("version", F.sum("starts").over(item))
        .groupBy(*TABLE, "item_id", "version", *CHECKSUM)
        .agg(F.min_by(F.struct("first_archive_id", "valid_from"), "place").alias("first"),
             F.max_by(F.struct("last_archive_id", "ends"), "place").alias("last"))
        .select(*TABLE, "item_id", "first.first_archive_id", "last.last_archive_id", "first.valid_from",
                F.col("last.ends").alias("valid_to"), *CHECKSUM)
    )
    return versions if closed is None else closed.unionByName(versions)


def timetable_history(spark: SparkSession, archives: DataFrame, warehouse: Warehouse, staging_root: str) -> DataFrame:
    """Apply the deliveries that ``warehouse`` has not seen yet; returns the versions of all items.

    The rows of each version are stored in the table VERSION_ROWS under its feed,
    table, item and first archive. A delivery that turns up after later ones of
    its feed were applied may change any version since, so the history is then
    built again from all of ``archives``.
    """
    held = None
    new = archives
    if warehouse.current(STATE) is not None:
        state = warehouse.read_table(STATE)
        applied = state.where("table_name is null").select("feed_name", F.col("first_archive_id").alias("archive_id"), F.col("valid_from").alias("received_at"))
        held = state.where("table_name is not null")
        new = archives.join(applied.select("archive_id"), "archive_id", "left_anti")
        order = F.struct("received_at", "archive_id")
        latest = applied.groupBy("feed_name").agg(F.max(order).alias("latest"))
        unseen = new.select("feed_name", "archive_id", "received_at")
        if unseen.isEmpty():
            return held.select(*VERSION)
        if not unseen.join(latest, "feed_name").where(order < F.col("latest")).isEmpty():
            held, new = None, archives

    path = f"{staging_root.rstrip('/')}/{new_run_id()}"
    staged = stage_records(new, path)
    meta = new.select("archive_id", "feed_name", "received_at")
    report = load_report(meta, staged).checkpoint()
    rows = reduce(DataFrame.unionByName, [comparable_rows(staged, table) for table in RAW_TABLES])
    versions = continue_history(held, report, item_checksums(rows)).checkpoint()

    # The rows of versions that begin with these deliveries; those of earlier ones stay in their files.
    run = new_run_id()
    begun = versions.select(*TABLE, F.col("item_id").alias("item"), F.col("first_archive_id").alias("archive_id"))
    loaded = report.agg(F.coalesce(F.sum("rows_loaded"), F.lit(0)).cast("long")).first()[0]
    dealt = rows.repartition(task_count(spark, loaded), "archive_id", "table_name", "item")
    stored = dealt.join(begun, ["archive_id", "table_name", "item"]).distinct().select(
        *TABLE, F.col("item").alias("item_id"), F.col("archive_id").alias("first_archive_id"), *VALUE_COLUMNS, F.lit(run).alias("run"))
    warehouse.replace_partitions(stored, VERSION_ROWS, "run", [run])

    done = meta if held is None else meta.unionByName(applied.select(*meta.columns))
    marks = done.select("feed_name", F.col("archive_id").alias("first_archive_id"), F.col("received_at").alias("valid_from"))
    state = warehouse.publish_table(versions.unionByName(marks, allowMissingColumns=True), STATE)
    remove_own_folder(spark, path)
    return state.where("table_name is not null").select(*VERSION)


def version_rows(warehouse: Warehouse) -> DataFrame:
    """The rows of every version in the history, the wanted columns of its table as c1 to c5."""
    key = [*TABLE, "item_id", "first_archive_id"]
    versions = warehouse.read_table(STATE).where("table_name is not null").select(*key)
    return warehouse.read_table(VERSION_ROWS).drop("run").distinct().join(versions, key, "left_semi")
