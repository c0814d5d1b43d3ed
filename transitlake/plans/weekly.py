"""The weekly refresh: apply new deliveries week by week and rebuild what they change.

Every week from Sunday to Saturday with deliveries is one run. Replacing a
feed's table load after load leaves the rows of the last load, so a backlog of
weeks is loaded in one pass; the stored log of loads tells what each run did
and which deliveries have been applied, whatever session applied them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.plans.ingest import STATUS_LOADED, ingest
from transitlake.plans.publish import Warehouse
from transitlake.plans.refresh import STAGING_MODELS, build_marts
from transitlake.schemas import RAW_TABLES
from transitlake.sources.tables import RawTables

LOG = "applied_loads"


def week_of(received_at: Column) -> Column:
    """The Sunday on or before a time."""
    day = received_at.cast("date")
    return F.date_sub(day, F.dayofweek(day) - 1)


def weekly_runs(loads: DataFrame) -> DataFrame:
    """Per run and loaded table of a feed: the archive it then holds, its rows and whether this run replaced it.

    ``loads`` is the load report of all deliveries, failed ones included, since
    a week with only those is a run too.
    """
    dated = loads.withColumn("week_start", week_of(F.col("received_at")))
    runs = dated.select("week_start").distinct()
    order = F.struct("received_at", "archive_id")
    replaced = dated.where(F.col("status") == STATUS_LOADED).groupBy("week_start", "feed_name", "table_name").agg(
        F.max_by("archive_id", order).alias("archive_id"), F.max_by("rows_loaded", order).alias("rows"))
    # A table holds a load until the week before the next one, or up to the last run.
    following = F.lead("week_start").over(Window.partitionBy("feed_name", "table_name").orderBy("week_start"))
    last_run = F.lit(runs.agg(F.max("week_start")).first()[0]).cast("date")
    until = F.coalesce(F.date_sub(following, 7), last_run)
    return (
        replaced.withColumn("until", until).withColumnRenamed("week_start", "loaded_in")
        .withColumn("week_start", F.explode(F.sequence("loaded_in", "until", F.expr("interval 7 days"))))
        .join(runs, "week_start", "left_semi")
        .select("week_start", "feed_name", "table_name", "archive_id", "rows",
                F.when(F.col("week_start") == F.col("loaded_in"), "replaced").otherwise("kept").alias("action"))
    )


def rebuild_marts(warehouse: Warehouse, raw: RawTables, feeds: list[str]) -> None:
    """Replace the marts of ``feeds``; those of other feeds keep their stored files."""
    key = ("feed_name",)
    changed = {name: table.where(F.col("feed_name").isin(feeds)) for name, table in raw.as_dict().items()}
    marts = build_marts({model: stage(changed[table], key) for model, (table, stage) in STAGING_MODELS.items()}, key)
    with ThreadPoolExecutor(max_workers=len(marts)) as pool:
        list(pool.map(lambda name: warehouse.replace_partitions(marts[name], name, "feed_name", feeds), marts))


def weekly_refresh(spark: SparkSession, archives: DataFrame, warehouse: Warehouse, staging_root: str) -> DataFrame:
    """Apply the deliveries that ``warehouse`` has not seen yet and report every weekly run.

    Repeating a refresh without new deliveries changes nothing. Deliveries are
    marked as applied only after all tables are stored, so a refresh that was
    cut short is done again.
    """
    known = warehouse.current(LOG) is not None
    new = archives
    if known:
        new = archives.join(warehouse.read_table(LOG).select("archive_id").distinct(), "archive_id", "left_anti")
    if known and new.select("archive_id").isEmpty():
        return weekly_runs(warehouse.read_table(LOG))
    result = ingest(spark, new, warehouse, staging_root)
    # One short name per feed.
    feeds = [r["feed_name"] for r in result.report.where(F.col("status") == STATUS_LOADED).select("feed_name").distinct().collect()]
    if feeds:
        rebuild_marts(warehouse, RawTables(*(result.raw_table(t) for t in RAW_TABLES)), feeds)
    loads = result.report.unionByName(warehouse.read_table(LOG)) if known else result.report
    return weekly_runs(warehouse.publish_table(loads, LOG))
