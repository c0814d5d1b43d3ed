"""Vehicles that fall silent, told while their reports stream in.

What a vehicle's reports say about silences is held in its spells: stretches of
reports with less than the limit between one and the next. The time between
two spells is a silence. Each micro-batch is reduced to spells and merged with
the stored ones, so a late report counts like any other: it may lengthen a
spell, join two, or begin one within a silence already told. Reports
themselves need not be kept. The limit is in whole seconds.

Merging the same reports again changes nothing, and a new version of the spells
is visible only once it is complete. So a micro-batch that is repeated after a
failure neither loses nor repeats anything.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.plans.publish import Warehouse

LIMIT = timedelta(minutes=15)
SPELLS = "spells"


def merge_spells(spells: DataFrame, limit: timedelta = LIMIT) -> DataFrame:
    """(vehicle_id, first, last): spells joined where less than ``limit`` lies between them."""
    in_order = Window.partitionBy("vehicle_id").orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first") - reached >= F.lit(limit), F.lit(True))
    numbered = spells.withColumn("begins", begins.cast("long")).withColumn("spell", F.sum("begins").over(in_order))
    return numbered.groupBy("vehicle_id", "spell").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("spell")


def spells_of(reports: DataFrame, limit: timedelta = LIMIT) -> DataFrame:
    """The spells of a set of reports (vehicle_id, reported_at).

    Reports are first reduced to the first and last of each slot of time shorter
    than the limit, so a vehicle with very many reports needs few rows.
    """
    at = F.col("reported_at")
    second = F.hour(at) * 3600 + F.minute(at) * 60 + F.second(at)
    slots = reports.groupBy("vehicle_id", at.cast("date").alias("day"), F.floor(second / int(limit.total_seconds())).alias("slot"))
    return merge_spells(slots.agg(F.min(at).alias("first"), F.max(at).alias("last")).drop("day", "slot"), limit)


def silences(spells: DataFrame, limit: timedelta = LIMIT) -> DataFrame:
    """(vehicle_id, silent_from, silent_until): the time between a vehicle's spells.

    The end of its last spell begins a silence too if any vehicle reported
    ``limit`` or more after it; that silence has no end yet.
    """
    following = F.lead("first").over(Window.partitionBy("vehicle_id").orderBy("first"))
    latest = F.lit(spells.agg(F.max("last")).first()[0]).cast("timestamp_ntz")
    return (
        spells.select("vehicle_id", F.col("last").alias("silent_from"), following.alias("silent_until"))
        .where(F.col("silent_until").isNotNull() | (latest - F.col("silent_from") >= F.lit(limit)))
    )


class SilenceWatch:
    """Follows a stream of reports and keeps the vehicles' spells as a stored table below one folder."""

    def __init__(self, spark: SparkSession, root: str, limit: timedelta = LIMIT):
        self.root, self.limit = root.rstrip("/"), limit
        self.warehouse = Warehouse(spark, f"{self.root}/tables")

    def take_in(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of reports into the stored spells."""
        spells = spells_of(batch, self.limit)
        if self.warehouse.current(SPELLS) is not None:
            spells = merge_spells(self.warehouse.read_table(SPELLS).unionByName(spells), self.limit)
        self.warehouse.publish_table(spells, SPELLS)
        self.warehouse.remove_old_versions(SPELLS)

    def run(self, reports: DataFrame) -> None:
        """Take in every report available now; a later call with the same folder goes on where this one stopped."""
        query = (reports.select("vehicle_id", "reported_at").writeStream.foreachBatch(self.take_in)
                 .option("checkpointLocation", f"{self.root}/_checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()

    def silences(self) -> DataFrame:
        """The silences told so far, also while the stream runs."""
        return silences(self.warehouse.read_table(SPELLS), self.limit)
