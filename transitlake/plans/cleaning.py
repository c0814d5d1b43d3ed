"""Separate the rows of a network that its models can be built on from all others.

Rows that are equal in every column are counted before anything else. References
are looked up among the ids that lead nowhere, which are few in most networks,
so the stop times are dealt out only once. Every row ends in exactly one stored table:
the kept rows in four tables of their own, the others beside them with the
reason and the number of raw rows they stand for.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.plans.checks import MODEL_TESTS
from transitlake.plans.publish import Warehouse, publish_tables
from transitlake.session import remove_own_folder, run_dir, task_count

# What identifies a row of each table; a call is identified by everything but its load time.
IDENTITY = {
    "routes": ("route_id",),
    "stops": ("stop_id",),
    "trips": ("trip_id",),
    "stop_times": ("trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence"),
}
# The tables that a table's columns refer to; these come before it.
REFERENCES = {"routes": {}, "stops": {}, "trips": {"route_id": "routes"}, "stop_times": {"trip_id": "trips", "stop_id": "stops"}}
# Rows of one id that differ are first compared within this many parts, so that no id fills one task.
PARTS = 64


def required_columns(table: str) -> list[str]:
    """The columns that the declared model tests want filled."""
    return [column for model, column, test in MODEL_TESTS if model == f"stg_{table}" and test == "not_null"]


def judged_rows(raw: DataFrame, table: str, lost: Mapping[str, DataFrame]) -> DataFrame:
    """The different rows of ``raw`` with ``copies`` (how many there are) and ``outcome``, the first that applies.

    ``null``: a required column is missing; ``orphan``: a reference is among the
    ``lost`` ids of its column; ``repeat``: another row with the same identity is kept;
    ``kept``: all others, of which one copy each is to be kept.
    """
    others = [c for c in raw.columns if c not in IDENTITY[table]]
    if others == ["loaded_at"]:
        # Equal rows and those with the same identity then meet without another shuffle.
        raw = raw.repartition(task_count(raw.sparkSession, raw.count()), *IDENTITY[table])
    rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    for column, ids in lost.items():
        rows = rows.join(ids.select(column, F.lit(True).alias(f"_lost_{column}")), column, "left")
    incomplete = reduce(or_, [F.col(c).isNull() for c in required_columns(table)])
    orphaned = reduce(or_, [F.col(c).isNull() | F.col(f"_lost_{c}").isNotNull() for c in lost], F.lit(False))
    rows = rows.withColumn("_fault", F.when(incomplete, "null").when(orphaned, "orphan"))

    same = ["_fault", *IDENTITY[table]]
    if others == ["loaded_at"]:
        # Few rows differ in their load time alone.
        repeated = F.row_number().over(Window.partitionBy(*same).orderBy(*others)) > 1
    else:
        part = F.pmod(F.xxhash64(*others), F.lit(PARTS))
        rows = rows.withColumn("_part", part)
        rows = rows.withColumn("_later", F.row_number().over(Window.partitionBy(*same, "_part").orderBy(*others)) > 1)
        # Only the first row of each part is compared with those of the other parts.
        across = Window.partitionBy(*same, F.when(F.col("_later"), F.col("_part"))).orderBy(*others)
        repeated = F.col("_later") | (F.row_number().over(across) > 1)
    outcome = F.coalesce("_fault", F.when(repeated, "repeat").otherwise("kept"))
    return rows.withColumn("outcome", outcome).select(*raw.columns, "copies", "outcome")


def clean_network(warehouse: Warehouse, raw: Mapping[str, DataFrame]) -> DataFrame:
    """Store the rows of ``raw`` (by table name) sorted out, and count them by table_name and outcome.

    Publishes ``clean_<table>`` with the kept rows and ``rejected_<table>`` with
    the different other rows, their ``outcome`` and their ``copies``.
    """
    spark = warehouse.spark
    kept, counts = {}, []
    for table in REFERENCES:
        path = run_dir(spark, "cleaning")
        lost = {}
        for column, target in REFERENCES[table].items():
            # Stored, so that their size is known: few ids are sent to every task instead of shuffling the rows.
            ids = raw[table].select(column).where(F.col(column).isNotNull()).distinct()
            ids.join(kept[target], column, "left_anti").write.parquet(f"{path}/{column}")
            lost[column] = spark.read.parquet(f"{path}/{column}")
        judged_rows(raw[table], table, lost).write.parquet(f"{path}/judged")
        judged = spark.read.parquet(f"{path}/judged")
        is_kept = F.col("outcome") == "kept"
        surplus = judged.where(~is_kept | (F.col("copies") > 1)).select(
            *raw[table].columns,
            F.when(is_kept, "repeat").otherwise(F.col("outcome")).alias("outcome"),
            (F.col("copies") - is_kept.cast("long")).alias("copies"))
        stored = publish_tables(warehouse, {
            f"clean_{table}": judged.where(is_kept).select(*raw[table].columns), f"rejected_{table}": surplus})
        remove_own_folder(spark, path)
        kept[table] = stored[f"clean_{table}"]
        name = F.lit(table).alias("table_name")
        counts.append(kept[table].select(name, F.lit("kept").alias("outcome"), F.lit(1).cast("long").alias("copies")))
        counts.append(stored[f"rejected_{table}"].select(name, "outcome", "copies"))
    return reduce(DataFrame.unionByName, counts).groupBy("table_name", "outcome").agg(F.sum("copies").alias("rows"))
