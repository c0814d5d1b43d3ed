"""Ordering: positions in a total order, and top-k.

``with_position`` numbers rows 1..n in a sort order without moving all rows
into one task (what ``row_number()`` over an unpartitioned window would do):
the sorted data is range-partitioned by Spark, checkpointed to the shared
folder so partitions are stable, numbered within each partition, and shifted
by the row counts of the preceding partitions. Only one count per partition
reaches the final join, a table whose size is bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """``df`` with a 1-based position column following ``order`` (ties in any order)."""
    ordered = df.orderBy(*order).checkpoint(eager=True)
    numbered = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)).alias("_local"),
    )
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n"))
        .alias("_offset"),
    )
    return numbered.join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.col("_offset") + F.col("_local") + 1).cast("bigint").alias(name)
    )


def top_n(df: DataFrame, n: int, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their rank 1..n.

    Each partition keeps only its own best ``n`` rows before they meet, so the
    window below runs over at most ``n`` rows.
    """
    best = df.orderBy(*order).limit(n)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order)))
