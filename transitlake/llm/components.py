"""Connected components of a graph of links, by alternating star contractions.

Links live in DataFrames throughout. Each round points every node's neighbours
at the smallest node seen, first for the larger neighbours, then for the
smaller; the number of rounds grows with the logarithm of the graph, also for
long chains. Rounds are written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _smallest(links: DataFrame) -> DataFrame:
    """(node, low): the smallest of a node and its neighbours, for rows (node, other)."""
    return links.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("low"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return (both.join(_smallest(both), "node").filter("other > node")
            .select(F.col("other").alias("node"), F.col("low").alias("other")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    low = _smallest(down)
    moved = down.join(low, "node").filter("other > low").select(F.col("other").alias("node"), F.col("low").alias("other"))
    return moved.union(low.select("node", F.col("low").alias("other"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``, component being its smallest reachable node.

    ``links`` has two columns of the same orderable type, one row per link in
    either direction. Links to itself and repeated links do no harm; rows with a
    null are ignored. An empty table gives an empty result.
    """
    first, second = links.columns
    now = (links.select(F.col(first).alias("node"), F.col(second).alias("other"))
           .filter("node <> other").distinct().checkpoint())
    seen = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        now = _small_star(_large_star(now)).filter("node <> other").checkpoint()
    stars = now.select("node", F.col("other").alias("component"))
    return stars.union(now.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
