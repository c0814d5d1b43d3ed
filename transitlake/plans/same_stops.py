"""Stops that different feeds list under nearly the same name.

Names are compared by the runs of three characters they consist of. Two names
with a likeness of ``t`` share so many pieces that they must share one among
the first few of each, whatever order the pieces are put in. With the rarest
pieces first, names meet only where they share an uncommon one, and no pair is
missed. Each distinct name is compared once, however many stops bear it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN = 3


def plain_name(name: Column) -> Column:
    """``name`` in lower case, with single spaces inside and none around."""
    return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def pieces(name: Column) -> Column:
    """The distinct runs of three characters, or the whole name if it is shorter."""
    starts = F.sequence(F.lit(1), F.length(name) - RUN + 1)
    return F.when(F.length(name) < RUN, F.array(name)).otherwise(
        F.array_distinct(F.transform(starts, lambda i: F.substring(name, i, F.lit(RUN)))))


def like_names(names: DataFrame, at_least: float) -> DataFrame:
    """(name_a, name_b, likeness): pairs of different names in ``name``, each once, at least this alike.

    The likeness is the share of common pieces in all pieces of both.
    """
    split = names.select("name", pieces(F.col("name")).alias("pieces"))
    single = split.select("name", F.explode("pieces").alias("piece"))
    common = single.groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    ranked = single.join(common, "piece").groupBy("name").agg(
        F.sort_array(F.collect_list(F.struct("n", "piece")))["piece"].alias("pieces"))
    n = F.size("pieces")
    # The small term keeps a product such as 0.7 * 10 from being rounded up past a whole number.
    first = F.slice("pieces", F.lit(1), (n - F.ceil(n * at_least - 1e-9) + 1).cast("int"))
    keyed = ranked.select("name", "pieces", F.explode(first).alias("piece")).checkpoint()
    a, b = [keyed.select("piece", F.col("name").alias(f"name_{s}"), F.col("pieces").alias(f"pieces_{s}")) for s in "ab"]
    shared = F.size(F.array_intersect("pieces_a", "pieces_b"))
    return (
        a.join(b, "piece").where("name_a < name_b")
        .withColumn("shared", shared)
        .withColumn("likeness", F.col("shared") / (F.size("pieces_a") + F.size("pieces_b") - F.col("shared")))
        .where(F.col("likeness") >= at_least).select("name_a", "name_b", "likeness").distinct()
    )


def same_stops(stops: DataFrame, at_least: float = 0.7) -> DataFrame:
    """Pairs of stops of different feeds with names at least this alike, and the greatest likeness of their names.

    ``stops`` has feed_name, stop_id and stop_name. ``feed_a`` is the lesser
    feed; stops without an id or a name take no part.
    """
    named = stops.where("feed_name is not null and stop_id is not null").select(
        "feed_name", "stop_id", plain_name(F.col("stop_name")).alias("name")).where("name != ''").distinct().checkpoint()
    names = named.select("name").distinct()
    alike = like_names(names, at_least)
    links = (
        alike.unionByName(alike.select(F.col("name_b").alias("name_a"), F.col("name_a").alias("name_b"), "likeness"))
        .unionByName(names.select(F.col("name").alias("name_a"), F.col("name").alias("name_b"), F.lit(1.0).alias("likeness")))
    )
    a, b = [named.toDF(f"feed_{s}", f"stop_{s}", f"name_{s}") for s in "ab"]
    return (
        a.join(links, "name_a").join(b, "name_b").where("feed_a < feed_b")
        .groupBy("feed_a", "stop_a", "feed_b", "stop_b").agg(F.max("likeness").alias("likeness"))
    )
