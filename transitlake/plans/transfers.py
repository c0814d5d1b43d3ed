"""Stops near enough to walk between.

Stops are gathered in the cells of a grid whose cells are at least as wide as
the walking distance, so two stops within it lie in the same or in neighbouring
cells. Each stop meets only those nine cells. Where very many stops share a
cell, it is dealt out in parts that different tasks compare.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
# Bounds outside which coordinates are taken for errors.
LATITUDES = (43.0, 44.5)
LONGITUDES = (-80.0, -78.0)
# Positions of one cell that are compared in one piece.
CELL_PART = 2000


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Metres along the great circle between two points in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def stop_positions(stops: DataFrame, latitudes: tuple[float, float], longitudes: tuple[float, float]) -> DataFrame:
    """The distinct positions of every stop with an id that lie within the bounds."""
    return stops.where(
        F.col("stop_id").isNotNull() & F.col("stop_lat").between(*latitudes) & F.col("stop_lon").between(*longitudes)
    ).select("stop_id", F.col("stop_lat").alias("lat"), F.col("stop_lon").alias("lon")).distinct()


def walking_transfers(stops: DataFrame, within_m: float = 300.0, latitudes: tuple[float, float] = LATITUDES,
                      longitudes: tuple[float, float] = LONGITUDES, cell_part: int = CELL_PART) -> DataFrame:
    """(stop_a, stop_b, distance_m): pairs of different stops at most ``within_m`` metres apart.

    ``stop_a`` is the lesser id; each pair comes once. A stop may be listed at
    several positions; the least distance counts.
    """
    # A little wider than the distance, so that rounding never skips a cell.
    step = math.degrees(within_m / EARTH_RADIUS_M) * 1.001
    # Degrees of longitude are shortest at the bound farthest from the equator. Near the pole one cell holds them all.
    narrowest = math.cos(math.radians(min(90.0, max(map(abs, latitudes)) + step)))
    across = min(360.0, step / narrowest) if narrowest > 0 else 360.0
    cells = stop_positions(stops, latitudes, longitudes).select(
        "*", F.floor(F.col("lat") / step).alias("row"), F.floor(F.col("lon") / across).alias("column")).checkpoint()

    crowded = cells.groupBy("row", "column").agg(F.ceil(F.count(F.lit(1)) / cell_part).alias("parts")).where("parts > 1")
    here = cells.join(crowded, ["row", "column"], "left").select(
        "row", "column", F.pmod(F.xxhash64("stop_id", "lat", "lon"), F.coalesce("parts", F.lit(1))).alias("part"),
        *[F.col(c).alias(f"{c}_b") for c in ("stop_id", "lat", "lon")])
    near = lambda c: F.explode(F.array(*[F.col(c) + i for i in (-1, 0, 1)])).alias(c)
    around = (
        cells.select("stop_id", "lat", "lon", near("row"), "column").select("stop_id", "lat", "lon", "row", near("column"))
        .join(crowded, ["row", "column"], "left")
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1)))
    )
    apart = distance_m(F.col("lat"), F.col("lon"), F.col("lat_b"), F.col("lon_b"))
    return (
        around.join(here, ["row", "column", "part"]).where(F.col("stop_id") < F.col("stop_id_b"))
        .withColumn("distance_m", apart).where(F.col("distance_m") <= within_m)
        .groupBy(F.col("stop_id").alias("stop_a"), F.col("stop_id_b").alias("stop_b")).agg(F.min("distance_m").alias("distance_m"))
    )
