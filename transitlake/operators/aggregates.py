"""Grouped counts over the timetable tables.

Each function returns one row per group. Distinct counts are written as two
grouping levels (first by group and value, then by group) instead of
``count(DISTINCT ...)`` beside other aggregates: the first level is combined on
the map side, so a hot stop or route shrinks to one row per partition before
any shuffle, and no ``Expand`` multiplies the input rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_by_keys(t: DataFrame, keys: Sequence[str] = ("route_id", "direction_id")) -> DataFrame:
    """Staged trip rows per (route_id, direction_id); NULL is a group of its own."""
    return t.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))


def count_non_null(s: DataFrame, st: DataFrame) -> DataFrame:
    """Visits per staged stop id: (stop row, stop time) combinations, 0 when unvisited."""
    stop_rows = s.groupBy("stop_id").agg(F.count(F.lit(1)).alias("copies"))
    visits = st.groupBy("stop_id").agg(F.count("trip_id").alias("visits"))
    return stop_rows.join(visits, "stop_id", "left").select(
        "stop_id",
        (F.col("copies") * F.coalesce(F.col("visits"), F.lit(0))).alias("total_visits"),
    )


def routes_per_stop(st: DataFrame, t: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct non-NULL route ids serving each stop id of the stop times."""
    return (
        st.select(*keys, "trip_id", "stop_id")
        .join(t.select(*keys, "trip_id", "route_id").where(F.col("route_id").isNotNull()),
              [*keys, "trip_id"], "inner")
        .select(*keys, "stop_id", "route_id").distinct()
        .groupBy(*keys, "stop_id").agg(F.count(F.lit(1)).alias("routes_serving_stop"))
    )


def count_distinct(s: DataFrame, st: DataFrame, t: DataFrame) -> DataFrame:
    """Distinct routes serving each staged stop id; 0 for unvisited stops."""
    stops = s.select("stop_id").distinct()
    return stops.join(routes_per_stop(st, t), "stop_id", "left").select(
        "stop_id", F.coalesce(F.col("routes_serving_stop"), F.lit(0)).alias("routes_serving_stop")
    )


def multi_count_distinct(r: DataFrame, t: DataFrame, st: DataFrame) -> DataFrame:
    """Distinct trips and distinct stops per staged route id; 0 and 0 without trips."""
    route_ids = r.select("route_id").distinct()
    route_trips = t.select("route_id", "trip_id").where(F.col("route_id").isNotNull())
    trips = route_trips.groupBy("route_id").agg(F.count_distinct("trip_id").alias("total_trips"))
    stops = (
        st.select("trip_id", "stop_id")
        .join(route_trips.distinct(), "trip_id", "inner")
        .select("route_id", "stop_id").distinct()
        .groupBy("route_id").agg(F.count(F.lit(1)).alias("unique_stops"))
    )
    return (
        route_ids.join(trips, "route_id", "left")
        .join(stops, "route_id", "left")
        .select(
            "route_id",
            F.coalesce(F.col("total_trips"), F.lit(0)).alias("total_trips"),
            F.coalesce(F.col("unique_stops"), F.lit(0)).alias("unique_stops"),
        )
    )


def min_max_text(s: DataFrame, st: DataFrame) -> DataFrame:
    """Least arrival and greatest departure text per staged stop id, in code-point order."""
    spans = st.groupBy("stop_id").agg(
        F.min("arrival_time").alias("earliest_arrival"),
        F.max("departure_time").alias("latest_departure"),
    )
    return s.select("stop_id").distinct().join(spans, "stop_id", "left")
