"""The five outer-join chains between the timetable tables.

Every join is a LEFT OUTER equi-join on one text key; the driving table
decides which unmatched rows survive. ``keys`` adds partition columns (such as
``feed_name``) to every join condition, so tables of different feeds never mix.

Chains driven by the large stop-times table (fact on the left) join trips to
their routes first, at trip level, so the fact meets one trip-level table and
is shuffled by trip_id at most once; Spark may instead broadcast that table. Chains driven by a dimension put the fact on the preserved side's
opposite, where a broadcast is impossible for an outer join. Those are written
as an inner join of the fact to the (small) driving rows, plus the driving rows
that have no fact, found by an anti join against the fact's distinct keys. The
union is the same bag as the outer join, and the large side is never the one
that must be shuffled to a single build.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on columns of equal names where NULL matches NULL; keeps ``left``'s copies."""
    renamed = right.select(
        *[F.col(c).alias(f"_r_{c}") for c in on],
        *[c for c in right.columns if c not in on],
    )
    cond: Column = reduce(
        lambda acc, c: acc & c,
        [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in on],
    )
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in on])


def _with_missing(df: DataFrame, columns: Sequence[str], types: dict[str, str]) -> DataFrame:
    """Add typed NULL columns so that ``df`` can be unioned by name."""
    for name in columns:
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast(types[name]))
    return df


def _types(*frames: DataFrame) -> dict[str, str]:
    out: dict[str, str] = {}
    for df in frames:
        for field in df.schema.fields:
            out.setdefault(field.name, field.dataType.simpleString())
    return out


def preserve_outer(
    driving: DataFrame,
    fact: DataFrame,
    key: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """``driving LEFT JOIN fact USING (keys, key)`` written fact-first.

    Returns the inner join of ``fact`` to ``driving`` plus the ``driving`` rows
    whose key has no fact row (their fact columns NULL). ``key`` is taken from
    ``driving``.
    """
    on = [*keys, key]
    matched = fact.join(driving, on, "inner")
    fact_keys = fact.select(*on).distinct()
    unmatched = driving.join(fact_keys, on, "left_anti")
    columns = [*driving.columns, *[c for c in fact.columns if c not in driving.columns]]
    types = _types(driving, fact)
    return (
        matched.select(*columns)
        .unionByName(_with_missing(unmatched, columns, types).select(*columns))
    )


def join_fact_dimensions(st: DataFrame, s: DataFrame, t: DataFrame, r: DataFrame) -> DataFrame:
    """Each staged stop time with its stop, its trip and the trip's route.

    Columns: trip_id, stop_id, stop_sequence, stop_name, route_id, service_id,
    route_short_name, route_type. Ids come from the stop time, route_id from the trip.
    """
    trips = t.select("trip_id", "route_id", "service_id").join(
        r.select("route_id", "route_short_name", "route_type"), "route_id", "left"
    )
    return (
        st.select("trip_id", "stop_id", "stop_sequence")
        .join(trips, "trip_id", "left")
        .join(s.select("stop_id", "stop_name"), "stop_id", "left")
        .select(
            "trip_id", "stop_id", "stop_sequence", "stop_name",
            "route_id", "service_id", "route_short_name", "route_type",
        )
    )


def join_fact_to_route(st: DataFrame, t: DataFrame, r: DataFrame) -> DataFrame:
    """Each staged stop time's route through its trip; unknown trips and routes stay.

    Columns: trip_id, stop_id, route_id, route_short_name, route_long_name.
    """
    trips = t.select("trip_id", "route_id").join(
        r.select("route_id", "route_short_name", "route_long_name"), "route_id", "left"
    )
    return st.select("trip_id", "stop_id").join(trips, "trip_id", "left").select(
        "trip_id", "stop_id", "route_id", "route_short_name", "route_long_name"
    )


def join_route_to_fact(r: DataFrame, t: DataFrame, st: DataFrame) -> DataFrame:
    """Each staged route expanded into its trips and their stop times.

    Routes without trips and trips without stop times are kept once.
    Columns: route_id (route), route_short_name, trip_id (trip), stop_id (stop time).
    """
    route_trips = r.select("route_id", "route_short_name").join(
        t.select("route_id", "trip_id"), "route_id", "left"
    )
    return preserve_outer(route_trips, st.select("trip_id", "stop_id"), "trip_id").select(
        "route_id", "route_short_name", "trip_id", "stop_id"
    )


def join_stop_to_fact(s: DataFrame, st: DataFrame, t: DataFrame) -> DataFrame:
    """Each staged stop expanded into its stop times and their trips; unvisited stops stay.

    Columns: stop_id (stop), trip_id (stop time), route_id (trip), arrival_time.
    """
    visits = preserve_outer(
        s.select("stop_id"), st.select("stop_id", "trip_id", "arrival_time"), "stop_id"
    )
    return visits.join(t.select("trip_id", "route_id"), "trip_id", "left").select(
        "stop_id", "trip_id", "route_id", "arrival_time"
    )


def join_trip_to_both(t: DataFrame, r: DataFrame, st: DataFrame) -> DataFrame:
    """Each staged trip with its route names and its stop times.

    Columns: trip_id, route_id (both from the trip), route_short_name,
    route_long_name, stop_id.
    """
    trip_routes = t.select("trip_id", "route_id").join(
        r.select("route_id", "route_short_name", "route_long_name"), "route_id", "left"
    )
    return preserve_outer(trip_routes, st.select("trip_id", "stop_id"), "trip_id").select(
        "trip_id", "route_id", "route_short_name", "route_long_name", "stop_id"
    )
