"""The six timetable marts.

Each mart is a function of staged DataFrames (see ``operators.staging``) and
returns a lazy DataFrame. ``keys`` names partition columns, such as
``feed_name``, that are added to every join and grouping so one plan serves
many feeds at once without mixing their ids.

Route marts group by route names, not ids, so routes sharing both names merge.
Four marts need only to know how often which routes call at which stops
(``route_visits``); a rebuild of all marts computes that once and shares it.
Outer joins driven by a dimension are computed fact-first (inner join, then
the small grouped result joined back to the driving groups), distinct counts
are two-level aggregations, and NULL group keys are joined null-safely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions.labels import direction_label, route_type_label
from transitlake.functions.numbers import average_per
from transitlake.operators.joins import null_safe_join
from transitlake.session import task_count

FCT_TRIP_STOPS = (
    "trip_id", "stop_id", "stop_sequence", "arrival_time", "departure_time",
    "stop_name", "stop_lat", "stop_lon", "route_id", "trip_headsign",
    "direction_id", "route_short_name", "route_long_name",
)


def _zero(name: str) -> F.Column:
    return F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)


def fct_trip_stops(
    r: DataFrame, s: DataFrame, t: DataFrame, st: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Denormalised timetable: every staged stop time with its stop, trip and route.

    Stop times drive LEFT joins, so unmatched stop times stay once with NULL
    attributes, and a repeated dimension key repeats the row. Trips are joined
    to their routes first, at trip level (``st ⟕ (t ⟕ r)`` equals
    ``(st ⟕ t) ⟕ r`` because the route condition rejects NULL trips), so the
    stop times meet one trip-level table and are shuffled by trip_id at most
    once, then by stop_id for the stops.
    """
    k = list(keys)
    trips = t.select(*k, "trip_id", "route_id", "trip_headsign", "direction_id").join(
        r.select(*k, "route_id", "route_short_name", "route_long_name"), [*k, "route_id"], "left"
    )
    stops = s.select(*k, "stop_id", "stop_name", "stop_lat", "stop_lon")
    return (
        st.select(*k, "trip_id", "stop_id", "stop_sequence", "arrival_time", "departure_time")
        .join(trips, [*k, "trip_id"], "left")
        .join(stops, [*k, "stop_id"], "left")
        .select(*k, *FCT_TRIP_STOPS)
    )


VISIT_GROUP = ("route_id", "direction_id", "trip_headsign")


def route_visits(
    t: DataFrame, st: DataFrame, keys: Sequence[str] = (), by: Sequence[str] = VISIT_GROUP
) -> DataFrame:
    """(…keys, …by, stop_id, n): (stop time, trip row) combinations, by columns of the trips.

    Stop times of unknown trips count once, under NULLs. This is the one join
    of the stop times to the trips that the marts share. Only the trips are
    dealt out by the number of stop times: trips small enough to broadcast
    leave the stop times in place, and larger ones draw them into as many parts.
    """
    k = list(keys)
    tasks = task_count(st.sparkSession, st.count())
    return (
        st.select(*k, "trip_id", "stop_id")
        .join(t.select(*k, "trip_id", *by).repartition(tasks, *k, "trip_id"), [*k, "trip_id"], "left")
        .groupBy(*k, *by, "stop_id").agg(F.count(F.lit(1)).alias("n"))
    )


def trip_route_names(t: DataFrame, r: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Each staged trip row with the names of every route row of its route_id (LEFT)."""
    k = list(keys)
    return t.select(*k, "trip_id", "route_id").join(
        r.select(*k, "route_id", "route_short_name", "route_long_name"), [*k, "route_id"], "left"
    )


def fct_stops_per_route(
    r: DataFrame, t: DataFrame, st: DataFrame, keys: Sequence[str] = (), visits: DataFrame | None = None
) -> DataFrame:
    """Distinct stops and trips seen in stop times, per route name pair.

    Stop times of unknown trips or routes fall under NULL names; routes
    without stop times do not appear. Trips are counted from the distinct
    trip ids of the stop times (a map-side-combined aggregate) joined to their
    route names at trip level; stops from the ``visits`` (see ``route_visits``)
    under those names. Neither count needs an ``Expand`` of the stop-time rows.
    """
    k = list(keys)
    g = [*k, "route_short_name", "route_long_name"]
    names = trip_route_names(t, r, k).select(*k, "trip_id", "route_short_name", "route_long_name")
    trips = (
        st.select(*k, "trip_id").distinct()
        .join(names, [*k, "trip_id"], "left")
        .groupBy(*g).agg(F.count_distinct("trip_id").alias("total_trips"))
    )
    if visits is None:
        visits = route_visits(t, st, k, ["route_id"])
    stops = (
        visits.select(*k, "route_id", "stop_id")
        .join(r.select(*k, "route_id", "route_short_name", "route_long_name"), [*k, "route_id"], "left")
        .select(*g, "stop_id").distinct()
        .groupBy(*g).agg(F.count(F.lit(1)).alias("total_stops"))
    )
    return null_safe_join(trips, stops, g, "left").select(*g, _zero("total_stops"), "total_trips")


BUSIEST_GROUP = ("route_short_name", "route_long_name", "route_type")


def route_event_counts(
    r: DataFrame, t: DataFrame, st: DataFrame, keys: Sequence[str] = (), visits: DataFrame | None = None
) -> DataFrame:
    """Per route name group: distinct trips, distinct stops and stop events.

    Only route groups with at least one trip appear. Events count every
    (route row, trip row, stop time) combination.
    """
    k = list(keys)
    g = [*k, *BUSIEST_GROUP]
    route_trips = r.select(*k, "route_id", *BUSIEST_GROUP).join(
        t.select(*k, "route_id", "trip_id"), [*k, "route_id"], "inner"
    )
    trips = route_trips.groupBy(*g).agg(F.count_distinct("trip_id").alias("total_trips"))
    if visits is None:
        visits = route_visits(t, st, k, ["route_id"])
    events = (
        visits.select(*k, "route_id", "stop_id", "n")
        .join(r.select(*k, "route_id", *BUSIEST_GROUP), [*k, "route_id"], "inner")
        .groupBy(*g, "stop_id").agg(F.sum("n").alias("n"))
        .groupBy(*g).agg(
            F.count(F.lit(1)).alias("unique_stops"),
            F.sum("n").alias("total_stop_events"),
        )
    )
    return null_safe_join(trips, events, g, "left")


def fct_busiest_routes(
    r: DataFrame, t: DataFrame, st: DataFrame, keys: Sequence[str] = (), visits: DataFrame | None = None
) -> DataFrame:
    """Trips, distinct stops, stop events and events per trip, per route name pair and type.

    A route group without trips gives 0, 0, 0 and a NULL average; trips of
    unknown routes are absent. The average is the exact decimal quotient
    rounded half-up to two places.
    """
    k = list(keys)
    g = [*k, *BUSIEST_GROUP]
    groups = r.select(*g).distinct()
    counts = route_event_counts(r, t, st, k, visits)
    return null_safe_join(groups, counts, g, "left").select(
        *g,
        _zero("total_trips"),
        _zero("unique_stops"),
        _zero("total_stop_events"),
        average_per(F.coalesce(F.col("total_stop_events"), F.lit(0)), F.col("total_trips"))
        .alias("avg_stops_per_trip"),
    )


STOP_GROUP = ("stop_id", "stop_name", "stop_lat", "stop_lon")


def stop_times_span_text(st: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Least arrival and greatest departure text per stop id, compared in code-point order.

    Minimum and maximum of text plan as a sort-based aggregate, so this runs
    directly on the stop times' three columns, apart from any join.
    """
    k = list(keys)
    return st.groupBy(*k, "stop_id").agg(
        F.min("arrival_time").alias("earliest_arrival"),
        F.max("departure_time").alias("latest_departure"),
    )


def stop_visit_stats(
    st: DataFrame, t: DataFrame, keys: Sequence[str] = (), visits: DataFrame | None = None
) -> DataFrame:
    """Per stop id of the stop times: visits, distinct routes, first and last time text.

    Visits count (stop time, trip row) combinations, a stop time of an unknown
    trip once. Routes are not checked against the routes table. Counts come
    from the ``visits`` (see ``route_visits``), first per stop and route, then
    per stop; the text span from ``stop_times_span_text``.
    """
    k = list(keys)
    if visits is None:
        visits = route_visits(t, st, k, ["route_id"])
    counts = (
        visits.groupBy(*k, "stop_id", "route_id")
        .agg(F.sum("n").alias("n"))
        .groupBy(*k, "stop_id")
        .agg(F.sum("n").alias("visits"), F.count("route_id").alias("routes"))
    )
    return counts.join(stop_times_span_text(st, k), [*k, "stop_id"], "left")


def fct_stop_popularity(
    s: DataFrame, st: DataFrame, t: DataFrame, keys: Sequence[str] = (), visits: DataFrame | None = None
) -> DataFrame:
    """Visits, serving routes, first arrival and last departure per staged stop.

    Identical repeated stop rows merge and multiply the visits; an unvisited
    stop gives 0, 0, NULL, NULL. Times compare as text.
    """
    k = list(keys)
    stops = s.groupBy(*k, *STOP_GROUP).agg(F.count(F.lit(1)).alias("copies"))
    stats = stop_visit_stats(st, t, k, visits)
    return stops.join(stats, [*k, "stop_id"], "left").select(
        *k,
        *STOP_GROUP,
        (F.col("copies") * F.coalesce(F.col("visits"), F.lit(0))).cast("bigint").alias("total_visits"),
        _zero("routes").alias("routes_serving_stop"),
        "earliest_arrival",
        "latest_departure",
    )


DIRECTION_GROUP = ("route_short_name", "route_long_name", "direction_id", "trip_headsign")


def fct_direction_analysis(
    t: DataFrame, r: DataFrame, st: DataFrame, keys: Sequence[str] = (), visits: DataFrame | None = None
) -> DataFrame:
    """Trips and distinct stops per route name pair, direction and headsign.

    Trips without a direction are dropped; trips of unknown routes fall under
    NULL names; trips without stop times still count as trips.
    """
    k = list(keys)
    g = [*k, *DIRECTION_GROUP]
    directed = t.where(F.col("direction_id").isNotNull())
    names = r.select(*k, "route_id", "route_short_name", "route_long_name")
    trips = directed.select(*k, "trip_id", *VISIT_GROUP).join(names, [*k, "route_id"], "left")
    trip_counts = trips.groupBy(*g).agg(F.count_distinct("trip_id").alias("total_trips"))
    if visits is None:
        visits = route_visits(directed, st, k)
    stop_counts = (
        visits.where(F.col("direction_id").isNotNull())
        .join(names, [*k, "route_id"], "left")
        .select(*g, "stop_id").distinct()
        .groupBy(*g).agg(F.count(F.lit(1)).alias("unique_stops"))
    )
    return null_safe_join(trip_counts, stop_counts, g, "left").select(
        *k,
        "route_short_name",
        "route_long_name",
        "direction_id",
        direction_label(F.col("direction_id")).alias("direction_label"),
        "trip_headsign",
        "total_trips",
        _zero("unique_stops"),
    )


def fct_route_type_summary(r: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Routes and distinct short names per route type code, shown by mode label.

    Grouping is by the code, so several codes may share the label 'Unknown'.
    """
    k = list(keys)
    return r.groupBy(*k, "route_type").agg(
        F.count_distinct("route_id").alias("total_routes"),
        F.count_distinct("route_short_name").alias("unique_route_names"),
    ).select(
        *k,
        route_type_label(F.col("route_type")).alias("transit_type"),
        "total_routes",
        "unique_route_names",
    )


SERVICE_GROUP = ("route_short_name", "route_long_name", "service_id")


def service_pattern_trips(
    t: DataFrame, r: DataFrame, st: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Trips and stop events per route name pair and service pattern (weekday, Saturday, ...).

    Every staged trip counts under the names of each route row of its route_id
    (NULL names for unknown routes), with or without stop times. Stop events
    are counted per trip first (one map-side-combined aggregate of the stop
    times), so only trip-level rows are joined.
    """
    k = list(keys)
    g = [*k, *SERVICE_GROUP]
    trips = t.select(*k, "trip_id", "route_id", "service_id").join(
        r.select(*k, "route_id", "route_short_name", "route_long_name"), [*k, "route_id"], "left"
    )
    calls = st.groupBy(*k, "trip_id").agg(F.count(F.lit(1)).alias("calls"))
    per_trip = trips.join(calls, [*k, "trip_id"], "left")
    return per_trip.groupBy(*g).agg(
        F.count_distinct("trip_id").alias("total_trips"),
        F.coalesce(F.sum("calls"), F.lit(0)).cast("bigint").alias("stop_events"),
    )
