"""Integrity and size reports over a timetable, plus estimated variants of the marts.

``orphan_report`` counts what staging drops, the keys that match nothing and
coordinates outside the service area in one small table. ``stop_service_span``
reads service-day clock texts as seconds, so service after midnight orders
correctly. The ``approx_*`` functions replace exact distinct counts with
HyperLogLog++ sketches (``approx_count_distinct``) whose buffers have a fixed
size: a hot stop or route costs the same as any other and no distinct values
are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions.clock import clock_seconds, clock_text
from transitlake.plans.checks import DEFAULT_BOUNDS
from transitlake.plans.marts import STOP_GROUP, stop_times_span_text
from transitlake.sources.tables import RawTables
from transitlake.operators import staging

# Relative standard deviation of the sketches: 1%, so 5% is five deviations.
SKETCH_RSD = 0.01


def _one(name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("check"), "n")


def orphan_report(raw: RawTables) -> DataFrame:
    """(check, n): dropped rows, unmatched keys and out-of-range coordinates."""
    r = staging.stg_routes(raw.routes)
    s = staging.stg_stops(raw.stops)
    t = staging.stg_trips(raw.trips)
    st = staging.stg_stop_times(raw.stop_times)
    lat_lo, lat_hi = DEFAULT_BOUNDS[("stops", "stop_lat")]
    lon_lo, lon_hi = DEFAULT_BOUNDS[("stops", "stop_lon")]

    row_checks = [
        raw.routes.agg(F.count_if(F.col("route_id").isNull()).alias("n"))
        .select(F.lit("dropped_routes").alias("check"), "n"),
        raw.stops.agg(
            F.count_if(F.col("stop_id").isNull()).alias("dropped_stops"),
            F.count_if(F.col("stop_id").isNotNull() & F.col("stop_lat").isNotNull()
                       & ((F.col("stop_lat") < lat_lo) | (F.col("stop_lat") > lat_hi))).alias("lat_out_of_bounds"),
            F.count_if(F.col("stop_id").isNotNull() & F.col("stop_lon").isNotNull()
                       & ((F.col("stop_lon") < lon_lo) | (F.col("stop_lon") > lon_hi))).alias("lon_out_of_bounds"),
        ).selectExpr(
            "stack(3, 'dropped_stops', dropped_stops, 'lat_out_of_bounds', lat_out_of_bounds, "
            "'lon_out_of_bounds', lon_out_of_bounds) AS (check, n)"
        ),
        raw.trips.agg(
            F.count_if(F.col("trip_id").isNull()).alias("dropped_trips"),
            F.count_if(F.col("trip_id").isNotNull() & F.col("direction_id").isNull()).alias("trips_null_direction"),
        ).selectExpr(
            "stack(2, 'dropped_trips', dropped_trips, 'trips_null_direction', trips_null_direction) AS (check, n)"
        ),
        raw.stop_times.agg(
            F.count_if(F.col("trip_id").isNull() | F.col("stop_id").isNull()).alias("n")
        ).select(F.lit("dropped_stop_times").alias("check"), "n"),
    ]
    # Stop times are reduced to one count per trip id and per stop id first
    # (map-side combined), so the key checks join per-key counts, never
    # stop-time rows.
    trip_keys = t.select("trip_id").distinct()
    stop_keys = s.select("stop_id").distinct()
    route_keys = r.select("route_id").distinct()
    calls_per_trip = st.groupBy("trip_id").agg(F.count(F.lit(1)).alias("calls"))
    calls_per_stop = st.groupBy("stop_id").agg(F.count(F.lit(1)).alias("calls"))

    def calls(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.coalesce(F.sum("calls"), F.lit(0)).alias("n")).select(F.lit(name).alias("check"), "n")

    key_checks = [
        _one("routes_without_trips",
             route_keys.join(t.select("route_id").distinct(), "route_id", "left_anti")),
        _one("unvisited_stops", stop_keys.join(calls_per_stop, "stop_id", "left_anti")),
        _one("trips_without_stop_times", trip_keys.join(calls_per_trip, "trip_id", "left_anti")),
        calls("stop_times_unknown_trip", calls_per_trip.join(trip_keys, "trip_id", "left_anti")),
        calls("stop_times_unknown_stop", calls_per_stop.join(stop_keys, "stop_id", "left_anti")),
        _one("trips_unknown_route",
             t.where(F.col("route_id").isNotNull()).select("route_id").join(route_keys, "route_id", "left_anti")),
    ]
    return reduce(DataFrame.unionByName, row_checks + key_checks).select(
        "check", F.col("n").cast("bigint").alias("n")
    )


def stop_service_span(s: DataFrame, st: DataFrame) -> DataFrame:
    """First arrival and last departure per staged stop id, by clock time."""
    spans = st.groupBy("stop_id").agg(
        F.min(clock_seconds(F.col("arrival_time"))).alias("first_arrival_s"),
        F.max(clock_seconds(F.col("departure_time"))).alias("last_departure_s"),
    )
    return (
        s.select("stop_id").distinct()
        .join(spans, "stop_id", "left")
        .select(
            "stop_id",
            "first_arrival_s",
            "last_departure_s",
            clock_text(F.col("first_arrival_s")).alias("first_arrival"),
            clock_text(F.col("last_departure_s")).alias("last_departure"),
        )
    )


# Logarithm of the number of counters. Sketches of few routes hold the routes themselves, so small counts are exact.
ROUTE_SKETCH_BITS = 12


def approx_stop_popularity(s: DataFrame, st: DataFrame, t: DataFrame) -> DataFrame:
    """The stop popularity mart with serving routes estimated by a sketch."""
    stats = (
        st.select("trip_id", "stop_id")
        .join(t.select("trip_id", "route_id"), "trip_id", "left")
        .groupBy("stop_id")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.hll_sketch_estimate(F.hll_sketch_agg("route_id", ROUTE_SKETCH_BITS)).alias("routes"),
        )
        .join(stop_times_span_text(st), "stop_id", "left")
    )
    stops = s.groupBy(*STOP_GROUP).agg(F.count(F.lit(1)).alias("copies"))
    return stops.join(stats, "stop_id", "left").select(
        *STOP_GROUP,
        (F.col("copies") * F.coalesce(F.col("visits"), F.lit(0))).cast("bigint").alias("total_visits"),
        F.coalesce(F.col("routes"), F.lit(0)).cast("bigint").alias("routes_serving_stop"),
        "earliest_arrival",
        "latest_departure",
    )


def approx_network_size(st: DataFrame, t: DataFrame) -> DataFrame:
    """One row: estimated distinct trips and stops of the stop times and routes of the trips."""
    calls = st.agg(
        F.approx_count_distinct("trip_id", SKETCH_RSD).alias("trips_in_stop_times"),
        F.approx_count_distinct("stop_id", SKETCH_RSD).alias("stops_in_stop_times"),
    ).withColumn("routes_in_trips", F.lit(None).cast("bigint"))
    routes = t.agg(
        F.approx_count_distinct("route_id", SKETCH_RSD).alias("routes_in_trips")
    ).select(
        F.lit(None).cast("bigint").alias("trips_in_stop_times"),
        F.lit(None).cast("bigint").alias("stops_in_stop_times"),
        "routes_in_trips",
    )
    return calls.unionByName(routes).agg(
        *[F.max(c).cast("bigint").alias(c) for c in ("trips_in_stop_times", "stops_in_stop_times", "routes_in_trips")]
    )
