"""Staging models: raw tables with a usable key, projected to fixed columns.

Staging only drops rows whose key is NULL. It neither trims, recases nor
deduplicates, so a route listed twice stays twice and ``'3 '`` keeps its
space. Each function takes the raw DataFrame and returns a lazy DataFrame; the
NULL filters reach the Parquet scan as pushed filters.

``keys`` names extra partition columns (such as ``feed_name`` when several
feeds are stored together) that are carried through unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions.numbers import cast_coordinate

STG_ROUTES = ("route_id", "route_short_name", "route_long_name", "route_type", "loaded_at")
STG_STOPS = ("stop_id", "stop_name", "stop_lat", "stop_lon", "loaded_at")
STG_TRIPS = ("trip_id", "route_id", "service_id", "trip_headsign", "direction_id", "loaded_at")
STG_STOP_TIMES = ("trip_id", "stop_id", "stop_sequence", "arrival_time", "departure_time", "loaded_at")

# Model -> its columns and those that no row may lack.
MODELS = {
    "stg_routes": (STG_ROUTES, ("route_id",)),
    "stg_stops": (STG_STOPS, ("stop_id",)),
    "stg_trips": (STG_TRIPS, ("trip_id",)),
    "stg_stop_times": (STG_STOP_TIMES, ("trip_id", "stop_id")),
}


def select_statement(model: str, source: str, keys: Sequence[str] = ()) -> str:
    """A staging model as SQL over ``source``, for views that show later replacements of the source."""
    columns, required = MODELS[model]
    doubles = {c: f"CAST({c} AS DOUBLE) AS {c}" for c in ("stop_lat", "stop_lon")}
    chosen = ", ".join(doubles.get(c, c) for c in (*keys, *columns))
    return f"SELECT {chosen} FROM {source} WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in required)


def stg_routes(routes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Routes with a route_id; agency_id is dropped."""
    return routes.where(F.col("route_id").isNotNull()).select(*keys, *STG_ROUTES)


def stg_stops(stops: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Stops with a stop_id; coordinates as 8-byte floats."""
    return stops.where(F.col("stop_id").isNotNull()).select(
        *keys,
        "stop_id",
        "stop_name",
        cast_coordinate(F.col("stop_lat")).alias("stop_lat"),
        cast_coordinate(F.col("stop_lon")).alias("stop_lon"),
        "loaded_at",
    )


def stg_trips(trips: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Trips with a trip_id; a NULL route_id or direction_id stays."""
    return trips.where(F.col("trip_id").isNotNull()).select(*keys, *STG_TRIPS)


def stg_stop_times(stop_times: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Stop times with both a trip_id and a stop_id; times stay unparsed text."""
    return stop_times.where(
        F.col("trip_id").isNotNull() & F.col("stop_id").isNotNull()
    ).select(*keys, *STG_STOP_TIMES)


def filter_has_direction(trips: DataFrame) -> DataFrame:
    """Staged trips that have a direction code; odd codes such as '2' stay."""
    return trips.where(F.col("direction_id").isNotNull())


def cast_coordinates(stops: DataFrame) -> DataFrame:
    """Staged stop ids with their coordinates as 8-byte floats."""
    return stg_stops(stops).select("stop_id", "stop_lat", "stop_lon")
