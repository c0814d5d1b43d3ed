"""The stop sequences that each line runs, and how they differ from its main one."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def common_length(stops: list[str], main: list[str]) -> int:
    """Length of the longest common subsequence of two lists.

    The table of the usual recurrence is kept as one integer per row, a zero
    bit for each place of ``main`` where the length grows, so a row costs a few
    operations on whole words instead of a step per place.
    """
    places: dict[str, int] = {}
    for i, stop in enumerate(main):
        places[stop] = places.get(stop, 0) | 1 << i
    full = (1 << len(main)) - 1
    row = full
    for stop in stops:
        met = row & places.get(stop, 0)
        row = (row + met | row - met) & full
    return len(main) - row.bit_count()


@F.pandas_udf(T.LongType())
def _common(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for stops, main in batches:
        yield pd.Series([common_length(list(a), list(b)) for a, b in zip(stops, main)], dtype="int64")


def trip_patterns(st: DataFrame) -> DataFrame:
    """(trip_id, stops): the stops of each trip in order of stop_sequence, NULL last, then of stop_id."""
    place = F.struct(F.col("stop_sequence").isNull().alias("last"), "stop_sequence", "stop_id")
    return st.select("trip_id", "stop_id", "stop_sequence").groupBy("trip_id").agg(
        F.sort_array(F.collect_set(place))["stop_id"].alias("stops"))


def route_patterns(t: DataFrame, st: DataFrame) -> DataFrame:
    """Every pattern of each (route_id, direction_id) with its trips and its difference from the main pattern.

    The main pattern has the most trips, then the most stops, then the least
    stop ids. ``added`` and ``omitted`` count the stops outside the longest
    sequence that a pattern shares with the main one. Trips are counted per
    pattern first, so patterns are compared once each, not once per trip.
    """
    lines = t.select("route_id", "direction_id", "trip_id").distinct()
    patterns = (
        lines.join(trip_patterns(st), "trip_id")
        .groupBy("route_id", "direction_id", "stops").agg(F.count(F.lit(1)).alias("trips"))
    )
    first = F.min(F.struct((-F.col("trips")).alias("t"), (-F.size("stops")).alias("n"), F.col("stops").alias("main")))
    mains = patterns.groupBy(F.col("route_id").alias("_route"), F.col("direction_id").alias("_direction")).agg(first.alias("first"))
    line = F.col("route_id").eqNullSafe(F.col("_route")) & F.col("direction_id").eqNullSafe(F.col("_direction"))
    main = F.col("first.main")
    return (
        patterns.join(mains, line).withColumn("common", _common("stops", main))
        .select(
            "route_id", "direction_id", "stops", "trips", (F.col("stops") == main).alias("is_main"),
            (F.size("stops") - F.col("common")).alias("added"), (F.size(main) - F.col("common")).alias("omitted"))
    )
