"""Trips and stops per route, direction, service and hour, with every subtotal."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions.clock import clock_seconds
from transitlake.plans.timetable import LINE

DIMENSIONS = (*LINE, "hour")
# Hours travel as bits of a long: so many in each span of hours, and the last bit for calls without a readable time.
HOURS = 63


def service_rollup(t: DataFrame, st: DataFrame) -> DataFrame:
    """Exact numbers of distinct trips and stops for each of the 16 subsets of ``DIMENSIONS``.

    ``grouped_by`` names a row's subset; columns outside it are NULL, and a
    NULL inside it is a value like any other. Distinct counts do not add up
    (a trip may run in two hours), so each subset counts the ids themselves.

    Stop times are read and joined once. Each leaves its trip and its stop as
    two rows of one id column, and all hours of an id on a line become one row
    of bits. Only these rows are grouped by the 8 subsets of the line; the ids
    with equal hours are counted before the bits are read as hours again.
    """
    hour = F.expr("coalesce(arrival_s, departure_s) div 3600")
    calls = st.select(
        "trip_id", "stop_id", clock_seconds(F.col("arrival_time")).alias("arrival_s"), clock_seconds(F.col("departure_time")).alias("departure_s"),
    ).select("trip_id", "stop_id", hour.alias("hour"))
    # Every id has a row in span 0, if only without hours, so that these rows count the ids of all hours.
    spans = F.expr(f"""inline(CASE
        WHEN hour >= {HOURS} THEN array(struct(0L AS span, 0L AS hours), struct(hour div {HOURS} AS span, shiftleft(1L, int(hour % {HOURS})) AS hours))
        ELSE array(struct(0L AS span, shiftleft(1L, int(coalesce(hour, {HOURS}))) AS hours)) END)""")
    ids = F.inline(F.array(
        F.struct(F.lit("trip").alias("kind"), F.col("trip_id").alias("id")),
        F.struct(F.lit("stop").alias("kind"), F.col("stop_id").alias("id"))))
    lines = t.select("trip_id", *LINE).distinct()
    seen = (
        calls.select("trip_id", "stop_id", spans).join(lines, "trip_id").select(*LINE, "span", "hours", ids)
        .groupBy("kind", "id", "span", *LINE).agg(F.bit_or("hours").alias("hours"))
    )
    subsets = [["kind", "id", "span", *chosen] for n in range(len(LINE) + 1) for chosen in combinations(LINE, n)]
    names = F.array_compact(F.array(*[F.when(F.grouping(c) == 0, F.lit(c)) for c in LINE]))
    alike = (
        seen.groupingSets(subsets, "kind", "id", "span", *LINE).agg(names.alias("names"), F.bit_or("hours").alias("hours"))
        .groupBy("names", *LINE, "span", "hours")
        .agg(F.count_if(F.col("kind") == "trip").alias("trips"), F.count_if(F.col("kind") == "stop").alias("stops"))
    )
    groups = F.expr(f"""inline(concat(
        transform(filter(sequence(0, {HOURS}), i -> getbit(hours, i) = 1),
                  i -> struct(true AS by_hour, if(i < {HOURS}, span * {HOURS} + i, null) AS hour)),
        if(span = 0, array(struct(false AS by_hour, bigint(null) AS hour)), array())))""")
    grouped_by = F.concat_ws(",", "names", F.when(F.col("by_hour"), F.lit("hour")))
    return (
        alike.select("names", *LINE, "trips", "stops", groups).select(grouped_by.alias("grouped_by"), *DIMENSIONS, "trips", "stops")
        .groupBy("grouped_by", *DIMENSIONS).agg(F.sum("trips").alias("trips"), F.sum("stops").alias("stops"))
    )
