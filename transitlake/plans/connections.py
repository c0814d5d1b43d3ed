"""Where passengers can change: arrivals that meet a departure of another route soon after.

Departures are counted per route and second before anything is compared, and
the wait is a range of a running window. So no pair of an arrival and a
departure is ever written. A stop's day is cut into spans, so that a busy stop
is spread over many tasks; a departure also counts in the span before its own
where somebody may already wait for it. The calls are dealt out twice, by trip
and by stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.plans.timetable import timetable_calls
from transitlake.session import task_count


def connections(t: DataFrame, st: DataFrame, shortest_s: int = 120, longest_s: int = 480) -> DataFrame:
    """Per stop, route and service: arrivals, those with an onward departure, and the onward departures of all.

    Onward departures leave the same stop in the same service on another
    route, ``shortest_s`` to ``longest_s`` seconds after the arrival. A NULL
    route or service is one of its own; calls without a readable time and
    trips that no route lists do not count.
    """
    tasks = task_count(st.sparkSession, st.count())
    span = max(3600, longest_s)
    part = lambda second: F.call_function("div", second, F.lit(span))
    arrival, departure = F.col("arrival_s"), F.col("departure_s")
    runs = t.select("trip_id", "route_id", "service_id").distinct()
    spans = F.array_distinct(F.array_compact(F.array(part(arrival), part(departure - longest_s), part(departure - shortest_s))))
    calls = (
        # Dealt out by trip first: equal calls and a trip's routes then meet without another shuffle.
        timetable_calls(st.repartition(tasks, "trip_id")).join(runs, "trip_id")
        .select("stop_id", "service_id", "route_id", "arrival_s", "departure_s", F.explode(spans).alias("span"))
        .repartition(tasks, "stop_id", "service_id", "span")
    )
    # Seconds count from the start of the span. An arrival belongs to its own span only.
    moment = lambda second, arrives: F.struct(
        (second - F.col("span") * span).alias("second"), F.lit(arrives).alias("arrives"), F.lit(1 - arrives).alias("departs"))
    by_route = (
        calls.select("stop_id", "service_id", "span", "route_id", F.inline(F.array(
            moment(F.when(part(arrival) == F.col("span"), arrival), 1), moment(departure, 0))))
        .where("second is not null")
        .groupBy("stop_id", "service_id", "span", "route_id", "second")
        .agg(F.sum("arrives").alias("arrives"), F.sum("departs").alias("departs"))
    )

    def soon(*keys: str):
        ordered = Window.partitionBy("stop_id", "service_id", "span", *keys).orderBy("second")
        # The difference of two running totals; a total only grows, so each row is added once.
        until = lambda wait: F.coalesce(F.sum("departs").over(ordered.rangeBetween(Window.unboundedPreceding, wait)), F.lit(0))
        return until(longest_s) - until(shortest_s - 1)

    return (
        by_route.withColumn("onward", soon() - soon("route_id")).where("arrives > 0")
        .groupBy("stop_id", "route_id", "service_id")
        .agg(
            F.sum("arrives").alias("arrivals"),
            F.sum(F.when(F.col("onward") > 0, F.col("arrives")).otherwise(0)).alias("connected"),
            F.sum(F.col("arrives") * F.col("onward")).alias("choices"),
        )
    )
