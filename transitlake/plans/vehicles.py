"""Which trips one vehicle can drive after another without an empty run.

Vehicles wait at a stop in a queue: the one that arrived first leaves first.
How long the queue is at each second follows from running sums over the
arrivals and departures counted per second, so the n-th vehicle to leave a stop
is simply the n-th that arrived there. No trip is planned one after the other,
and a window holds one row per second however busy its stop is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.clock import clock_seconds


def trip_ends(st: DataFrame) -> DataFrame:
    """(trip_id, start_stop, start_s, end_stop, end_s) of the trips that end after they start.

    A trip starts at its first call with a readable departure and ends at its
    last with a readable arrival, by stop_sequence; calls without one do not count.
    """
    calls = st.where("stop_sequence is not null").select(
        "trip_id", "stop_id", F.col("stop_sequence").cast("long").alias("at"),
        clock_seconds(F.col("arrival_time")).alias("arrival_s"), clock_seconds(F.col("departure_time")).alias("departure_s"))
    first = F.when(F.col("departure_s").isNotNull(), F.struct("at", "stop_id", F.col("departure_s").alias("second")))
    last = F.when(F.col("arrival_s").isNotNull(), F.struct((-F.col("at")).alias("at"), "stop_id", F.col("arrival_s").alias("second")))
    return (
        calls.groupBy("trip_id").agg(F.min(first).alias("first"), F.min(last).alias("last"))
        .select("trip_id", F.col("first.stop_id").alias("start_stop"), F.col("first.second").alias("start_s"),
                F.col("last.stop_id").alias("end_stop"), F.col("last.second").alias("end_s"))
        .where("end_s > start_s")
    )


def followed_trips(trips: DataFrame) -> DataFrame:
    """``service`` and ``trip_id`` of ``trips`` with ``previous``, the trip whose vehicle drives on, or NULL for a new vehicle."""
    place = ["service", "stop_id", "second"]
    leaving = trips.select("service", F.col("start_stop").alias("stop_id"), F.col("start_s").alias("second"), "trip_id")
    coming = trips.select("service", F.col("end_stop").alias("stop_id"), F.col("end_s").alias("second"), "trip_id")
    counted = (
        leaving.select(*place, F.lit(0).alias("comes"), F.lit(1).alias("leaves"))
        .unionByName(coming.select(*place, F.lit(1).alias("comes"), F.lit(0).alias("leaves")))
        .groupBy(*place).agg(F.sum("comes").alias("comes"), F.sum("leaves").alias("leaves"))
    )
    in_time = Window.partitionBy("service", "stop_id").orderBy("second")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Departures that find nobody waiting take new vehicles; these are what the balance falls below zero by.
    queues = (
        counted.withColumn("balance", F.sum(F.col("comes") - F.col("leaves")).over(so_far))
        .withColumn("waiting", F.col("balance") - F.least(F.min("balance").over(so_far), F.lit(0)))
        .withColumn("waited", F.lag("waiting", 1, 0).over(in_time))
        .withColumn("came", F.sum("comes").over(so_far) - F.col("comes"))
        .select(*place, "came", "waited", (F.col("waited") + F.col("comes")).alias("ready"))
    )
    nth = F.row_number().over(Window.partitionBy(*place).orderBy("trip_id"))
    arrived = coming.withColumn("nth", nth).join(queues, place).select(
        "service", "stop_id", (F.col("came") + F.col("nth")).alias("turn"), F.col("trip_id").alias("previous"))
    # Without a vehicle ready the turn is NULL and meets no arrival.
    turn = F.when(F.col("nth") <= F.col("ready"), F.col("came") - F.col("waited") + F.col("nth"))
    return (
        leaving.withColumn("nth", nth).join(queues, place).withColumn("turn", turn)
        .join(arrived, ["service", "stop_id", "turn"], "left").select("service", "trip_id", "previous")
    )


def vehicle_runs(t: DataFrame, st: DataFrame) -> DataFrame:
    """(service_id, trip_id, vehicle, run_no): the vehicle of each trip, named by its first trip, and the trip's place in its day.

    Each service is planned alone, a NULL service too. In order of start, each
    trip takes the vehicle that has waited longest at its start stop, or a new
    one. Each step doubles how far a trip looks back along its vehicle's day,
    so a day of n trips takes about log2(n) steps.
    """
    # Inside a struct, a missing service equals another.
    services = t.select(F.struct("service_id").alias("service"), "trip_id").distinct()
    trips = services.join(trip_ends(st), "trip_id").checkpoint()
    runs = followed_trips(trips).select(
        "service", "trip_id", F.coalesce("previous", "trip_id").alias("vehicle"),
        F.col("previous").isNotNull().cast("long").alias("before")).checkpoint()
    while True:
        earlier = runs.select("service", F.col("trip_id").alias("vehicle"), F.col("vehicle").alias("first"), F.col("before").alias("more"))
        step = runs.join(earlier, ["service", "vehicle"]).select(
            "service", "trip_id", F.col("first").alias("vehicle"), (F.col("before") + F.col("more")).alias("before"), "more").checkpoint()
        runs = step.drop("more")
        if step.where("more > 0").isEmpty():
            return runs.select("service.service_id", "trip_id", "vehicle", (F.col("before") + 1).alias("run_no"))
