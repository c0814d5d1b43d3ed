"""Reports on the timetable itself: faults, missing times, headways, vehicles and journeys.

All functions take staged tables (see ``operators.staging``) and read times as
seconds of the service day; a text that is no time counts as missing. A *call*
is one visit of a trip to a stop: stop times that repeat it, or differ only in
the padding of their times, are one call.

Windows run per trip, whose calls are one vehicle's run, or over one row per
second of the service day, so no line or service is gathered row by row in one
task however many trips it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.clock import clock_seconds
from transitlake.session import new_run_id, remove_own_folder, run_dir, task_count

# What can be wrong with a call, in the order the report explains them.
RULES = ("single_call", "no_sequence", "repeated_sequence", "untimed_end", "departs_early", "goes_back")

# In how many parts the departures from each stop are stored, so that no busy stop fills one task.
STOP_PARTS = 16


def timetable_calls(st: DataFrame) -> DataFrame:
    """The distinct calls: trip_id, stop_id, stop_sequence, arrival_s and departure_s."""
    return st.select(
        "trip_id", "stop_id", "stop_sequence",
        clock_seconds(F.col("arrival_time")).alias("arrival_s"),
        clock_seconds(F.col("departure_time")).alias("departure_s"),
    ).distinct()


def _yes(condition: Column) -> Column:
    """``condition``, where a comparison with a missing value is no."""
    return F.coalesce(condition, F.lit(False))


def checked_calls(calls: DataFrame) -> DataFrame:
    """Calls with one boolean column per rule, true where the call breaks it.

    ``single_call``: the trip has no other call; ``no_sequence``: no
    stop_sequence; ``repeated_sequence``: shared with another call;
    ``untimed_end``: first or last of the trip without both times;
    ``departs_early``: leaves before it arrives; ``goes_back``: arrives before
    the trip has left an earlier stop.
    """
    sequence = F.col("stop_sequence").cast("long")
    trip = Window.partitionBy("trip_id")
    before = trip.orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    same = trip.orderBy("_at").rangeBetween(Window.currentRow, Window.currentRow)
    # Calls without a sequence sort first; their departures must not count as earlier ones.
    placed_departure = F.when(F.col("_at").isNotNull(), F.col("departure_s"))
    untimed = F.col("arrival_s").isNull() | F.col("departure_s").isNull()
    return (
        calls.withColumn("_at", sequence)
        .withColumn("_left", F.max(placed_departure).over(before))
        .withColumn("_same", F.count(F.lit(1)).over(same))
        .withColumn("_calls", F.count(F.lit(1)).over(trip))
        .withColumn("_first", F.min("_at").over(trip))
        .withColumn("_last", F.max("_at").over(trip))
        .select(
            *calls.columns,
            (F.col("_calls") == 1).alias("single_call"),
            F.col("_at").isNull().alias("no_sequence"),
            (F.col("_at").isNotNull() & (F.col("_same") > 1)).alias("repeated_sequence"),
            (_yes(F.col("_at").isin(F.col("_first"), F.col("_last"))) & untimed).alias("untimed_end"),
            _yes(F.col("departure_s") < F.col("arrival_s")).alias("departs_early"),
            (F.col("_at").isNotNull() & _yes(F.col("arrival_s") < F.col("_left"))).alias("goes_back"),
        )
    )


def broken_rules(checked: DataFrame) -> DataFrame:
    """(trip_id, rule, calls): how many of a trip's calls break each rule; sound trips give no rows."""
    counts = checked.groupBy("trip_id").agg(*[F.count_if(F.col(rule)).alias(rule) for rule in RULES])
    return counts.unpivot("trip_id", list(RULES), "rule", "calls").where("calls > 0")


def fill_stop_times(st: DataFrame) -> DataFrame:
    """Every call with its times, estimated between the timed calls around it where it has none.

    One readable time serves as both. A call without any is placed on the
    straight line from the latest departure at the nearest timed sequence
    below to the earliest arrival at the nearest one above, rounded down to a
    whole second. Without timed calls on both sides the times stay NULL.
    """
    calls = timetable_calls(st).select(
        "trip_id", "stop_id", "stop_sequence",
        F.coalesce("arrival_s", "departure_s").alias("arrival_s"),
        F.coalesce("departure_s", "arrival_s").alias("departure_s"),
    ).withColumn("_at", F.col("stop_sequence").cast("long"))
    timed = F.col("_at").isNotNull() & F.col("arrival_s").isNotNull()
    # Greatest sequence, then latest departure; and in the other direction least sequence, then earliest arrival.
    left = F.when(timed, F.struct(F.col("_at").alias("at"), F.col("departure_s").alias("time")))
    reached = F.when(timed, F.struct((-F.col("_at")).alias("at"), (-F.col("arrival_s")).alias("time")))
    trip = Window.partitionBy("trip_id")
    below = trip.orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    above = trip.orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, -1)
    around = calls.withColumn("_below", F.max(left).over(below)).withColumn("_above", F.max(reached).over(above))

    def exact(value: Column) -> Column:
        return value.cast("decimal(19,0)")

    t0, s0 = F.col("_below.time"), F.col("_below.at")
    t1, s1 = -F.col("_above.time"), -F.col("_above.at")
    # A sequence difference has at most 10 digits, so the product stays exact.
    rise = exact(t1 - t0) * (F.col("_at") - s0).cast("decimal(10,0)")
    run = (s1 - s0).cast("decimal(10,0)")
    whole = F.call_function("div", rise - F.pmod(rise, run), run)
    estimated = F.col("arrival_s").isNull() & F.col("_at").isNotNull() & s0.isNotNull() & s1.isNotNull()
    estimate = F.when(estimated, t0 + whole)
    return around.select(
        "trip_id", "stop_id", "stop_sequence",
        F.coalesce("arrival_s", estimate).alias("arrival_s"),
        F.coalesce("departure_s", estimate).alias("departure_s"),
        estimated.alias("estimated"),
    )


LINE = ("route_id", "direction_id", "service_id")


def service_headways(t: DataFrame, st: DataFrame) -> DataFrame:
    """Trips and the gaps to the next start, per route, direction, service and hour of the service day.

    Trips starting in the same second are counted before the window, which so
    sees one row per line and second.
    """
    departures = st.select("trip_id", clock_seconds(F.col("departure_time")).alias("departure_s"))
    starts = departures.where("departure_s is not null").groupBy("trip_id").agg(F.min("departure_s").alias("start_s"))
    seconds = (
        t.select(*LINE, "trip_id").distinct().join(starts, "trip_id")
        .groupBy(*LINE, "start_s").agg(F.count(F.lit(1)).alias("n"))
    )
    gap = F.lead("start_s").over(Window.partitionBy(*LINE).orderBy("start_s")) - F.col("start_s")
    return (
        seconds.withColumn("gap", gap)
        # All but the last trip of a second wait 0 seconds for the next.
        .withColumn("gaps", F.col("n") - 1 + F.col("gap").isNotNull().cast("long"))
        .withColumn("longest", F.coalesce("gap", F.when(F.col("n") > 1, F.lit(0).cast("long"))))
        .withColumn("hour", F.expr("start_s div 3600"))
        .groupBy(*LINE, "hour")
        .agg(
            F.sum("n").alias("trips"),
            F.try_divide(F.coalesce(F.sum("gap"), F.lit(0)).cast("double"), F.sum("gaps")).alias("mean_headway_s"),
            F.max("longest").alias("max_headway_s"),
        )
    )


def peak_vehicles(t: DataFrame, st: DataFrame) -> DataFrame:
    """Per service: its trips, the most under way at once and the first second when that many are.

    A trip needs a vehicle from its first readable time up to, not including,
    its last. Starts and ends are summed per service and second before the
    running total.
    """
    arrival, departure = clock_seconds(F.col("arrival_time")), clock_seconds(F.col("departure_time"))
    times = st.select("trip_id", F.least(arrival, departure).alias("low"), F.greatest(arrival, departure).alias("high"))
    runs = times.groupBy("trip_id").agg(F.min("low").alias("start_s"), F.max("high").alias("end_s")).where("start_s < end_s")
    changes = (
        t.select("service_id", "trip_id").distinct().join(runs, "trip_id")
        .select("service_id", F.inline(F.array(
            F.struct(F.col("start_s").alias("second"), F.lit(1).alias("change")),
            F.struct(F.col("end_s").alias("second"), F.lit(-1).alias("change")))))
        .groupBy("service_id", "second")
        .agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("starts"))
    )
    so_far = Window.partitionBy("service_id").orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    peak = F.max(F.struct(F.col("vehicles"), (-F.col("second")).alias("earlier")))
    return (
        changes.withColumn("vehicles", F.sum("change").over(so_far))
        .groupBy("service_id").agg(F.sum("starts").alias("trips"), peak.alias("peak"))
        .select("service_id", "trips", F.col("peak.vehicles").alias("peak_vehicles"), (-F.col("peak.earlier")).alias("peak_s"))
    )


def earliest_arrivals(
    t: DataFrame, st: DataFrame, origin: str = "10001", start_s: int = 8 * 3600, service: str = "WKDY"
) -> DataFrame:
    """(stop_id, arrival_s): when each stop can be reached from ``origin``, leaving at ``start_s`` or later.

    Each step rides once more from the stops that the last step reached
    earlier than before, and ends when none improves. A call is boarded in one
    step only: a departure that could be caught before leads nowhere new. The
    calls are stored twice, bucketed by trip and by stop, so a step shuffles
    just the boardings and the stops. Only whether any stop improved comes back
    to the driver; the arrivals are checkpointed at every step, so plans stay
    short and a lost executor costs one step.
    """
    spark = st.sparkSession
    buckets = task_count(spark, st.count())
    stored = []

    def bucketed(rows: DataFrame, *keys: str) -> DataFrame:
        name, path = f"calls_{new_run_id().replace('-', '_')}", run_dir(spark, "calls")
        stored.append((name, path))
        rows.write.bucketBy(buckets, *keys).option("path", path).saveAsTable(name)
        return spark.table(name)

    trips = t.where(F.col("service_id") == service).select("trip_id")
    timed = st.where("stop_sequence is not null").repartition(buckets, "trip_id")
    try:
        calls = bucketed(
            timetable_calls(timed).join(trips, "trip_id", "left_semi")
            .withColumn("at", F.col("stop_sequence").cast("long")).drop("stop_sequence"), "trip_id")
        # A busy stop is split by trips, each part with its own copy of the stop's arrival.
        departures = bucketed(
            calls.where("departure_s is not null")
            .select("stop_id", F.pmod(F.xxhash64("trip_id"), F.lit(STOP_PARTS)).alias("part"), "trip_id", "at", "departure_s")
            .repartition(buckets, "stop_id", "part"), "stop_id", "part")
        return _ride_on(calls, departures, origin, start_s)
    finally:
        for name, path in stored:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
            remove_own_folder(spark, path)


def _ride_on(calls: DataFrame, departures: DataFrame, origin: str, start_s: int) -> DataFrame:
    """The earliest arrivals by the stored calls of a service and their departures by stop and part."""
    reached = calls.sparkSession.range(1).select(F.lit(origin).alias("stop_id"), F.lit(start_s).cast("long").alias("arrival_s"))
    improved = reached.withColumn("before_s", F.lit(None).cast("long"))
    earlier_calls = Window.partitionBy("trip_id").orderBy("from_at").rangeBetween(Window.unboundedPreceding, -1)
    while not improved.isEmpty():
        here = improved.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(STOP_PARTS - 1).cast("long"))))
        boarded = (
            departures.join(here, ["stop_id", "part"])
            .where((F.col("departure_s") >= F.col("arrival_s")) & ~_yes(F.col("departure_s") >= F.col("before_s")))
            .select("trip_id", F.col("at").alias("from_at"), F.col("departure_s").alias("from_s"))
            # Who boards later on the way gets no further, unless the trip leaves there at an earlier time.
            .withColumn("_sooner", F.min("from_s").over(earlier_calls)).where(~_yes(F.col("from_s") >= F.col("_sooner")))
        )
        rides = (
            calls.join(boarded, "trip_id").where("at > from_at and arrival_s >= from_s")
            .groupBy("stop_id").agg(F.min("arrival_s").alias("ride_s"))
        )
        merged = reached.join(rides, "stop_id", "full").select(
            "stop_id", F.least("arrival_s", "ride_s").alias("arrival_s"), F.col("arrival_s").alias("before_s"),
            _yes(F.col("ride_s") < F.coalesce("arrival_s", F.col("ride_s") + 1)).alias("better"),
        ).checkpoint()
        reached, improved = merged.select("stop_id", "arrival_s"), merged.where("better").drop("better")
    return reached
