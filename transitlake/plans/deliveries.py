"""What successive deliveries of a feed say: changes between loads, and the dates its trips run."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.clock import clock_seconds
from transitlake.functions.nulls import null_if_token
from transitlake.plans.ingest import STATUS_LOADED, typed_rows
from transitlake.schemas import RAW_TABLES, TYPED_COLUMNS, WANTED_COLUMNS
from transitlake.sources.archives import VALUE_COLUMNS, manifest, member_fields, single_row_scans

# What a table's rows describe: a trip's stop times together are its timetable.
ITEM_IDS = {"routes": "route_id", "stops": "stop_id", "trips": "trip_id", "stop_times": "trip_id"}

CALENDAR = "calendar.txt"
WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")


def comparable_rows(staged: DataFrame, table: str) -> DataFrame:
    """Typed rows of one table as (archive_id, table_name, item, c1..c5), equal where the rows are equal."""
    values = []
    for i, column in enumerate(VALUE_COLUMNS):
        if i >= len(WANTED_COLUMNS[table]):
            values.append(F.lit(None).cast("string").alias(column))
            continue
        name = WANTED_COLUMNS[table][i]
        # Adding zero turns a negative zero into zero.
        value = F.col(name) + F.lit(0) if name in TYPED_COLUMNS else F.col(name)
        values.append(value.cast("string").alias(column))
    item = F.col(ITEM_IDS[table])
    return typed_rows(staged, table).where(item.isNotNull()).select(
        "archive_id", F.lit(table).alias("table_name"), item.alias("item"), *values)


CHECKSUM = ["sum_a", "sum_b"]


def item_checksums(rows: DataFrame) -> DataFrame:
    """(archive_id, table_name, item_id, sum_a, sum_b): two checksums over each item's distinct rows.

    Each row is reduced to two checksums of its own first, so that finding
    repeats holds no texts but the ids in memory.
    """
    line = lambda seed: F.xxhash64(F.lit(seed), *VALUE_COLUMNS, *[F.col(c).isNull() for c in VALUE_COLUMNS])
    lines = rows.select("archive_id", "table_name", F.col("item").alias("item_id"), line(1).alias("a"), line(2).alias("b"))
    return lines.distinct().groupBy("archive_id", "table_name", "item_id").agg(F.bit_xor("a").alias("sum_a"), F.bit_xor("b").alias("sum_b"))


def feed_changes(report: DataFrame, staged: DataFrame) -> DataFrame:
    """Per load of a feed's table: items added, removed, changed and unchanged since its previous load.

    Every item takes part in two comparisons, that of its own load and that of
    the next, as the checksums of its rows. So no item's rows are ever gathered.
    """
    deliveries = Window.partitionBy("feed_name", "table_name").orderBy("received_at", "archive_id")
    loads = report.where(F.col("status") == STATUS_LOADED).select(
        "feed_name", "table_name", "archive_id",
        F.lag("archive_id").over(deliveries).alias("previous_archive_id"),
        F.lead("archive_id").over(deliveries).alias("next_archive_id"),
    )
    rows = reduce(DataFrame.unionByName, [comparable_rows(staged, table) for table in RAW_TABLES])
    sides = item_checksums(rows).join(loads.select("table_name", "archive_id", "next_archive_id"), ["table_name", "archive_id"]).select(
        "table_name", "item_id", *CHECKSUM,
        F.inline(F.array(
            F.struct(F.col("archive_id").alias("load"), F.lit(True).alias("is_new")),
            F.struct(F.col("next_archive_id").alias("load"), F.lit(False).alias("is_new")))),
    ).where("load is not null")
    one_sided = F.bool_and("is_new") | F.bool_and(~F.col("is_new"))
    compared = (
        sides.groupBy("table_name", "load", "item_id")
        .agg(F.bool_or("is_new").alias("now"), F.bool_or(~F.col("is_new")).alias("before"),
             (one_sided | reduce(or_, [F.min(c) != F.max(c) for c in CHECKSUM])).alias("differs"))
        .groupBy("table_name", F.col("load").alias("archive_id"))
        .agg(
            F.count_if(~F.col("before")).alias("added"),
            F.count_if(~F.col("now")).alias("removed"),
            F.count_if(F.col("now") & F.col("before") & F.col("differs")).alias("changed"),
            F.count_if(~F.col("differs")).alias("unchanged"),
        )
    )
    return loads.join(compared, ["table_name", "archive_id"], "left").select(
        "feed_name", "table_name", "archive_id", "previous_archive_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("added", "removed", "changed", "unchanged")],
    )


def service_dates(archives: DataFrame) -> DataFrame:
    """(feed_name, service_id, service_date) from the last calendar each feed delivered.

    A line runs its service on the marked weekdays from start_date to end_date,
    both included. Lines without a service or with an invalid date are ignored.
    """
    holders = manifest(archives).where(F.col("is_valid") & (F.col("member") == CALENDAR)).select("archive_id")
    latest = (
        archives.select("archive_id", "feed_name", "received_at").join(holders, "archive_id", "left_semi")
        .groupBy("feed_name").agg(F.max_by("archive_id", F.struct("received_at", "archive_id")).alias("archive_id"))
    )
    with single_row_scans(archives.sparkSession):
        latest = latest.checkpoint()
    # One short row per feed; only the calendars of these archives are read.
    chosen = archives.join(F.broadcast(latest.select("archive_id")), "archive_id", "left_semi")

    def value(name: str):
        return F.max(F.when(F.col("field") == name, null_if_token(F.col("value"))))

    def day(name: str):
        return F.when(value(name).rlike(r"^[0-9]{8}$"), F.try_to_timestamp(value(name), F.lit("yyyyMMdd")).cast("date"))

    with single_row_scans(archives.sparkSession):
        fields = member_fields(chosen, (CALENDAR,)).checkpoint()
    lines = (
        fields.join(latest, "archive_id")
        .groupBy("feed_name", "record_no")
        .agg(value("service_id").alias("service_id"), day("start_date").alias("first"), day("end_date").alias("last"),
             F.array(*[F.coalesce(value(name) == "1", F.lit(False)) for name in WEEKDAYS]).alias("runs"))
        .where("service_id is not null and first <= last")
    )
    dates = lines.select("feed_name", "service_id", "runs", F.explode(F.sequence("first", "last")).alias("service_date"))
    return dates.where(F.get("runs", F.weekday("service_date"))).select("feed_name", "service_id", "service_date").distinct()


def trips_per_day(trips: DataFrame, services: DataFrame) -> DataFrame:
    """(feed_name, service_date, trips): distinct trips with a service that runs on the date.

    Trips with the same services are counted first, so the dates meet one row
    per combination of services instead of one per trip.
    """
    combinations = (
        trips.where("trip_id is not null").groupBy("feed_name", "trip_id")
        .agg(F.sort_array(F.collect_set("service_id")).alias("services"))
        .groupBy("feed_name", "services").agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        combinations.withColumn("service_id", F.explode("services"))
        .join(services, ["feed_name", "service_id"])
        .select("feed_name", "services", "service_date", "n").distinct()
        .groupBy("feed_name", "service_date").agg(F.sum("n").alias("trips"))
    )


# The calendar of timestamps ends before any date this many days ahead.
LAST_DAY = 100_000_000


def dated_departures(trips: DataFrame, stop_times: DataFrame, services: DataFrame) -> DataFrame:
    """Every departure by real date and time: a trip leaves on each date that one of its services runs.

    Times count from midnight of the service date, so 25:10:00 leaves on the
    next date. ``departs_on`` is the date of ``departs_at``. Dates and times
    travel as one short list per trip and per stop of a trip; repeats vanish
    there, and the board is spread out last, without shuffling it.
    """
    dates = services.groupBy("feed_name", "service_id").agg(F.collect_set("service_date").alias("dates"))
    running = (
        trips.where("trip_id is not null").select("feed_name", "trip_id", "route_id", "trip_headsign", "service_id").distinct()
        .join(dates, ["feed_name", "service_id"]).groupBy("feed_name", "trip_id", "route_id", "trip_headsign")
        .agg(F.array_distinct(F.flatten(F.collect_list("dates"))).alias("dates"))
    )
    second = clock_seconds(F.col("departure_time"))
    calls = (
        stop_times.where("trip_id is not null and stop_id is not null")
        .select("feed_name", "trip_id", "stop_id", (second % 86400).alias("second"), F.floor(second / 86400).alias("days_on"))
        .where(F.col("days_on") < LAST_DAY)
        .groupBy("feed_name", "trip_id", "stop_id", "second").agg(F.collect_set(F.col("days_on").cast("int")).alias("days_on"))
    )
    departs_on = F.array_distinct(F.flatten(F.transform(
        "days_on", lambda n: F.transform("dates", lambda date: F.date_add(date, n)))))
    time = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.col("second").cast("decimal(18,6)"))
    return (
        calls.join(running, ["feed_name", "trip_id"])
        .select("feed_name", "stop_id", "second", "trip_id", "route_id", "trip_headsign", F.explode(departs_on).alias("departs_on"))
        .select("feed_name", "stop_id", (F.col("departs_on").cast("timestamp_ntz") + time).alias("departs_at"),
                "trip_id", "route_id", "trip_headsign", "departs_on")
    )
