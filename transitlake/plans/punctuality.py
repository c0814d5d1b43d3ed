"""Delay reports set against the timetable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions.clock import clock_hour, clock_seconds

DAY = 86_400


def daily_calls(stop_times: DataFrame) -> DataFrame:
    """(trip_id, calls): each trip's calls in order of the second of the day they are due at, one for each second.

    Of calls due together that with the greatest stop_sequence is kept, then
    that with the greatest stop_id; NULL is least. So a trip has at most as
    many calls as a day has seconds.
    """
    due = F.coalesce(clock_seconds(F.col("arrival_time")), clock_seconds(F.col("departure_time")))
    timed = stop_times.where("trip_id is not null and stop_id is not null").select(
        "trip_id", F.pmod(due, F.lit(DAY)).cast("int").alias("second"), F.struct("stop_sequence", "stop_id").alias("call"))
    return (
        timed.where("second is not null").groupBy("trip_id", "second").agg(F.max("call").alias("call"))
        .groupBy("trip_id").agg(F.sort_array(F.collect_list(F.struct("second", "call"))).alias("calls"))
    )


def reports_to_calls(reports: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Each delay report with the call its trip was last due at, at the report's time or before.

    ``reports`` has (report_id, reported_at, trip_id, delay_s); equal rows are
    one report. Trips run every day, and calls after 24:00 fall on the next
    date. Before the first call of a day, the last one was due the day before.
    Reports of trips without a timed call keep NULLs.

    The calls of a trip travel as one short row, so a trip with very many
    reports only meets a small table, and the join may split its reports.
    """
    day = F.col("reported_at").cast("date").cast("timestamp_ntz")
    at = F.hour("reported_at") * 3600 + F.minute("reported_at") * 60 + F.second("reported_at")
    earlier = F.filter("calls", lambda c: c["second"] <= F.col("at"))
    today = F.size(earlier) > 0
    last = F.when(today, F.element_at(earlier, -1)).otherwise(F.element_at("calls", -1))
    matched = reports.select("report_id", "reported_at", "trip_id", "delay_s", at.alias("at")).distinct().join(
        daily_calls(stop_times), "trip_id", "left").select("*", last.alias("last"), today.alias("today"))
    since = F.make_dt_interval(F.when(F.col("today"), 0).otherwise(-1), F.lit(0), F.lit(0), F.col("last.second").cast("decimal(18,6)"))
    return matched.select(
        "report_id", "reported_at", "trip_id", "delay_s", F.col("last.call.stop_id").alias("stop_id"),
        F.col("last.call.stop_sequence").alias("stop_sequence"), (day + since).alias("due_at"))


# Size of a stored summary: its quantiles are off by less than 1% of the reports.
SUMMARY_SIZE = 1000


def hourly_summaries(reports: DataFrame, trips: DataFrame) -> DataFrame:
    """(route_id, hour_start, reports, summary): one small quantile sketch of the delays per route and clock hour.

    Equal reports are one. A report belongs to every route its trip has, or to
    the NULL route if the trip is unknown.
    """
    routes = trips.where("trip_id is not null").select("trip_id", "route_id").distinct()
    return (
        reports.select("report_id", "reported_at", "trip_id", "delay_s").distinct().join(routes, "trip_id", "left")
        .groupBy("route_id", clock_hour(F.col("reported_at")).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("reports"), F.kll_sketch_agg_double("delay_s", SUMMARY_SIZE).alias("summary"))
    )


def delay_percentiles(summaries: DataFrame) -> DataFrame:
    """Median and 95th percentile of the delays per route, for every hour and every day.

    Only the stored summaries are read, and those of a day are merged, so the
    reports behind them need not be kept. An hour may have several summaries,
    as where its reports were summarised in parts.
    """
    day = F.col("hour_start").cast("date").cast("timestamp_ntz")
    periods = F.inline(F.array(
        F.struct(F.lit("hour").alias("period"), F.col("hour_start").alias("period_start")),
        F.struct(F.lit("day").alias("period"), day.alias("period_start"))))
    merged = summaries.select("route_id", "reports", "summary", periods).groupBy("route_id", "period", "period_start").agg(
        F.sum("reports").alias("reports"), F.kll_merge_agg_double("summary", SUMMARY_SIZE).alias("summary"))
    quantile = lambda q: F.kll_sketch_get_quantile_double("summary", F.lit(q))
    return merged.select(
        "route_id", "period", "period_start", "reports", quantile(0.5).alias("median_delay_s"), quantile(0.95).alias("p95_delay_s"))
