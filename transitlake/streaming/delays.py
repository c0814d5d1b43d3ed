"""Delays per route and hour from a stream of vehicle delay reports.

Reports (``report_id, reported_at, trip_id, delay_s``) are stored as they
arrive by Spark's file sink, whose log takes each micro-batch exactly once: a
restart neither loses nor repeats any. The summary is computed from all stored
reports, so one counts in its own hour however late or out of order it comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions.clock import clock_hour

REPORT_COLUMNS = ("report_id", "reported_at", "trip_id", "delay_s")


def store_reports(reports: DataFrame, root: str) -> DataFrame:
    """Store every report available now below ``root`` and return all that are stored there.

    A later call with the same ``root`` goes on where the last one stopped.
    """
    reports = reports.select(*REPORT_COLUMNS)
    query = (
        reports.writeStream.format("parquet").option("path", f"{root}/reports")
        .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return reports.sparkSession.read.schema(reports.schema).parquet(f"{root}/reports")


def delays_by_hour(reports: DataFrame, trips: DataFrame) -> DataFrame:
    """Reports, trips, mean and greatest delay per route and clock hour.

    Repeated reports count once. A report belongs to every route its trip has,
    or to the NULL route if the trip is unknown. Reports are summed per trip and
    hour before they meet the routes.
    """
    per_trip = (
        reports.select(*REPORT_COLUMNS).distinct()
        .groupBy("trip_id", clock_hour(F.col("reported_at")).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("delay_s").alias("total"), F.max("delay_s").alias("longest"))
    )
    routes = trips.where("trip_id is not null").select("trip_id", "route_id").distinct()
    return (
        per_trip.join(routes, "trip_id", "left").groupBy("route_id", "hour_start")
        .agg(
            F.sum("n").alias("reports"),
            F.count(F.lit(1)).alias("trips"),
            (F.sum("total") / F.sum("n")).alias("mean_delay_s"),
            F.max("longest").alias("max_delay_s"),
        )
    )
