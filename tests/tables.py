"""Raw tables built in memory for model tests. All values are made up for the tests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

import network
from transitlake.schemas import raw_schema
from transitlake.sources.tables import RawTables

LOADED = datetime(2026, 1, 5, 3, 0, 0)


def raw(spark: SparkSession, table: str, rows: list[tuple]):
    return spark.createDataFrame([(*r, LOADED) for r in rows], raw_schema(table))


def raw_tables(spark, routes=(), stops=(), trips=(), stop_times=()) -> RawTables:
    return RawTables(
        raw(spark, "routes", list(routes)),
        raw(spark, "stops", list(stops)),
        raw(spark, "trips", list(trips)),
        raw(spark, "stop_times", list(stop_times)),
    )


def network_tables(spark) -> RawTables:
    """The small network as raw tables."""
    return raw_tables(spark, network.ROUTES, network.STOPS, network.TRIPS, network.STOP_TIMES)
