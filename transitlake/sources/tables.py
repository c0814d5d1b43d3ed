"""Reading the stored raw tables.

Tables are Parquet datasets named ``raw_routes``, ``raw_stops``, ``raw_trips``
and ``raw_stop_times`` (plus ``feed_archives`` for deliveries) inside one
folder. Reads are lazy: later projections and filters reach the Parquet scan,
so a model only reads the columns and row groups it needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from transitlake.schemas import ARCHIVE_SCHEMA, RAW_TABLES, raw_schema


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One raw table (``routes``, ``stops``, ``trips`` or ``stop_times``), as stored."""
    return spark.read.schema(raw_schema(table)).parquet(table_path(folder, f"raw_{table}"))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered archives: one row per delivery with its bytes."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(table_path(folder, "feed_archives"))


@dataclass(frozen=True)
class RawTables:
    """The four raw tables of one timetable, as DataFrames."""

    routes: DataFrame
    stops: DataFrame
    trips: DataFrame
    stop_times: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in RAW_TABLES}


def read_raw_tables(spark: SparkSession, folder: str) -> RawTables:
    """All four raw tables stored in ``folder``."""
    return RawTables(*(read_raw(spark, folder, t) for t in RAW_TABLES))


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The stored stop-times table, every row and column as it is."""
    return read_raw(spark, folder, "stop_times")
