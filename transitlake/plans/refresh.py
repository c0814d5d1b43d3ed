"""Rebuilding the models: staging views, then the six marts as stored tables.

``refresh_models`` rebuilds one timetable. ``refresh_all`` first ingests
every delivered archive, then rebuilds the models of every feed in the same
plans, with ``feed_name`` added to each join and grouping, so feeds never mix
and no per-feed loop runs on the driver.

Staging models are published as session views over the raw tables; marts
read only the staging views and are published through the ``Warehouse`` as
versioned tables, each replaced as one unit. The returned report counts the
stored rows (read back from the published tables, not from memory).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.operators import staging
from transitlake.plans import marts
from transitlake.plans.ingest import ingest
from transitlake.plans.publish import Warehouse, publish_tables, publish_view
from transitlake.schemas import RAW_TABLES

# Model -> its raw table and how it is staged.
STAGING_MODELS: dict[str, tuple[str, Callable]] = {
    "stg_routes": ("routes", staging.stg_routes),
    "stg_stops": ("stops", staging.stg_stops),
    "stg_trips": ("trips", staging.stg_trips),
    "stg_stop_times": ("stop_times", staging.stg_stop_times),
}
MART_MODELS = (
    "fct_trip_stops",
    "fct_stops_per_route",
    "fct_busiest_routes",
    "fct_stop_popularity",
    "fct_direction_analysis",
    "fct_route_type_summary",
)


def build_marts(views: dict[str, DataFrame], keys: Sequence[str] = ()) -> dict[str, DataFrame]:
    """The six marts from the four staging models; the stop times are joined to the trips once for four of them."""
    r, s, t, st = (views[m] for m in STAGING_MODELS)
    visits = marts.route_visits(t, st, keys).checkpoint()
    return {
        "fct_trip_stops": marts.fct_trip_stops(r, s, t, st, keys),
        "fct_stops_per_route": marts.fct_stops_per_route(r, t, st, keys, visits),
        "fct_busiest_routes": marts.fct_busiest_routes(r, t, st, keys, visits),
        "fct_stop_popularity": marts.fct_stop_popularity(s, st, t, keys, visits),
        "fct_direction_analysis": marts.fct_direction_analysis(t, r, st, keys, visits),
        "fct_route_type_summary": marts.fct_route_type_summary(r, keys),
    }


def publish_staging(spark: SparkSession, sources: dict[str, str], keys: Sequence[str] = ()) -> dict[str, DataFrame]:
    """Create the four staging views over the raw tables that ``sources`` names in SQL; return the views."""
    return {
        model: publish_view(spark, model, staging.select_statement(model, sources[table], keys))
        for model, (table, _) in STAGING_MODELS.items()
    }


def _counts(tables: dict[str, DataFrame], kind: str, keys: Sequence[str]) -> list[DataFrame]:
    return [
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).select(
            *keys, F.lit(name).alias("model"), F.lit(kind).alias("kind"), "rows"
        )
        for name, df in tables.items()
    ]


def refresh_models(
    spark: SparkSession, sources: dict[str, str], warehouse: Warehouse, keys: Sequence[str] = (),
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Publish staging views and the six mart tables; return (…keys, model, kind, rows)."""
    views = publish_staging(spark, sources, keys)
    stored = publish_tables(warehouse, build_marts(views, keys), partition_by)
    return reduce(
        DataFrame.unionByName,
        _counts(views, "view", keys) + _counts(stored, "table", keys),
    )


def refresh_all(
    spark: SparkSession, archives: DataFrame, warehouse: Warehouse, staging_path: str
) -> DataFrame:
    """Ingest all deliveries, then rebuild every feed's models; (feed_name, model, kind, rows)."""
    result = ingest(spark, archives, warehouse, staging_path)
    sources = {table: f"raw_{table}" for table in RAW_TABLES}
    for table, view in sources.items():
        result.raw_table(table).createOrReplaceTempView(view)
    keys = ("feed_name",)
    counts = refresh_models(spark, sources, warehouse, keys, partition_by=keys)
    feeds = archives.select("feed_name").distinct()
    models = feeds.select(
        "feed_name",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("model"), F.lit("view").alias("kind")) for m in STAGING_MODELS],
                    *[F.struct(F.lit(m).alias("model"), F.lit("table").alias("kind")) for m in MART_MODELS])
        ).alias("m"),
    ).select("feed_name", "m.model", "m.kind")
    return models.join(counts, ["feed_name", "model", "kind"], "left").select(
        "feed_name", "model", "kind", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )
