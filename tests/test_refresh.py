"""Models built for many feeds at once equal the models of each feed alone."""

from __future__ import annotations

from compare import bag
from conftest import table_folder
from transitlake.plans.ingest import ingest
from transitlake.plans.publish import Warehouse
from transitlake.plans.refresh import STAGING_MODELS, build_marts
from transitlake.operators import staging
from transitlake.schemas import RAW_TABLES
from transitlake.sources.tables import read_archives

STAGE = {"stg_routes": staging.stg_routes, "stg_stops": staging.stg_stops,
         "stg_trips": staging.stg_trips, "stg_stop_times": staging.stg_stop_times}


def test_keyed_marts_equal_per_feed_marts(spark, scratch):
    result = ingest(spark, read_archives(spark, table_folder("sf0.001")), Warehouse(spark, f"{scratch}/wh"),
                    f"{scratch}/staged")
    raw = {t: result.raw_table(t) for t in RAW_TABLES}
    keyed_views = {m: STAGE[m](raw[t], ("feed_name",)) for m, t in zip(STAGING_MODELS, RAW_TABLES)}
    keyed = {name: df.collect() for name, df in build_marts(keyed_views, ("feed_name",)).items()}
    feeds = [r.feed_name for r in read_archives(spark, table_folder("sf0.001")).select("feed_name").distinct().collect()]
    checked = 0
    for feed in feeds:
        views = {m: STAGE[m](raw[t].where(raw[t].feed_name == feed).drop("feed_name"))
                 for m, t in zip(STAGING_MODELS, RAW_TABLES)}
        for name, df in build_marts(views).items():
            expected = bag(tuple(r) for r in df.collect())
            actual = bag(tuple(r)[1:] for r in keyed[name] if r.feed_name == feed)
            assert expected == actual, (feed, name)
            checked += len(expected)
    assert checked > 0


def test_refresh_models_reports_every_model(spark):
    from transitlake import jobs

    rows = {r.model: (r.kind, r.rows) for r in jobs.refresh_models(spark, table_folder("sf0.001")).collect()}
    assert len(rows) == 10
    assert rows["stg_stop_times"] == ("view", jobs.stg_stop_times(spark, table_folder("sf0.001")).count())
    assert rows["fct_trip_stops"][0] == "table"
    assert rows["fct_busiest_routes"][1] == jobs.busiest_routes(spark, table_folder("sf0.001")).count()
