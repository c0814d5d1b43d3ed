"""Runnable jobs: each takes a SparkSession and a folder of stored tables.

Every function here reads the tables it needs from ``folder`` (Parquet
datasets ``raw_routes``, ``raw_stops``, ``raw_trips``, ``raw_stop_times`` and
``feed_archives``) and returns a DataFrame. Jobs that publish tables write
below the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.functions import labels, numbers
from transitlake.functions.nulls import null_if_token
from transitlake.operators import aggregates, joins, ordering, staging
from transitlake.plans import checks, cleaning, deliveries, history, integrity, marts, timetable, transfers, vehicles
from transitlake.plans import connections as interchange
from transitlake.plans import patterns, rollup
from transitlake.plans import same_stops as likeness
from transitlake.plans import ingest as loader
from transitlake.plans import refresh, weekly
from transitlake.plans.publish import Warehouse, folder_id, publish_tables, publish_view
from transitlake.schemas import MEMBER_TABLES, RAW_TABLES, TABLE_MEMBERS, WANTED_COLUMNS
from transitlake.session import remove_own_folder, run_dir, shared_dir
from transitlake.sources import archives as zips
from transitlake.sources import jdbc
from transitlake.sources.tables import read_archives, read_raw, read_raw_tables, table_path
from transitlake.sources.tables import table_scan as _table_scan
from transitlake.streaming.feed_stream import FeedStream, parquet_inbox, run_until_caught_up


# -- staged inputs -------------------------------------------------------------

def _r(spark, folder):
    return staging.stg_routes(read_raw(spark, folder, "routes"))


def _s(spark, folder):
    return staging.stg_stops(read_raw(spark, folder, "stops"))


def _t(spark, folder):
    return staging.stg_trips(read_raw(spark, folder, "trips"))


def _st(spark, folder):
    return staging.stg_stop_times(read_raw(spark, folder, "stop_times"))


# -- staging models --------------------------------------------------------------

def stg_routes(spark: SparkSession, folder: str) -> DataFrame:
    return _r(spark, folder)


def stg_stops(spark: SparkSession, folder: str) -> DataFrame:
    return _s(spark, folder)


def stg_trips(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder)


def stg_stop_times(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_stop_times(read_raw(spark, folder, "stop_times"))


def filter_has_direction(spark: SparkSession, folder: str) -> DataFrame:
    return staging.filter_has_direction(_t(spark, folder))


def cast_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    return staging.cast_coordinates(read_raw(spark, folder, "stops"))


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    return _table_scan(spark, folder)


# -- scalar functions ------------------------------------------------------------

def route_type_label(spark: SparkSession, folder: str) -> DataFrame:
    return _r(spark, folder).select(
        "route_id", "route_type", labels.route_type_label(F.col("route_type")).alias("transit_type"))


def direction_label(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).select(
        "trip_id", "direction_id", labels.direction_label(F.col("direction_id")).alias("direction_label"))


def _route_events(spark, folder) -> DataFrame:
    """Per distinct staged route_id: (route row, trip row, stop time) combinations and distinct trips."""
    r, t, st = _r(spark, folder), _t(spark, folder), _st(spark, folder)
    route_rows = r.groupBy("route_id").agg(F.count(F.lit(1)).alias("copies"))
    route_trips = t.select("route_id", "trip_id").where(F.col("route_id").isNotNull())
    trips = route_trips.groupBy("route_id").agg(F.count_distinct("trip_id").alias("trips"))
    calls = st.groupBy("trip_id").agg(F.count(F.lit(1)).alias("calls"))
    events = (
        route_trips.join(calls, "trip_id", "inner")
        .groupBy("route_id").agg(F.sum("calls").alias("trip_events"))
    )
    return (
        route_rows.join(trips, "route_id", "left")
        .join(events, "route_id", "left")
        .select(
            "route_id",
            (F.col("copies") * F.coalesce(F.col("trip_events"), F.lit(0))).cast("bigint").alias("events"),
            F.coalesce(F.col("trips"), F.lit(0)).cast("bigint").alias("trips"),
        )
    )


def decimal_divide(spark: SparkSession, folder: str) -> DataFrame:
    ev = _route_events(spark, folder)
    # Both counts are exact in a double, and IEEE division rounds the exact
    # quotient once, so this is the nearest double to events / trips.
    ratio = F.col("events").cast("double") / numbers.nullif_zero(F.col("trips")).cast("double")
    return ev.select("route_id", "events", "trips", ratio.alias("ratio"))


def nullif_zero(spark: SparkSession, folder: str) -> DataFrame:
    r, t = _r(spark, folder), _t(spark, folder)
    trips = t.where(F.col("route_id").isNotNull()).groupBy("route_id").agg(
        F.count_distinct("trip_id").alias("trips"))
    return r.select("route_id").distinct().join(trips, "route_id", "left").select(
        "route_id",
        F.coalesce(F.col("trips"), F.lit(0)).cast("bigint").alias("trips"),
        numbers.nullif_zero(F.coalesce(F.col("trips"), F.lit(0)).cast("bigint")).alias("divisor"),
    )


def round_half_up(spark: SparkSession, folder: str) -> DataFrame:
    ev = _route_events(spark, folder)
    return ev.select("route_id", numbers.average_per(F.col("events"), F.col("trips")).alias("avg_stops_per_trip"))


# -- joins -----------------------------------------------------------------------

def join_fact_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    return joins.join_fact_dimensions(_st(spark, folder), _s(spark, folder), _t(spark, folder), _r(spark, folder))


def join_fact_to_route(spark: SparkSession, folder: str) -> DataFrame:
    return joins.join_fact_to_route(_st(spark, folder), _t(spark, folder), _r(spark, folder))


def join_route_to_fact(spark: SparkSession, folder: str) -> DataFrame:
    return joins.join_route_to_fact(_r(spark, folder), _t(spark, folder), _st(spark, folder))


def join_stop_to_fact(spark: SparkSession, folder: str) -> DataFrame:
    return joins.join_stop_to_fact(_s(spark, folder), _st(spark, folder), _t(spark, folder))


def join_trip_to_both(spark: SparkSession, folder: str) -> DataFrame:
    return joins.join_trip_to_both(_t(spark, folder), _r(spark, folder), _st(spark, folder))


# -- aggregates --------------------------------------------------------------------

def group_by_keys(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.group_by_keys(_t(spark, folder))


def count_non_null(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.count_non_null(_s(spark, folder), _st(spark, folder))


def count_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.count_distinct(_s(spark, folder), _st(spark, folder), _t(spark, folder))


def multi_count_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.multi_count_distinct(_r(spark, folder), _t(spark, folder), _st(spark, folder))


def min_max_text(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.min_max_text(_s(spark, folder), _st(spark, folder))


# -- marts (each written as a stored table and read back) -----------------------------

def _stored(spark: SparkSession, folder: str, df: DataFrame, name: str) -> DataFrame:
    return Warehouse.for_folder(spark, folder, "network").publish_table(df, name)


def fct_trip_stops(spark: SparkSession, folder: str) -> DataFrame:
    df = marts.fct_trip_stops(_r(spark, folder), _s(spark, folder), _t(spark, folder), _st(spark, folder))
    return _stored(spark, folder, df, "fct_trip_stops")


def fct_stops_per_route(spark: SparkSession, folder: str) -> DataFrame:
    df = marts.fct_stops_per_route(_r(spark, folder), _t(spark, folder), _st(spark, folder))
    return _stored(spark, folder, df, "fct_stops_per_route")


def fct_busiest_routes(spark: SparkSession, folder: str) -> DataFrame:
    df = marts.fct_busiest_routes(_r(spark, folder), _t(spark, folder), _st(spark, folder))
    return _stored(spark, folder, df, "fct_busiest_routes")


def fct_stop_popularity(spark: SparkSession, folder: str) -> DataFrame:
    df = marts.fct_stop_popularity(_s(spark, folder), _st(spark, folder), _t(spark, folder))
    return _stored(spark, folder, df, "fct_stop_popularity")


def fct_direction_analysis(spark: SparkSession, folder: str) -> DataFrame:
    df = marts.fct_direction_analysis(_t(spark, folder), _r(spark, folder), _st(spark, folder))
    return _stored(spark, folder, df, "fct_direction_analysis")


def fct_route_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    df = marts.fct_route_type_summary(_r(spark, folder))
    return _stored(spark, folder, df, "fct_route_type_summary")


def service_pattern_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and stop events per route name pair and service pattern."""
    return marts.service_pattern_trips(_t(spark, folder), _r(spark, folder), _st(spark, folder))


def busiest_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest-routes mart, computed without storing it."""
    return marts.fct_busiest_routes(_r(spark, folder), _t(spark, folder), _st(spark, folder))


# -- ordering ------------------------------------------------------------------------

def order_by_count_desc(spark: SparkSession, folder: str) -> DataFrame:
    df = busiest_routes(spark, folder).select(*marts.BUSIEST_GROUP, "total_trips")
    order = [F.desc("total_trips"), *[F.asc_nulls_first(c) for c in marts.BUSIEST_GROUP]]
    return ordering.with_position(df, order)


def top_routes(spark: SparkSession, folder: str) -> DataFrame:
    df = marts.fct_stops_per_route(_r(spark, folder), _t(spark, folder), _st(spark, folder))
    order = [F.desc("total_trips"), F.asc_nulls_first("route_short_name"), F.asc_nulls_first("route_long_name")]
    return ordering.top_n(df, 5, order).select(
        "route_short_name", "route_long_name", "total_trips", "total_stops", F.col("rank").cast("int")
    )


# -- integrity and estimates -------------------------------------------------------------

def orphan_report(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.orphan_report(read_raw_tables(spark, folder))


def stop_service_span(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.stop_service_span(_s(spark, folder), _st(spark, folder))


def approx_stop_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.approx_stop_popularity(_s(spark, folder), _st(spark, folder), _t(spark, folder))


def approx_network_size(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.approx_network_size(_st(spark, folder), _t(spark, folder))


# -- the timetable itself -------------------------------------------------------------------

def validate_timetable(spark: SparkSession, folder: str) -> DataFrame:
    """Trips whose timetable contradicts itself; their calls and those of sound trips are stored apart."""
    warehouse = Warehouse.for_folder(spark, folder, "network")
    checked = warehouse.publish_table(timetable.checked_calls(timetable.timetable_calls(_st(spark, folder))), "checked_calls")
    faults = warehouse.publish_table(timetable.broken_rules(checked), "timetable_faults")
    calls = checked.drop(*timetable.RULES)
    broken = faults.select("trip_id").distinct()
    publish_tables(warehouse, {
        "sound_timetable": calls.join(broken, "trip_id", "left_anti"),
        "faulty_timetable": calls.join(broken, "trip_id", "left_semi"),
    })
    return faults


def fill_stop_times(spark: SparkSession, folder: str) -> DataFrame:
    return timetable.fill_stop_times(_st(spark, folder))


def service_headways(spark: SparkSession, folder: str) -> DataFrame:
    return timetable.service_headways(_t(spark, folder), _st(spark, folder))


def peak_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    return timetable.peak_vehicles(_t(spark, folder), _st(spark, folder))


def vehicle_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The vehicle of each trip, where vehicles drive on from the stop at which they arrived."""
    return vehicles.vehicle_runs(_t(spark, folder), _st(spark, folder))


def earliest_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return timetable.earliest_arrivals(_t(spark, folder), _st(spark, folder))


def walking_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of stops within 300 m of each other."""
    return transfers.walking_transfers(read_raw(spark, folder, "stops"))


def connections(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals of each route at each stop that meet a departure of another route 2 to 8 minutes later."""
    return interchange.connections(_t(spark, folder), _st(spark, folder))


def service_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and stops per route, direction, service and hour, with every subtotal."""
    return rollup.service_rollup(_t(spark, folder), _st(spark, folder))


def route_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """The stop sequences of each route and direction, and how each differs from the main one."""
    return patterns.route_patterns(_t(spark, folder), _st(spark, folder))


# -- quality checks -----------------------------------------------------------------------

def clean_network(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows by what became of them; those fit for the models and all others are stored apart."""
    raw = {table: read_raw(spark, folder, table) for table in RAW_TABLES}
    return cleaning.clean_network(Warehouse.for_folder(spark, folder, "network"), raw)


def test_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).where(F.col("route_id").isNull())


def test_unique(spark: SparkSession, folder: str) -> DataFrame:
    return checks.repeated_values(_s(spark, folder), "stop_id")


def _suite_relations(spark, folder) -> dict[str, DataFrame]:
    return {
        "routes": _r(spark, folder),
        "stops": _s(spark, folder),
        "trips": _t(spark, folder),
        "busiest_routes": busiest_routes(spark, folder),
    }


def _suites_of(check_type: str):
    declared = checks.declared_suites()
    return {s: [c for c in cs if c.check_type == check_type] for s, cs in declared.items()
            if any(c.check_type == check_type for c in cs)}


def _run_type(spark, folder, check_type) -> DataFrame:
    suites = _suites_of(check_type)
    relations = _suite_relations(spark, folder)
    return checks.run_suites({k: relations[k] for k in suites}, suites)


def expect_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return _run_type(spark, folder, checks.NOT_NULL).select(
        "suite", "column_name", F.col("observed").alias("unexpected"), "success")


def expect_unique(spark: SparkSession, folder: str) -> DataFrame:
    return _run_type(spark, folder, checks.UNIQUE).select(
        "suite", "column_name", F.col("observed").alias("unexpected"), "success")


def expect_between(spark: SparkSession, folder: str) -> DataFrame:
    return _run_type(spark, folder, checks.BETWEEN).select(
        "suite", "column_name", "min_value", "max_value", F.col("observed").alias("unexpected"), "success")


def expect_in_set(spark: SparkSession, folder: str) -> DataFrame:
    return _run_type(spark, folder, checks.IN_SET).select(
        "suite", "column_name", F.col("observed").alias("unexpected"), "success")


def expect_row_count(spark: SparkSession, folder: str) -> DataFrame:
    return _run_type(spark, folder, checks.ROW_COUNT).select(
        "suite", F.col("observed").alias("row_count"),
        F.col("min_value").cast("bigint").alias("min_value"),
        F.col("max_value").cast("bigint").alias("max_value"), "success")


def expectation_suites(spark: SparkSession, folder: str) -> DataFrame:
    report = checks.run_suites(_suite_relations(spark, folder), checks.declared_suites())
    return report.select("suite", "position", "check_type", "column_name", "observed", "success")


def suite_summary(spark: SparkSession, folder: str) -> DataFrame:
    return checks.suite_summary(expectation_suites(spark, folder))


def model_test_suite(spark: SparkSession, folder: str) -> DataFrame:
    r, s, t, st = _r(spark, folder), _s(spark, folder), _t(spark, folder), _st(spark, folder)
    models = {
        "stg_routes": r,
        "stg_stops": s,
        "stg_trips": t,
        "stg_stop_times": st,
        "fct_trip_stops": marts.fct_trip_stops(r, s, t, st),
        "fct_stops_per_route": marts.fct_stops_per_route(r, t, st),
    }
    return checks.run_model_tests(models)


# -- archives and loading ---------------------------------------------------------------------

def _read_now(spark: SparkSession, found: DataFrame) -> DataFrame:
    """Store what archives hold, so that they are read here, one at a time, and not again by the caller."""
    path = run_dir(spark, "scans")
    with zips.single_row_scans(spark):
        found.write.parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def feed_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return _read_now(spark, zips.manifest(read_archives(spark, folder)))


def zip_member_scan(spark: SparkSession, folder: str) -> DataFrame:
    # Whole members are large as well, so they are stored row by row.
    with zips.single_row_scans(spark):
        return zips.member_bytes(read_archives(spark, folder)).checkpoint()


def csv_text_scan(spark: SparkSession, folder: str) -> DataFrame:
    return _read_now(spark, zips.member_fields(read_archives(spark, folder)))


def missing_member_skip(spark: SparkSession, folder: str) -> DataFrame:
    entries = feed_manifest(spark, folder)
    readable = entries.where("is_valid").select("archive_id").distinct()
    expected = readable.select(
        "archive_id",
        F.explode(F.array(*[F.lit(m) for m in TABLE_MEMBERS.values()])).alias("member"),
    )
    present = entries.where(F.col("member").isNotNull()).select("archive_id", "member")
    table_of = F.create_map(*[x for m, t in MEMBER_TABLES.items() for x in (F.lit(m), F.lit(t))])
    return expected.join(present, ["archive_id", "member"], "left_anti").select(
        "archive_id", "member", table_of[F.col("member")].alias("table_name")
    )


def _wanted_long(records: DataFrame, value) -> DataFrame:
    """Records as one row per wanted column: position, column_name and value."""
    per_member = None
    for member, table in MEMBER_TABLES.items():
        items = F.array(*[
            F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("column_name"),
                     value(F.col(zips.VALUE_COLUMNS[i])).alias("value"))
            for i, name in enumerate(WANTED_COLUMNS[table])
        ])
        cond = F.col("member") == member
        per_member = F.when(cond, items) if per_member is None else per_member.when(cond, items)
    return records.where(F.col("record_no") >= 1).select(
        "archive_id", "member", "record_no", F.explode(per_member).alias("w")
    ).select("archive_id", "member", "record_no", "w.position", "w.column_name", "w.value")


def conform_columns(spark: SparkSession, folder: str) -> DataFrame:
    return _wanted_long(_read_now(spark, zips.member_records(read_archives(spark, folder))), lambda c: c)


def null_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return _wanted_long(_read_now(spark, zips.member_records(read_archives(spark, folder))), null_if_token).select(
        "archive_id", "member", "record_no", "column_name", "value")


def _decoded_once(spark, folder, build) -> DataFrame:
    """``build(archives, records)`` over cleaned records that are decoded and staged once, for results that read them repeatedly."""
    archives, path = read_archives(spark, folder), run_dir(spark, "staging")
    result = build(archives.select("archive_id", "feed_name", "received_at"), loader.stage_records(archives, path)).checkpoint()
    remove_own_folder(spark, path)
    return result


def drop_empty_rows(spark: SparkSession, folder: str) -> DataFrame:
    stats = _decoded_once(spark, folder, lambda _, staged: loader.member_stats(staged))
    member_of = F.create_map(*[x for t, m in TABLE_MEMBERS.items() for x in (F.lit(t), F.lit(m))])
    return stats.select(
        "archive_id", member_of[F.col("table_name")].alias("member"), "records", "kept_records")


def typed_bulk_load(spark: SparkSession, folder: str) -> DataFrame:
    def stops(_, staged):
        failed = staged.where((F.col("table_name") == "stops") & F.col("bad")).select("archive_id").distinct()
        return loader.typed_rows(staged, "stops").join(failed, "archive_id", "left_anti").select(
            "archive_id", "stop_id", "stop_name", "stop_lat", "stop_lon")

    return _decoded_once(spark, folder, stops)


def _loaded(report: DataFrame) -> DataFrame:
    return report.where(F.col("status") == loader.STATUS_LOADED).select(
        "archive_id", "table_name", F.col("rows_loaded").alias("rows"))


def load_row_count(spark: SparkSession, folder: str) -> DataFrame:
    return _loaded(_decoded_once(spark, folder, loader.load_report))


def stamp_loaded_at(spark: SparkSession, folder: str) -> DataFrame:
    """Store the rows of every load, replaced ones too, and report the load times that the stored rows carry."""
    warehouse = Warehouse.for_folder(spark, folder, "loads")

    def stamps(archives, staged):
        report = loader.load_report(archives, staged).checkpoint()
        stored = publish_tables(warehouse, {f"loaded_{t}": loader.member_loads(staged, report, t) for t in RAW_TABLES})
        written = reduce(DataFrame.unionByName, [
            stored[f"loaded_{t}"].select("archive_id", F.lit(t).alias("table_name"), "loaded_at") for t in RAW_TABLES])
        found = written.groupBy("archive_id", "table_name", "loaded_at").agg(F.count(F.lit(1)).alias("n")).groupBy(
            "archive_id", "table_name").agg(F.count("loaded_at").alias("distinct_stamps"), F.max("loaded_at").alias("loaded_at"))
        return _loaded(report).join(found, ["archive_id", "table_name"], "left").select(
            "archive_id", "table_name", "rows",
            F.coalesce(F.col("distinct_stamps"), F.lit(0)).cast("bigint").alias("distinct_stamps"), "loaded_at")

    return _decoded_once(spark, folder, stamps)


def _ingest(spark: SparkSession, folder: str) -> loader.IngestResult:
    return loader.ingest(
        spark, read_archives(spark, folder), Warehouse.for_folder(spark, folder, "feeds"), run_dir(spark, "staging")
    )


def ingest_feed(spark: SparkSession, folder: str) -> DataFrame:
    result = _ingest(spark, folder)
    return result.report.select("archive_id", "feed_name", "table_name", "status", "rows_loaded")


def latest_feed_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    result = _ingest(spark, folder)
    return result.snapshot.select("feed_name", "table_name", "archive_id", "received_at", "rows")


def feed_load_history(spark: SparkSession, folder: str) -> DataFrame:
    result = _ingest(spark, folder)
    return loader.load_history(result.report, result.snapshot)


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    result = _ingest(spark, folder)
    loads = result.snapshot.where(F.col("table_name") == "stops").select("feed_name", "archive_id")
    return result.raw_table("stops").join(loads, "feed_name", "inner").select(
        "feed_name", "archive_id", "stop_id", "stop_name", "stop_lat", "stop_lon")


def weekly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """What each weekly run left in every feed's tables, after applying deliveries not applied before."""
    return weekly.weekly_refresh(
        spark, read_archives(spark, folder), Warehouse.for_folder(spark, folder, "weekly"), run_dir(spark, "staging"))


def feed_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Routes, stops, trips and trip timetables that each load added, removed, changed or left alone."""
    return _decoded_once(
        spark, folder, lambda archives, staged: deliveries.feed_changes(loader.load_report(archives, staged).checkpoint(), staged))


def timetable_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of every route, stop, trip and trip timetable, after applying deliveries not applied before."""
    return history.timetable_history(
        spark, read_archives(spark, folder), Warehouse.for_folder(spark, folder, "history"), run_dir(spark, "staging"))


def trips_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Trips that run on each date in every feed, by the latest service calendar it delivered."""
    services = deliveries.service_dates(read_archives(spark, folder))
    return deliveries.trips_per_day(_ingest(spark, folder).raw_table("trips"), services)


def dated_departures(spark: SparkSession, folder: str) -> DataFrame:
    """The departure board of every feed, stored by date so that one date is read without the others."""
    archives = read_archives(spark, folder)
    result = _ingest(spark, folder)
    board = deliveries.dated_departures(result.raw_table("trips"), result.raw_table("stop_times"), deliveries.service_dates(archives))
    # Each date in few files; a date too large for one task is split.
    stored = result.warehouse.publish_table(board.hint("rebalance", "departs_on"), "dated_departures", ["departs_on"])
    return stored.drop("departs_on")


def same_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Stops that different feeds list under nearly the same name."""
    return likeness.same_stops(_ingest(spark, folder).raw_table("stops"))


def feed_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Take in deliveries not yet seen in this folder; a later call goes on where the last one stopped."""
    stream = FeedStream(spark, f"{shared_dir(spark)}/transitlake/feed_stream/{folder_id(folder)}")
    # The pattern matches the table whether it is one file or a folder of part files.
    deliveries = parquet_inbox(spark, f"{folder.rstrip('/')}/feed_archives.parque[t]")
    return run_until_caught_up(stream, deliveries)


# -- publishing ----------------------------------------------------------------------------

def jdbc_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    jdbc.write_table(_r(spark, folder), "stg_routes")
    return jdbc.read_table(spark, "stg_routes").select(*staging.STG_ROUTES)


def _stored_source(folder: str, table: str) -> str:
    """A stored raw table for use in SQL. Naming the path, not its present files, lets later replacements show through."""
    return f"parquet.`{table_path(folder, f'raw_{table}')}`"


def materialize_view(spark: SparkSession, folder: str) -> DataFrame:
    return publish_view(spark, "stg_trips", staging.select_statement("stg_trips", _stored_source(folder, "trips")))


def materialize_table(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, folder, busiest_routes(spark, folder), "fct_busiest_routes")


def refresh_models(spark: SparkSession, folder: str) -> DataFrame:
    sources = {table: _stored_source(folder, table) for table in RAW_TABLES}
    return refresh.refresh_models(spark, sources, Warehouse.for_folder(spark, folder, "network"))


def refresh_all(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.refresh_all(
        spark, read_archives(spark, folder), Warehouse.for_folder(spark, folder, "feeds"), run_dir(spark, "staging")
    )


