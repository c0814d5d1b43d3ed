"""The command-line runner writes a job's result."""

from __future__ import annotations

from conftest import table_folder
from transitlake.__main__ import job_names, main


def test_job_names_cover_the_marts():
    assert {"fct_busiest_routes", "ingest_feed", "refresh_all"} <= set(job_names())


def test_runner_writes_result(spark, scratch):
    out = f"{scratch}/summary"
    main(["fct_route_type_summary", table_folder("sf0.001"), "--output", out])
    assert spark.read.parquet(out).columns == ["transit_type", "total_routes", "unique_route_names"]
