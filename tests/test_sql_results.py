"""Each job with a SQL statement of its result matches DuckDB running that SQL."""

from __future__ import annotations

import pytest

from conftest import table_folder
from compare import bag, diff, duckdb_rows, spark_rows
from transitlake import jobs
from transitlake.sql_checks import sql_statements

STATEMENTS = sql_statements()
FOLDERS = ("sf0.001", "odd", "sf0.01")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_sql(spark, name, folder):
    path = table_folder(folder)
    job = getattr(jobs, name)
    columns, actual = spark_rows(job(spark, path))
    expected_columns, expected = duckdb_rows(path, STATEMENTS[name])
    assert columns == expected_columns
    e, a = bag(expected), bag(actual)
    assert e == a, diff(e, a)
