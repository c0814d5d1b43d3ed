"""Data-quality checks: model tests and expectation suites.

Checks are declared as data (``Check``) and evaluated as Spark aggregations:
all row-level checks of one relation (not-NULL, range, allowed set, row
count) run in a single aggregate over it, and each uniqueness check is one
grouping. Only the small report reaches the driver, and only when it is
collected. A failing check never stops the others; raising is opt-in.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_NULL = "expect_column_values_to_not_be_null"
UNIQUE = "expect_column_values_to_be_unique"
BETWEEN = "expect_column_values_to_be_between"
IN_SET = "expect_column_values_to_be_in_set"
ROW_COUNT = "expect_table_row_count_to_be_between"


@dataclass(frozen=True)
class Check:
    """One expectation on a relation. ``column`` is None for a row count."""

    check_type: str
    column: str | None = None
    min_value: float | None = None
    max_value: float | None = None
    value_set: tuple[str, ...] = field(default_factory=tuple)


def not_null(column: str) -> Check:
    return Check(NOT_NULL, column)


def unique(column: str) -> Check:
    return Check(UNIQUE, column)


def between(column: str, min_value: float, max_value: float) -> Check:
    return Check(BETWEEN, column, min_value, max_value)


def in_set(column: str, values: Sequence[str]) -> Check:
    return Check(IN_SET, column, value_set=tuple(values))


def row_count(min_value: int, max_value: int) -> Check:
    return Check(ROW_COUNT, None, min_value, max_value)


# Default bounds of the declared suites (a network the size of a large city);
# callers may override them.
DEFAULT_BOUNDS = {
    ("routes", "row_count"): (100, 500),
    ("stops", "row_count"): (5_000, 20_000),
    ("trips", "row_count"): (50_000, 500_000),
    ("stops", "stop_lat"): (43.0, 44.5),
    ("stops", "stop_lon"): (-80.0, -78.0),
    ("busiest_routes", "total_trips"): (1, 10_000),
    ("busiest_routes", "avg_stops_per_trip"): (1, 200),
}
DIRECTION_CODES = ("0", "1")


def declared_suites(bounds: Mapping[tuple[str, str], tuple[float, float]] | None = None) -> dict[str, list[Check]]:
    """The four declared suites, checks in declaration order."""
    b = {**DEFAULT_BOUNDS, **(bounds or {})}
    return {
        "routes": [
            not_null("route_id"), not_null("route_short_name"), not_null("route_long_name"),
            unique("route_id"),
            row_count(*b[("routes", "row_count")]),
        ],
        "stops": [
            not_null("stop_id"), not_null("stop_name"), not_null("stop_lat"), not_null("stop_lon"),
            unique("stop_id"),
            between("stop_lat", *b[("stops", "stop_lat")]),
            between("stop_lon", *b[("stops", "stop_lon")]),
            row_count(*b[("stops", "row_count")]),
        ],
        "trips": [
            not_null("trip_id"), not_null("route_id"),
            unique("trip_id"),
            in_set("direction_id", DIRECTION_CODES),
            row_count(*b[("trips", "row_count")]),
        ],
        "busiest_routes": [
            not_null("route_short_name"), not_null("total_trips"), not_null("unique_stops"),
            between("total_trips", *b[("busiest_routes", "total_trips")]),
            between("avg_stops_per_trip", *b[("busiest_routes", "avg_stops_per_trip")]),
        ],
    }


def _row_measure(check: Check) -> Column:
    """Aggregate giving a row-level check's observed value over one relation."""
    if check.check_type == ROW_COUNT:
        return F.count(F.lit(1))
    col = F.col(check.column)
    if check.check_type == NOT_NULL:
        return F.count_if(col.isNull())
    if check.check_type == BETWEEN:
        return F.count_if(col.isNotNull() & ((col < F.lit(check.min_value)) | (col > F.lit(check.max_value))))
    if check.check_type == IN_SET:
        return F.count_if(col.isNotNull() & ~col.isin(*check.value_set))
    raise ValueError(check.check_type)


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value of ``column`` held by more than one row, with its row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def unique_violations(df: DataFrame, column: str) -> DataFrame:
    """One row: ``rows`` whose value repeats, and ``values`` that repeat."""
    return repeated_values(df, column).agg(
        F.coalesce(F.sum("n_records"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("values"),
    )


def _float(value: float | None) -> float | None:
    return None if value is None else float(value)


def run_suite(suite: str, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Evaluate one suite: (suite, position, check_type, column_name, min_value, max_value, observed, success)."""
    parts: list[DataFrame] = []
    row_checks = [(i, c) for i, c in enumerate(checks, start=1) if c.check_type != UNIQUE]
    if row_checks:
        observed = df.agg(*[_row_measure(c).alias(f"m{i}") for i, c in row_checks])
        stack_args = ", ".join(f"{i}, m{i}" for i, _ in row_checks)
        parts.append(
            observed.selectExpr(f"stack({len(row_checks)}, {stack_args}) AS (position, observed)")
        )
    for i, c in enumerate(checks, start=1):
        if c.check_type == UNIQUE:
            parts.append(
                unique_violations(df, c.column).select(
                    F.lit(i).alias("position"), F.col("rows").alias("observed")
                )
            )
    observed_all = reduce(DataFrame.unionByName, parts)
    spec = df.sparkSession.createDataFrame(
        [
            (i, c.check_type, c.column, _float(c.min_value), _float(c.max_value))
            for i, c in enumerate(checks, start=1)
        ],
        "position int, check_type string, column_name string, min_value double, max_value double",
    )
    success = F.when(
        F.col("check_type") == ROW_COUNT,
        F.col("observed").between(F.col("min_value"), F.col("max_value")),
    ).otherwise(F.col("observed") == 0)
    return spec.join(
        observed_all.select(F.col("position").cast("int"), F.col("observed").cast("bigint")),
        "position",
    ).select(
        F.lit(suite).alias("suite"),
        "position",
        "check_type",
        "column_name",
        "min_value",
        "max_value",
        "observed",
        success.alias("success"),
    )


def run_suites(relations: Mapping[str, DataFrame], suites: Mapping[str, Sequence[Check]]) -> DataFrame:
    """All suites as one report DataFrame."""
    return reduce(
        DataFrame.unionByName,
        [run_suite(name, relations[name], checks) for name, checks in suites.items()],
    )


class ExpectationsFailed(AssertionError):
    """Raised by ``assert_report`` when some check failed."""


def assert_report(report: DataFrame) -> DataFrame:
    """Raise ``ExpectationsFailed`` listing the failed checks; return the report otherwise."""
    failed = report.where(~F.col("success")).select("suite", "check_type", "column_name").collect()
    if failed:
        raise ExpectationsFailed(
            "; ".join(f"{r['suite']}.{r['column_name'] or '*'} {r['check_type']}" for r in failed)
        )
    return report


def suite_summary(report: DataFrame) -> DataFrame:
    """Per suite: checks passed, checks in total, and failed check types in declaration order."""
    failed = F.when(~F.col("success"), F.struct("position", "check_type"))
    return report.groupBy("suite").agg(
        F.count_if("success").cast("int").alias("passed"),
        F.count(F.lit(1)).cast("int").alias("total"),
        F.transform(F.array_sort(F.collect_list(failed)), lambda x: x["check_type"]).alias("failed_types"),
    )


# Model tests: (model, column, test) in declaration order.
MODEL_TESTS = (
    ("stg_routes", "route_id", "not_null"),
    ("stg_routes", "route_id", "unique"),
    ("stg_routes", "route_short_name", "not_null"),
    ("stg_routes", "route_long_name", "not_null"),
    ("stg_stops", "stop_id", "not_null"),
    ("stg_stops", "stop_id", "unique"),
    ("stg_stops", "stop_name", "not_null"),
    ("stg_stops", "stop_lat", "not_null"),
    ("stg_stops", "stop_lon", "not_null"),
    ("stg_trips", "trip_id", "not_null"),
    ("stg_trips", "trip_id", "unique"),
    ("stg_trips", "route_id", "not_null"),
    ("stg_stop_times", "trip_id", "not_null"),
    ("stg_stop_times", "stop_id", "not_null"),
    ("stg_stop_times", "stop_sequence", "not_null"),
    ("fct_trip_stops", "trip_id", "not_null"),
    ("fct_trip_stops", "stop_id", "not_null"),
    ("fct_trip_stops", "route_id", "not_null"),
    ("fct_stops_per_route", "route_short_name", "not_null"),
    ("fct_stops_per_route", "total_trips", "not_null"),
    ("fct_stops_per_route", "total_stops", "not_null"),
)


def run_model_tests(models: Mapping[str, DataFrame], tests=MODEL_TESTS) -> DataFrame:
    """(model, column_name, test, failures, status) for each declared model test.

    not_null fails on each NULL row; unique fails on each distinct value held by
    more than one row. All not_null tests of a model share one aggregate.
    """
    parts: list[DataFrame] = []
    by_model: dict[str, list[str]] = {}
    for model, column, test in tests:
        if test == "not_null":
            by_model.setdefault(model, []).append(column)
    for model, columns in by_model.items():
        counts = models[model].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        stack_args = ", ".join(f"'{c}', `{c}`" for c in columns)
        parts.append(
            counts.selectExpr(
                f"'{model}' AS model",
                f"stack({len(columns)}, {stack_args}) AS (column_name, failures)",
            ).withColumn("test", F.lit("not_null"))
        )
    for model, column, test in tests:
        if test == "unique":
            parts.append(
                unique_violations(models[model], column).select(
                    F.lit(model).alias("model"),
                    F.lit(column).alias("column_name"),
                    F.col("values").alias("failures"),
                    F.lit("unique").alias("test"),
                )
            )
    report = reduce(DataFrame.unionByName, parts)
    return report.select(
        "model",
        "column_name",
        "test",
        F.col("failures").cast("bigint").alias("failures"),
        F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
    )
