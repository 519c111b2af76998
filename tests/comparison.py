"""Helpers for order-independent result comparison and query plan inspection."""

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type

from ledgermart.sources.duckdb_sql import TYPED_SOURCE_CTES

TABLES = (
    "raw_transactions",
    "raw_users",
    "raw_analytics",
    "export_files",
    "field_specs",
)


def submit_selected_jobs(
    spark: SparkSession, request, jobs: Mapping[str, Callable]
) -> Iterator[dict]:
    """Run the jobs for a module's selected tests concurrently, since each uses only a few cores.

    Yields a dict of futures for each job's result and physical plan, keyed by the test
    parameters `name` and `tables`.
    """

    def run_job(name: str, folder: str) -> tuple[pa.Table, str]:
        result_df = jobs[name](spark.newSession(), folder)
        return result_df.toArrow(), get_physical_plan(result_df)

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    cases = [
        test.callspec.params
        for test in selected_tests
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (name, tables): pool.submit(run_job, name, request.getfixturevalue(tables))
        for name, tables in map(itemgetter("name", "tables"), cases)
    }
    pool.shutdown(cancel_futures=True)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as a sorted list of Python tuples, with timestamps converted to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return _sort_rows(
        map(_normalize_value, zip(*(column.to_pylist() for column in table.columns)))
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the raw tables in `folder` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(folder, f"{table}.parquet")
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern)).create_view(table)
        return connection.sql(statement).to_arrow_table()


def fetch_sql_rows(folder: str, query: str) -> list[tuple]:
    """Return sorted rows from a DuckDB query over the typed CTEs (entries, snapshots, etc.)."""
    return collect_sorted_rows(fetch_typed_table(folder, f"({query})"))


def fetch_typed_table(folder: str, relation: str) -> pa.Table:
    """Return a typed DuckDB CTE, or a subquery over those CTEs, as an Arrow table."""
    return run_sql(folder, f"{TYPED_SOURCE_CTES} SELECT * FROM {relation}")


def assert_matches_sql(
    result: DataFrame | pa.Table, folder: str, statement: str
) -> None:
    """Assert that the result's columns, types and rows match the output of a DuckDB statement."""
    expected = run_sql(folder, statement)
    assert result.schema.names == expected.column_names
    result = result.toArrow() if isinstance(result, DataFrame) else result
    assert _get_spark_types(result) == _get_spark_types(expected)
    assert_same_rows(result, collect_sorted_rows(expected))


def assert_same_rows(result: DataFrame | pa.Table, expected) -> None:
    """Assert that the rows match in any order, allowing for floating-point rounding."""
    if isinstance(expected, DataFrame):
        expected = collect_sorted_rows(expected)
    actual_rows = collect_sorted_rows(result)
    expected_rows = _sort_rows(map(_normalize_value, expected))
    for got, want in zip(actual_rows, expected_rows):
        assert _is_close(got, want), f"got {got}, expected {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _get_spark_types(table: pa.Table) -> dict[str, str]:
    """Map columns to Spark type names. DuckDB timestamps are UTC but timezone-naive."""
    return {
        field.name: from_arrow_type(field.type).simpleString() for field in table.schema
    }


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple):
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | tuple)
        ]
        rounded_floats = [
            float(f"{value:.6g}") for value in row if isinstance(value, float)
        ]
        return exact_values, rounded_floats, repr(row)

    return sorted(rows, key=sort_key)


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _is_close(got, want) -> bool:
    if isinstance(got, tuple) and isinstance(want, tuple):
        return len(got) == len(want) and all(map(_is_close, got, want))
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12)
    return got == want
