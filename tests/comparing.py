"""Helpers for comparing Spark results with reference SQL and expected rows."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

from natalytics.sources.schemas import SCHEMAS
from natalytics.sql_definitions import build_job_sql, prepend_study_terms

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}
_SPARK_TYPES |= {"varchar[]": "array<string>", "bigint[]": "array<bigint>"}


def _execute_sql(folder, query):
    """Run a DuckDB query on the folder's tables and return its (name, Spark type) pairs and rows."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(folder, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
        )
    result = connection.sql(query)
    types = [str(dtype).lower() for dtype in result.types]
    return (
        list(zip(result.columns, (_SPARK_TYPES.get(dtype, dtype) for dtype in types))),
        result.fetchall(),
    )


def run_reference_query(folder, query):
    """Run a SELECT that may reference the shared study definitions and return its rows."""
    return _execute_sql(folder, prepend_study_terms(query))[1]


def collect_rows(df):
    """Collect the DataFrame's rows as tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def collect_by_key(df, *key):
    """Collect rows into a dict indexed by the key columns, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {
        row[key[0]] if len(key) == 1 else tuple(row[name] for name in key): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key} is not a key"
    return rows_by_key


def _row_sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _approx_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    for left, right in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert len(left) == len(right) and all(
            map(_approx_equal, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, job_name, folder):
    """Assert that the DataFrame's schema and rows match the job's reference SQL. Return the row count."""
    expected_dtypes, expected_rows = _execute_sql(folder, build_job_sql(job_name))
    assert df.dtypes == expected_dtypes
    assert_same_rows(collect_rows(df), expected_rows)
    return len(expected_rows)
