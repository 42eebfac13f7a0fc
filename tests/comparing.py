"""Test helpers for comparing Spark results with DuckDB results and plain Python rows."""

from __future__ import annotations

import importlib
import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from shoplens.plans.catalog import Job
from shoplens.sources.schemas import COLUMNS

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def get_reference_sql(job: Job) -> str | None:
    """Return the reference SQL for a job, or ``None`` if it has none."""
    try:
        return getattr(
            importlib.import_module(f"{job.__module__}_sql"), job.__name__.upper(), None
        )
    except ModuleNotFoundError:
        return None


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in COLUMNS:
        path = Path(data_dir, f"{table}.parquet")
        connection.execute(
            f"CREATE VIEW {table} AS FROM read_parquet('{path / '*.parquet' if path.is_dir() else path}')"
        )
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(collect_rows(df))


def query(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that two collections of rows are equal, ignoring order and allowing a float tolerance of 1e-12."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_same_value, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, column types and rows match the result of running ``sql`` in DuckDB."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        dtypes = [str(dtype).lower() for dtype in expected.types]
        assert df.dtypes == [
            (name, _SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(expected.columns, dtypes)
        ]
        assert_same_rows(collect_rows(df), expected.fetchall())


def _sort_key(row: tuple) -> tuple:
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return tuple(
        f"{value + 0.0:.9e}" if isinstance(value, float) else repr(value)
        for value in floats_last
    )


def _same_value(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return got == wanted
