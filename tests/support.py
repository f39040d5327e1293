"""Test helpers for comparing Spark results with expected rows and DuckDB query results."""

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from refinery.schemas import INPUT_TABLES
from refinery.sources.tables import Table

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "VARCHAR[]": "array<string>",
    "STRUCT(ByAppointmentOnly VARCHAR)": "struct<ByAppointmentOnly:string>",
}


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as plain tuples, with timestamps as naive UTC regardless of the system time zone."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [_normalize_value(row) for row in zip(*columns, strict=True)]


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple] | DataFrame) -> None:
    """Assert that rows match in any order, including duplicates, with a small tolerance for doubles."""
    expected = (
        collect_rows(expected)
        if isinstance(expected, DataFrame)
        else [_normalize_value(row) for row in expected]
    )
    actual, expected = sorted(collect_rows(df), key=_sort_key), sorted(
        expected, key=_sort_key
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        if actual_row != expected_row:
            assert list(actual_row) == [_to_approx(value) for value in expected_row]
    assert len(actual) == len(expected)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the input tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query against the input tables in ``data_dir`` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the column names, types and rows match the result of a DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        expected_types = [
            _SPARK_TYPES.get(str(duckdb_type), str(duckdb_type).lower())
            for duckdb_type in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types, strict=True))
        assert_rows_equal(df, expected.fetchall())


def assert_plain_parquet(table: Table) -> None:
    """Assert that reading the table needs no join or shuffle, and that its raw Parquet files hold the same rows."""
    df = table.read()
    files = [
        file
        for directory in table.paths()
        for file in Path(directory).glob("*.parquet")
    ]
    readers = (pq.ParquetFile(file, coerce_int96_timestamp_unit="us") for file in files)
    assert_rows_equal(
        df, [row for reader in readers for row in reader.read().to_pylist()]
    )
    assert not re.search(
        "Join|Exchange", df._jdf.queryExecution().executedPlan().toString()
    )


def count_rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the number of rows its tasks read from files."""
    context = spark.sparkContext._jsc.sc()
    start_stage_id = context.dagScheduler().nextStageId()
    job()
    end_stage_id = context.dagScheduler().nextStageId()
    context.listenerBus().waitUntilEmpty()
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in _kept(spark, start_stage_id, end_stage_id)
    )


def _kept(spark: SparkSession, start_stage_id: int, end_stage_id: int) -> list[int]:
    """Return the stage IDs in the range that Spark still retains. Long sessions evict skipped stages."""
    return [
        stage_id
        for stage_id in range(start_stage_id, end_stage_id)
        if spark.sparkContext.statusTracker().getStageInfo(stage_id)
    ]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(_normalize_value(item) for item in value)
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    non_float_key = repr([value for value in row if not isinstance(value, float)])
    return non_float_key, [
        f"{value + 0.0:.6g}" if isinstance(value, float) else "" for value in row
    ]


def _to_approx(value):
    if isinstance(value, float):
        return pytest.approx(value, rel=1e-9, abs=1e-12, nan_ok=math.isnan(value))
    return value
