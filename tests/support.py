"""Test helpers for building small inputs, running DuckDB queries and comparing rows."""

from __future__ import annotations

import io
import math
import statistics
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from fieldmarts.schemas import Table
from fieldmarts.sources import files
from fieldmarts.sources.scratch import get_scratch_root
from tests.datasets import TABLES, arrow_table

Rows = DataFrame | Iterable[Sequence]

START = datetime(2025, 3, 28)

SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def timestamp_at(hours: float = 0, microseconds: int = 0) -> datetime:
    """Return a timestamp offset from `START`. Hour 50 falls in the session time zone's DST gap."""
    return START + timedelta(hours=hours, microseconds=microseconds)


def add_row_ids(rows: Iterable[Mapping], key: str = "id") -> list[dict]:
    return [{key: row_id, **row} for row_id, row in enumerate(rows, start=1)]


def create_table_df(
    spark: SparkSession, table: Table, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(table, rows), table.schema)


def connect_duckdb(source: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the source tables registered as views."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.sql(
            f"CREATE VIEW {table.name} AS FROM '{Path(source, table.name)}.parquet'"
        )
    return connection


def assert_rows_equal(actual: Rows, expected: Rows, ordered: bool = False) -> None:
    """Assert that the rows match, including duplicate counts. Doubles are compared with a 1e-9 tolerance."""
    actual_rows, expected_rows = (
        [tuple(row) for row in (x.collect() if isinstance(x, DataFrame) else x)]
        for x in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(
    df: DataFrame, source: str, sql: str, ordered: bool = False
) -> None:
    with connect_duckdb(source) as connection:
        expected = connection.sql(sql)
        assert df.dtypes == [
            (name, SPARK_TYPES[str(dtype)])
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert_rows_equal(df, expected.fetchall(), ordered)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan, after adaptive query execution (AQE)."""
    df.collect()
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def rmse(errors: Iterable[float]) -> float:
    return math.sqrt(statistics.fmean(error * error for error in errors))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def list_checkpoint_tables(spark: SparkSession) -> set[str]:
    """Return the names of this session's tables in the checkpoint directory."""
    names = files.list_names(
        spark, files.join(get_scratch_root(spark), spark.sparkContext.applicationId)
    )
    return {name for name in names if not name.endswith(".zip")}


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_is_close, a, b))
    return a == b


def _sort_key(row: Sequence) -> tuple:
    """Return a sort key with exact values first, so floating-point rounding doesn't change the row order."""
    non_numeric = [repr(value) for value in row if not isinstance(value, (int, float))]
    integers = [value for value in row if isinstance(value, int)]
    return (
        non_numeric,
        integers,
        [f"{value + 0.0:.5f}" for value in row if isinstance(value, float)],
    )
