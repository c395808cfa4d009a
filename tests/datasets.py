"""Helpers for building test source folders. All values are synthetic or deliberately corrupted."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from fieldmarts import schemas
from fieldmarts.schemas import DOUBLE, TEXT, Table

TABLES = (*schemas.RAW_TABLES, *schemas.LANDING_TABLES, *schemas.MAINTENANCE_TABLES)
SKEWED_COLUMNS = (
    "well_id",
    "pump_id",
    "driver_id",
    "route_id",
    "weather",
    "failure_type",
)
REDELIVERED_TABLES = (
    schemas.TELEMETRY_FEED,
    schemas.PRODUCTION_INBOX,
    schemas.DELIVERY_INBOX,
)

# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_TEXTS = ("", " ", "null", "it's", "x" * 70, "\U0001f6e2" * 16, "～")


def arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from row dictionaries; omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def load_rows(source: str, table: Table) -> list[dict]:
    return pq.read_table(Path(source, f"{table.name}.parquet")).to_pylist()


def write_source(folder: Path, **rows: Iterable[Mapping]) -> str:
    """Write a source folder with the given rows per table; all other tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in TABLES:
        pq.write_table(
            arrow_table(table, rows.get(table.name, [])),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def copy_with_overrides(source: str, folder: Path, **rows: Iterable[Mapping]) -> str:
    """Copy a source folder, replacing the given tables."""
    return write_source(
        folder, **({table.name: load_rows(source, table) for table in TABLES} | rows)
    )


def copy_with_nulls(source: str, folder: Path) -> str:
    def load_with_nulls(table: Table) -> list[dict]:
        nulls = dict.fromkeys(set(_optional_columns(table)) - {"well_id"})
        return [row | nulls for row in load_rows(source, table)]

    return write_source(
        folder, **{table.name: load_with_nulls(table) for table in TABLES}
    )


def copy_with_dirty_data(source: str, folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    well_id = next(
        row["well_id"]
        for row in load_rows(source, schemas.WELLS)
        if row["status"] == schemas.ACTIVE
    )
    hot_keys = dict.fromkeys(SKEWED_COLUMNS, "hot") | {
        "well_id": well_id,
        "pump_id": f"P-{well_id}",
    }
    corrupted_tables = {
        table.name: _corrupt_rows(load_rows(source, table), table, hot_keys, rng)
        for table in TABLES
    }
    return write_source(folder, **corrupted_tables)


def _optional_columns(table: Table) -> list[str]:
    if table is schemas.DELIVERY_INBOX:
        return table.columns
    if table is schemas.PRODUCTION_INBOX:
        return table.columns[1:-1]
    return [
        name for name in table.columns if name not in (*table.required, "received_at")
    ]


def _corrupt_rows(
    rows: list[dict], table: Table, hot_keys: Mapping[str, str], rng: random.Random
) -> list[dict]:
    middle_row = rows[len(rows) // 2]
    duplicate_values = {
        name: middle_row[name]
        for name in (table.time_column, "latitude", "longitude")
        if name in middle_row
    }
    for row in rows:
        if rng.random() < 1 / 3:
            row.update(
                {
                    name: value
                    for name, value in hot_keys.items()
                    if name in table.columns[1:]
                }
            )
            if rng.random() < 1 / 3:
                row.update(duplicate_values)
        for field in table.schema[1:]:
            draw = rng.random()
            if draw < 0.03 and field.name in _optional_columns(table):
                row[field.name] = None
            elif draw > 0.97 and field.dataType == DOUBLE:
                row[field.name] = rng.choice([math.nan, math.inf, -math.inf, 0.0, -0.0])
            elif draw > 0.97 and field.dataType == TEXT:
                row[field.name] = rng.choice(EDGE_CASE_TEXTS)
    if table in REDELIVERED_TABLES:
        rows += [rows[0]] * (len(rows) // 2)
        first_row_by_key = {}
        if table is not schemas.DELIVERY_INBOX:
            rows = [first_row_by_key.setdefault(row[table.key], row) for row in rows]
    rng.shuffle(rows)
    return rows
