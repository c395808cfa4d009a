"""Spark catalog registration, so any session can query tables like `raw.wells` or `marts.mart_production`."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from fieldmarts.sources import files
from fieldmarts.sources.scratch import get_scratch_root
from fieldmarts.sources.warehouse import Snapshot


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(namespace)} LOCATION {_quote_location(spark, location)}"
    )


def create_table(
    spark: SparkSession, namespace: str, name: str, schema: StructType, location: str
) -> str:
    """Register an external table at `location` if it isn't registered there, and return its qualified name.

    A table left in scratch storage by an earlier trial run is repointed to `location`. A table registered
    at any other location raises `FileExistsError`.
    """
    qualified_name = f"{_quote_identifier(namespace)}.{_quote_identifier(name)}"
    if spark.catalog.tableExists(qualified_name):
        current_location = _get_table_location(spark, qualified_name)
        if current_location == files.qualify_path(spark, location):
            return qualified_name
        if not current_location.startswith(
            files.qualify_path(spark, get_scratch_root(spark)) + "/"
        ):
            raise FileExistsError(
                f"{qualified_name} is stored in {current_location}; use that target or another namespace"
            )
        spark.sql(
            f"ALTER TABLE {qualified_name} SET LOCATION {_quote_location(spark, location)}"
        )
    else:
        spark.sql(
            f"CREATE TABLE {qualified_name} ({schema.toDDL()}) USING parquet LOCATION {_quote_location(spark, location)}"
        )
    return qualified_name


def create_release_views(release: Snapshot, namespace: str) -> None:
    """Create or replace a view for each table in a release. The views are pinned to that release."""
    for name in release.tables:
        _create_view(
            release.spark,
            namespace,
            name,
            release.location(name),
            release.read(name).columns,
        )


@contextmanager
def passing_view(
    spark: SparkSession, namespace: str, name: str, location: str, columns: list[str]
) -> Iterator[None]:
    """Create a view over Parquet files and drop it on exit. Queries analyzed inside the block remain usable."""
    view = _create_view(spark, namespace, name, location, columns)
    try:
        yield
    finally:
        spark.sql(f"DROP VIEW {view}")


def _create_view(
    spark: SparkSession, namespace: str, name: str, location: str, columns: list[str]
) -> str:
    view = f"{_quote_identifier(namespace)}.{_quote_identifier(name)}"
    quoted_path = _quote_identifier(files.qualify_path(spark, location))
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(namespace)}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS SELECT {', '.join(map(_quote_identifier, columns))} FROM parquet.{quoted_path}"
    )
    return view


def _get_table_location(spark: SparkSession, qualified_name: str) -> str:
    details = {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE TABLE EXTENDED {qualified_name}").collect()
    }
    return files.qualify_path(spark, details["Location"])


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_location(spark: SparkSession, location: str) -> str:
    return (
        "'"
        + files.qualify_path(spark, location).replace("\\", "\\\\").replace("'", "\\'")
        + "'"
    )
