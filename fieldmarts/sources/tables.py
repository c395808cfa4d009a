"""Read declared tables from a folder, the data lake or a database."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import Protocol
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldmarts.schemas import BIGINT, INT, Table
from fieldmarts.session import map_in_parallel
from fieldmarts.sources import files

_FILE_PATH_COLUMN = "_file"


class SchemaError(ValueError):
    """Raised when a stored table doesn't match its declared schema."""


class TableSource(Protocol):
    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read the table using its declared schema."""

    def stored_schema(self, spark: SparkSession, table: Table) -> StructType:
        """Return the table's actual schema in storage. Raise if the table can't be read."""


Source = files.Location | TableSource


@dataclass(frozen=True)
class ParquetFolder:
    """A folder with one `<table>.parquet` file or subfolder per table."""

    root: files.Location

    def path(self, table: Table) -> str:
        return files.join(self.root, f"{table.name}.parquet")

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        return spark.read.schema(table.schema).parquet(self.path(table))

    def stored_schema(self, spark: SparkSession, table: Table) -> StructType:
        try:
            return spark.read.parquet(self.path(table)).schema
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            # The folder exists but has no data files yet.
            return table.schema

    def stream(
        self, spark: SparkSession, table: Table, files_per_batch: int | None = None
    ) -> DataFrame:
        """Return a streaming DataFrame over the table's existing and newly arriving files."""
        if not files.exists(spark, self.path(table)):
            raise FileNotFoundError(self.path(table))
        check_schema(self.stored_schema(spark, table), table)
        reader = spark.readStream.schema(table.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source accepts a single file only when the path is a glob pattern.
        return reader.parquet(files.join(self.root, f"{{{table.name}}}.parquet"))


class CachedSource:
    """A source wrapper that memoizes DataFrames and schemas, so each table is extracted only once per run."""

    def __init__(self, source: Source):
        self._source = open_source(source)
        self._frames: dict[str, DataFrame] = {}
        self._schemas: dict[str, StructType] = {}

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        if table.name not in self._frames:
            self._frames[table.name] = self._source.read(spark, table)
        return self._frames[table.name]

    def stored_schema(self, spark: SparkSession, table: Table) -> StructType:
        if table.name not in self._schemas:
            self._schemas[table.name] = self._source.stored_schema(spark, table)
        return self._schemas[table.name]


def open_source(source: Source) -> TableSource:
    return ParquetFolder(source) if isinstance(source, files.Location) else source


def read_table(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Read a table after validating its schema, since a missing column would otherwise be read as nulls."""
    table_source = open_source(source)
    check_schema(table_source.stored_schema(spark, table), table)
    return table_source.read(spark, table)


def read_inbox(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Read like `read_table`, with per-file validation because any delivered file may be missing a column."""
    df = read_table(spark, source, table)
    return (
        check_file_schemas(with_file_path(df), table)
        if len(df.inputFiles()) > 1
        else df
    )


def with_file_path(df: DataFrame) -> DataFrame:
    return df.withColumn(_FILE_PATH_COLUMN, F.col("_metadata.file_path"))


def check_file_schemas(df: DataFrame, table: Table) -> DataFrame:
    """Validate the schema of each file with an all-null column, then drop the column added by `with_file_path`."""
    min_non_null_count = F.least(*map(F.count, table.columns)).alias("fewest_values")
    for row in (
        df.groupBy(_FILE_PATH_COLUMN)
        .agg(min_non_null_count)
        .where("fewest_values = 0")
        .toLocalIterator()
    ):
        check_schema(
            df.sparkSession.read.parquet(unquote(row[_FILE_PATH_COLUMN])).schema, table
        )
    return df.drop(_FILE_PATH_COLUMN)


def check_schema(
    actual_schema: StructType, table: Table, may_omit: Iterable[str] = ()
) -> None:
    """Raise `SchemaError` if a declared column is missing or has the wrong type.

    Columns in `may_omit` may be missing, and INT is accepted where BIGINT is declared.
    """
    actual_types = {field.name: field.dataType for field in actual_schema}
    optional_columns = set(may_omit)
    errors = []
    for field in table.schema:
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            if field.name not in optional_columns:
                errors.append(f"{field.name} is missing")
        elif actual_type != field.dataType and (actual_type, field.dataType) != (
            INT,
            BIGINT,
        ):
            errors.append(
                f"{field.name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{table.name}: {'; '.join(errors)}")


def check_source(
    spark: SparkSession, source: Source, tables: Iterable[Table]
) -> TableSource:
    """Validate all table schemas and return a cached source, so an unreadable table fails before any write."""
    cached_source = CachedSource(source)
    map_in_parallel(
        spark,
        lambda table: check_schema(cached_source.stored_schema(spark, table), table),
        tables,
    )
    return cached_source


def read_present_columns(
    spark: SparkSession, source: Source, table: Table
) -> DataFrame:
    """Read a table, leaving out any missing optional columns so that defaults can be applied."""
    table_source = open_source(source)
    stored_schema = table_source.stored_schema(spark, table)
    check_schema(
        stored_schema, table, may_omit=set(table.columns).difference(table.required)
    )
    read_schema = StructType(
        [field for field in table.schema if field.name in stored_schema.fieldNames()]
    )
    return table_source.read(spark, replace(table, schema=read_schema))
