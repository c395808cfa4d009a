"""Data lake storage: plain Parquet in `<root>/<table>/date=YYYY-MM-DD` partitions that any engine can read."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fieldmarts.functions.temporal import local_time
from fieldmarts.schemas import DATE, Table
from fieldmarts.session import create_small_dataframe
from fieldmarts.sources import files
from fieldmarts.sources.scratch import materialize

PARTITION_COLUMN = "date"
_PARTITION_FOLDER_PATTERN = re.compile(rf"{PARTITION_COLUMN}=(\d{{4}}-\d{{2}}-\d{{2}})")


def partition_date_expr(table: Table) -> Column:
    """Return an expression that derives the partition date from the table's time column."""
    return F.col(table.time_column).cast("date")


def collect_distinct_days(df: DataFrame, *time_columns: str) -> list[date]:
    """Return the sorted distinct dates in the columns. With one row per day, they are safe to collect."""
    day = F.explode(F.array(*[F.col(name).cast("date") for name in time_columns]))
    return sorted(row[0] for row in df.select(day).distinct().dropna().collect())


@dataclass(frozen=True)
class Lake:
    """Tables partitioned by the date of their time column. Tables without a time column are unpartitioned."""

    root: files.Location

    def path(self, table: Table) -> str:
        return files.join(self.root, table.name)

    def days(self, spark: SparkSession, table: Table) -> list[date]:
        matches = map(
            _PARTITION_FOLDER_PATTERN.fullmatch,
            files.list_names(spark, self.path(table)),
        )
        return [date.fromisoformat(match[1]) for match in matches if match]

    def stored_schema(self, spark: SparkSession, table: Table) -> StructType:
        if files.exists(spark, self.path(table)) and not files.list_names(
            spark, self.path(table)
        ):
            return table.schema
        return spark.read.parquet(self.path(table)).schema

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        return self.read_with_day(spark, table).drop(PARTITION_COLUMN)

    def read_with_day(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read the table, including its date partition column."""
        schema = StructType([*table.schema, StructField(PARTITION_COLUMN, DATE)])
        return spark.read.schema(schema).parquet(self.path(table))

    def read_days(
        self, spark: SparkSession, table: Table, days: Iterable[date]
    ) -> DataFrame:
        """Read the partitions for `days` without listing or opening files in other partitions."""
        existing_days = sorted(set(days).intersection(self.days(spark, table)))
        if not existing_days:
            return create_small_dataframe(spark, [], table.schema)
        partition_paths = [
            files.join(self.path(table), f"{PARTITION_COLUMN}={day}")
            for day in existing_days
        ]
        return spark.read.schema(table.schema).parquet(*partition_paths)

    def read_range(
        self, spark: SparkSession, table: Table, start: datetime, end: datetime
    ) -> DataFrame:
        """Read rows from `start` (inclusive) to `end` (exclusive)."""
        days = [
            day
            for day in self.days(spark, table)
            if start.date() <= day and datetime.combine(day, time()) < end
        ]
        timestamp = F.col(table.time_column)
        return self.read_days(spark, table, days).where(
            (timestamp >= local_time(start)) & (timestamp < local_time(end))
        )

    def write(self, df: DataFrame, table: Table) -> None:
        """Overwrite only the partitions present in `df`, or the whole table if it is unpartitioned."""
        if table.time_column is None:
            # Spark clears an unpartitioned target before reading the input, so materialize the input first.
            materialize(df.select(table.columns)).write.mode("overwrite").parquet(
                self.path(table)
            )
        else:
            writer = (
                _daily_partitioned_writer(df, table)
                .mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
            )
            writer.parquet(self.path(table))

    def append(self, df: DataFrame, table: Table) -> None:
        files.append_parquet(_daily_partitioned_writer(df, table), self.path(table))

    def rewrite(self, df: DataFrame, table: Table) -> None:
        """Overwrite partitions like `write`, with data derived from those same partitions.

        Partition overwrite isn't atomic, so an interruption could lose the only copy of a partition.
        The rows are written to a journal first, from which `recover` can complete the overwrite.
        """
        spark = df.sparkSession
        sequence_number = (
            max(map(int, files.list_names(spark, self._journal(table))), default=0) + 1
        )
        entry_path = files.join(self._journal(table), f"{sequence_number:010d}")
        df.select(table.columns).write.parquet(files.join(entry_path, "rows"))
        files.create_text(spark, files.join(entry_path, "ready"), "")
        self.recover(spark, table)

    def recover(self, spark: SparkSession, table: Table) -> None:
        """Replay the latest journal entry if its `rewrite` was staged but not completed."""
        for name in files.list_names(spark, self._journal(table))[-1:]:
            entry_path = files.join(self._journal(table), name)
            markers = files.list_names(spark, entry_path)
            if "ready" in markers and "done" not in markers:
                self.write(
                    spark.read.schema(table.schema).parquet(
                        files.join(entry_path, "rows")
                    ),
                    table,
                )
                files.create_text(spark, files.join(entry_path, "done"), "")

    def _journal(self, table: Table) -> str:
        return files.join(self.root, "_journal", table.name)


def _daily_partitioned_writer(df: DataFrame, table: Table) -> DataFrameWriter:
    # Sorted files let a filter on one pump, well or driver skip most row groups.
    sort_columns = [
        name for name in ("pump_id", "well_id", "driver_id") if name in table.columns
    ][:1]
    return files.partitioned_writer(
        df.select(*table.columns, partition_date_expr(table).alias(PARTITION_COLUMN)),
        PARTITION_COLUMN,
        sort_columns,
    )
