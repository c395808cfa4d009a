"""Export the raw tables to the lake and query them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmarts.functions.numeric import null_non_finite
from fieldmarts.operators.frames import labelled_union
from fieldmarts.schemas import RAW_TABLES, TELEMETRY, Table
from fieldmarts.session import map_in_parallel
from fieldmarts.sources.lake import PARTITION_COLUMN, Lake
from fieldmarts.sources.tables import Source, check_source, read_table
from fieldmarts.sources.workspace import Target, Workspace

WEEK_HOURS = 168


def export_tables(spark: SparkSession, source: Source, lake: Lake) -> None:
    """Copy the seven raw tables unchanged. Lake partitions with no source rows are left untouched."""
    map_in_parallel(
        spark,
        lambda table: lake.write(read_table(spark, source, table), table),
        RAW_TABLES,
    )


def build_lake_inventory(spark: SparkSession, lake: Lake) -> DataFrame:
    """Count rows per table and date partition. Only the Parquet footers need to be read."""

    def count_by_partition(table: Table) -> DataFrame:
        df = lake.read_with_day(spark, table)
        counts = (
            df.groupBy(PARTITION_COLUMN).count()
            if table.time_column
            else df.agg(F.max(PARTITION_COLUMN), F.count("*"))
        )
        return counts.toDF("partition_date", "row_count")

    table_counts = map_in_parallel(spark, count_by_partition, RAW_TABLES)
    return labelled_union(
        {table.name: df for table, df in zip(RAW_TABLES, table_counts)}, "table_name"
    )


def read_recent_stoppage_readings(
    spark: SparkSession, lake: Lake, hours: int
) -> DataFrame:
    """Return readings with downtime or zero flow in the `hours` before the lake's latest reading."""
    latest_partition = lake.read_days(
        spark, TELEMETRY, lake.days(spark, TELEMETRY)[-1:]
    )
    max_ts = latest_partition.agg(F.max("ts")).collect()[0][0]
    recent = (
        lake.read_range(spark, TELEMETRY, max_ts - timedelta(hours=hours), max_ts)
        if max_ts
        else latest_partition
    )
    return null_non_finite(
        recent.where((F.col("downtime_min") > 0) | (F.col("flow_rate_tpd") == 0))
    )


def lake_export(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Export the raw tables to `raw/<table>/date=YYYY-MM-DD` and return row counts per lake partition."""
    source = check_source(spark, source, RAW_TABLES)
    lake = Workspace(spark, target).lake
    export_tables(spark, source, lake)
    return build_lake_inventory(spark, lake)


def lake_range_read(
    spark: SparkSession, source: Source, target: Target = None, hours: int = WEEK_HOURS
) -> DataFrame:
    """Export telemetry, then read recent stoppage readings (one week by default) using partition pruning."""
    lake = Workspace(spark, target).lake
    lake.write(read_table(spark, source, TELEMETRY), TELEMETRY)
    return read_recent_stoppage_readings(spark, lake, hours)
