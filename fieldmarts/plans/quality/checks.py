"""Constraint violation reports and column profiles for the raw and landing tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmarts import schemas
from fieldmarts.operators.constraints import column_violations, find_duplicate_keys
from fieldmarts.operators.frames import labelled_union
from fieldmarts.operators.statistics import compute_distributions, compute_medians
from fieldmarts.schemas import Table
from fieldmarts.session import map_in_parallel, create_small_dataframe
from fieldmarts.sources.tables import Source, read_table

KEYED_TABLES = (
    *schemas.RAW_TABLES,
    schemas.TELEMETRY_FEED,
    schemas.PRODUCTION_INBOX,
    schemas.DELIVERY_INBOX,
)
TYPED_TABLES = (*schemas.RAW_TABLES, schemas.PRODUCTION_INBOX, schemas.DELIVERY_INBOX)
WELL_TABLES = tuple(
    table for table in (*TYPED_TABLES, schemas.SENSOR_ADJUSTMENTS) if table.names_a_well
)

MEASURES = (
    (schemas.PRODUCTION, schemas.PRODUCTION_AMOUNTS),
    (schemas.TELEMETRY, (*schemas.GAUGE_MEASURES, "downtime_min")),
    (schemas.PUMP_SENSORS, schemas.PUMP_MEASURES),
    (schemas.DELIVERIES, schemas.DELIVERY_MEASURES),
)


def key_clashes(df: DataFrame, table: Table) -> DataFrame:
    """Return duplicate values of the table's primary and unique keys, formatted as strings."""

    def find_duplicates(columns: Sequence[str]) -> DataFrame:
        key_value = F.concat_ws("|", *[F.col(name).cast("string") for name in columns])
        return find_duplicate_keys(df, columns).select(
            key_value.alias("key_value"), "copies"
        )

    keys = [columns for columns in ([table.key], table.unique) if columns]
    return labelled_union(
        {",".join(columns): find_duplicates(columns) for columns in keys}, "key_columns"
    )


def find_orphan_wells(
    dfs_by_table: Mapping[str, DataFrame], wells: DataFrame
) -> DataFrame:
    """Find well IDs missing from `wells`, per table. Aggregating first limits the join to one row per table and ID."""
    well_references = labelled_union(
        {name: df.select("well_id") for name, df in dfs_by_table.items()}, "table_name"
    )
    return (
        well_references.where(F.col("well_id").isNotNull())
        .groupBy("table_name", "well_id")
        .agg(F.count("*").alias("orphan_rows"))
        .join(wells, "well_id", "left_anti")
        .select("table_name", "well_id", "orphan_rows")
    )


def profile_measures(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's row count, missing count, mean, sample standard deviation and exact median."""
    numeric_df = df.select([F.col(name).cast("double") for name in columns])
    distributions = compute_distributions(numeric_df, columns)
    medians = compute_medians(numeric_df, distributions)
    return create_small_dataframe(
        df.sparkSession,
        [
            (
                name,
                stats.count + stats.missing,
                stats.missing,
                stats.spread.mean,
                stats.spread.stddev,
                medians[name],
            )
            for name, stats in distributions.items()
        ],
        "column_name string, row_count bigint, missing_count bigint, "
        "mean_value double, stddev_value double, median_value double",
    )


def check_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate primary keys and (well, date) keys."""
    duplicates = {
        table.name: key_clashes(read_table(spark, source, table), table)
        for table in KEYED_TABLES
    }
    return labelled_union(duplicates, "table_name")


def check_references(spark: SparkSession, source: Source) -> DataFrame:
    """Find well IDs that are referenced but missing from the wells table."""
    dfs_by_table = {
        table.name: read_table(spark, source, table) for table in WELL_TABLES
    }
    return find_orphan_wells(dfs_by_table, read_table(spark, source, schemas.WELLS))


def check_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Count missing required values and string length violations per table and column."""
    violations = {
        table.name: column_violations(read_table(spark, source, table), table)
        for table in TYPED_TABLES
    }
    return labelled_union(violations, "table_name")


def column_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every measure column with the summary statistics used for data cleaning."""
    profiles = map_in_parallel(
        spark,
        lambda table_spec: profile_measures(
            read_table(spark, source, table_spec[0]), table_spec[1]
        ),
        MEASURES,
    )
    return labelled_union(
        {table.name: profile for (table, _), profile in zip(MEASURES, profiles)},
        "table_name",
    )
