"""Load the raw tables into the Spark catalog, enforcing database-style constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fieldmarts.functions.numeric import all_of, flag, sum_or_zero
from fieldmarts.operators.constraints import (
    column_violation_reason,
    find_duplicate_keys,
    with_defaults,
)
from fieldmarts.operators.frames import labelled_union, union_all
from fieldmarts.schemas import RAW_TABLES, WELLS, Table
from fieldmarts.session import map_in_parallel, create_small_dataframe
from fieldmarts.sources import catalog, files
from fieldmarts.sources.files import Location
from fieldmarts.sources.scratch import materialize
from fieldmarts.sources.tables import Source, read_present_columns
from fieldmarts.sources.warehouse import Warehouse
from fieldmarts.sources.workspace import Target, Workspace

_CATALOG = "catalog"
_REJECTED = "rejected"


def split_valid_and_rejected(
    df: DataFrame,
    table: Table,
    wells: DataFrame | None = None,
    existing: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into valid rows to append to `existing` and rejected rows with a `reason` column.

    All rows with a duplicate primary key are rejected. Among otherwise valid rows that share a unique
    key, the one with the lowest primary key is kept. Exact duplicates of existing rows appear in neither
    result. Only the rejected result is materialized; valid rows come from an anti-join on its keys.
    The scan for rejected rows is skipped if the key and well ID checks find no violations.
    """
    df = with_defaults(df, table)
    existing_or_empty = df.limit(0) if existing is None else existing
    if existing is not None:
        df = materialize(_exclude_existing_rows(df, existing, table))

    duplicate_keys = materialize(
        find_duplicate_keys(union_all([df, existing_or_empty]), [table.key])
    )
    checked = df.join(duplicate_keys, table.key, "left")
    reason = column_violation_reason(table).when(
        F.col("copies").isNotNull(), "repeated_key"
    )
    is_clean = False
    if table.names_a_well:
        invalid_well_ids = materialize(_find_invalid_well_ids(df, table, wells))
        is_clean = not (invalid_well_ids.take(1) or duplicate_keys.take(1))
        checked = checked.join(
            invalid_well_ids.withColumn("is_stranger", F.lit(True)), "well_id", "left"
        )
        reason = reason.when(F.col("is_stranger"), "unknown_well")
    violations = checked.select(*table.columns, reason.alias("reason")).dropna(
        subset="reason"
    )
    rejected = violations.limit(0) if is_clean else materialize(violations)

    if table.unique:
        conflicts = materialize(
            _find_unique_key_conflicts(
                _exclude_rejected_keys(df, rejected, table), existing_or_empty, table
            )
        )
        rejected = union_all([rejected, conflicts])
    return _exclude_rejected_keys(df, rejected, table), rejected


def load_table(
    df: DataFrame,
    table: Table,
    target: Location,
    namespace: str,
    wells: DataFrame | None,
    observation: Observation | None = None,
) -> DataFrame:
    """Append valid rows to a catalog table, quarantine rejected rows, and return the table.

    The load is idempotent: rows already in the table or quarantine are skipped, so it is safe to retry.
    `observation` collects the appended row count (`rows`) and null cell count (`nulls`) during the write.
    """
    spark = df.sparkSession
    location = files.join(target, _CATALOG, namespace, table.name)
    name = catalog.create_table(spark, namespace, table.name, table.schema, location)
    valid, rejected = split_valid_and_rejected(
        df, table, wells, _read_existing_rows(spark, target, table, namespace)
    )
    with _open_quarantine(spark, target, table, namespace).release() as quarantine:
        if _REJECTED in quarantine:
            rejected = _exclude_existing_rows(
                rejected, quarantine.read(_REJECTED), table
            )
        quarantine.append(_REJECTED, rejected)
    if observation is not None:
        valid = valid.observe(
            observation,
            F.count("*").alias("rows"),
            sum_or_zero(_count_null_cells(valid)).alias("nulls"),
        )
    files.append_parquet(valid.select(table.columns).write, location)
    spark.catalog.refreshTable(name)
    return spark.read.schema(table.schema).parquet(location)


def read_rejected_rows(
    spark: SparkSession, target: Location, table: Table, namespace: str = "raw"
) -> DataFrame:
    """Read a table's quarantined rows, including the rejection `reason`."""
    return _open_quarantine(spark, target, table, namespace).read(_REJECTED)


def raw_tables_load(
    spark: SparkSession, source: Source, target: Target = None, namespace: str = "raw"
) -> DataFrame:
    """Create the seven raw catalog tables, load the valid rows, and return a load summary per table."""
    root = Workspace(spark, target).root
    for namespace_name in (namespace, "marts"):
        catalog.create_namespace(
            spark, namespace_name, files.join(root, _CATALOG, namespace_name)
        )
    snapshots = {
        table.name: _read_existing_rows(spark, root, table, namespace)
        for table in RAW_TABLES
    }
    observations = {table.name: Observation() for table in RAW_TABLES}

    def load(table: Table, wells: DataFrame | None = None) -> DataFrame:
        return load_table(
            read_present_columns(spark, source, table),
            table,
            root,
            namespace,
            wells,
            observations[table.name],
        )

    loaded_wells = load(WELLS)

    def load_and_summarize(table: Table) -> DataFrame:
        if table is not WELLS:
            load(table, loaded_wells)
        existing = snapshots[table.name] or create_small_dataframe(
            spark, [], table.schema
        )
        return _summarize_load(
            existing,
            observations[table.name].get,
            read_rejected_rows(spark, root, table, namespace),
        )

    summaries = map_in_parallel(spark, load_and_summarize, RAW_TABLES)
    return labelled_union(
        {table.name: summary for table, summary in zip(RAW_TABLES, summaries)},
        "table_name",
    )


def _read_existing_rows(
    spark: SparkSession, target: Location, table: Table, namespace: str
) -> DataFrame | None:
    """Return a snapshot of the table's current files, or None if it has none. Later appends aren't visible."""
    location = files.join(target, _CATALOG, namespace, table.name)
    return (
        spark.read.schema(table.schema).parquet(location)
        if files.list_names(spark, location)
        else None
    )


def _open_quarantine(
    spark: SparkSession, target: Location, table: Table, namespace: str
) -> Warehouse:
    return Warehouse(spark, files.join(target, "quarantine", namespace, table.name))


def _exclude_existing_rows(
    df: DataFrame, existing: DataFrame, table: Table
) -> DataFrame:
    is_identical = all_of(
        F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}")) for name in table.columns
    )
    return df.alias("new").join(
        existing.select(table.columns).distinct().alias("old"),
        is_identical,
        "left_anti",
    )


def _exclude_rejected_keys(
    df: DataFrame, rejected: DataFrame, table: Table
) -> DataFrame:
    return df.where(F.col(table.key).isNotNull()).join(
        rejected.select(table.key), table.key, "left_anti"
    )


def _find_invalid_well_ids(df: DataFrame, table: Table, wells: DataFrame) -> DataFrame:
    """Return well IDs missing from `wells`, plus a null if any row violates a column constraint.

    This covers both checks in one scan. Rows with a column violation are rejected anyway, so need no well lookup.
    """
    has_violation = column_violation_reason(table).isNotNull()
    candidates = df.where(F.col("well_id").isNotNull() | has_violation)
    well_id = F.when(~has_violation, F.col("well_id")).alias("well_id")
    return candidates.select(well_id).distinct().join(wells, "well_id", "left_anti")


def _find_unique_key_conflicts(
    df: DataFrame, existing: DataFrame, table: Table
) -> DataFrame:
    """Return rows whose unique key is in `existing` or is shared with a row that has a lower primary key."""
    combined = union_all(
        [
            existing.withColumn("is_new", F.lit(False)),
            df.withColumn("is_new", F.lit(True)),
        ]
    )
    retained_key = F.when(F.bool_and("is_new"), F.min(table.key)).alias("holder")
    return (
        df.join(
            materialize(find_duplicate_keys(combined, table.unique, retained_key)),
            list(table.unique),
        )
        .where(~F.col(table.key).eqNullSafe(F.col("holder")))
        .select(*table.columns, F.lit("repeated_well_day").alias("reason"))
    )


def _count_null_cells(df: DataFrame) -> Column:
    return sum(flag(F.col(name).isNull()) for name in df.columns)


def _summarize_load(
    existing: DataFrame, write_metrics: dict[str, int], rejected: DataFrame
) -> DataFrame:
    """Count loaded rows, rejected rows and null cells, adding `write_metrics` to the pre-load counts."""
    null_counts = existing.select(_count_null_cells(existing).alias("nulls"))
    return union_all([null_counts, rejected.select("reason")]).agg(
        (F.count("nulls") + write_metrics["rows"]).alias("loaded_rows"),
        F.count("reason").alias("rejected_rows"),
        (sum_or_zero("nulls") + write_metrics["nulls"]).alias("null_cells"),
    )
