"""Detect lake partitions that differ from the source and re-export only those.

Values are compared exactly: null equals only null, and NaN only NaN.
"""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fieldmarts.operators.frames import labelled_union, union_all
from fieldmarts.schemas import RAW_TABLES, Table
from fieldmarts.session import map_in_parallel
from fieldmarts.sources import files
from fieldmarts.sources.lake import PARTITION_COLUMN, Lake, partition_date_expr
from fieldmarts.sources.tables import CachedSource, Source, read_table
from fieldmarts.sources.workspace import Target, Workspace

CHANGE_LOG = "lake_changes"
ROWS_PER_TASK = 250_000

_RUN = "lake_resync_run"
_UNWRITTEN = "lake_resync_unwritten"
_UNLOGGED = "lake_resync_unlogged"


def union_source_and_lake(
    spark: SparkSession, source: Source, lake: Lake, table: Table
) -> DataFrame:
    """Union the table's source rows (`side` = 1) and lake rows (`side` = -1), with their `partition_date`."""
    day = partition_date_expr(table) if table.time_column else F.lit(None).cast("date")
    sides = [
        read_table(spark, source, table).withColumns(
            {PARTITION_COLUMN: day, "side": F.lit(1)}
        )
    ]
    if files.exists(spark, lake.path(table)):
        sides.append(lake.read_with_day(spark, table).withColumn("side", F.lit(-1)))
    return union_all(sides).withColumnRenamed(PARTITION_COLUMN, "partition_date")


def compare_days(sides: DataFrame, table: Table) -> DataFrame:
    """Return each partition's row counts and `status`: match, stale, absent (source only) or orphan (lake only).

    Source row hashes are added and lake row hashes subtracted, so only per-day sums are shuffled.
    """
    # xxhash64 skips nulls, so also hash a null flag for each column.
    row_hash = F.xxhash64(
        *table.columns, *[F.col(name).isNull() for name in table.columns]
    ).cast("decimal(19,0)")
    source_count = F.count_if(F.col("side") > 0)
    lake_count = F.count_if(F.col("side") < 0)
    status = (
        F.when(lake_count == 0, "absent")
        .when(source_count == 0, "orphan")
        .when(
            (source_count == lake_count) & (F.sum(F.col("side") * row_hash) == 0),
            "match",
        )
        .otherwise("stale")
    )
    return sides.groupBy("partition_date").agg(
        source_count.alias("source_rows"),
        lake_count.alias("lake_rows"),
        status.alias("status"),
    )


def changed_keys(sides: DataFrame, table: Table) -> DataFrame:
    """Return the keys that overwriting the lake with the source would change, with their change type."""
    rows_before = F.col("rows_before")
    rows_after = F.col("rows_after")
    version_counts = sides.groupBy("partition_date", *table.columns).agg(
        F.count_if(F.col("side") < 0).alias("old"),
        F.count_if(F.col("side") > 0).alias("new"),
    )
    key_counts = version_counts.groupBy("partition_date", table.key).agg(
        F.sum("old").alias("rows_before"),
        F.sum("new").alias("rows_after"),
        F.bool_or(F.least("old", "new") > 0).alias("was_there"),
    )
    change = (
        F.when(rows_before == 0, "inserted")
        .when(rows_after == 0, "deleted")
        .when(~F.col("was_there"), "updated")
        .when(rows_before > 1, "deduplicated")
    )
    key_value = F.col(table.key).cast("string").alias("key_value")
    return key_counts.where(change.isNotNull()).select(
        "partition_date", key_value, change.alias("change_type"), rows_before
    )


def inserted_keys(sides: DataFrame, table: Table) -> DataFrame:
    """Compute `changed_keys` for partitions missing from the lake. With nothing to compare, only keys are shuffled."""
    return (
        sides.select("partition_date", table.key)
        .distinct()
        .select("partition_date", F.col(table.key).cast("string").alias("key_value"))
        .withColumns(
            {"change_type": F.lit("inserted"), "rows_before": F.lit(0).cast("bigint")}
        )
    )


def lake_audit(spark: SparkSession, source: Source, target: Target = None) -> DataFrame:
    """Report whether the lake matches the source for each table and partition. Nothing is written."""
    lake = Workspace(spark, target).lake
    audits = map_in_parallel(
        spark,
        lambda table: compare_days(
            union_source_and_lake(spark, source, lake, table), table
        ),
        RAW_TABLES,
    )
    return _union_by_table(audits)


def lake_resync(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Re-export stale and absent lake partitions, and log every changed key.

    The change log is committed first, along with the list of pending partitions. After an interruption, the next
    run writes those partitions without logging them again, and returns the changes from both runs.

    A table that is new to the lake has nothing to compare and no existing rows to overwrite. It skips the audit
    scan, is exported before the log is committed, and is treated as absent until that commit.
    """
    workspace, source = Workspace(spark, target), CachedSource(source)
    checkpoint = workspace.tables.snapshot().marks
    run_id = checkpoint.get(_RUN, 0) + (not checkpoint.get(_UNWRITTEN))
    _write_pending_partitions(spark, source, workspace)

    new_tables = _find_new_tables(spark, source, workspace.lake)
    unlogged_tables = checkpoint.get(_UNLOGGED, [])
    audit = (
        lake_audit(spark, source, workspace.root)
        .where(~F.col("table_name").isin(new_tables))
        .withColumn(
            "status",
            F.when(F.col("table_name").isin(unlogged_tables), "absent").otherwise(
                F.col("status")
            ),
        )
    )
    pending_days: dict[str, list[str | None]] = {}
    days_by_status: dict[tuple[str, str], list[str | None]] = defaultdict(list)
    row_counts: Counter[tuple[str, str]] = Counter()
    for partition in audit.where("status IN ('stale', 'absent')").collect():
        day = partition.partition_date and str(partition.partition_date)
        pending_days.setdefault(partition.table_name, []).append(day)
        days_by_status[partition.table_name, partition.status].append(day)
        row_counts[partition.table_name, partition.status] += (
            partition.source_rows + partition.lake_rows
        )

    def capture_changes(table: Table) -> DataFrame:
        sides = union_source_and_lake(spark, source, workspace.lake, table)
        if table.name in new_tables:
            exported_count = _export_full_table(spark, source, workspace.lake, table)
            return inserted_keys(
                _repartition_by_key(sides, table, exported_count), table
            )
        stale, absent = (
            _repartition_by_key(
                sides.where(_in_partitions(days_by_status[table.name, status])),
                table,
                row_counts[table.name, status],
            )
            for status in ("stale", "absent")
        )
        return changed_keys(stale, table).unionByName(inserted_keys(absent, table))

    if new_tables:
        with workspace.tables.release() as release:
            release.marks[_UNLOGGED] = sorted({*unlogged_tables, *new_tables})
    with workspace.tables.release() as release:
        release.append(
            CHANGE_LOG,
            _union_by_table(
                map_in_parallel(spark, capture_changes, RAW_TABLES)
            ).withColumn("run", F.lit(run_id)),
        )
        release.marks.update({_RUN: run_id, _UNWRITTEN: pending_days, _UNLOGGED: []})
    _write_pending_partitions(spark, source, workspace)
    return release.read(CHANGE_LOG).where(F.col("run") == run_id).drop("run")


def _find_new_tables(spark: SparkSession, source: Source, lake: Lake) -> list[str]:
    """Return the names of non-empty source tables that don't exist in the lake."""
    missing = [
        table for table in RAW_TABLES if not files.exists(spark, lake.path(table))
    ]
    first_rows = map_in_parallel(
        spark,
        lambda table: read_table(spark, source, table).select(table.key).take(1),
        missing,
    )
    return [table.name for table, rows in zip(missing, first_rows) if rows]


def _export_full_table(
    spark: SparkSession, source: Source, lake: Lake, table: Table
) -> int:
    """Write a non-empty table to the lake and return the row count observed during the write."""
    observation = Observation()
    lake.write(
        read_table(spark, source, table).observe(
            observation, F.count("*").alias("rows")
        ),
        table,
    )
    return observation.get["rows"]


def _write_pending_partitions(
    spark: SparkSession, source: Source, workspace: Workspace
) -> None:
    with workspace.tables.release() as release:
        pending_days = release.marks.pop(_UNWRITTEN, {})

        def write(table: Table) -> None:
            df = read_table(spark, source, table)
            workspace.lake.write(
                df.where(_time_in_days(table.time_column, pending_days[table.name])),
                table,
            )

        map_in_parallel(
            spark, write, [table for table in RAW_TABLES if table.name in pending_days]
        )


def _repartition_by_key(sides: DataFrame, table: Table, rows: int) -> DataFrame:
    """Repartition by date and key so later aggregations share one shuffle and each task fits in memory.

    Nearly all keys are unique, so map-side aggregation would save nothing and spill entire input files.
    """
    return sides.repartition(1 + rows // ROWS_PER_TASK, "partition_date", table.key)


def _time_in_days(time_column: str | None, days: list[str | None]) -> Column:
    """Build a filter for rows dated in `days`. A None entry denotes an unpartitioned table and matches all rows."""
    return F.lit(True) if None in days else F.col(time_column).cast("date").isin(days)


def _in_partitions(days: list[str | None]) -> Column:
    partition_date = F.col("partition_date")
    return partition_date.isin([day for day in days if day]) | (
        partition_date.isNull() & F.lit(None in days)
    )


def _union_by_table(frames: list[DataFrame]) -> DataFrame:
    return labelled_union(
        {table.name: df for table, df in zip(RAW_TABLES, frames)}, "table_name"
    )
