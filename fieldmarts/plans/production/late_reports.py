"""Upsert late-arriving and corrected daily reports into the production table, lake and mart."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmarts.functions.numeric import finite, null_non_finite, sum_or_zero
from fieldmarts.operators.constraints import with_parent_match
from fieldmarts.operators.frames import union_all
from fieldmarts.plans.production.totals import compute_daily_totals
from fieldmarts.schemas import PRODUCTION, PRODUCTION_AMOUNTS, PRODUCTION_INBOX, WELLS
from fieldmarts.sources.lake import (
    PARTITION_COLUMN,
    partition_date_expr,
    collect_distinct_days,
)
from fieldmarts.sources.scratch import materialize
from fieldmarts.sources.tables import Source, read_inbox, read_table
from fieldmarts.sources.warehouse import Release
from fieldmarts.sources.workspace import Target, Workspace

WELL_DAY_KEYS = ["well_id", "prod_date"]
QUARANTINE_TABLE = "production_quarantine"
LAKE_REPORTS = "lake_production_reports"

_UNWRITTEN_DAYS = "lake_production_unwritten"

# Deduplication order: for each well and day, the report that sorts last by these columns is kept.
_VERSION_COLUMNS = ("received_at", "report_id")


def find_invalid_reports(inbox: DataFrame, wells: DataFrame) -> DataFrame:
    """Return reports with a missing date or a missing or unknown well, with a `reason` column."""
    reason = (
        F.when(F.col("prod_date").isNull(), "missing_date")
        .when(F.col("well_id").isNull(), "missing_well")
        .when(~F.col("known"), "unknown_well")
    )
    checked = with_parent_match(inbox, wells, "well_id", "known").select(
        *inbox.columns, reason.alias("reason")
    )
    return checked.where(F.col("reason").isNotNull())


def get_latest_valid_reports(inbox: DataFrame, wells: DataFrame) -> DataFrame:
    """Return the latest valid report per well and day, deduplicating before the join to `wells`."""
    return latest_reports(inbox.dropna(subset=WELL_DAY_KEYS)).join(
        wells, "well_id", "left_semi"
    )


def latest_reports(*reports: DataFrame) -> DataFrame:
    latest = F.max(F.struct(*_VERSION_COLUMNS, *PRODUCTION_AMOUNTS)).alias("latest")
    return (
        union_all(reports)
        .groupBy(WELL_DAY_KEYS)
        .agg(latest)
        .select(*WELL_DAY_KEYS, "latest.*")
    )


def merge_reports(
    production: DataFrame, updates: DataFrame, days: list[date]
) -> DataFrame:
    """Update the amounts of matching rows and insert unmatched reports with a null `id`.

    Each merged row stores its report's version and is only updated by a newer one, so the merge is
    idempotent and order-independent. A left join and an anti join replace a full outer join, for
    which Spark can't split skewed keys. Only rows in `days`, the dates covered by `updates`, take
    part in the joins.
    """
    existing = union_all([production, updates.limit(0)])
    is_affected = F.col("prod_date").isin(days)
    affected = existing.where(is_affected)
    update_columns = (*PRODUCTION_AMOUNTS, *_VERSION_COLUMNS)
    report = F.col("report")
    is_newer = F.struct(
        *[report[name].alias(name) for name in _VERSION_COLUMNS]
    ) > F.struct(*_VERSION_COLUMNS)
    updated = (
        affected.join(
            updates.select(*WELL_DAY_KEYS, F.struct(*update_columns).alias("report")),
            WELL_DAY_KEYS,
            "left",
        )
        .withColumns(
            {
                name: F.when(is_newer, report[name]).otherwise(F.col(name))
                for name in update_columns
            }
        )
        .select(existing.columns)
    )
    inserted = updates.join(
        affected.select(WELL_DAY_KEYS).distinct(), WELL_DAY_KEYS, "left_anti"
    )
    return union_all([existing.where(~is_affected), updated, inserted])


def upsert_reports(
    release: Release, new_rows: DataFrame, inbox: DataFrame, wells: DataFrame
) -> list[date]:
    """Upsert new source rows and inbox reports into the `production` table, and quarantine invalid reports.

    Previously merged reports are also applied to the new rows, which replace any matching rows those reports
    inserted. Only partitions with a new row or a valid report are read and rewritten; their dates are returned.
    """
    invalid = materialize(find_invalid_reports(inbox, wells)).distinct()
    release.upsert(
        QUARANTINE_TABLE, invalid, ["report_id"], partition_date_expr(PRODUCTION_INBOX)
    )
    base_rows = new_rows
    updates = materialize(get_latest_valid_reports(inbox, wells))
    affected_days = collect_distinct_days(union_all([base_rows, updates]), "prod_date")
    if PRODUCTION.name in release:
        existing = release.read(PRODUCTION.name, affected_days)
        base_rows = union_all([existing.dropna(subset=PRODUCTION.key), base_rows])
        updates = materialize(
            latest_reports(updates, existing.dropna(subset="report_id"))
        )
    merged = merge_reports(
        base_rows, updates, collect_distinct_days(updates, "prod_date")
    )
    release.replace_partitions(
        PRODUCTION.name, null_non_finite(merged), F.col("prod_date")
    )
    return affected_days


def compare_totals(old: DataFrame, new: DataFrame) -> DataFrame:
    """Join the old and new daily totals on `prod_date` for comparison."""

    def prefix_columns(totals: DataFrame, prefix: str) -> DataFrame:
        return totals.withColumnsRenamed(
            {f"total_{name}": f"{prefix}_{name}" for name in PRODUCTION_AMOUNTS}
        )

    return prefix_columns(old, "old").join(
        prefix_columns(new, "new"), "prod_date", "full"
    )


def production_upsert(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Upsert inbox reports into the production table and return each row with its merge action."""
    production, wells = (
        read_table(spark, source, table) for table in (PRODUCTION, WELLS)
    )
    inbox = read_inbox(spark, source, PRODUCTION_INBOX)
    with Workspace(spark, target).tables.release() as release:
        upsert_reports(
            release,
            release.unseen(PRODUCTION.name, production, PRODUCTION.key),
            inbox,
            wells,
        )
    action = (
        F.when(F.col("report_id").isNull(), "kept")
        .when(F.col("id").isNull(), "inserted")
        .otherwise("updated")
    )
    return release.read(PRODUCTION.name).select(
        *PRODUCTION.columns, "report_id", action.alias("merge_action")
    )


def lake_day_refresh(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Merge inbox reports into the lake's production table, rewriting only the affected partitions.

    Source rows missing from the lake (all rows on the first run) are also exported. The latest report per
    well and day is persisted in a separate table, so inbox reports and source rows may arrive in any order.
    """
    workspace = Workspace(spark, target)
    lake = workspace.lake
    production = read_table(spark, source, PRODUCTION)
    updates = _read_latest_reports(spark, source)
    lake.recover(spark, PRODUCTION)
    existing_days = lake.days(spark, PRODUCTION)
    is_existing_day = F.col("prod_date").isin(existing_days)
    existing_ids = lake.read_days(spark, PRODUCTION, existing_days).select(
        PRODUCTION.key
    )
    late_rows = materialize(
        production.where(is_existing_day).join(
            existing_ids, PRODUCTION.key, "left_anti"
        )
    )
    lake.write(production.where(~is_existing_day), PRODUCTION)

    report_days = collect_distinct_days(updates, "prod_date")
    with workspace.tables.release() as release:
        release.merge(LAKE_REPORTS, updates, F.col("prod_date"), latest_reports)
        pending_days = map(date.fromisoformat, release.marks.get(_UNWRITTEN_DAYS, []))
        affected_days = sorted(
            {
                *report_days,
                *collect_distinct_days(late_rows, "prod_date"),
                *pending_days,
            }
        )
        release.marks[_UNWRITTEN_DAYS] = list(map(str, affected_days))
    with workspace.tables.release() as release:
        base_rows = (
            lake.read_days(spark, PRODUCTION, affected_days)
            .dropna(subset=PRODUCTION.key)
            .unionByName(late_rows)
        )
        lake.rewrite(
            merge_reports(
                base_rows, release.read(LAKE_REPORTS, affected_days), affected_days
            ),
            PRODUCTION,
        )
        del release.marks[_UNWRITTEN_DAYS]
    return (
        lake.read_with_day(spark, PRODUCTION)
        .groupBy(F.col(PARTITION_COLUMN).alias("partition_date"))
        .agg(
            F.count("*").alias("row_count"),
            sum_or_zero(finite("oil_tons")).alias("total_oil_tons"),
        )
        .withColumn("rewritten", F.col("partition_date").isin(report_days))
    )


def mart_production_restatement(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Republish the daily totals with inbox reports merged in, and return the old and new totals per day.

    Outlier thresholds depend on the whole dataset, so every day is recomputed, not just those with reports.
    """
    marts = Workspace(spark, target).marts
    production = read_table(spark, source, PRODUCTION)
    updates = _read_latest_reports(spark, source)
    old_totals = marts.publish("mart_production", compute_daily_totals(production))
    merged = merge_reports(
        production, updates, collect_distinct_days(updates, "prod_date")
    )
    return compare_totals(
        old_totals, marts.publish("mart_production", compute_daily_totals(merged))
    )


def _read_latest_reports(spark: SparkSession, source: Source) -> DataFrame:
    return materialize(
        get_latest_valid_reports(
            read_inbox(spark, source, PRODUCTION_INBOX),
            read_table(spark, source, WELLS),
        )
    )
