"""Validate newly dispatched trips and load them into the deliveries table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmarts.functions.numeric import null_non_finite
from fieldmarts.operators.constraints import column_violation_reason, with_defaults
from fieldmarts.operators.frames import union_all
from fieldmarts.schemas import DELIVERIES, DELIVERY_INBOX
from fieldmarts.sources.lake import partition_date_expr, collect_distinct_days
from fieldmarts.sources.scratch import materialize
from fieldmarts.sources.tables import Source, read_inbox, read_table
from fieldmarts.sources.warehouse import Release
from fieldmarts.sources.workspace import Target, Workspace

LOADED = "loaded"
QUARANTINE_TABLE = "delivery_quarantine"
DISPATCHED = "dispatched_trips"


def validate_trips(inbox: DataFrame, existing_trips: DataFrame) -> DataFrame:
    """Return the deduplicated inbox rows in the `deliveries` schema, each with a validation `outcome`.

    `existing_trips` provides the IDs already in use. Different trips that share a new ID are all
    rejected, since there is no way to tell which is correct.
    """
    trips = with_defaults(null_non_finite(inbox).distinct(), DELIVERIES).withColumn(
        "fault", column_violation_reason(DELIVERIES)
    )
    id_counts = trips.where(F.col("fault").isNull()).groupBy("delivery_id").count()
    id_conflicts = materialize(
        id_counts.join(
            existing_trips.select("delivery_id", F.lit("id_taken").alias("clash")),
            "delivery_id",
            "left",
        )
        .where(F.col("clash").isNotNull() | (F.col("count") > 1))
        .select("delivery_id", F.coalesce("clash", F.lit("conflict")).alias("clash"))
        .distinct()
    )
    return (
        trips.join(id_conflicts, "delivery_id", "left")
        .select(
            *DELIVERIES.columns,
            F.coalesce("fault", "clash", F.lit(LOADED)).alias("outcome"),
        )
        .withColumn(
            "delay_hours", F.when(F.col("outcome") == LOADED, F.col("delay_hours"))
        )
    )


def sync_source_trips(release: Release, deliveries: DataFrame) -> None:
    """Insert source trips missing from the stored table, replacing inbox-loaded trips with the same ID."""
    if DISPATCHED in release:
        superseded = materialize(
            release.read(DISPATCHED).join(deliveries, "delivery_id", "left_semi")
        )
        if affected_days := collect_distinct_days(superseded, "delivery_date"):
            remaining = release.take_partitions(DELIVERIES.name, affected_days).join(
                superseded, "delivery_id", "left_anti"
            )
            release.append_partitions(
                DELIVERIES.name, remaining, partition_date_expr(DELIVERIES)
            )
            release.replace(
                DISPATCHED,
                release.read(DISPATCHED).join(superseded, "delivery_id", "left_anti"),
            )
    new_trips = release.unseen(DELIVERIES.name, deliveries, "delivery_id")
    release.append_partitions(
        DELIVERIES.name, new_trips, partition_date_expr(DELIVERIES)
    )


def append_valid_trips(
    release: Release, deliveries: DataFrame, inbox: DataFrame
) -> DataFrame:
    """Sync `deliveries` to the stored table, append the valid inbox trips and return the validation results.

    The load is idempotent: a previously loaded trip keeps its outcome and isn't written again, while
    a different trip with the same ID is rejected as `id_taken`. Rejected rows are quarantined.
    """
    sync_source_trips(release, deliveries)
    existing_trips = deliveries
    if DISPATCHED in release:
        existing_trips = union_all(
            [
                deliveries,
                release.read(DISPATCHED).subtract(null_non_finite(inbox).distinct()),
            ]
        )
    validated = materialize(validate_trips(inbox, existing_trips))
    new_trips = release.unseen(
        DISPATCHED,
        validated.where(F.col("outcome") == LOADED).drop("outcome"),
        "delivery_id",
    )
    release.append_partitions(
        DELIVERIES.name, new_trips, partition_date_expr(DELIVERIES)
    )
    release.append(DISPATCHED, new_trips.select(inbox.columns))
    rejected = validated.where(F.col("outcome") != LOADED).select(
        *inbox.columns, F.col("outcome").alias("reason")
    )
    release.append_unseen(QUARANTINE_TABLE, rejected)
    return validated


def delivery_inbox_load(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Append dispatched trips that satisfy the deliveries table's constraints and return each trip's outcome."""
    with Workspace(spark, target).tables.release() as release:
        return append_valid_trips(
            release,
            read_table(spark, source, DELIVERIES),
            read_inbox(spark, source, DELIVERY_INBOX),
        )
