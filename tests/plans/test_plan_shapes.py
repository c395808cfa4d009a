"""Tests for physical plan properties that jobs need to run at scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from fieldmarts import jobs, schemas
from fieldmarts.functions.temporal import hours, local_time
from fieldmarts.plans.production.late_reports import (
    find_invalid_reports,
    merge_reports,
    get_latest_valid_reports,
)
from fieldmarts.plans.production.targets import build_flow_labels
from fieldmarts.plans.production.totals import compute_daily_totals
from fieldmarts.plans.pumps.failures import readings_by_failure, with_failure_label
from fieldmarts.plans.telemetry import cleaning, timeline
from fieldmarts.plans.telemetry.feed import validate_messages
from fieldmarts.sources.scratch import materialize
from fieldmarts.sources.tables import read_table
from fieldmarts.streaming.alerts import with_field_name
from fieldmarts.streaming.precursors import precursor_pairs
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    get_executed_plan,
    settings,
    create_table_df,
)

# Disable automatic broadcast joins and lower the AQE thresholds so a few kilobytes count as a large partition.
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


def create_skewed_df(spark, table, rows=60_000):
    """Create a skewed DataFrame in which a third of the rows share the same well, pump and timestamp."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    timestamp = local_time(timestamp_at()) + hours(key % 100)
    exprs_by_type = {
        schemas.TEXT: key,
        schemas.TIME: timestamp,
        schemas.DATE: timestamp,
    }
    columns = [
        exprs_by_type.get(field.dataType, F.col("id")).cast(field.dataType)
        for field in table.schema
    ]
    return spark.range(0, rows, 1, 16).select(columns).toDF(*table.columns)


def test_scans_prune_unused_columns(spark, ordinary):
    assert (
        "struct<well_id:string,ts:timestamp_ntz,flow_rate_tpd:double>"
        in get_executed_plan(jobs.top_wells(spark, ordinary))
    )
    assert "struct<well_id:string,ts:timestamp_ntz>" in get_executed_plan(
        jobs.telemetry_gaps(spark, ordinary)
    )


def test_filters_are_pushed_down_to_scan(spark, ordinary):
    labels = build_flow_labels(
        read_table(spark, ordinary, schemas.PRODUCTION), date(2025, 2, 1)
    )
    assert "GreaterThanOrEqual(prod_date,2025-02-01)" in get_executed_plan(labels)
    assert "EqualTo(pump_id,P-1)" in get_executed_plan(
        jobs.latest_readings(spark, ordinary, pump_id="P-1")
    )
    assert "GreaterThan(downtime_min,0)" in get_executed_plan(
        jobs.downtime_episodes(spark, ordinary)
    )


@pytest.mark.parametrize(
    "join", [readings_by_failure, with_failure_label, precursor_pairs]
)
def test_skewed_pump_key_uses_skew_join(spark, join):
    with settings(spark, SMALL_CLUSTER_CONF):
        joined = join(
            create_skewed_df(spark, schemas.PUMP_SENSORS),
            create_skewed_df(spark, schemas.PUMP_FAILURES, rows=3),
        )
        assert "skew=true" in get_executed_plan(joined)


def test_skewed_well_day_key_uses_skew_join(spark):
    with settings(spark, SMALL_CLUSTER_CONF):
        latest_reports = get_latest_valid_reports(
            create_skewed_df(spark, schemas.PRODUCTION_INBOX),
            create_skewed_df(spark, schemas.WELLS, rows=3),
        )
        merged = merge_reports(
            create_skewed_df(spark, schemas.PRODUCTION),
            materialize(latest_reports),
            [timestamp_at().date()],
        )
        assert "skew=true" in get_executed_plan(merged)


def test_skewed_well_key_uses_skew_join_in_report_and_feed_validation(spark):
    wells = create_skewed_df(spark, schemas.WELLS, rows=3)
    payload = F.to_json(F.struct(F.col("payload").alias("well_id")))
    feed = create_skewed_df(spark, schemas.TELEMETRY_FEED, rows=15_000).withColumn(
        "payload", payload
    )
    with settings(spark, SMALL_CLUSTER_CONF):
        assert "skew=true" in get_executed_plan(
            find_invalid_reports(
                create_skewed_df(spark, schemas.PRODUCTION_INBOX, 15_000), wells
            )
        )
        assert "skew=true" in get_executed_plan(validate_messages(feed, wells))


def test_skewed_well_alerts_are_balanced_across_partitions_without_aqe(spark):
    with settings(spark, SMALL_CLUSTER_CONF | {"spark.sql.adaptive.enabled": "false"}):
        alerts = with_field_name(
            create_skewed_df(spark, schemas.PUMP_SENSORS),
            create_skewed_df(spark, schemas.WELLS, rows=3),
        )
        partition_counts = (
            alerts.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.count("field_name"))
            .collect()
        )
    assert [sum(row[n] for row in partition_counts) for n in (1, 2)] == [60_000, 20_002]
    assert max(row[1] for row in partition_counts) < 6000


@pytest.mark.parametrize("rows", [12_000, 48_000])
def test_deduplication_partition_size_stays_bounded_as_table_grows(
    spark, monkeypatch, rows
):
    monkeypatch.setattr(cleaning, "READINGS_PER_TASK", 1500)
    deduplicated = cleaning.deduplicate_readings(
        create_skewed_df(spark, schemas.TELEMETRY, rows)
    )
    partition_counts = (
        deduplicated.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("versions"))
        .collect()
    )
    assert sum(row[2] for row in partition_counts) == rows
    assert max(row[1] for row in partition_counts) < 1500


def test_hourly_grid_uses_single_shuffle_and_no_broadcast(spark):
    hourly_readings = create_table_df(
        spark,
        schemas.TELEMETRY,
        [{"well_id": well, "ts": timestamp_at(n)} for well in "AB" for n in range(9)],
    )
    wells = create_table_df(spark, schemas.WELLS, [{"well_id": "A"}])
    plan = get_executed_plan(
        timeline.build_hourly_grid(
            wells, hourly_readings, timestamp_at(), timestamp_at(9)
        )
    ).split("== Initial Plan ==")[0]
    assert re.findall(r"\w*Exchange", plan) == ["Exchange"]


def test_hourly_grid_preaggregates_skewed_well_and_scales_partitions_to_remaining_rows(
    spark, monkeypatch
):
    aggregated_well_ids = []
    original_by_well_hour = timeline.by_well_hour

    def spy_by_well_hour(readings):
        aggregated_well_ids.extend(row.well_id for row in readings.collect())
        return original_by_well_hour(readings)

    monkeypatch.setattr(timeline, "by_well_hour", spy_by_well_hour)
    monkeypatch.setattr(timeline, "ROWS_PER_TASK", 100)
    telemetry = create_skewed_df(spark, schemas.TELEMETRY, rows=6000)
    wells = create_skewed_df(spark, schemas.WELLS, rows=3)
    grid = timeline.build_hourly_grid(
        wells, telemetry, timestamp_at(), timestamp_at(100)
    )
    totals = grid.groupBy("well_id").agg(F.count("*"), F.sum("readings"))
    assert_rows_equal(totals, [("0", 100, 2000), ("1", 100, 1), ("2", 100, 1)])
    assert aggregated_well_ids.count("0") == 2000 and len(aggregated_well_ids) < 2100
    assert grid.rdd.getNumPartitions() > 40
