"""Test that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from fieldmarts import jobs, schemas
from fieldmarts.ml.failure import RISK_MODEL
from fieldmarts.ml.forest import ForestSize
from fieldmarts.plans.pumps.sql import FINITE_READINGS
from fieldmarts.plans.telemetry.feed import read_ingested_messages
from fieldmarts.sources import files
from fieldmarts.sources.lake import Lake
from fieldmarts.sources.warehouse import Warehouse
from fieldmarts.sources.workspace import Workspace
from fieldmarts.streaming import runner, sql
from fieldmarts.streaming.alerts import add_alarms
from fieldmarts.streaming.runner import Pace
from tests import datasets
from tests.plans.test_feed import expected_rows
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    timestamp_at,
    connect_duckdb,
    create_table_df,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)
NUM_PARTS = 4

STREAM_INPUT_TABLES = {
    "stream_daily_telemetry": [schemas.TELEMETRY],
    "stream_alert_episodes": [schemas.PUMP_SENSORS],
    "stream_pump_state": [schemas.PUMP_SENSORS],
    "stream_failure_precursors": [schemas.PUMP_SENSORS, schemas.PUMP_FAILURES],
    "stream_production_totals": [schemas.PRODUCTION_INBOX],
    "stream_logistics_mart": [schemas.DELIVERIES],
}


class IncrementalSource:
    """A source directory where selected tables arrive incrementally as part files, with rows in random order."""

    def __init__(self, full_source: str, source_dir: Path, incremental_tables):
        self.source, self.pending = str(source_dir), {}
        for table in datasets.TABLES:
            rows = datasets.load_rows(full_source, table)
            random.Random(4).shuffle(rows)
            table_dir = source_dir / f"{table.name}.parquet"
            table_dir.mkdir(parents=True)
            if table in incremental_tables:
                self.pending[table_dir] = [
                    datasets.arrow_table(table, rows[part::NUM_PARTS])
                    for part in range(NUM_PARTS)
                ]
            else:
                pq.write_table(
                    datasets.arrow_table(table, rows), table_dir / "all.parquet"
                )

    def deliver(self, *parts: int) -> str:
        for table_dir, part_tables in self.pending.items():
            for part in parts:
                # Write to a hidden file, then rename, so a running stream never reads a partial file.
                pq.write_table(part_tables[part], table_dir / ".arriving")
                (table_dir / ".arriving").rename(table_dir / f"{part}.parquet")
        return self.source


def inject_failure(
    monkeypatch, target, name: str, fail_on_call: int, afterwards: bool
) -> None:
    """Patch a function to raise on its nth call, running the original first if `afterwards` is true."""
    original, calls = getattr(target, name), []

    def call_with_failure(*args):
        calls.append(args)
        should_fail = len(calls) == fail_on_call
        if afterwards or not should_fail:
            original(*args)
        if should_fail:
            raise OSError("stopped")

    monkeypatch.setattr(target, name, call_with_failure)


@pytest.mark.parametrize("name", STREAM_INPUT_TABLES)
def test_stream_recovers_from_failures_before_and_after_batch_publish(
    spark, hostile, tmp_path, monkeypatch, name
):
    job = getattr(jobs, name)
    stream_input = IncrementalSource(
        hostile, tmp_path / "source", STREAM_INPUT_TABLES[name]
    )
    source = stream_input.deliver(*range(NUM_PARTS))
    for fail_after_publish in (True, False):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            inject_failure(patch, files, "create_text", 2, fail_after_publish)
            job(spark, source, tmp_path, ONE_FILE_PER_BATCH)
    for _ in range(2):
        assert_matches_sql(
            job(spark, source, tmp_path, ONE_FILE_PER_BATCH),
            hostile,
            getattr(sql, name.upper()),
        )


@pytest.mark.parametrize(
    "name", [name for name in STREAM_INPUT_TABLES if name != "stream_alert_episodes"]
)
def test_stream_processes_files_arriving_between_runs(spark, tiny, tmp_path, name):
    job = getattr(jobs, name)
    stream_input = IncrementalSource(
        tiny, tmp_path / "source", STREAM_INPUT_TABLES[name]
    )
    for parts in ((), (0, 1), (2, 3)):
        result_df = job(spark, stream_input.deliver(*parts), tmp_path)
    assert_matches_sql(result_df, tiny, getattr(sql, name.upper()))


@pytest.mark.parametrize(
    "late", [schemas.PUMP_SENSORS, schemas.PUMP_FAILURES], ids=lambda table: table.name
)
def test_precursor_join_matches_when_one_side_arrives_entirely_late(
    spark, tiny, tmp_path, late
):
    stream_input = IncrementalSource(tiny, tmp_path / "source", [late])
    assert jobs.stream_failure_precursors(
        spark, stream_input.source, tmp_path
    ).isEmpty()
    precursors_df = jobs.stream_failure_precursors(
        spark, stream_input.deliver(*range(NUM_PARTS)), tmp_path
    )
    assert_matches_sql(precursors_df, tiny, sql.STREAM_FAILURE_PRECURSORS)


def test_messages_are_ingested_exactly_once_across_batches_and_restarts(
    spark, hostile, tmp_path, monkeypatch
):
    source = IncrementalSource(
        hostile, tmp_path / "source", [schemas.TELEMETRY_FEED]
    ).deliver(*range(NUM_PARTS))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        inject_failure(patch, Lake, "append", 4, afterwards=False)
        jobs.stream_feed_to_lake(spark, source, tmp_path, ONE_FILE_PER_BATCH)
    summary_df = jobs.stream_feed_to_lake(spark, source, tmp_path, ONE_FILE_PER_BATCH)

    expected_messages = expected_rows(hostile)
    assert_rows_equal(
        read_ingested_messages(spark, Workspace(spark, tmp_path).feed),
        expected_messages,
    )
    groups = {}
    for _, outcome, _, ts, flow, *_, downtime in expected_messages:
        metrics = (1, flow is not None, downtime is not None, downtime or 0)
        groups.setdefault((outcome, ts and ts.date()), []).append(metrics)
    assert_rows_equal(
        summary_df,
        [(*key, *map(sum, zip(*metrics))) for key, metrics in groups.items()],
    )


def test_alerts_reuse_baseline_from_first_run(spark, tiny, tmp_path):
    stream_input = IncrementalSource(tiny, tmp_path / "source", [schemas.PUMP_SENSORS])
    jobs.stream_vibration_alerts(spark, stream_input.deliver(0), tmp_path)
    alerts_df = jobs.stream_vibration_alerts(
        spark, stream_input.deliver(1, 2, 3), tmp_path, ONE_FILE_PER_BATCH
    )
    baseline_sql = f"FROM '{stream_input.source}/pump_sensors.parquet/0.parquet' WHERE isfinite(vibration_mm_s)"
    z_score_sql = f"(vibration_mm_s - (SELECT avg(vibration_mm_s) {baseline_sql})) / (SELECT stddev_samp(vibration_mm_s) {baseline_sql})"
    expected = (
        connect_duckdb(tiny)
        .sql(
            f"SELECT id, {z_score_sql} AS z FROM ({FINITE_READINGS}) WHERE abs(z) > 2.5"
        )
        .fetchall()
    )
    assert_rows_equal(alerts_df.select("id", "vibration_z"), expected)


def test_alarms_merge_and_extend_episodes_without_rewriting_old_partitions(
    spark, tmp_path
):
    def ingest_alarms(*timestamps):
        alarms = [
            {"pump_id": "P", "ts": ts, "vibration_mm_s": float(ts.hour)}
            for ts in timestamps
        ]
        with Workspace(spark, tmp_path).tables.release() as release:
            add_alarms(release, create_table_df(spark, schemas.PUMP_SENSORS, alarms))
        return release.read("alert_episodes").drop("pump_id")

    assert (
        ingest_alarms(timestamp_at(0), timestamp_at(12), timestamp_at(18, 1)).count()
        == 3
    )
    assert_rows_equal(
        ingest_alarms(timestamp_at(6)),
        [
            (timestamp_at(0), timestamp_at(12), 3, 12.0),
            (timestamp_at(18, 1), timestamp_at(18, 1), 1, 18.0),
        ],
    )

    old_files = {
        file
        for file in ingest_alarms(timestamp_at(71)).inputFiles()
        if "2025-03-28" in file
    }
    after_midnight_df = ingest_alarms(timestamp_at(77))
    assert old_files and old_files < set(after_midnight_df.inputFiles())
    assert_rows_equal(
        after_midnight_df.where("last_ts > '2025-03-29'"),
        [(timestamp_at(71), timestamp_at(77), 2, 23.0)],
    )


def test_streaming_risk_scores_match_batch_scores_from_saved_model(
    spark, hostile, tmp_path
):
    mart_df = jobs.mart_failure_predictions(spark, hostile, tmp_path, ForestSize(5, 4))
    models = Workspace(spark, tmp_path).models
    model_location = models.snapshot().location(RISK_MODEL)
    stream_input = IncrementalSource(
        hostile, tmp_path / "source", [schemas.PUMP_SENSORS]
    )
    for parts in ((0,), (1, 2, 3)):
        scores_df = jobs.stream_risk_scoring(
            spark, stream_input.deliver(*parts), tmp_path, ONE_FILE_PER_BATCH
        )

    risk_by_id = dict(mart_df.select("id", "risk_score").collect())
    ids = [row["id"] for row in datasets.load_rows(hostile, schemas.PUMP_SENSORS)]
    expected = [
        (row_id, row_id in risk_by_id, risk_by_id.get(row_id)) for row_id in ids
    ]
    assert_rows_equal(scores_df.select("id", "is_scored", "risk_score"), expected)
    assert models.snapshot().location(RISK_MODEL) == model_location


def test_risk_scoring_trains_same_model_as_mart_if_none_is_saved(spark, tiny):
    scores_df = jobs.stream_risk_scoring(spark, tiny).where(F.col("is_scored"))
    mart_df = jobs.mart_failure_predictions(spark, tiny)
    assert_rows_equal(
        scores_df.select("id", "risk_score"),
        mart_df.select("id", "risk_score").distinct(),
    )


def test_stream_cannot_resume_without_checkpoint(spark, tiny, tmp_path):
    with Warehouse(
        spark, tmp_path / "streams/daily_telemetry/tables"
    ).release() as release:
        release.marks["last_batch"] = 3
    with pytest.raises(FileNotFoundError, match="can't be continued"):
        jobs.stream_daily_telemetry(spark, tiny, tmp_path)


def test_stream_with_trigger_interval_processes_new_files_until_stopped(
    spark, tiny, tmp_path
):
    stream_input = IncrementalSource(tiny, tmp_path / "source", [schemas.TELEMETRY])
    commits_dir = tmp_path / "streams/daily_telemetry/checkpoint/commits"
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            jobs.stream_daily_telemetry,
            spark,
            stream_input.source,
            tmp_path,
            Pace(interval="1 second"),
        )
        try:
            for part in range(NUM_PARTS):
                stream_input.deliver(part)
                deadline = time.monotonic() + 120
                while not (commits_dir / str(part)).exists():
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_matches_sql(future.result(), tiny, sql.STREAM_DAILY_TELEMETRY)


def test_batches_write_only_changed_rows_until_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "BATCHES_PER_FOLD", 2)
    stored_row_counts = []
    for batch_id, batch_size in enumerate([100, 3, 2, 1]):
        with Warehouse(spark, tmp_path).release() as release:
            runner.upsert_changes(
                release,
                "board",
                spark.range(batch_size).withColumn("batch", F.lit(batch_id)),
                ["id"],
            )
        stored_row_counts.append(release.read("board").count())
    assert stored_row_counts == [100, 103, 105, 101]
    assert_rows_equal(
        runner.read_latest_rows(release, "board", ["id"]),
        [(key, max(3 - key, 0)) for key in range(100)],
    )


def test_late_alarm_rewrites_only_affected_partition(spark, tmp_path):
    def ingest_alarms(pump_id, *hour_offsets):
        alarms = [
            {"pump_id": pump_id, "ts": timestamp_at(hours), "vibration_mm_s": 9.0}
            for hours in hour_offsets
        ]
        with Workspace(spark, tmp_path).tables.release() as release:
            add_alarms(release, create_table_df(spark, schemas.PUMP_SENSORS, alarms))
        return release.read("alert_episodes")

    ingest_alarms("other", 1, 30, 60)
    before_df = ingest_alarms("late", 2, 61)
    after_df = ingest_alarms("late", 0)
    assert all(
        "2025-03-28" in file
        for file in set(before_df.inputFiles()) ^ set(after_df.inputFiles())
    )
    assert sorted(row.alarms for row in after_df.collect()) == [1, 1, 1, 1, 2]
