import math
import re
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fieldmarts import jobs
from fieldmarts.plans.publishing import resync
from fieldmarts.schemas import RAW_TABLES, TELEMETRY, WELLS
from fieldmarts.sources.lake import Lake
from fieldmarts.sources.tables import check_source
from fieldmarts.sources.warehouse import Release
from fieldmarts.sources.workspace import Workspace
from tests import datasets
from tests.support import assert_rows_equal, timestamp_at, create_table_df


@pytest.fixture
def lake(tmp_path):
    return Lake(tmp_path / "raw")


def readings(spark, timestamps_by_id):
    return create_table_df(
        spark,
        TELEMETRY,
        [{"id": row_id, "ts": ts} for row_id, ts in timestamps_by_id.items()],
    )


def collect_sorted_ids(df):
    return sorted(row.id for row in df.collect())


def test_export_is_lossless_and_idempotent(spark, hostile, tmp_path, lake):
    first_result = jobs.lake_export(spark, hostile, tmp_path).collect()
    assert_rows_equal(jobs.lake_export(spark, hostile, tmp_path), first_result)
    check_source(spark, lake, RAW_TABLES)
    for table in RAW_TABLES:
        assert_rows_equal(
            lake.read(spark, table),
            [row.values() for row in datasets.load_rows(hostile, table)],
        )
    assert_rows_equal(jobs.top_wells(spark, lake), jobs.top_wells(spark, hostile))


def test_write_overwrites_only_partitions_in_input(spark, lake):
    lake.write(
        readings(spark, {1: timestamp_at(24, -1), 2: timestamp_at(24), 3: None}),
        TELEMETRY,
    )
    lake.write(readings(spark, {4: timestamp_at(30)}), TELEMETRY)
    assert collect_sorted_ids(lake.read(spark, TELEMETRY)) == [1, 3, 4]
    assert lake.days(spark, TELEMETRY) == [date(2025, 3, 28), date(2025, 3, 29)]


def test_read_range_prunes_partitions(spark, lake):
    lake.write(
        readings(
            spark,
            {
                1: timestamp_at(1),
                2: timestamp_at(30, -1),
                3: timestamp_at(30),
                4: timestamp_at(50.5),
                5: timestamp_at(72),
            },
        ),
        TELEMETRY,
    )
    range_df = lake.read_range(spark, TELEMETRY, timestamp_at(30), timestamp_at(72))
    assert collect_sorted_ids(range_df) == [3, 4]
    assert {Path(file).parent.name for file in range_df.inputFiles()} == {
        "date=2025-03-29",
        "date=2025-03-30",
    }
    assert lake.read_range(
        spark, TELEMETRY, timestamp_at(999), timestamp_at(999) + timedelta(1)
    ).isEmpty()


def test_interrupted_rewrite_recovers_from_journal(spark, lake, monkeypatch):
    lake.write(
        readings(spark, {1: timestamp_at(1), 2: timestamp_at(2), 3: timestamp_at(30)}),
        TELEMETRY,
    )
    original_write = Lake.write

    def drop_row_and_fail(self, df, table):
        original_write(self, df.where("id <> 1"), table)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Lake, "write", drop_row_and_fail)
        lake.rewrite(
            lake.read_days(spark, TELEMETRY, [timestamp_at().date()]).union(
                readings(spark, {4: timestamp_at(3)})
            ),
            TELEMETRY,
        )
    assert collect_sorted_ids(lake.read(spark, TELEMETRY)) == [2, 3, 4]
    lake.recover(spark, TELEMETRY)
    assert collect_sorted_ids(lake.read(spark, TELEMETRY)) == [1, 2, 3, 4]


def test_audit_detects_stale_absent_and_orphan_partitions(spark, tmp_path):
    unchanged, stale, orphan, absent = (
        {"id": day, "ts": timestamp_at(24 * day), "pressure_bar": 1.0}
        for day in range(4)
    )
    exported_source = datasets.write_source(
        tmp_path / "then", telemetry=[unchanged, stale, orphan]
    )
    updated = stale | {"pressure_bar": None, "temperature_c": 1.0}
    current_source = datasets.write_source(
        tmp_path / "now", telemetry=[unchanged, updated, absent]
    )
    jobs.lake_export(spark, exported_source, tmp_path)
    audit_df = (
        jobs.lake_audit(spark, current_source, tmp_path)
        .orderBy("partition_date")
        .drop("table_name", "partition_date")
    )
    assert_rows_equal(
        audit_df,
        [(1, 1, "match"), (1, 1, "stale"), (0, 1, "orphan"), (1, 0, "absent")],
        ordered=True,
    )


@pytest.mark.parametrize("stops", [False, True])
def test_resync_writes_only_changed_partitions_and_logs_each_change_once(
    spark, tmp_path, monkeypatch, stops
):
    def make_reading(row_id, day, power=1.0):
        return {"id": row_id, "ts": timestamp_at(24 * day), "power_kw": power}

    unchanged_rows = [make_reading(1, 0), make_reading(2, 1), make_reading(3, 1)]
    lake_rows = [
        *unchanged_rows,
        make_reading(3, 1, 9.0),
        make_reading(4, 1, math.nan),
        make_reading(5, 1),
        make_reading(6, 3),
    ]
    source_rows = [*unchanged_rows, make_reading(4, 1, None), make_reading(5, 2)]
    source = datasets.write_source(
        tmp_path / "source", telemetry=source_rows, wells=[{"well_id": "W1"}]
    )
    Lake(tmp_path / "raw").write(
        create_table_df(spark, TELEMETRY, lake_rows), TELEMETRY
    )
    files_before = set(tmp_path.glob("raw/*/*/*.parquet"))
    original_write = Lake.write

    def write_partially_and_fail(self, df, table):
        original_write(self, df.limit(1), table)
        raise OSError("stopped")

    if stops:
        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(Lake, "write", write_partially_and_fail)
            jobs.lake_resync(spark, source, tmp_path)
    changes = [
        (1, "3", "deduplicated", 2),
        (1, "4", "updated", 1),
        (1, "5", "deleted", 1),
        (2, "5", "inserted", 0),
    ]
    expected_log = [
        ("wells", None, "W1", "inserted", 0),
        *[
            ("telemetry", timestamp_at(24 * day).date(), *rest)
            for day, *rest in changes
        ],
    ]
    assert_rows_equal(jobs.lake_resync(spark, source, tmp_path), expected_log)
    files_after = set(tmp_path.glob("raw/**/*.parquet"))
    assert {file.parent.name for file in files_before & files_after} == {
        "date=2025-03-28",
        "date=2025-03-31",
    }
    assert_rows_equal(
        jobs.lake_audit(spark, source, tmp_path).select("status"),
        [("match",)] * 4 + [("orphan",)],
    )

    assert (
        jobs.lake_resync(spark, source, tmp_path).isEmpty()
        and set(tmp_path.glob("raw/**/*.parquet")) == files_after
    )
    assert_rows_equal(
        Workspace(spark, tmp_path).tables.read("lake_changes").drop("run"), expected_log
    )


def test_resync_skips_row_comparison_for_partitions_missing_from_lake(
    spark, tmp_path, monkeypatch
):
    source_rows = [
        {"id": 1, "ts": timestamp_at(0)},
        {"id": 2, "ts": timestamp_at(24)},
        {"id": 2, "ts": timestamp_at(25)},
    ]
    source = datasets.write_source(tmp_path / "source", telemetry=source_rows)
    Lake(tmp_path / "raw").write(
        create_table_df(spark, TELEMETRY, [{"id": 1, "ts": timestamp_at(1)}]), TELEMETRY
    )
    compared_ids = []
    original_changed_keys = resync.changed_keys

    def record_compared_ids(combined_df, table):
        if table is TELEMETRY:
            compared_ids.extend(row.id for row in combined_df.collect())
        return original_changed_keys(combined_df, table)

    monkeypatch.setattr(resync, "changed_keys", record_compared_ids)
    change_log_df = jobs.lake_resync(spark, source, tmp_path).select(
        "key_value", "change_type", "rows_before"
    )
    assert_rows_equal(change_log_df, [("1", "updated", 1), ("2", "inserted", 0)])
    assert compared_ids == [1, 1]


@pytest.mark.parametrize(("step", "tasks"), [("changed_keys", 7), ("inserted_keys", 4)])
def test_resync_aggregates_keys_after_single_shuffle_sized_by_row_count(
    spark, tmp_path, monkeypatch, capsys, step, tasks
):
    source_rows = [
        {"id": row_id, "ts": timestamp_at(24 * (row_id % 2))} for row_id in range(200)
    ]
    source = datasets.write_source(tmp_path / "source", telemetry=source_rows)
    Lake(tmp_path / "raw").write(
        readings(spark, dict.fromkeys(range(0, 200, 2), timestamp_at(1))), TELEMETRY
    )
    original_step = getattr(resync, step)

    def explain_step(combined_df, table):
        if table is TELEMETRY:
            original_step(combined_df, table).explain()
        return original_step(combined_df, table)

    monkeypatch.setattr(resync, step, explain_step)
    monkeypatch.setattr(resync, "ROWS_PER_TASK", 30)
    change_log_df = jobs.lake_resync(spark, source, tmp_path)
    assert_rows_equal(
        change_log_df.groupBy("change_type").count(),
        [("updated", 100), ("inserted", 100)],
    )
    plan = capsys.readouterr().out
    assert re.findall(r"Exchange hashpartitioning\(.*?, (\d+)\)", plan) == [str(tasks)]
    assert "Aggregate" not in plan.split("Exchange")[1]


def test_resync_sizes_shuffle_for_new_table_without_auditing_it(
    spark, tmp_path, monkeypatch
):
    source_rows = [{"id": row_id, "ts": timestamp_at(row_id)} for row_id in range(100)]
    source = datasets.write_source(tmp_path / "source", telemetry=source_rows)
    partition_counts = {}
    original_compare_days = resync.compare_days
    original_inserted_keys = resync.inserted_keys

    def fail_on_any_row(combined_df, table):
        return original_compare_days(
            combined_df.where(F.raise_error(F.col(table.key).cast("string")).isNull()),
            table,
        )

    def record_partition_count(combined_df, table):
        partition_counts[table.name] = combined_df.rdd.getNumPartitions()
        return original_inserted_keys(combined_df, table)

    monkeypatch.setattr(resync, "compare_days", fail_on_any_row)
    monkeypatch.setattr(resync, "inserted_keys", record_partition_count)
    monkeypatch.setattr(resync, "ROWS_PER_TASK", 30)
    assert jobs.lake_resync(spark, source, tmp_path).count() == 100
    assert partition_counts["telemetry"] == 4


def test_initial_resync_preserves_duplicates_and_nulls_and_skips_empty_tables(
    spark, tmp_path, lake
):
    source_rows = [
        (1, timestamp_at(0)),
        (1, timestamp_at(0)),
        (1, timestamp_at(24)),
        (None, timestamp_at(0)),
        (None, timestamp_at(1)),
        (2, None),
    ]
    source = datasets.write_source(
        tmp_path / "source",
        telemetry=[{"id": key, "ts": ts} for key, ts in source_rows],
    )
    expected_keys = [
        (timestamp_at(0).date(), "1"),
        (timestamp_at(24).date(), "1"),
        (timestamp_at(0).date(), None),
        (None, "2"),
    ]
    assert_rows_equal(
        jobs.lake_resync(spark, source, tmp_path),
        [("telemetry", *key, "inserted", 0) for key in expected_keys],
    )
    assert_rows_equal(lake.read(spark, TELEMETRY).select("id", "ts"), source_rows)
    assert [table_dir.name for table_dir in Path(lake.root).iterdir()] == ["telemetry"]
    assert jobs.lake_resync(spark, source, tmp_path).isEmpty()


@pytest.mark.parametrize("stops_in", ["telemetry", resync.CHANGE_LOG, "wells"])
def test_interrupted_resync_logs_new_table_once_even_if_source_grows(
    spark, tmp_path, lake, monkeypatch, stops_in
):
    source_rows = [
        {"id": row_id, "ts": timestamp_at(12 * row_id)} for row_id in range(5)
    ]
    source = datasets.write_source(
        tmp_path / "then", telemetry=source_rows[:4], wells=[{"well_id": "W1"}]
    )
    updated_source = datasets.copy_with_overrides(
        source, tmp_path / "now", telemetry=source_rows
    )
    lake.write(create_table_df(spark, WELLS, [{"well_id": "W1", "depth_m": 1}]), WELLS)
    original_write = Lake.write
    original_append = Release.append

    def write_with_failure(self, df, table):
        original_write(self, df.limit(1) if table.name == stops_in else df, table)
        if table.name == stops_in:
            raise OSError("stopped")

    def append_with_failure(self, name, df):
        original_append(self, name, df)
        if name == stops_in:
            raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Lake, "write", write_with_failure)
        patch.setattr(Release, "append", append_with_failure)
        jobs.lake_resync(spark, source, tmp_path)
    expected_log = [
        ("telemetry", row["ts"].date(), str(row["id"]), "inserted", 0)
        for row in source_rows
    ]
    expected_log.append(("wells", None, "W1", "updated", 1))
    assert_rows_equal(jobs.lake_resync(spark, updated_source, tmp_path), expected_log)
    assert collect_sorted_ids(lake.read(spark, TELEMETRY)) == [0, 1, 2, 3, 4]
    assert jobs.lake_resync(spark, updated_source, tmp_path).isEmpty()
    assert_rows_equal(
        Workspace(spark, tmp_path).tables.read(resync.CHANGE_LOG).drop("run"),
        expected_log,
    )


def test_append_ignores_committed_task_output_from_killed_job(spark, lake):
    stale_task_dir = Path(
        lake.path(TELEMETRY), "_temporary/0/task_20250328_0001_m_000000/date=2025-03-28"
    )
    stale_task_dir.mkdir(parents=True)
    pq.write_table(
        datasets.arrow_table(TELEMETRY, [{"id": 1, "ts": timestamp_at(1)}]),
        stale_task_dir / "part-00000.parquet",
    )
    lake.append(readings(spark, {1: timestamp_at(1)}), TELEMETRY)
    assert collect_sorted_ids(lake.read(spark, TELEMETRY)) == [1]
