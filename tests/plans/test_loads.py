"""Tests for jobs that modify stored tables, covering written rows, quarantined rows and idempotency."""

import math
import uuid
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from fieldmarts import jobs, schemas
from fieldmarts.plans.logistics.sql import DELIVERY_INBOX_LOAD
from fieldmarts.plans.production import sql as production_sql
from fieldmarts.plans.pumps import adjustments
from fieldmarts.plans.pumps.sql import ADJUST_READINGS
from fieldmarts.plans.quality.loading import (
    read_rejected_rows,
    split_valid_and_rejected,
)
from fieldmarts.plans.quality.sql import RAW_TABLES_LOAD
from fieldmarts.sources import files
from fieldmarts.sources.tables import SchemaError
from fieldmarts.sources.workspace import Workspace
from fieldmarts.streaming.sql import STREAM_PRODUCTION_TOTALS
from tests import datasets
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    timestamp_at,
    connect_duckdb,
    add_row_ids,
    create_table_df,
)

DAY = date(2025, 3, 1)

IDEMPOTENT_LOADS = {
    "production_upsert": production_sql.PRODUCTION_UPSERT,
    "lake_day_refresh": production_sql.LAKE_DAY_REFRESH,
    "derive_targets": production_sql.DERIVE_TARGETS,
    "delivery_inbox_load": DELIVERY_INBOX_LOAD,
    "adjust_readings": ADJUST_READINGS,
}


@pytest.fixture
def namespace():
    return f"raw_{uuid.uuid4().hex}"


def stop(*_):
    raise OSError("stopped")


@pytest.mark.parametrize("job", IDEMPOTENT_LOADS)
def test_reruns_after_failure_are_idempotent(
    spark, hostile, tmp_path, monkeypatch, job
):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "create_text", stop)
        getattr(jobs, job)(spark, hostile, tmp_path)
    row_counts = []
    for _ in range(2):
        assert_matches_sql(
            getattr(jobs, job)(spark, hostile, tmp_path), hostile, IDEMPOTENT_LOADS[job]
        )
        snapshot = Workspace(spark, tmp_path).tables.snapshot()
        row_counts.append(
            {name: snapshot.read(name).count() for name in snapshot.tables}
        )
    assert row_counts[0] == row_counts[1]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("adjust_readings", schemas.SENSOR_ADJUSTMENTS),
        ("production_upsert", schemas.PRODUCTION_INBOX),
    ],
)
def test_two_incremental_batches_match_single_load(
    spark, ordinary, tmp_path, job, table
):
    rows = datasets.load_rows(ordinary, table)
    for batch_index in (0, 1):
        source = datasets.copy_with_overrides(
            ordinary,
            tmp_path / f"half{batch_index}",
            **{table.name: rows[batch_index::2]},
        )
        result = getattr(jobs, job)(spark, source, tmp_path / "target")
    assert_matches_sql(result, ordinary, IDEMPOTENT_LOADS[job])


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        ("adjust_readings", schemas.PUMP_SENSORS, ADJUST_READINGS),
        ("production_upsert", schemas.PRODUCTION, production_sql.PRODUCTION_UPSERT),
        ("lake_day_refresh", schemas.PRODUCTION, production_sql.LAKE_DAY_REFRESH),
        ("stream_production_totals", schemas.PRODUCTION, STREAM_PRODUCTION_TOTALS),
    ],
    ids=["readings", "production", "lake", "stream"],
)
def test_rerun_after_base_table_grows_matches_fresh_run(
    spark, hostile, tmp_path, job, table, statement
):
    rows = datasets.load_rows(hostile, table)
    for base_rows in (rows[::2], rows):
        source = datasets.copy_with_overrides(
            hostile, tmp_path / "source", **{table.name: base_rows}
        )
        result = getattr(jobs, job)(spark, source, tmp_path / "target")
    assert_matches_sql(result, hostile, statement)


def test_source_deliveries_take_precedence_over_previously_loaded_trips(
    spark, tiny, tmp_path
):
    trips = datasets.load_rows(tiny, schemas.DELIVERIES)
    initial_source = datasets.copy_with_overrides(
        tiny, tmp_path / "earlier", deliveries=trips[::2]
    )
    completed_trip = (
        jobs.delivery_inbox_load(spark, initial_source, tmp_path)
        .where("outcome = 'loaded'")
        .orderBy("delivery_id")
    )
    completed_trip = completed_trip.tail(1)[0].asDict() | {
        "delay_hours": 2.5,
        "delivery_date": DAY,
    }
    updated_source = datasets.copy_with_overrides(
        tiny, tmp_path / "later", deliveries=[*trips, completed_trip]
    )
    outcomes = jobs.delivery_inbox_load(spark, updated_source, tmp_path)
    assert_matches_sql(outcomes, updated_source, DELIVERY_INBOX_LOAD)
    loaded = outcomes.where("outcome = 'loaded'").drop("outcome").collect()
    source_deliveries = connect_duckdb(updated_source).sql("FROM deliveries").fetchall()
    assert_rows_equal(
        Workspace(spark, tmp_path).tables.read("deliveries"),
        [*source_deliveries, *loaded],
    )


@pytest.mark.parametrize("newest_first", [False, True])
def test_lake_refresh_is_independent_of_inbox_batch_order(
    spark, tiny, tmp_path, newest_first
):
    reports = datasets.load_rows(tiny, schemas.PRODUCTION_INBOX)
    reports.sort(key=lambda report: report["received_at"], reverse=newest_first)
    for batch_index, batch in enumerate(
        [reports[: len(reports) // 2], reports[len(reports) // 2 :]]
    ):
        source = datasets.copy_with_overrides(
            tiny, tmp_path / f"half{batch_index}", production_inbox=batch
        )
        partitions = jobs.lake_day_refresh(spark, source, tmp_path).drop("rewritten")
    assert_matches_sql(
        partitions,
        tiny,
        f"SELECT * EXCLUDE (rewritten) FROM ({production_sql.LAKE_DAY_REFRESH})",
    )


@pytest.mark.parametrize(
    "job", ["production_upsert", "lake_day_refresh", "stream_production_totals"]
)
def test_missing_inbox_column_fails_before_any_write(spark, tiny, tmp_path, job):
    source = datasets.copy_with_overrides(tiny, tmp_path / "source")
    inbox = tmp_path / "source" / "production_inbox.parquet"
    pq.write_table(pq.read_table(inbox).drop_columns("oil_tons"), inbox)
    with pytest.raises(SchemaError, match="oil_tons is missing"):
        getattr(jobs, job)(spark, source, tmp_path / "target")
    assert not (tmp_path / "target").exists()


@pytest.mark.parametrize("job", ["production_upsert", "stream_production_totals"])
def test_missing_column_in_one_of_several_files_fails_schema_validation(
    spark, tmp_path, job
):
    (inbox := tmp_path / "production_inbox.parquet").mkdir()
    for table in (schemas.PRODUCTION, schemas.WELLS):
        pq.write_table(
            datasets.arrow_table(table, []), tmp_path / f"{table.name}.parquet"
        )
    reports = datasets.arrow_table(
        schemas.PRODUCTION_INBOX, [{"report_id": 1, "received_at": timestamp_at()}]
    )
    for name, content in (
        ("a", reports),
        ("b 1", reports.drop_columns("oil_tons")),
        ("c", reports),
    ):
        pq.write_table(content, inbox / f"{name}.parquet")
    with pytest.raises(
        (SchemaError, StreamingQueryException), match="oil_tons is missing"
    ):
        getattr(jobs, job)(spark, tmp_path, tmp_path / "target")
    assert not list(tmp_path.rglob("_releases"))


def test_new_adjustment_sorts_and_rewrites_only_affected_data(
    spark, tmp_path, monkeypatch
):
    readings = add_row_ids(
        {"well_id": well, "ts": timestamp_at(hour), "current_a": 1.0}
        for well in "AB"
        for hour in (0, 30, 60)
    )
    before = jobs.adjust_readings(
        spark,
        datasets.write_source(tmp_path / "first", pump_sensors=readings),
        tmp_path,
    )
    processed_ids = []
    original_covering_totals = adjustments.covering_totals

    def spy_covering_totals(probes, *args):
        processed_ids.extend(row.id for row in probes.collect())
        return original_covering_totals(probes, *args)

    monkeypatch.setattr(adjustments, "covering_totals", spy_covering_totals)
    adjustment = {
        "adjustment_id": 1,
        "well_id": "A",
        "start_ts": timestamp_at(20),
        "end_ts": timestamp_at(55),
        "current_offset": 2.0,
    }
    source = datasets.write_source(
        tmp_path / "second", pump_sensors=readings, sensor_adjustments=[adjustment]
    )
    after = jobs.adjust_readings(spark, source, tmp_path)
    assert_rows_equal(
        after.where("adjustments > 0").select("id", "current_a"), [(2, 3.0)]
    )
    assert processed_ids == [2]
    assert [
        "2025-03-29" in file
        for file in set(before.inputFiles()) ^ set(after.inputFiles())
    ] == [True, True]


def test_upsert_applies_latest_report_and_quarantines_invalid_reports(spark, tmp_path):
    report = {"well_id": "W1", "prod_date": DAY, "received_at": timestamp_at(6)}
    source = datasets.write_source(
        tmp_path,
        wells=[{"well_id": "W1"}, {"well_id": "W2"}],
        production=add_row_ids(
            {"well_id": well, "prod_date": DAY, "oil_tons": 1.0}
            for well in ("W1", "W1", None)
        ),
        production_inbox=[
            report | {"report_id": 9, "oil_tons": 2.0, "received_at": timestamp_at(0)},
            report | {"report_id": 1, "oil_tons": 3.0},
            report | {"report_id": 2, "oil_tons": math.nan},
            report | {"report_id": 3, "oil_tons": 4.0, "well_id": "W2"},
            *[report | {"report_id": 4, "well_id": "w1"}] * 2,
            report | {"report_id": 5, "well_id": None},
            report | {"report_id": 6, "prod_date": None},
        ],
    )
    assert_rows_equal(
        jobs.production_upsert(spark, source, tmp_path).select(
            "id", "oil_tons", "report_id", "merge_action"
        ),
        [
            (1, None, 2, "updated"),
            (2, None, 2, "updated"),
            (3, 1.0, None, "kept"),
            (None, 4.0, 3, "inserted"),
        ],
    )
    quarantine = Workspace(spark, tmp_path).tables.read("production_quarantine")
    assert_rows_equal(
        quarantine.select("report_id", "reason"),
        [(4, "unknown_well"), (5, "missing_well"), (6, "missing_date")],
    )


def test_lake_refresh_preserves_files_in_unaffected_partitions(spark, tiny, tmp_path):
    jobs.lake_export(spark, tiny, tmp_path)
    existing_files = set(tmp_path.glob("raw/production/*/*.parquet"))
    partitions = jobs.lake_day_refresh(spark, tiny, tmp_path).collect()
    unchanged_files = existing_files & set(tmp_path.glob("raw/production/*/*.parquet"))
    assert {file.parent.name for file in unchanged_files} == {
        f"date={partition.partition_date}"
        for partition in partitions
        if not partition.rewritten
    }


def test_restatement_publishes_new_totals(spark, tiny, tmp_path):
    comparison = jobs.mart_production_restatement(spark, tiny, tmp_path)
    new_totals = comparison.select(
        "prod_date", "new_oil_tons", "new_water_tons"
    ).dropna()
    assert_rows_equal(
        Workspace(spark, tmp_path).marts.read("mart_production"), new_totals
    )


def test_delivery_load_appends_trips_and_rejects_reused_ids(spark, hostile, tmp_path):
    loaded = (
        jobs.delivery_inbox_load(spark, hostile, tmp_path)
        .where("outcome = 'loaded'")
        .drop("outcome")
        .collect()
    )
    conflicting_trip = loaded[0].asDict() | {"route_id": "another"}
    updated_source = datasets.copy_with_overrides(
        hostile, tmp_path / "later", delivery_inbox=[conflicting_trip]
    )
    assert (
        jobs.delivery_inbox_load(spark, updated_source, tmp_path).first().outcome
        == "id_taken"
    )
    source_deliveries = connect_duckdb(hostile).sql("FROM deliveries").fetchall()
    assert_rows_equal(
        Workspace(spark, tmp_path).tables.read("deliveries"),
        [*source_deliveries, *loaded],
    )


def test_raw_tables_load_is_idempotent(spark, hostile, tmp_path, namespace):
    for _ in range(2):
        assert_matches_sql(
            jobs.raw_tables_load(spark, hostile, tmp_path, namespace),
            hostile,
            RAW_TABLES_LOAD,
        )
    assert spark.catalog.databaseExists("marts")
    for table in schemas.RAW_TABLES:
        assert spark.table(f"{namespace}.{table.name}").schema == table.schema
    with pytest.raises(FileExistsError, match="another namespace"):
        jobs.raw_tables_load(spark, hostile, tmp_path / "elsewhere", namespace)


def test_missing_downtime_column_uses_default_value(spark, tmp_path, namespace):
    source = datasets.write_source(tmp_path)
    readings = datasets.arrow_table(
        schemas.TELEMETRY, [{"id": 1, "ts": timestamp_at()}]
    )
    pq.write_table(
        readings.drop_columns(["downtime_min", "power_kw"]),
        tmp_path / "telemetry.parquet",
    )
    jobs.raw_tables_load(spark, source, tmp_path, namespace)
    assert_rows_equal(
        spark.sql(f"SELECT id, power_kw, downtime_min FROM {namespace}.telemetry"),
        [(1, None, 0)],
    )


def test_raw_tables_load_enforces_constraints(spark, tmp_path, namespace):
    well = {"well_name": "n", "field_name": "f"}
    wells = [well | {"well_id": "W1"}, well | {"well_id": "W2", "field_name": "f" * 65}]
    production_keys = [
        (1, "W1"),
        (2, "W1"),
        (3, None),
        (4, None),
        (5, "W2"),
        (6, "W" * 17),
        (7, None),
        (7, "W1"),
        (None, "W1"),
    ]
    source = datasets.write_source(
        tmp_path,
        production=[
            {"id": row_id, "well_id": well_id, "prod_date": DAY}
            for row_id, well_id in production_keys
        ],
        telemetry=[{"id": 1, "ts": timestamp_at(), "power_kw": math.nan}],
    )
    pq.write_table(
        datasets.arrow_table(schemas.WELLS, wells).drop_columns("status"),
        tmp_path / "wells.parquet",
    )
    jobs.raw_tables_load(spark, source, tmp_path, namespace)
    updated_source = datasets.write_source(
        tmp_path / "later",
        production=[
            {"id": 0, "well_id": "W1", "prod_date": DAY},
            {"id": 3, "prod_date": DAY, "oil_tons": 1.0},
        ],
    )
    jobs.raw_tables_load(spark, updated_source, tmp_path, namespace)

    assert_rows_equal(
        spark.sql(f"SELECT well_id, status FROM {namespace}.wells"), [("W1", "active")]
    )
    assert_rows_equal(
        spark.sql(f"SELECT power_kw, downtime_min FROM {namespace}.telemetry"),
        [(math.nan, None)],
    )
    assert_rows_equal(
        spark.sql(f"SELECT id FROM {namespace}.production"), [(1,), (3,), (4,)]
    )
    assert_rows_equal(
        read_rejected_rows(spark, tmp_path, schemas.PRODUCTION, namespace).select(
            "id", "reason"
        ),
        [(5, "unknown_well"), (6, "too_long"), (None, "missing_value")]
        + [(row_id, "repeated_well_day") for row_id in (0, 2)]
        + [(row_id, "repeated_key") for row_id in (3, 7, 7)],
    )


def test_load_counts_rows_on_write_and_scans_only_existing_files(
    spark, tmp_path, namespace
):
    readings = [
        {"id": 1, "ts": timestamp_at(), "power_kw": math.nan},
        {"id": 2},
        {"id": 3, "ts": timestamp_at()},
    ]
    for size, counts in ((2, (1, 1, 5)), (3, (2, 1, 11))):
        existing_files = {
            file.as_uri() for file in tmp_path.glob("catalog/**/*.parquet")
        }
        source = datasets.write_source(
            tmp_path / f"source{size}", telemetry=readings[:size]
        )
        summary = jobs.raw_tables_load(spark, source, tmp_path, namespace)
        assert_rows_equal(
            summary,
            [
                (table.name, *(counts if table is schemas.TELEMETRY else (0, 0, 0)))
                for table in schemas.RAW_TABLES
            ],
        )
        assert {
            file for file in summary.inputFiles() if "/catalog/" in file
        } == existing_files


def test_validation_scans_valid_rows_once_for_keys_and_once_for_other_constraints(
    spark,
):
    rows_scanned = spark.sparkContext.accumulator(0)
    count_rows_udf = F.udf(
        lambda: rows_scanned.add(1) or True, "boolean"
    ).asNondeterministic()
    rows = add_row_ids(
        {"well_id": well, "ts": timestamp_at()} for well in ("W1", "W1", None)
    )
    readings = create_table_df(spark, schemas.TELEMETRY, rows)
    wells = create_table_df(spark, schemas.WELLS, [{"well_id": "W1"}])
    valid, rejected = split_valid_and_rejected(
        readings.where(count_rows_udf()), schemas.TELEMETRY, wells
    )
    assert (rejected.count(), rows_scanned.value) == (0, 2 * 3)
    assert_rows_equal(valid, readings)


@pytest.mark.parametrize(
    ("odd", "reasons"),
    [
        ({"id": None}, ["missing_value"]),
        ({"ts": None}, ["missing_value"]),
        ({"ts": None, "well_id": None}, ["missing_value"]),
        ({"ts": None, "well_id": "W2"}, ["missing_value"]),
        ({"well_id": "W" * 17}, ["too_long"]),
        ({"well_id": ""}, ["unknown_well"]),
        ({"id": 2}, ["repeated_key"] * 2),
    ],
)
def test_validation_detects_single_invalid_row(spark, odd, reasons):
    reading = {"well_id": "W1", "ts": timestamp_at()}
    readings = create_table_df(
        spark,
        schemas.TELEMETRY,
        add_row_ids([reading | {"well_id": None}, reading, reading | odd]),
    )
    valid, rejected = split_valid_and_rejected(
        readings,
        schemas.TELEMETRY,
        create_table_df(spark, schemas.WELLS, [{"well_id": "W1"}, {}]),
    )
    assert [row.reason for row in rejected.collect()] == reasons
    assert sorted(row.id for row in valid.collect()) == [1, 2][: 3 - len(reasons)]
