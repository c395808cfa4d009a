"""Small test cases with hand-calculated expected results, mostly covering boundary conditions."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from fieldmarts import schemas
from fieldmarts.plans.logistics.inbox import validate_trips
from fieldmarts.plans.production import analysis, totals
from fieldmarts.plans.pumps import (
    alarms,
    failures,
    maintenance,
    readings,
    warning_signs,
)
from fieldmarts.plans.quality import checks
from fieldmarts.plans.telemetry import health, timeline
from fieldmarts.plans.wells import performance, reports
from fieldmarts.session import create_small_dataframe
from fieldmarts.streaming.pumps import get_latest_state, flag_silent_pumps
from tests.support import assert_rows_equal, timestamp_at, add_row_ids, create_table_df

DAY = date(2025, 3, 1)


def create_df_from_tuples(spark, table, columns, *rows, **common_values):
    """Create a DataFrame from tuples of values for the given columns, adding sequential row IDs."""
    records = (common_values | dict(zip(columns.split(), row)) for row in rows)
    return create_table_df(spark, table, add_row_ids(records, table.key))


def test_null_oil_counts_as_zero_and_outlier_row_is_excluded_from_totals(spark):
    amounts = [(100.0, 1.0)] * 20 + [(None, 50.0)]
    production = create_df_from_tuples(
        spark, schemas.PRODUCTION, "oil_tons water_tons", *amounts, prod_date=DAY
    )
    assert_rows_equal(totals.compute_daily_totals(production), [(DAY, 2000.0, 20.0)])
    assert_rows_equal(
        totals.find_outlier_reports(production),
        [(21, None, DAY, 0.0, 50.0, -20 / math.sqrt(21), True)],
    )


def test_decline_curves_fit_halving_and_constant_production(spark):
    daily_oil = [
        ("halving", 1, 8.0),
        ("halving", 3, 2.0),
        ("flat", 1, 7.3),
        ("flat", 9, 7.3),
        *[("one day", 1, 5.0)] * 2,
    ]
    rows = [(well, DAY.replace(day=day), oil) for well, day, oil in daily_oil]
    assert_rows_equal(
        analysis.fit_decline_curves(
            create_df_from_tuples(
                spark, schemas.PRODUCTION, "well_id prod_date oil_tons", *rows
            )
        ),
        [("halving", 2, DAY, 8.0, math.log(2)), ("flat", 2, DAY, 7.3, 0.0)],
    )


def test_well_ranking_uses_daily_averages_and_ties_equal_constant_flows(spark):
    flows = [
        ("days", timestamp_at(0), 10.0),
        *[("days", timestamp_at(24), 20.0)] * 3,
        *[("b", timestamp_at(0), 12.1)] * 3,
        *[("a", timestamp_at(0), 12.1)] * 7,
    ]
    ranked = performance.compute_well_kpis(
        performance.build_daily_features(
            create_df_from_tuples(
                spark, schemas.TELEMETRY, "well_id ts flow_rate_tpd", *flows
            )
        )
    )
    assert_rows_equal(
        reports.leaderboard(ranked).select(
            "place", "well_id", "avg_flow_tpd", "rank_flow"
        ),
        [(1, "days", 15.0, 1.0), (2, "a", 12.1, 2.5), (3, "b", 12.1, 2.5)],
        ordered=True,
    )
    assert_rows_equal(reports.leaders(ranked, 2), [(1, "days", 15.0), (2, "a", 12.1)])
    assert_rows_equal(reports.extremes(ranked), [("days", 15.0, "b", 12.1)])


def test_heatmap_assigns_maximum_to_last_bin(spark):
    points = [(pressure, 5.0) for pressure in (0.0, 30.0, 99.0, 100.0, None)]
    daily_features = create_small_dataframe(
        spark, points, "avg_pressure double, avg_flow double"
    )
    assert_rows_equal(
        reports.heatmap(daily_features, 10),
        [(1, 1, 0.0, 5.0, 1), (4, 1, 30.0, 5.0, 1), (10, 1, 90.0, 5.0, 2)],
    )


def test_exactly_one_hour_is_not_a_gap_across_dst_transition(spark):
    timestamps = [
        (timestamp_at(49.5),),
        (timestamp_at(50.5),),
        (timestamp_at(51.5, 1),),
    ]
    telemetry = create_df_from_tuples(
        spark, schemas.TELEMETRY, "ts", *timestamps, well_id="W"
    )
    assert_rows_equal(
        timeline.find_reading_gaps(telemetry),
        [("W", timestamp_at(50.5), timestamp_at(51.5, 1), 1 + 1 / 3.6e9)],
    )


def test_stoppages_span_midnight_without_double_counting_resent_readings(spark):
    downtime_rows = [
        (timestamp_at(23), 10),
        (timestamp_at(23.5), 30),
        (timestamp_at(24), 5),
        (timestamp_at(25), 0),
        (timestamp_at(26), 1),
    ]
    assert_rows_equal(
        timeline.stoppages(
            create_df_from_tuples(
                spark, schemas.TELEMETRY, "ts downtime_min", *downtime_rows, well_id="W"
            )
        ),
        [
            ("W", timestamp_at(23), timestamp_at(24), 2, 35),
            ("W", timestamp_at(26), timestamp_at(26), 1, 1),
        ],
    )


def test_hourly_grid_forward_fills_only_from_readings_in_range(spark):
    flows = [
        (timestamp_at(0, -1), 9.0),
        (timestamp_at(1), 2.0),
        (timestamp_at(1.5), 4.0),
        (timestamp_at(2), math.nan),
        (timestamp_at(4), 9.0),
    ]
    telemetry = create_df_from_tuples(
        spark, schemas.TELEMETRY, "ts flow_rate_tpd", *flows, well_id="W"
    )
    assert_rows_equal(
        timeline.build_hourly_grid(
            telemetry.select("well_id").distinct(),
            telemetry,
            timestamp_at(0),
            timestamp_at(4),
        ).drop("well_id"),
        [
            (timestamp_at(0), 0, None, None),
            (timestamp_at(1), 2, 3.0, 3.0),
            (timestamp_at(2), 1, None, 3.0),
            (timestamp_at(3), 0, None, 3.0),
        ],
    )


@pytest.mark.parametrize("merged_first", [None, False, True])
def test_hourly_grid_counts_duplicate_readings_but_deduplicates_wells(
    spark, monkeypatch, merged_first
):
    if merged_first is not None:
        monkeypatch.setattr(
            timeline, "_shuffle_plan", lambda _: (2, F.lit(merged_first))
        )
    flows = [
        ("W", 1.0),
        ("W", 1.0),
        ("W", 4.0),
        ("W", None),
        ("W", math.inf),
        (None, 9.0),
        ("unlisted", 9.0),
    ]
    telemetry = create_df_from_tuples(
        spark, schemas.TELEMETRY, "well_id flow_rate_tpd", *flows, ts=timestamp_at(0.5)
    )
    wells = create_table_df(
        spark, schemas.WELLS, [{"well_id": well} for well in ("W", "W", "silent", None)]
    )
    empty_grid = [
        (well, timestamp_at(hour), 0, None, None)
        for well in ("W", "silent", None)
        for hour in (0, 1)
    ]
    assert_rows_equal(
        timeline.build_hourly_grid(wells, telemetry, timestamp_at(0), timestamp_at(2)),
        [
            ("W", timestamp_at(0), 5, 2.0, 2.0),
            ("W", timestamp_at(1), 0, None, 2.0),
            *empty_grid[2:],
        ],
    )
    assert_rows_equal(
        timeline.build_hourly_grid(
            wells, telemetry.limit(0), timestamp_at(0), timestamp_at(2)
        ),
        empty_grid,
    )


def test_gauge_faults_include_dead_and_stuck_gauges_but_not_zero_flow(spark):
    hourly_readings = [(timestamp_at(hour), float(hour)) for hour in range(48)]
    telemetry = create_df_from_tuples(
        spark,
        schemas.TELEMETRY,
        "ts power_kw",
        *hourly_readings,
        well_id="W",
        flow_rate_tpd=0,
        pressure_bar=7,
    )
    fault_period = (timestamp_at(0).date(), timestamp_at(24).date(), 48)
    assert_rows_equal(
        health.detect_gauge_faults(telemetry),
        [
            ("W", "pressure_bar", "stuck", *fault_period),
            ("W", "temperature_c", "dead", *fault_period),
        ],
    )


def test_trip_validation_assigns_first_matching_outcome(spark):
    trips = [
        (1, None, "x" * 33),
        (1, "R", "x" * 33),
        (1, "R", ""),
        (2, "R", "a"),
        (2, "R", "b"),
    ]
    trips += [(3, "R", "\U0001f6e2" * 32), (3, "R", "\U0001f6e2" * 32), (3, None, "")]
    columns = "delivery_id route_id weather"
    inbox = create_df_from_tuples(
        spark, schemas.DELIVERY_INBOX, columns, *trips, driver_id="", delivery_date=DAY
    )
    rejected = [
        (1, "missing_value"),
        (1, "too_long"),
        (1, "id_taken"),
        *[(2, "conflict")] * 2,
        (3, "missing_value"),
    ]
    assert_rows_equal(
        validate_trips(inbox, spark.range(2).toDF("delivery_id")).select(
            "delivery_id", "outcome", "delay_hours"
        ),
        [(3, "loaded", 0.0), *[(*row, None) for row in rejected]],
    )


def test_schemas_declare_expected_constraints():
    assert schemas.PUMP_FAILURES.required == ["failure_id", "pump_id", "failure_ts"]
    assert schemas.WELLS.max_lengths == {
        "well_id": 16,
        "well_name": 64,
        "field_name": 64,
        "status": 32,
    }
    assert sum(len(table.required) for table in checks.TYPED_TABLES) == 26
    assert sum(len(table.max_lengths) for table in checks.TYPED_TABLES) == 19
    assert (len(checks.KEYED_TABLES), len(checks.WELL_TABLES)) == (10, 7)


def test_reading_appears_once_per_failure_and_constant_vibration_is_not_anomalous(
    spark,
):
    sensors = create_df_from_tuples(
        spark,
        schemas.PUMP_SENSORS,
        "pump_id",
        ("never",),
        ("twice",),
        ts=timestamp_at(0.5),
        vibration_mm_s=0.1,
    )
    pump_failures = create_df_from_tuples(
        spark,
        schemas.PUMP_FAILURES,
        "failure_ts",
        (timestamp_at(0),),
        (timestamp_at(60),),
        pump_id="twice",
    )
    assert_rows_equal(
        failures.readings_by_failure(sensors, pump_failures).select(
            "id", "vibration_z", "is_anomaly", "hours_to_failure"
        ),
        [(1, None, False, None), (2, None, False, -0.5), (2, None, False, 59.5)],
    )


def test_48_hour_pre_failure_window_has_inclusive_bounds(spark):
    timestamps = [
        (timestamp_at(10, -1),),
        (timestamp_at(10),),
        (timestamp_at(10, 1),),
        (timestamp_at(54),),
        (timestamp_at(58),),
        (timestamp_at(58, 1),),
    ]
    sensors = create_df_from_tuples(
        spark, schemas.PUMP_SENSORS, "ts", *timestamps, pump_id="P"
    )
    pump_failures = create_df_from_tuples(
        spark,
        schemas.PUMP_FAILURES,
        "failure_ts",
        (timestamp_at(58),),
        (timestamp_at(58),),
        pump_id="P",
    )
    for label_fn in (failures.nearest_failures, failures.with_failure_label):
        assert_rows_equal(
            label_fn(sensors, pump_failures).select("id", "failed_within_48h"),
            enumerate([0, 1, 1, 1, 1, 0], start=1),
        )
    assert_rows_equal(
        warning_signs.compute_warning_lead_times(sensors, pump_failures).select(
            "readings"
        ),
        [(4,), (4,)],
    )
    assert_rows_equal(
        warning_signs.compute_failure_profiles(sensors, pump_failures).select(
            "hours_before", "pairs", "failures"
        ),
        [(lead_hours, 2, 2) for lead_hours in (0, 4, 44, 48)],
    )


def test_baseline_window_covers_exactly_one_week_and_excludes_current_timestamp(spark):
    history = [
        (timestamp_at(0, -1), 1e12),
        *[(timestamp_at(0), 1.0), (timestamp_at(0), 3.0)] * 6,
        (timestamp_at(168), 9.0),
        (timestamp_at(168), 2.0),
        (timestamp_at(168, 1), 99.0),
    ]
    sensors = create_df_from_tuples(
        spark, schemas.PUMP_SENSORS, "ts vibration_mm_s", *history, pump_id="P"
    )
    assert_rows_equal(
        alarms.detect_local_anomalies(sensors),
        [(14, "P", timestamp_at(168), 9.0, 12, 2.0, 7 / math.sqrt(12 / 11))],
    )


def test_slot_coverage_finds_first_missing_slot_at_any_position(spark):
    gaps = {"none": None, "first": 0, "word end": 61, "word start": 62, "last": 99}
    sensor_rows = [
        (f"P-{well}", timestamp_at(4 * slot + 3))
        for well, gap in gaps.items()
        for slot in range(100)
        if slot != gap
    ]
    wells = create_table_df(spark, schemas.WELLS, [{"well_id": well} for well in gaps])
    coverage = readings.compute_slot_coverage(
        wells,
        create_df_from_tuples(spark, schemas.PUMP_SENSORS, "pump_id ts", *sensor_rows),
        timestamp_at(0),
        timestamp_at(400),
    )
    assert_rows_equal(
        coverage.select("well_id", "missing_slots", "first_missing_slot"),
        [
            (well, 0, None) if gap is None else (well, 1, timestamp_at(4 * gap))
            for well, gap in gaps.items()
        ],
    )


def test_survival_curve_treats_running_pump_as_censored(spark):
    failure_rows = [
        ("A", timestamp_at(0)),
        ("A", timestamp_at(0)),
        ("A", timestamp_at(30)),
        ("A", timestamp_at(130)),
        ("B", timestamp_at(0)),
    ]
    pump_failures = create_df_from_tuples(
        spark, schemas.PUMP_FAILURES, "pump_id failure_ts", *failure_rows
    )
    sensors = create_df_from_tuples(
        spark,
        schemas.PUMP_SENSORS,
        "pump_id ts",
        ("B", timestamp_at(50)),
        ("C", timestamp_at(50)),
    )
    assert_rows_equal(
        maintenance.estimate_survival_curve(
            maintenance.compute_survival_durations(sensors, pump_failures)
        ),
        [(1, 3, 1, 0, 2 / 3), (2, 2, 0, 1, 2 / 3), (4, 1, 1, 0, 0.0)],
    )


def test_pump_is_flagged_silent_only_after_more_than_four_hours(spark):
    sensors = create_df_from_tuples(
        spark,
        schemas.PUMP_SENSORS,
        "pump_id ts",
        ("A", timestamp_at(52)),
        ("B", timestamp_at(48)),
        ("C", timestamp_at(48, -1)),
    )
    pump_status = flag_silent_pumps(get_latest_state(sensors))
    assert_rows_equal(
        pump_status.select("pump_id", "is_silent"),
        [("A", False), ("B", False), ("C", True)],
    )
