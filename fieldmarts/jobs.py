"""Job registry. Each job takes a session and a source and returns a DataFrame."""

from fieldmarts.ml.estimates import score_new_well_days
from fieldmarts.ml.failure import (
    failure_risk_backtest,
    failure_risk_calibration,
    isolation_scores,
    mart_failure_predictions,
)
from fieldmarts.ml.flow import (
    flow_holdout_residuals,
    flow_linear_regression,
    flow_model_tuning,
    mart_flow_predictions,
    train_test_split,
)
from fieldmarts.ml.forecast import next_day_flow_forecast
from fieldmarts.ml.regimes import pump_operating_regimes
from fieldmarts.ml.reports import (
    actual_vs_predicted,
    anomaly_timeline,
    latest_scored_readings,
    prediction_error_trend,
    pump_risk_summary,
)
from fieldmarts.plans.logistics.inbox import delivery_inbox_load
from fieldmarts.plans.production.analysis import (
    field_production_rollup,
    production_meter_reconciliation,
    well_decline_rates,
    well_rolling_production,
)
from fieldmarts.plans.production.late_reports import (
    lake_day_refresh,
    mart_production_restatement,
    production_upsert,
)
from fieldmarts.plans.production.targets import derive_targets
from fieldmarts.plans.production.totals import (
    mart_production,
    production_outliers,
    production_preview,
    production_trend,
)
from fieldmarts.plans.publishing.analyst import sql_over_marts
from fieldmarts.plans.publishing.dashboards import dashboard_refresh
from fieldmarts.plans.publishing.lake import lake_export, lake_range_read
from fieldmarts.plans.publishing.refresh import full_refresh
from fieldmarts.plans.publishing.resync import lake_audit, lake_resync
from fieldmarts.plans.pumps.adjustments import adjust_readings
from fieldmarts.plans.pumps.alarms import pump_baseline_anomalies
from fieldmarts.plans.pumps.availability import pump_availability
from fieldmarts.plans.pumps.failures import mart_failures, next_failure_labels
from fieldmarts.plans.pumps.maintenance import (
    pump_reliability,
    pump_repair_times,
    pump_survival,
)
from fieldmarts.plans.pumps.readings import (
    latest_readings,
    pump_coverage,
    pump_vibration_series,
    pump_well_context,
)
from fieldmarts.plans.pumps.warning_signs import (
    alarm_threshold_sweep,
    failure_warning_lead,
    pre_failure_profile,
)
from fieldmarts.plans.quality.checks import (
    check_columns,
    check_references,
    check_unique,
    column_stats,
)
from fieldmarts.plans.quality.loading import raw_tables_load
from fieldmarts.plans.telemetry.cleaning import (
    approx_median_imputation,
    clean_telemetry,
    drop_resent_readings,
)
from fieldmarts.plans.telemetry.feed import telemetry_feed_load
from fieldmarts.plans.telemetry.health import (
    feed_latency,
    gauge_faults,
    telemetry_drift,
)
from fieldmarts.plans.telemetry.ranges import (
    approx_sensor_quantiles,
    repeated_outlier_clipping,
)
from fieldmarts.plans.telemetry.timeline import (
    downtime_episodes,
    telemetry_gaps,
    telemetry_hourly_grid,
)
from fieldmarts.plans.wells.pads import well_pad_clusters
from fieldmarts.plans.wells.performance import (
    daily_telemetry,
    mart_ml_dataset,
    mart_well_kpi,
)
from fieldmarts.plans.wells.reports import (
    best_worst_well,
    deferred_production,
    pressure_flow_heatmap,
    top_wells,
    well_daily_cycle,
    well_leaderboard,
)
from fieldmarts.streaming.alerts import stream_alert_episodes, stream_vibration_alerts
from fieldmarts.streaming.logistics import stream_logistics_mart
from fieldmarts.streaming.precursors import stream_failure_precursors
from fieldmarts.streaming.production import stream_production_totals
from fieldmarts.streaming.pumps import stream_pump_state, stream_risk_scoring
from fieldmarts.streaming.telemetry import stream_daily_telemetry, stream_feed_to_lake

__all__ = [
    "actual_vs_predicted",
    "adjust_readings",
    "alarm_threshold_sweep",
    "anomaly_timeline",
    "approx_median_imputation",
    "approx_sensor_quantiles",
    "best_worst_well",
    "check_columns",
    "check_references",
    "check_unique",
    "clean_telemetry",
    "column_stats",
    "daily_telemetry",
    "dashboard_refresh",
    "deferred_production",
    "delivery_inbox_load",
    "derive_targets",
    "downtime_episodes",
    "drop_resent_readings",
    "failure_risk_backtest",
    "failure_risk_calibration",
    "failure_warning_lead",
    "feed_latency",
    "field_production_rollup",
    "flow_holdout_residuals",
    "flow_linear_regression",
    "flow_model_tuning",
    "full_refresh",
    "gauge_faults",
    "isolation_scores",
    "lake_audit",
    "lake_day_refresh",
    "lake_export",
    "lake_range_read",
    "lake_resync",
    "latest_readings",
    "latest_scored_readings",
    "mart_failure_predictions",
    "mart_failures",
    "mart_flow_predictions",
    "mart_ml_dataset",
    "mart_production",
    "mart_production_restatement",
    "mart_well_kpi",
    "next_day_flow_forecast",
    "next_failure_labels",
    "pre_failure_profile",
    "prediction_error_trend",
    "pressure_flow_heatmap",
    "production_meter_reconciliation",
    "production_outliers",
    "production_preview",
    "production_trend",
    "production_upsert",
    "pump_availability",
    "pump_baseline_anomalies",
    "pump_coverage",
    "pump_operating_regimes",
    "pump_reliability",
    "pump_repair_times",
    "pump_risk_summary",
    "pump_survival",
    "pump_vibration_series",
    "pump_well_context",
    "raw_tables_load",
    "repeated_outlier_clipping",
    "score_new_well_days",
    "sql_over_marts",
    "stream_alert_episodes",
    "stream_daily_telemetry",
    "stream_failure_precursors",
    "stream_feed_to_lake",
    "stream_logistics_mart",
    "stream_production_totals",
    "stream_pump_state",
    "stream_risk_scoring",
    "stream_vibration_alerts",
    "telemetry_drift",
    "telemetry_feed_load",
    "telemetry_gaps",
    "telemetry_hourly_grid",
    "top_wells",
    "train_test_split",
    "well_daily_cycle",
    "well_decline_rates",
    "well_leaderboard",
    "well_pad_clusters",
    "well_rolling_production",
]
