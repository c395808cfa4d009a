"""The pump jobs' results in DuckDB SQL, written for clarity; the tests compare the two."""

from fieldmarts.functions.sql import finite, finite_columns, hours_between, z_score
from fieldmarts.plans.telemetry.sql import FINITE_TELEMETRY
from fieldmarts.schemas import PUMP_MEASURES

FINITE_READINGS = f"SELECT id, pump_id, well_id, ts, {finite_columns(*PUMP_MEASURES)} FROM pump_sensors"

FLAGGED_READINGS = f"""
SELECT *, coalesce(abs(vibration_z) > 2.5, false) AS is_anomaly
FROM (SELECT *, {z_score("vibration_mm_s")} AS vibration_z FROM ({FINITE_READINGS}))
"""

# Reading r was taken 0 to 48 hours before failure f of its pump.
PRECEDES_FAILURE = "r.pump_id = f.pump_id AND r.ts BETWEEN f.failure_ts - INTERVAL 48 HOURS AND f.failure_ts"

MART_FAILURES = f"""
SELECT r.*, f.failure_ts, {hours_between("r.ts", "f.failure_ts")} AS hours_to_failure
FROM ({FLAGGED_READINGS}) r LEFT JOIN pump_failures f ON f.pump_id = r.pump_id
"""

NEXT_FAILURE_LABELS = f"""
SELECT *, CAST(coalesce(hours_to_failure <= 48, false) AS BIGINT) AS failed_within_48h
FROM (SELECT r.id, r.pump_id, r.ts,
             first(failure_id ORDER BY failure_ts, failure_id) FILTER (failure_ts >= r.ts) AS next_failure_id,
             {hours_between("r.ts", "min(failure_ts) FILTER (failure_ts >= r.ts)")} AS hours_to_failure,
             {hours_between("max(failure_ts) FILTER (failure_ts < r.ts)", "r.ts")} AS hours_since_failure
      FROM pump_sensors r LEFT JOIN pump_failures f ON f.pump_id = r.pump_id GROUP BY r.id, r.pump_id, r.ts)
"""

PUMP_RELIABILITY = f"""
SELECT p.pump_id, (SELECT count(*) FROM pump_sensors r WHERE r.pump_id = p.pump_id) AS readings,
       count(DISTINCT failure_ts) AS failures, max(failure_ts) AS last_failure_ts,
       {hours_between("min(failure_ts)", "max(failure_ts)")} / nullif(count(DISTINCT failure_ts) - 1, 0) AS mtbf_hours,
       (SELECT c.failure_type FROM pump_failures c WHERE c.pump_id = p.pump_id AND c.failure_type IS NOT NULL
        GROUP BY 1 ORDER BY count(DISTINCT c.failure_ts) DESC, 1 LIMIT 1) AS main_cause
FROM (SELECT pump_id FROM pump_sensors UNION SELECT pump_id FROM pump_failures) p
LEFT JOIN pump_failures f ON f.pump_id = p.pump_id GROUP BY p.pump_id
"""

FAILURE_WARNING_LEAD = f"""
SELECT f.failure_id, f.pump_id, f.failure_ts, count(r.id) AS readings, count(r.id) FILTER (is_anomaly) AS alarms,
       min(r.ts) FILTER (is_anomaly) AS first_alarm_ts,
       {hours_between("min(r.ts) FILTER (is_anomaly)", "f.failure_ts")} AS lead_hours
FROM pump_failures f LEFT JOIN ({FLAGGED_READINGS}) r ON {PRECEDES_FAILURE} GROUP BY 1, 2, 3
"""

ALARM_THRESHOLD_SWEEP = f"""
WITH classified AS (
    SELECT coalesce(abs(vibration_z), 0) AS z,
           EXISTS (SELECT 1 FROM pump_failures f WHERE {PRECEDES_FAILURE}) AS is_positive
    FROM ({FLAGGED_READINGS}) r WHERE vibration_mm_s IS NOT NULL
)
SELECT *, true_alarms / nullif(true_alarms + false_alarms, 0) AS alarm_precision,
       true_alarms / nullif(true_alarms + missed, 0) AS alarm_recall
FROM (SELECT threshold,
             (SELECT count(*) FROM classified WHERE z > threshold AND is_positive) AS true_alarms,
             (SELECT count(*) FROM classified WHERE z > threshold AND NOT is_positive) AS false_alarms,
             (SELECT count(*) FROM classified WHERE z <= threshold AND is_positive) AS missed,
             (SELECT count(*) FROM classified WHERE z <= threshold AND NOT is_positive) AS quiet
      FROM (SELECT halves / 2 AS threshold FROM generate_series(2, 10) steps(halves)))
"""

PRE_FAILURE_PROFILE = f"""
SELECT failure_type, CAST(4 * floor({hours_between("r.ts", "f.failure_ts")} / 4) AS INTEGER) AS hours_before,
       count(*) AS pairs, count(DISTINCT failure_id) AS failures, avg(vibration_mm_s) AS avg_vibration,
       avg(temperature_c) AS avg_temperature, avg(current_a) AS avg_current, avg(rpm) AS avg_rpm
FROM pump_failures f JOIN ({FINITE_READINGS}) r ON {PRECEDES_FAILURE} GROUP BY 1, 2
"""

PUMP_BASELINE_ANOMALIES = """
SELECT id, pump_id, ts, vibration_mm_s, count(*) OVER week AS baseline_readings,
       avg(vibration_mm_s) OVER week AS baseline_mean,
       (vibration_mm_s - avg(vibration_mm_s) OVER week) / stddev_samp(vibration_mm_s) OVER week AS local_z
FROM pump_sensors WHERE isfinite(vibration_mm_s)
WINDOW week AS (PARTITION BY pump_id ORDER BY ts
                RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
QUALIFY baseline_readings >= 12 AND min(vibration_mm_s) OVER week < max(vibration_mm_s) OVER week
        AND abs(local_z) > 2.5
"""

LATEST_READINGS = f"""
SELECT pump_id, CAST(row_number() OVER (PARTITION BY pump_id ORDER BY ts, id) AS INTEGER) AS reading_number,
       id, ts, vibration_mm_s, temperature_c, is_anomaly
FROM (SELECT * FROM ({FLAGGED_READINGS})
      QUALIFY row_number() OVER (PARTITION BY pump_id ORDER BY ts DESC, id DESC) <= 10)
"""

PUMP_VIBRATION_SERIES = f"""
SELECT row_number() OVER (ORDER BY ts, id) AS point_number, id, pump_id, ts, vibration_mm_s FROM ({FINITE_READINGS})
WHERE pump_id = (SELECT pump_id FROM pump_sensors GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) ORDER BY point_number
"""

PUMP_COVERAGE = """
WITH slots AS (
    SELECT well_id, 'P-' || well_id AS pump_id,
           unnest(generate_series(TIMESTAMP '2025-03-01', TIMESTAMP '2025-03-31 20:00', INTERVAL 4 HOURS)) AS slot
    FROM wells WHERE status = 'active'
), heard AS (
    SELECT DISTINCT pump_id, time_bucket(INTERVAL 4 HOURS, ts) AS slot, true AS is_covered FROM pump_sensors
)
SELECT well_id, pump_id, count(is_covered) AS covered_slots, count(*) - count(is_covered) AS missing_slots,
       min(slot) FILTER (is_covered IS NULL) AS first_missing_slot
FROM slots LEFT JOIN heard USING (pump_id, slot) GROUP BY 1, 2
"""

PUMP_WELL_CONTEXT = f"""
WITH gauges AS (
    SELECT * FROM ({FINITE_TELEMETRY}) WHERE well_id IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY well_id, ts)
), matched AS (
    SELECT r.id, g.id AS telemetry_id, g.ts AS telemetry_ts, g.flow_rate_tpd, g.pressure_bar
    FROM pump_sensors r ASOF JOIN gauges g ON r.well_id = g.well_id AND r.ts >= g.ts
)
SELECT id, pump_id, well_id, ts, vibration_mm_s, telemetry_id, telemetry_ts, flow_rate_tpd, pressure_bar
FROM ({FINITE_READINGS}) LEFT JOIN matched USING (id)
"""

ADJUST_READINGS = f"""
SELECT r.id, r.pump_id, r.well_id, r.ts,
       r.vibration_mm_s + coalesce(sum({finite("vibration_offset")}), 0) AS vibration_mm_s,
       r.temperature_c + coalesce(sum({finite("temperature_offset")}), 0) AS temperature_c,
       r.current_a + coalesce(sum({finite("current_offset")}), 0) AS current_a,
       r.rpm, count(adjustment_id) AS adjustments
FROM ({FINITE_READINGS}) r
LEFT JOIN sensor_adjustments a ON a.well_id = r.well_id AND a.start_ts <= r.ts AND r.ts < a.end_ts
GROUP BY r.id, r.pump_id, r.well_id, r.ts, r.vibration_mm_s, r.temperature_c, r.current_a, r.rpm
"""

PUMP_REPAIR_TIMES = f"""
SELECT *, {hours_between("failure_ts", "restart_ts")} AS repair_hours
FROM (SELECT failure_id, f.pump_id, failure_type, failure_ts,
             CASE WHEN min(r.ts) <= failure_ts THEN min(r.ts) FILTER (r.ts > failure_ts) END AS restart_ts
      FROM pump_failures f LEFT JOIN ({FINITE_READINGS}) r ON r.pump_id = f.pump_id AND rpm > 0 GROUP BY 1, 2, 3, 4)
"""

PUMP_SURVIVAL = f"""
WITH spans AS (
    SELECT failure_ts, lead(failure_ts) OVER (PARTITION BY pump_id ORDER BY failure_ts) AS next_failure,
           (SELECT max(ts) FROM pump_sensors r WHERE r.pump_id = f.pump_id) AS last_reading
    FROM (SELECT DISTINCT pump_id, failure_ts FROM pump_failures) f
), days AS (
    SELECT CAST(floor({hours_between("failure_ts", "run_end")} / 24) AS INTEGER) AS run_days,
           count(next_failure) AS failures, count(*) - count(next_failure) AS censored
    FROM (SELECT *, coalesce(next_failure, last_reading) AS run_end FROM spans) WHERE run_end > failure_ts GROUP BY 1
)
SELECT run_days, at_risk, failures, censored, product(1 - failures / at_risk) OVER (ORDER BY run_days) AS survival
FROM (SELECT *, CAST(sum(failures + censored) OVER (ORDER BY run_days DESC) AS BIGINT) AS at_risk FROM days)
"""

PUMP_AVAILABILITY = """
WITH service AS (
    SELECT pump_id, well_id, epoch_us(greatest(installed_ts, TIMESTAMP '2025-01-01')) AS since,
           epoch_us(least(retired_ts, TIMESTAMP '2025-04-01')) AS till
    FROM pumps WHERE since < till
), clipped AS (
    SELECT pump_id, greatest(epoch_us(started_ts), since) AS low, least(epoch_us(finished_ts), till) AS high
    FROM pump_repairs JOIN service USING (pump_id) WHERE started_ts < finished_ts AND low < high
), merged AS (
    SELECT pump_id, count(*) FILTER (coalesce(low > reach, true)) AS stops,
           sum(greatest(high - greatest(low, reach), 0)) AS lost
    FROM (SELECT *, max(high) OVER (PARTITION BY pump_id ORDER BY low ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
          AS reach FROM clipped)
    GROUP BY pump_id
)
SELECT pump_id, well_id, (till - since) / 36e8 AS service_hours, coalesce(stops, 0) AS stoppages,
       coalesce(lost, 0) / 36e8 AS repair_hours, 1 - repair_hours / service_hours AS availability
FROM service LEFT JOIN merged USING (pump_id)
"""
