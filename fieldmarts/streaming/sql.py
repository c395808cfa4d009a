"""DuckDB reference queries that the tests compare with each stream's output after all input is processed."""

from fieldmarts.functions.sql import hours_between, percent_of_day
from fieldmarts.plans.logistics.sql import MART_LOGISTICS
from fieldmarts.plans.production.sql import PRODUCTION_UPSERT
from fieldmarts.plans.pumps.sql import (
    FINITE_READINGS,
    FLAGGED_READINGS,
    PRECEDES_FAILURE,
)
from fieldmarts.plans.telemetry.sql import FINITE_TELEMETRY

STREAM_LOGISTICS_MART = MART_LOGISTICS

STREAM_DAILY_TELEMETRY = f"""
SELECT well_id, CAST(ts AS DATE) AS feature_date, count(*) AS readings, avg(flow_rate_tpd) AS avg_flow,
       avg(pressure_bar) AS avg_pressure, avg(temperature_c) AS avg_temperature, avg(power_kw) AS avg_power,
       CAST(coalesce(sum(downtime_min), 0) AS BIGINT) AS downtime_min,
       {percent_of_day("coalesce(sum(downtime_min), 0)")} AS downtime_pct
FROM ({FINITE_TELEMETRY}) WHERE well_id IS NOT NULL GROUP BY 1, 2
"""

STREAM_PRODUCTION_TOTALS = f"""
SELECT prod_date, count(*) AS row_count, count(report_id) AS reported_rows,
       coalesce(sum(oil_tons), 0) AS total_oil_tons, coalesce(sum(water_tons), 0) AS total_water_tons
FROM ({PRODUCTION_UPSERT}) GROUP BY prod_date
"""

STREAM_VIBRATION_ALERTS = f"""
SELECT id, pump_id, well_id, ts, vibration_mm_s, vibration_z, field_name
FROM ({FLAGGED_READINGS}) LEFT JOIN wells USING (well_id) WHERE is_anomaly
"""

STREAM_ALERT_EPISODES = f"""
WITH alarms AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY pump_id ORDER BY ts, id) + INTERVAL 6 HOURS, true) AS is_start
    FROM ({FLAGGED_READINGS}) WHERE is_anomaly
)
SELECT pump_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS alarms, max(vibration_mm_s) AS peak_vibration
FROM (SELECT *, count_if(is_start) OVER (PARTITION BY pump_id ORDER BY ts, id) AS episode FROM alarms)
GROUP BY pump_id, episode
"""

STREAM_PUMP_STATE = f"""
SELECT pump_id, id AS last_id, ts AS last_ts, vibration_mm_s, temperature_c, current_a, rpm,
       count(*) OVER (PARTITION BY pump_id) AS readings, ts < max(ts) OVER () - INTERVAL 4 HOURS AS is_silent
FROM ({FINITE_READINGS}) QUALIFY row_number() OVER (PARTITION BY pump_id ORDER BY ts DESC, id DESC) = 1
"""

STREAM_FAILURE_PRECURSORS = f"""
SELECT failure_id, r.id AS reading_id, r.pump_id, failure_ts, ts,
       {hours_between("ts", "failure_ts")} AS hours_to_failure, vibration_mm_s, temperature_c, current_a, rpm
FROM pump_failures f JOIN ({FINITE_READINGS}) r ON {PRECEDES_FAILURE}
"""
