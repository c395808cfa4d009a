"""The telemetry jobs' results in DuckDB SQL, written for clarity; the tests compare the two."""

from fieldmarts.functions.sql import finite, finite_columns, hours_between, z_score
from fieldmarts.schemas import GAUGE_MEASURES

FINITE_TELEMETRY = f"SELECT id, well_id, ts, {finite_columns(*GAUGE_MEASURES)}, downtime_min FROM telemetry"

_FILLED = ", ".join(
    f"coalesce({name}, (SELECT median({name}) FROM given)) AS {name}"
    for name in GAUGE_MEASURES
)
_FILL_COUNT = " + ".join(
    f"CAST(g.{name} IS NULL AND (SELECT count({name}) FROM given) > 0 AS INTEGER)"
    for name in GAUGE_MEASURES
)

CLEAN_TELEMETRY = f"""
WITH given AS ({FINITE_TELEMETRY}), filled AS (
    SELECT id, well_id, ts, {_FILLED}, coalesce(downtime_min, 0) AS downtime_min,
           {_FILL_COUNT} + CAST(g.downtime_min IS NULL AS INTEGER) AS filled_values
    FROM given g
)
SELECT * FROM filled QUALIFY coalesce(abs({z_score("flow_rate_tpd")}) <= 3, true)
"""

DROP_RESENT_READINGS = f"""
SELECT *, count(*) OVER reading AS versions FROM ({FINITE_TELEMETRY})
WINDOW reading AS (PARTITION BY well_id, ts, CASE WHEN well_id IS NULL THEN id END)
QUALIFY id = max(id) OVER reading
"""

TELEMETRY_HOURLY_GRID = f"""
WITH grid AS (
    SELECT well_id,
           unnest(generate_series(TIMESTAMP '2025-03-18', TIMESTAMP '2025-03-31 23:00', INTERVAL 1 HOUR)) AS hour_start
    FROM wells WHERE status = 'active'
), hourly AS (
    SELECT g.well_id, hour_start, count(t.id) AS readings, avg({finite("flow_rate_tpd")}) AS avg_flow
    FROM grid g LEFT JOIN telemetry t ON t.well_id = g.well_id AND date_trunc('hour', t.ts) = hour_start
    GROUP BY 1, 2
)
SELECT *, last_value(avg_flow IGNORE NULLS) OVER (PARTITION BY well_id ORDER BY hour_start) AS carried_flow FROM hourly
"""

DOWNTIME_EPISODES = """
WITH down AS (
    SELECT well_id, date_trunc('hour', ts) AS hour_start, max(downtime_min) AS minutes
    FROM telemetry WHERE well_id IS NOT NULL AND downtime_min > 0 GROUP BY 1, 2
), starts AS (
    SELECT *, lag(hour_start) OVER (PARTITION BY well_id ORDER BY hour_start)
              IS DISTINCT FROM hour_start - INTERVAL 1 HOUR AS is_start
    FROM down
)
SELECT well_id, min(hour_start) AS first_hour, max(hour_start) AS last_hour, count(*) AS down_hours,
       CAST(sum(minutes) AS BIGINT) AS downtime_min
FROM (SELECT *, count_if(is_start) OVER (PARTITION BY well_id ORDER BY hour_start) AS episode FROM starts)
GROUP BY well_id, episode
"""

TELEMETRY_GAPS = f"""
SELECT *, {hours_between("gap_start", "gap_end")} AS gap_hours
FROM (SELECT well_id, lag(ts) OVER (PARTITION BY well_id ORDER BY ts) AS gap_start, ts AS gap_end
      FROM telemetry WHERE well_id IS NOT NULL)
WHERE gap_end > gap_start + INTERVAL 1 HOUR
"""

_GAUGE_VALUES = f"""
SELECT well_id, CAST(ts AS DATE) AS reading_date, column_name, x
FROM ({FINITE_TELEMETRY}) UNPIVOT INCLUDE NULLS (x FOR column_name IN ({", ".join(GAUGE_MEASURES)}))
"""

GAUGE_FAULTS = f"""
WITH days AS (
    SELECT well_id, column_name, reading_date, count(*) AS readings,
           CASE WHEN count(*) >= 12 AND count(x) = 0 THEN 'dead'
                WHEN count(x) >= 12 AND count(DISTINCT x) = 1 AND max(x) <> 0 THEN 'stuck' END AS fault
    FROM ({_GAUGE_VALUES}) WHERE well_id IS NOT NULL GROUP BY 1, 2, 3
), runs AS (
    SELECT *, reading_date - CAST(row_number() OVER gauge AS INTEGER) AS run FROM days WHERE fault IS NOT NULL
    WINDOW gauge AS (PARTITION BY well_id, column_name, fault ORDER BY reading_date)
)
SELECT well_id, column_name, fault, min(reading_date) AS first_date, max(reading_date) AS last_date,
       CAST(sum(readings) AS BIGINT) AS readings
FROM runs GROUP BY well_id, column_name, fault, run
"""

TELEMETRY_DRIFT = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY column_name ORDER BY x) - 1 AS below,
           count(*) OVER (PARTITION BY column_name) AS n
    FROM ({_GAUGE_VALUES}) WHERE x IS NOT NULL
), binned AS (
    SELECT *, len([k FOR k IN range(1, 10) IF (n - 1) * k // 10 < below]) AS own_bin, unnest(range(10)) AS bin
    FROM ranked
), shares AS (
    SELECT reading_date, column_name, count(*) AS value_count,
           (count_if(own_bin = bin) + 0.5) / (count(*) + 5) AS today,
           (sum(count_if(own_bin = bin)) OVER (PARTITION BY column_name, bin) + 0.5) / (max(n) + 5) AS usual
    FROM binned GROUP BY reading_date, column_name, bin
)
SELECT reading_date, column_name, value_count, sum((today - usual) * ln(today / usual)) AS stability_index
FROM shares GROUP BY 1, 2, 3
"""
