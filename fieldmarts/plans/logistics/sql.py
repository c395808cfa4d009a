"""The logistics jobs' results in DuckDB SQL, written for clarity; the tests compare the two."""

from fieldmarts.functions.sql import finite_columns
from fieldmarts.schemas import DELIVERY_MEASURES

_TRIPS = f"""
SELECT *, cost_usd / nullif(distance_km, 0) AS cost_per_km
FROM (SELECT delivery_id, route_id, driver_id, delivery_date, weather, {finite_columns(*DELIVERY_MEASURES)}
      FROM deliveries)
"""

MART_LOGISTICS = f"""
SELECT driver_id, weather, count(*) AS deliveries_count, avg(delay_hours) AS avg_delay_hours,
       avg(cost_per_km) AS avg_cost_per_km, coalesce(sum(volume_m3), 0) AS total_volume_m3
FROM ({_TRIPS}) WHERE weather IS NOT NULL GROUP BY driver_id, weather
"""

DRIVER_KPI = f"""
SELECT driver_id, CAST(sum(m.deliveries_count) AS BIGINT) AS deliveries_count,
       weighted_avg(m.avg_delay_hours, m.deliveries_count) AS avg_delay_hours,
       weighted_avg(m.avg_cost_per_km, m.deliveries_count) AS avg_cost_per_km, sum(total_volume_m3) AS total_volume_m3
FROM ({MART_LOGISTICS}) m GROUP BY driver_id
"""

WEATHER_IMPACT = f"""
SELECT weather, avg(delay_hours) AS avg_delay, avg(cost_per_km) AS cost_per_km FROM ({_TRIPS}) GROUP BY weather
"""

COST_VS_DISTANCE = (
    f"SELECT delivery_id, distance_km, cost_usd, cost_per_km FROM ({_TRIPS})"
)

ROUTE_KPI = f"""
SELECT route_id, count(*) AS deliveries_count, count(DISTINCT driver_id) AS drivers,
       avg(CAST(delay_hours > 0 AS INTEGER)) AS late_share, quantile_cont(delay_hours, 0.5) AS median_delay,
       quantile_cont(delay_hours, 0.9) AS p90_delay, avg(cost_per_km) AS avg_cost_per_km
FROM ({_TRIPS}) GROUP BY route_id
"""

DELIVERY_INBOX_LOAD = f"""
WITH trips AS (
    SELECT DISTINCT delivery_id, route_id, driver_id, delivery_date,
                    {finite_columns("distance_km", "volume_m3", "cost_usd")}, weather
    FROM delivery_inbox
), checked AS (
    SELECT *, CASE WHEN delivery_id IS NULL OR route_id IS NULL OR driver_id IS NULL OR delivery_date IS NULL
                       THEN 'missing_value'
                   WHEN greatest(length(route_id), length(driver_id), length(weather)) > 32 THEN 'too_long'
                   WHEN delivery_id IN (SELECT delivery_id FROM deliveries) THEN 'id_taken' END AS fault
    FROM trips
), classified AS (
    SELECT *, coalesce(fault, if(count(*) OVER (PARTITION BY delivery_id, fault) > 1, 'conflict', 'loaded')) AS outcome
    FROM checked
)
SELECT delivery_id, route_id, driver_id, delivery_date, distance_km, volume_m3, cost_usd,
       CASE WHEN outcome = 'loaded' THEN 0e0 END AS delay_hours, weather, outcome
FROM classified
"""

# What `approx_fleet_counts` estimates.
EXACT_FLEET_COUNTS = """
SELECT CASE grouping(month_start, delivery_date) WHEN 0 THEN 'day' WHEN 1 THEN 'month' ELSE 'total' END AS grain,
       coalesce(delivery_date, month_start) AS period_start, count(*) AS deliveries_count,
       count(DISTINCT driver_id) AS drivers, count(DISTINCT route_id) AS routes,
       count(DISTINCT (driver_id, route_id)) AS pairings
FROM (SELECT *, CAST(date_trunc('month', delivery_date) AS DATE) AS month_start FROM deliveries)
GROUP BY ROLLUP (month_start, delivery_date)
"""

DUPLICATE_DELIVERIES = f"""
SELECT min(delivery_id) AS first_id, max(delivery_id) AS last_id, route_id, driver_id, delivery_date,
       count(*) AS copies, (count(*) - 1) * cost_usd AS excess_cost_usd
FROM ({_TRIPS}) GROUP BY route_id, driver_id, delivery_date, weather, {", ".join(DELIVERY_MEASURES)}
HAVING count(*) > 1
"""
