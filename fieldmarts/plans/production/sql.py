"""The production jobs' results in DuckDB SQL, written for clarity; the tests compare the two."""

from fieldmarts.functions.sql import finite, finite_columns, z_score


def _z_scored_sql(table: str) -> str:
    return f"""
    SELECT *, {z_score("oil_tons")} AS oil_z
    FROM (SELECT id, well_id, prod_date,
                 coalesce({finite("oil_tons")}, 0) AS oil_tons,
                 coalesce({finite("water_tons")}, 0) AS water_tons,
                 coalesce({finite("gas_m3")}, 0) AS gas_m3,
                 {finite("given.oil_tons")} IS NULL AS oil_was_missing
          FROM {table} given)
    """


def _cleaned_sql(table: str) -> str:
    return (
        f"SELECT * FROM ({_z_scored_sql(table)}) WHERE oil_z IS NULL OR abs(oil_z) <= 3"
    )


def _daily_totals_sql(table: str) -> str:
    return f"""
    SELECT prod_date, sum(oil_tons) AS total_oil_tons, sum(water_tons) AS total_water_tons
    FROM ({_cleaned_sql(table)}) GROUP BY prod_date
    """


MART_PRODUCTION = _daily_totals_sql("production")

PRODUCTION_TREND = f"""
SELECT row_number() OVER (ORDER BY prod_date) AS day_number, * FROM ({MART_PRODUCTION}) ORDER BY prod_date
"""

PRODUCTION_PREVIEW = f"SELECT * FROM ({MART_PRODUCTION}) ORDER BY prod_date LIMIT 5"

PRODUCTION_OUTLIERS = f"""
SELECT id, well_id, prod_date, oil_tons, water_tons, oil_z, oil_was_missing
FROM ({_z_scored_sql("production")}) WHERE abs(oil_z) > 3
"""

FIELD_PRODUCTION_ROLLUP = f"""
SELECT CASE grouping(field_name, month_start) WHEN 0 THEN 'field_month' WHEN 1 THEN 'field' ELSE 'total' END AS grain,
       field_name, month_start, count(DISTINCT well_id) AS well_count,
       sum(oil_tons) AS oil_tons, sum(water_tons) AS water_tons, sum(gas_m3) AS gas_m3,
       sum(water_tons) / nullif(sum(oil_tons) + sum(water_tons), 0) AS water_cut
FROM (SELECT *, CAST(date_trunc('month', prod_date) AS DATE) AS month_start
      FROM ({_cleaned_sql("production")}) LEFT JOIN wells USING (well_id))
GROUP BY ROLLUP (field_name, month_start)
"""

WELL_ROLLING_PRODUCTION = f"""
SELECT *, avg(oil_tons) OVER week AS avg_7d_tons, CAST(count(*) OVER week AS INTEGER) AS days_in_window,
       sum(oil_tons) OVER (PARTITION BY well_id ORDER BY prod_date) AS cumulative_tons
FROM (SELECT well_id, prod_date, sum(oil_tons) AS oil_tons
      FROM ({_cleaned_sql("production")}) WHERE well_id IS NOT NULL GROUP BY well_id, prod_date)
WINDOW week AS (PARTITION BY well_id ORDER BY prod_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

WELL_DECLINE_RATES = f"""
SELECT well_id, count(*) AS points, min(prod_date) AS first_date,
       exp(regr_intercept(ln(oil_tons), age)) AS initial_tons, -regr_slope(ln(oil_tons), age) AS daily_decline
FROM (SELECT *, prod_date - min(prod_date) OVER (PARTITION BY well_id) AS age
      FROM ({_cleaned_sql("production")}) WHERE well_id IS NOT NULL AND oil_tons > 0)
GROUP BY well_id HAVING count(DISTINCT prod_date) >= 2
"""

PRODUCTION_METER_RECONCILIATION = f"""
WITH reports AS (
    SELECT well_id, prod_date AS flow_date, sum({finite("oil_tons")}) AS reported_tons, true AS reported
    FROM production WHERE well_id IS NOT NULL GROUP BY 1, 2
), meters AS (
    SELECT well_id, CAST(ts AS DATE) AS flow_date, avg({finite("flow_rate_tpd")}) AS metered_tpd, true AS metered
    FROM telemetry WHERE well_id IS NOT NULL GROUP BY 1, 2
)
SELECT well_id, flow_date, reported_tons, metered_tpd, reported_tons / nullif(metered_tpd, 0) AS report_ratio,
       CASE WHEN reported AND metered THEN 'both' WHEN reported THEN 'report_only' ELSE 'meter_only' END AS coverage
FROM reports FULL JOIN meters USING (well_id, flow_date)
"""

DERIVE_TARGETS = """
SELECT id AS production_id, well_id, prod_date AS target_date, oil_tons * 1.02e0 AS daily_flow_tpd
FROM production WHERE prod_date >= DATE '2025-02-01' AND isfinite(oil_tons)
"""

_AMOUNTS = finite_columns("oil_tons", "water_tons", "gas_m3")

PRODUCTION_UPSERT = f"""
WITH winners AS (
    SELECT * FROM production_inbox WHERE prod_date IS NOT NULL AND well_id IN (SELECT well_id FROM wells)
    QUALIFY row_number() OVER (PARTITION BY well_id, prod_date ORDER BY received_at DESC, report_id DESC) = 1
)
SELECT id, well_id, prod_date, {_AMOUNTS}, report_id,
       CASE WHEN id IS NULL THEN 'inserted' ELSE 'updated' END AS merge_action
FROM winners LEFT JOIN (SELECT id, well_id, prod_date FROM production) USING (well_id, prod_date)
UNION ALL
SELECT id, well_id, prod_date, {_AMOUNTS}, NULL, 'kept' FROM production p
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.well_id = p.well_id AND w.prod_date = p.prod_date)
"""

LAKE_DAY_REFRESH = f"""
SELECT prod_date AS partition_date, count(*) AS row_count, coalesce(sum(oil_tons), 0) AS total_oil_tons,
       count(report_id) > 0 AS rewritten
FROM ({PRODUCTION_UPSERT}) GROUP BY prod_date
"""

MART_PRODUCTION_RESTATEMENT = f"""
SELECT prod_date, earlier.total_oil_tons AS old_oil_tons, earlier.total_water_tons AS old_water_tons,
       later.total_oil_tons AS new_oil_tons, later.total_water_tons AS new_water_tons
FROM ({MART_PRODUCTION}) earlier FULL JOIN ({_daily_totals_sql(f"({PRODUCTION_UPSERT})")}) later USING (prod_date)
"""
