"""The well jobs' results in DuckDB SQL, written for clarity; the tests compare the two."""

from fieldmarts.functions.sql import finite_columns, percent_of_day
from fieldmarts.plans.production.sql import PRODUCTION_OUTLIERS
from fieldmarts.plans.telemetry.sql import CLEAN_TELEMETRY


def _stable_mean_sql(column: str) -> str:
    return f"CASE WHEN min({column}) = max({column}) THEN min({column}) ELSE avg({column}) END"


def _bin_sql(column: str) -> str:
    low = f"min({column}) OVER ()"
    high = f"max({column}) OVER ()"
    return f"CAST(least(coalesce(floor(10 * ({column} - {low}) / nullif({high} - {low}, 0)), 0) + 1, 10) AS INTEGER)"


def _bin_lower_edge_sql(column: str) -> str:
    low = f"min({column}) OVER ()"
    high = f"max({column}) OVER ()"
    return f"{low} + ({_bin_sql(column)} - 1) * ({high} - {low}) / 10"


DAILY_TELEMETRY = f"""
SELECT well_id, CAST(ts AS DATE) AS feature_date, {_stable_mean_sql("flow_rate_tpd")} AS avg_flow,
       avg(pressure_bar) AS avg_pressure, avg(temperature_c) AS avg_temperature, avg(power_kw) AS avg_power,
       CAST(sum(downtime_min) AS BIGINT) AS downtime_min, {percent_of_day("sum(downtime_min)")} AS downtime_pct
FROM ({CLEAN_TELEMETRY}) WHERE well_id IS NOT NULL GROUP BY 1, 2
"""

MART_WELL_KPI = f"""
SELECT *, CASE WHEN avg_flow_tpd IS NOT NULL THEN rank() OVER (ORDER BY avg_flow_tpd DESC NULLS LAST)
                   + (count(*) OVER (PARTITION BY avg_flow_tpd) - 1) / 2 END AS rank_flow
FROM (SELECT well_id, {_stable_mean_sql("avg_flow")} AS avg_flow_tpd, avg(avg_pressure) AS avg_pressure_bar,
             avg(avg_temperature) AS avg_temperature_c, avg(downtime_pct) AS downtime_pct
      FROM ({DAILY_TELEMETRY}) GROUP BY well_id)
"""

MART_ML_DATASET = f"""
SELECT d.*, t.id, t.target_date, {finite_columns("daily_flow_tpd")}
FROM ({DAILY_TELEMETRY}) d JOIN well_targets t ON t.well_id = d.well_id AND t.target_date = d.feature_date
"""

WELL_LEADERBOARD = f"""
SELECT row_number() OVER (ORDER BY avg_flow_tpd DESC NULLS LAST, well_id) AS place, *
FROM ({MART_WELL_KPI}) ORDER BY place
"""

TOP_WELLS = f"SELECT place, well_id, avg_flow_tpd FROM ({WELL_LEADERBOARD}) WHERE place <= 10 ORDER BY place"

BEST_WORST_WELL = f"""
SELECT arg_min(well_id, place) AS best_well_id, arg_min(avg_flow_tpd, place) AS best_flow_tpd,
       arg_max(well_id, place) AS worst_well_id, arg_max(avg_flow_tpd, place) AS worst_flow_tpd
FROM ({WELL_LEADERBOARD}) WHERE avg_flow_tpd IS NOT NULL
"""

PRESSURE_FLOW_HEATMAP = f"""
SELECT *, count(*) AS well_days
FROM (SELECT {_bin_sql("avg_pressure")} AS pressure_bin, {_bin_sql("avg_flow")} AS flow_bin,
             {_bin_lower_edge_sql("avg_pressure")} AS pressure_from, {_bin_lower_edge_sql("avg_flow")} AS flow_from
      FROM ({MART_ML_DATASET}) WHERE avg_pressure IS NOT NULL AND avg_flow IS NOT NULL)
GROUP BY ALL
"""

WELL_DAILY_CYCLE = f"""
SELECT well_id, count(*) AS readings, avg(flow_rate_tpd) AS mean_flow,
       round(2 * sqrt(pow(avg(swing * sin(angle)), 2) + pow(avg(swing * cos(angle)), 2)), 2) AS amplitude_tpd
FROM (SELECT well_id, flow_rate_tpd, 2 * pi() * hour(ts) / 24 AS angle,
             flow_rate_tpd - avg(flow_rate_tpd) OVER (PARTITION BY well_id) AS swing
      FROM ({CLEAN_TELEMETRY}) WHERE well_id IS NOT NULL)
GROUP BY well_id
"""

WELL_PAD_CLUSTERS = """
WITH RECURSIVE located AS (
    SELECT well_id, radians(latitude) AS phi, radians(longitude) AS lam
    FROM wells WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), neighbours AS MATERIALIZED (
    SELECT a.well_id, b.well_id AS neighbour
    FROM located a JOIN located b ON b.phi BETWEEN a.phi - 1e-4 AND a.phi + 1e-4
    WHERE pow(sin((a.phi - b.phi) / 2), 2) + cos(a.phi) * cos(b.phi) * pow(sin((a.lam - b.lam) / 2), 2)
          <= pow(sin(0.5 / 6371 / 2), 2)
), reached AS (
    SELECT well_id, well_id AS member FROM wells
    UNION
    SELECT r.well_id, n.neighbour FROM reached r JOIN neighbours n ON n.well_id = r.member
), oil AS (
    SELECT well_id AS member, sum(oil_tons) AS tons FROM production WHERE isfinite(oil_tons) GROUP BY 1
)
SELECT well_id, min(member) AS pad_id, count(*) AS pad_wells, coalesce(sum(tons), 0) AS pad_oil_tons
FROM reached LEFT JOIN oil USING (member) GROUP BY well_id
"""

DEFERRED_PRODUCTION = f"""
WITH hourly AS (
    SELECT t.well_id, least(greatest(max(t.downtime_min), 0), 60) AS minutes, avg(c.flow_rate_tpd) AS flow
    FROM telemetry t LEFT JOIN ({CLEAN_TELEMETRY}) c USING (id)
    WHERE t.well_id IS NOT NULL GROUP BY t.well_id, date_trunc('hour', t.ts)
), stopped AS (
    SELECT well_id, sum(minutes) AS lost, avg(flow) FILTER (minutes = 0) AS metered FROM hourly GROUP BY well_id
), producing AS (
    SELECT well_id, avg(oil_tons) AS reported FROM production ANTI JOIN ({PRODUCTION_OUTLIERS}) o USING (id)
    WHERE isfinite(oil_tons) AND oil_tons > 0 GROUP BY well_id
)
SELECT well_id, lost / 60 AS downtime_hours, coalesce(metered, reported, fleet) AS running_flow_tpd,
       running_flow_tpd * lost / 1440 AS deferred_tons,
       CASE WHEN metered IS NOT NULL THEN 'metered' WHEN reported IS NOT NULL THEN 'reported'
            WHEN fleet IS NOT NULL THEN 'fleet' END AS rate_source
FROM (SELECT *, avg(metered) OVER () AS fleet FROM stopped) LEFT JOIN producing USING (well_id)
"""
