"""The publishing jobs' results in DuckDB SQL, written for clarity; the tests compare the two."""

from fieldmarts.functions.sql import union_all
from fieldmarts.plans.logistics.sql import MART_LOGISTICS
from fieldmarts.plans.production.sql import (
    MART_PRODUCTION,
    PRODUCTION_PREVIEW,
    PRODUCTION_TREND,
)
from fieldmarts.plans.publishing.analyst import WELL_PERFORMANCE_BY_FIELD
from fieldmarts.plans.pumps.sql import MART_FAILURES
from fieldmarts.plans.telemetry.sql import FINITE_TELEMETRY
from fieldmarts.plans.wells.sql import (
    BEST_WORST_WELL,
    MART_ML_DATASET,
    MART_WELL_KPI,
    PRESSURE_FLOW_HEATMAP,
    TOP_WELLS,
    WELL_LEADERBOARD,
)
from fieldmarts.schemas import RAW_TABLES

MART_STATEMENTS = {
    "mart_production": MART_PRODUCTION,
    "mart_well_kpi": MART_WELL_KPI,
    "mart_ml_dataset": MART_ML_DATASET,
    "mart_logistics": MART_LOGISTICS,
    "mart_failures": MART_FAILURES,
}

_REFRESH_OUTPUTS = {
    "lake": {table.name: f"FROM {table.name}" for table in RAW_TABLES},
    "mart": {
        **MART_STATEMENTS,
        "mart_flow_predictions": f"""
            FROM ({MART_ML_DATASET}) WHERE avg_pressure + avg_temperature + avg_power IS NOT NULL
        """,
        "mart_failure_predictions": f"""
            FROM ({MART_FAILURES}) WHERE vibration_mm_s + temperature_c + current_a + rpm IS NOT NULL
        """,
        "mart_logistics_predictions": "FROM deliveries",
    },
    "model": dict.fromkeys(
        [
            "flow_random_forest",
            "flow_linear_regression",
            "failure_risk",
            "isolation_forest",
            "logistics_delay",
        ],
        "SELECT 1",
    ),
    "report": {"metrics": "SELECT 1"},
}

LAKE_EXPORT = union_all(f"""
    SELECT '{table.name}' AS table_name, CAST({table.time_column or "NULL"} AS DATE) AS partition_date,
           count(*) AS row_count
    FROM {table.name} {"GROUP BY 2" if table.time_column else ""}
    """ for table in RAW_TABLES)

# Both for a lake that doesn't exist yet.
LAKE_AUDIT = f"""
SELECT table_name, partition_date, row_count AS source_rows, 0::BIGINT AS lake_rows, 'absent' AS status
FROM ({LAKE_EXPORT}) WHERE row_count > 0
"""
LAKE_RESYNC = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, CAST({table.time_column or "NULL"} AS DATE) AS partition_date,
        CAST({table.key} AS VARCHAR) AS key_value, 'inserted' AS change_type, 0::BIGINT AS rows_before
    FROM {table.name}"""
    for table in RAW_TABLES
)

LAKE_RANGE_READ = f"""
SELECT * FROM ({FINITE_TELEMETRY})
QUALIFY ts >= max(ts) OVER () - INTERVAL 168 HOURS AND ts < max(ts) OVER () AND (downtime_min > 0 OR flow_rate_tpd = 0)
"""

BUILD_MARTS = union_all(f"""
    SELECT '{name}' AS mart_name, (SELECT count(*) FROM ({statement})) AS row_count,
           string_agg(column_name, ',' ORDER BY column_name) AS column_names
    FROM (DESCRIBE {statement})
    """ for name, statement in MART_STATEMENTS.items())

FULL_REFRESH = union_all(
    f"SELECT '{kind}' AS output_kind, '{name}' AS output_name, count(*) AS row_count FROM ({statement})"
    for kind, outputs in _REFRESH_OUTPUTS.items()
    for name, statement in outputs.items()
)

DATABASE_MART_PUBLISH = MART_LOGISTICS

SQL_OVER_MARTS = f"WITH mart_well_kpi AS ({MART_WELL_KPI}) {WELL_PERFORMANCE_BY_FIELD}"

# Each dashboard dataset's statement and row key.
_DASHBOARDS = {
    "production_trend": (PRODUCTION_TREND, "prod_date"),
    "production_preview": (PRODUCTION_PREVIEW, "prod_date"),
    "well_leaderboard": (WELL_LEADERBOARD, "well_id"),
    "top_wells": (TOP_WELLS, "well_id"),
    "pressure_flow_heatmap": (PRESSURE_FLOW_HEATMAP, "pressure_bin || '|' || flow_bin"),
}
DASHBOARD_REFRESH = f"""
SELECT 'best_worst_well' AS dataset, unnest([best_well_id, worst_well_id]) AS row_key,
       unnest(['best_flow_tpd', 'worst_flow_tpd']) AS column_name, unnest([best_flow_tpd, worst_flow_tpd]) AS cell_value
FROM ({BEST_WORST_WELL})
""" + "".join(
    f"""UNION ALL SELECT '{name}', * FROM (
        SELECT CAST({key} AS VARCHAR) AS row_key, COLUMNS(lambda c: c NOT SIMILAR TO '.*_(id|date)')::DOUBLE
        FROM ({statement})
    ) UNPIVOT INCLUDE NULLS (cell_value FOR column_name IN (COLUMNS(* EXCLUDE (row_key))))
    """ for name, (statement, key) in _DASHBOARDS.items()
)
