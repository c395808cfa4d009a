"""Run ad hoc SQL queries against the raw tables and marts."""

from __future__ import annotations

import logging
from contextlib import ExitStack

from pyspark.errors import AnalysisException
from pyspark.logger import PySparkLogger
from pyspark.sql import DataFrame, SparkSession

from fieldmarts.ml.delay import mart_logistics_predictions
from fieldmarts.ml.failure import mart_failure_predictions
from fieldmarts.ml.flow import mart_flow_predictions
from fieldmarts.plans.logistics.kpis import mart_logistics
from fieldmarts.plans.production.totals import mart_production
from fieldmarts.plans.pumps.failures import mart_failures
from fieldmarts.plans.wells.performance import mart_ml_dataset, mart_well_kpi
from fieldmarts.schemas import RAW_TABLES, Table
from fieldmarts.sources.catalog import passing_view
from fieldmarts.sources.lake import Lake
from fieldmarts.sources.scratch import new_scratch_folder
from fieldmarts.sources.tables import ParquetFolder, Source, open_source, read_table
from fieldmarts.sources.workspace import Target, Workspace

WELL_PERFORMANCE_BY_FIELD = """
SELECT w.field_name, w.status,
       count(*) AS well_count,
       count(k.well_id) AS ranked_wells,
       avg(k.avg_flow_tpd) AS avg_flow_tpd,
       avg(k.downtime_pct) AS downtime_pct,
       min(k.rank_flow) AS best_rank
FROM wells w LEFT JOIN mart_well_kpi k ON k.well_id = w.well_id
GROUP BY w.field_name, w.status
"""

# Each job is named after the mart it publishes.
MART_JOBS = (
    mart_production,
    mart_well_kpi,
    mart_ml_dataset,
    mart_logistics,
    mart_failures,
    mart_flow_predictions,
    mart_failure_predictions,
    mart_logistics_predictions,
)

_TABLE_NOT_FOUND_ERROR = "TABLE_OR_VIEW_NOT_FOUND"
_RAW_TABLES_BY_NAME = {table.name: table for table in RAW_TABLES}
_MART_JOBS_BY_NAME = {job.__name__: job for job in MART_JOBS}

# Maps each identifier Spark may report as not found, qualified or unqualified, to its (namespace, name).
_TABLES_BY_IDENTIFIER = {
    ".".join(f"`{part}`" for part in (namespace, name) if part): (namespace, name)
    for schema, names in (("raw", _RAW_TABLES_BY_NAME), ("marts", _MART_JOBS_BY_NAME))
    for name in names
    for namespace in (None, schema)
}


def sql_over_marts(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    sql: str = WELL_PERFORMANCE_BY_FIELD,
) -> DataFrame:
    """Run a SQL query against raw tables and marts. Defaults to well performance by field and status.

    Table names may be unqualified or schema-qualified as in the database, such as `raw.wells` and
    `marts.mart_logistics`. The query is passed to Spark unchanged. Each unresolved table is registered as a view
    until analysis completes, and a mart missing from the target is published first. Names already registered
    in the session, for example by `raw_tables_load`, take precedence.
    """
    workspace = Workspace(spark, target)
    unregistered = dict(_TABLES_BY_IDENTIFIER)
    with ExitStack() as stack:
        spark_log = PySparkLogger.getLogger("SQLQueryContextLogger")
        spark_log.addFilter(_is_unexpected)
        stack.callback(spark_log.removeFilter, _is_unexpected)
        while True:
            try:
                return spark.sql(sql)
            except AnalysisException as error:
                is_missing = error.getCondition() == _TABLE_NOT_FOUND_ERROR
                identifier = (
                    is_missing and error.getMessageParameters()["relationName"].lower()
                )
                if identifier not in unregistered:
                    raise
            _register_view(
                spark, source, workspace, *unregistered.pop(identifier), stack
            )


def _register_view(
    spark: SparkSession,
    source: Source,
    workspace: Workspace,
    namespace: str | None,
    name: str,
    stack: ExitStack,
) -> None:
    if name in _MART_JOBS_BY_NAME and name not in workspace.marts.snapshot():
        _MART_JOBS_BY_NAME[name](spark, source, workspace.root)
    marts = workspace.marts.snapshot()
    df = (
        marts.read(name)
        if name in _MART_JOBS_BY_NAME
        else read_table(spark, source, _RAW_TABLES_BY_NAME[name])
    )
    if namespace:
        location = (
            marts.location(name)
            if name in _MART_JOBS_BY_NAME
            else _ensure_table_files(source, _RAW_TABLES_BY_NAME[name], df)
        )
        stack.enter_context(passing_view(spark, namespace, name, location, df.columns))
    else:
        df.createTempView(name)
        stack.callback(spark.catalog.dropTempView, name)


def _ensure_table_files(source: Source, table: Table, df: DataFrame) -> str:
    """Return the table's path, staging database tables as Parquet since schema-qualified views must be file-backed."""
    if (
        isinstance(reader := open_source(source), (ParquetFolder, Lake))
        and df.inputFiles()
    ):
        return reader.path(table)
    df.write.parquet(staging_dir := new_scratch_folder(df.sparkSession))
    return staging_dir


def _is_unexpected(record: logging.LogRecord) -> bool:
    return _TABLE_NOT_FOUND_ERROR not in record.getMessage()
