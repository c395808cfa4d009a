"""Full refresh of the lake, marts, models and metrics report."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmarts.ml.store import METRICS, read_report
from fieldmarts.ml.training import (
    MODELS,
    PREDICTION_MARTS,
    publish_models,
    reload_model,
)
from fieldmarts.operators.frames import labelled_union
from fieldmarts.plans.publishing.lake import export_tables
from fieldmarts.plans.publishing.marts import (
    ANALYTICAL_MARTS,
    copy_marts,
    publish_marts,
)
from fieldmarts.schemas import DELIVERIES, RAW_TABLES
from fieldmarts.session import map_in_parallel, create_small_dataframe
from fieldmarts.sources.catalog import create_release_views
from fieldmarts.sources.database import Database
from fieldmarts.sources.tables import Source, check_source, read_table
from fieldmarts.sources.warehouse import Warehouse
from fieldmarts.sources.workspace import Target, Workspace

log = logging.getLogger(__name__)

MARTS = (*ANALYTICAL_MARTS, *PREDICTION_MARTS)


def run_stages(
    spark: SparkSession,
    stages: Mapping[str, Callable],
    workspace: Workspace,
    run_id: str | None,
) -> None:
    """Run the stages in order, stopping at the first failure.

    Every stage overwrites its outputs, so rerunning is always safe. If a `run_id` is given, a retry
    with the same ID skips the stages that already completed.
    """
    checkpoint_store = Warehouse(spark, workspace.path("refresh"))
    for name, stage in stages.items():
        with checkpoint_store.release() as checkpoint:
            if run_id is None or checkpoint.marks.get("run_id") != run_id:
                checkpoint.marks.update(run_id=run_id, finished=[])
            if name not in checkpoint.marks["finished"]:
                log.info("Refreshing the %s under %s", name, workspace.root)
                stage()
                checkpoint.marks["finished"].append(name)


def build_output_inventory(spark: SparkSession, workspace: Workspace) -> DataFrame:
    """List every refresh output with its row count. Models and reports are verified by loading and count as 1."""
    marts = workspace.marts.snapshot()
    models = workspace.models.snapshot()

    def count_rows(frames: dict[str, DataFrame]) -> DataFrame:
        counts = {
            name: df.agg(F.count("*").alias("row_count")) for name, df in frames.items()
        }
        return labelled_union(counts, "output_name")

    def verify_artifacts(loader, names: tuple[str, ...]) -> DataFrame:
        map_in_parallel(spark, lambda name: loader(models, name), names)
        return create_small_dataframe(
            spark, [(name, 1) for name in names], "output_name string, row_count bigint"
        )

    outputs = {
        "lake": count_rows(
            {table.name: workspace.lake.read(spark, table) for table in RAW_TABLES}
        ),
        "mart": count_rows({name: marts.read(name) for name in MARTS}),
        "model": verify_artifacts(reload_model, MODELS),
        "report": verify_artifacts(read_report, (METRICS,)),
    }
    return labelled_union(outputs, "output_kind")


def full_refresh(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    run_id: str | None = None,
    database: Database | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Export the lake, publish the eight marts and save the five models with their metrics report.

    Each table is extracted once and shared by all stages, so the lake, marts and models use the same data.
    For dashboards, the marts are then copied to `database` and registered as views under `namespace`
    in the Spark catalog, each only if that argument is given.
    """
    source = check_source(spark, source, RAW_TABLES)
    workspace = Workspace(spark, target)
    stages = {
        "lake": lambda: export_tables(spark, source, workspace.lake),
        "marts": lambda: publish_marts(spark, source, workspace.marts),
        "models": lambda: publish_models(
            read_table(spark, source, DELIVERIES), workspace.marts, workspace.models
        ),
    }
    if database:
        stages["database"] = lambda: copy_marts(
            workspace.marts.snapshot(), MARTS, database
        )
    if namespace:
        stages["views"] = lambda: create_release_views(
            workspace.marts.snapshot(), namespace
        )
    run_stages(spark, stages, workspace, run_id)
    return build_output_inventory(spark, workspace)
