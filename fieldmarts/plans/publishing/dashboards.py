"""Production, well and driver dashboards, all built from a single snapshot of the marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fieldmarts.operators.frames import labelled_union
from fieldmarts.plans.logistics.kpis import driver_totals
from fieldmarts.plans.production.totals import earliest_days, numbered_days
from fieldmarts.plans.publishing.marts import publish_marts
from fieldmarts.plans.wells.reports import extremes, heatmap, leaderboard, leaders
from fieldmarts.session import map_in_parallel
from fieldmarts.sources.tables import Source
from fieldmarts.sources.workspace import Target, Workspace

# Maps each dataset to its source mart and the transformation that produces the chart data.
DATASETS = {
    "production_trend": ("mart_production", numbered_days),
    "production_preview": ("mart_production", earliest_days),
    "well_leaderboard": ("mart_well_kpi", leaderboard),
    "top_wells": ("mart_well_kpi", leaders),
    "best_worst_well": ("mart_well_kpi", extremes),
    "pressure_flow_heatmap": ("mart_ml_dataset", heatmap),
    "driver_kpi": ("mart_logistics", driver_totals),
}


def unpivot_to_cells(df: DataFrame) -> DataFrame:
    """Unpivot numeric columns into (row_key, column_name, cell_value) rows, keeping nulls."""

    def build_row_key(column: str) -> Column:
        if "best_well_id" in df.columns:
            return F.col(column.replace("flow_tpd", "well_id"))
        key_columns = ("prod_date", "well_id", "driver_id", "pressure_bin", "flow_bin")
        return F.concat_ws("|", *[name for name in key_columns if name in df.columns])

    def build_cell(name: str) -> Column:
        value = F.col(name).cast("double")
        return F.struct(
            build_row_key(name).alias("row_key"),
            F.lit(name).alias("column_name"),
            value.alias("cell_value"),
        )

    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return df.select(F.inline(F.array(*map(build_cell, numeric_columns))))


def dashboard_refresh(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    dataset: str | None = None,
) -> DataFrame:
    """Refresh one or all seven dashboard datasets and return their numeric values in long format.

    Datasets are built from the marts published under `target`, which keeps each chart consistent with its
    mart. The source is read only to publish missing marts.
    """
    if dataset is not None and dataset not in DATASETS:
        raise ValueError(f"{dataset} is none of {', '.join(DATASETS)}")
    workspace = Workspace(spark, target)
    names = [dataset] if dataset else list(DATASETS)
    marts = workspace.marts.snapshot()
    if missing := {DATASETS[name][0] for name in names}.difference(marts.tables):
        marts = publish_marts(spark, source, workspace.marts, missing)
    with workspace.dashboards.release() as release:

        def refresh(name: str) -> None:
            mart, transform = DATASETS[name]
            release.replace(name, transform(marts.read(mart)))

        map_in_parallel(spark, refresh, names)
    return labelled_union(
        {name: unpivot_to_cells(release.read(name)) for name in names}, "dataset"
    )
