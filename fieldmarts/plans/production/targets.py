"""Flow labels for wells whose daily flow isn't measured, estimated from their reported oil."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmarts.functions.numeric import is_finite
from fieldmarts.schemas import PRODUCTION
from fieldmarts.sources.tables import Source, read_table
from fieldmarts.sources.workspace import Target, Workspace

FIRST_LABEL_DATE = date(2025, 2, 1)
FLOW_PER_REPORTED_TON = 1.02


def build_flow_labels(
    production: DataFrame, since: date, factor: float = FLOW_PER_REPORTED_TON
) -> DataFrame:
    """Return one label per raw report dated on or after `since` with a finite `oil_tons`."""
    return production.where(
        (F.col("prod_date") >= since) & is_finite("oil_tons")
    ).select(
        F.col("id").alias("production_id"),
        "well_id",
        F.col("prod_date").alias("target_date"),
        (F.col("oil_tons") * factor).alias("daily_flow_tpd"),
    )


def derive_targets(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    since: date = FIRST_LABEL_DATE,
) -> DataFrame:
    """Overwrite the `derived_targets` table with flow labels derived from reported oil."""
    labels = build_flow_labels(read_table(spark, source, PRODUCTION), since)
    return Workspace(spark, target).tables.publish("derived_targets", labels)
