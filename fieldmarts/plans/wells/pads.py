"""Cluster wells into pads: groups of nearby wells that share roads, power and crews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmarts.functions.numeric import finite, sum_or_zero
from fieldmarts.operators.proximity import proximity_groups
from fieldmarts.schemas import PRODUCTION, WELLS
from fieldmarts.sources.scratch import materialize
from fieldmarts.sources.tables import Source, read_table

NEIGHBOUR_KM = 0.5


def cluster_wells_into_pads(
    wells: DataFrame, production: DataFrame, radius_km: float = NEIGHBOUR_KM
) -> DataFrame:
    """Return each well with its pad's ID (the lowest well ID in the pad), well count and total oil production."""
    pad_members = materialize(
        proximity_groups(wells, "well_id", "latitude", "longitude", radius_km)
    )
    oil_by_well = production.groupBy("well_id").agg(
        F.sum(finite("oil_tons")).alias("oil_tons")
    )
    pad_totals = (
        pad_members.join(oil_by_well, "well_id", "left")
        .groupBy("group")
        .agg(
            F.min("well_id").alias("pad_id"),
            F.count("*").alias("pad_wells"),
            sum_or_zero("oil_tons").alias("pad_oil_tons"),
        )
    )
    # AQE only splits a large pad's skewed join partition if neither side comes directly from an aggregation.
    return pad_members.join(materialize(pad_totals), "group").drop("group")


def well_pad_clusters(
    spark: SparkSession, source: Source, radius_km: float = NEIGHBOUR_KM
) -> DataFrame:
    """Cluster wells into pads (connected components of wells within `radius_km`) and sum oil production per pad."""
    return cluster_wells_into_pads(
        read_table(spark, source, WELLS),
        read_table(spark, source, PRODUCTION),
        radius_km,
    )
