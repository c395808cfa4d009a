"""Streaming aggregation of completed deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldmarts.plans.logistics.kpis import driver_weather_kpis
from fieldmarts.schemas import DELIVERIES
from fieldmarts.sources.files import Location
from fieldmarts.sources.warehouse import Release
from fieldmarts.sources.workspace import Target
from fieldmarts.streaming.runner import (
    CATCH_UP,
    Pace,
    Stream,
    read_latest_rows,
    upsert_changes,
)

MART_TABLE = "mart_logistics"
KEYS = ("driver_id", "weather")


def stream_logistics_mart(
    spark: SparkSession, source: Location, target: Target = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Maintain the logistics mart by running the batch aggregation on the stream and upserting changed rows."""
    stream = Stream(spark, "logistics_mart", source, target, pace)

    def upsert_batch(release: Release, changes: DataFrame) -> None:
        upsert_changes(release, MART_TABLE, changes, KEYS)

    snapshot = stream.maintain(
        driver_weather_kpis(stream.arriving(DELIVERIES)), upsert_batch, mode="update"
    )
    return read_latest_rows(snapshot, MART_TABLE, KEYS)
