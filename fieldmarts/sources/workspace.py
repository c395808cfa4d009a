"""Directory layout of job outputs under a single root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldmarts.sources import files
from fieldmarts.sources.lake import Lake
from fieldmarts.sources.scratch import new_scratch_folder
from fieldmarts.sources.warehouse import Warehouse

Target = files.Location | None


class Workspace:
    """A job's output root. Defaults to a new shared scratch folder for trial runs without a target."""

    def __init__(self, spark: SparkSession, target: Target = None):
        self.root = files.join(target or new_scratch_folder(spark))
        self.lake = Lake(self.path("raw"))
        self.feed = Lake(self.path("feed"))
        self.tables = Warehouse(spark, self.path("tables"))
        self.marts = Warehouse(spark, self.path("marts"))
        self.models = Warehouse(spark, self.path("models"))
        self.dashboards = Warehouse(spark, self.path("dashboards"))

    def path(self, *parts: str) -> str:
        return files.join(self.root, *parts)


def read_published_mart(
    spark: SparkSession, target: Target, name: str
) -> DataFrame | None:
    """Read a mart published under `target`, or return None if it hasn't been published."""
    marts = target and Workspace(spark, target).marts.snapshot()
    return marts.read(name) if marts and name in marts else None
