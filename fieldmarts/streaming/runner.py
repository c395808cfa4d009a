"""Streaming query runner that writes each micro-batch with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fieldmarts.schemas import Table
from fieldmarts.session import create_small_dataframe
from fieldmarts.sources import files
from fieldmarts.sources.scratch import scratch_scope
from fieldmarts.sources.tables import ParquetFolder, read_table
from fieldmarts.sources.warehouse import Release, Snapshot, Warehouse
from fieldmarts.sources.workspace import Target, Workspace

# A changelog table is compacted into a single version after this many batches.
BATCHES_PER_FOLD = 64

_LAST_BATCH = "last_batch"
_VERSION = "_version"


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a stream.

    By default the stream processes all available files and stops, and the next run resumes from the
    checkpoint. With an `interval` such as "1 minute" it runs until it is stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None


CATCH_UP = Pace()


class Stream:
    """A named stream with its checkpoint and its tables, under `<target>/streams/<name>`."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        source: files.Location,
        target: Target,
        pace: Pace,
    ):
        self.spark = spark
        self.source = ParquetFolder(source)
        self.workspace = Workspace(spark, target)
        self.folder = self.workspace.path("streams", name)
        self.checkpoint = files.join(self.folder, "checkpoint")
        self.tables = Warehouse(spark, files.join(self.folder, "tables"))
        self.pace = pace

    def arriving(self, table: Table) -> DataFrame:
        return self.source.stream(self.spark, table, self.pace.files_per_batch)

    def standing(self, table: Table) -> DataFrame:
        """Read a table's current contents as a static DataFrame, for lookups."""
        return read_table(self.spark, self.source, table)

    def append(self, rows: DataFrame, name: str) -> DataFrame:
        """Append to a Parquet file sink, whose commit log hides files from uncommitted batches."""
        location = files.join(self.folder, name)
        self._run(rows.writeStream.format("parquet").option("path", location))
        return self.spark.read.schema(rows.schema).parquet(location)

    def for_each_batch(
        self, rows: DataFrame, batch_fn: Callable[[DataFrame], None]
    ) -> None:
        """Call `batch_fn` on each micro-batch. It must be idempotent, since batches may be replayed."""

        def process_batch(batch: DataFrame, _: int) -> None:
            with scratch_scope(self.spark):
                batch_fn(batch)

        self._run(rows.writeStream.foreachBatch(process_batch))

    def maintain(
        self,
        rows: DataFrame,
        update_fn: Callable[[Release, DataFrame], None],
        mode: str = "append",
    ) -> Snapshot:
        """Apply each micro-batch to the stream's tables with `update_fn`, and return the final snapshot.

        The batch ID is committed in the same release as the batch's changes. After a restart, a replayed
        batch is skipped if it was committed; otherwise it left no visible changes and is safe to rerun.
        """
        if _LAST_BATCH in self.tables.snapshot().marks and not files.exists(
            self.spark, self.checkpoint
        ):
            raise FileNotFoundError(
                f"{self.checkpoint} is gone, so the tables can't be continued; use a new target"
            )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark), self.tables.release() as release:
                if batch_id > release.marks.get(_LAST_BATCH, -1):
                    update_fn(release, batch)
                    release.marks[_LAST_BATCH] = batch_id
                else:
                    # Force evaluation, because the state store advances only when the batch is computed.
                    batch.write.format("noop").mode("append").save()

        self._run(rows.writeStream.outputMode(mode).foreachBatch(process_batch))
        with self.tables.release() as release:
            if not release.tables:
                update_fn(release, create_small_dataframe(self.spark, [], rows.schema))
        return release

    def _run(self, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.pace.interval}
            if self.pace.interval
            else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def upsert_changes(
    release: Release, name: str, changes: DataFrame, keys: Sequence[str]
) -> None:
    """Upsert into an unpartitioned table by appending only the changed rows. Read it with `read_latest_rows`."""
    if name in release and len(release.folders(name)) > BATCHES_PER_FOLD:
        release.replace(
            name, read_latest_rows(release, name, keys).withColumn(_VERSION, F.lit(0))
        )
    release.append(name, changes.withColumn(_VERSION, F.lit(release.number)))


def read_latest_rows(snapshot: Snapshot, name: str, keys: Sequence[str]) -> DataFrame:
    """Return the latest row for each key in a table written by `upsert_changes`."""
    changelog = snapshot.read(name)
    latest = F.max_by(F.struct(*changelog.drop(_VERSION).columns), _VERSION).alias(
        "latest"
    )
    return changelog.groupBy(*keys).agg(latest).select("latest.*")
