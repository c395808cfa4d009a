"""Scratch storage for intermediate results, kept in the shared checkpoint folder to survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from fieldmarts.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[str]] = ContextVar("made_in_scope")


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_scratch_root(spark: SparkSession) -> str:
    """Return this library's subfolder of `spark.checkpoint.dir`, which may be unset only in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fieldmarts-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return files.join(checkpoint_dir, "fieldmarts")


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique, unused scratch path."""
    return files.join(
        get_scratch_root(spark), spark.sparkContext.applicationId, files.unique_name()
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch storage and return a DataFrame that reads it back.

    This truncates the lineage and prevents recomputation from changing the values. Parquet also provides
    accurate size statistics for join planning, column pruning and counts that read only the footers.
    """
    folder = new_scratch_folder(df.sparkSession)
    df.write.parquet(folder)
    _scoped_folders.get([]).append(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build`, then delete the intermediate results it created.

    The result belongs to the enclosing `scratch_scope`. In nested calls, each inner result is therefore
    deleted as soon as the outer result is materialized.
    """
    with scratch_scope(spark):
        result = materialize(build())
        result_folder = _scoped_folders.get().pop()
    _scoped_folders.get([]).append(result_folder)
    return result


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the folders that `materialize` created inside the block.

    DataFrames built inside the block may be unusable afterwards.
    """
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            fs, path = files.resolve(spark, folder)
            fs.delete(path, True)
