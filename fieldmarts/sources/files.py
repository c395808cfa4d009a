"""File listing, small-file I/O and Parquet writes on any Hadoop file system (local, HDFS, S3A and so on)."""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

Location = str | os.PathLike


def join(root: Location, *parts: str) -> str:
    return "/".join([os.fspath(root).rstrip("/"), *parts])


def unique_name() -> str:
    return uuid.uuid4().hex


def resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified location (scheme and absolute path), so equivalent paths compare equal."""
    fs, path = resolve(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = resolve(spark, location)
    return fs.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it doesn't exist."""
    fs, path = resolve(spark, folder)
    if not fs.exists(path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = resolve(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, text: str) -> None:
    write_bytes_atomically(spark, location, text.encode())


def write_bytes_atomically(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a file atomically by renaming a temporary file. An existing file is never overwritten."""
    fs, path = resolve(spark, location)
    _, temp_path = resolve(
        spark, join(path.getParent().toString(), f".{unique_name()}")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(location)


def partitioned_writer(
    df: DataFrame, partition_column: str, sort_columns: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a writer partitioned by `partition_column`, with few files per partition, sorted by `sort_columns`.

    The rebalance hint splits large partitions across tasks by size. Spark ignores it when AQE is disabled,
    as in stateful streaming, so fall back to `repartition` to avoid every task writing to every partition.
    """
    aqe_enabled = (
        df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
    )
    repartitioned = (
        df.hint("rebalance", partition_column)
        if aqe_enabled
        else df.repartition(partition_column)
    )
    return (
        repartitioned.sortWithinPartitions(partition_column, *sort_columns)
        if sort_columns
        else repartitioned
    ).write.partitionBy(partition_column)


def append_parquet(writer: DataFrameWriter, location: str) -> None:
    """Append Parquet files to a folder.

    Each append uses its own application attempt ID. Otherwise, Hadoop's output committer would also
    commit completed task output left behind by a killed job with the same ID.
    """
    attempt_id = uuid.uuid4().int % 2**31
    writer.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    ).parquet(location)
