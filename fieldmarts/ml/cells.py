"""Prepare reproducible, optionally weighted training sets for Spark ML's iterative estimators."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmarts.sources.scratch import materialize

# Keep partitions large: each one shuffles a histogram for every forest node, regardless of its row count.
ROWS_PER_PARTITION = 500_000
MIN_PARTITIONS = 8

_HEAVY_CELL_FRACTION = 1 / 2048


def weighted_cells(
    df: DataFrame, group_cols: Sequence[str], agg_expr: Column
) -> DataFrame:
    """Aggregate rows into cells by `group_cols`, with the row count as `weight`.

    Spark ML's random sampling ignores weights, so a high-weight cell is split into several equally
    weighted copies to keep random initialization from missing it.
    """
    cells = materialize(
        df.groupBy(*group_cols).agg(agg_expr, F.count("*").alias("size"))
    )
    total_rows = cells.agg(F.sum("size")).collect()[0][0] or 1
    copies = F.least(
        F.col("size"), F.ceil(F.col("size") / (total_rows * _HEAVY_CELL_FRACTION))
    ).cast("int")
    return cells.withColumn(
        "weight", F.explode(F.array_repeat(F.col("size") / copies, copies))
    ).drop("size")


@contextmanager
def fixed_layout(df: DataFrame, key: Sequence[str]) -> Iterator[DataFrame]:
    """Yield `df` cached, with deterministic partitioning and row order that depend only on its data.

    Spark ML seeds its random sampling per partition, so this keeps a fit reproducible regardless of
    input file layout, cluster size or recomputation of lost partitions.
    """
    num_partitions = max(MIN_PARTITIONS, math.ceil(df.count() / ROWS_PER_PARTITION))
    cached_df = (
        df.repartition(num_partitions, *key).sortWithinPartitions(*key).persist()
    )
    try:
        yield cached_df
    finally:
        cached_df.unpersist()
