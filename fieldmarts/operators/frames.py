"""Union and aggregation helpers for DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmarts.session import create_small_dataframe

TASKS_PER_MERGE_GROUP = 256


def merge_group_key() -> Column:
    """Return an extra grouping key for the first stage of a two-stage aggregation with large partial results.

    Without it, all partial results for a group are shuffled to a single task.
    """
    return F.floor(F.spark_partition_id() / TASKS_PER_MERGE_GROUP)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def labelled_union(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Apply `union_all`, prepending a column with the name of each row's source DataFrame."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def subtotals(
    df: DataFrame,
    rollup_cols: Sequence[str],
    grains: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Compute a rollup and label each row with its `grain`. `grains` lists the labels from finest to coarsest.

    An all-null placeholder row guarantees a grand total even for empty input, so the aggregates must ignore nulls.
    """
    placeholder = create_small_dataframe(df.sparkSession, [(True,)], "_blank boolean")
    rollup_df = (
        union_all([df.withColumn("_blank", F.lit(False)), placeholder])
        .rollup(*rollup_cols)
        .agg(
            F.bit_count(F.grouping_id()).alias("_height"),
            F.bool_and("_blank").alias("_blank"),
            *aggregates,
        )
        .where(~F.col("_blank") | (F.col("_height") == len(rollup_cols)))
    )
    return rollup_df.select(
        F.lit(list(grains))[F.col("_height")].alias("grain"), "*"
    ).drop("_height", "_blank")
