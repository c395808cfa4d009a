"""Row numbers, ranks and per-group quantiles without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldmarts.functions.numeric import as_column
from fieldmarts.operators.frames import merge_group_key
from fieldmarts.operators.running import with_running_aggregates, sum_fold

_SMALL_ROW_COUNT = 32


def descending(column: str) -> list[Column]:
    """Return ascending sort keys that order a numeric column descending, with nulls last."""
    return [F.col(column).isNull(), -F.col(column)]


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number in ascending `order_by` order, globally or per key."""
    sort_keys = {
        f"_order_{index}": as_column(column) for index, column in enumerate(order_by)
    }
    numbered = with_running_aggregates(
        df.withColumns(sort_keys),
        keys,
        list(sort_keys),
        forward={output_col: sum_fold(F.lit(1))},
    )
    return numbered.drop(*sort_keys)


def with_average_rank(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Add a 1-based rank by descending `column`. Ties get their average rank and nulls get a null rank.

    Ranks are joined back by value, so `df` must be deterministic, with identical values on every scan.
    """
    value_counts = (
        df.where(F.col(column).isNotNull())
        .groupBy((-F.col(column)).alias("_negated"))
        .count()
    )
    ranks = with_running_aggregates(
        value_counts, [], ["_negated"], forward={"last": sum_fold("count")}
    ).select("_negated", (F.col("last") - (F.col("count") - 1) / 2).alias(output_col))
    return df.join(ranks, -F.col(column) == F.col("_negated"), "left").drop("_negated")


def first_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    with_ties: bool = False,
) -> DataFrame:
    """Return the top `limit` rows per group. If `with_ties` is set, tied rows share a dense rank and are all kept.

    Spark applies the limit within each task before the shuffle, but only for limits up to a threshold.
    When a hot key could still produce many rows, its group is split into subgroups that are limited first.
    """
    rank_fn = F.dense_rank() if with_ties else F.row_number()

    def take_top_n(input_df: DataFrame, *subgroup_cols: str) -> DataFrame:
        rank = rank_fn.over(
            Window.partitionBy(*keys, *subgroup_cols).orderBy(*order_by)
        )
        return (
            input_df.withColumn("_place", rank)
            .where(F.col("_place") <= limit)
            .drop("_place", *subgroup_cols)
        )

    conf = df.sparkSession.conf
    if limit > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = F.pmod(
            F.hash(*df.columns), F.lit(int(conf.get("spark.sql.shuffle.partitions")))
        )
        df = take_top_n(df.withColumn("_part", salt), "_part")
    elif limit > _SMALL_ROW_COUNT:
        df = take_top_n(df.withColumn("_part", merge_group_key()), "_part")
    return take_top_n(df)


def group_quantiles(
    value_counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute exact quantiles per group, linearly interpolated at position probability * (n - 1).

    `value_counts` has one row per group and non-null value, with its frequency in `count`.
    """
    cumulative = with_running_aggregates(
        value_counts,
        keys,
        [value_col],
        forward={"upto": sum_fold("count")},
        backward={"onward": sum_fold("count")},
    )
    first_rank = F.col("upto") - F.col("count")
    last_rank_of_group = first_rank + F.col("onward") - 1

    def value_at(rank: Column) -> Column:
        return F.max(
            F.when((first_rank <= rank) & (rank < F.col("upto")), F.col(value_col))
        )

    def quantile(probability: float) -> Column:
        position = last_rank_of_group * probability
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return cumulative.groupBy(*keys).agg(
        *[quantile(p).alias(name) for name, p in probabilities.items()]
    )
