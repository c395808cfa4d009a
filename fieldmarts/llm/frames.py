"""DataFrame helpers for adding result columns and looking up skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmarts.llm.columns import named_struct
from fieldmarts.operators.running import with_running_aggregates, sum_fold
from fieldmarts.operators.sampling import keyed_sample
from fieldmarts.sources.scratch import materialize

# A key is hot if it would fill more than a quarter of an average shuffle partition.
HOT_KEYS_PER_PARTITION = 4


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing columns of the same names."""
    temp_col = unique_column_name(df, "_fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {name: F.col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def document_key(**extra_fields: Column) -> Column:
    """Build a null-safe join key that distinguishes documents even when ids are null or duplicated."""
    return named_struct(
        doc_id=F.col("doc_id"), content=F.xxhash64("text"), **extra_fields
    )


def join_document_results(
    docs: DataFrame, key: Column, results: DataFrame
) -> tuple[DataFrame, str]:
    """Left join `results` as one struct column, matching `key` to `document`.

    Returns the joined DataFrame and the name of the struct column, which is null for unmatched documents.
    """
    key_col = unique_column_name(docs, "_document")
    result_col = unique_column_name(docs, "_findings")
    packed = results.select(F.struct("*").alias(result_col))
    # Computing the key before the join keeps texts out of the shuffle unless they are used downstream.
    keyed = docs.withColumn(key_col, key)
    return (
        keyed.join(
            packed, F.col(key_col) == F.col(result_col)["document"], "left"
        ).drop(key_col),
        result_col,
    )


def lookup(df: DataFrame, key: str, table: DataFrame, value: str) -> DataFrame:
    """Left join the `value` column of a materialized lookup table on a 64-bit `key`, handling skew.

    The table must include every frequent key, with an upper bound on its row count in `uses`. Hot keys
    are resolved by a broadcast join; by definition there are fewer than `HOT_KEYS_PER_PARTITION` of them
    per shuffle partition. In the join for the remaining keys, hot rows use a hash of all their columns as
    the join key, which spreads them across all tasks.
    """
    max_hot_keys = HOT_KEYS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    is_hot = F.col("uses") > (table.agg(F.sum("uses")).first()[0] or 0) / max_hot_keys
    hot = table.where(is_hot).select(
        F.col(key).alias("_hot_key"), F.col(value).alias("_hot_value")
    )
    rest = table.where(~is_hot & F.col(value).isNotNull())
    rest = rest.select(F.col(key).alias("_rest_key"), F.col(value).alias("_rest_value"))
    has_hot_key = F.col("_hot_key").isNotNull()
    return (
        df.join(F.broadcast(hot), F.col(key) == F.col("_hot_key"), "left")
        .join(
            rest,
            F.when(has_hot_key, F.xxhash64(*df.columns)).otherwise(F.col(key))
            == F.col("_rest_key"),
            "left",
        )
        .select(
            *df.columns,
            F.when(has_hot_key, F.col("_hot_value"))
            .otherwise(F.col("_rest_value"))
            .alias(value),
        )
    )


def with_group_index(
    df: DataFrame, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Materialize `df` and add `number`, a zero-based row number per group. Ties are broken arbitrarily.

    Large groups and long runs of ties are numbered in slices.
    """
    materialized = materialize(df.withColumn("_tie", F.monotonically_increasing_id()))
    ranked = with_running_aggregates(
        materialized,
        within,
        [*order_by, "_tie"],
        forward={"number": sum_fold(F.lit(1))},
    )
    return ranked.withColumn("number", F.col("number") - 1).drop("_tie")


def training_sample(
    df: DataFrame, columns: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample at most `size` distinct rows by `doc_id`, independently of partitioning."""
    return (
        keyed_sample(df, ["doc_id"], columns, size, seed)
        .orderBy("lot", *columns)
        .limit(size)
        .drop("lot")
    )
