"""Table constraint checks implemented as queries, since Parquet doesn't enforce them on write."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmarts.functions.numeric import any_of
from fieldmarts.schemas import DEFAULTS, Table


def column_rules(table: Table) -> dict[tuple[str, str], Column]:
    """Map each (column, rule) of the table to a predicate that is true for rows that violate it."""
    rules = {(name, "not_null"): F.col(name).isNull() for name in table.required}
    rules.update(
        {
            (name, "max_length"): F.length(name) > limit
            for name, limit in table.max_lengths.items()
        }
    )
    return rules


def column_violation_reason(table: Table) -> Column:
    """Return 'missing_value' or 'too_long' for a row that violates a column rule, otherwise null."""

    def violates(rule: str) -> Column:
        return any_of(
            is_violated
            for (_, name), is_violated in column_rules(table).items()
            if name == rule
        )

    return F.when(violates("not_null"), "missing_value").when(
        violates("max_length"), "too_long"
    )


def column_violations(df: DataFrame, table: Table) -> DataFrame:
    """Count violations in a single scan, returning one row per column rule."""
    counts = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule_name"),
            F.count("*").alias("checked_rows"),
            F.count_if(is_violated).alias("violations"),
        )
        for (column, rule), is_violated in column_rules(table).items()
    ]
    return df.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return duplicate keys with their row count in `copies`. Keys containing a null are ignored."""
    key_counts = (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.count("*").alias("copies"), *aggregates)
    )
    return key_counts.where(F.col("copies") > 1)


def with_parent_match(
    df: DataFrame, parent: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add a boolean column for whether the row's foreign key exists in `parent`, where `key` must be unique."""
    parent_keys = parent.select(key, F.lit(True).alias(output_col))
    return df.join(parent_keys, key, "left").select(
        *df.columns, F.col(output_col).isNotNull().alias(output_col)
    )


def with_defaults(df: DataFrame, table: Table) -> DataFrame:
    """Conform `df` to the table schema, filling missing columns with their default or null. Existing nulls are kept."""
    return df.select(
        [
            (
                F.col(field.name)
                if field.name in df.columns
                else F.lit(DEFAULTS.get(field.name))
            )
            .cast(field.dataType)
            .alias(field.name)
            for field in table.schema
        ]
    )
