"""Arithmetic on measures that may be missing.

Null, NaN and infinite values are all treated as missing. Spark sorts NaN above every number and
propagates it through sums, so measures pass through `finite` before they are used.
"""

from __future__ import annotations

import operator
import sys
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Adding and then subtracting this constant rounds a double to a multiple of 2^-20.
_SPLIT_CONSTANT = 1.5 * 2**32


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def double(value: float | None) -> Column:
    """Return a literal typed as double, even when the value is null."""
    return F.lit(value).cast("double")


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def is_finite(column: Column | str) -> Column:
    """Check whether a value is finite, using a range predicate that can be pushed down to Parquet."""
    return as_column(column).between(-sys.float_info.max, sys.float_info.max)


def all_finite(columns: Iterable[Column | str]) -> Column:
    return all_of(is_finite(column) for column in columns)


def finite(column: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(column), as_column(column))


def finite_or(column: Column | str, fallback: float | None) -> Column:
    """Replace null, NaN and infinite values with `fallback`."""
    return finite(column).otherwise(fallback)


def null_non_finite(df: DataFrame) -> DataFrame:
    """Apply `finite` to every double column."""
    double_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    ]
    return df.withColumns({name: finite(name) for name in double_columns})


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0).cast("bigint")


def clamp(value: Column, low: Column, high: Column) -> Column:
    return F.least(F.greatest(value, low), high)


def sum_or_zero(column: Column | str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def bounded_mean(column: Column | str) -> Column:
    """Return the mean clamped to [min, max], which bounds rounding error and is exact for constant values."""
    return clamp(F.avg(column), F.min(column), F.max(column))


def deterministic_mean(column: Column | str) -> Column:
    """Return a `bounded_mean` that is independent of row order, so wells with equal values tie exactly.

    Each value is split at 2^-20 into a high and a low part. Each part sums without rounding error for
    typical magnitudes and up to millions of rows.
    """
    value = as_column(column)
    high = (value + _SPLIT_CONSTANT) - _SPLIT_CONSTANT
    return clamp(
        F.try_divide(F.sum(high) + F.sum(value - high), F.count(value)),
        F.min(value),
        F.max(value),
    )


def weighted_mean(value: str, weight: str) -> Column:
    """Return the weighted mean, ignoring rows with a null value."""
    return F.try_divide(
        F.sum(F.col(value) * F.col(weight)),
        F.sum(F.when(F.col(value).isNotNull(), F.col(weight))),
    )
