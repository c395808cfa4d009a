"""Skew-resistant running aggregates.

A window function sends all rows of a key to one task. This module samples the input to detect
skewed keys and range-partition their rows into task-sized slices. Windows are evaluated per slice,
then merged with the partial aggregates of the preceding slices. Sampling affects only the
partitioning, never the result. Rows are shuffled once.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fieldmarts.functions.numeric import all_of, as_column

SLICES_PER_PARTITION = 2
SAMPLE_ROWS_PER_SLICE = 24

_SLICE = "_slice"
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# Applies a window spec to an aggregate expression, or returns it unchanged for a `groupBy`.
Scope = Callable[[Column], Column]


@dataclass(frozen=True)
class Fold:
    """An aggregate of `value` with mergeable partial results. Nulls are ignored."""

    value: Column
    of_values: Callable[[Column, Scope], Column]
    of_partials: Callable[[Column, Scope], Column]
    combine: Callable[[Column, Column], Column]

    def where(self, condition: Column) -> Fold:
        return replace(self, value=F.when(condition, self.value))


def sum_fold(value: Column | str) -> Fold:
    return _plain_fold(value, F.sum, lambda a, b: F.coalesce(a + b, a, b))


def min_fold(value: Column | str) -> Fold:
    return _plain_fold(value, F.min, F.least)


def max_fold(value: Column | str) -> Fold:
    return _plain_fold(value, F.max, F.greatest)


def moments_fold(value: Column | str) -> Fold:
    """Build a fold that yields a struct of `count`, `mean` and `squares` (sum of squared deviations).

    Only deviations are squared, which is numerically stable for nearly constant values.
    """

    def aggregate_values(x: Column, scope: Scope) -> Column:
        count = scope(F.count(x))
        return _moments(
            count, scope(F.avg(x)), F.zeroifnull(scope(F.var_pop(x))) * count
        )

    def aggregate_partials(partial: Column, scope: Scope) -> Column:
        reference_mean = scope(F.first(partial["mean"], ignorenulls=True))
        # The reference mean may still be null for the first partial, whose own mean becomes the reference.
        shift = F.zeroifnull(partial["mean"] - reference_mean)
        count = scope(F.sum(partial["count"]))
        mean_shift = F.try_divide(scope(F.sum(partial["count"] * shift)), count)
        squares = scope(F.sum(partial["squares"] + partial["count"] * shift * shift))
        return _moments(
            count,
            reference_mean + mean_shift,
            squares - count * mean_shift * mean_shift,
        )

    def combine(a: Column, b: Column) -> Column:
        count = F.zeroifnull(a["count"]) + F.zeroifnull(b["count"])
        delta = b["mean"] - a["mean"]
        weight = F.try_divide(b["count"], count)
        between_group_squares = F.zeroifnull(delta * delta * a["count"] * weight)
        squares = (
            F.zeroifnull(a["squares"])
            + F.zeroifnull(b["squares"])
            + between_group_squares
        )
        return _moments(
            count, F.coalesce(a["mean"] + delta * weight, a["mean"], b["mean"]), squares
        )

    return Fold(as_column(value), aggregate_values, aggregate_partials, combine)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    forward: Mapping[str, Fold] | None = None,
    backward: Mapping[str, Fold] | None = None,
) -> DataFrame:
    """Add a running aggregate column per fold, partitioned by `keys` and sorted ascending by `order_by`.

    `forward` folds cover the preceding rows and `backward` folds the following rows; both include
    the current row. `order_by` should end in a tiebreaker, since fully tied rows can't be split across
    slices. `df` is scanned more than once, so materialize it if it is expensive or nondeterministic.
    """
    directions = [
        (folds, sort) for folds, sort in ((forward, F.asc), (backward, F.desc)) if folds
    ]
    boundaries = _SliceBoundaries.sample(df, keys, order_by)
    sliced = boundaries.with_slice(df)
    windowed = sliced.withColumns(
        {
            name: fold.of_values(
                fold.value,
                _scope([*keys, _SLICE], map(sort, order_by), Window.currentRow),
            )
            for folds, sort in directions
            for name, fold in folds.items()
        }
    )
    if not boundaries.count:
        return windowed.drop(_SLICE)

    all_folds = {name: fold for folds, _ in directions for name, fold in folds.items()}
    partials = (
        sliced.where(boundaries.divides_key())
        .groupBy(*keys, _SLICE)
        .agg(
            *[
                fold.of_values(fold.value, lambda expr: expr).alias(name)
                for name, fold in all_folds.items()
            ]
        )
    )
    prefix_aggregates = partials.select(
        *[F.col(name).alias(f"_of_{name}") for name in (*keys, _SLICE)],
        *[
            fold.of_partials(F.col(name), _scope(keys, [sort(_SLICE)], -1)).alias(
                f"_carried_{name}"
            )
            for folds, sort in directions
            for name, fold in folds.items()
        ],
    )
    join_condition = all_of(
        F.col(name).eqNullSafe(F.col(f"_of_{name}")) for name in (*keys, _SLICE)
    )
    # Safe to broadcast: there are at most two rows per boundary, and the boundary count scales with
    # the number of shuffle partitions, not the data size.
    return windowed.join(F.broadcast(prefix_aggregates), join_condition, "left").select(
        *df.columns,
        *[
            fold.combine(F.col(f"_carried_{name}"), F.col(name)).alias(name)
            for name, fold in all_folds.items()
        ],
    )


@dataclass(frozen=True)
class _SliceBoundaries:
    """Sorted range boundaries (key hash, sort columns...) that split skewed keys into slices."""

    keyed: bool
    position: Column
    points: Column
    count: int
    key_hashes: frozenset[int]

    @classmethod
    def sample(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> _SliceBoundaries:
        key_hash = F.xxhash64(F.lit(0), *keys).alias("_key")
        positions = df.select(key_hash, *order_by)
        num_slices = (
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            * SLICES_PER_PARTITION
        )
        fraction = min(1.0, num_slices * SAMPLE_ROWS_PER_SLICE / max(df.count(), 1))
        # Safe to collect: the sample scales with the number of shuffle partitions, not the data size.
        sorted_json = F.to_json(
            F.sort_array(F.collect_list(F.struct("*"))), _JSON_OPTIONS
        )
        sample = json.loads(
            positions.sample(fraction, seed=0).select(sorted_json).collect()[0][0]
        )
        step = SAMPLE_ROWS_PER_SLICE
        points = [
            point
            for _, key_rows in groupby(sample, itemgetter("_key"))
            for point in list(key_rows)[step - 1 :: step]
        ]
        return cls(
            keyed=bool(keys),
            position=F.struct(key_hash, *order_by),
            points=F.from_json(
                F.lit(json.dumps(points)), ArrayType(positions.schema), _JSON_OPTIONS
            ),
            count=len(points),
            key_hashes=frozenset(point["_key"] for point in points),
        )

    def divides_key(self) -> Column:
        return (
            self.position["_key"].isin(sorted(self.key_hashes))
            if self.keyed
            else F.lit(True)
        )

    def with_slice(self, df: DataFrame) -> DataFrame:
        """Add the slice index: the number of boundaries at or before each row, or 0 if its key isn't split.

        The binary search is a single expression. One projection per step would run slightly faster,
        but the optimizer expands such a chain exponentially.
        """
        position = F.col("_position")

        def advance_search(index: Column, stride: Column) -> Column:
            return F.when(
                F.get(self.points, index + stride - 1) <= position, index + stride
            ).otherwise(index)

        strides = F.lit(
            [1 << bit for bit in reversed(range(max(self.count, 1).bit_length()))]
        )
        return (
            df.withColumn("_position", F.when(self.divides_key(), self.position))
            .withColumn(
                _SLICE,
                F.when(position.isNull(), 0).otherwise(
                    F.aggregate(strides, F.lit(0), advance_search)
                ),
            )
            .drop("_position")
        )


def _plain_fold(
    value: Column | str,
    agg_func: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> Fold:
    def aggregate(column: Column, scope: Scope) -> Column:
        return scope(agg_func(column))

    return Fold(as_column(value), aggregate, aggregate, combine)


def _moments(count: Column, mean: Column, squares: Column) -> Column:
    return F.struct(count.alias("count"), mean.alias("mean"), squares.alias("squares"))


def _scope(keys: Sequence[str], order_by: Iterable[Column], frame_end: int) -> Scope:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    return lambda aggregate: aggregate.over(window)
