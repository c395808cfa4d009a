"""Whole-table statistics: mean, standard deviation and exact order statistics.

Spark's exact `percentile` collects every distinct value in one task. This module finds the value at
a given rank by histogram refinement instead: one pass counts values in coarse buckets, and each later
pass splits only the bucket containing the rank. Only bucket counts are shuffled. Gauge readings with
a few decimals take two passes; each additional factor of 4096 in cardinality takes one more.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmarts.functions.numeric import any_of, as_column, bounded_mean, double, finite

BUCKETS_PER_DOUBLING = 32
BUCKETS_PER_PASS = 4096

# Prevents floating-point error from pushing a z-score that is exactly at a threshold over it.
Z_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SummaryStats:
    """The count, mean and sum of squared deviations of a set of values."""

    count: int = 0
    mean: float | None = None
    squares: float = 0.0

    @classmethod
    def pooled(cls, partials: Iterable[SummaryStats]) -> SummaryStats:
        """Merge the summary statistics of several sets of values."""
        partials = [partial for partial in partials if partial.count]
        if not partials:
            return cls()
        count = sum(partial.count for partial in partials)
        reference_mean = max(partials, key=lambda partial: partial.count).mean
        mean = (
            reference_mean
            + sum(
                partial.count * (partial.mean - reference_mean) for partial in partials
            )
            / count
        )
        between_group_squares = sum(
            partial.count * (partial.mean - mean) * (partial.mean - mean)
            for partial in partials
        )
        return cls(
            count,
            mean,
            between_group_squares + sum(partial.squares for partial in partials),
        )

    @property
    def stddev(self) -> float | None:
        """The sample standard deviation, or None for fewer than two values."""
        return math.sqrt(self.squares / (self.count - 1)) if self.count > 1 else None

    @property
    def varies(self) -> bool:
        return self.stddev is not None and 0 < self.stddev < math.inf

    def z(self, column: Column | str) -> Column:
        """Return the z-score, or null if the standard deviation is zero or undefined."""
        return (
            (as_column(column) - self.mean) / self.stddev
            if self.varies
            else double(None)
        )

    def exceeds(self, column: Column | str, z_threshold: float) -> Column:
        """Return whether the absolute z-score exceeds `z_threshold`. Never null."""
        return F.coalesce(
            F.abs(self.z(column)) > z_threshold + Z_TOLERANCE, F.lit(False)
        )

    def limits(self, z_threshold: float) -> tuple[float, float]:
        """Return the lower and upper bounds at `z_threshold` standard deviations from the mean."""
        margin = (z_threshold + Z_TOLERANCE) * self.stddev
        return self.mean - margin, self.mean + margin


def compute_summary_stats(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, SummaryStats]:
    """Compute summary statistics over each column's finite values in one pass."""
    finite_values = df.select([finite(name).alias(name) for name in columns])
    row = finite_values.select(
        [F.struct(*_summary_stats_exprs(name)) for name in columns]
    ).collect()[0]
    return {name: SummaryStats(*stats) for name, stats in zip(columns, row)}


def spread(df: DataFrame, column: str) -> SummaryStats:
    return compute_summary_stats(df, [column])[column]


def _summary_stats_exprs(column: str) -> list[Column]:
    squares = F.coalesce(F.var_pop(column) * F.count(column), F.lit(0.0))
    return [
        F.count(column).alias("size"),
        bounded_mean(column).alias("mean"),
        squares.alias("squares"),
    ]


class Bucket(NamedTuple):
    low: float
    high: float
    size: int


@dataclass(frozen=True)
class Distribution:
    """A single-pass column profile: missing value count, summary statistics and a coarse histogram."""

    missing: int
    spread: SummaryStats
    buckets: tuple[Bucket, ...]

    @property
    def count(self) -> int:
        return self.spread.count

    def spread_when_filled(self, fill_value: float | None) -> SummaryStats:
        """Return the summary statistics after imputing missing values with `fill_value`, without another pass."""
        return (
            self.spread
            if fill_value is None
            else SummaryStats.pooled(
                [self.spread, SummaryStats(self.missing, fill_value)]
            )
        )


def compute_distributions(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, Distribution]:
    """Compute the distribution of each column in one pass.

    Buckets are logarithmic, so they need no known range and are robust to outliers. The range of
    a double bounds the bucket count.
    """
    value = F.col("value")
    # Equivalent to `log2`, which would recompute log(2) for every value.
    log2_magnitude = F.log(F.abs(value.cast("double"))) / math.log(2)
    histogram = (
        _stack_columns(
            df, [(F.lit(series), finite(name)) for series, name in enumerate(columns)]
        )
        .groupBy(
            "series", F.signum(value), F.floor(log2_magnitude * BUCKETS_PER_DOUBLING)
        )
        .agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.count("*").alias("rows"),
            *_summary_stats_exprs("value"),
        )
        .collect()
    )
    distributions = {}
    for series, name in enumerate(columns):
        rows = [row for row in histogram if row.series == series]
        non_empty_buckets = sorted(
            (row for row in rows if row.size), key=lambda row: row.low
        )
        distributions[name] = Distribution(
            missing=sum(row.rows - row.size for row in rows),
            spread=SummaryStats.pooled(
                SummaryStats(row.size, row.mean, row.squares)
                for row in non_empty_buckets
            ),
            buckets=tuple(
                Bucket(row.low, row.high, row.size) for row in non_empty_buckets
            ),
        )
    return distributions


def find_values_at_ranks(
    df: DataFrame,
    distributions: Mapping[str, Distribution],
    ranks: Iterable[tuple[str, int]],
    rank_error: float = 0.0,
) -> dict[tuple[str, int], float]:
    """Return the value at each (column, zero-based rank). `df` must yield the same rows on every pass.

    With a nonzero `rank_error`, the search stops at the first bucket containing at most that fraction
    of the column's values, which bounds the number of passes regardless of cardinality.
    """
    pending = {
        (name, rank): _locate_rank(distributions[name].buckets, rank)
        for name, rank in ranks
    }
    values_by_rank = {}
    while True:
        for target, (bucket, offset) in list(pending.items()):
            tolerance = rank_error * distributions[target[0]].count
            if (
                bucket.low == bucket.high
                or offset in (0, bucket.size - 1)
                or bucket.size <= tolerance
            ):
                values_by_rank[target] = (
                    bucket.low if 2 * offset < bucket.size else bucket.high
                )
                del pending[target]
        if not pending:
            return values_by_rank
        sub_buckets = _split_buckets(
            df, sorted({(name, bucket) for (name, _), (bucket, _) in pending.items()})
        )
        pending = {
            (name, rank): _locate_rank(sub_buckets[name, bucket], offset)
            for (name, rank), (bucket, offset) in pending.items()
        }


def compute_quantiles(
    df: DataFrame,
    distributions: Mapping[str, Distribution],
    probabilities: Sequence[float],
    rank_error: float = 0.0,
) -> dict[str, list[float | None]]:
    """Compute quantiles per column, interpolated at probability * (n - 1); None if a column has no values."""
    positions = {
        name: [probability * (distribution.count - 1) for probability in probabilities]
        for name, distribution in distributions.items()
        if distribution.count
    }
    ranks = {
        (name, round_func(pos))
        for name in positions
        for pos in positions[name]
        for round_func in (math.floor, math.ceil)
    }
    values = find_values_at_ranks(df, distributions, ranks, rank_error)

    def interpolate(name: str, pos: float) -> float:
        lower = values[name, math.floor(pos)]
        upper = values[name, math.ceil(pos)]
        weight = pos % 1
        return float(lower if lower == upper else lower * (1 - weight) + upper * weight)

    return {
        name: (
            [interpolate(name, pos) for pos in positions[name]]
            if name in positions
            else [None] * len(probabilities)
        )
        for name in distributions
    }


def compute_medians(
    df: DataFrame, distributions: Mapping[str, Distribution], rank_error: float = 0.0
) -> dict[str, float | None]:
    return {
        name: median
        for name, (median,) in compute_quantiles(
            df, distributions, [0.5], rank_error
        ).items()
    }


def _stack_columns(df: DataFrame, pairs: Sequence[tuple[Column, Column]]) -> DataFrame:
    """Unpivot (series, value) column pairs into long format."""
    return df.select(
        F.stack(F.lit(len(pairs)), *chain.from_iterable(pairs)).alias("series", "value")
    )


def _locate_rank(buckets: Iterable[Bucket], rank: int) -> tuple[Bucket, int]:
    """Return the bucket containing `rank` and the offset within that bucket."""
    for bucket in sorted(buckets):
        if rank < bucket.size:
            return bucket, rank
        rank -= bucket.size
    raise ValueError(
        "The rank lies beyond the values; did the input change between passes?"
    )


def _split_buckets(
    df: DataFrame, ranges: Sequence[tuple[str, Bucket]]
) -> dict[tuple[str, Bucket], list[Bucket]]:
    """Split each bucket into equal-width sub-buckets in one pass. A column's buckets must not overlap."""
    range_filters = []
    series_exprs = defaultdict(list)
    for series, (name, bucket) in enumerate(ranges):
        range_filters.append(F.col(name).between(bucket.low, bucket.high))
        series_exprs[name].append(F.when(range_filters[-1], series))
    pairs = [(F.coalesce(*exprs), F.col(name)) for name, exprs in series_exprs.items()]
    low = F.lit([bucket.low for _, bucket in ranges])[F.col("series")]
    width = F.lit([float(bucket.high - bucket.low) for _, bucket in ranges])[
        F.col("series")
    ]
    histogram = (
        _stack_columns(df.where(any_of(range_filters)), pairs)
        .where(F.col("series").isNotNull())
        .groupBy("series", F.floor((F.col("value") - low) / width * BUCKETS_PER_PASS))
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.count("*").alias("size"),
        )
    )
    sub_buckets = defaultdict(list)
    for row in histogram.collect():
        sub_buckets[ranges[row.series]].append(Bucket(row.low, row.high, row.size))
    return sub_buckets
