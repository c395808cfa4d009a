"""Iterative sigma clipping: repeatedly remove values too many standard deviations from the mean."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fieldmarts.functions.numeric import is_finite
from fieldmarts.operators.statistics import SummaryStats
from fieldmarts.sources.scratch import materialize

# Guards against catastrophic cancellation. Squared deviations are summed around the previous mean. If
# correcting for the mean shift leaves less than this fraction of the sum, it is recomputed around the new mean.
_LEAST_PRECISE_SHARE = 1e-3


@dataclass(frozen=True)
class ClipResult:
    """Statistics of a column after clipping. `passes` counts the iterations that removed values."""

    passes: int = 0
    original_count: int = 0
    spread: SummaryStats = SummaryStats()
    low: float | None = None
    high: float | None = None


def clip_until_stable(
    df: DataFrame, columns: Sequence[str], z_threshold: float
) -> dict[str, ClipResult]:
    """Clip each column's finite values at `limit` deviations, again and again until none drops.

    The table is read once, into counts per distinct value. Every repetition is one aggregation of
    those counts for all unfinished columns, since the values left are always a range.
    """
    values = df.unpivot([], list(columns), "name", "value").where(is_finite("value"))
    value_counts = materialize(values.groupBy("name", "value").count())
    results = {name: ClipResult() for name in columns}
    pending = {name: (-math.inf, math.inf, 0.0) for name in columns}
    while pending:
        ranges, pending = pending, {}
        for row in _summarize(value_counts, ranges):
            centre = ranges[row.name][2]
            shift = row.offsets / row.size
            mean = min(max(centre + shift, row.low), row.high)
            sum_squares = (
                0.0
                if row.low == row.high
                else max(row.squares - row.size * shift * shift, 0.0)
            )
            if (
                row.low < row.high
                and mean != centre
                and sum_squares < row.squares * _LEAST_PRECISE_SHARE
            ):
                pending[row.name] = (row.low, row.high, mean)
                continue
            previous = results[row.name]
            stats = SummaryStats(row.size, mean, sum_squares)
            results[row.name] = ClipResult(
                previous.passes,
                previous.original_count or row.size,
                stats,
                row.low,
                row.high,
            )
            if stats.varies:
                low, high = stats.limits(z_threshold)
                if row.low < low or high < row.high:
                    results[row.name] = replace(
                        results[row.name], passes=previous.passes + 1
                    )
                    pending[row.name] = (max(low, row.low), min(high, row.high), mean)
    return results


def _summarize(
    value_counts: DataFrame, ranges: Mapping[str, tuple[float, float, float]]
) -> list[Row]:
    """Given (low, high, centre) per column, aggregate the in-range values and their deviations from the centre."""
    entries = [
        F.lit(item)
        for name, range_spec in ranges.items()
        for item in (name, list(range_spec))
    ]
    range_spec = F.create_map(*entries)[F.col("name")]
    offset = F.col("value") - range_spec[2]
    return (
        value_counts.where(F.col("value").between(range_spec[0], range_spec[1]))
        .groupBy("name")
        .agg(
            F.sum("count").alias("size"),
            F.sum(F.col("count") * offset).alias("offsets"),
            F.sum(F.col("count") * offset * offset).alias("squares"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .collect()
    )
