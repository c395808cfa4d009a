"""As-of and time-range joins that avoid a per-key Cartesian product.

Joining on the key and filtering on time compares every pair of rows for a hot key. These
operators union both sides into one timeline and compute running aggregates over it, so their cost
scales with the sum of the input sizes, not the product.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmarts.functions.temporal import hours, period_number
from fieldmarts.operators.frames import union_all
from fieldmarts.operators.running import (
    Fold,
    max_fold,
    min_fold,
    with_running_aggregates,
    sum_fold,
)

# For equal timestamps, `_side` sorts a row before or after the probes (the left-side rows of the join).
_BEFORE, _PROBE, _AFTER = 0, 1, 2
_TIMELINE_COLUMNS = ("_at", "_side", "_tie")

# Decimal sums are exact, so adding and later subtracting an amount leaves no rounding error.
_EXACT_DECIMAL_TYPE = "decimal(28,15)"


def asof_join(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    time: str,
    *,
    previous: str | None = None,
    following: str | None = None,
    same_time: Literal["previous", "following"] = "previous",
) -> DataFrame:
    """Join each probe row to the nearest earlier and nearest later event with the same key.

    `previous` and `following` name the output struct columns that hold the event's columns.
    `same_time` sets which of the two an event with the probe's exact timestamp counts as. Ties between
    events are broken by their remaining columns. Null keys never match.
    """
    payload_cols = [name for name in events.columns if name not in (key, time)]
    side = _BEFORE if same_time == "previous" else _AFTER
    event_rows = _add_timeline_columns(
        events.dropna(subset=[key, time]), F.col(time), F.lit(side)
    )
    event_rows = event_rows.select(
        key, *_TIMELINE_COLUMNS, F.struct(time, *payload_cols).alias("_event")
    )
    timeline = union_all(
        [_add_timeline_columns(probes, F.col(time), F.lit(_PROBE)), event_rows]
    )
    forward = {previous: max_fold("_event")} if previous else {}
    backward = {following: min_fold("_event")} if following else {}
    aggregated = with_running_aggregates(
        timeline, [key], _TIMELINE_COLUMNS, forward, backward
    )
    return aggregated.where(F.col("_side") == _PROBE).select(
        *probes.columns, *forward, *backward
    )


def aggregate_trailing_window(
    probes: DataFrame,
    values: DataFrame,
    key: str,
    time: str,
    window_hours: int,
    folds: Mapping[str, Fold],
    *,
    include_start: bool = True,
    include_end: bool = True,
) -> DataFrame:
    """For each probe row, aggregate the values with the same key over the trailing `window_hours`.

    Time is bucketed into periods of the window length, so every window is a suffix of one period plus
    a prefix of the next. Each value is emitted twice: at its own timestamp for the forward aggregate,
    and one period later for the backward one. Values are never retracted, so minima work as well as
    sums, and an extreme value outside a window can't affect its result. Null keys never match.
    """
    is_shifted = F.col("_delayed")
    value_rows = _add_timeline_columns(
        values.dropna(subset=[key, time]).withColumn(
            "_delayed", F.explode(F.lit([False, True]))
        ),
        at=F.when(is_shifted, F.col(time) + hours(window_hours)).otherwise(F.col(time)),
        side=F.when(is_shifted, _AFTER if include_start else _BEFORE).otherwise(
            _BEFORE if include_end else _AFTER
        ),
    )
    probe_rows = _add_timeline_columns(probes, F.col(time), F.lit(_PROBE))
    probe_rows = probe_rows.select(
        key, *_TIMELINE_COLUMNS, F.struct(*probes.drop(key).columns).alias("_probe")
    )
    timeline = union_all([probe_rows, value_rows]).withColumn(
        "_period", period_number("_at", window_hours)
    )
    aggregated = with_running_aggregates(
        timeline,
        [key, "_period"],
        _TIMELINE_COLUMNS,
        forward={
            f"_late_{name}": fold.where(~is_shifted) for name, fold in folds.items()
        },
        backward={
            f"_early_{name}": fold.where(is_shifted) for name, fold in folds.items()
        },
    )
    merged_exprs = [
        fold.combine(F.col(f"_early_{name}"), F.col(f"_late_{name}")).alias(name)
        for name, fold in folds.items()
    ]
    # The generator keeps these expressions from being inlined into downstream filters, which would exceed JIT limits.
    result = aggregated.where(F.col("_side") == _PROBE).select(
        key, "_probe.*", F.inline(F.array(F.struct(*merged_exprs)))
    )
    return result.select(*probes.columns, *folds)


def covering_totals(
    probes: DataFrame,
    ranges: DataFrame,
    key: str,
    time: str,
    start: str,
    end: str,
    amounts: Mapping[str, Column],
    count: str,
) -> DataFrame:
    """For each probe row, count the ranges with the same key that contain its timestamp and sum their amounts.

    Ranges are half-open, [`start`, `end`): each is added to a running sum at `start` and subtracted at
    `end`. Amounts that overflow the decimal type are summed separately so the others keep their precision.
    Null amounts are ignored, and a range with a null key or bound never matches.
    """
    sign = F.col("_sign")
    endpoints = ranges.where(F.col(key).isNotNull() & (F.col(start) < F.col(end)))
    endpoints = endpoints.withColumn("_sign", F.explode(F.lit([1, -1])))
    deltas = {count: sign}
    for name, amount in amounts.items():
        exact_delta = (amount * sign).try_cast(_EXACT_DECIMAL_TYPE)
        is_overflow = exact_delta.isNull() & amount.isNotNull()
        deltas[f"_exact_{name}"] = exact_delta
        deltas[f"_oversized_{name}"] = F.when(is_overflow, amount * sign)
        deltas[f"_open_oversized_{name}"] = F.when(is_overflow, sign)
    endpoint_rows = _add_timeline_columns(
        endpoints, F.when(sign > 0, F.col(start)).otherwise(F.col(end)), F.lit(_BEFORE)
    )
    delta_struct = F.struct(
        *[delta.alias(name) for name, delta in deltas.items()]
    ).alias("_step")
    timeline = union_all(
        [
            _add_timeline_columns(probes, F.col(time), F.lit(_PROBE)),
            endpoint_rows.select(key, *_TIMELINE_COLUMNS, delta_struct),
        ]
    )
    aggregated = with_running_aggregates(
        timeline,
        [key],
        _TIMELINE_COLUMNS,
        forward={name: sum_fold(F.col("_step")[name]) for name in deltas},
    )

    def build_total_expr(name: str) -> Column:
        overflow_total = F.when(
            F.col(f"_open_oversized_{name}") > 0, F.col(f"_oversized_{name}")
        ).otherwise(0.0)
        return (
            F.zeroifnull(F.col(f"_exact_{name}").cast("double")) + overflow_total
        ).alias(name)

    return aggregated.where(F.col("_side") == _PROBE).select(
        *probes.columns,
        *map(build_total_expr, amounts),
        F.zeroifnull(count).alias(count),
    )


def _add_timeline_columns(df: DataFrame, at: Column, side: Column) -> DataFrame:
    # `_tie` is a tiebreaker, so many rows with the same timestamp can still be split across slices.
    return df.withColumns({"_at": at, "_side": side, "_tie": F.hash(*df.columns)})
