"""Least-squares effects of high-cardinality categorical factors that don't fit on one machine.

One-hot regression stores a coefficient per level in a single vector. Here the coefficients are a
DataFrame, as are the normal equations, whose entries are co-occurrence counts of pairs of levels.
They are solved with the preconditioned conjugate gradient variant of Chronopoulos and Gear (1989),
which needs one join and two dot products per iteration.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmarts.functions.numeric import double
from fieldmarts.operators.frames import union_all
from fieldmarts.sources.scratch import materialize

# Iteration stops once every level's mean residual is within this tolerance or the floating-point precision limit.
TOLERANCE = 1e-9
_RELATIVE_PRECISION = 1e-13

_STATE = ("rows", "effect", "residual", "direction", "direction_image")


def additive_effects(
    df: DataFrame, factors: Mapping[str, str], value_col: str
) -> DataFrame:
    """Fit value = overall mean + one effect per factor. `factors` maps factor names to string columns.

    Returns (factor, level, rows, raw_mean, adjusted_mean), where adjusted_mean is the overall mean plus
    the level's effect. Null counts as a level, and each factor's effects have a row-weighted mean of zero.
    """
    keys = [_level_key(index, column) for index, column in enumerate(factors.values())]
    levels = materialize(
        df.select(F.explode(F.array(*keys)).alias("key"), value_col)
        .groupBy("key")
        .agg(F.count("*").alias("rows"), F.avg(value_col).alias("raw_mean"))
        .select(
            F.monotonically_increasing_id().alias("id"),
            "key",
            "key.factor",
            "rows",
            "raw_mean",
        )
    )
    overall_mean = _factor_means(levels, "raw_mean", len(factors))
    initial_state = levels.select(
        "id",
        "rows",
        (F.col("rows") * (F.col("raw_mean") - overall_mean)).alias("residual"),
    )
    magnitude = levels.agg(F.max(F.abs("raw_mean"))).collect()[0][0] or 0.0
    tolerance = max(TOLERANCE, magnitude * _RELATIVE_PRECISION)
    effects = levels.join(
        _solve(_co_occurrences(df, keys, levels), initial_state, tolerance), "id"
    )
    return effects.select(
        F.lit(list(factors))[F.col("factor")].alias("factor"),
        F.col("key.level").alias("level"),
        "rows",
        "raw_mean",
        (
            overall_mean
            + F.col("effect")
            - _factor_means(effects, "effect", len(factors))
        ).alias("adjusted_mean"),
    )


def _level_key(index: int, column: str) -> Column:
    return F.struct(F.lit(index).alias("factor"), F.col(column).alias("level"))


def _factor_means(levels: DataFrame, column: str, factor_count: int) -> Column:
    """For each level, return the row-weighted mean of `column` over all levels of its factor."""
    mean = F.sum(F.col("rows") * F.col(column)) / F.sum("rows")
    means = dict(levels.groupBy("factor").agg(mean).collect())
    return F.array(*[double(means.get(index)) for index in range(factor_count)])[
        F.col("factor")
    ]


def _co_occurrences(df: DataFrame, keys: list[Column], levels: DataFrame) -> DataFrame:
    """Return the off-diagonal entries of the normal matrix as (id, partner, together)."""
    pairs = [F.struct(a.alias("a"), b.alias("b")) for a, b in combinations(keys, 2)]
    pair_counts = (
        df.select(F.inline(F.array(*pairs)))
        .groupBy("a", "b")
        .agg(F.count("*").alias("together"))
    )
    for side in ("a", "b"):
        pair_counts = pair_counts.join(
            levels.select(F.col("key").alias(side), F.col("id").alias(f"{side}_id")),
            side,
        )
    symmetric_pairs = [
        F.struct(F.col(a).alias("id"), F.col(b).alias("partner"))
        for a, b in permutations(["a_id", "b_id"])
    ]
    return materialize(
        pair_counts.select(F.inline(F.array(*symmetric_pairs)), "together")
    )


def _solve(matrix: DataFrame, initial_state: DataFrame, tolerance: float) -> DataFrame:
    """Solve the normal equations and return (id, effect).

    `initial_state` is (id, rows, residual), where `rows` is the matrix diagonal and `residual` the right-hand side.
    """
    mean_residual = F.col("residual") / F.col("rows")
    state = initial_state.withColumns(
        dict.fromkeys(["effect", "direction", "direction_image"], F.lit(0.0))
    )
    previous_rho = alpha = None
    while True:
        state = materialize(_with_matvec_product(matrix, state, mean_residual))
        max_residual, rho, curvature = state.agg(
            F.max(F.abs(mean_residual)),
            F.sum(F.col("residual") * mean_residual),
            F.sum(F.col("image") * mean_residual),
        ).collect()[0]
        if max_residual is None or not max_residual > tolerance:
            return state.select("id", "effect")
        beta = rho / previous_rho if previous_rho else 0.0
        alpha = rho / (curvature - (beta * rho / alpha if alpha else 0.0))
        previous_rho = rho
        direction = mean_residual + beta * F.col("direction")
        direction_image = F.col("image") + beta * F.col("direction_image")
        state = state.withColumns(
            {
                "effect": F.col("effect") + alpha * direction,
                "residual": F.col("residual") - alpha * direction_image,
                "direction": direction,
                "direction_image": direction_image,
            }
        )


def _with_matvec_product(
    matrix: DataFrame, state: DataFrame, vector: Column
) -> DataFrame:
    """Add the product of the normal matrix and `vector` to the state as `image`."""
    diagonal_terms = state.select("id", *_STATE, (F.col("rows") * vector).alias("term"))
    off_diagonal_terms = matrix.join(
        state.select("id", vector.alias("entry")), "id"
    ).select(
        F.col("partner").alias("id"), (F.col("together") * F.col("entry")).alias("term")
    )
    return (
        union_all([diagonal_terms, off_diagonal_terms])
        .groupBy("id")
        .agg(
            *[F.max(name).alias(name) for name in _STATE], F.sum("term").alias("image")
        )
    )
