"""Missing value imputation and outlier removal."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldmarts.functions.numeric import finite_or, is_finite
from fieldmarts.operators.statistics import (
    SummaryStats,
    compute_distributions,
    compute_medians,
    spread,
)

OUTLIER_LIMIT = 3.0


def fill_missing(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Replace null, NaN and infinite values with a constant per column."""
    return df.withColumns(
        {name: finite_or(name, value) for name, value in fill_values.items()}
    )


def fill_with_medians(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, dict[str, SummaryStats]]:
    """Impute missing values with each column's exact median; also return the post-imputation summary statistics."""
    distributions = compute_distributions(df, columns)
    medians = compute_medians(
        df, {name: dist for name, dist in distributions.items() if dist.missing}
    )
    return fill_missing(df, medians), {
        name: distributions[name].spread_when_filled(medians.get(name))
        for name in columns
    }


def drop_outliers(
    df: DataFrame,
    column: str,
    z_threshold: float = OUTLIER_LIMIT,
    precomputed_stats: SummaryStats | None = None,
) -> DataFrame:
    """Keep the rows whose value is within `z_threshold` sample standard deviations of the global mean.

    Returns the input unchanged if the column is missing or its standard deviation is zero or undefined.
    Pass `precomputed_stats` to avoid recomputing the column's summary statistics.
    """
    if column not in df.columns:
        return df
    stats = precomputed_stats or spread(df, column)
    return (
        df.where(is_finite(column) & ~stats.exceeds(F.col(column), z_threshold))
        if stats.varies
        else df
    )
