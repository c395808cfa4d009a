import math
import random
import statistics

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from fieldmarts.operators.cleaning import drop_outliers, fill_with_medians
from fieldmarts.operators.clipping import clip_until_stable
from fieldmarts.operators.statistics import (
    SummaryStats,
    compute_distributions,
    compute_medians,
    compute_quantiles,
    spread,
    find_values_at_ranks,
)
from fieldmarts.session import create_small_dataframe
from tests.support import assert_rows_equal

QUANTILE_LEVELS = [0, 0.05, 0.5, 0.9, 1]
RNG = random.Random(1)

EDGE_CASE_DISTRIBUTIONS = {
    "continuous": [RNG.gauss(50, 20) for _ in range(20_000)],
    "crowded": [1 + RNG.random() * 1e-11 for _ in range(20_000)]
    + [1.01, -1e150, 1e150],
    "mostly one value": [0.0] * 5000
    + [-0.0] * 5000
    + [RNG.random() for _ in range(100)],
    "neighbouring doubles": [1.0, math.nextafter(1.0, 2)] * 50 + [5e-324, -5e-324],
    "single": [4.25],
}


def column(spark, values, data_type="double"):
    return create_small_dataframe(
        spark, [(value,) for value in values], f"x {data_type}"
    )


@pytest.mark.parametrize(
    "values", EDGE_CASE_DISTRIBUTIONS.values(), ids=EDGE_CASE_DISTRIBUTIONS
)
def test_order_statistics_are_exact(spark, values):
    df = column(spark, [*values, None, math.nan, math.inf])
    distributions = compute_distributions(df, ["x"])
    ranks = {int(quantile * (len(values) - 1)) for quantile in QUANTILE_LEVELS}
    assert find_values_at_ranks(df, distributions, [("x", rank) for rank in ranks]) == {
        ("x", n): sorted(values)[n] for n in ranks
    }
    assert (distributions["x"].count, distributions["x"].missing) == (len(values), 3)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(strategies.lists(strategies.floats(-1e6, 1e6), min_size=2, max_size=60))
def test_quantiles_and_summary_stats_match_numpy(spark, values):
    df = column(spark, values)
    distributions = compute_distributions(df, ["x"])
    assert compute_quantiles(df, distributions, QUANTILE_LEVELS)["x"] == pytest.approx(
        np.quantile(values, QUANTILE_LEVELS), abs=1e-9
    )
    for stats in (distributions["x"].spread, spread(df, "x")):
        assert (stats.mean, stats.stddev) == pytest.approx(
            (np.mean(values), np.std(values, ddof=1)), abs=1e-6
        )


def test_integers_beyond_double_precision_remain_distinct(spark):
    values = [2**62 + offset for offset in range(100)] + [-(2**63), 2**63 - 1]
    df = column(spark, values, "bigint")
    assert find_values_at_ranks(df, compute_distributions(df, ["x"]), [("x", 38)]) == {
        ("x", 38): 2**62 + 37
    }


def test_approximate_median_is_within_rank_error(spark):
    values = EDGE_CASE_DISTRIBUTIONS["continuous"]
    df = column(spark, values)
    estimate = compute_medians(df, compute_distributions(df, ["x"]), rank_error=0.05)[
        "x"
    ]
    assert estimate != statistics.median(values)
    assert abs(sum(value < estimate for value in values) / len(values) - 0.5) <= 0.05


def test_missing_values_are_imputed_with_interpolated_median(spark):
    df = create_small_dataframe(
        spark,
        [(x, None) for x in (1.0, 2.0, 4.0, 10.0, None, math.nan)],
        "x double, void double",
    )
    imputed_df, stats = fill_with_medians(df, ["x", "void"])
    assert_rows_equal(imputed_df, [(x, None) for x in (1.0, 2.0, 4.0, 10.0, 3.0, 3.0)])
    assert stats["x"].stddev == pytest.approx(statistics.stdev([1, 2, 4, 10, 3, 3]))
    assert stats["void"] == SummaryStats()


def test_drop_outliers_keeps_values_exactly_at_threshold(spark):
    values = [0.1] * 17 + [0.1 - 0.3, 0.1 + 0.3]
    assert drop_outliers(column(spark, [*values, None]), "x", 3).count() == 19
    assert drop_outliers(column(spark, values), "x", 2.999).count() == 17


@pytest.mark.parametrize("values", [[], [1.0], [0.1] * 30 + [None]])
def test_drop_outliers_is_noop_when_stddev_is_zero_or_undefined(spark, values):
    assert drop_outliers(column(spark, values), "x").count() == len(values)
    assert drop_outliers(column(spark, values), "absent").count() == len(values)


@pytest.mark.parametrize(
    "values",
    [
        [RNG.lognormvariate(0, 1) for _ in range(3000)],
        [1e9 + RNG.gauss(0, 0.01) for _ in range(500)] + [1e18, -999.0],
        [2.5] * 100 + [3.0],
        [7.0],
    ],
    ids=["long tail", "large and narrow", "constant at the end", "single"],
)
def test_sigma_clipping_matches_reference_implementation(spark, values):
    remaining, passes = values, 0
    while len(remaining) > 1:
        mean, stddev = statistics.mean(remaining), statistics.stdev(remaining)
        inliers = [value for value in remaining if abs(value - mean) <= 3 * stddev]
        if len(inliers) == len(remaining):
            break
        remaining, passes = inliers, passes + 1
    result = clip_until_stable(column(spark, [*values, None, math.nan]), ["x"], 3)["x"]
    assert (result.passes, result.original_count, result.spread.count) == (
        passes,
        len(values),
        len(remaining),
    )
    assert (result.low, result.high) == (min(remaining), max(remaining))
    assert result.spread.mean == pytest.approx(statistics.mean(remaining), rel=1e-12)
    assert result.spread.stddev == (
        pytest.approx(statistics.stdev(remaining), rel=1e-9)
        if len(remaining) > 1
        else None
    )
