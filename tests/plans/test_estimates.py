"""Tests that approximate, sampled and iterative jobs match exact results within their stated error bounds."""

import numpy as np
import pytest

from fieldmarts import jobs, schemas
from fieldmarts.plans.telemetry.ranges import QUANTILES
from fieldmarts.plans.telemetry.sql import FINITE_TELEMETRY
from fieldmarts.sources.workspace import Workspace
from tests.support import assert_rows_equal, connect_duckdb

MEASURES = list(schemas.GAUGE_MEASURES)


@pytest.fixture(params=["ordinary", "hostile", "blank", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def telemetry(source):
    return connect_duckdb(source).sql(FINITE_TELEMETRY).df()


def test_approx_daily_quantiles_are_within_error_bounds(spark, source, telemetry):
    values = telemetry.assign(day=telemetry.ts.dt.date).melt("day", MEASURES).dropna()
    groups = dict(list(values.groupby(["day", "variable"]).value))
    quantile_rows = jobs.approx_sensor_quantiles(spark, source).collect()
    assert sorted(row[:3] for row in quantile_rows) == [
        (*key, len(group)) for key, group in groups.items()
    ]
    for row in quantile_rows:
        group = groups[row.reading_date, row.column_name]
        for name, probability in QUANTILES.items():
            assert (group < row[name]).sum() <= (probability + 0.001) * len(group) + 1
            assert (group <= row[name]).sum() >= (probability - 0.001) * len(group) - 1


def test_imputation_fills_nulls_with_approx_median(spark, source, telemetry, tmp_path):
    imputations = jobs.approx_median_imputation(spark, source, tmp_path).toPandas()
    stored = (
        Workspace(spark, tmp_path)
        .tables.read("telemetry_filled")
        .toPandas()
        .set_index("id")
        .sort_index()
    )
    for name in MEASURES:
        original = telemetry.set_index("id").sort_index()[name]
        imputed = imputations[imputations.column_name == name]
        assert sorted(imputed.id) == (
            list(original.index[original.isna()]) if original.count() else []
        )
        for estimate in set(imputed.filled_value):
            assert (
                max((original < estimate).sum(), (original > estimate).sum())
                <= 0.501 * original.count() + 1
            )
            assert stored[name].equals(original.fillna(estimate))


def test_iterative_sigma_clipping_matches_pandas(spark, source, telemetry):
    expected = []
    for name in MEASURES:
        remaining, iterations = telemetry[name].dropna(), 0
        while (
            is_outlier := (remaining - remaining.mean()).abs() > 3 * remaining.std()
        ).any():
            remaining, iterations = remaining[~is_outlier], iterations + 1
        stats = [
            None if np.isnan(x) else float(x)
            for x in (
                remaining.mean(),
                remaining.std(),
                remaining.min(),
                remaining.max(),
            )
        ]
        expected.append(
            (
                name,
                iterations,
                len(remaining),
                int(telemetry[name].count()) - len(remaining),
                *stats,
            )
        )
    assert_rows_equal(jobs.repeated_outlier_clipping(spark, source), expected)
