import random

import numpy as np
import pandas as pd
import pytest

from fieldmarts.operators.effects import additive_effects
from fieldmarts.session import create_small_dataframe

FACTORS = {"first": "a", "second": "b", "third": "c"}
RNG = random.Random(9)

DESIGNS = {
    "confounded": [
        (
            f"a{n % 6}",
            f"b{n % 6 + (RNG.random() < 0.2)}",
            RNG.choice([None, "", "null"]),
        )
        for n in range(600)
    ],
    "disconnected": [(f"a{n % 4}", f"b{n % 2}", "same") for n in range(40)],
    "one row": [("a", "a", None)],
}


@pytest.mark.parametrize("design", DESIGNS.values(), ids=DESIGNS)
def test_effects_match_centred_least_squares_solution(spark, design):
    values = np.array([1000 + len(set(levels)) + RNG.gauss(0, 2) for levels in design])
    rows = [(*levels, value) for levels, value in zip(design, values)]
    df = create_small_dataframe(spark, rows, "a string, b string, c string, y double")
    effect_rows = additive_effects(df, FACTORS, "y").collect()
    effects = {
        (row.factor, row.level): row.adjusted_mean - values.mean()
        for row in effect_rows
    }

    indicators = pd.get_dummies(pd.DataFrame(design).fillna("missing")).to_numpy(float)
    expected = indicators @ np.linalg.lstsq(indicators, values, rcond=None)[0]
    predicted = [
        values.mean() + sum(map(effects.get, zip(FACTORS, levels))) for levels in design
    ]
    assert predicted == pytest.approx(expected, abs=1e-6)
    for factor in FACTORS:
        factor_rows = [row for row in effect_rows if row.factor == factor]
        assert sum(row.rows for row in factor_rows) == len(design)
        assert sum(
            row.rows * effects[factor, row.level] for row in factor_rows
        ) == pytest.approx(0, abs=1e-6)
        assert sum(row.rows * row.raw_mean for row in factor_rows) == pytest.approx(
            values.sum()
        )


def test_solver_terminates_when_rounding_error_exceeds_tolerance(spark):
    rows = [
        (
            f"a{n % 2}",
            f"b{n % 3}",
            f"c{n % 7}",
            1e11 + 10 * (n % 2) + RNG.random() / 1000,
        )
        for n in range(100)
    ]
    effects_df = additive_effects(
        create_small_dataframe(spark, rows, "a string, b string, c string, y double"),
        FACTORS,
        "y",
    )
    adjusted_means = {row.level: row.adjusted_mean for row in effects_df.collect()}
    assert adjusted_means["a1"] - adjusted_means["a0"] == pytest.approx(10, abs=0.05)
