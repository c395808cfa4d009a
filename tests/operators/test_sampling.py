import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldmarts.operators.sampling import (
    group_folds,
    is_sampled,
    lot,
    stratified_sample,
    with_holdout,
    with_permuted,
)
from tests.support import assert_rows_equal


@pytest.mark.parametrize("count", [0, 1, 5, 6, 126, 50_000])
def test_holdout_has_exact_size_and_is_independent_of_partitioning(spark, count):
    def get_holdout_ids(df):
        return {
            row.id
            for row in with_holdout(df, "id", Fraction(1, 5), "is_test")
            .where("is_test")
            .collect()
        }

    holdout_ids = get_holdout_ids(spark.range(count))
    assert len(holdout_ids) == math.ceil(count / 5)
    assert get_holdout_ids(spark.range(count - 1, -1, -1, 3)) == holdout_ids


@pytest.mark.parametrize(("groups", "sizes"), [(10, [3, 3, 4]), (2, [1, 1]), (1, [1])])
def test_folds_are_balanced_and_do_not_split_groups(spark, groups, sizes):
    df = spark.range(100).select((F.col("id") % groups).alias("group"))
    folds = [df.where(condition) for condition in group_folds(df, "group", 3)]
    assert [fold.distinct().count() for fold in folds] == sizes
    assert sum(fold.count() for fold in folds) == 100


def test_hash_sampling_matches_requested_fraction(spark):
    assert spark.range(100_000).where(
        is_sampled(lot("id"), 0.1)
    ).count() == pytest.approx(10_000, rel=0.03)


@pytest.mark.parametrize("size", [100, 1500])
def test_stratified_sample_keeps_rare_strata_and_reweights_common_strata(spark, size):
    stratum = (
        F.when(F.col("id") < 7, "rare")
        .when(F.col("id") < 2007, None)
        .otherwise("common")
        .alias("stratum")
    )
    population_df = spark.range(12_007).select("id", stratum)
    sample = stratified_sample(
        population_df, ["stratum"], "id", size, "weight"
    ).collect()
    assert Counter((row.stratum, row.weight) for row in sample) == {
        ("rare", 1.0): 7,
        (None, 2000 / size): size,
        ("common", 10_000 / size): size,
    }
    assert_rows_equal(
        stratified_sample(
            population_df.repartition(5), ["stratum"], "id", size, "weight"
        ),
        sample,
    )


def test_permutation_preserves_values_and_removes_correlation(spark):
    pairs = with_permuted(spark.range(5000), "id", {"other": "id"}).collect()
    assert sorted(row.other for row in pairs) == list(range(5000))
    assert abs(np.corrcoef(np.array(pairs).T)[0, 1]) < 0.05
