"""Deterministic hash-based sampling that depends on row key and seed, never on partitioning or retries."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldmarts.functions.numeric import all_of
from fieldmarts.operators.ranking import first_per_group
from fieldmarts.operators.statistics import compute_distributions, find_values_at_ranks
from fieldmarts.sources.scratch import materialize

SEED = 42
ROWS_PER_SHUFFLE_GROUP = 1000


def lot(key: Column | str, seed: int = SEED) -> Column:
    """Return a seeded 64-bit hash of the key. Distinct 64-bit keys never collide."""
    return F.xxhash64(F.lit(seed), key)


def is_sampled(row_hash: Column, fraction: float) -> Column:
    """Return whether the hash falls in the lowest `fraction` of the 64-bit hash range."""
    return (
        F.lit(True)
        if fraction >= 1
        else row_hash < math.floor(fraction * 2**64) - 2**63
    )


def keyed_sample(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    sample_size: int,
    seed: int = SEED,
) -> DataFrame:
    """Sample about `sample_size` deduplicated rows (all if fewer), returning the key hash `lot` and `columns`."""
    hashed = df.select(lot(F.struct(*keys), seed).alias("lot"), *columns)
    population_size = hashed.agg(F.approx_count_distinct("lot")).collect()[0][0]
    return hashed.where(
        is_sampled(F.col("lot"), sample_size / max(population_size, 1))
    ).distinct()


def with_holdout(
    df: DataFrame, key: str, fraction: Fraction, output_col: str, seed: int = SEED
) -> DataFrame:
    """Flag exactly ceil(fraction * n) rows with the lowest key hashes as holdout, without shuffling rows."""
    hashes = df.select(lot(key, seed).alias("lot"))
    distributions = compute_distributions(hashes, ["lot"])
    holdout_size = math.ceil(fraction * distributions["lot"].count)
    if holdout_size == 0:
        return df.withColumn(output_col, F.lit(False))
    (threshold,) = find_values_at_ranks(
        hashes, distributions, [("lot", holdout_size - 1)]
    ).values()
    return df.withColumn(output_col, lot(key, seed) <= threshold)


def group_folds(
    df: DataFrame, group_col: str, num_folds: int, seed: int = SEED
) -> list[Column]:
    """Return one predicate per non-empty fold of a random group k-fold split, balanced by group count."""
    hashes = materialize(df.select(lot(group_col, seed).alias("lot")).distinct())
    distributions = compute_distributions(hashes, ["lot"])
    num_groups = distributions["lot"].count
    ranks = {
        ("lot", num_groups * fold // num_folds)
        for fold in range(num_folds)
        if num_groups
    }
    starts = sorted(find_values_at_ranks(hashes, distributions, ranks).values())
    ends = [start - 1 for start in starts[1:]] + [2**63 - 1]
    return [
        lot(group_col, seed).between(start, end) for start, end in zip(starts, ends)
    ]


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    key: str,
    sample_size: int,
    weight_col: str,
    seed: int = SEED,
) -> DataFrame:
    """Sample `sample_size` rows per stratum (all if fewer), weighted by inverse sampling probability."""
    weights = df.groupBy(*[F.col(name).alias(f"_of_{name}") for name in strata]).agg(
        (F.count("*") / F.least(F.count("*"), F.lit(sample_size))).alias(weight_col)
    )
    sampled = first_per_group(
        df.withColumn("_lot", lot(key, seed)), strata, ["_lot", key], sample_size
    )
    join_condition = all_of(
        F.col(name).eqNullSafe(F.col(f"_of_{name}")) for name in strata
    )
    return sampled.join(weights, join_condition).select(*df.columns, weight_col)


def with_permuted(
    df: DataFrame, key: str, columns: Mapping[str, str], seed: int = SEED
) -> DataFrame:
    """Add randomly permuted copies of columns; `columns` maps each output name to its source column.

    Rows are hash-partitioned into groups of about a thousand, randomly ordered, and their values
    rotated by one row. Every value is used exactly once and is equally likely to land on any other row.
    """
    num_groups = max(1, math.ceil(df.count() / ROWS_PER_SHUFFLE_GROUP))
    window = Window.partitionBy(F.pmod(lot(key, seed), F.lit(num_groups))).orderBy(
        lot(key, seed + 1), key
    )
    values = F.struct(
        *[F.col(source_col).alias(name) for name, source_col in columns.items()]
    )
    permuted = F.coalesce(F.lead(values).over(window), F.first(values).over(window))
    return df.withColumn("_received", permuted).select(*df.columns, "_received.*")
