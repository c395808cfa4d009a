import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fieldmarts.operators.ranking import (
    descending,
    first_per_group,
    group_quantiles,
    with_average_rank,
    with_row_number,
)
from fieldmarts.operators.running import (
    max_fold,
    min_fold,
    moments_fold,
    with_running_aggregates,
    sum_fold,
)
from fieldmarts.session import create_small_dataframe
from tests.support import assert_rows_equal, timestamp_at, get_executed_plan, settings


@pytest.fixture(scope="module")
def rows():
    """Return rows with two hot keys (one null), a heavily repeated timestamp, and null values and timestamps."""
    rng = random.Random(2)
    return [
        (
            row_id,
            rng.choice(["hot", None, f"key {rng.randrange(200)}"]),
            rng.choice(
                [
                    timestamp_at(50),
                    timestamp_at(rng.randrange(99), rng.randrange(3)),
                    timestamp_at(rng.random()),
                    None,
                ]
            ),
            rng.choice([None, 64.0, round(rng.uniform(-5, 5), 1)]),
        )
        for row_id in range(4000)
    ]


@pytest.fixture(scope="module")
def events(spark, rows):
    return create_small_dataframe(
        spark, rows, "id bigint, key string, ts timestamp_ntz, x double"
    )


@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "overall"])
@pytest.mark.parametrize("partitions", ["1", "8", "50"])
def test_running_aggregates_match_window_functions(spark, events, keys, partitions):
    window = Window.partitionBy(*keys).orderBy("ts", "id")
    reverse_window = Window.partitionBy(*keys).orderBy(F.desc("ts"), F.desc("id"))
    expected_df = events.select(
        "id",
        F.sum("x").over(window),
        F.max(F.col("x") + F.col("id")).over(window),
        F.min(F.col("x") + F.col("id")).over(reverse_window),
        F.avg("x").over(reverse_window),
        F.zeroifnull(
            F.var_pop("x").over(reverse_window) * F.count("x").over(reverse_window)
        ),
    )
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        aggregated_df = with_running_aggregates(
            events,
            keys,
            ["ts", "id"],
            forward={"sum": sum_fold("x"), "high": max_fold(F.col("x") + F.col("id"))},
            backward={
                "low": min_fold(F.col("x") + F.col("id")),
                "rest": moments_fold("x"),
            },
        )
        assert_rows_equal(
            aggregated_df.select(
                "id", "sum", "high", "low", "rest.mean", "rest.squares"
            ),
            expected_df,
        )


@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "overall"])
def test_hot_keys_are_split_across_partitions(spark, events, keys):
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"},
    ):
        aggregated_df = with_running_aggregates(
            events, keys, ["ts", "id"], forward={"sum": sum_fold("x")}
        )
        partition_stats = (
            aggregated_df.groupBy(F.spark_partition_id())
            .agg(F.count("*").alias("rows"), F.max("sum"))
            .collect()
        )
    assert max(stats.rows for stats in partition_stats) < events.count() / 6


def test_planning_scales_to_thousands_of_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "8000"}):
        numbered_df = with_row_number(
            spark.range(400_000).where("id > 9"), ["id"], "place"
        )
        assert numbered_df.where("place <> id - 9").count() == 0


def test_moments_are_numerically_stable_with_large_offset(spark):
    values = [1e9 + (i % 7) / 64 for i in range(2000)]
    df = create_small_dataframe(spark, enumerate(values), "id bigint, x double")
    last_row = (
        with_running_aggregates(df, [], ["id"], forward={"all": moments_fold("x")})
        .where("id = 1999")
        .first()
    )
    assert last_row.all.squares == pytest.approx(np.var(values) * len(values), rel=1e-5)


def test_row_numbers_follow_sort_order(events, rows):
    numbered_df = with_row_number(events, [*descending("x"), "id"], "place")
    expected = sorted(rows, key=lambda row: (row[3] is None, -(row[3] or 0), row[0]))
    assert_rows_equal(
        numbered_df.select("place", "id"),
        [(row_number, row[0]) for row_number, row in enumerate(expected, start=1)],
    )


def test_ties_get_average_rank(events, rows):
    expected = pd.Series([row[3] for row in rows], dtype=float).rank(ascending=False)
    assert_rows_equal(
        with_average_rank(events, "x", "rank").select("id", "rank"),
        [
            (row_id, None if np.isnan(rank) else rank)
            for row_id, rank in enumerate(expected)
        ],
    )


def test_group_quantiles_match_numpy(events, rows):
    groups = {}
    for row_id, key, _, x in rows:
        if x is not None:
            groups.setdefault(key, []).append(x + row_id % 97)
    counts_df = (
        events.dropna(subset="x")
        .groupBy("key", (F.col("x") + F.col("id") % 97).alias("x"))
        .count()
    )
    assert_rows_equal(
        group_quantiles(counts_df, ["key"], "x", {"median": 0.5, "p90": 0.9}),
        [(key, *np.quantile(values, [0.5, 0.9])) for key, values in groups.items()],
    )


def test_group_limit_is_applied_before_shuffle(spark):
    top_df = first_per_group(
        spark.range(100).withColumn("key", F.col("id") % 2), ["key"], [F.desc("id")], 2
    )
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)
    assert_rows_equal(top_df, [(99, 1), (97, 1), (98, 0), (96, 0)])
