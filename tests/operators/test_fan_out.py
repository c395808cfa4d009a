import pytest
from pyspark.sql import functions as F

from fieldmarts.operators import fan_out
from fieldmarts.operators.fan_out import fan_out_join
from tests.support import assert_rows_equal, settings


@pytest.fixture(scope="module")
def sides(spark):
    """Return skewed join inputs: key 0 covers a third of each side, and some keys are null or unmatched."""
    join_key = (
        F.when(F.col("id") % 3 == 0, 0)
        .when(F.col("id") % 11 > 0, F.col("id") % 400)
        .alias("key")
    )
    return spark.range(0, 1500, 1, 1).select("id", join_key), spark.range(240).select(
        F.col("id").alias("partner"), join_key
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join(sides, how):
    left_df, right_df = sides
    assert_rows_equal(
        fan_out_join(left_df, right_df, ["key"], how),
        left_df.join(right_df, "key", how),
    )


def test_hot_key_output_is_spread_across_partitions(sides):
    partition_counts = (
        fan_out_join(*sides, ["key"], "inner")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    sizes = [row["count"] for row in partition_counts]
    assert max(sizes) < sum(sizes) / 3


@pytest.mark.parametrize(
    ("threshold", "most_rows", "strategy"),
    [
        ("10MB", 1000, "BroadcastHashJoin"),
        ("1k", 1000, "ShuffledHashJoin"),
        ("-1", 1000, "ShuffledHashJoin"),
        ("1k", 1, "SortMergeJoin"),
    ],
)
def test_uses_sort_merge_join_only_if_build_side_may_exceed_memory(
    spark, monkeypatch, threshold, most_rows, strategy
):
    monkeypatch.setattr(fan_out, "MAX_HASHED_ROWS", most_rows)
    right_df = spark.range(1000).select(
        (F.col("id") % 500).alias("id"), F.col("id").alias("partner")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined_df = fan_out_join(spark.range(600), right_df, ["id"], "left")
        assert strategy in joined_df._jdf.queryExecution().executedPlan().toString()
        assert_rows_equal(
            joined_df,
            [(i % 500, i) for i in range(1000)] + [(i, None) for i in range(500, 600)],
        )
