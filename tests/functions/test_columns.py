import math
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fieldmarts.functions import numeric, temporal
from fieldmarts.session import create_small_dataframe
from tests.support import assert_rows_equal, timestamp_at, settings


def test_non_finite_values_become_null_or_default(spark):
    df = create_small_dataframe(
        spark,
        [(x,) for x in (1.5, -1e308, math.nan, math.inf, -math.inf, None)],
        "x double",
    )
    assert_rows_equal(
        df.select(numeric.finite("x"), numeric.finite_or("x", 7.0)),
        [(1.5, 1.5), (-1e308, -1e308), *[(None, 7.0)] * 4],
    )


def test_deterministic_mean_is_exact_for_constant_values(spark):
    means = (
        spark.range(1000)
        .groupBy(F.floor(F.sqrt("id")))
        .agg(numeric.deterministic_mean(F.lit(47.3)).alias("mean"))
    )
    assert {row.mean for row in means.collect()} == {47.3}


def test_deterministic_mean_is_order_independent(spark):
    rng = random.Random(1)
    values = [round(rng.uniform(0, 200), 2) for _ in range(300)]
    rows = [
        (group, value)
        for group in range(40)
        for value in rng.sample(values, len(values))
    ]
    means = (
        create_small_dataframe(spark, rows, "g int, x double")
        .groupBy("g")
        .agg(numeric.deterministic_mean("x"), F.avg("x"))
        .collect()
    )
    assert {row[1] for row in means} == {math.fsum(values) / len(values)}
    assert len({row[2] for row in means}) > 1


def test_weighted_mean_ignores_weights_of_null_values(spark):
    df = create_small_dataframe(
        spark, [(1.0, 1), (4.0, 2), (None, 100)], "x double, w int"
    )
    assert_rows_equal(df.agg(numeric.weighted_mean("x", "w")), [(3.0,)])


@pytest.mark.parametrize(
    "zone", ["UTC", "Europe/Berlin", "America/New_York", "Asia/Kathmandu"]
)
def test_time_arithmetic_ignores_session_time_zone(spark, zone):
    pairs = [
        (timestamp_at(50.5), timestamp_at(52, microseconds=1)),
        (timestamp_at(52), timestamp_at(49)),
        (datetime(1969, 12, 31, 23, 30), timestamp_at()),
    ]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        actual = create_small_dataframe(
            spark, pairs, "a timestamp_ntz, b timestamp_ntz"
        ).select(
            temporal.hour_start(temporal.hour_number("a")),
            temporal.hours_between("a", "b"),
        )
        assert [tuple(row) for row in actual.collect()] == [
            (a.replace(minute=0), (b - a).total_seconds() / 3600) for a, b in pairs
        ]


def test_period_number_handles_pre_epoch_timestamps(spark):
    timestamps = create_small_dataframe(
        spark,
        [(datetime(1969, 12, 31, 23),), (datetime(1970, 1, 1, 5),)],
        "t timestamp_ntz",
    )
    assert_rows_equal(timestamps.select(temporal.period_number("t", 6)), [(-1,), (0,)])


def test_hour_number_of_rejects_unaligned_timestamp():
    with pytest.raises(ValueError, match="not on the hour"):
        temporal.hour_number_of(timestamp_at(0.5))


def test_percent_of_day_rounds_half_to_even_and_is_uncapped(spark):
    minutes = create_small_dataframe(spark, [(9,), (45,), (2880,)], "m bigint")
    assert_rows_equal(
        minutes.select(temporal.percent_of_day("m")), [(0.62,), (3.12,), (200.0,)]
    )
