"""Check the sweep-based time joins against brute-force pairwise comparisons."""

import math
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from fieldmarts.operators.running import min_fold, sum_fold
from fieldmarts.operators.time_joins import (
    asof_join,
    covering_totals,
    aggregate_trailing_window,
)
from fieldmarts.session import create_small_dataframe
from tests.support import assert_rows_equal, timestamp_at

SCHEMA = "id bigint, key string, ts timestamp_ntz"


def generate_boundary_events(seed, count, keys=("hot", "hot", "a", "b", "c", None)):
    """Generate events within one microsecond of a whole hour to exercise window boundaries."""
    rng = random.Random(seed)
    return [
        (
            n,
            rng.choice(keys),
            timestamp_at(rng.randrange(60), rng.choice([-1, 0, 0, 1])),
        )
        for n in range(count)
    ]


@pytest.mark.parametrize("same_time", ["previous", "following"])
def test_asof_join(spark, same_time):
    probes = generate_boundary_events(1, 900)
    events = generate_boundary_events(2, 500, keys=("hot", "a", None))
    expected = []
    for probe_id, key, ts in probes:
        matches = sorted(
            (event_ts, event_id)
            for event_id, event_key, event_ts in events
            if key is not None and event_key == key
        )
        earlier = [
            event_id
            for event_ts, event_id in matches
            if event_ts < ts or (event_ts == ts and same_time == "previous")
        ]
        later = [event_id for _, event_id in matches[len(earlier) :]]
        expected.append(
            (probe_id, earlier[-1] if earlier else None, later[0] if later else None)
        )
    input_dfs = (
        create_small_dataframe(spark, rows, SCHEMA) for rows in (probes, events)
    )
    joined_df = asof_join(
        *input_dfs, "key", "ts", previous="last", following="next", same_time=same_time
    )
    assert_rows_equal(joined_df.select("id", "last.id", "next.id"), expected)


@pytest.mark.parametrize("include_start", [True, False])
@pytest.mark.parametrize("include_end", [True, False])
def test_aggregate_trailing_window(spark, include_start, include_end):
    probes = generate_boundary_events(3, 600)
    events = generate_boundary_events(4, 900, keys=("hot", "hot", "a", "b", None))
    expected = []
    for probe_id, key, end in probes:
        start = end - timedelta(hours=7)
        inclusive_bounds = [start] * include_start + [end] * include_end
        ids_in_window = [
            n
            for n, event_key, ts in events
            if key and event_key == key and (start < ts < end or ts in inclusive_bounds)
        ]
        expected.append(
            (
                probe_id,
                sum(ids_in_window) if ids_in_window else None,
                min(ids_in_window, default=None),
            )
        )
    input_dfs = (
        create_small_dataframe(spark, rows, SCHEMA) for rows in (probes, events)
    )
    folds = {"sum": sum_fold("id"), "least": min_fold("id")}
    aggregated_df = aggregate_trailing_window(
        *input_dfs,
        "key",
        "ts",
        7,
        folds,
        include_start=include_start,
        include_end=include_end
    )
    assert_rows_equal(aggregated_df.select("id", "sum", "least"), expected)


def test_covering_totals(spark):
    rng = random.Random(5)
    probes = generate_boundary_events(6, 900)
    ranges = []
    for _, key, start in generate_boundary_events(7, 400):
        end = rng.choice([None, start + timedelta(hours=rng.randrange(-2, 9))])
        ranges.append((key, start, end, rng.choice([None, 0.1, -2.7])))
    ranges += [
        ("hot", timestamp_at(3), timestamp_at(5), 1e200),
        *[("a", timestamp_at(1), timestamp_at(30), 0.3)] * 2,
    ]
    expected = []
    for probe_id, key, ts in probes:
        amounts = [
            amount
            for range_key, start, end, amount in ranges
            if key and end and range_key == key and start <= ts < end
        ]
        expected.append(
            (probe_id, math.fsum(amount or 0 for amount in amounts), len(amounts))
        )
    totals_df = covering_totals(
        create_small_dataframe(spark, probes, SCHEMA),
        create_small_dataframe(
            spark,
            ranges,
            "key string, start timestamp_ntz, end timestamp_ntz, amount double",
        ),
        "key",
        "ts",
        "start",
        "end",
        {"sum": F.col("amount")},
        count="ranges",
    )
    assert_rows_equal(totals_df.select("id", "sum", "ranges"), expected)
