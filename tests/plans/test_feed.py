"""Tests comparing the feed parser with Python's JSON parser. All payloads are synthetic or deliberately corrupted."""

import json
import math
import random
import re
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest

from fieldmarts import jobs, schemas
from fieldmarts.plans.telemetry import feed
from fieldmarts.sources.lake import Lake
from fieldmarts.sources.workspace import Workspace
from tests import datasets
from tests.support import assert_rows_equal, timestamp_at, add_row_ids

TIMESTAMP_FIELD = '"ts":"2025-03-30T02:30:00"'
VALID_PAYLOAD = (
    '{"well_id":"W1",'
    + TIMESTAMP_FIELD
    + ',"flow_rate_tpd":1.5e1,"unit":{"a":[1,"}"]},"downtime_min":-3}'
)

# Valid and invalid JSON values to test with every key.
JSON_VALUES = """
    null true [] {} [1] {"a":1,"a":2} [{"a":1,"a":2}] "" "5" "W1" "w1" "W\\u0031" "{" "[1]" 0 -0 5 5.0 5e0 1E2 -0.0 0.1
    2147483647 2147483648 -2147483648 -2147483649 9223372036854775808 123456789012345678901234567890123456789012
    0.123456789012345678901234567890123456789012 1e308 1e999 -1e999 1e-999 NaN Infinity -Infinity 01 +1 1. .5 0x10 'W1'
    "2025-04-01T06:00:00" "2025-04-01T06:00:00.5" "2025-04-01T06:00:00.123456" "2025-04-01T06:00:00.1234567"
    "2025-04-01T06:00:00." "2025-04-01T06:00:00Z" "2025-04-01T06:00:00\\n" "2025-04-01T06:00" "2025-04-01"
    "2025-02-29T00:00:00" "2024-02-29T00:00:00" "2025-04-01T24:00:00" "2025-04-01T23:59:60" "2025-4-1T06:00:00"
    "0000-01-01T00:00:00" "0001-01-01T00:00:00" "1582-10-10T00:00:00" "9999-12-31T23:59:59" "２０２５-04-01T06:00:00"
""".split()

PAYLOAD_TEMPLATES = [
    "%s",
    " \n\t%s\r ",
    "%s x",
    "%s,",
    "%s]",
    "%s}",
    "%s{}",
    "%s,{}",
    "[%s]",
]
PAYLOAD_TEMPLATES += ['%s,{"seal":1}]}', "\ufeff%s", "%s\0"]


def generate_payloads():
    rng = random.Random(3)
    yield from (
        None,
        "",
        " ",
        "null",
        "42",
        '"text"',
        "{}",
        "{" + TIMESTAMP_FIELD.upper() + "}",
        "{" + TIMESTAMP_FIELD + ',"seal":{}}',
    )
    yield from (template % VALID_PAYLOAD for template in PAYLOAD_TEMPLATES)
    yield from (VALID_PAYLOAD[:length] for length in range(len(VALID_PAYLOAD)))
    for key in (*feed.FIELDS, "seal", "Well_ID"):
        for value in JSON_VALUES:
            yield f'{{{TIMESTAMP_FIELD},"{key}":{value}}}'
            yield f'{{"{key}":{rng.choice(JSON_VALUES)}, {TIMESTAMP_FIELD}, "{key}" : {value}}}'
    for _ in range(1500):
        position = rng.randrange(len(VALID_PAYLOAD))
        yield VALID_PAYLOAD[:position] + rng.choice(
            [*'"\\,:{}]0 \té', ""]
        ) + VALID_PAYLOAD[position + 1 :]


def refuse(constant):
    raise ValueError(constant)


def expected_row(payload, well_ids):
    try:
        message = json.loads(payload, parse_constant=refuse)
    except (TypeError, ValueError):
        message = None
    if not isinstance(message, dict):
        return ("malformed", *[None] * 7)
    try:
        ts = datetime.fromisoformat(
            re.fullmatch(
                r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?", message["ts"], re.A
            )[0]
        )
    except (KeyError, TypeError, ValueError):
        return ("bad_ts", *[None] * 7)
    well_id = message.get("well_id")
    downtime = message.get("downtime_min", 0)
    measures = [message.get(name) for name in schemas.GAUGE_MEASURES]
    if not (
        (well_id is None or isinstance(well_id, str))
        and all(
            value is None or (type(value) in (int, float) and math.isfinite(value))
            for value in measures
        )
        and (
            downtime is None or (type(downtime) is int and -(2**31) <= downtime < 2**31)
        )
    ):
        return ("bad_value", *[None] * 7)
    if well_id is not None and well_id not in well_ids:
        return ("unknown_well", *[None] * 7)
    return (
        "accepted",
        well_id,
        ts,
        *[None if value is None else float(value) for value in measures],
        downtime,
    )


def expected_rows(source):
    well_ids = {row["well_id"] for row in datasets.load_rows(source, schemas.WELLS)}
    messages = {
        row["message_id"]: row["payload"]
        for row in datasets.load_rows(source, schemas.TELEMETRY_FEED)
    }
    return [
        (message_id, *expected_row(payload, well_ids))
        for message_id, payload in messages.items()
    ]


def test_generated_payloads_match_reference_parser(spark, tmp_path):
    messages = add_row_ids(
        (
            {"received_at": timestamp_at(), "payload": payload}
            for payload in generate_payloads()
        ),
        "message_id",
    )
    source = datasets.write_source(
        tmp_path, telemetry_feed=messages * 2, wells=[{"well_id": "W1"}]
    )
    loaded = {
        row[0]: tuple(row) for row in jobs.telemetry_feed_load(spark, source).collect()
    }
    for row in expected_rows(source):
        assert loaded.pop(row[0]) == row, messages[row[0] - 1]["payload"]
    assert not loaded


@pytest.mark.parametrize("tables", ["ordinary", "hostile", "blank", "empty"])
def test_full_feed_matches_reference_parser(spark, request, tables):
    source = request.getfixturevalue(tables)
    assert_rows_equal(jobs.telemetry_feed_load(spark, source), expected_rows(source))


def test_rerun_after_failure_appends_only_missing_rows(
    spark, tiny, tmp_path, monkeypatch
):
    original_append = Lake.append

    def fail_on_quarantine_append(lake, df, table):
        if table is feed.QUARANTINE:
            raise OSError("stopped")
        original_append(lake, df, table)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Lake, "append", fail_on_quarantine_append)
        jobs.telemetry_feed_load(spark, tiny, tmp_path)
    for _ in range(2):
        assert_rows_equal(
            jobs.telemetry_feed_load(spark, tiny, tmp_path), expected_rows(tiny)
        )

    payloads_by_id = {
        row["message_id"]: row["payload"]
        for row in datasets.load_rows(tiny, schemas.TELEMETRY_FEED)
    }
    assert_rows_equal(
        Workspace(spark, tmp_path)
        .feed.read(spark, feed.QUARANTINE)
        .select("message_id", "reason", "payload"),
        [
            (*row[:2], payloads_by_id[row[0]])
            for row in expected_rows(tiny)
            if row[1] != "accepted"
        ],
    )


@pytest.mark.parametrize("tables", ["ordinary", "hostile", "empty"])
def test_latency_is_aggregated_by_received_date(spark, request, tables):
    source = request.getfixturevalue(tables)
    lags = defaultdict(dict)
    for row in datasets.load_rows(source, schemas.TELEMETRY_FEED):
        if expected_row(row["payload"], ())[0] in ("accepted", "unknown_well"):
            lag = row["received_at"] - datetime.fromisoformat(
                json.loads(row["payload"])["ts"]
            )
            lags[row["received_at"].date()][row["message_id"]] = (
                lag.total_seconds() / 3600
            )
    lag_hours_by_day = {
        day: np.array(list(message_lags.values())) for day, message_lags in lags.items()
    }
    assert_rows_equal(
        jobs.feed_latency(spark, source),
        [
            (
                day,
                len(lag_hours),
                int((lag_hours > 1).sum()),
                *np.quantile(lag_hours, [0.5, 0.99, 1]),
            )
            for day, lag_hours in lag_hours_by_day.items()
        ],
    )
