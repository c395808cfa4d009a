"""Tests for secret scanning. All credentials are fake and built from arbitrary characters."""

import hashlib
import math
import random
import re
import string

import pytest

from fieldmarts.llm import jobs
from tests.llm.corpus import make_document_rows, read_stored_rows, write_corpus
from tests.support import assert_rows_equal

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = {
    "assign": (re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
}


def find_reference_spans(text):
    matches = [
        (match.start(), priority, rule_name, match.end())
        for priority, (rule_name, (pattern, group, min_length)) in enumerate(
            RULES.items()
        )
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [(rule_name, start, end) for start, _, rule_name, end in sorted(matches)]


def test_known_secret_patterns_match_regex_reference(spark, tmp_path):
    rng = random.Random(3)
    fragments = [
        "token",
        "API_KEY",
        "paſſword",
        "=",
        " : '",
        '"',
        "AKIA",
        "X7" * 4,
        "0f" * 6,
        " ",
        "\n",
        "é\U0001f6e2",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)]
    rows = make_document_rows(
        [
            *texts,
            "token=token: abcdefg",
            f"secret={'ab' * 12}",
            "passwd=123456 " * 3000,
            None,
            "",
        ]
    )

    def build_expected_row(row):
        spans = find_reference_spans(row["text"])
        digest = hashlib.sha256(
            ",".join("%s:%d:%d" % span for span in spans).encode()
        ).hexdigest()
        return (
            row["doc_id"],
            *[sum(span[0] == rule_name for span in spans) for rule_name in RULES],
            digest,
        )

    actual_rows = jobs.document_secrets(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    assert_rows_equal([row[:5] for row in actual_rows], map(build_expected_row, rows))
    for row in actual_rows:
        pattern_spans = [
            span for span in row.spans.split(",") if not span.startswith("random:")
        ]
        assert (
            hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
            == row.base_sha256
        )
