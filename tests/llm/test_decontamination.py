import random
import re
from itertools import combinations

import numpy as np
import pytest

from fieldmarts.llm.decontamination import SpacedSeeds, find_contamination
from tests.llm.corpus import (
    make_dataframe,
    make_document_rows,
    make_edge_case_rows,
    generate_random_text,
    with_conflicting_columns,
    collect_without_conflicts,
)
from tests.support import assert_rows_equal, settings

RESULT_COLUMNS = ["doc_id", "contaminated", "item_ids", "overlap_words"]


def create_benchmark_df(spark, items):
    return make_dataframe(
        spark,
        [{"item_id": item_id, "text": text} for item_id, text in items],
        "benchmark",
    )


def find_reference_overlaps(row, items):
    """Find overlaps by brute force, comparing every document window with every benchmark item window."""

    def build_windows(words, width):
        return np.lib.stride_tricks.sliding_window_view(
            np.array(list(map(hash, words))), width
        )

    doc_words = re.findall(r"[^\W_]+", (row["text"] or "").lower())
    matched_ids = set()
    covered_positions = set()
    for item_id, item_words in (
        (item_id, (text or "").split()) for item_id, text in items
    ):
        width = min(len(item_words), 13)
        if 1 <= width <= len(doc_words):
            mismatches = (
                (
                    build_windows(doc_words, width)[:, None]
                    != build_windows(item_words, width)
                )
                .sum(axis=2)
                .min(axis=1)
            )
            for start in np.flatnonzero(
                mismatches <= (2 if width == 13 else 1 if width >= 7 else 0)
            ):
                matched_ids.add(item_id)
                covered_positions.update(range(start, start + width))
    return (
        row["doc_id"],
        bool(matched_ids),
        sorted(matched_ids - {None}),
        len(covered_positions),
    )


def test_matches_up_to_two_substitutions_but_not_three(spark):
    item_words = generate_random_text("item", 13).split()
    edits = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = [
        ", ".join(
            "other" if i in positions else word.title()
            for i, word in enumerate(item_words)
        )
        for positions in edits
    ]
    result_df = find_contamination(
        make_dataframe(spark, make_document_rows(texts)),
        create_benchmark_df(spark, [(5, " ".join(item_words))]),
    )
    expected = [
        (True, [5], 13) if len(positions) <= 2 else (False, [], 0)
        for positions in edits
    ]
    assert_rows_equal(
        result_df.select(RESULT_COLUMNS),
        [(doc_id, *result) for doc_id, result in enumerate(expected)],
    )


@pytest.mark.parametrize(
    "max_broadcast_seeds", [10_000, 0], ids=["broadcast", "salted shuffle"]
)
def test_overlaps_match_brute_force_reference(spark, max_broadcast_seeds):
    rng = random.Random(7)

    def generate_repetitive_text(num_words):
        return " ".join(rng.choices(["a", "é", "7"], k=num_words))

    items = [
        *enumerate(map(generate_repetitive_text, (0, 6, 7, 9, 12, 13, 14, 40, 40))),
        (20, None),
    ]
    items += [
        items[7],
        (None, generate_random_text("repeated", 20)),
        (21, generate_random_text("long", 20_000)[-7 * 15 :]),
    ]
    rows = [
        *make_document_rows(
            generate_repetitive_text(rng.randrange(120)) for _ in range(200)
        ),
        *make_edge_case_rows(),
    ]
    docs = with_conflicting_columns(
        make_dataframe(spark, rows), "contaminated", "item_ids", "item_id"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = find_contamination(
            docs,
            with_conflicting_columns(create_benchmark_df(spark, items)),
            max_broadcast_seeds=max_broadcast_seeds,
        )
        actual = [
            [row[name] for name in RESULT_COLUMNS]
            for row in collect_without_conflicts(actual)
        ]
    assert_rows_equal(actual, [find_reference_overlaps(row, items) for row in rows])
    assert 30 < sum(row[1] for row in actual) < 170


def test_substitution_tolerance_scales_with_length_for_short_items(spark):
    items = {
        width: generate_random_text(width, width).split() for width in range(1, 13)
    }
    edits = [
        (width, positions)
        for width in items
        for count in range(3)
        for positions in combinations(range(width), count)
    ]
    texts, expected = [], []
    for doc_id, (width, positions) in enumerate(edits):
        edited_words = [
            "other" if i in positions else word for i, word in enumerate(items[width])
        ]
        texts.append(
            " ".join(
                ["before"] * (doc_id % 3) + edited_words + ["after"] * (doc_id % 2)
            )
        )
        expected.append(
            (doc_id, True, [width], width)
            if len(positions) <= (width >= 7)
            else (doc_id, False, [], 0)
        )
    benchmark_df = create_benchmark_df(
        spark, [(width, " ".join(item)) for width, item in items.items()]
    )
    assert_rows_equal(
        find_contamination(
            make_dataframe(spark, make_document_rows(texts)), benchmark_df
        ).select(RESULT_COLUMNS),
        expected,
    )


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_contamination(
        make_dataframe(spark, make_document_rows([generate_random_text(1, 30)])),
        create_benchmark_df(spark, []),
    )
    assert_rows_equal(result_df.select(RESULT_COLUMNS), [(0, False, [], 0)])


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SpacedSeeds(masks=("######",))
