import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from fieldmarts.llm import jobs
from fieldmarts.llm.pivots import PivotTable, hamming_links
from fieldmarts.llm.simhash import drop_near_duplicates
from tests.llm.corpus import (
    make_dataframe,
    make_document_rows,
    make_edge_case_rows,
    generate_random_text,
    with_conflicting_columns,
    collect_without_conflicts,
    write_corpus,
)
from tests.support import assert_rows_equal, get_executed_plan, settings


def compute_reference_fingerprint(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def find_pairs_within_hamming_distance(values, max_distance):
    array = np.array([value % 2**64 for value in values], np.uint64)
    return [
        (values[i], values[j])
        for i, j in np.argwhere(
            np.bitwise_count(array[:, None] ^ array) <= max_distance
        )
    ]


def generate_near_duplicate_chain(count):
    """Generate texts where neighbours differ by a few words, so the first and last match only transitively."""
    words = generate_random_text("original", 600).split()
    return [
        " ".join(generate_random_text("edit", 4 * step).split() + words[4 * step :])
        for step in range(count)
    ]


def test_near_duplicate_groups_match_brute_force(spark, tmp_path):
    rows = [
        *make_document_rows(
            generate_near_duplicate_chain(60)[::-1]
            + [generate_random_text("copy", 30)] * 50
            + [generate_random_text("copy", 30).upper()]
        ),
        *make_edge_case_rows(),
    ]
    fingerprints = [compute_reference_fingerprint(row["text"]) for row in rows]
    components = find_reference_components(
        fingerprints, find_pairs_within_hamming_distance(list(set(fingerprints)), 3)
    )
    assert any((a ^ b).bit_count() > 3 for a in fingerprints for b in components[a])

    def get_group_id(fingerprint):
        doc_ids = [
            row["doc_id"]
            for row, other in zip(rows, fingerprints)
            if other in components[fingerprint]
        ]
        return min((doc_id for doc_id in doc_ids if doc_id is not None), default=None)

    actual_df = jobs.near_duplicates(spark, write_corpus(tmp_path, documents=rows))
    assert_rows_equal(
        actual_df,
        [
            (row["doc_id"], f"{value:016x}", get_group_id(value))
            for row, value in zip(rows, fingerprints)
        ],
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        *make_edge_case_rows(),
        {"doc_id": 7, "text": generate_random_text("nameless", 60).upper()},
    ]
    deduplicated_rows = collect_without_conflicts(
        drop_near_duplicates(
            with_conflicting_columns(make_dataframe(spark, rows), "fingerprint")
        )
    )
    assert sorted(row["doc_id"] for row in deduplicated_rows) == [
        7,
        9000,
        9004,
        9005,
        9006,
        9007,
        9100,
        9100,
    ]
    assert {row["fingerprint"] for row in deduplicated_rows} == {"mine"}


def test_text_column_is_shuffled_only_once(spark, tiny):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        plan = get_executed_plan(
            drop_near_duplicates(jobs.read_corpus_table(spark, tiny))
        )
    assert len(re.findall(r"\) Exchange\nInput .*text#", plan)) == 1


@pytest.mark.parametrize(
    ("distance", "max_cell_size"), [(0, 2048), (3, 100), (5, 2048)]
)
def test_hamming_links_preserve_components_in_skewed_cells_and_across_batches(
    spark, distance, max_cell_size
):
    rng = random.Random(distance)
    centres = [0, 0, 0, 2**64 - 1, rng.getrandbits(64)]
    noise_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        for _ in range(900)
    ]
    values = (
        np.unique(
            np.array([rng.choice(centres) ^ mask for mask in noise_masks], np.uint64)
        )
        .view(np.int64)
        .tolist()
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "150"}):
        fingerprints_df = spark.createDataFrame(
            pa.table({"fingerprint": values})
        ).coalesce(2)
        edges = hamming_links(
            fingerprints_df, distance, max_cell_size=max_cell_size
        ).collect()
    assert set(find_reference_components(values, edges).values()) == set(
        find_reference_components(
            values, find_pairs_within_hamming_distance(values, distance)
        ).values()
    )


def test_pivots_prune_most_distant_pairs_and_keep_close_pairs():
    values = np.random.default_rng(0).integers(2**64, size=300, dtype=np.uint64)
    values[1] = values[0] ^ np.uint64(0b10101)
    batches = PivotTable.random(32, 3, seed=1).survivors(
        np.zeros(300, np.uint64), values
    )
    candidate_pairs = [set(pair) for batch in batches for pair in zip(*batch)]
    assert {0, 1} in candidate_pairs and len(candidate_pairs) < 5
