import math
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fieldmarts.llm import jobs, sharding
from fieldmarts.llm.sharding import (
    CommunicationMatrix,
    draw_hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import (
    make_dataframe,
    make_document_rows,
    make_edge_case_rows,
    with_conflicting_columns,
    collect_without_conflicts,
    write_corpus,
)
from tests.support import assert_rows_equal


def assert_shards_balanced_and_contiguous(assignments, num_shards):
    num_rows = len(assignments)
    assert sorted(assignments) == sorted(
        (i % num_shards, i // num_shards) for i in range(num_rows)
    )


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    group_sizes = np.array([3, 0, 2, 4])
    observed_counts = Counter(
        tuple(draw_hypergeometric(rng, group_sizes, 4).tolist()) for _ in range(2000)
    )
    for sample, count in observed_counts.items():
        probability = math.prod(
            map(math.comb, group_sizes.tolist(), sample)
        ) / math.comb(9, 4)
        assert sum(sample) == 4 and abs(count - 2000 * probability) < 4 * math.sqrt(
            2000 * probability
        )


def test_matrix_has_exact_marginals_for_a_trillion_rows():
    source_sizes = np.array([7 * 10**11, 0, 1, 3 * 10**11 - 6, 5])
    target_sizes = np.full(4, 25 * 10**10)
    matrix = np.array(
        [
            CommunicationMatrix(source_sizes, target_sizes, seed=1).row(source)
            for source in range(5)
        ]
    )
    assert (
        matrix.min() >= 0
        and (matrix.sum(axis=1) == source_sizes).all()
        and (matrix.sum(axis=0) == target_sizes).all()
    )
    assert matrix[0] == pytest.approx(source_sizes[0] / 4, rel=1e-4)


def test_manifest_lists_every_document_once(spark, tmp_path):
    rows = [*make_document_rows(["the same text"] * 100), *make_edge_case_rows()]
    manifest = jobs.document_shards(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    contents = [(row["doc_id"], (row["text"] or "").encode()) for row in rows]
    assert_rows_equal(
        [row[:4] for row in manifest],
        [
            (doc_id, len(text) + 1, zlib.crc32(text), "rows")
            for doc_id, text in contents
        ],
    )
    assert_shards_balanced_and_contiguous(
        [(row.shard, row.slot) for row in manifest], 16
    )


def test_preserves_columns_with_fewer_rows_than_shards(spark):
    sharded_rows = collect_without_conflicts(
        shuffle_into_shards(
            with_conflicting_columns(
                make_dataframe(spark, make_edge_case_rows()), "shard", "slot"
            ),
            50,
        )
    )
    assert_rows_equal(
        [(row["doc_id"], row["text"]) for row in sharded_rows],
        [tuple(row.values()) for row in make_edge_case_rows()],
    )
    assert_shards_balanced_and_contiguous(
        [(row["shard"], row["slot"]) for row in sharded_rows], 50
    )


def test_shuffle_order_is_random_and_depends_only_on_rows_and_seed(spark):
    def run_shuffle(df, seed):
        return (
            shuffle_into_shards(df, 5, ["id"], seed, rows_per_block=300, min_blocks=1)
            .toPandas()
            .sort_values("id")
        )

    df = spark.range(5003)
    baseline = run_shuffle(df, 1)
    repartitioned = run_shuffle(df.repartition(3, -F.col("id")), 1)
    reseeded = run_shuffle(df, 2)
    assert (baseline.to_numpy() == repartitioned.to_numpy()).all()
    assert_shards_balanced_and_contiguous(list(zip(baseline.shard, baseline.slot)), 5)
    correlations = np.corrcoef(
        [baseline.id, baseline.shard, baseline.slot, reseeded.shard, reseeded.slot]
    )
    assert np.abs(correlations - np.eye(5)).max() < 0.06


def test_target_permutations_are_uniformly_distributed():
    source_sizes = np.array([3, 1])
    target_sizes = np.ones(4, np.int64)
    matrices = (
        CommunicationMatrix(source_sizes, target_sizes, seed) for seed in range(2400)
    )
    observed_counts = Counter(
        (*matrix.targets(0), *matrix.targets(1)) for matrix in matrices
    )
    assert set(observed_counts) == set(permutations(range(4))) and all(
        abs(count - 100) < 40 for count in observed_counts.values()
    )


@pytest.mark.parametrize("rows_per_block", [100, 10_000])
def test_hot_key_is_evenly_distributed_independent_of_input_order(
    spark, monkeypatch, rows_per_block
):
    matrices = []
    original_target_of = CommunicationMatrix.target_of
    monkeypatch.setattr(
        CommunicationMatrix,
        "target_of",
        lambda self, *args: matrices.append(self) or original_target_of(self, *args),
    )
    id_col = F.col("id")
    skewed_df = spark.range(3000).select(
        F.when(id_col >= 1000, id_col).alias("key"), (id_col % 50).alias("note")
    )
    skewed_df = skewed_df.withColumn("tags", F.create_map("note", "key"))
    baseline, repartitioned = (
        shuffle_into_shards(
            df, 10, ["key"], rows_per_block=rows_per_block, min_blocks=1
        )
        .drop("tags")
        .collect()
        for df in (
            skewed_df,
            skewed_df.repartition(3).sortWithinPartitions(F.desc("note")),
        )
    )
    assert_rows_equal(baseline, repartitioned)
    assert_rows_equal([row[:2] for row in baseline], skewed_df.drop("tags"))
    assert_shards_balanced_and_contiguous(
        [(row.shard, row.slot) for row in baseline], 10
    )
    hot_key_counts = Counter(row.shard for row in baseline if row.key is None)
    assert all(abs(hot_key_counts[shard] - 100) < 32 for shard in range(10))
    assert (
        max(matrix.source_sizes.max() for matrix in matrices)
        <= sharding.OVERSIZED_BLOCK_FACTOR * rows_per_block
    )


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        shuffle_into_shards(spark.range(90), 3, ["id"], min_blocks=4),
        str(tmp_path / "shards"),
    )
    for shard in range(3):
        part_files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        assert [
            slot
            for part_file in part_files
            for slot in pq.read_table(part_file)["slot"].to_pylist()
        ] == list(range(30))
