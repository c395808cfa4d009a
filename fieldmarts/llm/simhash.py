"""Near-duplicate document detection using SimHash (Charikar, 2002)."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fieldmarts.llm.batches import map_text_batches
from fieldmarts.llm.frames import document_key, lookup, unique_column_name
from fieldmarts.llm.pivots import BITS, hamming_links
from fieldmarts.operators.components import connected_components
from fieldmarts.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of UTF-8 text as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hashes of more than half of the shingles. Only ASCII letters are
    lowercased, and words are split on ASCII whitespace. Every occurrence of a shingle counts. Text with fewer
    than `shingle_words` words forms a single shingle, and text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*[words[start:] for start in range(min(shingle_words, len(words)))]),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near-duplicates, returning one row (doc_id, fingerprint, component_id) per document.

    Fingerprints are linked if they differ in at most `max_distance` bits, and `component_id` is the smallest
    id in the connected component. Fingerprints are deduplicated before the search, so any number of exact
    copies contributes a single row.

    Null and empty texts have fingerprint zero, which is matched like any other. Duplicate rows are preserved.
    Null ids are ignored when choosing `component_id`, so it is null only if all ids in the group are null.
    Texts are not truncated, and empty input gives empty output. Columns other than `doc_id` and `text` are
    ignored, regardless of their names.
    """
    fingerprints = _fingerprints(docs, shingle_words)
    labelled = lookup(
        fingerprints,
        "fingerprint",
        materialize(group_representatives(fingerprints, max_distance)),
        "leader",
    )
    return labelled.select(
        "document.doc_id",
        "fingerprint",
        F.col("leader.document.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the `near_duplicate_groups`.

    The row with the smallest id is kept. Ties are broken by a hash of the text, then arbitrarily.
    """
    key_col = unique_column_name(docs, "_document")
    groups = group_representatives(_fingerprints(docs, shingle_words), max_distance)
    representatives = groups.where("first = leader").select(
        F.col("leader.document").alias(key_col)
    )
    # Match the join key types exactly so that dropDuplicates can reuse the join's partitioning.
    keyed = docs.withColumn(
        key_col, document_key().cast(representatives.schema[key_col].dataType)
    )
    return (
        keyed.join(representatives, key_col, "left_semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def group_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Aggregate (document, fingerprint) rows into one (fingerprint, uses, first, leader) row per fingerprint.

    `first` holds the smallest `document` with that fingerprint, and `leader` the smallest in its connected component.
    """
    first_doc = F.min(
        F.struct(F.isnull("document.doc_id").alias("is_nameless"), "document")
    ).alias("first")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.count("*").alias("uses"), first_doc)
    )
    components = connected_components(hamming_links(distinct, max_distance)).toDF(
        "fingerprint", "component"
    )
    members = materialize(
        distinct.join(components, "fingerprint").select(
            "fingerprint", "first", "component"
        )
    )
    representatives = materialize(
        members.groupBy("component").agg(
            F.count("*").alias("uses"), F.min("first").alias("leader")
        )
    )
    assignments = lookup(members, "component", representatives, "leader").select(
        "fingerprint", "leader"
    )
    return distinct.join(assignments, "fingerprint", "left").withColumn(
        "leader", F.coalesce("leader", "first")
    )


def _fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    return materialize(
        docs.select(
            document_key().alias("document"),
            _fingerprint_column(shingle_words).alias("fingerprint"),
        )
    )


def _fingerprint_column(shingle_words: int) -> Column:
    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [fingerprint(text, shingle_words) for text in encoded], pa.int64()
        )

    return map_text_batches(fingerprint_batch, "long")
