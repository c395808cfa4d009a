import re
import string
from collections import Counter
from itertools import accumulate

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldmarts.llm import batches
from fieldmarts.llm.batches import Tokens, iter_slices
from fieldmarts.llm.columns import running_sum
from fieldmarts.llm.frames import lookup, training_sample
from tests import support


def test_running_sum_handles_varying_array_lengths(spark):
    arrays_df = spark.range(20).select(
        F.slice(F.sequence(F.lit(3), F.lit(30)), 1, F.col("id")).alias("values")
    )
    for values, sums in arrays_df.select(
        "values", running_sum(F.col("values"))
    ).collect():
        assert sums == list(accumulate(values))


def test_lookup_distributes_hot_keys_with_null_and_non_null_values(spark):
    join_key = F.when(F.col("id") % 3 < 2, F.col("id") % 3).otherwise(F.col("id"))
    skewed_df = spark.range(6000).withColumn("key", join_key)
    lookup_df = (
        skewed_df.groupBy("key")
        .agg(F.count("*").alias("uses"))
        .withColumn("value", F.nullifzero("key"))
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with support.settings(spark, shuffle_join_conf):
        joined_rows = (
            lookup(skewed_df, "key", lookup_df, "value")
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert len(joined_rows) == 6000 and all(
        row.value == (row.key or None) for row in joined_rows
    )
    assert max(Counter(row.task for row in joined_rows).values()) < 1000


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = spark.range(2000).toDF("doc_id")
    first, second = (
        training_sample(df, ["doc_id"], 100, 1).collect()
        for df in (docs, docs.repartition(5))
    )
    assert first == second and 60 < len(first) <= 100


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text("aB9é\U0001f6e2 \n.#", max_size=12), max_size=5))
def test_tokenization_matches_regex_reference(texts):
    punctuation = re.escape(string.punctuation)
    tokens = Tokens.of_words(pa.array(["skipped", *texts], pa.string())[1:])
    actual = tokens.distinct.take(tokens.codes).to_pylist()
    for text, start, end in zip(
        texts, tokens.bounds[:-1], tokens.bounds[1:], strict=True
    ):
        assert actual[start:end] == re.findall(
            rf"[{punctuation}]+|[^\s{punctuation}]+", text.lower()
        )


def test_iter_slices_yields_each_text_once_without_splitting(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 4)
    slices = [
        text_slice.to_pylist()
        for text_slice in iter_slices(pa.array(["ab", "", "c", "long text", "d", ""]))
    ]
    assert slices == [["ab", "", "c", "long text"], ["d", ""]]


def test_words_differing_only_in_last_byte_or_length_get_distinct_codes():
    words = [
        char * length + suffix
        for char in "aé"
        for length in range(1, 12)
        for suffix in ("", "b", "c", "\0", "\0\0")
    ]
    tokens = Tokens.of_words(pa.array([" ".join(words), *map(str.upper, words)]))
    assert tokens.distinct.to_pylist() == words
    assert tokens.codes.tolist() == [*range(len(words))] * 2
