import math

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from fieldmarts import schemas
from fieldmarts.ml.encoding import OneHot, index_categories, one_hot_array
from tests import datasets
from tests.support import assert_rows_equal, add_row_ids, create_table_df


def create_deliveries_df(spark, rows):
    return create_table_df(spark, schemas.DELIVERIES, add_row_ids(rows, "delivery_id"))


def test_pipeline_one_hot_encoding_matches_column_expression(spark):
    train_df = create_deliveries_df(
        spark, [{"weather": weather} for weather in (*datasets.EDGE_CASE_TEXTS, None)]
    )
    encoder = OneHot.learn(train_df, "weather")
    test_df = train_df.union(
        create_deliveries_df(spark, [{"weather": "hail"}])
    ).withColumn(encoder.words, F.expr(encoder.words_sql))
    encoded_df = (
        encoder.vectorizer()
        .transform(test_df)
        .select("weather", vector_to_array(encoder.vector))
    )
    assert_rows_equal(
        encoded_df,
        test_df.select("weather", one_hot_array(encoder.slot(), len(encoder.tokens))),
    )


def test_index_categories_supports_high_cardinality(spark):
    index_df = index_categories(
        spark.range(120_000).select(F.lpad("id", 6, "0").alias("text")), "text"
    )
    assert (
        index_df.where(F.col("slot") == F.col("category").cast("int")).count()
        == 120_000
    )
