"""One-hot encoding that treats null as its own category and encodes unseen values as all zeros."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmarts.operators.ranking import with_row_number
from fieldmarts.sources.scratch import materialize

# Default cardinality limit for categories stored in a model. Category index tables have no limit.
MAX_CATEGORIES = 100_000

# Prefix non-null values so they cannot collide with the null token.
_TEXT_PREFIX = "="
_NULL_TOKEN = "null"


@dataclass(frozen=True)
class OneHot:
    """A model's category vocabulary for a string column, sorted by code point with null last."""

    column: str
    tokens: tuple[str, ...]

    @classmethod
    def learn(
        cls, df: DataFrame, column: str, max_categories: int = MAX_CATEGORIES
    ) -> OneHot:
        token_rows = (
            df.selectExpr(_token(column)).distinct().limit(max_categories + 1).collect()
        )
        if len(token_rows) > max_categories:
            raise ValueError(
                f"{column} has over {max_categories} distinct values, too many for the model"
            )
        return cls(column, tuple(sorted(row[0] for row in token_rows)))

    @classmethod
    def of(cls, model: PipelineModel, column: str) -> OneHot:
        """Extract the column's encoding from a fitted pipeline."""
        for stage in model.stages:
            if (
                isinstance(stage, CountVectorizerModel)
                and stage.getInputCol() == cls(column, ()).words
            ):
                return cls(column, tuple(stage.vocabulary))
        return cls(column, ())

    def slot(self) -> Column:
        """Return the row's zero-based category index, or null for an unseen value."""
        tokens = F.lit(list(self.tokens)).cast("array<string>")
        return (
            F.nullifzero(F.array_position(tokens, F.expr(_token(self.column)))) - 1
        ).cast("int")

    @property
    def words(self) -> str:
        return f"_{self.column}_words"

    @property
    def words_sql(self) -> str:
        """SQL expression for the `words` column: the row's category token as a single-element array."""
        return f"array({_token(self.column)})"

    @property
    def vector(self) -> str:
        return f"_{self.column}_vector"

    def vectorizer(self) -> CountVectorizerModel:
        """Build the pipeline stage that one-hot encodes the `words` column into the `vector` column."""
        return CountVectorizerModel.from_vocabulary(
            list(self.tokens), self.words, self.vector
        )


def index_categories(df: DataFrame, column: str) -> DataFrame:
    """Materialize one (category, slot) row per distinct value, indexed from 0 in `OneHot` order."""
    categories_df = materialize(df.select(F.col(column).alias("category")).distinct())
    indexed_df = with_row_number(
        categories_df, [F.isnull("category"), "category"], "slot"
    )
    return materialize(indexed_df.withColumn("slot", (F.col("slot") - 1).cast("int")))


def one_hot_array(index: Column, length: int) -> Column:
    """Return an array of `length` elements with 1 at `index` and 0 elsewhere."""
    return F.transform(
        F.array_repeat(F.lit(0.0), length),
        lambda zero, i: F.when(i == index, 1.0).otherwise(zero),
    )


def _token(column: str) -> str:
    return f"coalesce(concat('{_TEXT_PREFIX}', {column}), '{_NULL_TOKEN}')"
