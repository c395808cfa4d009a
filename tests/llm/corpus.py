"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import string
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import SPARK_TYPES, assert_rows_equal

_ID, _TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": _ID, "text": _TEXT, "lang": _TEXT, "source": _TEXT, "n_chars": _ID}
    ),
    "benchmark": pa.schema({"item_id": _ID, "text": _TEXT}),
    "labels": pa.schema({"doc_id": _ID, "quality": pa.int32(), "toxic": pa.int32()}),
    "conversations": pa.schema(
        {"conv_id": _ID, "turn": _ID, "role": _TEXT, "text": _TEXT}
    ),
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Two WORDS",
    "İẞ É x \U0001f6e2 \x00 a\\b",
)

# Names that the operators use for their intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "_fields _FINDINGS _document _chars _source _rank _target _chances document position line chars uses seed "
    "words lot first fold cell part a.b _place row content copy"
).split()


def generate_random_text(seed: object, num_words: int) -> str:
    """Generate seeded random text whose words are very unlikely to repeat."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(num_words)
    )


def make_document_rows(
    texts: Iterable[str | None], start: int = 0, **columns
) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text, **columns}
        for doc_id, text in enumerate(texts, start)
    ]


def make_edge_case_rows() -> list[dict]:
    """Return rows with null, blank, Unicode and very long text, a null ID, a duplicate row and an ID collision."""
    duplicate_row = {"doc_id": 9100, "text": generate_random_text("repeated", 60)}
    return [
        *make_document_rows(
            [*EDGE_CASE_TEXTS, generate_random_text("long", 20_000)], start=9000
        ),
        {"doc_id": None, "text": generate_random_text("nameless", 60)},
        duplicate_row,
        duplicate_row,
        duplicate_row | {"text": generate_random_text("namesake", 60)},
    ]


def make_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], table: str = "documents"
) -> DataFrame:
    """Create a DataFrame, repartitioned so that Spark doesn't constant-fold the rows into the query plan."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), SCHEMAS[table])
    ).repartition(3)


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns that collide with internal names (must be preserved) and output names (must be overwritten)."""
    return df.withColumns(
        {name: F.lit("mine") for name in (*INTERNAL_COLUMN_NAMES, *output_columns)}
    )


def collect_without_conflicts(df: DataFrame) -> list[dict]:
    rows = [row.asDict(recursive=True) for row in df.collect()]
    assert len(set(df.columns)) == len(df.columns)
    assert all(
        row.pop(name) == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES
    )
    return rows


def write_corpus(corpus_dir: Path, **rows: Iterable[Mapping]) -> str:
    """Write each corpus table as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(list(rows.get(name, [])), schema),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def read_stored_rows(corpus_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(Path(corpus_dir, f"{table}.parquet")).to_pylist()


def assert_matches_corpus_sql(df: DataFrame, corpus_dir: str, sql: str) -> None:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{Path(corpus_dir, name)}.parquet'"
            )
        expected = connection.sql(sql)
        assert df.dtypes == [
            (name, SPARK_TYPES[str(dtype)])
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert_rows_equal(df, expected.fetchall())
