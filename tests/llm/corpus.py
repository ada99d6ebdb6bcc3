"""Small synthetic corpora and edge-case rows that every corpus operator must handle."""

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillbook.session import create_literal_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"
# Names that collide with the operators' temporary columns.
CONFLICTING_COLUMNS = (
    "digest",
    "facts",
    "FACTS_",
    "size",
    "spans",
    "text_no",
    "copies",
    "start",
    "label",
    "identified",
    "a.b",
)

_SYLLABLES = [
    consonant + vowel
    for consonant in "bdfgklmnprstvz"
    for vowel in ("a", "e", "i", "o", "u", "é")
]
_TABLE_SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}


def words(
    rng: Random, n_words: int, syllables: Sequence[str] = _SYLLABLES
) -> list[str]:
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def random_text(
    rng: Random, n_words: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    return " ".join(words(rng, n_words, syllables))


def replace_random_words(rng: Random, text: str, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for i in rng.sample(range(len(tokens)), n_edits):
        tokens[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(tokens)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 345 ...",
    "\0nul \ufeff\u00a0wide\u2028spaces 😀 漢字 ß İ",
    "o" * 50_000,
    random_text(Random(0), 40_000),
]


def make_edge_case_rows(first_id: int = 10_000) -> list[tuple]:
    """Return rows for the edge-case texts, followed by a duplicate row, an ID with two texts, and null IDs."""
    duplicate_row = (first_id + 100, random_text(Random(1), 60))
    duplicate_id = first_id + 101
    bad_id_rows = [
        (duplicate_id, random_text(Random(2), 60)),
        (duplicate_id, random_text(Random(3), 60)),
        (None, random_text(Random(4), 60)),
        (None, None),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        duplicate_row,
        duplicate_row,
        *bad_id_rows,
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame of (doc_id, text) rows, with extra columns to expose name collisions."""
    return (
        create_literal_df(spark, rows, DOCUMENT_SCHEMA)
        .repartition(3)
        .withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
    )


def check_passthrough_and_collect(
    result_df: DataFrame, *added_cols: str
) -> list[tuple]:
    """Assert that the passthrough columns are unchanged, then return each row's ID, text and added columns."""
    assert result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, *added_cols]
    rows = [tuple(row) for row in result_df.collect()]
    assert all(
        row[2 : 2 + len(CONFLICTING_COLUMNS)] == CONFLICTING_COLUMNS for row in rows
    )
    return [row[:2] + row[2 + len(CONFLICTING_COLUMNS) :] for row in rows]


def labelled(
    spark: SparkSession, rows: Iterable[Sequence], label_type: str = "int"
) -> DataFrame:
    return create_literal_df(spark, rows, f"text string, label {label_type}")


def write_corpus(corpus_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the corpus tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in _TABLE_SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)
