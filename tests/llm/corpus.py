"""Helpers for building small synthetic test corpora."""

import os
import random
import re
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import assert_rows_equal
from tillworks.plain_sql import get_plain_sql

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n\t\x0b\x0c\r ",
        "one",
        "Two WORDS",
        "a b c",
        " a  b\tc\nd ",
        "a a a a a a a a a",
    ),
    *(
        "ÉCOLE école İstanbul ǅ",
        "😀 😀😀 \u200d 字字 字",
        "no\u00a0break\u2003here\x1c\x85",
        "nul\x00inside",
        "it's\r\nCRLF\r\n",
    ),
]
# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "row",
    "key",
    "_salt",
    "item",
    "size",
    "bin",
    "cut",
    "pieces",
    "words",
    "lines",
    "match",
    "a.b",
)


def random_text(num_words: int, seed: int) -> str:
    """Generate random words, so that texts with different seeds have no phrases in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ghiklmnoprstuvwyzéß", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def apply_word_edits(text: str, interval: int, seed: int = 0) -> str:
    """Apply a random word substitution, deletion or insertion every `interval` words."""
    rng, words = random.Random(seed), text.split()
    for index in range(interval, len(words) - interval, interval):
        words[index] = rng.choice([f"edit{index}", "", f"{words[index]} extra{index}"])
    return " ".join(filter(None, words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow documents table from `(doc_id, text)` or `(doc_id, text, source)` tuples."""
    records = [
        (doc_id, text, "en", (*source, "site")[0], text and len(text) or 0)
        for doc_id, text, *source in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, record, strict=True)) for record in records],
        DOCUMENTS_SCHEMA,
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(documents_table(rows))


def write_parquet_tables(output_dir: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def assert_matches_reference_sql(
    query: Callable, result_df: DataFrame, data_dir: str
) -> None:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        expected = pa.table(connection.sql(get_plain_sql(query)))
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, expected)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in INTERNAL_COLUMN_NAMES})


def assert_conflicting_columns_preserved(result_df: DataFrame) -> None:
    assert {
        tuple(row[name] for name in INTERNAL_COLUMN_NAMES)
        for row in result_df.collect()
    } == {INTERNAL_COLUMN_NAMES}


def get_tokenizer_path(filename: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / filename)
