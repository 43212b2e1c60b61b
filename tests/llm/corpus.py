"""Synthetic test documents: random prose, low-quality text and edge-case rows."""

import os
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from caseloom.session import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "text_hash row document finding key section group count vector distance kept fingerprint "
    "component_id lines removed_lines copied ids part host rule digest score item_id _salt a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "\n\nthree short\r\nlines \n",
    "a\xa0 b\xa0\xa0  c\u2003\n d\x85e\u3000 f\x1c g\u200b h\x00i",
    "It's 12,345.60, isn't it? I'LL GO... 'quoted'. e\u0301. \u0301a ÉÈ İSTANBUL ΟΔΟΣ. ß ǅ",
    "漢字かな、한글。😀👍🏽 عربى #*$%&|<> ½²",
    "before<|endoftext|> after <|startoftext|>, <|ENDOFTEXT|> <|endoftext|>\n<|endoftext|>",
    "same line\nsame line\nsame line \n\n\nsame line",
    "x" * 20_000,
    "la " * 3_000,
]


def generate_text(rng: random.Random, n_words: int, words_per_line: int = 25) -> str:
    """Generate random lines from a vocabulary large enough to avoid accidental phrase overlap."""
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    lines = (
        words[start : start + words_per_line]
        for start in range(0, n_words, words_per_line)
    )
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering the edge-case texts, a very long text, a duplicate and null IDs."""
    rng = random.Random(1)
    typical_text = generate_text(rng, 120)
    long_text = generate_text(rng, 70_000)
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (-5, long_text),
        (50, typical_text),
        (50, typical_text),
        (None, typical_text),
        (None, None),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], n_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` rows."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in padded_rows
    ]
    return create_small_df(spark, rows_with_length, DOCUMENT_SCHEMA).coalesce(
        n_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_sorted_tuples(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    values = (
        (row.values() for row in records(rows)) if isinstance(rows, DataFrame) else rows
    )
    return sorted(map(tuple, values), key=repr)


def read_parquet_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(sql: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def get_tokenizer_path(tokenizer_name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], tokenizer_name))


def encode_with_reference_tokenizer(
    tokenizer_name: str, texts: Iterable[str | None]
) -> list[list[int]]:
    """Return the token IDs that the ``tokenizers`` library produces for each full text."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
