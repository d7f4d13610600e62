"""Small test corpora. All texts, addresses and IDs are synthetic."""

from __future__ import annotations

import re
from collections.abc import Sequence
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key size offset shard slot turn ties rating role segment block group count fingerprint "
    "text_hash n_tokens n_words score spans quality capture pattern entry spread distances _cell"
).split()


def generate_text(n_words: int, seed: int, vocabulary: int = 500) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = Random(seed)
    syllables = "ka lo mi ne su ta ri vo".split()
    words = []
    for _ in range(n_words):
        rank = int(vocabulary ** rng.random())
        word = "".join(syllables[int(digit)] for digit in f"{rank:o}")
        words.append(word + ("." if rng.random() < 0.1 else ""))
    return " ".join(words)


# Nulls in each column, blank and long texts, special characters, and duplicate rows and IDs.
EDGE_CASE_DOCUMENTS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\n\x0b\x0c\r", "b"),
    (4, "One", None),
    (5, "Ärger über İstanbul\x00 \x1c 😀 ▁ end", "b"),
    (None, generate_text(40, 1), "a"),
    (6, generate_text(30, 2), "b"),
    (6, generate_text(30, 2), "b"),
    (6, generate_text(25, 3), "b"),
    (-7, generate_text(70_000, 4), "é"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def documents(
    spark: SparkSession, rows: Sequence[tuple], partitions: int = 2
) -> DataFrame:
    return with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows).coalesce(partitions)
    )


def tokenize_words(
    text: str | None, word_pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(word_pattern, lowercased)


def run_reference_sql(source: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "embeddings", "labels", "pages"):
            conn.read_parquet(f"{source}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()
