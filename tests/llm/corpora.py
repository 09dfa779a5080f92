"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "score",
    "kept",
    "spans",
    "line",
    "fingerprint",
    "count",
    "row",
    "draw",
    "rate",
    "a.b",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "  lead and trail \n",
    "no break here \x1c \x85 É É İ ß ΟΔΟΣ é ́x 🙂 \x00 zero",
    "<|endoftext|> it's a<|startoftext|>b",
)


def words_in(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: int, num_words: int, vocab_size: int = 5_000) -> str:
    """Generate sentences that mix synthetic words with English stop words."""
    rng = random.Random(seed)
    stop_words = "the of and to a in is that".split()

    def generate_word(position: int) -> str:
        synthetic_word = "".join(
            "bakedimolu"[int(digit)] for digit in str(rng.randrange(vocab_size) + 100)
        )
        return (
            rng.choice(stop_words) if rng.random() < 0.3 else synthetic_word
        ) + "." * (position % 11 == 10)

    return " ".join(map(generate_word, range(num_words)))


def documents(
    spark: SparkSession,
    rows: list[tuple[int | None, str | None]],
    num_partitions: int = 3,
) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows in random order, plus extra columns with conflicting names."""
    shuffled = random.Random(0).sample(rows, len(rows))
    columns = {
        "doc_id": [doc_id for doc_id, _ in shuffled],
        "text": [text for _, text in shuffled],
    }
    df = spark.createDataFrame(
        pa.table(columns, pa.schema({"doc_id": pa.int64(), "text": pa.string()}))
    )
    return df.coalesce(num_partitions).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    )


def with_doc_ids(texts, first: int = 0) -> list[tuple[int, str | None]]:
    return list(enumerate(texts, first))
