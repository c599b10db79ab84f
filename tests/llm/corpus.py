"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names the operators use internally, added to inputs to test for name collisions.
CLASHING_COLUMNS = (
    "count node root kept spans row label score start digest bytes n place".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 + 34",
    "naïve 東京 🙂 ΣΑΣ İ",
    "a" * 70_000,
    "ab " * 9000,
]


def words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    letters = "abcdefghijklmnop"
    return [
        "".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(num_words)
    ]


def make_text(seed: int, num_words: int) -> str:
    return " ".join(words(seed, num_words))


def replace_words(text: str, seed: int, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words with random tokens."""
    rng, tokens = random.Random(seed), text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"z{rng.getrandbits(40):x}"
    return " ".join(tokens)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("other") for name in CLASHING_COLUMNS})


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame with zero-based IDs and the extra `CLASHING_COLUMNS`."""
    return with_clashing_columns(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    )


def make_dirty_documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Like `documents`, but add two copies of the last row: one exact and one with a null ID."""
    rows = [*enumerate(texts), (len(texts) - 1, texts[-1]), (None, texts[-1])]
    return with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )


def label_components(num_nodes: int, edges: Sequence[tuple[int, int]]) -> list[int]:
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
