"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "rank",
    "node",
    "size",
    "spans",
    "copies",
    "target",
    "score",
    "length",
    "kept",
    "a.b",
)


def create_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    """Create a documents DataFrame with extra columns that collide with internal column names."""
    return add_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, list(texts.items()))
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add string columns to check that operators handle column name collisions."""
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_random_words(
    rng: random.Random, num_words: int, vocabulary: int = 50_000
) -> list[str]:
    """Generate random words, including non-ASCII words and words longer than eight bytes."""
    return [
        f"w{word_id}" + "é" * (word_id % 7)
        for word_id in (rng.randrange(vocabulary) for _ in range(num_words))
    ]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random insertions, replacements and deletions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = generate_random_words(
            rng, rng.randrange(2)
        )
    return words


def compute_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the minimum node ID in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def split_words(text: str | None) -> list[bytes]:
    """Split ``text`` on ASCII whitespace into UTF-8 encoded words."""
    return (text or "").encode().split()
