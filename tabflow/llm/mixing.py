"""Source mixing to target weights using pivotal dependent rounding (Deville and Tille, 1998).

A source's target gives each of its documents a fractional expected copy count. Each pivotal step randomly moves
words between two fractional documents until one has an integer count, preserving their total word count exactly
and each copy count in expectation. The remaining fractional document is paired with the next, up a reduction
tree, until one is left per source. A source therefore misses its target by at most half a document, whereas
independent sampling would miss it by many.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.draws import deterministic_uniform
from tabflow.llm.identity import deduplicate_by_key
from tabflow.llm.staging import StagingArea
from tabflow.llm.words import WORD_PATTERN
from tabflow.operators.frames import collect_small, create_small_dataframe

Source = str | None
Weights = Mapping[Source, float]


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    budget: float = 1.0,
    most_copies: int = 2,
    seed: int = 42,
    fan_in: int = 1024,
    most_sources: int = 100_000,
) -> DataFrame:
    """Compute the number of copies of each document to include in the mix.

    Args:
        docs: DataFrame with ``doc_id``, ``text`` and ``source``. Other columns are ignored, regardless of name.
        weights: Mapping from source to weight; unlisted sources have weight 0. Alternatively, a function that
            builds the mapping from the list of all sources, sorted by code point with null last.
        budget: Size of the mix, as a multiple of the total word count.
        most_copies: Cap on each target, as a multiple of its source's size. The excess is redistributed to the
            other sources.
        fan_in: Approximate number of documents per node of the reduction tree.
        most_sources: Maximum number of sources. Exceeding it raises an error rather than truncating.

    Returns:
        One row per document: ``doc_id``, ``source``, ``size`` (word count), ``source_size``, ``target`` (the
        source's target, in words), ``copies`` and ``taken`` (copies times size). The result is independent of
        partitioning and row order.

    A null source is treated as its own source. Null or blank text has size 0 and gets no copies; long documents
    are never truncated. Rows with a null id are dropped, and duplicate ids are deduplicated by keeping the
    greatest text. Empty input returns no rows.
    """
    if budget < 0 or most_copies < 1 or fan_in < 2:
        raise ValueError(
            "the budget must be at least 0, most_copies at least 1 and fan_in at least 2"
        )
    word_count = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)
    ).cast("long")
    unique_docs = deduplicate_by_key(
        docs.select(
            F.col("doc_id").cast("long"), "text", F.col("source").cast("string")
        )
    )
    with StagingArea() as staging:
        doc_sizes = staging.store(
            unique_docs.select("doc_id", "source", word_count.alias("size"))
        )
        totals = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("documents")
        )
        sources = collect_small(totals, most_sources, "the list of sources")
        sources.sort(key=lambda row: (row["source"] is None, row["source"]))
        sizes = {row["source"]: row["source_size"] for row in sources}
        targets = compute_source_targets(
            sizes,
            weights(list(sizes)) if callable(weights) else weights,
            budget,
            most_copies,
        )
        for row in sources:
            row.update(
                name=row["source"],
                target=targets[row["source"]],
                leaves=-(-row["documents"] // fan_in),
            )

        plan = create_small_dataframe(
            docs.sparkSession,
            sources,
            "name string, source_size long, target double, leaves long",
        )
        expected_copies = F.when(
            F.col("size") > 0, F.col("target") / F.col("source_size")
        ).otherwise(0.0)
        leaf_id = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), "leaves")
        leaves = doc_sizes.join(
            F.broadcast(plan), F.col("source").eqNullSafe(F.col("name"))
        ).select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            expected_copies.alias("copies"),
            leaf_id.alias("node"),
        )
        rounded = _round_copies_hierarchically(
            leaves,
            max((row["leaves"] for row in sources), default=1),
            fan_in,
            seed,
            staging,
        )
        return staging.result(
            rounded.withColumn("taken", F.col("copies") * F.col("size"))
        )


def replicate_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Repeat each document by its copy count from ``mix_sources``, preserving all columns and the original id."""
    rows = deduplicate_by_key(docs).select(
        F.col("doc_id").cast("long"), F.struct("*").alias("row")
    )
    sampled = rows.join(mix.filter("copies > 0").select("doc_id", "copies"), "doc_id")
    return sampled.select(F.inline(F.array_repeat("row", F.col("copies"))))


def compute_source_targets(
    sizes: Mapping[Source, int], weights: Weights, budget: float, most_copies: int
) -> dict[Source, float]:
    """Allocate ``budget`` times the total word count by weight, redistributing any excess over a source's cap."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("no weight may be negative")
    exact_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    remaining_words = Fraction(budget) * sum(sizes.values())
    remaining_weight = sum(exact_weights.values())
    targets = dict.fromkeys(sizes, 0.0)
    for source in sorted(
        exact_weights, key=lambda source: sizes[source] / exact_weights[source]
    ):
        target = min(
            remaining_words * exact_weights[source] / remaining_weight,
            most_copies * sizes[source],
        )
        targets[source] = float(target)
        remaining_words = remaining_words - target
        remaining_weight = remaining_weight - exact_weights[source]
    return targets


def pivotal_sample(
    copies: Sequence[float], sizes: Sequence[int], draws: Sequence[float]
) -> list[float]:
    """Round ``copies`` by size-weighted pivotal sampling, in input order, leaving at most one fractional value."""
    rounded, fractions = (part.tolist() for part in np.divmod(copies, 1))
    pivot, pivot_words = None, 0.0
    for i, (fraction, size, draw) in enumerate(zip(fractions, sizes, draws)):
        if not fraction:
            continue
        if pivot is None:
            pivot, pivot_words = i, fraction * size
            continue
        # The pivot gets its largest or smallest feasible share of the words, with probabilities that preserve its mean.
        total_words = pivot_words + fraction * size
        upper = min(total_words, sizes[pivot])
        lower = max(total_words - size, 0.0)
        winner, loser = (
            (pivot, i) if draw * (upper - lower) < pivot_words - lower else (i, pivot)
        )
        if total_words >= sizes[winner]:
            rounded[winner] += 1
            pivot = loser
            pivot_words = total_words - sizes[winner]
        else:
            pivot, pivot_words = winner, total_words
    if pivot is not None:
        rounded[pivot] += pivot_words / sizes[pivot]
    return rounded


def _round_copies_hierarchically(
    df: DataFrame, num_nodes: int, fan_in: int, seed: int, staging: StagingArea
) -> DataFrame:
    """Round ``copies`` level by level. Each node passes its fractional document up; the root rounds it to nearest."""

    def round_node(node: pa.Table) -> pa.Table:
        # Process long documents first, so the remaining fractional document tends to be short.
        node = node.sort_by([("size", "descending"), ("doc_id", "ascending")])
        copies = pivotal_sample(
            *(node[name].to_pylist() for name in ("copies", "size", "draw"))
        )
        return node.drop_columns("draw").set_column(
            node.column_names.index("copies"), "copies", [copies]
        )

    schema = df.schema
    is_integer = F.col("copies") % 1 == 0
    rounded = df.limit(0)
    level = 0
    while True:
        with_draws = df.withColumn(
            "draw", deterministic_uniform(f"trade {seed} {level}", "doc_id")
        )
        df = staging.store(
            with_draws.groupBy("source", "node").applyInArrow(round_node, schema)
        )
        if num_nodes == 1:
            return (
                rounded.union(df)
                .drop("node")
                .withColumn("copies", F.round("copies").cast("int"))
            )
        rounded = rounded.union(df.filter(is_integer))
        df = df.filter(~is_integer).withColumn("node", F.floor(F.col("node") / fan_in))
        num_nodes = -(-num_nodes // fan_in)
        level = level + 1
