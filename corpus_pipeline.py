"""Pipeline that turns raw documents into packed training sequences. This module belongs to ``tabflow.llm``.

Each stage takes the session, the previous stage's output, and the data directory. All stages except the last
preserve the document schema. Each stage's output is written to the shared directory as Parquet and read back.

For the handling of nulls, empty or very long texts, duplicate rows, empty tables and extra columns, see the
operator that each stage calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabflow.llm.jaccard_join import drop_near_duplicates
from tabflow.llm.mixing import replicate_documents
from tabflow.llm.packing import assign_sequences, tokenize_pieces
from tabflow.llm.queries import TOXICITY_THRESHOLD, build_production_mix, with_checksum
from tabflow.llm.staging import StagingArea
from tabflow.llm.substring_dedup import find_duplicate_spans, remove_duplicate_spans
from tabflow.llm.toxicity import drop_toxic, fit_toxicity_model
from tabflow.sources.tables import read_table
from tabflow.sources.workspace import ScratchTable, temporary_checkpoints


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the ``labels`` table and drop the documents it flags."""
    return drop_toxic(
        docs,
        fit_toxicity_model(docs, read_table(spark, sf_dir, "labels")),
        TOXICITY_THRESHOLD,
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates. Documents with no words are always kept."""
    return drop_near_duplicates(docs, threshold=0.75, shingle_words=5)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 13 or more words that appear in an earlier document, and update ``n_chars`` if present."""
    length_column = "n_chars" if "n_chars" in docs.columns else None
    return remove_duplicate_spans(
        docs, find_duplicate_spans(docs, min_words=13), length_column=length_column
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Replicated documents keep their id."""
    return replicate_documents(docs, build_production_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each input row, with its token ids and position in a 2048-token sequence."""
    return assign_sequences(StagingArea.keep(with_checksum(tokenize_pieces(docs))))


STAGES = [
    ("toxicity", filter_toxicity),
    ("jaccard_join", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the materialized final output."""
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES:
        with temporary_checkpoints():
            output = ScratchTable(stage(spark, docs, sf_dir), compression="zstd")
        if previous_output:
            previous_output.discard()
        docs, previous_output = output.rows, output
    return docs
