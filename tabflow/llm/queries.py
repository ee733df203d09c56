"""Queries that run the corpus operators with production settings on the full tables in a data folder."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm import chat
from tabflow.llm.embedding_dedup import find_near_duplicate_vectors
from tabflow.llm.jaccard_join import jaccard_components
from tabflow.llm.language import fit_language_classifier
from tabflow.llm.mixing import Source, Weights, mix_sources
from tabflow.llm.neighbours import VantagePointIndex
from tabflow.llm.packing import assign_sequences, tokenize_pieces
from tabflow.llm.staging import StagingArea
from tabflow.llm.substring_dedup import find_duplicate_spans, remove_duplicate_spans
from tabflow.llm.toxicity import fit_toxicity_model
from tabflow.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from tabflow.sources.tables import read_table

TOXICITY_THRESHOLD = 0.3
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
# Weights assigned to the sources round-robin, and the mix size as a multiple of the corpus size.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5


def embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group vectors with the same label and cosine similarity of at least 0.98, and flag one per group to keep."""
    return find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), threshold=0.98, within="label"
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in 13-word spans duplicated from an earlier document, and hash the remaining words."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    cleaned = remove_duplicate_spans(
        docs, find_duplicate_spans(docs, min_words=13), count_as="n_removed"
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}+|[\x09-\x0D]", " ")
    )
    normalized = cleaned.select("doc_id", "n_removed", normalized_text.alias("words"))
    n_spaces = F.octet_length("words") - F.octet_length(F.replace("words", F.lit(" ")))
    n_kept = F.when(F.col("words") == "", 0).otherwise(n_spaces + 1)
    n_words = (n_kept + F.col("n_removed")).alias("n_words")
    return normalized.select(
        "doc_id", n_words, "n_removed", F.sha2("words", 256).alias("kept_sha256")
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the 2048-token sequences, with a checksum of its token ids."""
    pieces = with_checksum(tokenize_pieces(read_table(spark, folder, "documents")))
    return assign_sequences(StagingArea.result(pieces.drop("token_ids")))


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` column so that consumers can verify each piece's ``token_ids``."""
    return pieces.withColumn("ids_crc32", F.crc32("token_ids"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format plain ``text`` turns, then hash the turns and the loss-masked text parsed back from the output.

    Each digest covers a whole conversation, so conversations are not split into segments here.
    """
    formatted = chat.format_conversations(
        turns.withColumn("parts", chat.text_to_parts(F.col("text"))), turns_per_row=None
    )
    parsed = formatted.select(
        "conv_id",
        chat.parse_turns(F.col("text")).alias("turns"),
        chat.extract_loss_text(F.col("text"), F.col("loss_spans")).alias("loss"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked using ``URL_RULES``, falling back to host reputation."""
    return filter_urls(read_table(spark, folder, "pages"), URL_RULES)


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose 5-word shingle sets have a Jaccard similarity of at least 0.75."""
    return jaccard_components(
        read_table(spark, folder, "documents"), threshold=0.75, shingle_words=5
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours, among all other vectors, of each vector whose id is divisible by 100."""
    embeddings = read_table(spark, folder, "embeddings")
    return VantagePointIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % 100 == 0), k=10
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained with a quarter of the labels held out."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_in_fold(2, of=4)
    model = fit_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained with a third of the documents held out."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_in_fold(1, of=3)
    prediction = fit_language_classifier(docs.filter(~held_out)).predict("text")
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return scored.select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the production mix."""
    mix = build_production_mix(read_table(spark, folder, "documents"))
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def build_production_mix(docs: DataFrame) -> DataFrame:
    """Mix sources using ``SOURCE_WEIGHTS`` and ``MIX_BUDGET``, with at most two copies per document."""

    def assign_round_robin_weights(sources: Sequence[Source]) -> Weights:
        return dict(zip(sources, cycle(SOURCE_WEIGHTS)))

    return mix_sources(
        docs, assign_round_robin_weights, budget=MIX_BUDGET, most_copies=2
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` modulo ``of`` equals ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
