"""Exact substring deduplication: remove passages that occur in an earlier document, using seed-and-extend.

1. Winnowing (Schleimer et al., 2003) selects the n-gram with the smallest hash in every window of
   ``min_words`` words as its anchor. Identical windows select the same anchor, so every duplicate has one.
2. Each anchor is joined to its first occurrence only, rather than to all occurrences. Consecutive seeds with
   the same offset from their source are grouped into a chain.
3. Each chain is joined to its source passage and extended word by word in both directions.
4. A window around a seed that does not match the source may still match one at another seed of that anchor.
   These few windows are joined again, with the whole window as the join key, which makes the result exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabflow.llm.arrays import lengths_to_offsets, concat_ranges, slice_text_batches
from tabflow.llm.identity import deduplicate_by_key, select_unique_texts
from tabflow.llm.staging import StagingArea
from tabflow.llm.words import WordIndex, ngram_hashes

# Maximum number of words per chain, which bounds the size of the source passage it fetches.
_CHAIN_WORDS = 128
_SECOND_MULTIPLIER = np.uint64(0xD1342543DE82EF95)
_FINGERPRINT_COLUMNS = ["upper", "lower"]


def find_duplicate_spans(
    docs: DataFrame, min_words: int = 13, anchor_words: int = 5
) -> DataFrame:
    """Find spans covered by sequences of ``min_words`` words that also occur in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization.

    Args:
        docs: Documents with ``doc_id`` and ``text``. Other columns are ignored, regardless of their names.
        anchor_words: Anchor length in words. Affects performance only, not the result.

    Returns:
        One row per maximal span: ``doc_id``, ``start_word`` and ``end_word`` (zero-based, end exclusive), and
        the UTF-8 offsets ``start_byte`` and ``end_byte``. Empty input returns no rows.

    Null, empty and short texts produce no spans, and repetition within a document is ignored. Texts are never
    truncated. Rows with a null id are dropped; rows that share an id are deduplicated, keeping the maximum text.
    """
    if min(min_words, anchor_words) < 1:
        raise ValueError("windows and anchors need at least one word")
    anchor_words = min(anchor_words, min_words)
    texts = select_unique_texts(docs).select("doc_id", F.col("text").cast("binary"))
    with StagingArea() as staging:
        chains = _build_seed_chains(texts, min_words, anchor_words, staging)
        schema = "doc_id long, start_word int, end_word int, start_byte int, end_byte int, upper long, lower long"
        extend_chains = partial(_extend, min_words=min_words, anchor_words=anchor_words)
        extended = staging.store(
            _with_probes(texts, chains).mapInArrow(extend_chains, schema)
        )

        unresolved = extended.filter("upper IS NOT NULL")
        doc_id_ranges = unresolved.groupBy(*_FINGERPRINT_COLUMNS).agg(
            F.min("doc_id").alias("source"), F.max("doc_id").alias("last")
        )
        sources = staging.store(doc_id_ranges.filter("source < last"))
        fingerprint_matches = (
            unresolved.join(sources, _FINGERPRINT_COLUMNS)
            .filter("source < doc_id")
            .select(extended.columns)
        )
        return staging.result(
            _merge_overlapping_spans(
                extended.filter("upper IS NULL").union(fingerprint_matches)
            )
        )


def remove_duplicate_spans(
    docs: DataFrame,
    duplicate_spans: DataFrame,
    count_as: str | None = None,
    length_column: str | None = None,
) -> DataFrame:
    """Remove the spans found by ``find_duplicate_spans`` from ``text``. All other columns pass through.

    Texts without duplicates, including nulls, are unchanged. Whitespace after a span is removed with it, and
    a fully duplicated text becomes empty. Ids are handled as in ``find_duplicate_spans``.

    Args:
        count_as: Optional name of an output column for the number of words removed.
        length_column: Optional character count column, recomputed for texts that are shortened.
    """
    spans = duplicate_spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.array("start_byte", "end_byte"))).alias("spans"),
        F.sum(F.col("end_word") - F.col("start_word")).alias("removed"),
    )
    rows = deduplicate_by_key(docs).select(
        F.col("doc_id").cast("long"), F.struct("*").alias("row")
    )
    shortened = F.arrow_udf(_remove_spans, "binary")(
        F.when(F.isnotnull("spans"), F.col("row.text").cast("binary")), "spans"
    )
    rows = rows.join(spans, "doc_id", "left").withColumn(
        "shortened", shortened.cast("string")
    )
    row = F.col("row").withField("text", F.coalesce("shortened", "row.text"))
    if length_column:
        row = row.withField(
            length_column,
            F.coalesce(F.length("shortened"), F.col("row")[length_column]),
        )
    if count_as:
        row = row.withField(count_as, F.coalesce("removed", F.lit(0)))
    return rows.select(row.alias("row")).select("row.*")


def _build_seed_chains(
    texts: DataFrame, min_words: int, anchor_words: int, staging: StagingArea
) -> DataFrame:
    """Return one row per seed chain.

    Each row has the seed range in ``doc_id``, the byte range of the passage to fetch from ``source``, and
    ``start``, the word position in ``doc_id`` that aligns with the beginning of that passage.
    """
    select_anchors = partial(_winnow, min_words=min_words, anchor_words=anchor_words)
    anchors = texts.mapInArrow(
        select_anchors, "anchor long, doc_id long, word int, from_byte int, bytes int"
    )
    # Any occurrence in the first document works; min_by aggregates with the same ordering all pick the same row.
    first_occurrences = anchors.groupBy("anchor").agg(
        F.min("doc_id").alias("source"),
        F.max("doc_id").alias("last"),
        F.min_by("word", "doc_id").alias("source_word"),
        F.min_by("from_byte", "doc_id").alias("from_byte"),
        F.min_by("bytes", "doc_id").alias("bytes"),
    )
    shared_anchors = staging.store(
        first_occurrences.filter("source < last").drop("last")
    )
    seeds = anchors.select("anchor", "doc_id", "word").join(shared_anchors, "anchor")
    seeds = seeds.filter("doc_id != source OR word != source_word")
    diagonal = F.col("word") - F.col("source_word")
    word_bucket = F.floor(F.col("word") / _CHAIN_WORDS)
    chains = seeds.groupBy(
        "doc_id", "source", diagonal.alias("diagonal"), word_bucket.alias("stretch")
    ).agg(
        F.min("word").alias("first_seed"),
        F.max("word").alias("last_seed"),
        F.min(
            F.col("word") - F.least("source_word", F.lit(min_words - anchor_words))
        ).alias("start"),
        F.min("from_byte").alias("from_byte"),
        F.max(F.col("from_byte") + F.col("bytes")).alias("to_byte"),
    )
    chains = staging.store(chains.drop("diagonal", "stretch"))
    staging.release(shared_anchors)
    return chains


def _with_probes(texts: DataFrame, chains: DataFrame) -> DataFrame:
    """Return the texts that have chains, with a ``probes`` array of those chains and their source passages."""
    passage = F.substring(
        "text", F.col("from_byte") + 1, F.col("to_byte") - F.col("from_byte")
    )
    is_earlier = F.col("source") < F.col("chain.doc_id")
    probe = F.struct(
        "first_seed",
        "last_seed",
        "start",
        is_earlier.alias("is_earlier"),
        passage.alias("passage"),
    )
    # Do not rename any column of texts, so that Spark sees the same plan in both joins and reuses the shuffle.
    chains_with_source = chains.alias("chain").join(
        texts.alias("theirs"), F.col("source") == F.col("theirs.doc_id")
    )
    # Repartition before grouping; otherwise partial aggregation would sort each chain with its full source text.
    probes = chains_with_source.select(
        "chain.doc_id", probe.alias("probe")
    ).repartition("doc_id")
    return (
        probes.groupBy("doc_id")
        .agg(F.collect_list("probe").alias("probes"))
        .join(texts, "doc_id")
    )


def _winnow(
    batches: Iterator[pa.RecordBatch], min_words: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each text's anchors, with the byte range covering all windows that contain each anchor."""
    max_offset = min_words - anchor_words
    offset_mask = np.uint64((1 << max_offset.bit_length()) - 1)
    for batch in slice_text_batches(batches):
        words = WordIndex(batch["text"])
        anchor_hashes = ngram_hashes(words.hashes(), anchor_words)
        # Pack each n-gram's offset within the window into the low bits, so the minimum also gives the argmin.
        masked_hashes = anchor_hashes & ~offset_mask
        window_min = masked_hashes.copy()
        for offset in range(1, max_offset + 1):
            np.minimum(
                window_min[:-offset],
                masked_hashes[offset:] | np.uint64(offset),
                out=window_min[:-offset],
            )
        window_starts = np.flatnonzero(words.remaining() >= min_words)
        anchor_starts = window_starts + (
            window_min[window_starts] & offset_mask
        ).astype(np.int64)
        anchor_starts = anchor_starts[np.diff(anchor_starts, prepend=-1) > 0]

        text_idx = words.text_no[anchor_starts]
        first_word = np.maximum(anchor_starts - max_offset, words.first[text_idx])
        last_word = np.minimum(anchor_starts + min_words, words.first[text_idx + 1]) - 1
        from_byte, to_byte = words.byte_range(first_word, last_word)
        yield pa.record_batch(
            {
                "anchor": anchor_hashes[anchor_starts].view(np.int64),
                "doc_id": batch["doc_id"].take(text_idx),
                "word": words.position(anchor_starts),
                "from_byte": from_byte,
                "bytes": to_byte - from_byte,
            }
        )


def _extend(
    batches: Iterator[pa.RecordBatch], min_words: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Extend each text's chains into duplicate spans, and yield its unresolved windows with 128-bit fingerprints."""
    for batch in slice_text_batches(batches):
        words = WordIndex(batch["text"])
        hashes = words.hashes()
        text_idx = np.repeat(
            np.arange(len(batch)), np.asarray(pc.list_value_length(batch["probes"]))
        )
        probes = pa.RecordBatch.from_struct_array(batch["probes"].flatten())
        match_starts = _find_matching_windows(
            words, hashes, text_idx, probes, min_words
        )

        is_boundary = np.diff(words.text_no[match_starts], prepend=-1, append=-1) != 0
        is_boundary[1:-1] |= np.diff(match_starts) > 1
        first_word = match_starts[is_boundary[:-1]]
        last_word = match_starts[is_boundary[1:]] + min_words - 1
        yield _build_span_batch(
            batch,
            words,
            first_word,
            last_word,
            [pa.nulls(len(first_word), pa.int64())] * 2,
        )

        min_start = np.maximum(
            np.asarray(probes["first_seed"]) - (min_words - anchor_words), 0
        )
        max_start = np.minimum(
            np.asarray(probes["last_seed"]), words.counts[text_idx] - min_words
        )
        is_unresolved = np.zeros(len(words), bool)
        is_unresolved[
            concat_ranges(words.first[text_idx] + min_start, max_start - min_start + 1)
        ] = True
        is_unresolved[match_starts] = False
        unresolved = np.flatnonzero(is_unresolved)
        hash_halves = ngram_hashes(hashes, min_words), ngram_hashes(
            hashes, min_words, _SECOND_MULTIPLIER
        )
        fingerprint = [half[unresolved].view(np.int64) for half in hash_halves]
        yield _build_span_batch(
            batch, words, unresolved, unresolved + min_words - 1, fingerprint
        )


def _find_matching_windows(
    words: WordIndex,
    hashes: np.ndarray,
    text_idx: np.ndarray,
    probes: pa.RecordBatch,
    min_words: int,
) -> np.ndarray:
    """Return the sorted start indices of the windows that match the aligned passage of an earlier document."""
    source_words = WordIndex(probes["passage"])
    text_idx = text_idx[source_words.text_no]
    position = np.asarray(probes["start"])[
        source_words.text_no
    ] + source_words.position(np.arange(len(source_words)))
    aligned_idx = words.first[text_idx] + position

    is_match = (
        hashes.take(aligned_idx, mode="clip") == source_words.hashes()
    ) & np.asarray(probes["is_earlier"])[source_words.text_no]
    in_bounds = (
        (position >= 0)
        & (position + min_words <= words.counts[text_idx])
        & (source_words.remaining() >= min_words)
    )
    starts = np.flatnonzero(in_bounds)
    match_cumsum = lengths_to_offsets(is_match)
    return np.flatnonzero(
        np.bincount(
            aligned_idx[
                starts[
                    match_cumsum[starts + min_words] - match_cumsum[starts] == min_words
                ]
            ]
        )
    )


def _build_span_batch(
    batch: pa.RecordBatch,
    words: WordIndex,
    first_word: np.ndarray,
    last_word: np.ndarray,
    fingerprint: list,
) -> pa.RecordBatch:
    bounds = [
        words.position(first_word),
        words.position(last_word) + 1,
        *words.byte_range(first_word, last_word),
    ]
    column_names = [
        "doc_id",
        "start_word",
        "end_word",
        "start_byte",
        "end_byte",
        *_FINGERPRINT_COLUMNS,
    ]
    return pa.record_batch(
        [batch["doc_id"].take(words.text_no[first_word]), *bounds, *fingerprint],
        column_names,
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start_word", "end_word")
    prev_max_end = F.max("end_word").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", F.col("start_word") > prev_max_end)
        .withColumn("island", F.count_if("after_gap").over(doc_window))
        .groupBy("doc_id", "island")
        .agg(
            F.min("start_word").alias("start_word"),
            F.max("end_word").alias("end_word"),
            F.min("start_byte").alias("start_byte"),
            F.max("end_byte").alias("end_byte"),
        )
        .drop("island")
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_ranges(text: bytes, byte_ranges: list[list[int]]) -> bytes:
        bounds = [bound for byte_range in byte_ranges for bound in byte_range] + [
            len(text)
        ]
        return text[: bounds[0]] + b"".join(
            text[start:end].lstrip() for start, end in zip(bounds[1::2], bounds[2::2])
        )

    return pa.array(
        [
            ranges and remove_ranges(text.as_py(), ranges)
            for text, ranges in zip(texts, spans.to_pylist())
        ],
        pa.binary(),
    )
