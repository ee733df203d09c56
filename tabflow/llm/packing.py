"""Packing of documents into fixed-length training sequences, splitting documents only when necessary.

Run ``tokenize_pieces``, ``assign_sequences`` and ``assemble_sequences`` in that order. The plan is computed from
the length histogram alone (see ``packing_plan``); each piece is then assigned a slot by its rank among the
pieces of the same length.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabflow.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from tabflow.llm.packing_plan import PackingPattern, plan_patterns
from tabflow.llm.staging import StagingArea
from tabflow.llm.tokenization import TOKEN_DTYPE, TextEncoder
from tabflow.operators.frames import collect_small, create_small_dataframe

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Pieces of each length are ranked in salted buckets. This caps the total bucket count, beyond one per length.
_MAX_SALTS = 1 << 16
_MIN_ROWS_PER_SALT = 128


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 2048,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it into pieces only if it exceeds ``capacity``.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``. Other columns are ignored, regardless of name.
        tokenizer_path: Path to a ``tokenizers`` file. Defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.
            The file does not need to exist on the executors.

    Returns:
        One row per piece: ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``
        and ``token_ids`` (little-endian uint32). Only a document's first piece can be shorter than ``capacity``.

    Null or empty text produces one piece containing only ``eos_id``. Rows are not deduplicated, so a document
    repeated by a mix is packed once per copy, and null ids are preserved. Empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenizer_path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY
    )
    tokenizer_json = Tokenizer.from_file(tokenizer_path).to_str()

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or TextEncoder(tokenizer_json)
            for chunk, ids, offsets in encoder.encode(batch):
                yield _split_into_pieces(
                    chunk["doc_id"],
                    np.insert(ids, offsets[1:], eos_id),
                    np.diff(offsets) + 1,
                    capacity,
                )

    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(F.col("text").cast("string")).alias("text"),
    )
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )


def assign_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, contiguous from 0, heuristically minimizing sequences.

    Args:
        pieces: DataFrame with ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. It is read three
            times, so it should be materialized. Other columns pass through, except that existing ``sequence_id``
            and ``offset`` columns are overwritten.

    Pieces of equal length are ordered by a hash of their id, so the assignment is deterministic.
    """
    spark = pieces.sparkSession
    histogram = pieces.groupBy("length").agg(F.count("*").alias("pieces"))
    counts = {
        row["length"] or 0: row["pieces"]
        for row in collect_small(histogram, capacity, "the list of lengths")
    }
    slots = create_small_dataframe(
        spark,
        _iter_slot_ranges(plan_patterns(counts, capacity)),
        "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long",
    )
    assigned = (
        _rank_pieces(pieces, counts)
        .join(F.broadcast(slots), "length")
        .filter("first_rank <= rank AND rank < end_rank")
    )
    row = (
        F.col("row")
        .withField(
            "sequence_id",
            F.expr("first_sequence + (rank - first_rank) DIV per_sequence"),
        )
        .withField(
            "offset",
            F.expr("first_offset + (rank - first_rank) % per_sequence * length"),
        )
    )
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``token_ids`` and its pieces' ordered ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("token_ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    num_pieces = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), num_pieces)
    piece_idx = concat_ranges(np.zeros_like(num_pieces), num_pieces)
    ends = doc_lengths[doc_idx] - (num_pieces[doc_idx] - 1 - piece_idx) * capacity
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "token_ids": to_binary_array(
                token_ids, lengths_to_offsets(lengths) * TOKEN_DTYPE.itemsize
            ),
        }
    )


def _iter_slot_ranges(patterns: list[PackingPattern]) -> Iterator[dict[str, int]]:
    """Yield the range of piece ranks assigned to each length in each pattern."""
    next_rank, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, per_sequence in pattern.pieces.items():
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * pattern.repeats
            yield {
                "length": length,
                "first_rank": first_rank,
                "end_rank": next_rank[length],
                "per_sequence": per_sequence,
                "first_sequence": sequence_id,
                "first_offset": offset,
            }
            offset += per_sequence * length
        sequence_id += pattern.repeats


def _rank_pieces(pieces: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Rank the pieces of each length from 0. Frequent lengths are salted into separately sorted buckets to avoid skew."""
    rows_per_salt = max(_MIN_ROWS_PER_SALT, -(-sum(counts.values()) // _MAX_SALTS))
    salt_counts = (
        {"length": length, "strands": -(-count // rows_per_salt)}
        for length, count in counts.items()
    )
    salted = (
        pieces.select("doc_id", "piece", "length", F.struct("*").alias("row"))
        .join(
            F.broadcast(
                create_small_dataframe(
                    pieces.sparkSession, salt_counts, "length long, strands long"
                )
            ),
            "length",
        )
        .withColumn("strand", F.pmod(F.xxhash64("doc_id", "piece"), "strands"))
    )
    bucket_sizes = salted.groupBy("length", "strand").agg(F.count("*").alias("size"))
    rank_offset = F.sum("size").over(
        Window.partitionBy("length").orderBy("strand")
    ) - F.col("size")
    bucket_offsets = StagingArea.result(
        bucket_sizes.select("length", "strand", rank_offset.alias("before"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy("length", "strand").orderBy(F.xxhash64("doc_id"), "piece")
    )
    ranked = salted.withColumn("within", local_rank).join(
        F.broadcast(bucket_offsets), ["length", "strand"]
    )
    return ranked.select(
        "row", "length", (F.col("before") + F.col("within") - 1).alias("rank")
    )
