"""Language identification using sparse multinomial logistic regression on TF-IDF weighted character n-grams.

The weights are trained with FTRL and elastic-net penalties. Temperature scaling, fitted on held-out examples,
then calibrates the probability of the predicted language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm import ftrl
from tabflow.llm.arrays import segment_sums, slice_text_batches
from tabflow.llm.draws import stratified_sample, deterministic_uniform
from tabflow.llm.ftrl import FtrlSettings, LinearModel, SparseRows
from tabflow.llm.staging import StagingArea
from tabflow.llm.words import SPACE, CharacterNormalizer
from tabflow.operators.frames import collect_small

UNDETERMINED = "und"
DEFAULT_SETTINGS = FtrlSettings(
    alpha=2.0, beta=0.05, l1=0.05, l2=0.001, passes=2, least_updates=1000
)

_BUCKET_BITS = 18
_NUM_BUCKETS = 1 << _BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CALIBRATION_FRACTION = 0.2
_TEMPERATURES = np.geomspace(0.05, 20, 121)


class CharNgramFeaturizer:
    """Converts texts to L2-normalised TF-IDF vectors of hashed character n-grams.

    Letters are lowercased, and each run of non-letter characters is collapsed into one space.
    """

    def __init__(self, idf: np.ndarray | None = None, max_ngram_size: int = 3):
        self._alphabet = CharacterNormalizer()
        self._idf = idf
        self._longest = max_ngram_size

    def counts(self, texts: pa.Array) -> SparseRows:
        """Count n-grams per text and bucket. ``texts`` must come from ``slice_text_batches`` so row indices fit in 14 bits."""
        code_points, offsets = self._alphabet.code_points(texts)
        is_letter = code_points != SPACE
        keep_mask = is_letter | np.roll(is_letter, 1)
        keep_mask[offsets[:-1]] = True
        keep_indices = np.flatnonzero(keep_mask)
        code_points = code_points[keep_indices]
        offsets = np.searchsorted(keep_indices, offsets)

        # Pack the row index into the high bits and the bucket into the low bits. N-grams that cross texts go to a sentinel row.
        row_prefixes = np.arange(len(offsets), dtype=np.uint32) << _BUCKET_BITS
        packed_keys = np.tile(
            np.repeat(row_prefixes[:-1], np.diff(offsets)), (self._longest, 1)
        )
        hashes = np.zeros_like(code_points)
        for shift in range(self._longest):
            hashes = (
                (hashes ^ (hashes >> 15)) + np.roll(code_points, -shift)
            ) * _HASH_MULTIPLIER
            packed_keys[shift] |= hashes >> (32 - _BUCKET_BITS)
            packed_keys[shift + 1 :, np.maximum(offsets[1:] - shift - 1, 0)] = (
                row_prefixes[-1]
            )
        packed_keys = np.sort(packed_keys, axis=None)
        packed_keys = packed_keys[: np.searchsorted(packed_keys, row_prefixes[-1])]
        run_starts = np.flatnonzero(
            np.concatenate(([True], packed_keys[1:] != packed_keys[:-1], [True]))
        )
        packed_keys = packed_keys[run_starts[:-1]]
        return SparseRows(
            np.searchsorted(packed_keys, row_prefixes),
            (packed_keys & (_NUM_BUCKETS - 1)).astype(np.int64),
            np.diff(run_starts),
        )

    def __call__(self, texts: pa.Array) -> SparseRows:
        term_counts = self.counts(texts)
        tfidf = (1 + np.log(term_counts.values.astype(np.float32))) * self._idf[
            term_counts.keys
        ]
        norms = np.sqrt(
            segment_sums(np.square(tfidf, dtype=np.float64), term_counts.offsets)
        ).astype(np.float32)
        return replace(
            term_counts, values=tfidf / np.repeat(norms, np.diff(term_counts.offsets))
        )


@dataclass(frozen=True)
class LanguageClassifier:
    """Predicts the language of texts."""

    languages: tuple[str, ...]
    features: CharNgramFeaturizer
    linear: LinearModel
    temperature: float = 1.0

    def predict(self, text_col: str = "text") -> Column:
        """Return a struct column with the most likely ``lang`` of the full text and its probability as ``score``.

        Texts that are null or have no letters get ``und`` with score 0. Ties go to the language that sorts first.
        """
        labels = pa.array([*self.languages, UNDETERMINED])

        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                probabilities = np.ones((len(texts), 1))
                if len(self.languages) > 1:
                    probabilities = ftrl.margins_to_probabilities(
                        self.margins(texts) / self.temperature
                    )
                has_letter = np.asarray(
                    pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
                )
                is_determined = has_letter & bool(self.languages)
                label_indices = np.where(
                    is_determined, probabilities.argmax(axis=1), len(self.languages)
                )
                scores = probabilities.max(axis=1) * is_determined
                yield pa.StructArray.from_arrays(
                    [labels.take(label_indices), scores], ["lang", "score"]
                )

        return F.arrow_udf(predict_batches, "lang string, score double")(
            F.col(text_col).cast("string")
        )

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the uncalibrated margin of each text (rows) for each language (columns)."""
        compute_margins = self.linear.scorer()
        batches = slice_text_batches([pa.record_batch({"text": texts})])
        return np.concatenate(
            [compute_margins(self.features(batch["text"])) for batch in batches]
        )


def fit_language_classifier(
    docs: DataFrame,
    examples_per_language: int = 2500,
    settings: FtrlSettings = DEFAULT_SETTINGS,
    max_languages: int = 256,
) -> LanguageClassifier:
    """Train a classifier on ``text`` and ``lang``. Document frequencies are computed before sampling.

    Args:
        docs: DataFrame with ``doc_id``, ``text`` and ``lang``. Other columns are ignored and cannot cause
            name collisions.
        examples_per_language: Limits the training and calibration sample. Languages with more rows are
            downsampled by id to about this many. Duplicate texts count once in the sample.
        max_languages: Maximum number of languages. Exceeding it raises an error instead of truncating.
            Each language needs up to 4 MB per task.

    Rows with a null ``lang``, or whose text is null or has no letters, are ignored. If no rows remain, as
    with empty input, the model predicts ``und`` for every text.
    """
    labelled_df = docs.select("doc_id", "text", "lang").filter(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    )
    count_rows = collect_small(
        labelled_df.groupBy("lang").count(), max_languages, "the list of languages"
    )
    language_counts = dict(sorted((row["lang"], row["count"]) for row in count_rows))
    featurizer = CharNgramFeaturizer(
        _compute_idf(labelled_df, sum(language_counts.values()))
    )
    if len(language_counts) < 2:
        return LanguageClassifier(
            tuple(language_counts), featurizer, LinearModel.empty(1)
        )

    encoded_df = labelled_df.withColumn(
        "target",
        F.array_position(F.lit(list(language_counts)), F.col("lang")).cast("int") - 1,
    )
    sampling_rates = dict(
        enumerate(examples_per_language / count for count in language_counts.values())
    )
    with StagingArea() as staging:
        sample_df = (
            stratified_sample(encoded_df, sampling_rates)
            .select("text", "target")
            .distinct()
        )
        sample_df = staging.store(
            sample_df.withColumn("draw", deterministic_uniform("calibration", "text"))
        )
        # Always train on each language's row with the highest ``draw``, so no language is entirely held out.
        max_draws = sample_df.groupBy("target").agg(F.max("draw").alias("highest"))
        sample_df = sample_df.join(F.broadcast(staging.store(max_draws)), "target")
        is_held_out = F.col("draw") < F.least("highest", F.lit(_CALIBRATION_FRACTION))
        model = LanguageClassifier(
            tuple(language_counts),
            featurizer,
            ftrl.fit(
                sample_df.filter(~is_held_out),
                featurizer,
                len(language_counts),
                settings,
            ),
        )
        return replace(
            model, temperature=_fit_temperature(model, sample_df.filter(is_held_out))
        )


def _fit_temperature(model: LanguageClassifier, examples: DataFrame) -> float:
    """Return the temperature that minimises log loss, or 1 if there are no examples.

    Targets are smoothed as in Platt scaling; otherwise a perfectly classified sample would drive it towards zero.
    """
    num_examples = examples.count()
    num_classes = len(model.languages)
    if not num_examples:
        return 1.0

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = model.margins(batch["text"])
            margins -= margins.max(axis=1, keepdims=True)
            smoothed_targets = (
                np.eye(num_classes)[np.asarray(batch["target"])] * num_examples + 1
            ) / (num_examples + num_classes)
            log_sum_exp = [
                np.log(np.exp(margins / temperature).sum(axis=1)).sum()
                for temperature in _TEMPERATURES
            ]
            loss = log_sum_exp - (smoothed_targets * margins).sum() / _TEMPERATURES
            yield pa.record_batch({"temperature": _TEMPERATURES, "loss": loss})

    batch_losses = examples.select("text", "target").mapInArrow(
        compute_losses, "temperature double, loss double"
    )
    total_losses = batch_losses.groupBy("temperature").agg(F.sum("loss").alias("loss"))
    return total_losses.orderBy("loss", "temperature").first()["temperature"]


def _compute_idf(docs: DataFrame, num_docs: int) -> np.ndarray:
    """Return the smoothed inverse document frequency of each bucket over all ``num_docs`` documents."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        featurizer = CharNgramFeaturizer()
        doc_freqs = np.zeros(_NUM_BUCKETS, np.int64)
        for batch in slice_text_batches(batches):
            np.add.at(doc_freqs, featurizer.counts(batch["text"]).keys, 1)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    partition_counts = docs.select("text").mapInArrow(
        count_doc_freqs, "bucket long, holders long"
    )
    totals = (
        partition_counts.groupBy("bucket")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.bincount(
        np.asarray(totals["bucket"]), np.asarray(totals["holders"]), _NUM_BUCKETS
    )
    return (np.log((1 + num_docs) / (1 + doc_freqs)) + 1).astype(np.float32)
