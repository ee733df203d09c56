"""A toxicity classifier: logistic regression over hashed word n-grams and skip-grams, trained by FTRL-Proximal."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm import ftrl
from tabflow.llm.arrays import (
    GOLDEN_RATIO_64,
    segment_unique,
    mix64,
    slice_text_batches,
)
from tabflow.llm.draws import stratified_sample
from tabflow.llm.ftrl import FtrlSettings, LinearModel, SparseRows
from tabflow.llm.staging import StagingArea
from tabflow.llm.words import CharacterNormalizer

DEFAULT_SETTINGS = FtrlSettings(
    alpha=3.0, beta=1.0, l1=1.0, l2=0.01, by_contrast=True, shard_bytes=5 << 20
)


class WordNgramFeaturizer:
    """Extracts hashed presence features for unigrams, bigrams and 1-skip bigrams.

    Words are lowercased runs of letters. The first ``stem_bytes`` bytes of each word are also a feature, so that
    the model generalizes across suffixes. Using presence rather than frequency keeps a few insults from being
    diluted in a long text. Hashes use all 64 bits; otherwise a long clean text would collide with toxic features.

    Args:
        pair_value: Feature value of bigrams and skip-grams. Unigrams have a value of 1.
    """

    def __init__(self, stem_bytes: int = 5, pair_value: float = 0.5):
        self._alphabet = CharacterNormalizer()
        self._stem_bytes = stem_bytes
        self._pair_value = pair_value

    def __call__(self, texts: pa.Array) -> SparseRows:
        words = self._alphabet.words(texts)
        hashes = words.hashes()
        remaining = words.remaining()
        # The lowest bit distinguishes bigrams from unigrams. A bigram past the end of a text falls back to the unigram.
        unigrams = hashes << 1
        features = [unigrams, words.hashes(self._stem_bytes) << 1]
        for distance in (1, 2):
            bigrams = (
                mix64(
                    hashes * GOLDEN_RATIO_64
                    + np.roll(hashes, -distance)
                    + np.uint64(distance)
                )
                | 1
            )
            features.append(np.where(remaining > distance, bigrams, unigrams))
        keys, offsets = segment_unique(
            np.column_stack(features).ravel().view(np.int64),
            words.first * len(features),
        )
        return SparseRows(offsets, keys, np.float32([1, self._pair_value])[keys & 1])


@dataclass(frozen=True)
class ToxicityModel:
    """Scores texts for toxicity. Only nonzero weights are sent to the executors."""

    linear: LinearModel
    features: WordNgramFeaturizer

    def score(self, text_col: str = "text") -> Column:
        """Return the probability that the full text is toxic. Null and empty texts are scored by the bias alone."""

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compute_margins = self.linear.scorer()
            for texts in batches:
                chunks = slice_text_batches([pa.record_batch({"text": texts})])
                margins = [
                    compute_margins(self.features(chunk["text"])) for chunk in chunks
                ]
                yield pa.array(
                    ftrl.margins_to_probabilities(np.concatenate(margins))[:, 0]
                )

        return F.arrow_udf(score_batches, "double")(F.col(text_col).cast("string"))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 10_000,
    settings: FtrlSettings = DEFAULT_SETTINGS,
) -> ToxicityModel:
    """Train a toxicity classifier on labelled documents.

    Args:
        docs: Documents with ``doc_id`` and ``text``. Other columns of both tables are ignored, regardless of name.
        labels: Labels with ``doc_id`` and ``toxic`` (0 or 1).
        examples_per_class: Larger classes are downsampled to approximately this many rows. With enough
            labels this balances the classes, which favours recall on toxic texts.

    Labels with a null id, a null or invalid value, or no matching document are ignored. Rows are deduplicated, and a
    document with conflicting labels is toxic. Without any toxic examples (e.g. empty input), every score is 0.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
    )
    targets = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("target")
    )
    featurizer = WordNgramFeaturizer()
    with StagingArea() as staging:
        targets = staging.store(
            targets.join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        class_counts = dict(targets.groupBy("target").count().collect())
        if 1 not in class_counts:
            return ToxicityModel(LinearModel.empty(1, bias=-math.inf), featurizer)
        fractions = {
            target: examples_per_class / count for target, count in class_counts.items()
        }
        sample = F.broadcast(stratified_sample(targets, fractions))
        examples = staging.store(
            docs.select("doc_id", "text")
            .join(sample, "doc_id")
            .drop("doc_id")
            .distinct()
        )
        return ToxicityModel(ftrl.fit(examples, featurizer, 1, settings), featurizer)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Keep rows whose ``text`` scores below ``threshold``. Rows are scored independently and keep all columns."""
    return docs.filter(model.score("text") < threshold)
