"""Sparse binary or multinomial logistic regression trained with FTRL-Proximal (McMahan et al., 2013).

Each coordinate has its own learning rate, and the L1 penalty keeps most weights at exactly zero. Training uses
iterative parameter mixing (McDonald et al., 2010): examples are partitioned into shards that train in parallel,
Spark averages their weights, and the next pass starts from that average. Tasks emit only non-zero weights.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.arrays import lengths_to_offsets, segment_sums, slice_text_batches
from tabflow.operators.frames import collect_bounded

_SLOT_BITS = 20
_EXAMPLE_BYTES = 128
_PRIOR_COUNT, _LEAST_CONTRAST = 30, 0.01


@dataclass(frozen=True)
class SparseRows:
    """CSR-style feature vectors. Row ``i`` has the distinct 64-bit ``keys[offsets[i]:offsets[i + 1]]`` and their values."""

    offsets: np.ndarray
    keys: np.ndarray
    values: np.ndarray


Featurizer = Callable[[pa.Array], SparseRows]
# Feature key of the bias (intercept) term, whose value is 1 in every row.
BIAS_KEY = np.iinfo(np.int64).min


@dataclass(frozen=True)
class FtrlSettings:
    """Training hyperparameters.

    Attributes:
        alpha, beta: The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
        l1, l2: Elastic-net penalties. The bias is not regularised.
        by_contrast: Whether to scale each feature by its log-count ratio between the classes (Wang and Manning,
            2012), so that common words do not absorb weight from the few discriminative ones. Binary models only.
        passes: Number of training passes. Shard weights are averaged after each one.
        least_updates: Minimum updates per shard in each pass. Small shards are repeated until they reach it.
        shard_bytes: Approximate bytes of training text per task.
        most_weights: Maximum number of weights. A larger model raises an error instead of being truncated.
    """

    alpha: float
    beta: float
    l1: float
    l2: float
    by_contrast: bool = False
    passes: int = 3
    least_updates: int = 2000
    shard_bytes: int = 3 << 20
    most_weights: int = 2_000_000
    seed: int = 42


@dataclass(frozen=True)
class LinearModel:
    """A sparse linear model storing non-zero weights, with one row per sorted key and one column per output.

    Attributes:
        squares: Accumulated squared gradients, used to resume training.
    """

    keys: np.ndarray
    weights: np.ndarray
    squares: np.ndarray

    @classmethod
    def empty(cls, num_outputs: int, bias: float = 0.0) -> LinearModel:
        """Create a model with only a bias term."""
        return cls(
            np.array([BIAS_KEY]),
            np.full((1, num_outputs), bias),
            np.zeros((1, num_outputs)),
        )

    def scorer(self) -> Callable[[SparseRows], np.ndarray]:
        """Return a function that computes row margins. A small lookup table avoids a binary search for most keys."""
        slot_mask = (1 << _SLOT_BITS) - 1
        is_occupied = np.zeros(slot_mask + 1, bool)
        is_occupied[self.keys & slot_mask] = True

        def compute_margins(rows: SparseRows) -> np.ndarray:
            candidates = np.flatnonzero(is_occupied[rows.keys & slot_mask])
            weight_indices = (
                np.searchsorted(self.keys, rows.keys[candidates], side="right") - 1
            )
            values = rows.values[candidates] * (
                self.keys[weight_indices] == rows.keys[candidates]
            )
            terms = self.weights[weight_indices] * values[:, None]
            return self.weights[0] + segment_sums(
                terms, np.searchsorted(candidates, rows.offsets)
            )

        return compute_margins


def margins_to_probabilities(margins: np.ndarray) -> np.ndarray:
    """Apply the sigmoid for a single output, or softmax along the last axis for multiple outputs."""
    if margins.shape[-1] == 1:
        return 0.5 + 0.5 * np.tanh(margins / 2)
    exp_margins = np.exp(margins - margins.max(axis=-1, keepdims=True))
    return exp_margins / exp_margins.sum(axis=-1, keepdims=True)


def fit(
    examples: DataFrame, featurize: Featurizer, num_outputs: int, settings: FtrlSettings
) -> LinearModel:
    """Train on a materialised DataFrame of ``text`` and ``target`` (0 or 1 for one output, else the class index)."""
    total_bytes = examples.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + _EXAMPLE_BYTES)
    ).first()[0]
    model = LinearModel.empty(num_outputs)
    if not total_bytes:
        return model
    num_shards = -(-total_bytes // settings.shard_bytes)
    for pass_index in range(settings.passes):
        shuffle_key = F.xxhash64(F.lit(settings.seed + pass_index), "text", "target")
        sharded_df = examples.select(
            "text",
            "target",
            shuffle_key.alias("order"),
            F.pmod(shuffle_key, num_shards).alias("shard"),
        )
        model = _train_averaged_pass(
            sharded_df.repartition(num_shards, "shard"),
            num_shards,
            model,
            featurize,
            settings,
        )
    return model


def _train_averaged_pass(
    sharded_df: DataFrame,
    num_shards: int,
    initial_model: LinearModel,
    featurize: Featurizer,
    settings: FtrlSettings,
) -> LinearModel:
    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("order")
        rows = _concat_sparse_rows(
            [
                featurize(batch["text"])
                for batch in slice_text_batches(shard.to_batches())
            ]
        )
        shard_model = train(rows, np.asarray(shard["target"]), initial_model, settings)
        key_indices, output_indices = np.nonzero(shard_model.weights)
        weights = shard_model.weights[key_indices, output_indices]
        squared_grads = shard_model.squares[key_indices, output_indices]
        return pa.table(
            {
                "key": shard_model.keys[key_indices],
                "output": output_indices,
                "weight": weights,
                "squares": squared_grads,
            }
        )

    shard_weights = sharded_df.groupBy("shard").applyInArrow(
        train_shard, "key long, output long, weight double, squares double"
    )
    # Decimal sums are order-independent, so reruns produce the same model.
    mean_exprs = (
        f"double(sum({name}::decimal(24, 12))) / {num_shards} AS {name}"
        for name in ("weight", "squares")
    )
    averaged_df = shard_weights.groupBy("key", "output").agg(*map(F.expr, mean_exprs))
    weight_table = collect_bounded(averaged_df, settings.most_weights, "the model")
    keys, key_indices = np.unique(
        np.append(np.asarray(weight_table["key"]), BIAS_KEY), return_inverse=True
    )
    model = LinearModel(keys, *np.zeros((2, len(keys), initial_model.weights.shape[1])))
    indices = key_indices[:-1], np.asarray(weight_table["output"])
    model.weights[indices], model.squares[indices] = np.asarray(
        weight_table["weight"]
    ), np.asarray(weight_table["squares"])
    return model


def train(
    rows: SparseRows,
    targets: np.ndarray,
    initial_model: LinearModel,
    settings: FtrlSettings,
) -> LinearModel:
    """Run online FTRL updates, one example at a time, starting from ``initial_model``."""
    alpha = settings.alpha
    beta = settings.beta
    num_outputs = initial_model.weights.shape[1]
    keys, feature_indices = np.unique(
        np.concatenate((initial_model.keys, rows.keys)), return_inverse=True
    )
    initial_indices, feature_indices = np.split(
        feature_indices, [len(initial_model.keys)]
    )
    scales = np.ones((len(keys), 1), np.float32)
    if settings.by_contrast:
        scales[1:, 0] = _log_count_ratio(
            feature_indices, np.repeat(targets == 1, np.diff(rows.offsets)), len(keys)
        )[1:]
    feature_indices = np.insert(feature_indices, rows.offsets[:-1], 0)
    values = np.insert(rows.values, rows.offsets[:-1], 1) * scales[feature_indices, 0]
    offsets = (rows.offsets + np.arange(len(rows.offsets))).tolist()
    target_probs = np.eye(num_outputs)[targets] if num_outputs > 1 else targets[:, None]

    def compute_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        """Compute weights from the FTRL accumulators. The first row is the unregularised bias."""
        weights = (np.clip(z, -settings.l1, settings.l1) - z) / (
            (beta + sqrt_n) / alpha + settings.l2
        )
        weights[0] = -z[0] * alpha / (beta + sqrt_n[0])
        return weights

    all_z, all_sqrt_n = np.zeros((2, len(keys), num_outputs))
    weights, all_sqrt_n[initial_indices] = (
        initial_model.weights / scales[initial_indices],
        np.sqrt(initial_model.squares) * scales[initial_indices],
    )
    penalty = (settings.l2 * weights + settings.l1 * np.sign(weights)) * (
        initial_model.keys != BIAS_KEY
    )[:, None]
    all_z[initial_indices] = (
        -weights * (beta + all_sqrt_n[initial_indices]) / alpha - penalty
    )

    for example_index in [*range(len(targets))] * -(
        -settings.least_updates // len(targets)
    ):
        row_slice = slice(offsets[example_index], offsets[example_index + 1])
        indices = feature_indices[row_slice]
        x = values[row_slice]
        z, sqrt_n = all_z.take(indices, axis=0), all_sqrt_n.take(indices, axis=0)
        weights = compute_weights(z, sqrt_n)
        gradient = np.outer(
            x, margins_to_probabilities(x @ weights) - target_probs[example_index]
        )
        new_sqrt_n = np.sqrt(sqrt_n * sqrt_n + gradient * gradient)
        all_z[indices], all_sqrt_n[indices] = (
            z + gradient - (new_sqrt_n - sqrt_n) / alpha * weights,
            new_sqrt_n,
        )

    weights = compute_weights(all_z, all_sqrt_n)
    is_active = weights.any(axis=1) | (keys == BIAS_KEY)
    return LinearModel(
        keys[is_active],
        weights[is_active] * scales[is_active],
        np.square(all_sqrt_n[is_active] / scales[is_active]),
    )


def _log_count_ratio(
    feature_indices: np.ndarray, is_positive: np.ndarray, num_features: int
) -> np.ndarray:
    """Return each feature's absolute log-count ratio between the classes, smoothed towards 0 for rare features."""
    positive_rate = (is_positive.sum() + 1) / (len(feature_indices) + 2)
    positive_counts = (
        np.bincount(feature_indices[is_positive], minlength=num_features)
        / positive_rate
        + _PRIOR_COUNT
    )
    negative_counts = (
        np.bincount(feature_indices[~is_positive], minlength=num_features)
        / (1 - positive_rate)
        + _PRIOR_COUNT
    )
    return np.maximum(
        np.abs(np.log(positive_counts / negative_counts)), _LEAST_CONTRAST
    )


def _concat_sparse_rows(parts: list[SparseRows]) -> SparseRows:
    offsets = lengths_to_offsets(
        np.concatenate([np.diff(part.offsets) for part in parts])
    )
    return SparseRows(
        offsets,
        np.concatenate([p.keys for p in parts]),
        np.concatenate([p.values for p in parts]),
    )
