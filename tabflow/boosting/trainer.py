"""Train boosted trees on a full table, sharing passes over the data between multiple models."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tabflow.boosting.bins import MAX_BINS, bin_starts, bins_for
from tabflow.boosting.blocks import FITS_PER_READING, PackedRows, Passes
from tabflow.boosting.growth import Growth
from tabflow.boosting.histograms import PassOrder
from tabflow.boosting.model import TreeModel
from tabflow.boosting.params import BoostingParams
from tabflow.boosting.trees import Test, Tree
from tabflow.errors import ClassBalanceError
from tabflow.functions.columns import column, is_complete
from tabflow.operators.frames import run_concurrently
from tabflow.operators.preprocessing import (
    NO_FOLD,
    fit_preprocessing_per_fold,
    is_training_row,
)
from tabflow.schema import FeatureSpec
from tabflow.session import default_settings

logger = logging.getLogger(__name__)

# Each pass traverses the trees completed since margins were last materialized, so materialize at least this often.
# Margins are checkpointed at the same interval, which limits recomputation after an executor is lost.
TREES_PER_CHECKPOINT = 20
# Costs, in units of one split evaluation on one row: adding a tree's value to a margin, computing a row's gradients
# instead of looking them up, materializing a margin, and the per-core overhead of the extra materialization step.
_TREE_COST = 20
_GRADIENT_COST = 100
_MARGIN_COST = 300
_CHECKPOINT_SETUP_COST = 1e9
# Fits share passes as long as their combined rows and histogram cells stay within these limits.
_SHARED_ROWS_PER_CORE = 16_000_000
_SHARED_HISTOGRAM_CELLS = 16 << 20
# Training runs short queries with a fixed set of tasks, so AQE and detailed plan descriptions only add overhead.
_PASS_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


class FitConfig(NamedTuple):
    """Training configuration for one model: its hyperparameters and an optional held-out fold."""

    params: BoostingParams
    held_out: int = NO_FOLD


class ClassCounts(NamedTuple):
    """Row counts for class 0 and class 1."""

    negatives: int
    positives: int

    @property
    def imbalance_ratio(self) -> float:
        """The positive class weight that balances the two classes."""
        return self.negatives / self.positives


class Trainer:
    """Fits preprocessing and bins on ``train`` once, then reuses them to train any number of models.

    Args:
        train: Rows with no missing values, a 0/1 label and integer-encoded categories. The data is
            scanned several times, so materialize or cache it first.
        key: Unique key columns, which determine the rows that ``subsample`` selects.
        held_out: Values of the ``fold`` column that fits will hold out. Each gets its own preprocessing
            and bins, fitted on the other folds only. Use ``NO_FOLD`` to train on all rows.
        passed: Numeric passthrough columns, used unchanged in addition to the declared features.

    Attributes:
        sizes: Class counts over all of ``train``.

    Raises:
        ClassBalanceError: The training data for some fit contains only one class.
    """

    def __init__(
        self,
        train: DataFrame,
        spec: FeatureSpec,
        key: Sequence[str],
        held_out: Iterable[int] = (NO_FOLD,),
        passed: Sequence[str] = (),
        max_bins: int = MAX_BINS,
    ):
        spec, folds = spec.present_in(train.columns), list(held_out)
        input_cols = [*spec.features, *passed]
        if non_numeric_cols := [
            name
            for name in input_cols
            if not isinstance(train.schema[name].dataType, NumericType)
        ]:
            raise TypeError(
                f"the inputs {non_numeric_cols} are not numbers; encode or drop them first"
            )
        self.train, self.spec, self.key = train, spec, key
        self._sizes, self._preprocessing, bin_edges = run_concurrently(
            train.sparkSession,
            lambda: _count_classes(train, spec.label, input_cols, {*folds, NO_FOLD}),
            lambda: fit_preprocessing_per_fold(
                train,
                folds,
                spec.numeric,
                spec.categorical,
                passed,
                spec.most_categories,
            ),
            lambda: bin_starts(train, [*spec.numeric, *passed], folds, max_bins),
        )
        self.sizes = self._sizes[NO_FOLD]
        self._bins = {
            fold: bins_for(self._preprocessing[fold], bin_edges[fold]) for fold in folds
        }
        self._inputs, self._packed = input_cols, None

    @property
    def folds(self) -> list[int]:
        """The folds that a fit can hold out."""
        return [fold for fold in self._bins if fold != NO_FOLD]

    @contextmanager
    def packed(self) -> Iterator[PackedRows]:
        """Bin and pack the rows once for all fits within a ``with`` block. The context manager is reentrant."""
        if self._packed:
            yield self._packed
            return
        with PackedRows(
            self.train,
            sum(self.sizes),
            self._inputs,
            self.spec.label,
            self.key,
            self._bins,
        ) as packed:
            self._packed = packed
            try:
                yield packed
            finally:
                self._packed = None

    def fit(self, params: BoostingParams) -> TreeModel:
        """Train one model on all rows. The trainer's ``held_out`` must include ``NO_FOLD``."""
        with self.packed() as packed:
            return self._fit_together([FitConfig(params)], packed)[FitConfig(params)]

    def fit_in_batches(
        self, configs: Iterable[FitConfig]
    ) -> Iterator[dict[FitConfig, TreeModel]]:
        """Yield the models for ``configs`` in batches, so a large search never holds them all in memory.

        On a small table, many fits share each pass; on one that saturates the cluster, they run one at a time.
        Batching does not affect the resulting models.
        """
        with self.packed() as packed:
            for batch in self._batches(configs):
                yield self._fit_together(batch, packed)

    def _batches(self, configs: Iterable[FitConfig]) -> Iterator[list[FitConfig]]:
        row_budget = (
            _SHARED_ROWS_PER_CORE
            * self.train.sparkSession.sparkContext.defaultParallelism
        )
        batch, batch_load = [], 0.0
        # When a batch holds only a few fits, sharing one fold's blocks saves more than sharing passes.
        group_by_fold = sum(self.sizes) * FITS_PER_READING > row_budget

        def sort_key(config: FitConfig) -> tuple[int, int, int]:
            return (
                config.held_out if group_by_fold else NO_FOLD,
                config.params.n_estimators,
                config.params.max_depth,
            )

        for config in sorted(dict.fromkeys(configs), key=sort_key):
            histogram_cells = (
                self._bins[config.held_out].slots << config.params.max_depth
            )
            fit_load = max(
                sum(self._sizes[config.held_out]) / row_budget,
                histogram_cells / _SHARED_HISTOGRAM_CELLS,
            )
            if batch and batch_load + fit_load > 1:
                yield batch
                batch, batch_load = [], 0.0
            batch.append(config)
            batch_load += fit_load
        if batch:
            yield batch

    def _fit_together(
        self, configs: Sequence[FitConfig], packed: PackedRows
    ) -> dict[FitConfig, TreeModel]:
        logger.info("fitting %d models on %d rows", len(configs), sum(self.sizes))
        states = {config: Growth(config.params) for config in configs}
        with default_settings(self.train.sparkSession, _PASS_SETTINGS), Passes(
            packed, self._orders(states)
        ) as passes:
            num_cores, traversal_cost, should_materialize = (
                self.train.sparkSession.sparkContext.defaultParallelism,
                0,
                False,
            )
            trees_at_checkpoint = dict.fromkeys(states.values(), 0)
            while active_fits := {
                state: sum(self._sizes[config.held_out])
                for config, state in _iter_unfinished_fits(states)
            }:
                # On a large table, materialize margins before tree traversal costs more than materializing would.
                next_tree_cost = sum(
                    num_rows * _estimate_next_tree_cost(state)
                    for state, num_rows in active_fits.items()
                )
                should_materialize |= (
                    traversal_cost + next_tree_cost
                    >= sum(active_fits.values()) * _MARGIN_COST
                    + num_cores * _CHECKPOINT_SETUP_COST
                )
                # Fits at a tree boundary then wait for the others, so one materialization covers them all.
                mid_tree_fits = [
                    state
                    for state in active_fits
                    if should_materialize and state.sapling.depth
                ]
                if any(
                    _should_checkpoint(state, should_materialize and not mid_tree_fits)
                    for state in active_fits
                ):
                    passes.store_margins(self._orders(states))
                    traversal_cost, should_materialize = 0, False
                    for state in active_fits:
                        state.pending.clear()
                    if any(
                        len(state.trees) - trees_at_checkpoint[state]
                        >= TREES_PER_CHECKPOINT
                        for state in active_fits
                    ):
                        passes.checkpoint()
                        trees_at_checkpoint = {
                            state: len(state.trees) for state in active_fits
                        }
                scheduled_fits = set(mid_tree_fits or active_fits)
                traversal_cost += sum(
                    active_fits[state] * _estimate_traversal_cost(state)
                    for state in scheduled_fits
                )
                requests = {
                    idx: request
                    for idx, request in self._orders(states).items()
                    if states[configs[idx]] in scheduled_fits
                }
                for fit_idx, level in passes.next_levels(requests).items():
                    states[configs[fit_idx]].advance(level)
        return {
            config: self._model(config, state.trees) for config, state in states.items()
        }

    def _orders(self, states: Mapping[FitConfig, Growth]) -> dict[int, PassOrder]:
        def build_request(config: FitConfig, state: Growth) -> PassOrder:
            bins = self._bins[config.held_out]
            num_rows = sum(self._sizes[config.held_out])
            return PassOrder(
                *config,
                bins,
                num_rows,
                self._base_margin(config),
                state.pending,
                state.sapling,
            )

        return {
            fit_idx: build_request(config, state)
            for fit_idx, (config, state) in enumerate(states.items())
            if state.trees_left
        }

    def _base_margin(self, config: FitConfig) -> float:
        """Return the weighted log-odds of class 1, which is the optimal constant prediction."""
        return math.log(
            config.params.class_weight / self._sizes[config.held_out].imbalance_ratio
        )

    def _model(self, config: FitConfig, trees: Sequence[Tree]) -> TreeModel:
        """Build a model from ``trees``, converting splits on bin indices to equivalent splits on scaled values."""
        preprocessing = self._preprocessing[config.held_out]
        bins = self._bins[config.held_out]

        @cache
        def convert_split(feature_idx: int, is_categorical: bool, bin_idx: int) -> Test:
            feature = preprocessing.inputs[feature_idx]
            return (
                feature_idx,
                is_categorical,
                (float(bins.starts[feature_idx][bin_idx]) - feature.center)
                / feature.spread,
            )

        converted_trees = (
            Tree(
                {node: convert_split(*split) for node, split in tree.tests.items()},
                tree.values,
            )
            for tree in trees
        )
        return TreeModel(
            preprocessing, tuple(converted_trees), self._base_margin(config)
        )


def _iter_unfinished_fits(
    states: Mapping[FitConfig, Growth],
) -> Iterator[tuple[FitConfig, Growth]]:
    return ((config, state) for config, state in states.items() if state.trees_left)


def _estimate_traversal_cost(state: Growth) -> int:
    if not state.pending:
        return 0
    return _GRADIENT_COST + sum(
        len(tree.tests) + _TREE_COST for tree in state.trees[-len(state.pending) :]
    )


def _estimate_next_tree_cost(state: Growth) -> int:
    """Estimate the per-row traversal cost over the next tree's passes, assuming any partial tree grows to full size."""
    partial_tree = state.sapling
    if not partial_tree.depth:
        return _estimate_traversal_cost(state) * state.max_depth
    max_splits = (len(partial_tree.tests) + 1) << (state.max_depth - partial_tree.depth)
    return (
        max(_estimate_traversal_cost(state), _GRADIENT_COST) + max_splits + _TREE_COST
    ) * state.max_depth


def _should_checkpoint(state: Growth, is_cost_effective: bool) -> bool:
    if is_cost_effective and state.pending:
        return True
    return (
        len(state.pending) >= TREES_PER_CHECKPOINT
        and state.trees_left > TREES_PER_CHECKPOINT // 2
    )


def _count_classes(
    train: DataFrame, label: str, input_cols: Sequence[str], folds: set[int]
) -> dict[int, ClassCounts]:
    is_valid = is_complete(train, [label, *input_cols]) & column(label).isin(0, 1)
    count_exprs = (
        F.array(
            *(
                F.count_if(is_training_row(fold) & (column(label) == value))
                for value in (0, 1)
            )
        )
        for fold in folds
    )
    invalid_count, *counts = train.agg(F.count_if(~is_valid), *count_exprs).first()
    if invalid_count:
        raise ValueError(
            f"{invalid_count} training rows have a gap or a {label} other than 0 and 1"
        )
    counts_by_fold = {fold: ClassCounts(*pair) for fold, pair in zip(folds, counts)}
    for fold, (negatives, positives) in sorted(counts_by_fold.items()):
        if not negatives or not positives:
            description = (
                "the training rows"
                if fold == NO_FOLD
                else f"the training rows outside fold {fold}"
            )
            raise ClassBalanceError(
                f"{description} need both classes, but have {negatives} of 0 and {positives} of 1"
            )
    return counts_by_fold
