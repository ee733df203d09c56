"""Random and grid hyperparameter searches, and a job that reports all trials without publishing a model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.boosting import tuning
from tabflow.boosting.params import BoostingParams
from tabflow.boosting.search_space import (
    FULL_EFFORT,
    RANDOM_DRAWS,
    Candidate,
    SearchEffort,
    SearchSpace,
)
from tabflow.boosting.trainer import Trainer
from tabflow.operators.curves import roc_auc
from tabflow.operators.preprocessing import NO_FOLD
from tabflow.operators.sampling import DEFAULT_NUM_FOLDS, stratified_folds
from tabflow.schema import DEFAULT_SEED, FOLD, SPLIT, FeatureSpec


@dataclass(frozen=True)
class SearchObjective:
    """The scoring metric and strategy for a hyperparameter search.

    Attributes:
        search_name: The search space and strategy: ``random`` samples candidates; ``grid`` tries every combination.
        sweeps_weights: Whether training tunes the class weight with a sweep instead of using the imbalance ratio.
        seed: Random seed for candidate sampling, fold assignment, and each tree's row and column subsampling.
    """

    scoring: str
    search_name: str
    sweeps_weights: bool
    seed: int = DEFAULT_SEED

    def candidates(
        self, search_space: SearchSpace, effort: SearchEffort
    ) -> list[Candidate]:
        """Return the hyperparameter combinations from ``search_space`` to cross-validate."""
        if self.search_name == "grid":
            return search_space.grid(effort.candidates)
        return search_space.draw(effort.candidates or RANDOM_DRAWS, self.seed)


ACCURACY_OBJECTIVE = SearchObjective("accuracy", "random", sweeps_weights=True)
RECALL_OBJECTIVE = SearchObjective("recall", "grid", sweeps_weights=False)


def build_cv_trainer(
    train_df: DataFrame, spec: FeatureSpec, key_columns: Sequence[str], seed: int
) -> Trainer:
    """Build a trainer for five shuffled, stratified folds and a fit on all rows. Undeclared columns pass through."""
    folds_df = stratified_folds(
        train_df, key_columns, spec.label, DEFAULT_NUM_FOLDS, seed
    )
    return Trainer(
        folds_df,
        spec,
        key_columns,
        [*range(DEFAULT_NUM_FOLDS), NO_FOLD],
        spec.undeclared(folds_df.columns, [*key_columns, SPLIT, FOLD]),
    )


def search_and_evaluate(
    train_df: DataFrame,
    test_df: DataFrame,
    spec: FeatureSpec,
    key_columns: Sequence[str],
    search_space: SearchSpace,
    objective: SearchObjective,
    effort: SearchEffort = FULL_EFFORT,
) -> DataFrame:
    """Cross-validate the candidates with balanced class weights, then refit the best on all of ``train_df``.

    By default, evaluates the full grid or 150 random samples, each with its full number of trees. Returns
    one row per candidate; ``test_auc`` is set only for the best one.
    """
    trainer = build_cv_trainer(train_df, spec, key_columns, objective.seed)
    balanced_params = BoostingParams(
        class_weight=trainer.sizes.imbalance_ratio, seed=objective.seed
    )
    with trainer.packed():
        trials = tuning.search(
            trainer,
            objective.candidates(search_space, effort),
            balanced_params,
            objective.scoring,
            effort,
        )
        model = trainer.fit(trials[tuning.best_trial(trials)].params)
    test_auc = roc_auc(model.transform(test_df), spec.label).first()["roc_auc"]
    return tuning.trials_table(train_df.sparkSession, trials).withColumns(
        {
            "train_rows": F.lit(sum(trainer.sizes)).cast("long"),
            "test_auc": F.when(F.col("is_best"), test_auc).cast("double"),
        }
    )
