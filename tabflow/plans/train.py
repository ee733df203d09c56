"""Training: tune hyperparameters, refit the best candidate, publish and evaluate the model, and log the run."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tabflow.boosting import tuning
from tabflow.boosting.model import TreeModel
from tabflow.boosting.params import BoostingParams
from tabflow.boosting.search_space import FULL_EFFORT, SearchEffort, SearchSpace
from tabflow.boosting.trainer import Trainer
from tabflow.customers import CUSTOMER_SPEC
from tabflow.errors import UntrainableDataError
from tabflow.operators.cleaning import drop_columns
from tabflow.operators.curves import evaluate_splits
from tabflow.operators.evaluation import classification_report
from tabflow.operators.frames import run_concurrently
from tabflow.operators.pairing import join_labels, report_unmatched_rows
from tabflow.operators.sampling import get_first_row
from tabflow.plans.prepare import read_vocabularies
from tabflow.plans.search import ACCURACY_OBJECTIVE, SearchObjective, build_cv_trainer
from tabflow.schema import SPLIT, TEST, TRAIN, FeatureSpec
from tabflow.session import disable_batch_byte_limit
from tabflow.sources.files import validate_folder_name
from tabflow.sources.run_log import METRIC, PARAM, TAG
from tabflow.sources.settings import read_search_space
from tabflow.sources.splits import read_splits
from tabflow.sources.training_folder import TrainingFolder, TrainingRun
from tabflow.sources.workspace import ScratchTable, temporary_checkpoints

logger = logging.getLogger(__name__)

DEFAULT_EXPERIMENT = "purchase_prediction"
# Tune the class weight on this training fold to avoid leaking test data into model selection.
_VALIDATION_FOLD = 0


@temporary_checkpoints()
def train_model(
    spark: SparkSession,
    splits: str,
    search_grids: str,
    output: str,
    goal: SearchObjective = ACCURACY_OBJECTIVE,
    effort: SearchEffort = FULL_EFFORT,
    *,
    model_name: str | None = None,
    experiment: str = DEFAULT_EXPERIMENT,
    spec: FeatureSpec = CUSTOMER_SPEC,
    vocabularies: Mapping[str, Sequence[str]] | None = None,
) -> TrainingRun:
    """Train a model and publish it as a new version, whether or not it meets the accuracy target.

    The version is not deployed. Its ``predictions``, ``metrics`` and ``class_report`` reports are
    computed with the model reloaded from the store; ``candidates`` holds the search results.

    Args:
        splits: A folder of prepared CSV outputs, or a data folder containing the two split tables.
        search_grids: Path to the table of search spaces.
        output: Path of the ``TrainingFolder`` to publish to.
        model_name: The name of the new version; defaults to a timestamp-based name.
        vocabularies: The category values for each feature, indexed by code; defaults to those saved with
            ``splits`` during preparation. A model without them can score encoded rows but cannot be deployed.

    Raises:
        FileNotFoundError: The features or labels of a split are missing.
        UntrainableDataError: A split has no labelled rows, or a class is missing from the training rows.
    """
    run_id = time.time_ns() // 1000
    training_folder = TrainingFolder(spark, output)
    model_name = validate_folder_name(model_name or f"{goal.scoring}-{run_id}")
    write_report = partial(training_folder.write_report, model_name)
    search_space = read_search_space(spark, search_grids, goal.search_name)
    split_data = read_splits(spark, splits)
    row_key = [SPLIT, *split_data.key]

    with ScratchTable(
        join_labels(
            drop_columns(split_data.features, spec.stray),
            split_data.labels,
            row_key,
            spec.label,
        )
    ) as labelled_df:
        _require_both_splits(labelled_df, splits)
        report_unmatched_rows(split_data.features, split_data.labels, labelled_df)
        trainer = build_cv_trainer(
            labelled_df.filter(F.col(SPLIT) == TRAIN), spec, split_data.key, goal.seed
        )
        vocabularies = vocabularies or read_vocabularies(
            spark, splits, spec.most_categories
        )
        with trainer.packed():
            base_params = BoostingParams(
                class_weight=_select_class_weight(trainer, goal, effort), seed=goal.seed
            )
            trials = tuning.search(
                trainer,
                goal.candidates(search_space, effort),
                base_params,
                goal.scoring,
                effort,
            )
            best_trial = trials[tuning.best_trial(trials)]
            training_folder.models.save(
                model_name, fit_final_model(trainer, best_trial.params, vocabularies)
            )
        scored_df = training_folder.models.load(model_name).transform(labelled_df)
        with disable_batch_byte_limit(spark):
            predictions_df = write_report(
                "predictions",
                scored_df.select(*row_key, spec.label, "p1", "prediction"),
            )

    metrics_df = write_report("metrics", evaluate_splits(predictions_df, spec.label))
    metrics_by_split = {row[SPLIT]: row.asDict() for row in metrics_df.collect()}
    run = TrainingRun(
        run_id,
        model_name,
        asdict(best_trial.params),
        len(trials),
        best_trial.mean_score,
        metrics_by_split,
    )
    log_entries = {
        PARAM: _build_run_params(run, goal, search_space, trainer),
        METRIC: {f"best_cv_{goal.scoring}": run.best_score},
        TAG: _build_run_tags(
            run, spec.label, training_folder.models.location(model_name)
        ),
    }
    run_concurrently(
        spark,
        lambda: write_report(
            "class_report", classification_report(metrics_df, [SPLIT])
        ),
        lambda: write_report("candidates", tuning.trials_table(spark, trials)),
        lambda: training_folder.log.write_run(
            run_id, experiment, log_entries, metrics_df
        ),
    )
    training_folder.finish(run)
    if not metrics_by_split[TEST]["meets_target"]:
        logger.warning(
            "test accuracy %.4f is below the target", metrics_by_split[TEST]["accuracy"]
        )
    return run


def fit_final_model(
    trainer: Trainer, params: BoostingParams, vocabularies: Mapping[str, Sequence[str]]
) -> TreeModel:
    """Fit a model on all training rows and attach the vocabularies and input example used for serving."""
    model = trainer.fit(params)
    example_row = _get_example_row(trainer.train, trainer.key)
    return replace(
        model,
        preprocessing=model.preprocessing.with_vocabularies(vocabularies),
        example={column: example_row[column] for column in model.preprocessing.columns},
    )


def _get_example_row(train_df: DataFrame, key_columns: Sequence[str]) -> Row:
    """Return the row with the lowest key. Scans the key columns first, then filters to avoid reading all features."""
    for column, key_value in zip(
        key_columns, get_first_row(train_df.select(*key_columns), key_columns).first()
    ):
        train_df = train_df.filter(F.col(column).eqNullSafe(key_value))
    return get_first_row(train_df, key_columns).first()


def _require_both_splits(df: DataFrame, source: str) -> None:
    row_counts = df.agg(
        *(F.count_if(F.col(SPLIT) == split) for split in (TRAIN, TEST))
    ).first()
    for split, row_count in zip((TRAIN, TEST), row_counts):
        if not row_count:
            raise UntrainableDataError(f"{source} has no {split} features with labels")


def _select_class_weight(
    trainer: Trainer, goal: SearchObjective, effort: SearchEffort
) -> float:
    if not goal.sweeps_weights:
        return trainer.sizes.imbalance_ratio
    num_trees = tuning.SWEEP_MODEL.n_estimators
    params = replace(
        tuning.SWEEP_MODEL,
        n_estimators=effort.trees_for(num_trees, largest=num_trees),
        seed=goal.seed,
    )
    validation_df = tuning.fold_rows(trainer, _VALIDATION_FOLD)
    trials = tuning.sweep_class_weights(
        trainer, validation_df, params, _VALIDATION_FOLD
    )
    return trials[tuning.best_weight(trials)].class_weight


def _build_run_params(
    run: TrainingRun, goal: SearchObjective, search_space: SearchSpace, trainer: Trainer
) -> dict:
    return {
        **{
            f"dataset_size_{split}": metrics["row_count"]
            for split, metrics in run.metrics.items()
        },
        "numeric_features": len(trainer.spec.numeric),
        "category_features": len(trainer.spec.categorical),
        "imbalance_ratio": trainer.sizes.imbalance_ratio,
        "search_method": goal.search_name,
        "search_space": json.dumps(search_space.choices),
        "scoring_metric": goal.scoring,
        "candidates": run.candidates,
        "folds": len(trainer.folds),
        **run.params,
    }


def _build_run_tags(run: TrainingRun, label_col: str, model_location: str) -> dict:
    return {
        "model_type": "boosted_trees",
        "label": label_col,
        "training_date": datetime.now(UTC).date().isoformat(),
        "meets_target": json.dumps(run.metrics[TEST]["meets_target"]),
        "model_name": run.model_name,
        "model_location": model_location,
    }
