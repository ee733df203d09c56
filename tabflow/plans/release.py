"""Release pipeline: run registration, preparation, training and scoring, linked by their persisted outputs.

All outputs are stored under one ``home`` folder: ``datasets``, ``prepared``, ``scores`` and the training
artifacts. Each stage can also run as a standalone job.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.boosting.search_space import FULL_EFFORT, SearchEffort
from tabflow.customers import CUSTOMER_SPEC
from tabflow.operators.frames import run_concurrently, create_small_dataframe
from tabflow.plans.prepare import is_prepared, prepare_dataset
from tabflow.plans.register import register_uploads
from tabflow.plans.score import OUTCOME, QUARANTINE, SCORED, score_submitted_forms
from tabflow.plans.search import ACCURACY_OBJECTIVE
from tabflow.plans.train import train_model
from tabflow.schema import TEST, TRAIN, FeatureSpec
from tabflow.sources import files
from tabflow.sources.datasets import Dataset
from tabflow.sources.models import load_vocabularies
from tabflow.sources.settings import read_search_space
from tabflow.sources.training_folder import TrainingFolder, TrainingRun

DATASETS = "datasets"
DATASET_NAME = "customers"
SCORES = "scores"
_SUMMARY_SCHEMA = """
    registered_files bigint, registered_lines bigint, prepared_rows bigint, train_rows bigint,
    test_rows bigint, scored_requests bigint, refused_requests bigint, likely_buyers bigint,
    test_accuracy double, test_auc double, meets_target boolean"""


def release(
    spark: SparkSession,
    uploads_path: str,
    search_grids: str,
    requests_path: str,
    form_fields_path: str,
    home: str,
    effort: SearchEffort = FULL_EFFORT,
    upload_id: int | None = None,
    spec: FeatureSpec = CUSTOMER_SPEC,
) -> DataFrame:
    """Register the uploads, train a model, score the requests with it, and return a one-row summary.

    The new model is deployed last, so a failure in any stage leaves the previous model deployed.
    Missing the accuracy target is reported but does not block the release. Rerun an interrupted release
    to resume it: preparation and training are skipped if they already completed.

    Args:
        upload_id: The upload's sequence number, if ``uploads_path`` is a folder of files.
    """
    dataset = register_uploads(
        spark, uploads_path, files.join(home, DATASETS), DATASET_NAME, upload_id
    )
    run = prepare_and_train(spark, dataset, search_grids, home, effort, spec)
    model_store = TrainingFolder(spark, home).models
    scores_path = files.join(home, SCORES)
    results_df = score_submitted_forms(
        spark,
        requests_path,
        form_fields_path,
        model_store.root,
        run.model_name,
        scores_path,
    )
    model_store.put_in_service(run.model_name)
    return _build_release_summary(spark, dataset, run, results_df)


def train_and_serve(
    spark: SparkSession,
    splits_path: str,
    search_grids: str,
    requests_path: str,
    form_fields_path: str,
    home: str,
    vocabulary_source: str,
    vocabulary_model: str | None = None,
    effort: SearchEffort = FULL_EFFORT,
) -> tuple[TrainingRun, DataFrame]:
    """Train on already encoded splits, deploy the model and score the requests; return the run and the results.

    Args:
        vocabulary_source, vocabulary_model: The model whose vocabularies were used to encode the splits,
            specified as in ``load_model``.

    Raises:
        UnservableModelError: That model has no vocabulary for a categorical feature. The previous model stays deployed.
    """
    vocabularies = load_vocabularies(spark, vocabulary_source, vocabulary_model)
    run = train_model(
        spark,
        splits_path,
        search_grids,
        home,
        ACCURACY_OBJECTIVE,
        effort,
        vocabularies=vocabularies,
    )
    model_store = TrainingFolder(spark, home).models
    model_store.put_in_service(run.model_name)
    return run, score_submitted_forms(
        spark,
        requests_path,
        form_fields_path,
        model_store.root,
        None,
        files.join(home, SCORES),
    )


def prepare_and_train(
    spark: SparkSession,
    dataset: Dataset,
    search_grids: str,
    home: str,
    effort: SearchEffort,
    spec: FeatureSpec = CUSTOMER_SPEC,
) -> TrainingRun:
    """Return the training run for the current revision of ``dataset``, skipping stages that already completed.

    The model name is derived from the dataset revision, feature spec and search settings, which determine the model.
    """
    search_space = read_search_space(
        spark, search_grids, ACCURACY_OBJECTIVE.search_name
    )
    search_digest = hashlib.sha256(
        repr((search_space.choices, effort, spec)).encode()
    ).hexdigest()[:8]
    model_name = f"{DATASET_NAME}-{dataset.revision}-{search_digest}"
    if run := TrainingFolder(spark, home).finished_run(model_name):
        return run
    prepared_path = files.join(home, "prepared")
    if not is_prepared(spark, dataset.path, prepared_path, spec):
        prepare_dataset(spark, dataset.path, prepared_path, spec)
    return train_model(
        spark,
        prepared_path,
        search_grids,
        home,
        ACCURACY_OBJECTIVE,
        effort,
        model_name=model_name,
        spec=spec,
    )


def _build_release_summary(
    spark: SparkSession, dataset: Dataset, run: TrainingRun, results_df: DataFrame
) -> DataFrame:
    conditions = (
        F.col(OUTCOME) == SCORED,
        F.col(OUTCOME) == QUARANTINE,
        F.col("prediction") == 1,
    )
    (file_count, line_count), (scored_count, rejected_count, likely_buyer_count) = (
        run_concurrently(
            spark,
            dataset.contents().agg(F.count("*"), F.sum("line_count")).first,
            results_df.agg(*map(F.count_if, conditions)).first,
        )
    )
    train_metrics = run.metrics[TRAIN]
    test_metrics = run.metrics[TEST]
    summary = {
        "registered_files": file_count,
        "registered_lines": line_count,
        "prepared_rows": train_metrics["row_count"] + test_metrics["row_count"],
        "train_rows": train_metrics["row_count"],
        "test_rows": test_metrics["row_count"],
        "scored_requests": scored_count,
        "refused_requests": rejected_count,
        "likely_buyers": likely_buyer_count,
        "test_accuracy": test_metrics["accuracy"],
        "test_auc": test_metrics["roc_auc"],
        "meets_target": test_metrics["meets_target"],
    }
    return create_small_dataframe(spark, [summary], _SUMMARY_SCHEMA)
