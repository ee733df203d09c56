"""Queries that run a batch job on a data folder, then read back and return its persisted output."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.boosting.search_space import FULL_EFFORT, SearchEffort
from tabflow.customers import CUSTOMER_SPEC
from tabflow.functions.metrics import CONFUSION_COLUMNS, METRIC_NAMES
from tabflow.operators.cleaning import drop_columns
from tabflow.operators.csv_lines import LINE_KEY
from tabflow.operators.scoring import REQUEST_KEY
from tabflow.plans.prepare import prepare_dataset
from tabflow.plans.register import register_uploads
from tabflow.plans.release import DATASET_NAME, release, train_and_serve
from tabflow.plans.score import OUTCOME, SCORED, score_submitted_forms
from tabflow.plans.search import ACCURACY_OBJECTIVE, RECALL_OBJECTIVE, SearchObjective
from tabflow.plans.train import train_model
from tabflow.queries.inputs import SERVED_MODEL
from tabflow.schema import SPLIT
from tabflow.sources import files
from tabflow.sources.datasets import Dataset
from tabflow.sources.models import load_vocabularies
from tabflow.sources.splits import SplitFolder, read_split_tables
from tabflow.sources.tables import table_path
from tabflow.sources.training_folder import TrainingFolder, TrainingRun
from tabflow.sources.workspace import new_temp_path


def register_job(spark: SparkSession, folder: str) -> DataFrame:
    """Register all uploads in a new dataset and list its files."""
    return _register_dataset(spark, folder).contents()


def prepare_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and encode the uploads, write stratified train and test splits, and read them back."""
    splits = prepare_dataset(
        spark, _register_dataset(spark, folder).path, new_temp_path(spark, "prepared")
    ).read()
    return splits.labels.join(splits.features, [*LINE_KEY, SPLIT])


def split_publish(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the train and test features and labels as four CSV outputs and verify them by reading them back."""
    return _publish_splits(spark, folder, output).verify()


def split_scan(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the four CSV outputs and read back all of their rows."""
    return _publish_splits(spark, folder, output).scan()


def train_job(
    spark: SparkSession, folder: str, effort: SearchEffort = FULL_EFFORT
) -> DataFrame:
    """Tune for accuracy with a class weight sweep and random search; return the published model's predictions."""
    run, training_folder = _run_training(spark, folder, ACCURACY_OBJECTIVE, effort)
    class_weight = F.lit(run.params["class_weight"]).alias("class_weight")
    return training_folder.report(run.model_name, "predictions").select(
        "*", class_weight, *_training_budget_columns(run)
    )


def train_and_serve_job(
    spark: SparkSession, folder: str, effort: SearchEffort = FULL_EFFORT
) -> DataFrame:
    """Train on the encoded splits, serve the model with their category vocabularies, and score the requests."""
    input_paths = (
        table_path(folder, name)
        for name in ("search_grids", "score_requests", "form_fields")
    )
    run, results = train_and_serve(
        spark,
        folder,
        *input_paths,
        new_temp_path(spark, "serving"),
        folder,
        SERVED_MODEL,
        effort,
    )
    scored = results.filter(F.col(OUTCOME) == SCORED)
    return scored.select(
        REQUEST_KEY,
        "category_codes",
        "p1",
        "prediction",
        *_training_budget_columns(run),
    )


def train_recall_job(
    spark: SparkSession, folder: str, effort: SearchEffort = FULL_EFFORT
) -> DataFrame:
    """Tune for recall with grid search and return the model's metrics per split."""
    run, training_folder = _run_training(spark, folder, RECALL_OBJECTIVE, effort)
    return training_folder.report(run.model_name, "metrics").select(
        SPLIT,
        "row_count",
        (F.col("fn") + F.col("tp")).alias("buyers"),
        F.lit(run.params["class_weight"]).alias("class_weight"),
        *CONFUSION_COLUMNS,
        *METRIC_NAMES,
        F.lit(run.best_score).alias("best_cv_recall"),
        *_training_budget_columns(run),
    )


def score_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score all requests with the served model; return a prediction and action, or the validation errors, for each."""
    requests_path = table_path(folder, "score_requests")
    form_fields_path = table_path(folder, "form_fields")
    results = score_submitted_forms(
        spark,
        requests_path,
        form_fields_path,
        folder,
        SERVED_MODEL,
        new_temp_path(spark, "scores"),
    )
    prediction_cols = ["p1", "prediction", "confidence_pct", "action"]
    return results.select(
        REQUEST_KEY, CUSTOMER_SPEC.identifier, "violations", *prediction_cols
    )


def release_job(
    spark: SparkSession, folder: str, effort: SearchEffort = FULL_EFFORT
) -> DataFrame:
    """Run the register, prepare, train and score steps in order and return a one-row release summary."""
    input_paths = (
        table_path(folder, name)
        for name in ("upload_lines", "search_grids", "score_requests", "form_fields")
    )
    return release(spark, *input_paths, new_temp_path(spark, "release"), effort)


def _register_dataset(spark: SparkSession, folder: str) -> Dataset:
    return register_uploads(
        spark,
        table_path(folder, "upload_lines"),
        new_temp_path(spark, "datasets"),
        DATASET_NAME,
    )


def _publish_splits(
    spark: SparkSession, folder: str, output: str | None
) -> SplitFolder:
    splits = read_split_tables(spark, folder)
    split_folder = SplitFolder(spark, output or new_temp_path(spark, "splits"))
    split_folder.publish(
        replace(splits, features=drop_columns(splits.features, CUSTOMER_SPEC.stray))
    )
    return split_folder


def _run_training(
    spark: SparkSession, folder: str, objective: SearchObjective, effort: SearchEffort
) -> tuple[TrainingRun, TrainingFolder]:
    """Train a model, reusing the served model's vocabularies if available, since the splits are encoded with them."""
    has_models = files.exists(spark, table_path(folder, "model_inputs"))
    vocabularies = (
        load_vocabularies(spark, folder, SERVED_MODEL) if has_models else None
    )
    output_path = new_temp_path(spark, "training")
    grids_path = table_path(folder, "search_grids")
    run = train_model(
        spark,
        folder,
        grids_path,
        output_path,
        objective,
        effort,
        vocabularies=vocabularies,
    )
    return run, TrainingFolder(spark, output_path)


def _training_budget_columns(run: TrainingRun) -> list[Column]:
    return [
        F.lit(run.candidates).alias("candidates"),
        F.lit(run.params["n_estimators"]).alias("trees"),
    ]
