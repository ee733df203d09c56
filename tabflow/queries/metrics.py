"""Evaluation metrics for past training runs and hyperparameter searches, computed from their stored scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.customers import CUSTOMER_SPEC
from tabflow.functions.metrics import METRIC_NAMES
from tabflow.operators import curves, evaluation, selection
from tabflow.operators.profiling import unpivot_categories
from tabflow.plans.history import log_past_runs
from tabflow.queries.inputs import LABEL, filter_test_split, read_valid_scores
from tabflow.schema import SPLIT
from tabflow.sources.run_log import RunLog
from tabflow.sources.tables import read_table
from tabflow.sources.workspace import new_temp_path

_RUN = ["run_id"]
_RUN_AND_SPLIT = ["run_id", SPLIT]


def binary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1 per run and split."""
    return evaluation.binary_metrics(
        read_valid_scores(spark, folder), LABEL, _RUN_AND_SPLIT
    )


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus accuracy and averages, per run and split."""
    confusion_matrices = evaluation.confusion_matrix(
        read_valid_scores(spark, folder), LABEL, _RUN_AND_SPLIT
    )
    return evaluation.classification_report(confusion_matrices, _RUN_AND_SPLIT)


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC AUC per run and split."""
    return curves.roc_auc(read_valid_scores(spark, folder), LABEL, _RUN_AND_SPLIT)


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the ROC AUC to within 0.002 without sorting the scores."""
    return curves.approximate_roc_auc(
        read_valid_scores(spark, folder), LABEL, _RUN_AND_SPLIT
    )


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return all points of each run's ROC and precision-recall curves on the test split."""
    return curves.roc_curve(_read_test_scores(spark, folder), LABEL, _RUN)


def weighted_log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Compute log loss per run and split, both unweighted and with the run's training class weight."""
    class_weights = read_table(spark, folder, "training_runs").select(
        *_RUN, "class_weight"
    )
    return evaluation.log_loss(
        read_valid_scores(spark, folder), LABEL, _RUN_AND_SPLIT, class_weights
    )


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's test metrics across decision thresholds to show the accuracy/recall trade-off."""
    return evaluation.threshold_sweep(_read_test_scores(spark, folder), LABEL, _RUN)


def segment_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's test metrics per categorical feature value to find underperforming segments."""
    segments = read_table(spark, folder, "prospects").select(
        CUSTOMER_SPEC.identifier, *CUSTOMER_SPEC.categorical
    )
    scores = _read_test_scores(spark, folder).join(segments, CUSTOMER_SPEC.identifier)
    group_cols = [*_RUN, "feature", "category"]
    metrics = evaluation.binary_metrics(
        unpivot_categories(scores, CUSTOMER_SPEC.categorical, [*_RUN, LABEL, "p1"]),
        LABEL,
        group_cols,
    )
    return metrics.select(
        *group_cols,
        "row_count",
        (F.col("fn") + F.col("tp")).alias("buyers"),
        *METRIC_NAMES
    )


def gains_by_decile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cumulative gains (share of buyers reached) and lift by score decile on the test split."""
    return curves.gains_by_decile(
        _read_test_scores(spark, folder), LABEL, _RUN, [CUSTOMER_SPEC.identifier]
    )


def confidence_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare predicted probabilities with observed purchase rates, since class weights distort calibration."""
    return evaluation.calibration_curve(_read_test_scores(spark, folder), LABEL, _RUN)


def run_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each experiment's runs by test accuracy, with the overfitting gap and whether the accuracy target is met."""
    return selection.build_run_leaderboard(
        read_table(spark, folder, "training_runs"),
        read_valid_scores(spark, folder),
        LABEL,
    )


def candidate_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean, range and rank of the cross-validation scores for each candidate in past searches."""
    return _load_candidate_scores(spark, folder).drop("scoring")


def best_candidate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best candidate of each past search, along with the runner-up's score."""
    return selection.select_best_candidates(_load_candidate_scores(spark, folder))


def run_log(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Log each past run's parameters, metrics and tags to the run table at ``output`` and return the entries."""
    log = RunLog(spark, output or new_temp_path(spark, "runs"))
    scores = read_table(spark, folder, "run_scores").distinct()
    log_past_runs(read_table(spark, folder, "training_runs"), scores, LABEL, log)
    return log.entries()


def _read_test_scores(spark: SparkSession, folder: str) -> DataFrame:
    return filter_test_split(read_valid_scores(spark, folder))


def _load_candidate_scores(spark: SparkSession, folder: str) -> DataFrame:
    fold_scores = read_table(spark, folder, "fold_scores").distinct()
    return selection.rank_candidates(
        fold_scores, read_table(spark, folder, "training_runs"), LABEL
    )
