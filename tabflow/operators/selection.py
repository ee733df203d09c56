"""Rank runs, hyperparameter search candidates and customers by score."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabflow.functions.columns import is_missing
from tabflow.functions.metrics import METRIC_NAMES, meets_target, metrics_from_confusion
from tabflow.operators.evaluation import binary_metrics, confusion_matrix
from tabflow.operators.sampling import DEFAULT_NUM_FOLDS
from tabflow.schema import FOLD, SPLIT, TEST, TRAIN

# Mean scores closer than this are treated as tied; such differences come from floating-point summation order.
SCORE_TOLERANCE = 1e-12


def build_run_leaderboard(runs: DataFrame, scores: DataFrame, label: str) -> DataFrame:
    """Return each run's train and test accuracy, and its rank by test accuracy within its experiment."""
    accuracy_df = (
        binary_metrics(scores, label, ["run_id", SPLIT])
        .groupBy("run_id")
        .agg(
            *(
                F.max(F.when(F.col(SPLIT) == split, F.col("accuracy"))).alias(
                    f"{split}_accuracy"
                )
                for split in (TRAIN, TEST)
            )
        )
    )
    train_accuracy = F.col("train_accuracy")
    test_accuracy = F.col("test_accuracy")
    rank_window = Window.partitionBy("experiment").orderBy(
        test_accuracy.desc_nulls_last(), "run_id"
    )
    return (
        runs.select("run_id", "experiment")
        .join(accuracy_df, "run_id", "left")
        .withColumns(
            {
                "overfit_gap": train_accuracy - test_accuracy,
                "meets_target": meets_target(test_accuracy),
                "place": F.when(
                    test_accuracy.isNotNull(), F.row_number().over(rank_window)
                ),
            }
        )
    )


def rank_candidates(
    fold_scores: DataFrame,
    runs: DataFrame,
    label: str,
    num_folds: int = DEFAULT_NUM_FOLDS,
) -> DataFrame:
    """Return each candidate's mean, min and max fold score for its run's ``scoring`` metric, and its rank.

    A candidate with a valid score in fewer than ``num_folds`` folds is treated as failed and gets nulls.
    """
    cleaned_df = fold_scores.withColumn(
        "p1", F.when(~is_missing(fold_scores, "p1"), F.col("p1"))
    )
    confusion_df = confusion_matrix(cleaned_df, label, ["run_id", "candidate_no", FOLD])
    metrics = metrics_from_confusion()
    scoring_metric = F.coalesce(
        *(F.when(F.col("scoring") == name, metrics[name]) for name in METRIC_NAMES)
    )
    per_fold = confusion_df.join(runs.select("run_id", "scoring"), "run_id").withColumn(
        "score", F.when(F.expr("tn + fp + fn + tp > 0"), scoring_metric)
    )
    has_all_folds = F.count("score") >= num_folds
    candidates = per_fold.groupBy("run_id", "scoring", "candidate_no").agg(
        F.count("score").cast("int").alias("scored_folds"),
        F.when(has_all_folds, F.avg("score")).alias("mean_score"),
        F.when(has_all_folds, F.min("score")).alias("lowest_score"),
        F.when(has_all_folds, F.max("score")).alias("highest_score"),
    )
    mean_score = F.col("mean_score")
    rank_window = Window.partitionBy("run_id").orderBy(-mean_score / SCORE_TOLERANCE)
    num_better = F.count(mean_score).over(
        rank_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return candidates.withColumn(
        "place", F.when(mean_score.isNotNull(), num_better + 1).cast("int")
    )


def select_best_candidates(candidates: DataFrame) -> DataFrame:
    """Select each run's best candidate and runner-up score from the output of ``rank_candidates``.

    Ties go to the lowest ``candidate_no``.
    """
    run_window = Window.partitionBy("run_id")
    best_candidate_no = F.min(F.when(F.col("place") == 1, F.col("candidate_no"))).over(
        run_window
    )
    qualified_df = candidates.dropna(subset="mean_score").withColumn(
        "wins", F.col("candidate_no") == best_candidate_no
    )
    is_best = F.col("wins")
    return qualified_df.groupBy("run_id", "scoring").agg(
        F.max(F.when(is_best, F.col("candidate_no"))).alias("candidate_no"),
        F.max(F.when(is_best, F.col("mean_score"))).alias("best_score"),
        F.max(F.when(~is_best, F.col("mean_score"))).alias("runner_up_score"),
        F.count("*").cast("int").alias("qualified_count"),
    )


def select_top_scores(
    scores: DataFrame, group_cols: Sequence[str], key: Sequence[str], top_n: int
) -> DataFrame:
    """Return the ``top_n`` rows by ``p1`` in each group, with their rank as ``place``; ties go to the lower key.

    For ``top_n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, each task keeps only its local
    top rows before the shuffle, so group size does not matter.
    """
    rank_window = Window.partitionBy(*group_cols).orderBy(F.desc("p1"), *key)
    return scores.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top_n
    )
