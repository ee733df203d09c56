"""Confusion matrix counts and the metrics derived from them. Class 1 is the positive class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CONFUSION_COLUMNS = ("tn", "fp", "fn", "tp")
METRIC_NAMES = ("accuracy", "precision", "recall", "f1")
# Target test accuracy. Falling below it is reported but is non-blocking.
ACCURACY_TARGET = 0.90
_PROBABILITY_EPSILON = 1e-15


def confusion_counts(
    label: Column, predicted: Column, weight_col: str | None = None
) -> list[Column]:
    """Return aggregate expressions for ``tn``, ``fp``, ``fn`` and ``tp``. Rows with a null label are ignored.

    Args:
        weight_col: Optional column of frequency weights. By default, each row counts once.
    """
    conditions = (
        (label == 0) & ~predicted,
        (label == 0) & predicted,
        (label == 1) & ~predicted,
        (label == 1) & predicted,
    )
    return [
        (
            F.zeroifnull(F.sum(F.when(condition, F.col(weight_col))))
            if weight_col
            else F.count_if(condition)
        ).alias(name)
        for name, condition in zip(CONFUSION_COLUMNS, conditions)
    ]


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 where the result is undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator``, or null where the result is undefined."""
    return F.try_divide(100.0 * numerator, denominator)


def class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    """Compute precision, recall and F1 for one class."""
    return {
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
    }


def metrics_from_confusion() -> dict[str, Column]:
    """Compute accuracy and the positive-class metrics from a row's four confusion matrix columns."""
    tn, fp, fn, tp = map(F.col, CONFUSION_COLUMNS)
    return {
        "accuracy": safe_divide(tn + tp, tn + fp + fn + tp),
        **class_metrics(tp, fp, fn),
    }


def meets_target(accuracy: Column, target: float = ACCURACY_TARGET) -> Column:
    """Check whether ``accuracy`` meets the target. Return null if it is null."""
    return accuracy >= target


def log_loss_from_probability(label: Column, p1: Column) -> Column:
    """Compute per-row log loss, clipped to stay finite for probabilities of exactly 0 and 1."""
    true_class_probability = F.when(label == 1, p1).otherwise(1 - p1)
    return -F.log(F.greatest(true_class_probability, F.lit(_PROBABILITY_EPSILON)))


def log_loss_from_margin(label: Column, margin: Column) -> Column:
    """Compute per-row log loss from log-odds, which is numerically stable even when the probability rounds to 1."""
    wrong_class_margin = F.when(label == 1, -margin).otherwise(margin)
    return F.greatest(wrong_class_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))


def class_weight(label: Column, positive_weight: Column | float) -> Column:
    """Return ``positive_weight`` for class 1 and 1 for class 0."""
    return F.when(label == 1, positive_weight).otherwise(1.0)
