"""Classification metrics based on counts and sums, computed for any number of groups in one aggregation.

A *scores* table has a 0/1 label column and the probability of class 1 in ``p1``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.functions.columns import quoted, explode_records
from tabflow.functions.decisions import is_predicted_positive
from tabflow.functions.metrics import (
    CONFUSION_COLUMNS,
    class_metrics,
    confusion_counts,
    log_loss_from_probability,
    metrics_from_confusion,
)
from tabflow.functions.records import Record
from tabflow.operators.frames import aggregate_to_rows


def confusion_matrix(
    scores: DataFrame, label: str, by: Sequence[str] = (), weight_col: str | None = None
) -> DataFrame:
    """Compute each group's ``row_count`` and confusion matrix: ``tn``, ``fp``, ``fn`` and ``tp``.

    Args:
        weight_col: Optional column of frequency weights. By default, each row counts once.
    """
    cells = confusion_counts(
        F.col(label), is_predicted_positive(F.col("p1")), weight_col
    )
    row_count = F.zeroifnull(F.sum(weight_col)) if weight_col else F.count("*")
    return scores.groupBy(*by).agg(row_count.alias("row_count"), *cells)


def binary_metrics(
    scores: DataFrame, label: str, by: Sequence[str] = (), weight_col: str | None = None
) -> DataFrame:
    """Return ``confusion_matrix`` with accuracy, precision, recall and F1, each 0 where it is undefined."""
    return confusion_matrix(scores, label, by, weight_col).withColumns(
        metrics_from_confusion()
    )


def classification_report(matrices: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Expand confusion matrices into rows for each class present, accuracy, and the macro and weighted averages."""
    tn, fp, fn, tp = map(F.col, CONFUSION_COLUMNS)
    total = tn + fp + fn + tp
    always_true = F.lit(True)
    negative_class = {
        **class_metrics(tn, fn, fp),
        "support": tn + fp,
        "occurs": total > tp,
    }
    positive_class = {
        **class_metrics(tp, fp, fn),
        "support": fn + tp,
        "occurs": total > tn,
    }

    def average_metrics(weight_key: str) -> dict[str, Column]:
        negative_weight = negative_class[weight_key].cast("long")
        positive_weight = positive_class[weight_key].cast("long")
        means = {
            name: (
                negative_class[name] * negative_weight
                + positive_class[name] * positive_weight
            )
            / (negative_weight + positive_weight)
            for name in ("precision", "recall", "f1")
        }
        return {**means, "support": total, "occurs": always_true}

    null_double = F.lit(None).cast("double")
    accuracy = {
        "precision": null_double,
        "recall": null_double,
        "f1": (tn + tp) / total,
        "support": total,
        "occurs": always_true,
    }
    report = {"0": negative_class, "1": positive_class, "accuracy": accuracy}
    report |= {
        "macro avg": average_metrics("occurs"),
        "weighted avg": average_metrics("support"),
    }
    report_rows = explode_records(
        {"report_row": F.lit(name), **values} for name, values in report.items()
    )
    return (
        matrices.filter(total > 0)
        .select(*by, report_rows)
        .filter("occurs")
        .drop("occurs")
    )


def log_loss(
    scores: DataFrame, label: str, by: Sequence[str], weights: DataFrame
) -> DataFrame:
    """Compute each group's mean log loss, both unweighted and with the positive class weighted.

    Args:
        weights: ``class_weight`` keyed by a subset of the ``by`` columns. The weighted loss is null if no row matches.
    """
    is_positive = F.col(label) == 1
    sums = (
        scores.withColumn("loss", log_loss_from_probability(F.col(label), F.col("p1")))
        .groupBy(*by)
        .agg(
            F.count_if(is_positive).alias("positives"),
            F.count_if(~is_positive).alias("negatives"),
            F.sum(F.when(is_positive, F.col("loss")).otherwise(0.0)).alias(
                "positive_loss"
            ),
            F.sum(F.when(is_positive, 0.0).otherwise(F.col("loss"))).alias(
                "negative_loss"
            ),
        )
    )

    def mean_loss_sql(weight: str) -> str:
        return f"({weight} * positive_loss + negative_loss) / ({weight} * positives + negatives)"

    return sums.join(
        weights, [name for name in by if name in weights.columns], "left"
    ).selectExpr(
        *by,
        "positives + negatives AS row_count",
        f"{mean_loss_sql('1')} AS log_loss",
        f"{mean_loss_sql('class_weight')} AS weighted_log_loss",
    )


def threshold_sweep(
    scores: DataFrame,
    label: str,
    by: Sequence[str],
    percents: Sequence[int] = range(5, 100, 5),
) -> DataFrame:
    """Compute all metrics at each ``threshold_pct``; ``is_best`` marks the most accurate, taking the lowest on ties."""

    def confusion_at_threshold(percent: int) -> Record:
        cells = {"tn": (0, "<="), "fp": (0, ">"), "fn": (1, "<="), "tp": (1, ">")}
        counts = {
            name: F.expr(
                f"count_if({quoted(label)} = {label_value} AND p1 {comparison} {percent} / 100)"
            )
            for name, (label_value, comparison) in cells.items()
        }
        return {"threshold_pct": F.lit(percent), "row_count": F.count("*"), **counts}

    matrices = aggregate_to_rows(scores, map(confusion_at_threshold, percents), by)
    accuracy_window = Window.partitionBy(*by).orderBy(
        (F.col("tn") + F.col("tp")).desc(), "threshold_pct"
    )
    return matrices.withColumns(
        {
            **metrics_from_confusion(),
            "is_best": F.row_number().over(accuracy_window) == 1,
        }
    )


def calibration_curve(
    scores: DataFrame, label: str, by: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute the mean predicted probability and the observed positive rate in equal-width probability bins."""
    bin_index = F.least(F.floor(num_bins * F.col("p1")), F.lit(num_bins - 1)).cast(
        "int"
    )
    return scores.groupBy(*by, bin_index.alias("band")).agg(
        F.count("*").alias("row_count"),
        F.avg("p1").alias("mean_p1"),
        F.avg(label).alias("buyer_rate"),
    )


def confusion_matrix_by_key(
    scores: DataFrame, labels: DataFrame, key: str, label: str, by: Sequence[str]
) -> DataFrame:
    """Compute the confusion matrix by joining ``scores`` to a ``labels`` table that has one row per ``key``.

    Scores are pre-aggregated per key, so a hot key does not skew the join. ``unknown_count`` counts
    the scores without a label; ``accuracy`` is null if no score has one.
    """
    counts_per_key = scores.groupBy(
        key, *by, is_predicted_positive(F.col("p1")).alias("likely")
    ).count()
    actual = F.col(label)
    predicted_positive = F.col("likely")
    conditions = {
        "row_count": F.lit(True),
        "unknown_count": actual.isNull(),
        "tn": (actual == 0) & ~predicted_positive,
        "fp": (actual == 0) & predicted_positive,
        "fn": (actual == 1) & ~predicted_positive,
        "tp": (actual == 1) & predicted_positive,
    }
    sums = (
        F.zeroifnull(F.sum(F.when(condition, F.col("count")))).alias(name)
        for name, condition in conditions.items()
    )
    matrices = (
        counts_per_key.join(labels.select(key, label), key, "left")
        .groupBy(*by)
        .agg(*sums)
    )
    return matrices.withColumn(
        "accuracy", F.expr("try_divide(tn + tp, row_count - unknown_count)")
    )
