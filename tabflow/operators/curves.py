"""Ranking metrics: ROC curves, ROC AUC and gains by decile.

Tied scores are pre-aggregated and no group is sorted in a single task, so one run may account for
most of the table. A *scores* table has a 0/1 label column and the predicted probability in ``p1``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.functions.decisions import is_predicted_positive
from tabflow.functions.metrics import meets_target, metrics_from_confusion
from tabflow.operators.joins import lookup_join
from tabflow.operators.ordering import add_running_totals, add_group_position
from tabflow.schema import SPLIT, TEST
from tabflow.sources.workspace import checkpoint

_CLASS_COUNT_COLUMNS = ["buyers", "non_buyers"]
# The approximate AUC buckets scores into this many equal-width log-odds bins between the two limits.
_APPROX_AUC_BINS = 8192
_LOG_ODDS_LIMIT = 20.0


def roc_curve(scores: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Return one ROC point per group and distinct score, with the counts and rates at or above that ``threshold``."""
    return _cumulative_class_counts(scores, label, by).selectExpr(
        *by,
        "p1 AS threshold",
        "running_buyers AS tp",
        "running_non_buyers AS fp",
        "try_divide(running_buyers, total_buyers) AS true_positive_rate",
        "try_divide(running_non_buyers, total_non_buyers) AS false_positive_rate",
        "running_buyers / (running_buyers + running_non_buyers) AS precision",
    )


def roc_auc(scores: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute each group's class counts and exact ROC AUC. The AUC is null if only one class is present."""
    return (
        _cumulative_class_counts(scores, label, by)
        .groupBy(*by)
        .agg(*_class_totals(), _roc_auc_expr())
    )


def evaluate(scores: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix, its four derived metrics and the exact ``roc_auc`` in one scan of ``scores``."""
    predicted_positive = is_predicted_positive(F.col("p1"))
    cells = {
        "tn": ("non_buyers", ~predicted_positive),
        "fp": ("non_buyers", predicted_positive),
        "fn": ("buyers", ~predicted_positive),
        "tp": ("buyers", predicted_positive),
    }
    totals = (
        _cumulative_class_counts(scores, label, by)
        .groupBy(*by)
        .agg(
            F.expr("sum(buyers + non_buyers) AS row_count"),
            *(
                F.sum(F.when(condition, F.col(count_col)).otherwise(0)).alias(name)
                for name, (count_col, condition) in cells.items()
            ),
            _roc_auc_expr(),
        )
    )
    return totals.select(
        *by,
        "row_count",
        *cells,
        *(metric.alias(name) for name, metric in metrics_from_confusion().items()),
        "roc_auc",
    )


def evaluate_splits(scores: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Run ``evaluate`` per group and split, and flag whether the test split's accuracy ``meets_target``."""
    test_meets_target = F.when(F.col(SPLIT) == TEST, meets_target(F.col("accuracy")))
    return evaluate(scores, label, [*by, SPLIT]).withColumn(
        "meets_target", test_meets_target
    )


def approximate_roc_auc(
    scores: DataFrame, label: str, by: Sequence[str], tolerance: float = 0.002
) -> DataFrame:
    """Approximate ``roc_auc`` to within ``tolerance``, using a fixed-size histogram per group.

    Only pairs of unequal scores in the same bin can be misranked, which bounds the error. A group
    whose scores are too concentrated to meet the tolerance falls back to the exact computation.
    """
    log_odds = F.log(F.greatest("p1", F.lit(1e-300))) - F.log(
        F.greatest(1 - F.col("p1"), F.lit(1e-300))
    )
    limit = F.lit(_LOG_ODDS_LIMIT)
    descending_bin = F.width_bucket(log_odds, limit, -limit, _APPROX_AUC_BINS).alias(
        "bin"
    )
    has_distinct_scores = (F.min("p1") < F.max("p1")).alias("is_mixed")
    bins = scores.groupBy(*by, descending_bin).agg(
        *_class_counts(label), has_distinct_scores
    )
    cumulative = add_running_totals(
        bins, by, ["bin"], _CLASS_COUNT_COLUMNS, largest_group=_APPROX_AUC_BINS + 2
    )
    error_bound = _pair_fraction("if(is_mixed, buyers * (non_buyers / 2), 0)")
    exceeds_tolerance = (F.zeroifnull(error_bound) >= tolerance).alias("is_loose")
    estimates = checkpoint(
        cumulative.groupBy(*by).agg(
            *_class_totals(), _roc_auc_expr(), exceeds_tolerance
        )
    )

    accepted_estimates = estimates.filter("NOT is_loose").drop("is_loose")
    fallback_groups = estimates.filter("is_loose").select(F.struct(*by).alias("_group"))
    if fallback_groups.isEmpty():
        return accepted_estimates
    fallback_scores = lookup_join(
        scores.withColumn("_group", F.struct(*by)),
        fallback_groups,
        ["_group"],
        scores.columns,
        "left_semi",
    )
    return accepted_estimates.unionByName(roc_auc(fallback_scores, label, by))


def gains_by_decile(
    scores: DataFrame, label: str, by: Sequence[str], tie_break: Sequence[str]
) -> DataFrame:
    """Compute each group's positive count, cumulative recall and lift per decile, highest scores first.

    Args:
        tie_break: Columns that are unique within a group and order rows with equal scores.
    """
    keyed_scores = checkpoint(
        scores.select(*by, *tie_break, label, "p1", _descending_score_key())
    )
    decile = F.expr("int(10 * position div group_size + 1) AS decile")
    deciles = (
        add_group_position(keyed_scores, by, ["falling", *tie_break])
        .groupBy(*by, decile)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col(label) == 1).alias("buyers"),
            F.min("p1").alias("lowest_p1"),
        )
    )
    group_window = Window.partitionBy(*by)
    total_positives = F.sum("buyers").over(group_window)
    total_rows = F.sum("row_count").over(group_window)
    return deciles.withColumns(
        {
            "cumulative_recall": F.try_divide(
                F.sum("buyers").over(group_window.orderBy("decile")), total_positives
            ),
            "lift": F.try_divide(
                F.col("buyers") / F.col("row_count"), total_positives / total_rows
            ),
        }
    )


def _cumulative_class_counts(
    scores: DataFrame, label: str, by: Sequence[str]
) -> DataFrame:
    """Count each class per group and distinct score, with running totals in descending score order."""
    counts = scores.groupBy(*by, "p1").agg(*_class_counts(label))
    return add_running_totals(
        checkpoint(counts).select("*", _descending_score_key()),
        by,
        ["falling"],
        _CLASS_COUNT_COLUMNS,
    )


def _descending_score_key() -> Column:
    return (0.0 - F.col("p1")).alias("falling")


def _class_counts(label: str) -> list[Column]:
    return [
        F.count_if(F.col(label) == 1).alias("buyers"),
        F.count_if(F.col(label) == 0).alias("non_buyers"),
    ]


def _class_totals() -> list[Column]:
    return [F.sum(name).alias(name) for name in _CLASS_COUNT_COLUMNS]


def _roc_auc_expr() -> Column:
    """Return the AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    return _pair_fraction("non_buyers * (running_buyers - buyers / 2)").alias("roc_auc")


def _pair_fraction(pair_count_sql: str) -> Column:
    return F.expr(
        f"try_divide(sum({pair_count_sql}), double(sum(buyers)) * sum(non_buyers))"
    )
