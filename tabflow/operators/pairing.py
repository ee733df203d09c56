"""Join features to separately stored labels. Feature keys are unique; label keys may have duplicates."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.operators.frames import run_concurrently

logger = logging.getLogger(__name__)


class UnmatchedCounts(NamedTuple):
    """The number of rows in each table without a one-to-one match."""

    feature_rows: int
    label_rows: int


def join_labels(
    features: DataFrame, labels: DataFrame, key: Sequence[str], label: str
) -> DataFrame:
    """Join labels to features, keeping only the feature rows that match exactly one label row."""
    labels_per_key = labels.groupBy(*key).agg(
        F.count("*").alias("label_rows"), F.min(label).alias(label)
    )
    return features.join(
        labels_per_key.filter(F.col("label_rows") == 1).drop("label_rows"), list(key)
    )


def find_label_mismatches(
    features: DataFrame, labels: DataFrame, key: Sequence[str], label: str
) -> DataFrame:
    """Return the keys that do not have exactly one row in each table, with both row counts and the ``problem``."""
    feature_rows = F.col("feature_rows")
    label_rows = F.col("label_rows")
    problem = (
        F.when(feature_rows == 0, "no_features")
        .when(label_rows == 0, "no_label")
        .when(F.col("lowest") != F.col("highest"), "conflicting_labels")
        .when(label_rows > 1, "repeated_label")
        .when(feature_rows > 1, "repeated_features")
    )
    union_df = features.select(*key, F.lit(True).alias("is_feature")).unionByName(
        labels.select(*key, label, F.lit(False).alias("is_feature")),
        allowMissingColumns=True,
    )
    counts = union_df.groupBy(*key).agg(
        F.count_if("is_feature").alias("feature_rows"),
        F.count_if(~F.col("is_feature")).alias("label_rows"),
        F.min(label).alias("lowest"),
        F.max(label).alias("highest"),
    )
    return counts.select(
        *key, feature_rows, label_rows, problem.alias("problem")
    ).dropna(subset="problem")


def report_unmatched_rows(
    features: DataFrame, labels: DataFrame, joined_df: DataFrame
) -> UnmatchedCounts:
    """Count the rows that ``join_labels`` excluded from ``joined_df``, and log a warning if there are any."""
    feature_rows, label_rows, joined_rows = run_concurrently(
        joined_df.sparkSession, features.count, labels.count, joined_df.count
    )
    unmatched = UnmatchedCounts(feature_rows - joined_rows, label_rows - joined_rows)
    level = logging.WARNING if any(unmatched) else logging.INFO
    logger.log(level, "%d feature rows and %d label rows stayed unpaired", *unmatched)
    return unmatched
