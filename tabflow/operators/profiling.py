"""Profile a table's shape, missing values, cardinality and class balance. Each report is one aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tabflow.functions.columns import (
    column,
    constant_array,
    is_complete,
    is_missing,
    quoted,
    explode_records,
    sum_columns,
)
from tabflow.functions.metrics import class_weight, percentage
from tabflow.functions.records import Record
from tabflow.operators.frames import aggregate_to_rows, row_count_subquery
from tabflow.schema import FeatureSpec

# 2**14 HyperLogLog registers give a standard error of 0.8% in distinct counts.
_SKETCH_BITS = 14
# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 10_000


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to one row per non-null value: ``keep``, ``feature`` and ``category`` (as a string)."""
    string_df = df.select(
        *keep, *(column(name).cast("string").alias(name) for name in columns)
    )
    unpivoted_df = string_df.unpivot(
        list(keep), [quoted(name) for name in columns], "feature", "category"
    )
    return unpivoted_df.filter(F.col("category").isNotNull())


def table_shape(
    df: DataFrame, spec: FeatureSpec, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the rows, columns and declared features of each type, for the whole table or per group."""
    column_count = F.lit(len(df.columns) - len(group_cols)).alias("column_count")
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"), column_count, *_feature_counts(df, spec)
    )


def missing_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count and percentage of missing values for each of ``columns`` that has any, plus the total."""
    counts = df.agg(
        F.count("*").alias("_rows"),
        *(F.count_if(is_missing(df, name)).alias(name) for name in columns),
    )
    per_column = counts.select(
        "_rows",
        sum_columns(map(column, columns)).alias("total_missing"),
        explode_records(
            {"column_name": F.lit(name), "missing_count": column(name)}
            for name in columns
        ),
    )
    missing_count = F.col("missing_count")
    return per_column.filter(missing_count > 0).select(
        "column_name",
        missing_count,
        percentage(missing_count, F.col("_rows")).alias("missing_pct"),
        "total_missing",
    )


def missing_patterns(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Count rows and buyers per combination of missing columns; complete rows have an empty pattern."""
    pattern = F.concat_ws(
        ",", *(F.when(is_missing(df, name), name) for name in sorted(columns))
    )
    counts = df.groupBy(pattern.alias("missing_columns")).agg(
        *_row_and_positive_counts(label)
    )
    return counts.withColumn(
        "row_pct", percentage(F.col("row_count"), row_count_subquery(df))
    )


def category_cardinality(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return the exact distinct count of each categorical feature, over all rows and over complete rows."""
    flagged_df = df.withColumn("complete", is_complete(df, spec.required))
    unpivoted_df = unpivot_categories(flagged_df, spec.categorical, keep=["complete"])
    distinct_df = unpivoted_df.groupBy("feature", "category").agg(
        F.max("complete").alias("encoded")
    )

    def build_aggregates(name: str) -> Record:
        is_feature = F.col("feature") == name
        counts = {
            "raw_values": F.count_if(is_feature),
            "encoded_values": F.count_if(is_feature & F.col("encoded")),
        }
        return {"feature": F.lit(name), **counts}

    return aggregate_to_rows(distinct_df, map(build_aggregates, spec.categorical))


def approximate_cardinality(df: DataFrame) -> DataFrame:
    """Return each column's exact non-missing count and a HyperLogLog estimate of its distinct count."""

    def build_aggregates(name: str) -> Record:
        value_hash = F.when(~is_missing(df, name), F.xxhash64(column(name)))
        estimate = F.hll_sketch_estimate(F.hll_sketch_agg(value_hash, _SKETCH_BITS))
        return {
            "column_name": F.lit(name),
            "value_count": F.count(value_hash),
            "distinct_estimate": estimate,
        }

    return aggregate_to_rows(df, map(build_aggregates, df.columns))


def approximate_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Compute approximate quantiles of ``columns`` at the given ``probabilities``, using mergeable sketches.

    Returns one row per ``column_name`` and ``share_no`` (the 0-based index into ``probabilities``), with
    the column's ``value_count`` and the ``quantile``, which is always an observed value.
    """
    probability_array = constant_array(probabilities, DoubleType())

    def build_aggregates(name: str) -> Record:
        quantiles = F.percentile_approx(
            column(name).cast("double"), probability_array, _QUANTILE_ACCURACY
        )
        return {
            "column_name": F.lit(name),
            "value_count": F.count(column(name)),
            "quantiles": quantiles,
        }

    return (
        aggregate_to_rows(df, map(build_aggregates, columns))
        .withColumn(
            "share_no", F.explode(F.sequence(F.lit(0), F.lit(len(probabilities) - 1)))
        )
        .select(
            "column_name",
            "share_no",
            "value_count",
            F.get("quantiles", "share_no").alias("quantile"),
        )
    )


def class_shares(df: DataFrame, label: str, group_cols: Sequence[str]) -> DataFrame:
    """Return one row per group and observed class, with its count and its percentage of the group."""
    counts = df.groupBy(*group_cols, label).agg(F.count("*").alias("row_count"))
    group_size = F.sum("row_count").over(Window.partitionBy(*group_cols))
    return counts.withColumn("class_pct", percentage(F.col("row_count"), group_size))


def class_distribution(
    df: DataFrame, spec: FeatureSpec, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each group's row and feature counts, class counts and percentages, and imbalance ratio."""
    row_count, label = F.count("*"), F.col(spec.label)
    non_buyers = F.count_if(label == 0)
    buyers = F.count_if(label == 1)
    return df.groupBy(*group_cols).agg(
        row_count.alias("row_count"),
        *_feature_counts(df, spec),
        non_buyers.alias("non_buyers"),
        buyers.alias("buyers"),
        percentage(non_buyers, row_count).alias("non_buyer_pct"),
        percentage(buyers, row_count).alias("buyer_pct"),
        imbalance_ratio(spec.label).alias("imbalance_ratio"),
    )


def segment_class_balance(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return the purchase rate and imbalance ratio for each value of each categorical feature."""
    unpivoted_df = unpivot_categories(df, spec.categorical, keep=[spec.label])
    return unpivoted_df.groupBy("feature", "category").agg(
        *_row_and_positive_counts(spec.label),
        percentage(F.count_if(F.col(spec.label) == 1), F.count("*")).alias("buyer_pct"),
        imbalance_ratio(spec.label).alias("imbalance_ratio"),
    )


def imbalance_ratio(label: str) -> Column:
    """Aggregate the ratio of class 0 to class 1 rows, regardless of the majority class; null if class 1 is absent."""
    return F.try_divide(F.count_if(F.col(label) == 0), F.count_if(F.col(label) == 1))


def with_balancing_weight(df: DataFrame, label: str) -> DataFrame:
    """Add a ``weight`` column that gives both classes the same total weight."""
    return df.withColumn(
        "weight", class_weight(F.col(label), df.agg(imbalance_ratio(label)).scalar())
    )


def _row_and_positive_counts(label: str) -> list[Column]:
    return [
        F.count("*").alias("row_count"),
        F.count_if(F.col(label) == 1).alias("buyers"),
    ]


def _feature_counts(df: DataFrame, spec: FeatureSpec) -> list[Column]:
    present = spec.present_in(df.columns)
    return [
        F.lit(len(present.numeric)).alias("numeric_features"),
        F.lit(len(present.categorical)).alias("category_features"),
    ]
