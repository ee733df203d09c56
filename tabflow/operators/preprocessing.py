"""Scaling, one-hot encoding and feature assembly, fitted on training rows and applied to any table."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tabflow.functions.columns import column, constant_array, quoted, explode_records
from tabflow.functions.records import Record
from tabflow.operators.frames import aggregate_to_rows, collect_small, run_concurrently
from tabflow.schema import FOLD, MAX_CATEGORIES
from tabflow.sources.files import Journal

SCALE, ONE_HOT, PASS = "scale", "one_hot", "pass"
HELD_OUT = "held_out"
NO_FOLD = -1


@dataclass(frozen=True)
class InputColumn:
    """The transformation for one input column and its fitted parameters.

    Attributes:
        treatment: ``scale``, ``one_hot`` or ``pass``.
        levels: The values to one-hot encode, in ascending order.
        vocabulary: The category name for each code, if the column is encoded and the names are known.
    """

    feature: str
    treatment: str
    center: float = 0.0
    spread: float = 1.0
    levels: tuple = ()
    vocabulary: tuple[str, ...] = ()


@dataclass(frozen=True)
class Preprocessing:
    """The fitted transformations for a model's input columns, in input order."""

    inputs: tuple[InputColumn, ...]

    @property
    def columns(self) -> list[str]:
        """The names of the input columns."""
        return [item.feature for item in self.inputs]

    @property
    def vocabularies(self) -> dict[str, tuple[str, ...]]:
        """The category names of each one-hot column, indexed by code."""
        return {
            item.feature: item.vocabulary
            for item in self.inputs
            if item.treatment == ONE_HOT
        }

    def with_vocabularies(
        self, vocabularies: Mapping[str, Sequence[str]]
    ) -> Preprocessing:
        """Return a copy with the category names for the codes it was fitted on."""
        return Preprocessing(
            tuple(
                replace(item, vocabulary=tuple(vocabularies.get(item.feature, ())))
                for item in self.inputs
            )
        )

    def transform(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns, then each input as a scaled number or a one-hot array."""
        return df.select(
            *keep,
            *(_transform_column(df, item).alias(item.feature) for item in self.inputs),
        )

    def assemble(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and ``features``, a dense array of all transformed inputs."""
        feature_arrays = (
            (
                column(item.feature).cast("array<double>")
                if item.treatment == ONE_HOT
                else F.array(column(item.feature))
            )
            for item in self.inputs
        )
        return self.transform(df, keep).select(
            *keep, F.concat(*feature_arrays).alias("features")
        )

    def to_record(self) -> dict:
        """Return the fitted parameters as a JSON-serializable dict."""
        return asdict(self)

    @classmethod
    def from_record(cls, record: dict) -> Preprocessing:
        """Deserialize the output of ``to_record``."""
        inputs = (InputColumn(**item) for item in record["inputs"])
        return cls(
            tuple(
                replace(i, levels=tuple(i.levels), vocabulary=tuple(i.vocabulary))
                for i in inputs
            )
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the fitted parameters to ``folder`` for reuse on other tables."""
        Journal(spark, folder).append(self.to_record())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Preprocessing:
        """Load the most recently saved preprocessing from ``folder``."""
        record = Journal(spark, folder).latest()
        if record is None:
            raise FileNotFoundError(f"no fitted preprocessing at {folder}")
        return cls.from_record(record)


def fit_preprocessing(
    train: DataFrame,
    numeric: Sequence[str] = (),
    categorical: Sequence[str] = (),
    passed: Sequence[str] = (),
    most_categories: int = MAX_CATEGORIES,
) -> Preprocessing:
    """Fit scaling for ``numeric`` and one-hot encoding for ``categorical``; ``passed`` columns pass through.

    Raises:
        TooLargeError: There are more than ``most_categories`` values to encode.
    """
    return fit_preprocessing_per_fold(
        train, [NO_FOLD], numeric, categorical, passed, most_categories
    )[NO_FOLD]


def fit_preprocessing_per_fold(
    train: DataFrame,
    folds: Sequence[int],
    numeric: Sequence[str],
    categorical: Sequence[str],
    passed: Sequence[str] = (),
    most_categories: int = MAX_CATEGORIES,
) -> dict[int, Preprocessing]:
    """Fit once per entry of ``folds`` on the rows outside that fold; ``NO_FOLD`` fits on all rows.

    Each row is aggregated once, within its own fold. Only the partial aggregates are replicated across fits.
    """
    scalers, levels = run_concurrently(
        train.sparkSession,
        lambda: _fit_scalers(train, folds, numeric) if numeric else {},
        lambda: (
            _collect_category_levels(
                train, folds, categorical, len(folds) * most_categories
            )
            if categorical
            else {}
        ),
    )
    return {
        fold: Preprocessing(
            (
                *(
                    InputColumn(name, SCALE, *scalers.get((fold, name), ()))
                    for name in numeric
                ),
                *(
                    InputColumn(name, ONE_HOT, levels=levels.get((fold, name), ()))
                    for name in categorical
                ),
                *(InputColumn(name, PASS) for name in passed),
            )
        )
        for fold in folds
    }


def is_training_row(fold: int) -> Column:
    """Return whether a row is in the training set when ``fold`` is held out."""
    return F.lit(True) if fold == NO_FOLD else F.col(FOLD) != fold


def expand_training_folds(train: DataFrame, folds: Sequence[int]) -> DataFrame:
    """Replicate each row for every entry of ``folds`` it is a training row for, adding that fold as ``held_out``."""
    held_out_folds = F.array(*(F.when(is_training_row(fold), fold) for fold in folds))
    return train.withColumn(HELD_OUT, F.explode(held_out_folds)).filter(
        F.col(HELD_OUT).isNotNull()
    )


def compute_scaler_statistics(
    df: DataFrame, numeric: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``fitted_rows``, ``center`` (mean) and ``spread`` (population stddev) per group and feature.

    A constant feature gets a spread of 1. It is detected by comparing min and max, which avoids rounding error.
    """

    def build_aggregates(name: str) -> Record:
        value = f"double({quoted(name)})"
        varies = f"min({value}) < max({value})"
        return {
            "feature": F.lit(name),
            "fitted_rows": F.expr(f"count({value})"),
            "center": F.expr(f"if({varies}, avg({value}), min({value}))"),
            "spread": F.expr(f"if({varies}, stddev_pop({value}), 1)"),
        }

    return aggregate_to_rows(df, map(build_aggregates, numeric), group_cols)


def _fit_scalers(
    train: DataFrame, folds: Sequence[int], columns: Sequence[str]
) -> dict[tuple[int, str], tuple[float, float]]:
    if len(folds) == 1:
        statistics = compute_scaler_statistics(
            expand_training_folds(train, folds), columns, [HELD_OUT]
        ).collect()
        return {
            (row[HELD_OUT], row.feature): (row.center, row.spread)
            for row in statistics
            if row.fitted_rows
        }

    def build_aggregates(name: str) -> Record:
        agg_funcs = {
            "rows": "count",
            "low": "min",
            "high": "max",
            "mean": "avg",
            "variance": "var_pop",
        }
        aggregates = {
            alias: F.expr(f"{func}(double({quoted(name)}))")
            for alias, func in agg_funcs.items()
        }
        return {"feature": F.lit(name), **aggregates}

    # Merge the folds that are never held out into one group to limit the number of partial aggregates.
    merged_fold = F.when(~F.col(FOLD).isin(list(folds)), NO_FOLD).otherwise(F.col(FOLD))
    fold_stats = aggregate_to_rows(
        train.withColumn("_part", merged_fold),
        map(build_aggregates, columns),
        ["_part"],
    )
    partial_stats = defaultdict(list)
    for row in (
        expand_training_folds(fold_stats.withColumnRenamed("_part", FOLD), folds)
        .filter("rows > 0")
        .collect()
    ):
        partial_stats[row[HELD_OUT], row.feature].append(row)
    return {key: _merge_scaler_statistics(rows) for key, rows in partial_stats.items()}


def _merge_scaler_statistics(parts: Sequence[Row]) -> tuple[float, float]:
    """Merge partial aggregates into the center and spread ``compute_scaler_statistics`` gives for all their rows."""
    first_min = parts[0].low
    total_rows = sum(part.rows for part in parts)
    if all(part.low == part.high == first_min for part in parts):
        return first_min, 1.0
    center = sum(part.rows * part.mean for part in parts) / total_rows
    sum_of_squares = sum(
        part.rows * (part.variance + (part.mean - center) * (part.mean - center))
        for part in parts
    )
    return center, math.sqrt(sum_of_squares / total_rows)


def _collect_category_levels(
    train: DataFrame, folds: Sequence[int], columns: Sequence[str], max_rows: int
) -> dict[tuple[int, str], tuple]:
    """Collect the distinct values per held-out fold and column, sorted in the column's native type.

    Columns of the same type are unpivoted together, so the grouping key stays narrow for any number of columns.
    """
    dtypes = [train.select(column(name)).schema[0].dataType for name in columns]
    value_cols = {
        dtype: f"value_{index}" for index, dtype in enumerate(dict.fromkeys(dtypes))
    }
    null_values = {
        value_col: F.lit(None).cast(dtype) for dtype, value_col in value_cols.items()
    }
    records = (
        {
            "position": F.lit(position),
            **null_values,
            value_cols[dtypes[position]]: column(name),
        }
        for position, name in enumerate(columns)
    )
    per_fold = train.select(
        *([FOLD] if set(folds) - {NO_FOLD} else []), explode_records(records)
    ).distinct()
    distinct_df = expand_training_folds(per_fold, folds).drop(FOLD).distinct()
    levels: dict[tuple[int, str], list[Hashable]] = defaultdict(list)
    for row in collect_small(
        distinct_df, max_rows, "the list of values to one-hot encode"
    ):
        position = row["position"]
        if (value := row[value_cols[dtypes[position]]]) is not None:
            levels[row[HELD_OUT], columns[position]].append(value)
    return {key: tuple(sorted(values)) for key, values in levels.items()}


def _transform_column(df: DataFrame, input_column: InputColumn) -> Column:
    value = column(input_column.feature)
    if input_column.treatment != ONE_HOT:
        return (value.cast("double") - input_column.center) / input_column.spread
    levels = constant_array(
        input_column.levels, df.schema[input_column.feature].dataType
    )
    return F.transform(levels, lambda level: level.eqNullSafe(value).cast("int"))
