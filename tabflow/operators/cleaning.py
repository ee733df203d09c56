"""Dropping columns and incomplete rows, and separating features from labels."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from tabflow.functions.columns import is_complete, quoted
from tabflow.schema import FeatureSpec


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns by case-sensitive name, ignoring absent ones. ``df.drop`` is case-insensitive."""
    names_to_drop = set(names)
    positional_df = df.toDF(*(f"_{position}" for position in range(len(df.columns))))
    retained_columns = {
        f"_{position}": name
        for position, name in enumerate(df.columns)
        if name not in names_to_drop
    }
    return positional_df.select(*retained_columns).toDF(*retained_columns.values())


def drop_incomplete(df: DataFrame, names: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of the named columns (all columns by default). Nothing is imputed."""
    return df.filter(is_complete(df, df.columns if names is None else names))


def select_features(df: DataFrame, spec: FeatureSpec, key: Sequence[str]) -> DataFrame:
    """Select the key, then the numeric, categorical and undeclared columns present in ``df``, in model order."""
    names = [
        *key,
        *spec.present_in(df.columns).features,
        *spec.undeclared(df.columns, key),
    ]
    return df.select(*map(quoted, names))


def separate_label(
    df: DataFrame, key: Sequence[str], label: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into a features DataFrame and a labels DataFrame that share ``key``.

    Raises:
        ValueError: ``df`` has no column called ``label``.
    """
    if label not in df.columns:
        raise ValueError(f"the label column {label!r} is not among {df.columns}")
    return drop_columns(df, [label]), df.select(*map(quoted, [*key, label]))
