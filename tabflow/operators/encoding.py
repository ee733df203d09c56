"""Label encoding for categorical columns: a value's code is the rank of its string in code-point order.

The vocabulary is a DataFrame, so a column's cardinality may be as high as the row count.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.functions.columns import (
    UNKNOWN_CODE,
    encode_category,
    column,
    quoted,
    decode_category,
)
from tabflow.operators.frames import collect_small, create_small_dataframe
from tabflow.operators.joins import lookup_join
from tabflow.operators.ordering import add_group_position
from tabflow.operators.profiling import unpivot_categories
from tabflow.schema import MAX_CATEGORIES
from tabflow.sources.workspace import checkpoint

logger = logging.getLogger(__name__)

VOCABULARY_SCHEMA = "feature string, category string, code bigint, row_count bigint"
# A vocabulary within both limits is inlined in the query plan as a literal instead of being joined.
_SMALL_VOCABULARY_MAX_VALUES = 64
_SMALL_VOCABULARY_MAX_BYTES = 1 << 16


def learn_vocabulary(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return one row per named column and distinct value: ``feature``, ``category``, ``code``, ``row_count``.

    Columns missing from ``df`` are skipped with a warning.
    """
    for name in names:
        if name not in df.columns:
            logger.warning("category column %r is absent and gets no codes", name)
    present_columns = [name for name in names if name in df.columns]
    if not present_columns:
        return create_small_dataframe(df.sparkSession, [], VOCABULARY_SCHEMA)
    counts = (
        unpivot_categories(df, present_columns)
        .groupBy("feature", "category")
        .agg(F.count("*").alias("row_count"))
    )
    ranked = add_group_position(checkpoint(counts), ["feature"], ["category"])
    return ranked.select(
        "feature", "category", F.col("position").alias("code"), "row_count"
    )


def encode(
    df: DataFrame, vocabulary: DataFrame, names: Sequence[str], key: Sequence[str]
) -> DataFrame:
    """Replace the named columns present in ``df`` with their codes; null and unknown values become -1.

    ``vocabulary`` is read several times, so pass a stored or checkpointed table. ``key`` is used to
    distribute the rows of skewed values when a large vocabulary requires a shuffle join.
    """
    large_features = _find_large_vocabulary_features(vocabulary)
    small_vocabularies = collect_vocabularies(
        vocabulary.filter(~F.col("feature").isin(large_features))
    )
    string_columns = {
        name: column(name).cast("string") for name in names if name in df.columns
    }
    encoded = df.withColumns(
        {
            name: encode_category(value, small_vocabularies.get(name, ()))
            for name, value in string_columns.items()
            if name not in large_features
        }
    )
    for name in sorted(large_features & string_columns.keys()):
        codes = (
            vocabulary.filter(F.col("feature") == name)
            .select("category", "code")
            .toDF("_text", "_code")
        )
        joined = lookup_join(
            encoded.withColumn("_text", string_columns[name]),
            codes,
            ["_text"],
            key,
            "left",
        )
        encoded = joined.withColumn(
            name, F.coalesce("_code", F.lit(UNKNOWN_CODE))
        ).drop("_text", "_code")
    return encoded.select(*map(quoted, df.columns))


def label_encode(
    df: DataFrame, names: Sequence[str], key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` with the named columns encoded, and the vocabulary learned from it."""
    vocabulary = checkpoint(learn_vocabulary(df, names))
    return encode(df, vocabulary, names, key), vocabulary


def decode(df: DataFrame, vocabularies: Mapping[str, Sequence[str]]) -> DataFrame:
    """Replace codes with their categories; an out-of-vocabulary code becomes null."""
    return df.withColumns(
        {
            name: decode_category(column(name), categories)
            for name, categories in vocabularies.items()
        }
    )


def collect_vocabularies(
    vocabulary: DataFrame, max_categories: int = MAX_CATEGORIES
) -> dict[str, list[str]]:
    """Collect each feature's categories in code order. The vocabulary must be small enough to store in a model."""
    entries = collect_small(vocabulary, max_categories, "the vocabulary")
    categories_by_feature: dict[str, list[str]] = {}
    for entry in sorted(entries, key=lambda entry: entry["code"]):
        categories_by_feature.setdefault(entry["feature"], []).append(entry["category"])
    return categories_by_feature


def find_unseen_categories(
    df: DataFrame, vocabularies: Mapping[str, Mapping[str, Sequence[str]]]
) -> DataFrame:
    """Return the values in ``df`` that are missing from each model's vocabulary, with their ``row_count``.

    Args:
        vocabularies: The categories of each feature, keyed by ``model_name``.
    """
    names = [
        name
        for name in df.columns
        if any(name in model_vocabulary for model_vocabulary in vocabularies.values())
    ]
    counts = (
        unpivot_categories(df, names)
        .groupBy("feature", "category")
        .agg(F.count("*").alias("row_count"))
    )
    models_missing_category = (
        F.when(
            (F.col("feature") == name)
            & (encode_category(F.col("category"), categories) == UNKNOWN_CODE),
            model_name,
        )
        for model_name, model_vocabulary in vocabularies.items()
        for name, categories in model_vocabulary.items()
    )
    return counts.select(
        F.explode(F.array_compact(F.array(*models_missing_category))).alias(
            "model_name"
        ),
        "*",
    )


def _find_large_vocabulary_features(vocabulary: DataFrame) -> set[str]:
    is_large = (F.count("*") > _SMALL_VOCABULARY_MAX_VALUES) | (
        F.sum(F.octet_length("category")) > _SMALL_VOCABULARY_MAX_BYTES
    )
    per_feature = vocabulary.groupBy("feature").agg(is_large.alias("is_long"))
    return {row.feature for row in per_feature.filter("is_long").collect()}
