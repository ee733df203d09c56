"""General-purpose expressions for column name quoting, missing values, constant arrays and array lookups."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
)

UNKNOWN_CODE = -1
# Up to this vocabulary size, a linear scan is faster than a binary search.
_SMALL_VOCABULARY_SIZE = 64


def quoted(name: str) -> str:
    """Quote ``name`` with backticks so that dots and spaces are treated as part of the identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column ``name``, even if the name contains special characters."""
    return F.expr(quoted(name))


def is_missing(df: DataFrame, name: str) -> Column:
    """Check whether a value is null or, in a floating-point column, NaN. No string counts as missing."""
    return F.expr(f"NOT ({_not_missing_sql(df, name)})")


def is_complete(df: DataFrame, names: Iterable[str]) -> Column:
    """Check that a row has no missing values in the given columns."""
    return F.expr(" AND ".join(_not_missing_sql(df, name) for name in names) or "true")


def sum_columns(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of ``terms``, added left to right, or 0 if there are none."""
    return reduce(operator.add, terms, F.lit(0))


def constant_array(values: Iterable, element_type: DataType = StringType()) -> Column:
    """Build a constant array that is a single node in the query plan, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), ArrayType(element_type))


def records_to_array(records: Iterable[Mapping[str, Column]]) -> Column:
    """Build an array with one struct per record."""
    return F.array(
        *(
            F.struct(*(value.alias(name) for name, value in record.items()))
            for record in records
        )
    )


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator expression that explodes each input row into one output row per record."""
    return F.inline(records_to_array(records))


def encode_category(category: Column, vocabulary: Sequence[str]) -> Column:
    """Return the 0-based index of ``category`` in ``vocabulary``, or ``UNKNOWN_CODE`` if it is unseen or null."""
    if len(vocabulary) <= _SMALL_VOCABULARY_SIZE:
        return F.coalesce(
            F.array_position(constant_array(vocabulary), category) - 1,
            F.lit(UNKNOWN_CODE),
        )
    codes = sorted(range(len(vocabulary)), key=vocabulary.__getitem__)
    sorted_vocabulary = constant_array(vocabulary[code] for code in codes)
    index = search_sorted(sorted_vocabulary, len(codes), category) - 1
    code = F.get(constant_array(codes, LongType()), index)
    return F.when(F.get(sorted_vocabulary, index) == category, code).otherwise(
        UNKNOWN_CODE
    )


def decode_category(code: Column, vocabulary: Sequence[str]) -> Column:
    """Return the ``vocabulary`` entry at the 0-based index ``code``, or null if it is out of range."""
    return F.when(
        code.between(0, len(vocabulary) - 1),
        F.get(constant_array(vocabulary), code.cast("int")),
    )


def search_sorted(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements ``<= value`` in an ascending array of ``length`` elements, using binary search."""
    strides = constant_array(
        (1 << bit for bit in reversed(range(length.bit_length()))), IntegerType()
    )

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + stride - 1) <= value, count + stride
        ).otherwise(count)

    return F.aggregate(strides, F.lit(0), advance)


def _not_missing_sql(df: DataFrame, name: str) -> str:
    is_floating = isinstance(df.schema[name].dataType, (DoubleType, FloatType))
    return f"{quoted(name)} IS NOT NULL" + (
        f" AND NOT isnan({quoted(name)})" if is_floating else ""
    )
