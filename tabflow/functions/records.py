"""Helpers for records, which map feature names to expressions regardless of the source columns or structs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.functions.columns import column

Record = Mapping[str, Column]


def record_of(df: DataFrame) -> Record:
    """Build a record from all columns of ``df``."""
    return {name: column(name) for name in df.columns}


def align_record(record: Record, input_names: Sequence[str] | None) -> Record:
    """Align ``record`` to a model's inputs: fill missing features with 0, drop extras and match the input order.

    Nulls in existing columns are preserved. If ``input_names`` is empty or ``None``, the record is unchanged.
    """
    if not input_names:
        return record
    return {name: record[name] if name in record else F.lit(0) for name in input_names}


def find_missing_inputs(record: Record, input_names: Sequence[str] | None) -> list[str]:
    """Return the inputs missing from ``record``, which ``align_record`` fills with 0."""
    return [name for name in input_names or () if name not in record]


def named(record: Record, names: Sequence[str] | None = None) -> list[Column]:
    """Return the entries of ``record``, or only those in ``names``, as aliased columns for a ``select``."""
    return [record[name].alias(name) for name in (record if names is None else names)]
