"""Test helpers for table comparison, DuckDB queries and reference metric implementations."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabflow.operators.frames import create_small_dataframe
from tabflow.sources.workspace import get_shared_folder


class Stop(Exception):
    """Simulates a job being killed."""


@contextmanager
def stop_at(owner: object, name: str, after: bool = False) -> Iterator[None]:
    """Patch ``owner.name`` to raise ``Stop``, calling the original function first if ``after`` is set."""
    original = getattr(owner, name)

    def raise_stop(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise Stop(name)

    with patch.object(owner, name, raise_stop):
        yield


@contextmanager
def nothing_left_behind(spark: SparkSession) -> Iterator[None]:
    """Assert that the block leaks no checkpoints or temporary tables into the shared folder."""
    folder = Path(get_shared_folder(spark).removeprefix("file:"))
    paths_before = set(folder.rglob("*"))
    yield
    assert set(folder.rglob("*")) <= paths_before


def corrupt_files(paths: Iterable[Path]) -> None:
    """Overwrite one or more files with invalid data so that reading them fails."""
    assert [path.write_bytes(b"no longer a table") for path in paths]


def make_df(
    spark: SparkSession, schema: str, rows: Sequence[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``rows``, repartitioned so that tests cannot rely on row order."""
    columns = StructType.fromDDL(schema).names
    return create_small_dataframe(
        spark, (dict(zip(columns, row, strict=True)) for row in rows), schema
    ).repartition(num_partitions)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as sorted tuples, optionally selecting only ``columns``."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(statement))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    pairs = zip(_to_sorted_tuples(actual), _to_sorted_tuples(expected))
    differences = [
        (left, right) for left, right in pairs if not _values_equal(left, right)
    ]
    assert not differences, f"{len(differences)} rows differ, first {differences[:3]}"


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    signs = np.sign(scores[labels == 1][:, None] - scores[labels == 0][None, :])
    return float(signs.mean() + 1) / 2


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            (
                f"list of {field.type.value_type}"
                if pa.types.is_list(field.type)
                else str(field.type)
            ),
        )
        for field in table.schema
    ]


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    return sorted((tuple(row.values()) for row in table.to_pylist()), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    """Return a key that sorts by exact values first, so floating-point rounding cannot reorder rows."""
    exact_values = tuple(
        (type(value).__name__, value)
        for value in row
        if not isinstance(value, (float, list, type(None)))
    )
    return exact_values, repr(row)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
