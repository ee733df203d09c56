"""DataFrame helpers for bounded collects, aggregation, repartitioning, caching and concurrent actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabflow.errors import TooLargeError
from tabflow.functions.columns import records_to_array


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect ``df`` as an Arrow table. Raise ``TooLargeError`` rather than truncate if it exceeds ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise TooLargeError(f"{description} has more than {max_rows:,} rows")
    return table


def collect_small(df: DataFrame, max_rows: int, description: str) -> list[dict]:
    """Like ``collect_bounded``, but return each row as a dictionary."""
    return collect_bounded(df, max_rows, description).to_pylist()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as the results of a search."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def aggregate_to_rows(
    df: DataFrame, records: Iterable[Mapping[str, Column]], by: Sequence[str] = ()
) -> DataFrame:
    """Compute records of aggregate expressions in a single pass, returning one row per group and record."""
    return (
        df.groupBy(*by)
        .agg(records_to_array(records).alias("_records"))
        .select(*by, F.inline("_records"))
    )


def row_count_subquery(df: DataFrame) -> Column:
    """Return the row count of ``df`` as a scalar subquery for use in another DataFrame."""
    return df.agg(F.count("*")).scalar()


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan with fewer partitions than cores, so that expensive per-row work uses every core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column whose expression is evaluated only once per row.

    Catalyst inlines a projected expression into every downstream filter that references it. It cannot
    inline a generator's output, so the value is wrapped in a single-element ``explode``.
    """
    return df.withColumn(name, F.explode(F.array(value)))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block. Lineage is preserved, so lost blocks are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave cores idle.

    Returns their results in order. If any action fails, the first failure is raised once all have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
