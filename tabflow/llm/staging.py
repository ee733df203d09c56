"""Intermediate tables of an operator, stored in the shared directory so that they survive executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabflow.session import default_settings
from tabflow.sources.workspace import ScratchTable, checkpoint, checkpoint_to_parquet

# Applied while a step is materialized: delete its shuffle files as soon as it finishes rather than at a later
# garbage collection, and cap the Arrow batch size so that long texts reach Python in small batches.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
# Small row groups let a file be split across many tasks and keep the write buffer small.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 << 20),
}


class StagingArea:
    """Context manager that materializes an operator's intermediate tables and deletes them on exit.

    A materialized aggregate gets its own shuffle before a join, which lets adaptive query execution
    split skewed join keys. Its size is also known, so it is broadcast only if it is actually small.
    """

    def __init__(self) -> None:
        self._tables: dict[int, ScratchTable] = {}

    def __enter__(self) -> StagingArea:
        return self

    def __exit__(self, *_: object) -> None:
        while self._tables:
            self._tables.popitem()[1].discard()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` eagerly. The result is readable until it is released or the context exits."""
        with default_settings(df.sparkSession, _STEP_SETTINGS):
            table = ScratchTable(df, **_PARQUET_OPTIONS)
        self._tables[id(table.rows)] = table
        return table.rows

    def release(self, *staged_dfs: DataFrame) -> None:
        """Delete the tables backing DataFrames returned by ``store``."""
        for df in staged_dfs:
            self._tables.pop(id(df)).discard()

    @staticmethod
    def result(df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` so that it remains readable after the context exits."""
        with default_settings(df.sparkSession, _STEP_SETTINGS):
            return checkpoint(df)

    @staticmethod
    def keep(df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` to compressed Parquet. Use instead of ``result`` for large data."""
        with default_settings(df.sparkSession, _STEP_SETTINGS):
            return checkpoint_to_parquet(df, **_PARQUET_OPTIONS)
