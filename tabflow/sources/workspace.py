"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Whatever is stored there survives the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tabflow.sources import files

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_checkpoint_scope: ContextVar[ExitStack | None] = ContextVar(
    "temporary_checkpoints", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="tabflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared folder."""
    return files.join(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage, for plans that read it several times."""
    if _checkpoint_scope.get():
        return checkpoint_to_parquet(df)
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame, **parquet_options: str) -> DataFrame:
    """Checkpoint ``df`` as compressed Parquet, for large rows. Spark's ContextCleaner does not remove these files."""
    table = ScratchTable(df, **parquet_options)
    scope = _checkpoint_scope.get()
    return scope.enter_context(table) if scope else table.rows


@contextmanager
def temporary_checkpoints() -> Iterator[None]:
    """On exit, delete every ``checkpoint`` created within the ``with`` block or decorated function.

    Intended for jobs that write out their results, especially those that run once per streaming micro-batch.
    """
    with ExitStack() as scope:
        token = _checkpoint_scope.set(scope)
        try:
            yield
        finally:
            _checkpoint_scope.reset(token)


class ScratchTable:
    """A temporary Parquet table in a new folder. As a context manager, it yields the stored DataFrame.

    Unlike a Spark checkpoint, it supports column pruning and its files are deleted after use.
    """

    def __init__(self, rows: DataFrame, **parquet_options: str):
        self._spark = rows.sparkSession
        self._folder = new_temp_path(self._spark, "scratch")
        rows.write.options(**parquet_options).parquet(self._folder)
        self.rows = self._spark.read.schema(rows.schema).parquet(self._folder)

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *_: object) -> None:
        self.discard()

    def discard(self) -> None:
        """Unpersist the DataFrame if it is cached and delete the table's folder."""
        self.rows.unpersist()
        file_system, hadoop_path = files.resolve_hadoop_path(self._spark, self._folder)
        file_system.delete(hadoop_path, True)
