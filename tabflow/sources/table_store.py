"""Parquet tables with atomic multi-table commits, so a job can safely be interrupted at any point.

Each change writes only its own rows to new folders, then records those folders in a journal. Readers go
through the journal, so they never see uncommitted folders from an interrupted job. Nothing is deleted:
folders not referenced by the latest journal record can be expired by the storage retention policy.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabflow.functions.columns import quoted
from tabflow.sources import files

# Compact this many parts of the same generation into one, so a table with n changes has O(log n) parts.
PARTS_PER_MERGE = 8
_REVISION_COL = "_revision"

LiveRowFilter = Callable[[DataFrame], DataFrame]


def _keep_all_rows(rows: DataFrame) -> DataFrame:
    return rows


class TableStore:
    """The last committed snapshot of the tables in ``folder``, plus this instance's uncommitted changes.

    Attributes:
        revision: The number of commits so far.
        token: The idempotency token of the last commit, which lets a stream detect a replayed batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._journal = files.Journal(spark, files.join(folder, "_journal"))
        state = self._journal.latest() or {"revision": 0, "token": None, "tables": {}}
        self.revision: int = state["revision"]
        self.token: str | None = state["token"]
        self._tables: dict[str, dict] = state["tables"]

    def has(self, name: str) -> bool:
        """Return whether the table exists, even if it is empty."""
        return name in self._tables

    def read(self, name: str) -> DataFrame:
        """Return the current rows of a table."""
        if not self.has(name):
            raise FileNotFoundError(
                f"no table {name!r} has been committed at {self._folder}"
            )
        return self._merged(name, self._tables[name]["parts"]).drop(_REVISION_COL)

    def append(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        live: LiveRowFilter = _keep_all_rows,
        read_back: bool = True,
    ) -> DataFrame | None:
        """Append ``rows`` to a table, creating it if needed, and return them read back from storage.

        Args:
            live: Filter that selects the rows to retain during compaction.
            read_back: Whether to return the written rows, which requires listing every partition folder.
        """
        new_part = self._add(
            name, rows, {"key": [], "partition_by": list(partition_by)}, live
        )
        return self._merged(name, [new_part]).drop(_REVISION_COL) if read_back else None

    def upsert(self, name: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert ``rows``, which must be unique by ``key``, and return them read back from storage."""
        return self._merged(
            name, [self._add(name, rows, {"key": list(key)}, _keep_all_rows)]
        ).drop(_REVISION_COL)

    def commit(self, token: str | None = None) -> None:
        """Commit all pending changes atomically. Each table may be changed at most once per commit."""
        self._journal.append(
            {"revision": self.revision + 1, "token": token, "tables": self._tables},
            self.revision,
        )
        self.revision += 1
        self.token = token

    def _add(
        self, name: str, rows: DataFrame, layout: dict, live: LiveRowFilter
    ) -> dict:
        versioned_df = rows.withColumn(_REVISION_COL, F.lit(self.revision).cast("long"))
        parts = self._tables.setdefault(
            name, {"schema": versioned_df.schema.jsonValue(), **layout, "parts": []}
        )["parts"]
        new_part = self._write(name, versioned_df, generation=0)
        parts.append(new_part)
        while (
            len(parts) >= PARTS_PER_MERGE
            and parts[-PARTS_PER_MERGE]["generation"] == parts[-1]["generation"]
        ):
            compacted_df = live(self._merged(name, parts[-PARTS_PER_MERGE:]))
            parts[-PARTS_PER_MERGE:] = [
                self._write(name, compacted_df, parts[-1]["generation"] + 1)
            ]
        return new_part

    def _write(self, name: str, rows: DataFrame, generation: int) -> dict:
        part = {"folder": f"{name}/{uuid.uuid4().hex}", "generation": generation}
        rows.write.parquet(
            files.join(self._folder, part["folder"]),
            partitionBy=self._tables[name].get("partition_by"),
        )
        return part

    def _merged(self, name: str, parts: Sequence[dict]) -> DataFrame:
        table = self._tables[name]
        schema = StructType.fromJson(table["schema"])
        reader = self._spark.read.schema(schema)
        paths = [files.join(self._folder, part["folder"]) for part in parts]
        if table.get("partition_by"):
            return reduce(DataFrame.unionByName, map(reader.parquet, paths)).select(
                *map(quoted, schema.names)
            )
        df = reader.parquet(*paths)
        if not table["key"] or len(parts) == 1:
            return df
        latest_revision = F.max(_REVISION_COL).over(Window.partitionBy(*table["key"]))
        return (
            df.withColumn("_is_newest", F.col(_REVISION_COL) == latest_revision)
            .filter("_is_newest")
            .drop("_is_newest")
        )
