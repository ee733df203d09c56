"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def join(folder: str, *parts: str) -> str:
    """Join ``folder`` and ``parts`` into a path."""
    return "/".join([str(folder).rstrip("/"), *parts])


def validate_folder_name(name: str) -> str:
    """Return ``name`` if it is safe to use as a single folder name; otherwise raise ``ValueError``."""
    if (
        not name
        or not name[0].isalnum()
        or not all(char.isalnum() or char in "._-" for char in name)
    ):
        raise ValueError(
            f"{name!r} is no valid name: start with a letter or digit, then use those and . _ -"
        )
    return name


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path``, which must exist, is a file rather than a folder."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isFile()


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return ``path`` if it exists; otherwise raise a ``FileNotFoundError`` that includes ``description``."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{description} not found at {path}")
    return str(path)


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the base name of the last path, in sort order, matching the glob ``pattern``, or None."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().getName() if matches else None


class Journal:
    """An append-only log of numbered JSON records in a folder. The latest record holds the current state.

    Commits are atomic: a record is written to a hidden temporary file and then renamed, and existing
    records are never overwritten. Only one writer at a time is supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def revision(self) -> int:
        """Return the latest revision number, or 0 if the journal is empty."""
        name = find_last_glob_match(self._spark, join(self._folder, "[0-9]*.json"))
        return int(name.removesuffix(".json")) if name else 0

    def latest(self) -> dict | None:
        """Return the latest record, or None if the journal is empty."""
        revision = self.revision()
        if not revision:
            return None
        file_system, hadoop_path = resolve_hadoop_path(
            self._spark, self._path(revision)
        )
        stream = file_system.open(hadoop_path)
        try:
            return json.loads(
                self._spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            )
        finally:
            stream.close()

    def append(self, record: dict, base_revision: int | None = None) -> None:
        """Commit ``record`` as the next revision, creating the folder if needed.

        Args:
            base_revision: The revision that the record is based on. Raises ``OSError`` if a later one exists.
        """
        file_system, temp_path = resolve_hadoop_path(
            self._spark, join(self._folder, f"_draft-{uuid.uuid4().hex}")
        )
        stream = file_system.create(temp_path, False)
        try:
            self._spark._jvm.org.apache.commons.io.IOUtils.write(
                json.dumps(record), stream, "UTF-8"
            )
        finally:
            stream.close()
        _, final_path = resolve_hadoop_path(
            self._spark,
            self._path(
                (self.revision() if base_revision is None else base_revision) + 1
            ),
        )
        if file_system.exists(final_path) or not file_system.rename(
            temp_path, final_path
        ):
            raise OSError(
                f"could not commit {final_path.toString()}; is another job writing there?"
            )

    def _path(self, revision: int) -> str:
        return join(self._folder, f"{revision:012d}.json")
