"""Recursively read the files in a folder, regardless of their names, into one table of numbered lines."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabflow.operators.joins import lookup_join
from tabflow.sources import files
from tabflow.sources.workspace import checkpoint

# Spark's readers skip files whose names look hidden or in progress, and treat some characters as glob syntax.
_NEEDS_ALIAS = re.compile(r"/[_.][^/]*\Z|\._COPYING_\Z|[{}\[\]*?\\]")


class FileEntry(NamedTuple):
    """A file's path relative to the root folder, full path, URI and size in bytes."""

    name: str
    path: str
    uri: str
    size: int


def list_files_recursive(spark: SparkSession, folder: str) -> list[FileEntry]:
    """List all files in ``folder`` and its subfolders."""
    file_system, root = files.resolve_hadoop_path(spark, folder)

    def walk(directory: Any, prefix: str) -> Iterator[FileEntry]:
        for status in file_system.listStatus(directory):
            path = status.getPath()
            name = prefix + path.getName()
            if status.isDirectory():
                yield from walk(path, f"{name}/")
            else:
                yield FileEntry(
                    name, path.toString(), path.toUri().toString(), status.getLen()
                )

    return list(walk(root, ""))


def read_numbered_lines(spark: SparkSession, entries: Sequence[FileEntry]) -> DataFrame:
    """Read one or more files under the same root as ``file_name``, ``line_no`` (1-based) and ``line_text``.

    Line feed is the only line separator. Spark splits a large file into blocks, and the generated IDs are
    consecutive within each block. Checkpointing materializes the IDs so they cannot change on recomputation.
    """
    lines = checkpoint(reduce(DataFrame.union, _iter_file_scans(spark, entries)))
    block_key = ["file_name", "block"]
    blocks = lines.groupBy(*block_key).agg(
        F.count("*").alias("lines"), F.max("id").alias("last_id")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("block"))
    offsets = checkpoint(
        blocks.select(*block_key, (last_line_no - F.col("last_id")).alias("shift"))
    )
    lines_with_offsets = lookup_join(lines, offsets, block_key, spread_by=["id"])
    return lines_with_offsets.select(
        "file_name", (F.col("id") + F.col("shift")).alias("line_no"), "line_text"
    )


def _iter_file_scans(
    spark: SparkSession, entries: Sequence[FileEntry]
) -> Iterator[DataFrame]:
    if regular_files := [
        file for file in entries if not _NEEDS_ALIAS.search(file.path)
    ]:
        # Spark reports paths as URIs. Strip the root folder by depth, which does not depend on URI formatting.
        depth = (
            files.resolve_hadoop_path(spark, regular_files[0].path)[1].depth()
            - regular_files[0].name.count("/")
            - 1
        )
        relative_path = F.regexp_extract(
            "_metadata.file_path", rf"^[^/]*(?://[^/]*)?+(?:/[^/]+){{{depth}}}/(.*)", 1
        )
        file_name = F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))
        yield _scan(spark, [file.path for file in regular_files], file_name, {})
    if aliased_files := [file for file in entries if _NEEDS_ALIAS.search(file.path)]:
        # Expose these files under safe aliases through a Hadoop ViewFs mount table to avoid copying them.
        mount_table = uuid.uuid4().hex
        links = {
            f"fs.viewfs.mounttable.{mount_table}.link./{file.name.encode().hex()}": file.uri
            for file in aliased_files
        }
        paths = [
            f"viewfs://{mount_table}/{file.name.encode().hex()}"
            for file in aliased_files
        ]
        yield _scan(spark, paths, F.unhex("_metadata.file_name").cast("string"), links)


def _scan(
    spark: SparkSession, paths: list[str], file_name: Column, options: dict[str, str]
) -> DataFrame:
    return (
        spark.read.options(**options)
        .text(paths, lineSep="\n")
        .select(
            file_name.alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("id"),
            F.col("value").alias("line_text"),
        )
    )
