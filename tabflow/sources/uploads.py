"""Read uploads as a DataFrame of numbered lines, from a folder tree of CSV files or a Parquet table of lines."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.operators.csv_lines import merge_multiline_records
from tabflow.operators.frames import create_small_dataframe
from tabflow.sources import files
from tabflow.sources.folder_tree import (
    FileEntry,
    list_files_recursive,
    read_numbered_lines,
)

logger = logging.getLogger(__name__)

LINE_COLUMNS = ["upload_id", "file_name", "line_no", "line_text"]
_MAX_NAMES_SHOWN = 5


def read_uploads(
    spark: SparkSession,
    source: str,
    upload_id: int | None = 0,
    every_file: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Read the lines at ``source``, including hidden and nested files. File names are relative to ``source``.

    Args:
        source: A folder tree of CSV files with headers, or a Parquet table that already contains lines.
        upload_id: The ID assigned to a folder tree. Higher IDs are more recent.
        every_file: Whether to also read files not matching ``*.csv`` instead of skipping them with a warning.
        multiline: Whether quoted fields may span lines. Such a record is merged and keeps its first line number.

    Raises:
        FileNotFoundError: ``source`` is missing, unreadable or contains neither supported format.
        ValueError: ``source`` is a folder tree and ``upload_id`` is ``None``.
    """
    try:
        all_files = list_files_recursive(
            spark, files.require_path(spark, source, "the upload folder")
        )
        csv_files = [file for file in all_files if file.name.lower().endswith(".csv")]
        has_parquet = any(file.name.endswith(".parquet") for file in all_files)
        if not csv_files and (
            has_parquet or not all_files or files.is_file(spark, source)
        ):
            return spark.read.parquet(str(source)).select(*LINE_COLUMNS)
        if upload_id is None:
            raise ValueError(
                f"the folder {source} needs an upload id, which tells later files from earlier ones"
            )
        lines_df = read_numbered_lines(
            spark,
            _filter_non_empty_files(
                source, all_files, all_files if every_file else csv_files
            ),
        )
    except (AnalysisException, Py4JJavaError) as error:
        raise FileNotFoundError(
            f"{source} holds no readable CSV files or table of lines"
        ) from error
    lines_df = merge_multiline_records(lines_df) if multiline else lines_df
    return _strip_carriage_returns(
        lines_df.withColumn("upload_id", F.lit(upload_id).cast("long"))
    )


def read_upload_folders(
    spark: SparkSession, source: str, upload_ids: Mapping[str, int]
) -> DataFrame:
    """Read the lines of all files in several uploads in one scan. File names are relative to their upload folder.

    Args:
        upload_ids: Maps the names of direct subfolders of ``source`` to unique upload IDs.

    Raises:
        FileNotFoundError: A folder is missing, unreadable or contains no lines.
        ValueError: A folder has a missing or duplicate ID, or is not a direct subfolder of ``source``.
    """
    if not upload_ids or len({*upload_ids.values()} - {None}) < len(upload_ids):
        raise ValueError(f"each folder of {source} needs an upload id of its own")
    if invalid_names := [
        name for name in upload_ids if name in ("", ".", "..") or "/" in name
    ]:
        raise ValueError(
            f"{invalid_names[:_MAX_NAMES_SHOWN]} are not folders directly below {source}"
        )
    try:
        input_files = []
        for name in upload_ids:
            folder = files.require_path(
                spark, files.join(source, name), "the upload folder"
            )
            all_files = (
                []
                if files.is_file(spark, folder)
                else list_files_recursive(spark, folder)
            )
            input_files += (
                file._replace(name=f"{name}/{file.name}")
                for file in _filter_non_empty_files(folder, all_files, all_files)
            )
        lines_df = read_numbered_lines(spark, input_files)
    except (AnalysisException, Py4JJavaError) as error:
        raise FileNotFoundError(
            f"{source} holds an upload folder that cannot be read"
        ) from error
    rows = (
        {"folder": name, "upload_id": upload_id}
        for name, upload_id in upload_ids.items()
    )
    upload_ids_df = create_small_dataframe(
        spark, rows, "folder string, upload_id bigint"
    )
    path_parts = F.split("file_name", "/", 2)
    with_folder_df = lines_df.withColumns(
        {"folder": path_parts[0], "file_name": path_parts[1]}
    )
    return _strip_carriage_returns(
        with_folder_df.join(F.broadcast(upload_ids_df), "folder")
    )


def _strip_carriage_returns(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn("line_text", F.regexp_replace("line_text", r"\r\z", ""))[
        LINE_COLUMNS
    ]


def _filter_non_empty_files(
    source: str, all_files: Sequence[FileEntry], candidate_files: Sequence[FileEntry]
) -> list[FileEntry]:
    non_empty_files = [file for file in candidate_files if file.size]
    if not non_empty_files:
        raise FileNotFoundError(f"{source} holds no CSV file with any line")
    if skipped_names := sorted(file.name for file in {*all_files} - {*non_empty_files}):
        logger.warning(
            "%d files in %s are empty or not CSV, such as %s",
            len(skipped_names),
            source,
            skipped_names[:_MAX_NAMES_SHOWN],
        )
    return non_empty_files
