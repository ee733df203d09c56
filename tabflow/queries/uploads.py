"""Parsing and data quality queries for the CSV files uploaded by branches."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tabflow.customers import CUSTOMER_SPEC
from tabflow.operators import csv_columns, csv_lines
from tabflow.sources import files
from tabflow.sources.tables import read_table, overwrite_table, table_path
from tabflow.sources.uploads import read_uploads
from tabflow.sources.workspace import new_temp_path

logger = logging.getLogger(__name__)


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all current files into one typed table, using each file's own header."""
    return csv_lines.select_records(_parse_upload_lines(spark, folder)).drop(
        "upload_id"
    )


def csv_scan_inferred(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return every cell of all current files, cast to the type inferred for its column in that file.

    Malformed lines are written, with their reasons, to the ``quarantine`` table under ``output``.
    """
    lines = _read_upload_lines(spark, folder)
    output = output or new_temp_path(spark, "uploads")
    headers = csv_lines.get_latest_headers(lines)
    if malformed_count := overwrite_table(
        csv_columns.find_malformed_lines(lines, headers), output, "quarantine"
    ).count():
        logger.warning(
            "%d lines cannot be matched to their header; see the quarantine in %s",
            malformed_count,
            output,
        )
    return csv_columns.explode_typed_cells(lines, headers)


def csv_infer_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the type of each column in each current file from all of its values."""
    return csv_columns.infer_types(_read_upload_lines(spark, folder))


def csv_quarantine(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write invalid lines and their reasons to the ``quarantine`` table under ``output`` and return it."""
    bad_lines = csv_lines.select_bad_lines(_parse_upload_lines(spark, folder))
    return overwrite_table(
        bad_lines, output or new_temp_path(spark, "uploads"), "quarantine"
    )


def resolve_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Match each file's header against the declared columns, reporting column roles and missing columns."""
    return csv_columns.resolve_columns(
        csv_lines.get_latest_headers(_read_upload_lines(spark, folder)), CUSTOMER_SPEC
    )


def dropped_row_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per file, the lines dropped by cleaning for each reason and the rows that remain."""
    return csv_lines.audit_lines(_parse_upload_lines(spark, folder), CUSTOMER_SPEC)


def _read_upload_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``upload_lines`` table, falling back to the CSV files in ``folder`` and its subfolders."""
    if files.exists(spark, table_path(folder, "upload_lines")):
        return read_table(spark, folder, "upload_lines")
    return read_uploads(spark, folder)


def _parse_upload_lines(spark: SparkSession, folder: str) -> DataFrame:
    return csv_lines.parse_lines(_read_upload_lines(spark, folder), CUSTOMER_SPEC)
