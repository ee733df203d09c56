"""Parse the lines of uploaded CSV files into typed records, using each file's own header.

The input has one row per line: ``upload_id``, ``file_name``, ``line_no`` (1-based) and ``line_text``.
Only the latest version of a file (the highest ``upload_id``) is read. Headers are joined onto the lines
instead of partitioning the lines by file, so a very large file is processed by all tasks in parallel.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tabflow.functions.columns import constant_array, is_complete, quoted
from tabflow.functions.csv_cells import (
    as_number,
    as_whole_number,
    parse_data_cells,
    parse_header,
)
from tabflow.functions.records import Record, named
from tabflow.operators.frames import spread, with_column_computed_once
from tabflow.operators.joins import can_broadcast, lookup_join
from tabflow.operators.ordering import add_running_totals
from tabflow.schema import FeatureSpec
from tabflow.sources.workspace import checkpoint

FILE_VERSION_KEY = ["file_name", "upload_id"]
LINE_KEY = ["file_name", "line_no"]
HEADER = "header"
EMPTY = "empty"
RECORD = "record"
QUOTING, EXTRA_CELLS, BAD_VALUE = BAD_REASONS = ("quoting", "extra_cells", "bad_value")
# Fast path: matches an identifier, a label and plain decimal numbers, separated by newlines. Most
# lines pass this single match; only the rest are validated cell by cell.
_PLAIN_NUMBERS_PATTERN = (
    r"\A[0-9]{1,18}+\n[01](?:\.0)?+(?:\n-?+[0-9]{1,18}+(?:\.[0-9]*+)?+)*+\z"
)


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge each multiline quoted record of a single upload into one line that keeps the first line number.

    A line with an odd number of quotes opens a multiline record, and the next such line closes it. A running
    count therefore assigns each line to its record, and no task has to read a file from the start. A line whose
    quote is never closed is left unmerged and is later rejected as a quoting error.
    """
    quote_count = F.octet_length("line_text") - F.octet_length(
        F.replace("line_text", F.lit('"'))
    )
    with_totals = add_running_totals(
        lines.withColumn("odd", quote_count % 2), ["file_name"], ["line_no"], ["odd"]
    )
    is_multiline = F.expr(
        "(odd = 1 OR running_odd % 2 = 1) AND running_odd <= total_odd - total_odd % 2"
    )
    record_id = F.when(is_multiline, F.expr("(running_odd - 1) DIV 2")).otherwise(
        -F.col("line_no")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))
    merged = with_totals.groupBy("file_name", record_id.alias("record")).agg(
        F.min("line_no").alias("line_no"),
        F.array_join(sorted_lines["line_text"], "\n").alias("line_text"),
    )
    return merged.drop("record")


def get_latest_headers(lines: DataFrame) -> DataFrame:
    """Return the ``upload_id`` and ``header`` of the latest version of each ``file_name``.

    The result is checkpointed because finding the headers requires a full scan of the lines.
    """
    latest = F.max(F.struct("upload_id", "line_text")).alias("newest")
    latest_per_file = (
        lines.filter(F.col("line_no") == 1).groupBy("file_name").agg(latest)
    )
    header = parse_header(F.col("newest.line_text")).alias("header")
    return checkpoint(latest_per_file.select("file_name", "newest.upload_id", header))


def parse_lines(
    lines: DataFrame,
    spec: FeatureSpec,
    headers: DataFrame | None = None,
    inferred_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Classify every line of the latest files and parse its identifier, label and features.

    ``status`` is ``header``, ``empty``, ``record`` or the reason the line was rejected, and
    ``bad_columns`` lists the columns that caused a ``bad_value``. Only bad lines keep their ``line_text``.
    The typed columns are only meaningful for records, where a missing cell is null.

    Args:
        headers: The result of ``get_latest_headers`` for the files to read, if already computed.
        inferred_types: Additional columns to read, each mapped to a type known to hold all of its cells.
    """
    headers = get_latest_headers(lines) if headers is None else headers
    id_columns, inferred_types = (
        [spec.identifier] if spec.identifier else []
    ), inferred_types or {}
    cells, raw_values = get_cells_by_name(
        lines, headers, [*id_columns, spec.label, *spec.features, *inferred_types]
    )
    validated = cells.withColumn(
        "bad_columns",
        F.when(F.isnull(structural_status()), _invalid_column_names(raw_values, spec)),
    )

    typed_values = raw_values | {
        name: raw_values[name].try_cast(DoubleType())
        for name in (spec.label, *spec.numeric)
    }
    typed_values[spec.label] = typed_values[spec.label].try_cast("long")
    typed_values |= {name: as_whole_number(raw_values[name]) for name in id_columns}
    typed_values |= {
        name: raw_values[name].try_cast(data_type)
        for name, data_type in inferred_types.items()
    }
    status = F.coalesce(
        structural_status(), F.when(F.isnull("bad_columns"), RECORD), F.lit(BAD_VALUE)
    )
    return validated.select(
        *LINE_KEY,
        "upload_id",
        status.alias("status"),
        "bad_columns",
        F.when(status.isin(*BAD_REASONS), F.col("line_text")).alias("line_text"),
        *named(typed_values, [*id_columns, *spec.required, *inferred_types]),
    )


def select_records(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed lines, with their source and their typed columns."""
    return parsed.filter(F.col("status") == RECORD).drop(
        "line_text", "status", "bad_columns"
    )


def select_complete_records(
    parsed: DataFrame, required: Sequence[str], optional: Sequence[str] = ()
) -> DataFrame:
    """Return the line key, ``optional`` and ``required`` columns of records with no missing ``required`` value."""
    return (
        select_records(parsed)
        .filter(is_complete(parsed, required))
        .select(*LINE_KEY, *map(quoted, [*optional, *required]))
    )


def select_bad_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw lines that failed to parse, with the ``reason``."""
    return parsed.filter(F.col("status").isin(*BAD_REASONS)).select(
        *LINE_KEY,
        "upload_id",
        F.col("status").alias("reason"),
        "bad_columns",
        "line_text",
    )


def audit_lines(parsed: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Count each file's data lines by outcome: empty, bad, dropped as incomplete or kept."""
    status = F.col("status")
    has_required_values = is_complete(parsed, spec.required)
    return parsed.groupBy("file_name").agg(
        F.count_if(status != HEADER).alias("data_lines"),
        F.count_if(status == EMPTY).alias("empty_lines"),
        F.count_if(status.isin(*BAD_REASONS)).alias("bad_lines"),
        F.count_if((status == RECORD) & ~has_required_values).alias("incomplete_rows"),
        F.count_if((status == RECORD) & has_required_values).alias("kept_rows"),
    )


def with_cells(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Inner-join lines to ``headers``, adding the parsed ``cells``, the ``header`` and any header-derived columns."""
    projected_lines = spread(lines.select(*FILE_VERSION_KEY, "line_no", "line_text"))
    if can_broadcast(headers):
        joined = projected_lines.join(F.broadcast(headers), FILE_VERSION_KEY)
    else:
        # Most files share a header, so the distinct headers and a narrow file-to-hash mapping may each still be broadcast.
        hashed_headers = headers.withColumn("layout", F.xxhash64("header"))
        joined = lookup_join(
            projected_lines,
            hashed_headers.select(*FILE_VERSION_KEY, "layout"),
            FILE_VERSION_KEY,
            spread_by=["line_no"],
        )
        joined = lookup_join(
            joined,
            hashed_headers.drop(*FILE_VERSION_KEY).distinct(),
            ["layout"],
            LINE_KEY,
        ).drop("layout")
    return with_column_computed_once(
        joined, "cells", parse_data_cells(F.col("line_text"))
    )


def get_cells_by_name(
    lines: DataFrame, headers: DataFrame, names: Sequence[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the ``with_cells`` result and an expression for each named column's text (null if a file lacks it)."""
    positions = F.transform(
        constant_array(names),
        lambda name: F.array_position("header", name).cast("int") - 1,
    )
    raw_values = {
        name: F.expr(f"get(cells, get(positions, {index}))")
        for index, name in enumerate(names)
    }
    return with_cells(lines, headers.withColumn("positions", positions)), raw_values


def structural_status() -> Column:
    """Return the status of a header, empty or malformed line, or null for a well-formed data line."""
    return (
        F.when(F.col("line_no") == 1, HEADER)
        .when(F.col("line_text") == "", EMPTY)
        .when(F.col("cells").isNull(), QUOTING)
        .when(F.size("cells") > F.size("header"), EXTRA_CELLS)
    )


def _invalid_column_names(raw_values: Record, spec: FeatureSpec) -> Column:
    """Return the comma-separated names of columns with invalid values, in header order, or null if all are valid."""
    label = raw_values[spec.label]
    numeric_cells = F.array(*(raw_values[name] for name in spec.numeric)).cast(
        "array<string>"
    )
    identifier = raw_values[spec.identifier] if spec.identifier else F.lit("0")

    def name_if_invalid(
        is_valid: Column, cell: Column, name: Column | str | None
    ) -> Column:
        return F.when(F.isnull(cell) | is_valid, None).otherwise(name)

    invalid_names = F.concat(
        F.array(
            name_if_invalid(
                as_whole_number(identifier).isNotNull(), identifier, spec.identifier
            ),
            name_if_invalid(as_number(label).isin(0, 1), label, spec.label),
        ),
        F.zip_with(
            numeric_cells,
            constant_array(spec.numeric),
            lambda cell, name: name_if_invalid(as_number(cell).isNotNull(), cell, name),
        ),
    )
    concatenated_cells = F.concat_ws(
        "\n",
        F.coalesce(identifier, F.lit("0")),
        F.coalesce(label, F.lit("0")),
        numeric_cells,
    )
    ordered_names = F.array_join(F.array_intersect("header", invalid_names), ",")
    return F.when(
        ~concatenated_cells.rlike(_PLAIN_NUMBERS_PATTERN),
        F.when(ordered_names != "", ordered_names),
    )
