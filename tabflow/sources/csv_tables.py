"""Read a folder of CSV files into a typed table, with support for multiline quoted cells.

Spark's ``multiLine`` option reads each file in a single task. This reader splits files of any size across tasks.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabflow.functions.csv_cells import as_number, as_whole_number
from tabflow.functions.records import named
from tabflow.operators import csv_lines
from tabflow.sources.uploads import read_uploads
from tabflow.sources.workspace import checkpoint

logger = logging.getLogger(__name__)

_CELL_PARSERS = {
    "bigint": as_whole_number,
    "double": as_number,
    "string": lambda text: text,
}


class CsvTable(NamedTuple):
    """The parsed ``records`` and a ``quarantine`` of invalid records with their location and rejection reason."""

    records: DataFrame
    quarantine: DataFrame


def read_csv_table(spark: SparkSession, folder: str, schema: str) -> CsvTable:
    """Read the ``schema`` columns (``bigint``, ``double`` or ``string``) from each file, using its own header.

    Missing cells become null; all other cell text is preserved exactly. Malformed records, such as those with
    an unclosed quote, are quarantined with a warning.

    Raises:
        FileNotFoundError: ``folder`` is missing or unreadable.
    """
    column_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    if unsupported_types := sorted(set(column_types.values()) - _CELL_PARSERS.keys()):
        raise ValueError(f"cells cannot be read as {unsupported_types}")
    lines = checkpoint(read_uploads(spark, folder, multiline=True))
    cells, raw_values = csv_lines.get_cells_by_name(
        lines, csv_lines.get_latest_headers(lines), list(column_types)
    )
    values = {
        name: _CELL_PARSERS[data_type](raw_values[name])
        for name, data_type in column_types.items()
    }
    failed_casts = F.concat_ws(
        ",",
        *(
            F.when(raw_values[name].isNotNull() & values[name].isNull(), name)
            for name in column_types
        ),
    )
    bad_columns = F.when(
        F.isnull(csv_lines.structural_status()) & (failed_casts != ""), failed_casts
    )
    status = F.when(F.isnull(bad_columns), csv_lines.RECORD).otherwise(
        csv_lines.BAD_VALUE
    )
    parsed = cells.withColumns(
        {
            "bad_columns": bad_columns,
            "status": F.coalesce(csv_lines.structural_status(), status),
        }
    )

    quarantine = checkpoint(csv_lines.select_bad_lines(parsed))
    first_location = F.min(F.struct(*csv_lines.LINE_KEY))
    for reason, count, (name, line_no) in (
        quarantine.groupBy("reason").agg(F.count("*"), first_location).collect()
    ):
        logger.warning(
            "%d records are bad for %s, the first in line %d of %s",
            count,
            reason,
            line_no,
            name,
        )
    return CsvTable(
        parsed.filter(F.col("status") == csv_lines.RECORD).select(*named(values)),
        quarantine,
    )
