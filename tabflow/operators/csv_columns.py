"""Schema inference and column role resolution for uploaded CSV files."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.functions.columns import encode_category, constant_array, decode_category
from tabflow.functions.csv_cells import UNNAMED_PREFIX, as_integer, as_number
from tabflow.functions.records import named
from tabflow.operators.csv_lines import (
    BAD_REASONS,
    LINE_KEY,
    get_cells_by_name,
    get_latest_headers,
    structural_status,
    with_cells,
)
from tabflow.operators.frames import collect_small
from tabflow.operators.joins import lookup_join
from tabflow.schema import FeatureSpec
from tabflow.sources.workspace import checkpoint

logger = logging.getLogger(__name__)

# Ordered from narrowest to widest.
INFERRED_TYPES = ("bigint", "double", "string")
_INDEX_COLUMN = f"{UNNAMED_PREFIX}0"
_MAX_COLUMNS = 10_000


def infer_types(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Infer, per file and column, the narrowest of ``bigint``, ``double`` and ``string`` that holds all cells."""
    headers = get_latest_headers(lines) if headers is None else headers

    def cell_type_index(_name: Column, position: Column) -> Column:
        cell = F.get("cells", position)
        numeric_type_index = F.when(as_integer(cell).isNotNull(), 0).when(
            as_number(cell).isNotNull(), 1
        )
        return numeric_type_index.when(cell.isNotNull(), 2)

    # Most lines of a file share the same sequence of types, so only the distinct patterns are exploded.
    well_formed_lines = with_cells(lines, headers).filter(F.isnull(structural_status()))
    patterns = well_formed_lines.groupBy(
        "file_name", F.transform("header", cell_type_index).alias("pattern")
    ).count()
    column_stats = (
        patterns.selectExpr(
            "file_name", "count AS lines", "posexplode(pattern) AS (column_no, type_no)"
        )
        .groupBy("file_name", "column_no")
        .agg(
            F.max("type_no").alias("widest"),
            F.expr("sum(lines) FILTER (WHERE type_no IS NOT NULL) AS present"),
            F.expr("sum(lines) FILTER (WHERE type_no IS NULL) AS missing"),
        )
    )
    header_columns = headers.selectExpr(
        "file_name", "posexplode(header) AS (column_no, column_name)"
    )
    return header_columns.join(column_stats, ["file_name", "column_no"], "left").select(
        *header_columns.columns,
        F.coalesce(
            F.get(constant_array(INFERRED_TYPES), "widest"), F.lit("double")
        ).alias("inferred_type"),
        F.zeroifnull("present").alias("present_count"),
        F.zeroifnull("missing").alias("missing_count"),
    )


def infer_common_types(lines: DataFrame, headers: DataFrame) -> dict[str, str]:
    """Map each column name, in header order, to the narrowest type that holds its cells across all files."""
    type_index = F.when(
        F.col("present_count") > 0,
        encode_category(F.col("inferred_type"), INFERRED_TYPES),
    )
    common_types = (
        infer_types(lines, headers)
        .groupBy("column_name")
        .agg(
            F.min("column_no").alias("place"),
            F.coalesce(
                decode_category(F.max(type_index), INFERRED_TYPES), F.lit("double")
            ).alias("type"),
        )
    )
    columns = collect_small(
        common_types.orderBy("place", "column_name"),
        _MAX_COLUMNS,
        "the list of columns",
    )
    return {column["column_name"]: column["type"] for column in columns}


def read_with_inferred_schema(lines: DataFrame) -> DataFrame:
    """Read the latest files into one DataFrame: the line key, then the columns from ``infer_common_types``.

    Lines reported by ``find_malformed_lines`` are skipped with a warning.
    """
    headers = get_latest_headers(lines)
    if malformed_count := find_malformed_lines(lines, headers).count():
        logger.warning(
            "%d lines cannot be matched to their header and are left out",
            malformed_count,
        )
    types = infer_common_types(lines, headers)
    cells, raw_values = get_cells_by_name(lines, headers, list(types))
    typed_values = {
        name: raw_value.cast(types[name]) for name, raw_value in raw_values.items()
    }
    return cells.filter(F.isnull(structural_status())).select(
        *LINE_KEY, *named(typed_values)
    )


def explode_typed_cells(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return one row per cell, with its value in the column for the type inferred from its own file.

    Unlike ``read_with_inferred_schema``, this suits files with unrelated schemas and any number of columns.
    """
    ordered_types = F.sort_array(
        F.collect_list(F.struct("column_no", "inferred_type"))
    )["inferred_type"]
    types = checkpoint(
        infer_types(lines, headers)
        .groupBy("file_name")
        .agg(ordered_types.alias("types"))
    )
    well_formed_lines = lookup_join(
        with_cells(lines, headers).filter(F.isnull(structural_status())),
        types,
        ["file_name"],
        ["line_no"],
    )
    cells = well_formed_lines.select(
        *LINE_KEY,
        F.posexplode(F.arrays_zip("header", "types", "cells")).alias(
            "column_no", "cell"
        ),
    )
    inferred_type = F.col("cell.types")
    raw_value = F.col("cell.cells")
    return cells.select(
        *LINE_KEY,
        "column_no",
        F.col("cell.header").alias("column_name"),
        inferred_type.alias("inferred_type"),
        *(
            F.when(inferred_type == name, raw_value.try_cast(name)).alias(
                f"{name}_value"
            )
            for name in INFERRED_TYPES
        ),
    )


def find_malformed_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the raw lines whose cells cannot be matched to their header, with the ``reason``."""
    classified_lines = with_cells(lines, headers).select(
        *LINE_KEY, "upload_id", structural_status().alias("reason"), "line_text"
    )
    return classified_lines.filter(F.col("reason").isin(*BAD_REASONS))


def infer_inputs(
    lines: DataFrame, headers: DataFrame, spec: FeatureSpec, reserved: Sequence[str]
) -> tuple[FeatureSpec, dict[str, str]]:
    """Return ``spec`` limited to features found in the files, and the types of the undeclared numeric columns.

    Warns about absent features and about undeclared columns that cannot be inputs: string columns, and those
    that collide with another column or a ``reserved`` name under Spark's case-insensitive name resolution.
    """
    types = infer_common_types(lines, headers)
    if missing_features := [name for name in spec.features if name not in types]:
        logger.warning(
            "no file has the declared features %s; they are skipped", missing_features
        )
    spec, input_types = spec.present_in(types), {}
    used_names = {
        name.lower() for name in (*reserved, *spec.required, spec.identifier or "")
    }
    for name in spec.undeclared(types, [_INDEX_COLUMN, *spec.stray]):
        if types[name] == "string" or name.lower() in used_names:
            logger.warning(
                "the undeclared column %r holds text, or its name is taken; it is left out",
                name,
            )
        else:
            input_types[name] = types[name]
            used_names.add(name.lower())
    return spec, input_types


def resolve_columns(headers: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return the role and input position of each file's columns, including declared columns that it lacks."""
    dropped_columns = [name for name in (spec.identifier, _INDEX_COLUMN) if name]
    inputs = F.concat(
        F.array_intersect(constant_array(spec.features), "header"),
        F.array_except("header", constant_array([*spec.required, *dropped_columns])),
    )
    names = F.explode(F.array_union("header", constant_array(spec.required)))
    name = F.col("column_name")
    role = (
        F.when(name.isin(dropped_columns), "dropped")
        .when(name == spec.label, "label")
        .when(name.isin(list(spec.numeric)), "numeric")
        .when(name.isin(list(spec.categorical)), "category")
        .otherwise("undeclared")
    )
    return (
        headers.withColumn("inputs", inputs)
        .withColumn("column_name", names)
        .select(
            "file_name",
            name,
            role.alias("column_role"),
            F.array_contains("header", name).alias("present"),
            F.nullifzero(F.array_position("inputs", name))
            .cast("int")
            .alias("input_no"),
            F.array_contains("header", spec.label).alias("has_label"),
        )
    )
