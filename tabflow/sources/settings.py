"""Readers for the job configuration tables: the scoring form and the hyperparameter search spaces."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tabflow.boosting.search_space import SearchSpace
from tabflow.customers import CHOICE_PREFIXES
from tabflow.operators.forms import Form, FormField
from tabflow.operators.frames import collect_small
from tabflow.sources.tables import read_table_at_path

_MAX_ROWS = 10_000


def read_form(
    spark: SparkSession, path: str, prefixes: Mapping[str, str] = CHOICE_PREFIXES
) -> Form:
    """Read the form fields from a ``form_fields`` table, ordered by ``feature_no``."""
    rows = collect_small(
        read_table_at_path(spark, path, "form_fields"), _MAX_ROWS, "the form"
    )
    return tuple(
        FormField(
            name=row["field_name"],
            section=row["section_name"],
            feature=row["feature"],
            low=row["low"],
            high=row["high"],
            default=row["default_number"],
            choices=tuple(row["choices"]),
            prefix=prefixes.get(row["feature"], ""),
        )
        for row in sorted(rows, key=lambda row: row["feature_no"])
    )


def read_search_space(spark: SparkSession, path: str, name: str) -> SearchSpace:
    """Read the search space ``name`` from a ``search_grids`` table."""
    grids_df = read_table_at_path(spark, path, "search_grids")
    rows = collect_small(
        grids_df.filter(F.col("search_name") == name), _MAX_ROWS, "the search space"
    )
    if not rows:
        raise LookupError(f"no search space {name!r} at {path}")
    return SearchSpace({row["param_name"]: row["choices"] for row in rows})
