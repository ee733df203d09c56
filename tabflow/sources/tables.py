"""Schemas and I/O helpers for the Parquet tables in a data folder, each stored as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabflow.sources import files

# The columns read by streaming and batch jobs. Timestamps are timezone-naive and represent UTC.
SCHEMAS = {
    "upload_lines": "upload_id bigint, file_name string, line_no bigint, line_text string",
    "split_features": """
        row_no bigint, split string, row_index bigint, age double, type_of_contact bigint,
        city_tier bigint, occupation bigint, gender bigint, number_of_person_visiting bigint,
        preferred_property_star double, marital_status bigint, number_of_trips double, passport bigint,
        own_car bigint, number_of_children_visiting double, designation bigint, monthly_income double,
        pitch_satisfaction_score bigint, product_pitched bigint, number_of_followups double,
        duration_of_pitch double""",
    "split_labels": "row_no bigint, split string, prod_taken bigint",
    "score_requests": """
        request_id bigint, customer_id bigint, channel string,
        requested_at timestamp_ntz, received_at timestamp_ntz,
        customer_data struct<
            age: bigint, gender: string, marital_status: string, occupation: string, designation: string,
            monthly_income: bigint, city_tier: string, number_of_trips: bigint, passport: bigint,
            own_car: bigint>,
        travel_data struct<
            number_of_persons: bigint, number_of_children: bigint, preferred_property_star: bigint>,
        interaction_data struct<
            type_of_contact: string, product_pitched: string, pitch_satisfaction_score: bigint,
            number_of_followups: bigint, duration_of_pitch: double>,
        remarks string""",
    "form_fields": """
        field_name string, section_name string, feature string, feature_no int, feature_kind string,
        low double, high double, default_number double, choices array<string>""",
    "model_inputs": """
        model_name string, input_no int, feature string, treatment string, center double, spread double,
        vocabulary array<string>""",
    "model_nodes": """
        model_name string, tree_no int, node_no int, is_leaf boolean, feature string, category_code int,
        threshold double, leaf_value double""",
    "search_grids": "search_name string, param_name string, choices array<double>",
    "training_runs": """
        run_id bigint, experiment string, started_at timestamp_ntz, search_name string, scoring string,
        class_weight double""",
    "run_scores": "run_id bigint, customer_id bigint, split string, prod_taken bigint, p1 double",
    "fold_scores": "run_id bigint, candidate_no int, fold int, customer_id bigint, prod_taken bigint, p1 double",
}


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in a data folder."""
    return files.join(folder, f"{name}.parquet")


def read_table_at_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet file or folder at ``path``, applying the declared schema of table ``name`` if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(files.require_path(spark, path, f"table {name}"))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a data folder."""
    return read_table_at_path(spark, table_path(folder, name), name)


def read_with_stored_schema(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Like ``read_table``, but use the schema stored in the Parquet files instead of the declared one."""
    return spark.read.parquet(
        files.require_path(spark, table_path(folder, name), f"table {name}")
    )


def overwrite_table(
    df: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite table ``name`` under ``output_dir`` with ``df`` and return it read back from storage."""
    path = files.join(output_dir, name)
    df.write.partitionBy(*partition_by).parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)
