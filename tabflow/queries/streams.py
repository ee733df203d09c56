"""Streaming jobs that process all available data in a folder and return their output table."""

from pyspark.sql import DataFrame, SparkSession

from tabflow.customers import CUSTOMER_SPEC
from tabflow.plans.score import REQUEST_COLUMNS
from tabflow.queries.inputs import (
    LABEL,
    SERVED_MODEL,
    load_form_and_served_model,
    load_scoring_form,
)
from tabflow.sources.tables import table_path
from tabflow.sources.workspace import new_temp_path
from tabflow.streaming import ingest, monitors, scorer


def score_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score incoming requests exactly once and return the results."""
    output_path, checkpoint_path = _new_output_and_checkpoint_paths(spark)
    form_path = table_path(folder, "form_fields")
    scorer.start_scoring(
        spark,
        _get_requests_path(folder),
        form_path,
        folder,
        SERVED_MODEL,
        output_path,
        checkpoint_path,
    ).awaitTermination()
    return scorer.read_results(spark, output_path).select(
        *REQUEST_COLUMNS, "p1", "prediction", "action"
    )


def stream_upload_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the latest record per customer as CSV files are uploaded and replaced."""
    output_path, checkpoint_path = _new_output_and_checkpoint_paths(spark)
    ingest.start_ingest(
        spark, table_path(folder, "upload_lines"), output_path, checkpoint_path
    ).awaitTermination()
    customers = ingest.read_customers(spark, output_path)
    return customers.select(
        CUSTOMER_SPEC.identifier,
        "upload_id",
        "file_name",
        "line_no",
        LABEL,
        "record_count",
    )


def stream_daily_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Count requests, rejected requests and likely buyers per day and channel."""
    output_path, checkpoint_path = _new_output_and_checkpoint_paths(spark)
    form, model = load_form_and_served_model(spark, folder)
    monitors.start_daily_verdicts(
        spark, _get_requests_path(folder), form, model, output_path, checkpoint_path
    ).awaitTermination()
    return monitors.read_current_table(spark, output_path)


def stream_violation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain running counts of validation errors by channel, field and error type."""
    output_path, checkpoint_path = _new_output_and_checkpoint_paths(spark)
    form = load_scoring_form(spark, folder)
    monitors.start_violation_counts(
        spark, _get_requests_path(folder), form, output_path, checkpoint_path
    ).awaitTermination()
    return monitors.read_current_table(spark, output_path)


def stream_latest_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the latest prediction per customer, for sales staff to look up."""
    output_path, checkpoint_path = _new_output_and_checkpoint_paths(spark)
    form, model = load_form_and_served_model(spark, folder)
    monitors.start_latest_verdicts(
        spark, _get_requests_path(folder), form, model, output_path, checkpoint_path
    ).awaitTermination()
    return monitors.read_current_table(spark, output_path)


def stream_run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Update each run's confusion matrix and metrics as its scores arrive."""
    output_path, checkpoint_path = _new_output_and_checkpoint_paths(spark)
    monitors.start_run_metrics(
        spark, table_path(folder, "run_scores"), output_path, checkpoint_path
    ).awaitTermination()
    return monitors.read_current_table(spark, output_path)


def _get_requests_path(folder: str) -> str:
    return table_path(folder, "score_requests")


def _new_output_and_checkpoint_paths(spark: SparkSession) -> tuple[str, str]:
    return new_temp_path(spark, "stream-output"), new_temp_path(
        spark, "stream-progress"
    )
