"""Queries that validate scoring requests and convert them to model inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabflow.customers import CUSTOMER_SPEC
from tabflow.functions.metrics import percentage
from tabflow.functions.records import (
    find_missing_inputs,
    align_record,
    named,
    record_of,
)
from tabflow.operators import encoding, forms
from tabflow.operators.frames import row_count_subquery
from tabflow.operators.scoring import REQUEST_KEY
from tabflow.queries.inputs import SERVED_MODEL, load_scoring_form
from tabflow.sources.models import read_input_tables
from tabflow.sources.tables import read_table


def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per request field that is missing, out of range or not an allowed choice."""
    form = load_scoring_form(spark, folder)
    invalid_requests = forms.filter_invalid_requests(
        read_table(spark, folder, "score_requests"), form
    )
    return invalid_requests.select(
        REQUEST_KEY, F.inline(forms.field_validation_errors(invalid_requests, form))
    ).distinct()


def fill_request_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing request fields with the form's default values."""
    requests = read_table(spark, folder, "score_requests")
    sections = (
        section.dataType
        for section in requests.schema
        if isinstance(section.dataType, StructType)
    )
    field_order = [name for section in sections for name in section.names]
    form = sorted(
        load_scoring_form(spark, folder),
        key=lambda field: field_order.index(field.name),
    )
    return forms.fill_defaults(requests, form, [REQUEST_KEY]).distinct()


def build_records(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten requests into the model's feature columns, encoding categories with the form's fixed codes."""
    requests = read_table(spark, folder, "score_requests")
    record = forms.to_form_encoded_record(requests, load_scoring_form(spark, folder))
    return requests.select(
        REQUEST_KEY, *named(record, CUSTOMER_SPEC.stored_features)
    ).dropDuplicates([REQUEST_KEY])


def align_to_model(
    spark: SparkSession, folder: str, model_name: str = "v0"
) -> DataFrame:
    """Align request records to a model's input schema: fill missing inputs with 0, drop extras and reorder."""
    inputs = read_input_tables(spark, folder, [model_name]).get(model_name)
    records = build_records(spark, folder)
    record = record_of(records.drop(REQUEST_KEY))
    columns = inputs.columns if inputs else None
    return records.select(
        REQUEST_KEY,
        F.array(*align_record(record, columns).values())
        .cast("array<double>")
        .alias("input_values"),
        F.lit(",".join(find_missing_inputs(record, columns))).alias("filled_columns"),
    )


def unseen_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Report out-of-vocabulary customer categories, which a stored model would silently ignore."""
    prospects = read_table(spark, folder, "prospects")
    vocabularies = {
        name: inputs.vocabularies
        for name, inputs in read_input_tables(spark, folder).items()
    }
    unseen = encoding.find_unseen_categories(prospects, vocabularies)
    return unseen.withColumn(
        "row_pct", percentage(F.col("row_count"), row_count_subquery(prospects))
    )


def form_code_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the form's fixed category codes with the served model's and count the affected requests."""
    vocabularies = read_input_tables(spark, folder, [SERVED_MODEL])[
        SERVED_MODEL
    ].vocabularies
    requests = read_table(spark, folder, "score_requests")
    return forms.find_code_mismatches(
        requests, load_scoring_form(spark, folder), vocabularies, REQUEST_KEY
    )
