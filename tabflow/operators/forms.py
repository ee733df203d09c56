"""Validate requests against the scoring form and convert them to model records."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.functions.columns import (
    encode_category,
    column,
    is_missing,
    quoted,
    sum_columns,
)
from tabflow.functions.records import Record, named
from tabflow.operators.frames import aggregate_to_rows, create_small_dataframe

MISSING, BELOW, ABOVE, UNLISTED = PROBLEMS = ("missing", "below", "above", "unlisted")


@dataclass(frozen=True)
class FormField:
    """A form field: categorical if it has ``choices``, otherwise numeric within a range.

    Attributes:
        section: The struct column that contains the field. In a flat table the field is a top-level column.
        feature: The model column that the field maps to.
        default: The default number, or the index of the default choice.
        prefix: The text prepended to the feature value in each choice.
    """

    name: str
    section: str
    feature: str
    low: float
    high: float
    default: float
    choices: tuple[str, ...] = ()
    prefix: str = ""

    def value_in(self, requests: DataFrame) -> Column:
        """Return the field's value, or null if its parent struct is null."""
        path = (
            [self.section, self.name]
            if self.section in requests.columns
            else [self.name]
        )
        return F.expr(".".join(map(quoted, path)))

    def accepts(self, value: Column) -> Column:
        """Return true if ``value`` is valid for the field, and false or null otherwise."""
        return (
            value.isin(*self.choices)
            if self.choices
            else value.between(self.low, self.high)
        )

    def problem(self, value: Column) -> Column:
        """Return the reason ``value`` fails validation, or null if it is valid."""
        if self.choices:
            return F.when(F.isnull(value), MISSING).when(~self.accepts(value), UNLISTED)
        is_null_or_nan = F.isnull(value) | F.isnan(value)
        return (
            F.when(is_null_or_nan, MISSING)
            .when(value < self.low, BELOW)
            .when(value > self.high, ABOVE)
        )


Form = Sequence[FormField]


def violations(requests: DataFrame, form: Form) -> Column:
    """Return the comma-separated names of a request's invalid fields, or an empty string if all are valid."""
    invalid_names = (
        F.when(field.accepts(field.value_in(requests)), None).otherwise(field.name)
        for field in form
    )
    return F.concat_ws(",", *invalid_names)


def all_fields_valid(requests: DataFrame, form: Form) -> Column:
    """Return whether all of a request's fields are valid. The result is never null."""
    return F.coalesce(
        reduce(
            operator.and_, (field.accepts(field.value_in(requests)) for field in form)
        ),
        F.lit(False),
    )


def filter_valid_requests(requests: DataFrame, form: Form) -> DataFrame:
    """Return the requests whose fields are all valid."""
    return requests.filter(all_fields_valid(requests, form))


def filter_invalid_requests(requests: DataFrame, form: Form) -> DataFrame:
    """Return the requests with at least one invalid field."""
    return requests.filter(~all_fields_valid(requests, form))


def field_validation_errors(requests: DataFrame, form: Form) -> Column:
    """Return an array with one struct per invalid field: its name, section, problem and invalid value."""

    def build_error(field: FormField) -> Column:
        value = field.value_in(requests)
        null = F.lit(None)
        bad_number, bad_text = (
            (null, value) if field.choices else (F.nanvl(value, null), null)
        )
        details = F.struct(
            F.lit(field.name),
            F.lit(field.section),
            field.problem(value),
            bad_number,
            bad_text,
        )
        return F.when(field.accepts(value), None).otherwise(details.cast(error_schema))

    error_schema = "struct<field_name: string, section_name: string, problem: string, bad_number: double, bad_text: string>"
    return F.array_compact(F.array(*map(build_error, form)))


def fill_defaults(
    requests: DataFrame, form: Form, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Return ``passthrough_columns``, the flattened fields with defaults filled in, ``filled_count`` and ``all_fit``."""
    flattened = requests.select(
        *passthrough_columns, *(field.value_in(requests) for field in form)
    )
    missing_flags = {field.name: is_missing(flattened, field.name) for field in form}

    def value_or_default(field: FormField) -> Column:
        default = F.lit(
            field.choices[int(field.default)] if field.choices else field.default
        )
        typed_default = default.cast(flattened.schema[field.name].dataType)
        return F.when(missing_flags[field.name], typed_default).otherwise(
            column(field.name)
        )

    filled_count = sum_columns(flag.cast("int") for flag in missing_flags.values())
    filled = flattened.withColumns(
        {
            **{field.name: value_or_default(field) for field in form},
            "filled_count": filled_count,
        }
    )
    return filled.withColumn("all_fit", all_fields_valid(filled, form))


def to_text_record(requests: DataFrame, form: Form) -> Record:
    """Return a request's features in the customer table's format, ready to encode with a model's vocabulary."""

    def feature_value(field: FormField) -> Column:
        value = field.value_in(requests)
        if not field.prefix:
            return value
        return F.when(
            value.startswith(field.prefix),
            F.substr(value, F.lit(len(field.prefix) + 1)),
        )

    return {field.feature: feature_value(field) for field in form}


def to_form_encoded_record(requests: DataFrame, form: Form) -> Record:
    """Return a request's features with each category encoded as its index in the choices, or 0 if unlisted."""

    def feature_value(field: FormField) -> Column:
        value = field.value_in(requests)
        return (
            F.greatest(encode_category(value, field.choices), F.lit(0))
            if field.choices
            else value
        )

    return {field.feature: feature_value(field) for field in form}


def audit_feature_domains(df: DataFrame, form: Form) -> DataFrame:
    """Count, per feature, the values that pass form validation and those that fail for each reason."""

    def to_form_value(field: FormField) -> Column:
        value = column(field.feature)
        return (
            F.concat(F.lit(field.prefix), value.cast("string"))
            if field.choices
            else value
        )

    def count_outcomes(feature: str) -> Record:
        predicates = {
            **{problem: f"= '{problem}'" for problem in PROBLEMS},
            "fitting": "IS NULL",
        }
        counts = {
            f"{name}_count": F.expr(f"count_if({quoted(feature)} {predicate})")
            for name, predicate in predicates.items()
        }
        return {"feature": F.lit(feature), **counts}

    problems = {field.feature: field.problem(to_form_value(field)) for field in form}
    return aggregate_to_rows(df.select(*named(problems)), map(count_outcomes, problems))


def find_code_mismatches(
    requests: DataFrame, form: Form, vocabularies: Mapping[str, Sequence[str]], key: str
) -> DataFrame:
    """Compare each choice's form code with its model code, and count the distinct requests that selected it."""
    categorical_fields = [field for field in form if field.choices]
    codes = create_small_dataframe(
        requests.sparkSession,
        (
            row
            for field in categorical_fields
            for row in _compare_codes(field, vocabularies.get(field.feature, ()))
        ),
        "feature string, choice string, form_code bigint, model_code bigint, read_as string, agrees boolean",
    )
    selected_codes = {
        field.feature: encode_category(field.value_in(requests), field.choices)
        for field in categorical_fields
    }
    counts = (
        requests.select(key, *named(selected_codes))
        .dropDuplicates([key])
        .unpivot([], list(map(quoted, selected_codes)), "feature", "form_code")
        .groupBy("feature", "form_code")
        .agg(F.count("*").alias("request_count"))
    )
    codes_with_counts = codes.join(counts, ["feature", "form_code"], "left").fillna(
        0, "request_count"
    )
    return codes_with_counts.select(*codes.columns, "request_count")


def _compare_codes(field: FormField, vocabulary: Sequence[str]) -> list[dict]:
    categories_by_code = dict(enumerate(vocabulary))
    model_codes = {
        field.prefix + category: code for code, category in categories_by_code.items()
    }
    return [
        {
            "feature": field.feature,
            "choice": choice,
            "form_code": form_code,
            "model_code": model_codes.get(choice),
            "read_as": categories_by_code.get(form_code),
            "agrees": model_codes.get(choice) == form_code,
        }
        for form_code, choice in enumerate(field.choices)
    ]
