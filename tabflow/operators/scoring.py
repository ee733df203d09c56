"""Score form requests and run what-if analyses with other models, encodings or category choices.

Requests with the same ``request_id`` are duplicates. Where each must count once, they are deduplicated
after scoring, so that only a few result columns are shuffled instead of entire requests.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.boosting.model import TreeModel
from tabflow.functions.columns import (
    encode_category,
    constant_array,
    is_complete,
    decode_category,
)
from tabflow.functions.decisions import (
    prediction_columns,
    is_predicted_positive,
    predicted_class,
)
from tabflow.functions.records import named, record_of
from tabflow.operators.forms import (
    Form,
    filter_valid_requests,
    to_form_encoded_record,
    to_text_record,
    violations,
)

REQUEST_KEY = "request_id"


def predict_request_probability(
    requests: DataFrame, form: Form, model: TreeModel
) -> Column:
    """Return a request's probability of class 1, using the model's category encoding rather than the form's."""
    return model.probability(model.encode(to_text_record(requests, form)))


def score_requests(
    requests: DataFrame, form: Form, model: TreeModel, keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns and ``p1`` for each valid request. Needs no shuffle and supports streaming."""
    return filter_valid_requests(requests, form).select(
        *keep, predict_request_probability(requests, form, model).alias("p1")
    )


def add_validation_results(requests: DataFrame, form: Form) -> DataFrame:
    """Add ``violations``, plus ``fields`` for valid requests or ``submitted`` (the request as JSON) for invalid ones."""
    is_valid = F.col("violations") == ""
    result_cols = {
        "submitted": F.when(~is_valid, F.to_json(F.struct(*requests.columns))),
        "fields": F.when(is_valid, F.struct(*named(to_text_record(requests, form)))),
    }
    return requests.withColumn("violations", violations(requests, form)).withColumns(
        result_cols
    )


def score_validated_requests(validated_df: DataFrame, model: TreeModel) -> DataFrame:
    """Add the model's input ``category_codes`` and its ``p1``; both are null for requests with violations."""
    is_valid = F.col("violations") == ""
    field_names = validated_df.schema["fields"].dataType.names
    record = model.encode({name: F.col("fields")[name] for name in field_names})
    codes = F.array(
        *(
            record[name]
            for name in field_names
            if name in model.preprocessing.vocabularies
        )
    )
    scores = {
        "category_codes": codes.cast("array<bigint>"),
        "p1": model.probability(record),
    }
    return validated_df.withColumns(
        {name: F.when(is_valid, value) for name, value in scores.items()}
    )


def validate_and_score_requests(
    requests: DataFrame, form: Form, model: TreeModel
) -> DataFrame:
    """Apply ``add_validation_results``, then ``score_validated_requests``."""
    return score_validated_requests(add_validation_results(requests, form), model)


def add_decision_columns(scores: DataFrame) -> DataFrame:
    """Add the sales-facing columns derived from ``p1``: class, verdict, confidence, percentages and advice."""
    return scores.withColumns(prediction_columns(F.col("p1")))


def score_table(df: DataFrame, model: TreeModel, features: Sequence[str]) -> DataFrame:
    """Add ``p1`` to a table with string-valued categories; it is null if any of ``features`` is missing."""
    p1 = model.probability(model.encode(record_of(df.select(*features))))
    return df.withColumn("p1", F.when(is_complete(df, features), p1))


def find_best_choice(
    requests: DataFrame, form: Form, model: TreeModel, feature: str
) -> DataFrame:
    """Score each valid request for every choice of a categorical ``feature``, holding the other features fixed.

    Returns the submitted ``choice`` and its ``p1`` alongside ``best_choice`` and ``best_p1``. Ties go to
    the submitted choice, then to the first choice on the form.
    """
    field = next(field for field in form if field.feature == feature)
    record = model.encode(to_text_record(requests, form))
    variants = (
        model.encode({feature: F.lit(choice.removeprefix(field.prefix))})
        for choice in field.choices
    )
    scores = {
        f"p1_{index}": model.probability({**record, **variant})
        for index, variant in enumerate(variants)
    }
    submitted_code = (
        encode_category(field.value_in(requests), field.choices)
        .cast("int")
        .alias("own")
    )
    scored_df = (
        filter_valid_requests(requests, form)
        .select(REQUEST_KEY, submitted_code, *named(scores))
        .distinct()
    )
    choice_scores = F.array(*scores)
    p1 = F.get(choice_scores, "own")
    best_p1 = F.array_max(choice_scores)
    best_code = F.when(p1 == best_p1, F.col("own")).otherwise(
        F.array_position(choice_scores, best_p1) - 1
    )
    return scored_df.select(
        REQUEST_KEY,
        decode_category(F.col("own"), field.choices).alias("choice"),
        p1.alias("p1"),
        decode_category(best_code, field.choices).alias("best_choice"),
        best_p1.alias("best_p1"),
    )


def compare_models(
    requests: DataFrame,
    form: Form,
    champion: TreeModel,
    challengers: Mapping[str, TreeModel],
    group_cols: Sequence[str],
) -> DataFrame:
    """Compare each challenger model with the currently served ``champion``.

    Returns the positive predictions gained and lost, and the mean absolute change in ``p1``, per
    ``model_name`` and group.
    """
    record = to_text_record(requests, form)
    score_cols = ["p1", *(f"rival_{index}" for index in range(len(challengers)))]
    scores = {
        name: model.probability(model.encode(record))
        for name, model in zip(score_cols, [champion, *challengers.values()])
    }
    scored_df = (
        filter_valid_requests(requests, form)
        .select(REQUEST_KEY, *group_cols, *named(scores))
        .distinct()
    )
    pairs_df = scored_df.select(
        *group_cols,
        "p1",
        F.posexplode(F.array(*score_cols[1:])).alias("rival_no", "rival_p1"),
    )
    champion_positive = is_predicted_positive(F.col("p1"))
    challenger_positive = is_predicted_positive(F.col("rival_p1"))
    return pairs_df.groupBy(
        F.get(constant_array(challengers), "rival_no").alias("model_name"), *group_cols
    ).agg(
        F.count("*").alias("request_count"),
        F.count_if(challenger_positive & ~champion_positive).alias("gained"),
        F.count_if(champion_positive & ~challenger_positive).alias("lost"),
        F.avg(F.abs(F.col("rival_p1") - F.col("p1"))).alias("mean_shift"),
    )


def measure_form_code_impact(
    requests: DataFrame, form: Form, model: TreeModel
) -> DataFrame:
    """Measure how predictions and probabilities change when the form's category encoding replaces the model's."""
    scores = {
        "model_p1": predict_request_probability(requests, form, model),
        "form_p1": model.probability(to_form_encoded_record(requests, form)),
    }
    scored_df = (
        filter_valid_requests(requests, form)
        .select(REQUEST_KEY, *named(scores))
        .distinct()
    )
    predictions = (
        predicted_class(F.col(f"{encoding}_p1")).alias(f"{encoding}_prediction")
        for encoding in ("model", "form")
    )
    abs_diff = F.abs(F.col("model_p1") - F.col("form_p1"))
    return scored_df.groupBy(*predictions).agg(
        F.count("*").alias("request_count"),
        F.avg(abs_diff).alias("mean_shift"),
        F.max(abs_diff).alias("max_shift"),
    )
