"""Batch scoring: produce a prediction and recommendation for each submitted form, or its validation errors."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.boosting.model import TreeModel
from tabflow.operators.forms import Form
from tabflow.operators.frames import run_concurrently
from tabflow.operators.scoring import (
    REQUEST_KEY,
    score_validated_requests,
    add_validation_results,
    add_decision_columns,
)
from tabflow.session import disable_batch_byte_limit
from tabflow.sources.models import load_model
from tabflow.sources.settings import read_form
from tabflow.sources.tables import read_table_at_path, overwrite_table

REQUEST_COLUMNS = (REQUEST_KEY, "customer_id", "channel")
RESULTS = "results"
OUTCOME = "outcome"
SCORED = "scored"
QUARANTINE = "quarantine"


class RequestScorer(NamedTuple):
    """Scores requests identically in batch and streaming jobs, using a form and a named model loaded once."""

    form: Form
    model_name: str
    model: TreeModel

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        form_fields_path: str,
        models_path: str,
        model_name: str | None,
    ) -> RequestScorer:
        """Load the form and the model; raise ``ModelNotFoundError`` if the model is missing or incomplete.

        Args:
            models_path: A model store, or a data folder containing the two model tables.
            model_name: The model to use; ``None`` selects the store's deployed model.
        """
        form, named_model = run_concurrently(
            spark,
            lambda: read_form(spark, form_fields_path),
            lambda: load_model(spark, models_path, model_name),
        )
        return cls(form, *named_model)

    def screened(self, requests_df: DataFrame) -> DataFrame:
        """Validate the requests and select only the columns ``results`` needs. Does not depend on the model."""
        return add_validation_results(requests_df, self.form).select(
            *REQUEST_COLUMNS, "violations", "submitted", "fields"
        )

    def results(self, validated_df: DataFrame, has_copies: bool) -> DataFrame:
        """Return one row per request, with an ``outcome`` of ``scored`` or ``quarantine``.

        Scored rows have the ``category_codes`` passed to the model, ``p1`` and the decision; quarantined rows
        have their ``violations`` and the ``submitted`` values. Set ``has_copies`` to deduplicate the rows.
        """
        scored_df = score_validated_requests(validated_df, self.model).drop("fields")
        outcome = F.when(F.col("violations") == "", SCORED).otherwise(QUARANTINE)
        decisions_df = add_decision_columns(
            scored_df.distinct() if has_copies else scored_df
        )
        return decisions_df.withColumns(
            {"model_name": F.lit(self.model_name), OUTCOME: outcome}
        )


def score_submitted_forms(
    spark: SparkSession,
    requests_path: str,
    form_fields_path: str,
    models_path: str,
    model_name: str | None,
    output: str,
) -> DataFrame:
    """Score the requests table in one scan, then overwrite and return the ``results`` table under ``output``.

    The table is partitioned by ``outcome``, so scored and quarantined requests are stored in separate
    folders. Nothing is written if the model fails to load. See ``RequestScorer.load`` for model selection.
    """
    scorer = RequestScorer.load(spark, form_fields_path, models_path, model_name)
    results_df = scorer.results(
        scorer.screened(read_table_at_path(spark, requests_path, "score_requests")),
        has_copies=True,
    )
    with disable_batch_byte_limit(spark):
        return overwrite_table(results_df, output, RESULTS, partition_by=[OUTCOME])
