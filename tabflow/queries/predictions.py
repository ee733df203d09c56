"""Queries that score customers, requests and the prepared splits with the stored models."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tabflow.boosting import stages
from tabflow.boosting.model import TreeModel
from tabflow.customers import CUSTOMER_SPEC
from tabflow.functions.columns import constant_array, explode_records
from tabflow.functions.decisions import is_predicted_positive, predicted_class
from tabflow.functions.records import record_of
from tabflow.operators import curves, evaluation, scoring
from tabflow.operators.cleaning import drop_incomplete
from tabflow.operators.profiling import approximate_quantiles
from tabflow.operators.selection import select_top_scores
from tabflow.queries.inputs import (
    LABEL,
    SERVED_MODEL,
    load_form_and_served_model,
    filter_test_split,
    read_labelled_rows,
    load_scoring_form,
    load_served_model,
)
from tabflow.schema import SPLIT
from tabflow.sources.models import ModelStore, read_model_tables
from tabflow.sources.tables import read_table, overwrite_table
from tabflow.sources.workspace import new_temp_path

FOLLOW_UP_TOP_N = 100
CONTACT_PERCENTS = (1, 5, 10, 20, 50)


def predict_prospects(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Score all customers with the served model, write ``prospect_scores`` under ``output``, and return that table."""
    p1 = F.col("p1")
    scores = _score_prospects(spark, folder).select(
        CUSTOMER_SPEC.identifier,
        (1 - p1).alias("p0"),
        p1,
        predicted_class(p1).alias("prediction"),
    )
    return overwrite_table(
        scores, output or new_temp_path(spark, "scores"), "prospect_scores"
    )


def follow_up_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 predicted buyers per city tier among customers who have not purchased yet."""
    open_leads = _score_prospects(spark, folder).filter(~F.col(LABEL).eqNullSafe(1))
    top_leads = select_top_scores(
        open_leads, ["city_tier"], [CUSTOMER_SPEC.identifier], FOLLOW_UP_TOP_N
    )
    return top_leads.filter(is_predicted_positive(F.col("p1"))).select(
        "city_tier", "place", CUSTOMER_SPEC.identifier, "p1"
    )


def approx_score_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the score cutoff a campaign needs to contact each target percentage of customers."""
    quantile_levels = [1 - percent / 100 for percent in CONTACT_PERCENTS]
    cutoffs = approximate_quantiles(
        _score_prospects(spark, folder), ["p1"], quantile_levels
    )
    percent = F.get(constant_array(CONTACT_PERCENTS, IntegerType()), "share_no")
    return cutoffs.select(percent, "value_count", "quantile").toDF(
        "contact_pct", "scored_count", "cutoff"
    )


def decision_report(spark: SparkSession, folder: str) -> DataFrame:
    """Format past runs' probabilities for sales staff as a prediction, confidence, percentages and action."""
    scores = read_table(spark, folder, "run_scores").select(
        "run_id", CUSTOMER_SPEC.identifier, "p1"
    )
    return scoring.add_decision_columns(
        drop_incomplete(scores, ["p1"]).distinct()
    ).drop("p1")


def best_product_to_pitch(spark: SparkSession, folder: str) -> DataFrame:
    """Find the product to pitch that maximizes the purchase probability for each valid request."""
    requests = read_table(spark, folder, "score_requests")
    best_choices = scoring.find_best_choice(
        requests, *load_form_and_served_model(spark, folder), "product_pitched"
    )
    return best_choices.withColumnsRenamed(
        {"choice": "product_pitched", "best_choice": "best_product"}
    )


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how predictions would change per channel if another stored model replaced the served one."""
    challengers = read_model_tables(spark, folder)
    served_model = challengers.pop(SERVED_MODEL)
    requests = read_table(spark, folder, "score_requests")
    return scoring.compare_models(
        requests,
        load_scoring_form(spark, folder),
        served_model,
        challengers,
        ["channel"],
    )


def form_code_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Count the predictions that change when the served model receives the form's category codes instead of its own."""
    return scoring.measure_form_code_impact(
        read_table(spark, folder, "score_requests"),
        *load_form_and_served_model(spark, folder)
    )


def request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare request predictions with actual customer outcomes per channel."""
    requests = read_table(spark, folder, "score_requests")
    prospects = read_table(spark, folder, "prospects")
    keep = [scoring.REQUEST_KEY, CUSTOMER_SPEC.identifier, "channel"]
    scores = scoring.score_requests(
        requests, *load_form_and_served_model(spark, folder), keep
    ).distinct()
    outcomes = evaluation.confusion_matrix_by_key(
        scores, prospects, CUSTOMER_SPEC.identifier, LABEL, ["channel"]
    )
    return outcomes.withColumnRenamed("row_count", "request_count")


def model_save_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Score the test split with every stored model after a round trip through the model store at ``output``."""
    store = ModelStore(spark, output or new_temp_path(spark, "models"))
    models = read_model_tables(spark, folder)
    for name, model in models.items():
        store.save(name, model)
    test_df = filter_test_split(read_table(spark, folder, "split_features"))
    return _score_with_models(
        test_df, {name: store.load(name) for name in models}, keep=["row_no"]
    )


def evaluate_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all metrics for every stored model on the train and test splits, and check the accuracy target."""
    scores = _score_with_models(
        read_labelled_rows(spark, folder),
        read_model_tables(spark, folder),
        keep=[SPLIT, LABEL],
    )
    return curves.evaluate_splits(scores, LABEL, ["model_name"])


def staged_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the served model's accuracy and log loss after each boosting round to help choose the tree count."""
    return stages.staged_metrics(
        read_labelled_rows(spark, folder),
        load_served_model(spark, folder),
        LABEL,
        SPLIT,
    )


def _score_prospects(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.score_table(
        read_table(spark, folder, "prospects"),
        load_served_model(spark, folder),
        CUSTOMER_SPEC.features,
    )


def _score_with_models(
    encoded_df: DataFrame, models: Mapping[str, TreeModel], keep: Sequence[str]
) -> DataFrame:
    record = record_of(encoded_df)
    scores = explode_records(
        {"model_name": F.lit(name), "p1": model.probability(record)}
        for name, model in models.items()
    )
    return encoded_df.select(*keep, scores).select("model_name", *keep, "p1")
