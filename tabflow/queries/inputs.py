"""Shared readers and filters that several queries use to load their inputs from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.boosting.model import TreeModel
from tabflow.customers import CUSTOMER_SPEC
from tabflow.operators.cleaning import drop_columns, drop_incomplete
from tabflow.operators.forms import Form
from tabflow.operators.frames import run_concurrently, spread
from tabflow.operators.pairing import join_labels
from tabflow.schema import SPLIT, TEST, TRAIN
from tabflow.sources.models import read_model_tables
from tabflow.sources.settings import read_form
from tabflow.sources.tables import read_table, table_path

LABEL = CUSTOMER_SPEC.label
ROW_KEY = [SPLIT, "row_no"]
SERVED_MODEL = "v1"


def read_complete_prospects(spark: SparkSession, folder: str) -> DataFrame:
    """Read the customers that have a label and all features, dropping the leftover index column."""
    prospects_df = drop_columns(
        read_table(spark, folder, "prospects"), CUSTOMER_SPEC.stray
    )
    return drop_incomplete(
        prospects_df, CUSTOMER_SPEC.present_in(prospects_df.columns).required
    )


def read_labelled_rows(
    spark: SparkSession, folder: str, repartition: bool = False
) -> DataFrame:
    """Join both splits' features to their labels, keeping only rows with exactly one label."""
    features_df = read_table(spark, folder, "split_features")
    labels_df = read_table(spark, folder, "split_labels")
    return join_labels(
        spread(features_df) if repartition else features_df, labels_df, ROW_KEY, LABEL
    )


def filter_train_split(df: DataFrame) -> DataFrame:
    """Return the rows in the train split."""
    return df.filter(F.col(SPLIT) == TRAIN)


def filter_test_split(df: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return df.filter(F.col(SPLIT) == TEST)


def read_valid_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read deduplicated scores from past runs, dropping rows without a label or probability."""
    return drop_incomplete(
        read_table(spark, folder, "run_scores"), [LABEL, "p1"]
    ).distinct()


def load_scoring_form(spark: SparkSession, folder: str) -> Form:
    """Load the form definition for scoring requests."""
    return read_form(spark, table_path(folder, "form_fields"))


def load_served_model(spark: SparkSession, folder: str) -> TreeModel:
    """Load the served model from the model tables."""
    return read_model_tables(spark, folder, [SERVED_MODEL])[SERVED_MODEL]


def load_form_and_served_model(
    spark: SparkSession, folder: str
) -> tuple[Form, TreeModel]:
    """Load the scoring form and the served model concurrently."""
    return tuple(
        run_concurrently(
            spark,
            lambda: load_scoring_form(spark, folder),
            lambda: load_served_model(spark, folder),
        )
    )
