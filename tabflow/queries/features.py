"""Feature engineering queries: encoding, splits, folds, class weights and the design matrix."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabflow.customers import CUSTOMER_SPEC
from tabflow.operators import encoding, preprocessing, profiling, sampling
from tabflow.operators.cleaning import drop_incomplete
from tabflow.operators.preprocessing import HELD_OUT, fit_preprocessing
from tabflow.queries.inputs import (
    LABEL,
    ROW_KEY,
    SERVED_MODEL,
    read_complete_prospects,
    read_labelled_rows,
    filter_train_split,
)
from tabflow.schema import FOLD, MAX_CATEGORIES, SPLIT
from tabflow.sources.models import read_input_tables
from tabflow.sources.tables import read_with_stored_schema, read_table, overwrite_table
from tabflow.sources.workspace import checkpoint, new_temp_path

_CUSTOMER_KEY = [CUSTOMER_SPEC.identifier]


def label_vocabulary(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the category codes shared by training and scoring, and save them as ``vocabulary`` under ``output``."""
    vocabulary_df = encoding.learn_vocabulary(
        read_complete_prospects(spark, folder), CUSTOMER_SPEC.categorical
    )
    return overwrite_table(
        vocabulary_df, output or new_temp_path(spark, "codes"), "vocabulary"
    )


def label_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the categorical features of complete customer records as integer codes."""
    encoded_df, _ = encoding.label_encode(
        read_complete_prospects(spark, folder), CUSTOMER_SPEC.categorical, _CUSTOMER_KEY
    )
    return encoded_df.select(
        *_CUSTOMER_KEY, *CUSTOMER_SPEC.present_in(encoded_df.columns).categorical
    )


def label_encode_any_table(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and label-encode the orders table, including its high-cardinality customer key."""
    column_mapping = {
        "o_custkey": "customer_code",
        "o_orderstatus": "status_code",
        "o_orderpriority": "priority_code",
    }
    orders_df = drop_incomplete(
        read_table(spark, folder, "orders").select("o_orderkey", *column_mapping),
        column_mapping,
    )
    encoded_df, _ = encoding.label_encode(
        orders_df, list(column_mapping), ["o_orderkey"]
    )
    return encoded_df.withColumnsRenamed(column_mapping)


def label_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the category codes in the prepared data to strings using the served model's vocabularies."""
    vocabularies = read_input_tables(spark, folder, [SERVED_MODEL])[
        SERVED_MODEL
    ].vocabularies
    encoded_df = read_table(spark, folder, "split_features").select(
        *ROW_KEY, *CUSTOMER_SPEC.categorical
    )
    return encoding.decode(encoded_df, vocabularies)


def standard_scale(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Standardise both splits' numeric features with a scaler fitted on the train split and saved to ``output``."""
    features_df = read_table(spark, folder, "split_features")
    preprocessor = fit_preprocessing(
        filter_train_split(features_df), numeric=CUSTOMER_SPEC.numeric
    )
    preprocessor.save(spark, output or new_temp_path(spark, "scaler"))
    return preprocessor.transform(features_df, ROW_KEY)


def one_hot(
    spark: SparkSession, folder: str, most_categories: int = MAX_CATEGORIES
) -> DataFrame:
    """One-hot encode both splits' categorical features, with one indicator per code seen in the train split."""
    features_df = read_table(spark, folder, "split_features")
    preprocessor = fit_preprocessing(
        filter_train_split(features_df),
        categorical=CUSTOMER_SPEC.categorical,
        most_categories=most_categories,
    )
    return preprocessor.transform(features_df, ROW_KEY)


def assemble_features(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    most_categories: int = MAX_CATEGORIES,
) -> DataFrame:
    """Build the design matrix: one array per row of scaled numeric, one-hot encoded and passthrough features.

    The preprocessor is fitted on the train split and saved to ``output`` along with the input column names.
    """
    features_df = read_with_stored_schema(spark, folder, "split_features")
    passthrough_columns = CUSTOMER_SPEC.undeclared(features_df.columns, ROW_KEY)
    preprocessor = fit_preprocessing(
        filter_train_split(features_df),
        CUSTOMER_SPEC.numeric,
        CUSTOMER_SPEC.categorical,
        passthrough_columns,
        most_categories,
    )
    preprocessor.save(spark, output or new_temp_path(spark, "preprocessing"))
    return preprocessor.assemble(features_df, ROW_KEY)


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Randomly split complete customer records 80/20 with exact sizes, stratified by label."""
    labels_df = read_complete_prospects(spark, folder).select(*_CUSTOMER_KEY, LABEL)
    return sampling.stratified_split(labels_df, _CUSTOMER_KEY, LABEL)


def split_class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Count buyers and non-buyers per split after cleaning and an 80/20 split."""
    return profiling.class_shares(stratified_split(spark, folder), LABEL, [SPLIT])


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the training rows to five stratified folds in file order."""
    return _load_train_folds(spark, folder, features=())


def fold_preprocessing(spark: SparkSession, folder: str) -> DataFrame:
    """Compute scaler statistics for each cross-validation fold, excluding its held-out rows."""
    expanded_df = preprocessing.expand_training_folds(
        _load_train_folds(spark, folder, CUSTOMER_SPEC.numeric),
        range(sampling.DEFAULT_NUM_FOLDS),
    )
    return preprocessing.compute_scaler_statistics(
        expanded_df, CUSTOMER_SPEC.numeric, [HELD_OUT]
    ).withColumnRenamed(HELD_OUT, FOLD)


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return each training row with the class weight that balances buyers and non-buyers."""
    return profiling.with_balancing_weight(
        filter_train_split(read_labelled_rows(spark, folder)).select("row_no", LABEL),
        LABEL,
    )


def input_example(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first labelled training row, which is saved with a model as its input example."""
    train_df = filter_train_split(read_labelled_rows(spark, folder)).select(
        "row_no", *CUSTOMER_SPEC.stored_features
    )
    return sampling.get_first_row(train_df, ["row_no"])


def _load_train_folds(
    spark: SparkSession, folder: str, features: Sequence[str]
) -> DataFrame:
    train_df = checkpoint(
        filter_train_split(read_labelled_rows(spark, folder)).select(
            "row_no", LABEL, *features
        )
    )
    return sampling.stratified_folds(train_df, ["row_no"], LABEL)
