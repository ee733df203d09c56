"""Queries that clean and profile the customer table and the prepared splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.boosting.bins import MAX_BINS
from tabflow.customers import CUSTOMER_SPEC
from tabflow.operators import cleaning, forms, pairing, profiling
from tabflow.queries.inputs import (
    LABEL,
    ROW_KEY,
    read_complete_prospects,
    load_scoring_form,
    filter_train_split,
)
from tabflow.schema import SPLIT
from tabflow.sources.splits import read_split_tables
from tabflow.sources.tables import read_with_stored_schema, read_table


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the leftover index column from the customer table, then drop rows with missing values."""
    return read_complete_prospects(spark, folder)


def missing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing values per column of the customer table, omitting columns with none."""
    return profiling.missing_counts(
        read_table(spark, folder, "prospects"), CUSTOMER_SPEC.required
    )


def missing_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows and buyers lost per missing-value pattern when incomplete rows are dropped."""
    return profiling.missing_patterns(
        read_table(spark, folder, "prospects"), CUSTOMER_SPEC.required, LABEL
    )


def category_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cardinality of each categorical feature before and after cleaning."""
    return profiling.category_cardinality(
        read_table(spark, folder, "prospects"), CUSTOMER_SPEC
    )


def approx_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each customer column's distinct count to distinguish identifiers from categorical features."""
    return profiling.approximate_cardinality(read_table(spark, folder, "prospects"))


def segment_class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the purchase rate and class imbalance per categorical feature value over complete customer rows."""
    return profiling.segment_class_balance(
        read_complete_prospects(spark, folder), CUSTOMER_SPEC
    )


def prospect_domain_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Validate customer values against the form's field domains to find training values the form cannot represent."""
    return forms.audit_feature_domains(
        read_table(spark, folder, "prospects"), load_scoring_form(spark, folder)
    )


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows, columns and features of each type in the train and test feature files."""
    return profiling.table_shape(
        read_with_stored_schema(spark, folder, "split_features"), CUSTOMER_SPEC, [SPLIT]
    )


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Report each split's shape, class proportions and imbalance ratio before training."""
    features = read_with_stored_schema(spark, folder, "split_features")
    labels = read_table(spark, folder, "split_labels")
    return profiling.class_distribution(
        pairing.join_labels(features, labels, ROW_KEY, LABEL), CUSTOMER_SPEC, [SPLIT]
    )


def attach_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Join the separately stored features and labels one-to-one, logging any unmatched rows."""
    splits = read_split_tables(spark, folder)
    labelled_df = pairing.join_labels(splits.features, splits.labels, ROW_KEY, LABEL)
    pairing.report_unmatched_rows(splits.features, splits.labels, labelled_df)
    return labelled_df.select(*ROW_KEY, *CUSTOMER_SPEC.required)


def label_pairing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find mismatches between the feature and label files, such as those caused by an interrupted upload."""
    splits = read_split_tables(spark, folder)
    return pairing.find_label_mismatches(splits.features, splits.labels, ROW_KEY, LABEL)


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    """Select the customer features without the label: numeric, then categorical, then undeclared columns."""
    features, _ = cleaning.separate_label(
        read_table(spark, folder, "prospects"), [CUSTOMER_SPEC.identifier], LABEL
    )
    return cleaning.select_features(features, CUSTOMER_SPEC, [CUSTOMER_SPEC.identifier])


def approx_feature_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the edges of 256 equal-frequency bins for each numeric feature in the train split."""
    train_df = filter_train_split(read_table(spark, folder, "split_features"))
    edges = profiling.approximate_quantiles(
        train_df, CUSTOMER_SPEC.numeric, [i / MAX_BINS for i in range(1, MAX_BINS)]
    )
    return edges.withColumn("share_no", F.col("share_no") + 1).toDF(
        "feature", "edge_no", "row_count", "edge"
    )
