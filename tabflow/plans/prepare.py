"""Data preparation: convert a dataset's CSV files into cleaned, encoded, stratified train and test files."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.customers import CUSTOMER_SPEC
from tabflow.errors import UntrainableDataError
from tabflow.operators.cleaning import separate_label
from tabflow.operators.csv_columns import infer_inputs
from tabflow.operators.csv_lines import (
    LINE_KEY,
    select_bad_lines,
    select_complete_records,
    get_latest_headers,
    parse_lines,
)
from tabflow.operators.encoding import (
    VOCABULARY_SCHEMA,
    encode,
    learn_vocabulary,
    collect_vocabularies,
)
from tabflow.operators.frames import run_concurrently
from tabflow.operators.sampling import DEFAULT_TEST_FRACTION, stratified_split
from tabflow.schema import DEFAULT_SEED, FOLD, MAX_CATEGORIES, SPLIT, FeatureSpec
from tabflow.sources import files
from tabflow.sources.datasets import Dataset
from tabflow.sources.splits import SplitFolder, Splits
from tabflow.sources.tables import overwrite_table
from tabflow.sources.workspace import ScratchTable, temporary_checkpoints

logger = logging.getLogger(__name__)

QUARANTINE = "quarantine"
UNLABELLED_FILES = "unlabelled_files"
VOCABULARY = "vocabulary"
# Columns that preparation, training and scoring add alongside the features.
_ADDED_COLUMNS = (
    *LINE_KEY,
    "upload_id",
    "status",
    "bad_columns",
    "line_text",
    SPLIT,
    FOLD,
    "p1",
    "prediction",
)


def prepare_dataset(
    spark: SparkSession,
    dataset_path: str,
    output: str,
    spec: FeatureSpec = CUSTOMER_SPEC,
    test_share: float = DEFAULT_TEST_FRACTION,
    seed: int = DEFAULT_SEED,
    infer_columns: bool = False,
) -> SplitFolder:
    """Run ``prepare_lines`` on the dataset's current files; raise ``FileNotFoundError`` if it does not exist."""
    dataset = Dataset(spark, dataset_path)
    provenance = _build_provenance(dataset, spec, test_share, seed, infer_columns)
    return prepare_lines(
        dataset.lines(), output, spec, test_share, seed, infer_columns, provenance
    )


@temporary_checkpoints()
def prepare_lines(
    lines: DataFrame,
    output: str,
    spec: FeatureSpec = CUSTOMER_SPEC,
    test_share: float = DEFAULT_TEST_FRACTION,
    seed: int = DEFAULT_SEED,
    infer_columns: bool = False,
    notes: Mapping[str, object] | None = None,
) -> SplitFolder:
    """Parse the latest version of each file in ``lines``, drop incomplete records, encode, split and write.

    Writes the four CSV outputs to ``output``, along with the Parquet tables ``vocabulary``, ``quarantine``
    (malformed lines) and ``unlabelled_files``. Rows are dropped before encoding, so a value seen only in
    incomplete rows gets no code. While the vocabulary and the four outputs are being overwritten, readers
    see no outputs at all rather than a mix of two runs.

    Args:
        infer_columns: Whether to infer the schema from the files. If set, declared features missing from every file
            are skipped, undeclared numeric columns become inputs, and the identifier is kept but is not an input.

    Raises:
        UntrainableDataError: No file has the label column, or a class has only one complete record.
    """
    spark = lines.sparkSession
    headers = get_latest_headers(lines)
    split_folder = SplitFolder(spark, output)
    _validate_label_column(headers, spec.label, output)
    spec, inferred_columns = (
        infer_inputs(lines, headers, spec, _ADDED_COLUMNS)
        if infer_columns
        else (spec, {})
    )
    id_columns = [spec.identifier] if infer_columns and spec.identifier else []
    with ScratchTable(parse_lines(lines, spec, headers, inferred_columns)) as parsed_df:
        complete_df = select_complete_records(
            parsed_df, [*spec.required, *inferred_columns], id_columns
        )
        _, split_df, vocabulary_df = run_concurrently(
            spark,
            lambda: overwrite_table(select_bad_lines(parsed_df), output, QUARANTINE),
            lambda: stratified_split(
                complete_df, LINE_KEY, spec.label, test_share, seed
            ),
            lambda: learn_vocabulary(complete_df, spec.categorical),
        )
        split_folder.withdraw()
        encoded_df = encode(
            split_df,
            overwrite_table(vocabulary_df, output, VOCABULARY),
            spec.categorical,
            LINE_KEY,
        )
        features, labels = separate_label(encoded_df, [*LINE_KEY, SPLIT], spec.label)
        if failed_outputs := split_folder.publish(
            Splits(features, labels, LINE_KEY), notes
        ):
            raise OSError(f"could not write {failed_outputs} to {output}")
    return split_folder


def is_prepared(
    spark: SparkSession,
    dataset_path: str,
    output: str,
    spec: FeatureSpec = CUSTOMER_SPEC,
) -> bool:
    """Return whether ``output`` is up to date with the dataset's revision, ``spec`` and the default settings."""
    expected = _build_provenance(
        Dataset(spark, dataset_path),
        spec,
        DEFAULT_TEST_FRACTION,
        DEFAULT_SEED,
        infer_columns=False,
    )
    return SplitFolder(spark, output).notes() == expected


def read_vocabularies(
    spark: SparkSession, output: str, max_categories: int = MAX_CATEGORIES
) -> dict[str, list[str]]:
    """Read the category vocabularies from a prepared data folder; return an empty dict if it has none."""
    path = files.join(output, VOCABULARY)
    if not files.exists(spark, path):
        return {}
    return collect_vocabularies(
        spark.read.schema(VOCABULARY_SCHEMA).parquet(path), max_categories
    )


def _build_provenance(
    dataset: Dataset,
    spec: FeatureSpec,
    test_share: float,
    seed: int,
    infer_columns: bool,
) -> dict:
    settings = {
        "spec": repr(spec),
        "split": [test_share, seed],
        "infer_columns": infer_columns,
    }
    return {"dataset": dataset.path, "revision": dataset.revision, **settings}


def _validate_label_column(headers: DataFrame, label_col: str, output: str) -> None:
    """Report files that are missing the label column, and raise if no file has it."""
    has_label = F.array_contains("header", label_col)
    (labelled_count, unlabelled_count), _ = run_concurrently(
        headers.sparkSession,
        headers.agg(F.count_if(has_label), F.count_if(~has_label)).first,
        lambda: overwrite_table(headers.filter(~has_label), output, UNLABELLED_FILES),
    )
    if not labelled_count:
        raise UntrainableDataError(
            f"none of the {unlabelled_count} files has the label column {label_col!r}"
        )
    if unlabelled_count:
        logger.warning(
            "%d files lack the column %r; see %s",
            unlabelled_count,
            label_col,
            files.join(output, UNLABELLED_FILES),
        )
