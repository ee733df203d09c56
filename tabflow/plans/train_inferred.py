"""Training with schema inference: declared features may be missing, and undeclared numeric columns become inputs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tabflow.boosting.params import BoostingParams
from tabflow.boosting.trainer import Trainer
from tabflow.customers import CUSTOMER_SPEC
from tabflow.operators.pairing import join_labels
from tabflow.plans.prepare import prepare_lines, read_vocabularies
from tabflow.plans.train import fit_final_model
from tabflow.schema import SPLIT, TRAIN, FeatureSpec
from tabflow.sources import files
from tabflow.sources.training_folder import TrainingFolder
from tabflow.sources.uploads import read_uploads
from tabflow.sources.workspace import checkpoint, temporary_checkpoints


@temporary_checkpoints()
def train_on_csv(
    spark: SparkSession,
    source: str,
    home: str,
    model_name: str,
    params: BoostingParams,
    spec: FeatureSpec = CUSTOMER_SPEC,
    multiline: bool = False,
) -> TrainingFolder:
    """Prepare the files at ``source``, fit one model with balanced class weights, and publish it as ``model_name``.

    Writes the ``prepared`` outputs, including undeclared columns, and the model with its inputs and vocabularies
    to ``home``. The ``predictions`` report holds every prepared row, scored by the model reloaded from the store.

    Args:
        multiline: Whether quoted fields may span multiple lines.

    Raises:
        FileNotFoundError: ``source`` is missing or unreadable.
        UntrainableDataError: No file has the label column, or a class has too few complete records.
    """
    prepared_path = files.join(home, "prepared")
    training_folder = TrainingFolder(spark, home)
    lines = checkpoint(read_uploads(spark, source, multiline=multiline))
    split_data = prepare_lines(lines, prepared_path, spec, infer_columns=True).read()
    row_key = [SPLIT, *split_data.key]
    labelled_df = checkpoint(
        join_labels(split_data.features, split_data.labels, row_key, spec.label)
    )

    trainer = Trainer(
        labelled_df.filter(F.col(SPLIT) == TRAIN),
        spec,
        split_data.key,
        passed=spec.undeclared(labelled_df.columns, row_key),
    )
    balanced_params = replace(params, class_weight=trainer.sizes.imbalance_ratio)
    vocabularies = read_vocabularies(spark, prepared_path, spec.most_categories)
    training_folder.models.save(
        model_name, fit_final_model(trainer, balanced_params, vocabularies)
    )
    training_folder.write_report(
        model_name,
        "predictions",
        training_folder.models.load(model_name).transform(labelled_df),
    )
    return training_folder
