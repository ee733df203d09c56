"""Tests for the histogram-based gradient boosting trainer."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tabflow.boosting.trainer import FitConfig, Trainer
from tabflow.boosting.trees import BatchRouter, Tree
from tabflow.errors import ClassBalanceError
from tabflow.sources.workspace import get_shared_folder
from tests.brute_force import TOY_SPEC, make_toy_data

ROWS = make_toy_data(240)


def to_spark_df(spark, pdf, num_partitions=3):
    return spark.createDataFrame(pa.table(pdf.reset_index(drop=True))).repartition(
        num_partitions
    )


def predict_probabilities(model, df):
    return model.transform(df).toPandas().sort_values("id")["p1"].to_numpy()


def fit_all(trainer, param_sets):
    batches = trainer.fit_in_batches(map(FitConfig, param_sets))
    models = {
        config.params: model for batch in batches for config, model in batch.items()
    }
    return [models[params] for params in param_sets]


def get_leaf_values(model):
    return [tree.values for tree in model.trees]


@pytest.fixture(scope="module")
def trainer(spark):
    return Trainer(to_spark_df(spark, ROWS), TOY_SPEC, ["id"])


def test_invalid_training_data_is_rejected(trainer):
    with pytest.raises(ClassBalanceError, match="both classes"):
        Trainer(trainer.train.where("y = 0"), TOY_SPEC, ["id"])
    with pytest.raises(TypeError, match="colour"):
        Trainer(trainer.train.withColumn("colour", F.lit("red")), TOY_SPEC, ["id"])
    with pytest.raises(ValueError, match="have a gap"):
        Trainer(
            trainer.train.withColumn("price", F.when(F.col("id") > 9, F.col("price"))),
            TOY_SPEC,
            ["id"],
        )


def test_router_supports_more_than_256_leaves():
    depth = 9

    def get_midpoint(node):
        width = 1 << (depth - node.bit_length() + 1)
        return node * width - (1 << depth) + width // 2

    tree = Tree(
        {node: (0, False, get_midpoint(node)) for node in range(1, 1 << depth)},
        tuple(range(1 << depth)),
    )
    assert BatchRouter([np.arange(1 << depth)]).values(tree).tolist() == list(
        range(1 << depth)
    )
