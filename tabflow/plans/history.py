"""Backfill the run log for past training runs, for which only the settings and scores were retained."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.operators.cleaning import drop_incomplete
from tabflow.operators.curves import evaluate
from tabflow.schema import SPLIT, TEST, TRAIN
from tabflow.sources.run_log import (
    PARAM,
    TAG,
    RunLog,
    columns_to_entries,
    evaluation_to_entries,
    only_warns,
)
from tabflow.sources.workspace import ScratchTable


@only_warns
def log_past_runs(runs: DataFrame, scores: DataFrame, label: str, log: RunLog) -> bool:
    """Log each run with the metrics computed from its ``scores``, and return whether logging succeeded.

    Dataset sizes count all of a run's score rows; metrics use only rows with both a label and a probability.
    """
    size_columns = {split: f"dataset_size_{split}" for split in (TRAIN, TEST)}
    dataset_sizes = scores.groupBy("run_id").agg(
        *(
            F.count_if(F.col(SPLIT) == split).alias(name)
            for split, name in size_columns.items()
        )
    )
    params = runs.join(dataset_sizes, "run_id", "left").select(
        "run_id",
        *(F.zeroifnull(name).alias(name) for name in size_columns.values()),
        F.round("class_weight", 4).alias("class_weight"),
        F.col("search_name").alias("search_method"),
        F.col("scoring").alias("scoring_metric"),
    )
    tags = runs.select("run_id", F.to_date("started_at").alias("training_date"))
    metadata_entries = [
        columns_to_entries(params, PARAM),
        columns_to_entries(tags, TAG),
    ]
    with ScratchTable(
        evaluate(drop_incomplete(scores, [label, "p1"]), label, ["run_id", SPLIT])
    ) as evaluation:
        return log.write(runs, [*metadata_entries, evaluation_to_entries(evaluation)])
