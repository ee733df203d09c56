"""Evaluation metrics after each boosting round."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.boosting.model import TreeModel
from tabflow.functions.decisions import DECISION_THRESHOLD
from tabflow.functions.records import align_record, named, record_of


def staged_metrics(
    df: DataFrame, model: TreeModel, label: str, group_col: str
) -> DataFrame:
    """Compute accuracy and log loss by ``group_col`` and number of ``trees``, on encoded rows with no missing values.

    Each batch is pre-aggregated to per-tree sums as it is scored, which avoids exploding to one row per input row and tree.
    """
    scorer = model.scorer()

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, labels, *inputs = batch.columns
            groups = groups.dictionary_encode(null_encoding="encode")
            group_ids = groups.indices.to_numpy().astype(np.intp)
            is_positive = labels.to_numpy() == 1
            correct_counts, losses = [], []
            for margins in scorer.stages(scorer.scaled(inputs)):
                is_predicted_positive = 1 / (1 + np.exp(-margins)) > DECISION_THRESHOLD
                loss = (
                    np.log1p(np.exp(-np.abs(margins)))
                    + np.maximum(margins, 0)
                    - margins * is_positive
                )
                correct_counts.append(
                    np.bincount(group_ids, is_predicted_positive == is_positive)
                )
                losses.append(np.bincount(group_ids, loss))
            stage_idx, group_idx = np.indices(
                np.shape(correct_counts), dtype=np.int32
            ).reshape(2, -1)
            sums = {
                "rows": np.bincount(group_ids)[group_idx],
                "hits": np.ravel(correct_counts),
                "loss": np.ravel(losses),
            }
            yield pa.record_batch(
                {
                    group_col: groups.dictionary.take(group_idx),
                    "trees": stage_idx + 1,
                    **sums,
                }
            )

    input_df = df.select(
        group_col,
        label,
        *named(align_record(record_of(df), model.preprocessing.columns)),
    )
    schema = f"{group_col} {df.schema[group_col].dataType.simpleString()}, trees int, rows bigint, hits double, loss double"
    metric_exprs = (
        "sum(rows) AS row_count",
        "sum(hits) / sum(rows) AS accuracy",
        "sum(loss) / sum(rows) AS log_loss",
    )
    return (
        input_df.mapInArrow(compute_partial_sums, schema)
        .groupBy(group_col, "trees")
        .agg(*map(F.expr, metric_exprs))
    )
