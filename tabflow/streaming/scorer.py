"""Exactly-once scoring of streaming requests, using a pinned model or the currently deployed one."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabflow.operators.scoring import REQUEST_KEY
from tabflow.plans.score import OUTCOME, RESULTS, SCORED, RequestScorer
from tabflow.sources.models import ModelStore, load_model
from tabflow.sources.table_store import TableStore
from tabflow.streaming.runtime import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_parquet_stream,
    start_exactly_once_sink,
    deduplicate_stream,
)

logger = logging.getLogger(__name__)


def start_scoring(
    spark: SparkSession,
    source: str,
    form_fields: str,
    models_path: str,
    model_name: str | None,
    output: str,
    checkpoint_dir: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a query that writes a prediction or validation errors to ``output`` for each new request in ``source``.

    Args:
        models_path: Path to a model store, or to a data directory containing the two model tables.
        model_name: The model to use. If ``None``, the scorer tracks the store's deployed model and
            switches between micro-batches. Either way a model is loaded once, and every result records its name.

    Raises:
        ModelNotFoundError: The model cannot be loaded. Raised before the query starts.
    """
    scorer = RequestScorer.load(spark, form_fields, models_path, model_name)

    def score_batch(store: TableStore, batch_df: DataFrame) -> None:
        nonlocal scorer
        if (
            model_name is None
            and ModelStore(spark, models_path).in_service() != scorer.model_name
        ):
            scorer = RequestScorer(scorer.form, *load_model(spark, models_path))
            logger.info("switched to model %s", scorer.model_name)
        store.append(RESULTS, scorer.results(batch_df, has_copies=False))

    requests = deduplicate_stream(
        scorer.screened(read_parquet_stream(spark, source, "score_requests", trigger)),
        [REQUEST_KEY],
    )
    return start_exactly_once_sink(
        requests, score_batch, output, checkpoint_dir, trigger
    )


def read_results(spark: SparkSession, output: str, outcome: str = SCORED) -> DataFrame:
    """Read the committed results at ``output`` with the given outcome, ``scored`` or ``quarantine``."""
    return TableStore(spark, output).read(RESULTS).filter(F.col(OUTCOME) == outcome)
