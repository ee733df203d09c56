"""Streaming jobs that maintain running aggregates and latest values over requests and scores.

Each job is a streaming aggregation whose updated rows are upserted into one table at ``output``.
There is no watermark, so late-arriving rows still update the aggregate they belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabflow.boosting.model import TreeModel
from tabflow.customers import CUSTOMER_SPEC
from tabflow.functions.decisions import is_predicted_positive, predicted_class
from tabflow.operators.cleaning import drop_incomplete
from tabflow.operators.evaluation import binary_metrics
from tabflow.operators.forms import (
    Form,
    field_validation_errors,
    filter_invalid_requests,
)
from tabflow.operators.scoring import (
    REQUEST_KEY,
    validate_and_score_requests,
    score_requests,
)
from tabflow.schema import SPLIT
from tabflow.sources.table_store import TableStore
from tabflow.streaming.runtime import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_parquet_stream,
    deduplicate_stream,
    start_upsert_sink,
)

_TABLE_NAME = "current"
_REQUEST_TIME = "coalesce(requested_at, received_at)"


def start_daily_verdicts(
    spark: SparkSession,
    source: str,
    form: Form,
    model: TreeModel,
    output: str,
    progress: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Aggregate total, rejected and predicted-positive counts and mean probability per day and channel."""
    requests = validate_and_score_requests(
        read_parquet_stream(spark, source, "score_requests", pace), form, model
    )
    scores_df = requests.selectExpr(
        REQUEST_KEY, f"date({_REQUEST_TIME}) AS request_day", "channel", "p1"
    )
    key_cols = ["request_day", "channel"]
    totals_df = (
        deduplicate_stream(scores_df, [REQUEST_KEY])
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("request_count"),
            F.count_if(F.isnull("p1")).alias("refused_count"),
            F.count_if(is_predicted_positive(F.col("p1"))).alias("likely_count"),
            F.avg("p1").alias("mean_p1"),
        )
    )
    return start_upsert_sink(totals_df, _TABLE_NAME, key_cols, output, progress, pace)


def start_violation_counts(
    spark: SparkSession,
    source: str,
    form: Form,
    output: str,
    progress: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Count requests per channel, field and validation error. Only invalid requests enter the state store."""
    requests = filter_invalid_requests(
        read_parquet_stream(spark, source, "score_requests", pace), form
    )
    errors_df = requests.select(
        REQUEST_KEY,
        "channel",
        "received_at",
        field_validation_errors(requests, form).alias("problems"),
    )
    key_cols = ["channel", "field_name", "problem"]
    counts_df = (
        deduplicate_stream(errors_df, [REQUEST_KEY])
        .select("channel", "received_at", F.inline("problems"))
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("request_count"),
            F.max(F.to_date("received_at")).alias("last_day"),
        )
    )
    return start_upsert_sink(counts_df, _TABLE_NAME, key_cols, output, progress, pace)


def start_latest_verdicts(
    spark: SparkSession,
    source: str,
    form: Form,
    model: TreeModel,
    output: str,
    progress: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain the prediction for each customer's latest valid request.

    ``max`` is unaffected by duplicates and is partially aggregated before the shuffle, so the state
    is one row per customer and a hot key, such as an account shared by many buyers, causes no skew.
    """
    requests = read_parquet_stream(spark, source, "score_requests", pace).dropna(
        subset="customer_id"
    )
    timestamped_df = requests.withColumn("moment", F.expr(_REQUEST_TIME))
    scored_df = score_requests(
        timestamped_df, form, model, keep=["customer_id", "moment", REQUEST_KEY]
    )
    latest_df = scored_df.groupBy("customer_id").agg(
        F.max(F.struct("moment", REQUEST_KEY, "p1")).alias("latest")
    )
    prediction = predicted_class(F.col("latest.p1")).alias("prediction")
    predictions_df = latest_df.select(
        "customer_id", f"latest.{REQUEST_KEY}", "latest.p1", prediction
    )
    return start_upsert_sink(
        predictions_df, _TABLE_NAME, ["customer_id"], output, progress, pace
    )


def start_run_metrics(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain the confusion matrix and derived rates per training run and split as scores arrive."""
    valid_df = drop_incomplete(
        read_parquet_stream(spark, source, "run_scores", pace),
        [CUSTOMER_SPEC.label, "p1"],
    )
    key_cols = ["run_id", SPLIT]
    metrics_df = binary_metrics(
        deduplicate_stream(valid_df, ["run_id", "customer_id"]),
        CUSTOMER_SPEC.label,
        key_cols,
    )
    return start_upsert_sink(metrics_df, _TABLE_NAME, key_cols, output, progress, pace)


def read_current_table(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest committed version of a monitoring job's table at ``output``."""
    return TableStore(spark, output).read(_TABLE_NAME)
