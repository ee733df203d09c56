"""Shared streaming utilities: file sources, deduplication and exactly-once sinks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabflow.session import default_settings
from tabflow.sources import files
from tabflow.sources.table_store import TableStore
from tabflow.sources.tables import SCHEMAS

# Duplicates can arrive arbitrarily late, so deduplication state cannot be expired by a watermark. RocksDB
# keeps that state on disk instead of on the heap. A provider already set on the session takes precedence.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Local property holding the query ID, which is stable across restarts from the same checkpoint.
_QUERY_ID_KEY = "sql.streaming.queryId"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a file stream.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch. Defaults to all available files.
        poll_seconds: Processing-time trigger interval. By default the query processes all available
            files and then stops, which suits scheduled jobs.
    """

    files_per_batch: int | None = None
    poll_seconds: float | None = None


AVAILABLE_NOW = TriggerConfig()


def read_parquet_stream(
    spark: SparkSession, source: str, table: str, trigger: TriggerConfig
) -> DataFrame:
    """Stream Parquet data from ``source``, a directory or a single file, using the schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if trigger.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger.files_per_batch)
    # By default Spark skips a file whose modification time is a week older than the newest it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if not files.is_file(
        spark, files.require_path(spark, source, f"the source of {table}")
    ):
        return reader.parquet(source)
    # The file source rejects a path to a single file, but accepts a glob that matches only that file.
    directory, separator, filename = source.rpartition("/")
    return reader.parquet(f"{directory}{separator}{{{filename}}}")


def deduplicate_stream(stream: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate ``stream`` on ``key_cols``, regardless of how late duplicates arrive.

    Streaming deduplication has no partial aggregation before its shuffle, so each Arrow batch is
    deduplicated first. Otherwise a heavily redelivered row would overload the task that handles its key.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                pa.array(
                    ~batch.select(key_cols)
                    .to_pandas(integer_object_nulls=True)
                    .duplicated()
                )
            )

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key_cols)
    )


def start_foreach_batch(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    trigger: TriggerConfig,
) -> StreamingQuery:
    """Start an update-mode query that passes each micro-batch to ``on_batch``, checkpointing to ``checkpoint_dir``."""
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", str(checkpoint_dir)
    )
    if trigger.poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{round(trigger.poll_seconds * 1000)} milliseconds"
        )
    # A query copies the session config when it starts, so these settings are only needed during start().
    with default_settings(stream.sparkSession, _STATE_STORE_CONFIG):
        return writer.foreachBatch(on_batch).start()


def start_exactly_once_sink(
    stream: DataFrame,
    write_batch: Callable[[TableStore, DataFrame], object],
    output: str,
    checkpoint_dir: str,
    trigger: TriggerConfig,
) -> StreamingQuery:
    """Start a query that applies ``write_batch`` to the tables at ``output`` exactly once per micro-batch.

    On restart, Spark replays the last micro-batch unless it was checkpointed as complete. The store
    records the last batch it committed, so a replay is detected and not written again.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        store, token = (
            TableStore(spark, output),
            f"{spark.sparkContext.getLocalProperty(_QUERY_ID_KEY)}#{batch_id}",
        )
        if store.token == token:
            # The batch must still be evaluated for the query's state store to advance.
            batch_df.write.format("noop").mode("append").save()
            return
        write_batch(store, batch_df)
        store.commit(token)

    return start_foreach_batch(stream, on_batch, checkpoint_dir, trigger)


def start_upsert_sink(
    aggregated_df: DataFrame,
    table: str,
    key_cols: Sequence[str],
    output: str,
    checkpoint_dir: str,
    trigger: TriggerConfig,
) -> StreamingQuery:
    """Start a query that upserts the updated rows of a streaming aggregation into ``table``."""
    return start_exactly_once_sink(
        aggregated_df,
        lambda store, batch_df: store.upsert(table, batch_df, key_cols),
        output,
        checkpoint_dir,
        trigger,
    )
