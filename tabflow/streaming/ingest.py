"""Incrementally maintain a table with one row per customer as CSV files are added or replaced.

All records are retained alongside the customer table, because a customer whose file is replaced falls back
to a record from another file. Each batch upserts only the customers whose records it adds or removes.

Records are partitioned by upload and by a hash bucket of the customer ID. A batch reads the uploads whose
files it replaces, plus the affected buckets of the current uploads. Compaction drops superseded records.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabflow.customers import CUSTOMER_SPEC
from tabflow.operators.csv_lines import (
    FILE_VERSION_KEY,
    LINE_KEY,
    select_bad_lines,
    get_latest_headers,
    parse_lines,
    select_records,
)
from tabflow.operators.frames import collect_small, run_concurrently
from tabflow.operators.joins import lookup_join
from tabflow.schema import FeatureSpec
from tabflow.sources.datasets import (
    get_current_versions,
    in_current_files,
    filter_by_versions,
    record_versions,
)
from tabflow.sources.table_store import TableStore
from tabflow.sources.workspace import ScratchTable, temporary_checkpoints
from tabflow.streaming.runtime import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_parquet_stream,
    start_exactly_once_sink,
)

_CUSTOMERS = "customers"
_RECORDS = "records"
_QUARANTINE = "quarantine"
_DEDUP_ORDER_COLUMNS = ("upload_id", "file_name", "line_no")
_BUCKET, _BUCKETS = "customer_bucket", 8


def start_ingest(
    spark: SparkSession,
    source: str,
    output_dir: str,
    checkpoint_dir: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
    spec: FeatureSpec = CUSTOMER_SPEC,
) -> StreamingQuery:
    """Start a query that merges the uploads in ``source``. An uploaded file must not span multiple Parquet files."""
    if spec.identifier is None:
        raise ValueError(
            "a table with one row per customer needs a spec with an identifier"
        )
    lines = read_parquet_stream(spark, source, "upload_lines", trigger)
    return start_exactly_once_sink(
        lines, partial(merge_uploads, spec=spec), output_dir, checkpoint_dir, trigger
    )


@temporary_checkpoints()
def merge_uploads(store: TableStore, lines: DataFrame, spec: FeatureSpec) -> None:
    """Merge the complete files in ``lines`` into ``store``. Already ingested or outdated versions are ignored."""
    previous_versions_df = get_current_versions(store) if store.has(_RECORDS) else None
    new_versions_df = record_versions(store, lines)
    headers_df = get_latest_headers(lines).join(
        new_versions_df, FILE_VERSION_KEY, "left_semi"
    )
    key = [spec.identifier]
    filter_current = partial(in_current_files, store)
    with ScratchTable(parse_lines(lines, spec, headers_df)) as parsed_df:
        records_df = (
            select_records(parsed_df)
            .dropna(subset=key)
            .withColumn(_BUCKET, F.pmod(F.hash(*key), _BUCKETS))
        )
        partition_cols = ["upload_id", _BUCKET]
        added_df, _ = run_concurrently(
            lines.sparkSession,
            lambda: store.append(
                _RECORDS,
                records_df.hint("rebalance", *partition_cols),
                partition_cols,
                filter_current,
            ),
            lambda: store.append(
                _QUARANTINE, select_bad_lines(parsed_df), live=filter_current
            ),
        )
    if previous_versions_df is None:
        store.upsert(_CUSTOMERS, _get_latest_records(added_df, spec), key)
        return
    superseded_df = filter_by_versions(
        store.read(_RECORDS),
        previous_versions_df.join(new_versions_df, "file_name", "left_semi"),
    )
    with ScratchTable(
        added_df.select(*key, _BUCKET)
        .union(superseded_df.select(*key, _BUCKET))
        .distinct()
    ) as affected_keys_df:
        buckets = [
            row[_BUCKET]
            for row in collect_small(
                affected_keys_df.select(_BUCKET).distinct(), _BUCKETS, "the buckets"
            )
        ]
        candidates_df = filter_current(
            store.read(_RECORDS).filter(F.col(_BUCKET).isin(buckets))
        )
        latest_df = _get_latest_records(
            lookup_join(
                candidates_df, affected_keys_df.select(*key), key, LINE_KEY, "left_semi"
            ),
            spec,
        )
        # A customer with no remaining records gets a tombstone (null record_count) that masks the stored row.
        store.upsert(
            _CUSTOMERS, affected_keys_df.select(*key).join(latest_df, key, "left"), key
        )


def read_customers(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each customer's latest record, with its source location, label, features and ``record_count``."""
    return TableStore(spark, output_dir).read(_CUSTOMERS).dropna(subset="record_count")


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the quarantined lines from the current file versions."""
    store = TableStore(spark, output_dir)
    return in_current_files(store, store.read(_QUARANTINE))


def _get_latest_records(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Deduplicate to the latest record per customer, ordered by upload ID, then file name, then line number."""
    latest_record = F.max(F.struct(*_DEDUP_ORDER_COLUMNS, *spec.required)).alias(
        "winner"
    )
    aggregated_df = df.groupBy(spec.identifier).agg(
        latest_record, F.count("*").alias("record_count")
    )
    return aggregated_df.select(spec.identifier, "winner.*", "record_count")
