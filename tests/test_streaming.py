"""Tests that streaming results match batch results regardless of arrival order, batch size and restarts."""

import time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from tabflow.customers import CUSTOMER_SPEC
from tabflow.errors import ModelNotFoundError
from tabflow.plans.score import QUARANTINE
from tabflow.queries import jobs_sql, metrics_sql, streams_sql, uploads_sql
from tabflow.queries.inputs import load_form_and_served_model
from tabflow.sources.table_store import TableStore
from tabflow.sources.tables import table_path
from tabflow.streaming import ingest, monitors, scorer
from tabflow.streaming.runtime import TriggerConfig
from tests.helpers import (
    assert_tables_equal,
    nothing_left_behind,
    collect_sorted_rows,
    run_sql,
    corrupt_files,
    stop_at,
)
from tests.rough_tables import HEADER, build_csv_line, build_upload_rows


class StreamDirectories:
    """Source, output and checkpoint directories for a Parquet file stream."""

    def __init__(self, root: Path):
        self._folder = root / "source"
        self._folder.mkdir(parents=True)
        self.source = str(self._folder)
        self.output = str(root / "output")
        self.progress = str(root / "progress")

    def deliver(self, table: pa.Table) -> None:
        temp_path = self._folder / "_draft"
        pq.write_table(table, temp_path)
        temp_path.rename(self._folder / f"{time.time_ns()}.parquet")


def run_with_restarts(dirs, start_query, batches):
    """Stream three batches, restarting the query after each injected failure.

    Fail before the second batch commits and right after the third commits, then redeliver the third.
    """
    first, second, third = batches
    dirs.deliver(first)
    start_query().awaitTermination()
    for batch, fail_after_commit in ((second, False), (third, True)):
        dirs.deliver(batch)
        with stop_at(TableStore, "commit", fail_after_commit), pytest.raises(
            StreamingQueryException, match="Stop"
        ):
            start_query().awaitTermination()
        start_query().awaitTermination()
    dirs.deliver(third)
    final_query = start_query()
    final_query.awaitTermination()
    assert TableStore(SparkSession.active(), dirs.output).token == f"{final_query.id}#3"


def split_into_three_batches(folder, table_name):
    table = pq.read_table(table_path(folder, table_name))
    return [table.take(list(range(offset, table.num_rows, 3))) for offset in range(3)]


def assert_matches_sql(df, folder, statement):
    expected = run_sql(folder, statement)
    assert_tables_equal(df.select(*expected.column_names).toArrow(), expected)


def test_each_request_is_scored_or_quarantined_exactly_once(
    spark, rough_folder, tmp_path
):
    dirs = StreamDirectories(tmp_path)
    form_path = table_path(rough_folder, "form_fields")

    def start_query(model_name="v1"):
        paths = dirs.output, dirs.progress
        return scorer.start_scoring(
            spark, dirs.source, form_path, rough_folder, model_name, *paths
        )

    with pytest.raises(ModelNotFoundError):
        start_query("v9")
    run_with_restarts(
        dirs, start_query, split_into_three_batches(rough_folder, "score_requests")
    )
    assert_matches_sql(
        scorer.read_results(spark, dirs.output),
        rough_folder,
        streams_sql.ACCEPTED_VERDICTS,
    )
    rejected_sql = f"SELECT request_id, violations FROM ({jobs_sql.REQUEST_VERDICTS}) WHERE violations <> ''"
    assert_matches_sql(
        scorer.read_results(spark, dirs.output, QUARANTINE), rough_folder, rejected_sql
    )


@pytest.mark.parametrize(
    ("monitor", "source", "settings", "statement"),
    [
        (
            monitors.start_daily_verdicts,
            "score_requests",
            2,
            streams_sql.DAILY_VERDICTS,
        ),
        (
            monitors.start_violation_counts,
            "score_requests",
            1,
            streams_sql.VIOLATION_COUNTS,
        ),
        (
            monitors.start_latest_verdicts,
            "score_requests",
            2,
            streams_sql.LATEST_VERDICTS,
        ),
        (monitors.start_run_metrics, "run_scores", 0, metrics_sql.BINARY_METRICS),
    ],
    ids=["daily verdicts", "violation counts", "latest verdicts", "run metrics"],
)
def test_monitor_output_matches_batch_result(
    spark, rough_folder, tmp_path, monitor, source, settings, statement
):
    dirs = StreamDirectories(tmp_path)
    monitor_args = load_form_and_served_model(spark, rough_folder)[:settings]

    def start_query():
        return monitor(spark, dirs.source, *monitor_args, dirs.output, dirs.progress)

    run_with_restarts(dirs, start_query, split_into_three_batches(rough_folder, source))
    assert_matches_sql(
        monitors.read_current_table(spark, dirs.output), rough_folder, statement
    )


def test_backlog_can_be_processed_one_file_per_batch(spark, rough_folder, tmp_path):
    dirs = StreamDirectories(tmp_path)
    for batch in split_into_three_batches(rough_folder, "run_scores"):
        dirs.deliver(batch)
    paths = dirs.source, dirs.output, dirs.progress
    monitors.start_run_metrics(
        spark, *paths, TriggerConfig(files_per_batch=1)
    ).awaitTermination()
    assert TableStore(spark, dirs.output).revision == 3
    assert_matches_sql(
        monitors.read_current_table(spark, dirs.output),
        rough_folder,
        metrics_sql.BINARY_METRICS,
    )


def test_customer_table_is_independent_of_arrival_order(spark, rough_folder, tmp_path):
    dirs = StreamDirectories(tmp_path)
    lines = pq.read_table(table_path(rough_folder, "upload_lines"))
    file_version_ids = (
        lines.to_pandas().groupby(["file_name", "upload_id"]).ngroup().to_numpy()
    )

    def start_query():
        return ingest.start_ingest(spark, dirs.source, dirs.output, dirs.progress)

    run_with_restarts(
        dirs,
        start_query,
        [lines.filter(file_version_ids % 3 == batch_index) for batch_index in range(3)],
    )
    assert_matches_sql(
        ingest.read_customers(spark, dirs.output),
        rough_folder,
        streams_sql.CURRENT_CUSTOMERS,
    )
    assert_matches_sql(
        ingest.read_quarantine(spark, dirs.output),
        rough_folder,
        uploads_sql.CSV_QUARANTINE,
    )


def test_replacing_file_deletes_its_customers_or_reverts_to_older_records(
    spark, tmp_path
):
    dirs = StreamDirectories(tmp_path)

    def ingest_and_collect_customers(*files):
        dirs.deliver(pa.Table.from_pylist([row for rows in files for row in rows]))
        ingest.start_ingest(
            spark, dirs.source, dirs.output, dirs.progress
        ).awaitTermination()
        return collect_sorted_rows(
            ingest.read_customers(spark, dirs.output),
            "customer_id",
            "file_name",
            "age",
            "record_count",
        )

    older_upload = build_upload_rows(1, "a", [HEADER, build_csv_line(age="20")])
    newer_upload = build_upload_rows(
        2, "b", [HEADER, build_csv_line(age="21"), build_csv_line(customer_id="2")]
    )
    assert ingest_and_collect_customers(older_upload, newer_upload) == [
        (1, "b", 21, 2),
        (2, "b", 30, 1),
    ]
    assert ingest_and_collect_customers(build_upload_rows(3, "b", [HEADER])) == [
        (1, "a", 20, 1)
    ]


def test_merge_prunes_superseded_and_unaffected_partitions_and_releases_resources(
    spark, tmp_path
):
    def merge_upload(upload_id, file_name, lines):
        store = TableStore(spark, str(tmp_path))
        table = pa.Table.from_pylist(
            build_upload_rows(upload_id, file_name, [HEADER, *lines])
        )
        with nothing_left_behind(spark):
            ingest.merge_uploads(store, spark.createDataFrame(table), CUSTOMER_SPEC)
        store.commit()

    merge_upload(
        0,
        "all",
        [build_csv_line(customer_id=str(customer_id)) for customer_id in range(1, 41)],
    )
    for upload_id in range(1, 4):
        merge_upload(upload_id, "resent", [build_csv_line(age=str(20 + upload_id))])
    (affected_partition,) = {
        path.name for path in tmp_path.glob("records/*/upload_id=3/*")
    }
    corrupt_files(tmp_path.glob("records/*/upload_id=[12]/*/*.parquet"))
    corrupt_files(
        path
        for path in tmp_path.glob("records/*/upload_id=0/*/*.parquet")
        if path.parent.name != affected_partition
    )
    merge_upload(4, "resent", [build_csv_line(age="50")])
    customers = collect_sorted_rows(
        ingest.read_customers(spark, str(tmp_path)),
        "customer_id",
        "age",
        "record_count",
    )
    assert customers == [
        (1, 50, 2),
        *((customer_id, 30, 1) for customer_id in range(2, 41)),
    ]
