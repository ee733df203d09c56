"""Tests for running each pipeline stage through the CLI."""

import pytest

from tabflow.cli import main
from tabflow.sources.tables import table_path
from tabflow.streaming.ingest import read_customers
from tabflow.streaming.scorer import read_results
from tests.helpers import collect_sorted_rows


def test_stages_run_separately_and_streaming_scores_match_batch(
    spark, small_folder, tmp_path
):
    uploads_path, grids_path, requests_path, form_path = (
        table_path(small_folder, name)
        for name in ("upload_lines", "search_grids", "score_requests", "form_fields")
    )
    base_dir = str(tmp_path)
    models_dir = f"{tmp_path}/models"
    main(["register", uploads_path, f"{base_dir}/datasets", "customers"])
    main(["prepare", f"{base_dir}/datasets/customers", f"{base_dir}/prepared"])
    main(
        [
            "train",
            f"{base_dir}/prepared",
            grids_path,
            base_dir,
            "--goal=recall",
            "--model=first",
            "--candidates=2",
            "--trees=10",
        ]
    )
    main(["promote", models_dir, "first"])
    main(["score", requests_path, form_path, models_dir, f"{base_dir}/batch"])
    main(
        [
            "score-stream",
            requests_path,
            form_path,
            models_dir,
            f"{base_dir}/stream",
            f"{base_dir}/progress",
        ]
    )

    batch_scores = collect_sorted_rows(
        spark.read.parquet(f"{base_dir}/batch/results/outcome=scored"),
        "request_id",
        "model_name",
        "p1",
    )
    assert {name for _, name, _ in batch_scores} == {"first"}
    assert (
        collect_sorted_rows(
            read_results(spark, f"{base_dir}/stream"), "request_id", "model_name", "p1"
        )
        == batch_scores
    )


def test_ingest_stores_customer_features(spark, small_folder, tmp_path):
    main(
        [
            "ingest",
            table_path(small_folder, "upload_lines"),
            f"{tmp_path}/customers",
            f"{tmp_path}/progress",
        ]
    )
    assert (
        not read_customers(spark, f"{tmp_path}/customers")
        .filter("age > 0 AND gender = 'Female'")
        .isEmpty()
    )


def test_missing_path_arguments_exit_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["prepare"])
    assert "dataset, output" in capsys.readouterr().err
