"""End-to-end tests for the batch jobs, including interrupted runs and invalid input."""

import math
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tabflow import cli
from tabflow.errors import ModelNotFoundError, UntrainableDataError
from tabflow.operators.sampling import allocate_train_counts
from tabflow.plans.prepare import prepare_dataset, read_vocabularies
from tabflow.plans.register import register_uploads
from tabflow.plans.score import score_submitted_forms
from tabflow.plans.train import train_model
from tabflow.queries import jobs, jobs_sql
from tabflow.sources.splits import SplitFolder
from tabflow.sources.tables import table_path
from tests.helpers import (
    Stop,
    assert_tables_equal,
    collect_sorted_rows,
    run_sql,
    stop_at,
)
from tests.rough_tables import HEADER, build_csv_line, build_upload_rows


def register_dataset(spark, tmp_path, upload_id, **files):
    source = tmp_path / f"upload-{upload_id}"
    source.mkdir()
    for name, lines in files.items():
        (source / f"{name}.csv").write_text("\n".join(lines))
    return register_uploads(
        spark, str(source), str(tmp_path), "customers", upload_id
    ).path


def test_prepare_encodes_complete_records_with_exact_stratified_split(
    spark, any_folder
):
    prepared_table = jobs.prepare_job(spark, any_folder).toArrow()
    assert_tables_equal(
        prepared_table.drop_columns("split"),
        run_sql(any_folder, jobs_sql.ENCODED_RECORDS),
    )
    prepared_pdf = prepared_table.to_pandas()
    train_counts = Counter(
        prepared_pdf.loc[prepared_pdf["split"] == "train", "prod_taken"]
    )
    assert train_counts == allocate_train_counts(
        Counter(prepared_pdf["prod_taken"]), 0.2
    )
    assert (prepared_pdf["split"] == "test").sum() == math.ceil(len(prepared_pdf) / 5)


def test_prepare_preserves_file_names_with_special_characters(spark, tmp_path):
    names = ["", "x\ny.csv", "\r", ' "a", b ', "%0A", "%null"]
    upload_rows = [
        row
        for name in names
        for row in build_upload_rows(
            1, name, [HEADER, build_csv_line(), build_csv_line(prod_taken="1")]
        )
    ]
    pq.write_table(pa.Table.from_pylist(upload_rows), tmp_path / "upload_lines.parquet")
    assert collect_sorted_rows(
        jobs.prepare_job(spark, str(tmp_path)), "file_name"
    ) == sorted((name,) for name in names * 2)


def test_prepare_rerun_after_interruption_produces_consistent_output(spark, tmp_path):
    output_dir = str(tmp_path / "prepared")
    balanced_lines = [HEADER, *[build_csv_line(), build_csv_line(prod_taken="1")] * 5]
    prepare_dataset(
        spark, register_dataset(spark, tmp_path, 1, a=balanced_lines), output_dir
    )

    new_lines = [
        HEADER,
        build_csv_line(gender="Female"),
        build_csv_line(gender="Only with a gap", age="NA"),
        build_csv_line(age="x"),
    ]
    dataset_path = register_dataset(
        spark, tmp_path, 2, b=new_lines, unlabelled=["age", "30"]
    )
    with stop_at(SplitFolder, "publish"), pytest.raises(Stop):
        prepare_dataset(spark, dataset_path, output_dir)
    with pytest.raises(FileNotFoundError):
        SplitFolder(spark, output_dir).read()

    features_df = prepare_dataset(spark, dataset_path, output_dir).read().features
    assert collect_sorted_rows(features_df, "file_name", "gender") == [
        ("a.csv", 1)
    ] * 10 + [("b.csv", 0)]
    assert read_vocabularies(spark, output_dir)["gender"] == ["Female", "Male"]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/quarantine"), "file_name", "line_no"
    ) == [("b.csv", 4)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/unlabelled_files"), "file_name"
    ) == [("unlabelled.csv",)]


@pytest.mark.parametrize(
    ("lines", "message"),
    [
        (["age", "30"], "label column"),
        (
            [HEADER, *[build_csv_line()] * 9, build_csv_line(prod_taken="1")],
            "single row",
        ),
    ],
)
def test_untrainable_uploads_raise_descriptive_error(spark, tmp_path, lines, message):
    with pytest.raises(UntrainableDataError, match=message):
        prepare_dataset(
            spark,
            register_dataset(spark, tmp_path, 1, a=lines),
            str(tmp_path / "prepared"),
        )


def test_training_raises_on_missing_inputs(spark, small_folder, tmp_path):
    with pytest.raises(FileNotFoundError, match="train_features"):
        train_model(
            spark,
            str(tmp_path),
            table_path(small_folder, "search_grids"),
            str(tmp_path / "out"),
        )


def test_scoring_writes_nothing_for_missing_model_and_overwrites_previous_run(
    spark, small_folder, tmp_path, capsys
):
    input_paths = (
        table_path(small_folder, "score_requests"),
        table_path(small_folder, "form_fields"),
        small_folder,
    )
    with pytest.raises(ModelNotFoundError, match="v9"):
        score_submitted_forms(spark, *input_paths, "v9", str(tmp_path))
    assert not list(tmp_path.iterdir())

    row_count = score_submitted_forms(spark, *input_paths, "v1", str(tmp_path)).count()
    cli.main(["score", *input_paths, str(tmp_path), "--model", "v0"])
    assert "follow_up" in capsys.readouterr().out
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/results"), "model_name")
        == [("v0",)] * row_count
    )
    quarantined_rows = spark.read.parquet(
        f"{tmp_path}/results/outcome=quarantine"
    ).collect()
    assert quarantined_rows
    assert all(
        row.violations and str(row.request_id) in row.submitted and row.p1 is None
        for row in quarantined_rows
    )
    assert any('"remarks"' in row.submitted for row in quarantined_rows)
