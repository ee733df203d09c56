"""Tests for persistence and failure recovery of uploads, datasets, split files, models and the run log."""

import csv
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tabflow.errors import ModelNotFoundError
from tabflow.operators import csv_columns, csv_lines, joins
from tabflow.plans.history import log_past_runs
from tabflow.plans.prepare import prepare_dataset
from tabflow.plans.register import register_uploads
from tabflow.queries import uploads
from tabflow.queries.inputs import load_served_model
from tabflow.schema import FeatureSpec
from tabflow.sources import table_store, workspace
from tabflow.sources.datasets import Dataset
from tabflow.sources.models import ModelStore, load_model
from tabflow.sources.run_log import RunLog
from tabflow.sources.splits import SplitFolder, Splits
from tabflow.sources.table_store import TableStore
from tabflow.sources.tables import SCHEMAS, read_table
from tabflow.sources.uploads import read_uploads
from tests.helpers import (
    Stop,
    assert_tables_equal,
    nothing_left_behind,
    collect_sorted_rows,
    corrupt_files,
    stop_at,
    make_df,
)
from tests.rough_tables import HEADER, build_csv_line


def create_upload_lines_df(spark, *files):
    rows = [
        (upload_id, name, line_no, text)
        for upload_id, name, lines in files
        for line_no, text in enumerate(lines, start=1)
    ]
    return make_df(spark, SCHEMAS["upload_lines"], rows)


def test_line_numbers_are_preserved_across_input_partitions(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "700")
    lines = ["" if i % 50 == 7 else f"line {i} é" for i in range(400)]
    (tmp_path / "east coast+1.csv").write_text("\r\n".join(lines), encoding="utf-8")
    (tmp_path / "notes.txt").write_text("not a table")
    expected = [
        (5, "east coast+1.csv", line_no, text)
        for line_no, text in enumerate(lines, start=1)
    ]
    assert (
        collect_sorted_rows(read_uploads(spark, str(tmp_path), upload_id=5)) == expected
    )


def test_column_order_and_quoting_do_not_affect_parsed_records(spark, tmp_path):
    spec = FeatureSpec("y", numeric=("x.1",), categorical=("text",))
    rows = [
        {"y": 1, "x.1": 2.5, "text": ' a,"b" '},
        {"y": 0, "x.1": "NA", "text": "None"},
    ]
    for name, quoting, step in (("a", csv.QUOTE_MINIMAL, 1), ("b", csv.QUOTE_ALL, -1)):
        with open(tmp_path / f"{name}.csv", "w", newline="") as file:
            writer = csv.DictWriter(file, ["", *rows[0]][::step], quoting=quoting)
            writer.writeheader()
            writer.writerows(rows)
    records_df = csv_lines.select_records(
        csv_lines.parse_lines(read_uploads(spark, str(tmp_path)), spec)
    )
    assert (
        collect_sorted_rows(records_df, "y", "`x.1`", "text")
        == [(0, None, None)] * 2 + [(1, 2.5, ' a,"b" ')] * 2
    )


def test_reads_files_with_inferred_schema(spark, caplog):
    first_file_lines = [
        ",id,n,s",
        "0,1,5,a",
        '1,2,NA,"b,""c"""',
        "2,3, 7 ,",
        "3,4,8,None,extra",
    ]
    df = csv_columns.read_with_inferred_schema(
        create_upload_lines_df(
            spark, (1, "a", first_file_lines), (1, "b", [",id,n,s,blank", "0,,1.5,9,"])
        )
    )
    expected_types = {
        "Unnamed: 0": "bigint",
        "id": "bigint",
        "n": "double",
        "s": "string",
        "blank": "double",
    }
    assert "1 lines cannot be matched" in caplog.text
    assert df.dtypes[2:] == list(expected_types.items())
    assert collect_sorted_rows(df) == [
        ("a", 2, 0, 1, 5.0, "a", None),
        ("a", 3, 1, 2, None, 'b,"c"', None),
        ("a", 4, 2, 3, 7.0, None, None),
        ("b", 2, 0, None, 1.5, "9", None),
    ]


def test_csv_quarantine_overwrites_previous_output(spark, tmp_path):
    for age in ("forty", "12d"):
        (tmp_path / "branch.csv").write_text(
            "\n".join([HEADER, build_csv_line(), build_csv_line(age=age)])
        )
        quarantine_df = uploads.csv_quarantine(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        assert collect_sorted_rows(
            quarantine_df, "line_no", "bad_columns", "line_text"
        ) == [(3, "age", build_csv_line(age=age))]


@pytest.mark.parametrize("name", ["absent", "empty", "junk"])
def test_missing_or_unreadable_source_raises_file_not_found(spark, tmp_path, name):
    (tmp_path / "empty").mkdir()
    (tmp_path / "junk").write_text("neither CSV by name nor Parquet")
    with pytest.raises(FileNotFoundError, match=name):
        register_uploads(
            spark, str(tmp_path / name), str(tmp_path / "datasets"), "customers"
        )
    assert not (tmp_path / "datasets").exists()


def test_newer_upload_replaces_whole_files_and_stale_upload_is_ignored(spark, tmp_path):
    dataset = Dataset.named(spark, str(tmp_path), "customers")
    initial_df = create_upload_lines_df(
        spark, (2, "a", ["h", "1", "2"]), (2, "b", ["h", "é"])
    )
    assert dataset.register(initial_df)
    assert dataset.register(
        create_upload_lines_df(
            spark, (3, "a", ["new"]), (3, "A", ["h"]), (1, "b", ["late"])
        )
    )
    assert not dataset.register(initial_df)
    assert collect_sorted_rows(dataset.contents()) == [
        ("A", 3, 1, 1, 1),
        ("a", 3, 2, 1, 3),
        ("b", 2, 2, 2, 3),
    ]
    assert collect_sorted_rows(dataset.lines(), "file_name", "line_text") == [
        ("A", "h"),
        ("a", "new"),
        ("b", "h"),
        ("b", "é"),
    ]


def test_superseded_uploads_are_skipped_on_read_and_dropped_on_compaction(
    spark, tmp_path
):
    dataset = Dataset(spark, str(tmp_path / "dataset"))
    two_class_lines = [HEADER, *[build_csv_line(), build_csv_line(prod_taken="1")] * 3]
    for upload_id, name in enumerate(["kept", *["resent"] * 11]):
        dataset.register(
            create_upload_lines_df(spark, (upload_id, name, two_class_lines))
        )
    assert collect_sorted_rows(
        TableStore(spark, dataset.path).read("lines").select("upload_id").distinct()
    ) == [(upload_id,) for upload_id in (0, 7, 8, 9, 10, 11)]
    for upload_id in range(1, 11):
        corrupt_files(tmp_path.glob(f"dataset/lines/*/upload_id={upload_id}/*.parquet"))
    with nothing_left_behind(spark):
        labels_df = (
            prepare_dataset(spark, dataset.path, str(tmp_path / "prepared"))
            .read()
            .labels
        )
    assert collect_sorted_rows(labels_df.groupBy("file_name").count()) == [
        ("kept", 6),
        ("resent", 6),
    ]


def test_header_table_too_large_to_broadcast_gives_same_records(
    spark, rough_folder, monkeypatch
):
    expected = uploads.csv_scan(spark, rough_folder).toArrow()
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 2000)
    assert_tables_equal(uploads.csv_scan(spark, rough_folder).toArrow(), expected)


def test_registration_interrupted_before_commit_can_be_retried(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path))
    lines_df = create_upload_lines_df(spark, (1, "a", ["h", "1"]))
    with stop_at(TableStore, "commit"), pytest.raises(Stop):
        dataset.register(lines_df)
    with pytest.raises(FileNotFoundError):
        dataset.contents()
    dataset.register(lines_df)
    assert collect_sorted_rows(dataset.contents()) == [("a", 1, 1, 2, 2)]


def test_compaction_keeps_all_appended_rows_and_latest_upsert_per_key(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_store, "PARTS_PER_MERGE", 2)
    for step in range(5):
        store = TableStore(spark, str(tmp_path))
        store.upsert(
            "latest",
            make_df(spark, "k int, v int", [(None, step), (step // 2, step)], 1),
            ["k"],
        )
        store.append("all", make_df(spark, "v int", [(step,)], 1))
        store.commit()
    assert set(collect_sorted_rows(store.read("latest"))) == {
        (None, 4),
        (0, 1),
        (1, 3),
        (2, 4),
    }
    assert collect_sorted_rows(store.read("all")) == [(step,) for step in range(5)]
    assert len({Path(path).parent for path in store.read("all").inputFiles()}) == 2


def test_conflicting_concurrent_commit_is_rejected(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    first_writer.commit()
    with pytest.raises(OSError, match="another job"):
        second_writer.commit()


@pytest.fixture
def splits(spark):
    names = [' odd, "name" ', "plain"]
    features = [(names[0], "train", 0.1 + 0.2), (names[1], "train", 1e-300)]
    labels = [(names[0], "train", 1), (names[0], "train", 1), (names[1], "test", 0)]
    return Splits(
        make_df(spark, "name string, split string, x double", features),
        make_df(spark, "name string, split string, y bigint", labels),
        ["name"],
    )


def test_publishing_splits_is_idempotent_even_with_empty_output(
    spark, tmp_path, splits
):
    folder = SplitFolder(spark, str(tmp_path))
    assert folder.publish(splits) == folder.publish(splits) == []
    assert collect_sorted_rows(
        folder.read().features, "name", "split", "x"
    ) == collect_sorted_rows(splits.features)
    assert collect_sorted_rows(
        folder.read().labels, "name", "split", "y"
    ) == collect_sorted_rows(splits.labels)
    assert ("test_features", "published", 0, 2, 0.0, 4) in collect_sorted_rows(
        folder.verify()
    )


def test_split_files_round_trip_special_characters_and_detect_missing_rows(
    spark, tmp_path
):
    values = [
        "",
        None,
        " ",
        "a\nb",
        "\r\n",
        '"',
        '""',
        ",",
        "%",
        "%0A",
        "%null",
        "\\",
        "\0",
        "#",
        "name",
        "\ufeffé",
    ]
    df = make_df(
        spark,
        "name string, split string, y bigint",
        [(value, "train", 2**63 - 1) for value in values],
        1,
    )
    folder = SplitFolder(spark, str(tmp_path))
    folder.publish(Splits(df, df, ["name"]))
    assert collect_sorted_rows(
        folder.read().features, *df.columns
    ) == collect_sorted_rows(df)

    next(tmp_path.glob("train_labels/*.csv")).unlink()
    with pytest.raises(
        OSError, match="train_labels .* has 0 rows, but 16 were written"
    ):
        folder.scan()


def test_failed_output_does_not_block_other_outputs(spark, tmp_path, splits):
    failing_label = F.when(
        F.col("split") == "test", F.raise_error("made-up failure")
    ).otherwise(F.col("y"))
    folder = SplitFolder(spark, str(tmp_path))
    assert folder.publish(
        replace(splits, labels=splits.labels.withColumn("y", failing_label))
    ) == ["test_labels"]
    report = collect_sorted_rows(folder.verify())
    assert ("test_labels", "failed", None, None, None, 3) in report
    assert ("train_labels", "published", 2, 2, 2.0, 3) in report
    with pytest.raises(FileNotFoundError, match="test_labels"):
        folder.read()


def test_saving_model_overwrites_only_that_version(spark, tmp_path, small_folder):
    store = ModelStore(spark, str(tmp_path / "new"))
    model = load_served_model(spark, small_folder)
    store.save("a", model)
    store.save("b", model)
    store.save("a", model.first_trees(2))
    store.put_in_service("b")
    assert store.load("a") == model.first_trees(2)
    assert load_model(spark, store.root) == ("b", model)


@pytest.mark.parametrize("leftover", [None, "_draft-1", "000000000001.json"])
def test_missing_or_partially_written_model_cannot_be_loaded_or_served(
    spark, tmp_path, leftover
):
    store = ModelStore(spark, str(tmp_path))
    if leftover:
        Path(store.location("m")).mkdir(parents=True)
        # Simulate a partial write with a truncated JSON record.
        Path(store.location("m"), leftover).write_text(
            '{"trees": [{"tests": [[1, 0, fal'
        )
    with pytest.raises(ModelNotFoundError, match="'m'"):
        store.put_in_service("m")
    with pytest.raises(ModelNotFoundError, match="in service"):
        load_model(spark, store.root)


def test_model_store_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(ValueError, match="no valid name"):
        ModelStore(spark, str(tmp_path)).location("../elsewhere")


def test_relogging_run_replaces_only_its_entries(spark, tmp_path, small_folder, caplog):
    runs_df = read_table(spark, small_folder, "training_runs")
    scores_df = read_table(spark, small_folder, "run_scores")
    run_log = RunLog(spark, str(tmp_path / "runs"))
    is_target_run = F.col("run_id") == runs_df.agg(F.min("run_id")).first()[0]
    assert log_past_runs(runs_df, scores_df.distinct(), "prod_taken", run_log)
    other_entries = collect_sorted_rows(run_log.entries().filter(~is_target_run))
    assert run_log.class_reports().filter(is_target_run).count() == 10

    assert log_past_runs(
        runs_df.filter(is_target_run),
        scores_df.filter("split = 'test'").distinct(),
        "prod_taken",
        run_log,
    )
    assert (
        collect_sorted_rows(run_log.entries().filter(~is_target_run)) == other_entries
    )
    assert (
        run_log.entries()
        .filter(is_target_run & F.col("entry_name").startswith("train_"))
        .isEmpty()
    )
    assert (
        collect_sorted_rows(run_log.class_reports().filter(is_target_run), "split")
        == [("test",)] * 5
    )

    (tmp_path / "file").write_text("in the way")
    assert not log_past_runs(
        runs_df,
        scores_df.distinct(),
        "prod_taken",
        RunLog(spark, str(tmp_path / "file" / "runs")),
    )
    assert "could not write the run log" in caplog.text
    assert not log_past_runs(
        runs_df,
        scores_df.withColumn("p1", F.raise_error("made up").cast("double")),
        "prod_taken",
        run_log,
    )


def test_cluster_requires_shared_checkpoint_dir():
    def mock_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        workspace.get_shared_folder(
            mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(mock_cluster_session({}))


def test_register_does_not_list_newly_written_upload_partitions(
    spark, tmp_path, monkeypatch
):
    opened_tables = []
    original_merged = TableStore._merged

    def spy_merged(store, name, parts):
        opened_tables.append(name)
        return original_merged(store, name, parts)

    monkeypatch.setattr(TableStore, "_merged", spy_merged)
    lines_df = spark.range(3).selectExpr(
        "id AS upload_id",
        "string(id) AS file_name",
        "1L AS line_no",
        "'a' AS line_text",
    )
    dataset = Dataset(spark, str(tmp_path))
    assert dataset.register(lines_df)
    assert "lines" not in opened_tables
    assert (
        sorted(dataset.lines().select(lines_df.columns).collect()) == lines_df.collect()
    )
