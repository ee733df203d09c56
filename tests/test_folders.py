"""Tests that directory sources do not drop hidden, nested or unusually named files, or multiline records."""

import csv
import os
import random

import pytest

from tabflow.plans.register import register_uploads
from tabflow.queries import uploads
from tabflow.sources.csv_tables import read_csv_table
from tests.helpers import collect_sorted_rows
from tests.rough_tables import HEADER, build_csv_line


def write_directory_tree(root, contents):
    for name, text in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return str(root)


def test_registers_all_files_recursively_by_relative_path(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "200")
    names = [
        "a.csv",
        "_b.csv",
        ".c.csv",
        "north/a.csv",
        "south/east coast/a.csv",
        "_late/_f.csv",
        "_late/g.csv",
    ]
    names += ["k=1/50% +é.csv", "copy [1]*.csv", "_metadata.csv", "notes.txt"]
    lines_by_file = {
        name: [
            f"{name}, line {line_no}" if line_no % 5 else "" for line_no in range(1, 18)
        ]
        for name in names
    }
    source = write_directory_tree(
        tmp_path / "_up load",
        {name: "\n".join(lines) + "\n" for name, lines in lines_by_file.items()},
    )
    dataset = register_uploads(spark, source, str(tmp_path), "tree", upload_id=7)
    expected = [
        (7, name, line_no, text)
        for name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    assert collect_sorted_rows(
        dataset.lines(), "upload_id", "file_name", "line_no", "line_text"
    ) == sorted(expected)


def test_latest_file_version_is_determined_only_by_upload_id(spark, tmp_path, caplog):
    old_dir = write_directory_tree(tmp_path / "old", {"a.csv": "h\nold\nold"})
    new_dir = write_directory_tree(tmp_path / "new", {"a.csv": "h\nnew"})
    with pytest.raises(ValueError, match="needs an upload id"):
        register_uploads(spark, old_dir, str(tmp_path), "files")
    assert not (tmp_path / "files").exists()

    register_uploads(spark, old_dir, str(tmp_path), "files", 1)
    register_uploads(spark, new_dir, str(tmp_path), "files", 2)
    assert "are older" not in caplog.text
    os.utime(f"{old_dir}/a.csv", (4e9, 4e9))
    dataset = register_uploads(spark, old_dir, str(tmp_path), "files", 1)
    assert collect_sorted_rows(dataset.contents()) == [("a.csv", 2, 2, 2, 4)]
    assert "1 files of" in caplog.text and "are older" in caplog.text


def test_registers_directory_backlog_in_single_commit(spark, tmp_path):
    earlier_dir = write_directory_tree(
        tmp_path / "earlier",
        {"a.csv": "old\nold", "stays.csv": "kept", "_late/_f.csv": "five"},
    )
    register_uploads(spark, earlier_dir, str(tmp_path), "files", 5)
    contents = {
        "mon/a.csv": "nine\r\n\nend",
        "_tue day/a.csv": "seven",
        "_tue day/north/_b.csv": "b",
    }
    source = write_directory_tree(
        tmp_path / "in",
        {**contents, "wed/_late/_f.csv": "three", "unlisted/c.csv": "c"},
    )
    upload_ids_by_dir = {"mon": 9, "_tue day": 7, "wed": 3}
    with pytest.raises(FileNotFoundError, match="absent"):
        register_uploads(
            spark, source, str(tmp_path), "files", {**upload_ids_by_dir, "absent": 1}
        )
    with pytest.raises(ValueError, match="needs an upload id"):
        register_uploads(
            spark,
            source,
            str(tmp_path),
            "files",
            {**upload_ids_by_dir, "unlisted": None},
        )

    register_uploads(spark, source, str(tmp_path), "files", upload_ids_by_dir)
    dataset = register_uploads(spark, source, str(tmp_path), "files", upload_ids_by_dir)
    assert dataset.revision == 2
    assert collect_sorted_rows(
        dataset.lines(), "file_name", "line_no", "upload_id", "line_text"
    ) == [
        ("_late/_f.csv", 1, 5, "five"),
        ("a.csv", 1, 9, "nine"),
        ("a.csv", 2, 9, ""),
        ("a.csv", 3, 9, "end"),
        ("north/_b.csv", 1, 7, "b"),
        ("stays.csv", 1, 5, "kept"),
    ]


def test_scans_read_hidden_and_nested_files_and_report_skipped_input(
    spark, tmp_path, caplog
):
    csv_text = f"{HEADER}\n{build_csv_line()}\n"
    contents = {
        "a.csv": f'{csv_text}"open\n{build_csv_line()},extra',
        "_b.csv": csv_text,
        "north/c.CSV": csv_text,
        "notes.txt": "x",
    }
    source = write_directory_tree(tmp_path / "in", contents)
    expected = [("_b.csv", 2), ("a.csv", 2), ("north/c.CSV", 2)]
    assert (
        collect_sorted_rows(uploads.csv_scan(spark, source), "file_name", "line_no")
        == expected
    )
    assert "notes.txt" in caplog.text

    cells_df = uploads.csv_scan_inferred(spark, source, str(tmp_path / "out"))
    assert (
        collect_sorted_rows(
            cells_df.filter("column_name = 'age' AND bigint_value = 30"),
            "file_name",
            "line_no",
        )
        == expected
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert collect_sorted_rows(quarantine_df, "line_no", "reason") == [
        (3, "quoting"),
        (4, "extra_cells"),
    ]


def test_multiline_cells_round_trip_across_block_boundaries(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "900")
    rng = random.Random(4)
    fragments = [
        "\n",
        "\n",
        "\r",
        "\r\n",
        '"',
        '""',
        ",",
        " ",
        "\\",
        "é",
        "id,a,b",
        "7,x,y",
        "\0",
    ]
    rows = [
        (
            row_id,
            *("".join(rng.choices(fragments, k=rng.randrange(1, 9))) for _ in "ab"),
        )
        for row_id in range(300)
    ]
    rows.append((300, "many\n" * 1000, "x"))
    for name, line_ending, file_rows in (
        ("unix.csv", "\n", rows[::2]),
        ("windows.csv", "\r\n", rows[1::2]),
    ):
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as file:
            csv.writer(file, lineterminator=line_ending).writerows(
                [("id", "a", "b"), *file_rows, (-1, "", "N/A")]
            )
    records_df, quarantine_df = read_csv_table(
        spark, str(tmp_path), "id bigint, a string, b string"
    )
    assert collect_sorted_rows(records_df) == [(-1, None, None)] * 2 + rows
    assert quarantine_df.isEmpty()


def test_unterminated_quote_is_quarantined_without_dropping_later_records(
    spark, tmp_path, caplog
):
    # Deliberately malformed test input.
    write_directory_tree(
        tmp_path, {"a.csv": 'id,a\n1,"two\nlines"\n2,"never closed\n3,fine\nx,bad id\n'}
    )
    records_df, quarantine_df = read_csv_table(
        spark, str(tmp_path), "id bigint, a string"
    )
    assert collect_sorted_rows(records_df) == [(1, "two\nlines"), (3, "fine")]
    assert collect_sorted_rows(quarantine_df, "line_no", "reason") == [
        (4, "quoting"),
        (6, "bad_value"),
    ]
    assert "bad for quoting, the first in line 4 of a.csv" in caplog.text
    with pytest.raises(FileNotFoundError, match="absent"):
        read_csv_table(spark, str(tmp_path / "absent"), "id bigint")
