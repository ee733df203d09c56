"""Helpers to copy a data directory, adding edge-case rows and key skew. All added data is synthetic."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tabflow.customers import CUSTOMER_SPEC

VALID_CELLS = dict(
    zip(
        ["customer_id", *CUSTOMER_SPEC.required],
        "1,0,30,Self Inquiry,1,Salaried,Male,2,3,Single,1,0,1,0,Manager,30000,3,Basic,2,10.5".split(
            ","
        ),
    )
)
HEADER = ",".join(VALID_CELLS)
# The last two strings sort differently by code point than by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "none",
    "Z",
    "a",
    "back\\slash ${env:HOME} 'quote'",
    "～",
    "\U0001f600",
]


def build_csv_line(**overrides: str) -> str:
    """Build a CSV data line from valid defaults, overriding the given cells."""
    return ",".join({**VALID_CELLS, **overrides}.values())


def build_upload_rows(upload_id: int, file_name: str, lines: list[str]) -> list[dict]:
    """Build the ``upload_lines`` rows for one file."""
    file_metadata = {
        "upload_id": upload_id,
        "file_name": file_name,
        "uploaded_at": datetime(2025, 1, 1),
    }
    return [
        {**file_metadata, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, start=1)
    ]


def write_edge_case_tables(source: Path, target: Path) -> None:
    """Copy each table from ``source`` to ``target``, applying its edge-case transform, if any, and shuffling its rows."""
    for name, transform in _TRANSFORMS_BY_TABLE.items():
        original = pq.read_table(source / f"{name}.parquet")
        rows = transform(original.to_pylist())
        random.Random(7).shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, original.schema), target / f"{name}.parquet"
        )


def _add_upload_edge_cases(rows: list[dict]) -> list[dict]:
    # Synthetic lines, deliberately corrupted for testing.
    number_cases = [
        "5.",
        ".5",
        "+2",
        " 7 ",
        "1e3",
        "1E-2",
        "1e999",
        "0x10",
        "1_0",
        "12f",
        ".",
        " ",
        "Infinity",
        "\t3",
        "٣",
    ]
    quoting_cases = [
        '"a, ""b"""',
        '""',
        '"NA"',
        '"open',
        'mid"dle',
        '"closed"late',
        ' "spaced"',
        '"' + 'x""' * 9000 + '"',
    ]
    id_cases = [
        "9223372036854775807",
        "9223372036854775808",
        "-5",
        "12.0",
        "1.2e1",
        "12.5",
        "1e999999999",
        "NA",
    ]
    edge_case_lines = [
        *(build_csv_line(age=text) for text in number_cases),
        *(
            build_csv_line(occupation=text)
            for text in [*quoting_cases, *EDGE_CASE_STRINGS]
        ),
        *(build_csv_line(customer_id=text) for text in id_cases),
        *(
            build_csv_line(prod_taken=text)
            for text in ["1.0", "1e0", "-0", "2", "0.5", "yes"]
        ),
        build_csv_line(duration_of_pitch="x", prod_taken="3", passport="y"),
        build_csv_line() + ",",
        build_csv_line() + ',"',
        *["", " ", ",,,", "5,1", HEADER],
        *[build_csv_line()] * 300,
    ]
    return [
        *rows,
        *build_upload_rows(1, ' odd, "name".csv ', [HEADER, *edge_case_lines]),
        *build_upload_rows(1, "header only.csv", ['"a,b",,Age,prod_taken,']),
        *build_upload_rows(
            1,
            "shrunk.csv",
            [HEADER, build_csv_line(), build_csv_line(customer_id="77")],
        ),
        *build_upload_rows(2, "shrunk.csv", [HEADER, build_csv_line()]),
        *build_upload_rows(1, "Shrunk.csv", ["remarks", "alone"]),
    ]


def _add_prospect_edge_cases(rows: list[dict]) -> list[dict]:
    overrides = [
        *({"occupation": text} for text in EDGE_CASE_STRINGS * 3),
        *({"city_tier": tier} for tier in (10, -1, None) * 3),
        {"row_index": None},
        {"age": float("nan"), "prod_taken": None},
        dict.fromkeys(CUSTOMER_SPEC.required),
    ]
    return rows + [
        {**row, **override, "customer_id": -i}
        for i, (row, override) in enumerate(zip(rows, overrides))
    ]


def _set_constant_train_feature(rows: list[dict]) -> list[dict]:
    for row, code in zip(
        (row for row in rows if row["split"] == "test"), (-1, 99, 1 << 40)
    ):
        row["occupation"] = code
    return [
        {**row, "number_of_followups": 0.1} if row["split"] == "train" else row
        for row in rows
    ]


def _add_request_edge_cases(rows: list[dict]) -> list[dict]:
    overrides = [
        dict.fromkeys(["customer_data", "travel_data", "interaction_data"]),
        {
            "customer_data": {
                "gender": "",
                "city_tier": "1",
                "age": 18,
                "monthly_income": 1_000_001,
            }
        },
        {
            "interaction_data": {
                "duration_of_pitch": float("nan"),
                "product_pitched": "basic",
            }
        },
        dict.fromkeys(["customer_id", "channel", "requested_at"]),
        {"channel": ""},
    ]
    edge_case_rows = [
        {**row, **override, "request_id": i}
        for i, (row, override) in enumerate(zip(rows, overrides))
    ]
    return _add_key_skew(rows + edge_case_rows)


def _add_run_score_edge_cases(rows: list[dict]) -> list[dict]:
    single_row_run = {
        "run_id": 1,
        "customer_id": 1,
        "split": "test",
        "prod_taken": 1,
        "p1": 1.0,
    }
    near_tie_rows = [
        {
            "run_id": 2,
            "customer_id": i,
            "split": "test",
            "prod_taken": int(i % 7 < i / 60),
            "p1": 0.6 + i * 1e-12,
        }
        for i in range(400)
    ]
    return _add_key_skew([*rows, single_row_run, *near_tie_rows])


def _add_fold_score_edge_cases(rows: list[dict]) -> list[dict]:
    return _add_key_skew([*rows, {**rows[0], "candidate_no": 99, "p1": float("nan")}])


def _orders(rows: list[dict]) -> list[dict]:
    overrides = [
        {"o_custkey": None},
        {"o_orderstatus": None},
        *({"o_orderpriority": text} for text in EDGE_CASE_STRINGS),
    ]
    overrides += [{"o_custkey": 7}] * (len(rows) // 2)
    return rows + [
        {**row, **override, "o_orderkey": -1 - i}
        for i, (row, override) in enumerate(zip(rows, overrides))
    ]


def _add_key_skew(rows: list[dict]) -> list[dict]:
    """Append duplicates of the first row so that they make up a third of the result."""
    return rows + rows[:1] * (len(rows) // 2)


_TRANSFORMS_BY_TABLE = {
    "upload_lines": _add_upload_edge_cases,
    "prospects": _add_prospect_edge_cases,
    "split_features": _set_constant_train_feature,
    "split_labels": _add_key_skew,
    "score_requests": _add_request_edge_cases,
    "run_scores": _add_run_score_edge_cases,
    "fold_scores": _add_fold_score_edge_cases,
    "orders": _orders,
    **dict.fromkeys(
        ["form_fields", "model_inputs", "model_nodes", "search_grids", "training_runs"],
        list,
    ),
}
