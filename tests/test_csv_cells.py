"""Tests comparing the CSV cell expressions with Python reference parsers on all short lines and numbers."""

import math
from decimal import Decimal
from itertools import product

import pyarrow as pa
from pyspark.sql import functions as F

from tabflow.functions.csv_cells import (
    as_integer,
    as_number,
    as_whole_number,
    split_cells,
)


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    """Generate every string over ``alphabet`` up to ``max_length`` as synthetic, mostly malformed input."""
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def evaluate_expression(spark, texts, expression):
    df = spark.createDataFrame(pa.table({"text": texts})).repartition(2)
    return dict(
        zip(
            *df.withColumn("value", expression(F.col("text")))
            .toArrow()
            .to_pydict()
            .values()
        )
    )


def reference_parse_cells(line: str) -> list[str] | None:
    cells, state = [""], "start"
    for char in line:
        if char == '"':
            if state == "bare":
                return None
            cells[-1] += char if state == "closed" else ""
            state = "closed" if state == "open" else "open"
        elif char == "," and state != "open":
            cells.append("")
            state = "start"
        elif state == "closed":
            return None
        else:
            cells[-1] += char
            state = "open" if state == "open" else "bare"
    return None if state == "open" else cells


def reference_parse_number(text: str) -> float | None:
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


def test_split_cells_matches_reference_on_all_short_lines(spark):
    lines = generate_all_strings('é ,"', 7)
    assert evaluate_expression(spark, lines, split_cells) == {
        line: reference_parse_cells(line) for line in lines
    }


def test_number_parsing_matches_reference_on_all_short_strings(spark):
    texts = generate_all_strings("09.e-+ d", 5)
    numbers = {text: reference_parse_number(text) for text in texts}
    assert evaluate_expression(spark, texts, as_number) == numbers

    decimals = {
        text: Decimal(text)
        for text, number in numbers.items()
        if number is not None and abs(number) < 2**63
    }
    whole_numbers = {
        text: int(value) for text, value in decimals.items() if value == int(value)
    }
    integer_literals = {
        text: value
        for text, value in whole_numbers.items()
        if not set(text) & set(".e")
    }
    assert (
        evaluate_expression(spark, texts, as_whole_number)
        == dict.fromkeys(texts) | whole_numbers
    )
    assert (
        evaluate_expression(spark, texts, as_integer)
        == dict.fromkeys(texts) | integer_literals
    )


def test_as_whole_number_preserves_64_bit_precision_and_handles_extreme_exponents(
    spark,
):
    expected = {
        "9223372036854775807.0": 2**63 - 1,
        "-9.223372036854775808e18": -(2**63),
        "9223372036854775808.0": None,
        "0.99999999999999999999": None,
        "7.00000000000000000000001": None,
        "0007.0000000000000000000000": 7,
        "1e999999999": None,
        "1e-999999999": None,
    }
    assert evaluate_expression(spark, list(expected), as_whole_number) == expected
