"""Expressions for splitting a CSV line into cells and parsing them strictly.

Spark's built-in CSV reader applies one header to all files, tolerates malformed quotes and parses ``12d`` as a
number. These expressions exist because uploads need per-file headers and a reason for every rejection.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that spreadsheets and pandas write for missing values.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
UNNAMED_PREFIX = "Unnamed: "

# Possessive quantifiers keep matching linear and avoid stack overflows on arbitrarily long cells.
_CELL_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_SIMPLE_CELL_PATTERN = r'"[^",]*+"|[^",]*+'
_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"
# Casting to decimal expands a huge exponent in full and cannot distinguish zero from a tiny fraction.
_LARGE_EXPONENT_PATTERN = r"[eE][+-]?+0*+[0-9]{3}"
_ZERO_MANTISSA_PATTERN = r"\A[^1-9eE]*+(?:[eE]|\z)"
# No 64-bit integer has 20 significant digits, and the cast would round off the trailing ones.
_TWENTY_DIGITS_PATTERN = r"\A[^1-9eE]*+[1-9](?:\.?+[0-9]){18}[.0]*+[1-9]"


def split_cells(line: Column) -> Column:
    """Split a line into unquoted cell values. Return null if a quote is unclosed or misplaced."""
    raw_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CELL_PATTERN}),")
    )
    return (
        F.when(~line.contains('"'), F.split(line, ","))
        .when(
            line.rlike(_build_line_pattern(_SIMPLE_CELL_PATTERN)),
            F.split(F.replace(line, F.lit('"')), ","),
        )
        .when(
            line.rlike(_build_line_pattern(_CELL_PATTERN)),
            F.transform(raw_cells, _unquote),
        )
    )


def parse_data_cells(line: Column) -> Column:
    """Split a line with ``split_cells`` and replace missing-value tokens with null."""
    return F.transform(
        split_cells(line), lambda cell: F.when(~cell.isin(*MISSING_TOKENS), cell)
    )


def parse_header(line: Column) -> Column:
    """Parse column names from a header line, naming blank columns by their 0-based position."""

    def fill_blank_name(name: Column, position: Column) -> Column:
        return F.when(
            name == "", F.concat(F.lit(UNNAMED_PREFIX), position.cast("string"))
        ).otherwise(name)

    return F.transform(split_cells(line), fill_blank_name)


def as_number(text: Column) -> Column:
    """Parse ``text`` in decimal notation as a finite double, or return null."""
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def as_integer(text: Column) -> Column:
    """Parse ``text`` as a 64-bit integer with no decimal point or exponent, or return null."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def as_whole_number(text: Column) -> Column:
    """Parse like ``as_integer``, but also accept ``12.0`` and ``1.2e1``, without floating-point precision loss."""
    decimal = text.try_cast("decimal(38, 19)")
    is_whole = (
        ~text.rlike(_LARGE_EXPONENT_PATTERN)
        & ~text.rlike(_TWENTY_DIGITS_PATTERN)
        & (decimal != 0)
        & (decimal % 1 == 0)
    )
    value = F.when(text.rlike(_ZERO_MANTISSA_PATTERN), 0).when(
        is_whole, decimal.try_cast("bigint")
    )
    return F.coalesce(as_integer(text), F.when(text.rlike(_NUMBER_PATTERN), value))


def _build_line_pattern(cell: str) -> str:
    return rf"\A(?>{cell})(?:,(?>{cell}))*+\z"


def _unquote(cell: Column) -> Column:
    inner = F.substring(cell, 2, F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)
