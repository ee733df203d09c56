"""Exact running totals and order statistics over groups of any size.

A window over a whole group sorts it in a single task. This module instead range-partitions on the sort
key, sorts each range independently, and offsets it by the totals of the preceding ranges.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tabflow.functions.columns import constant_array, search_sorted
from tabflow.operators.frames import collect_small

ROWS_PER_SORT = 1_000_000
_RANGES_PER_PARTITION = 4
_MAX_RANGES = 16_384
_SAMPLES_PER_RANGE = 16
_MAX_SAMPLE_CHARS = 256
_MAX_GROUPS = 32
_RANGE_COL = "_range"


def choose_num_ranges(df: DataFrame, rows: int = 0) -> int:
    """Return a range count that uses all shuffle partitions and keeps each sort small for ``rows`` rows."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(
        max(num_partitions * _RANGES_PER_PARTITION, -(-rows // ROWS_PER_SORT)),
        _MAX_RANGES,
    )


def build_range_id(df: DataFrame, order: Sequence[str]) -> Column:
    """Build a range ID expression that splits the ``order`` key into ranges with similar distinct key counts.

    Boundaries come from a bounded hash-based sample of keys, with long strings truncated. They affect only
    load balancing, never results. They are literals, so a recomputed row always falls in the same range.
    """
    string_cols = {name for name, dtype in df.dtypes if dtype == "string"}
    key_cols = (
        (
            F.substring(name, 1, _MAX_SAMPLE_CHARS).alias(name)
            if name in string_cols
            else name
        )
        for name in order
    )
    keys_df = df.select(*key_cols, F.xxhash64(*order).alias("_fingerprint"))

    def sample_keys(num_ranges: int) -> list[dict]:
        num_buckets = num_ranges * _SAMPLES_PER_RANGE
        min_hash_key = (F.min_by(name, "_fingerprint").alias(name) for name in order)
        per_bucket = keys_df.groupBy(F.pmod("_fingerprint", num_buckets)).agg(
            F.count("*").alias("_rows"), *min_hash_key
        )
        return collect_small(
            per_bucket.select("_rows", *order), num_buckets, "the list of probed keys"
        )

    samples = sample_keys(choose_num_ranges(df))
    if (
        required_ranges := choose_num_ranges(df, sum(row["_rows"] for row in samples))
    ) > choose_num_ranges(df):
        samples = sample_keys(required_ranges)
    boundaries = sorted([row[name] for name in order] for row in samples)[
        _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
    ]
    boundary_array = constant_array(
        (dict(zip(order, key)) for key in boundaries), keys_df.select(*order).schema
    )
    if len(order) == 1:
        return search_sorted(
            F.sort_array(boundary_array[order[0]]), len(boundaries), F.col(order[0])
        )
    return search_sorted(
        F.sort_array(boundary_array), len(boundaries), F.struct(*order)
    )


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str],
    largest_group: int | None = None,
) -> DataFrame:
    """Add per-group ``running_<col>`` (including the current row) and ``total_<col>`` for each value column.

    ``df`` is scanned three times, so checkpoint it first if it is expensive to compute.

    Args:
        order: Non-null numeric or string columns that are unique within a group; sorted ascending.
        largest_group: A known upper bound on the rows per group. If it is small, a plain window is used.
    """
    if largest_group is not None and largest_group <= ROWS_PER_SORT:
        return df.withColumns(_build_window_sums(group_cols, order, value_cols))
    ranged_df = df.withColumn(
        _RANGE_COL, F.struct(*group_cols, build_range_id(df, order).alias("number"))
    )
    range_sums = (
        ranged_df.groupBy(_RANGE_COL)
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .withColumns(
            _build_window_sums(
                [f"{_RANGE_COL}.{name}" for name in group_cols],
                [f"{_RANGE_COL}.number"],
                value_cols,
            )
        )
        .select(
            _RANGE_COL,
            *(
                (F.col(f"running_{name}") - F.col(name)).alias(f"_before_{name}")
                for name in value_cols
            ),
            *(f"total_{name}" for name in value_cols),
        )
    )
    range_window = (
        Window.partitionBy(_RANGE_COL)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": F.col(f"_before_{name}") + F.sum(name).over(range_window)
        for name in value_cols
    }
    offset_cols = (f"_before_{name}" for name in value_cols)
    return (
        ranged_df.join(range_sums, _RANGE_COL)
        .withColumns(running_totals)
        .drop(_RANGE_COL, *offset_cols)
    )


def add_group_position(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add each row's 0-based ``position`` in its group, and the ``group_size``."""
    counted_df = add_running_totals(
        df.withColumn("_row", F.lit(1)), group_cols, order, ["_row"]
    )
    position_cols = {
        "position": F.col("running__row") - 1,
        "group_size": F.col("total__row"),
    }
    return counted_df.withColumns(position_cols).drop(
        "_row", "running__row", "total__row"
    )


def _build_window_sums(
    group_cols: Sequence[str], order: Sequence[str], value_cols: Sequence[str]
) -> dict[str, Column]:
    window = Window.partitionBy(*group_cols).orderBy(*order)
    frames = {
        "running": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return {
        f"{prefix}_{name}": F.sum(name).over(frame)
        for prefix, frame in frames.items()
        for name in value_cols
    }


class OrderStatistics:
    """Looks up the sort keys at given positions in a few large groups, sorting only the ranges that contain them.

    Attributes:
        sizes: The number of rows in each group.
    """

    def __init__(
        self, df: DataFrame, group_col: str, order: Sequence[str], range_id: Column
    ):
        self._rows = df.select(
            F.col(group_col).alias("_group"), range_id.alias(_RANGE_COL), *order
        )
        self._order = order
        counts = self._rows.groupBy("_group", _RANGE_COL).count()
        self._ranges: dict[Hashable, dict[int, int]] = defaultdict(dict)
        for row in collect_small(
            counts, _MAX_GROUPS * _MAX_RANGES, f"the summary by {group_col}"
        ):
            self._ranges[row["_group"]][row[_RANGE_COL]] = row["count"]
        self.sizes = {
            group: sum(range_sizes.values())
            for group, range_sizes in self._ranges.items()
        }

    def keys_at(self, positions: Sequence[tuple[Hashable, int]]) -> list[Row]:
        """Return the sort key at each ``(group, 0-based position)``."""
        locations = [self._place(group, position) for group, position in positions]
        range_window = Window.partitionBy("_group", _RANGE_COL).orderBy(*self._order)
        candidates_df = (
            self._rows.filter(
                F.col(_RANGE_COL).isin([range_id for _, range_id, _ in locations])
            )
            .withColumn("_offset", F.row_number().over(range_window) - 1)
            .filter(F.col("_offset").isin([offset for _, _, offset in locations]))
            .select("_group", _RANGE_COL, "_offset", F.struct(*self._order))
        )
        keys_by_location = {
            tuple(location): key for *location, key in candidates_df.collect()
        }
        return [keys_by_location[location] for location in locations]

    def _place(self, group: Hashable, position: int) -> tuple[Hashable, int, int]:
        for range_id, size in sorted(self._ranges[group].items()):
            if position < size:
                return group, range_id, position
            position -= size
        raise IndexError(f"group {group!r} has only {self.sizes[group]} rows")


def is_at_or_after(order: Sequence[str], key: Sequence) -> Column:
    """Return whether a row's ``order`` columns are lexicographically greater than or equal to ``key``."""
    first_col, value = F.col(order[0]), key[0]
    if len(order) == 1:
        return first_col >= value
    return (first_col > value) | (
        (first_col == value) & is_at_or_after(order[1:], key[1:])
    )
