"""Stratified splits and folds with exact sizes.

Both order each class and divide it into contiguous blocks. Only the boundary keys are looked up; each row
is assigned to a block by comparing its key with them, so the full table is never shuffled or sorted.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.errors import ClassBalanceError
from tabflow.functions.columns import sum_columns
from tabflow.operators.frames import with_column_computed_once
from tabflow.operators.ordering import (
    OrderStatistics,
    is_at_or_after,
    build_range_id,
    choose_num_ranges,
)
from tabflow.schema import DEFAULT_SEED, FOLD, SPLIT, TEST, TRAIN

# The default fraction of test rows, and the default number of cross-validation folds.
DEFAULT_TEST_FRACTION = 0.2
DEFAULT_NUM_FOLDS = 5
_RANDOM_KEY_COL = "_draw"


def stratified_split(
    df: DataFrame,
    key: Sequence[str],
    label: str,
    test_fraction: float = DEFAULT_TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column that assigns ``ceil(test_fraction * n)`` random rows to test, stratified by class.

    A row's split depends on a seeded hash of its unique ``key``, never on row order or partitioning.

    Raises:
        ClassBalanceError: A class has a single row, or a split has fewer rows than there are classes.
    """
    keyed_df, order, order_stats = _build_class_ordering(
        df, key, label, F.xxhash64(F.lit(SPLIT), F.lit(seed), *key)
    )
    train_counts = allocate_train_counts(order_stats.sizes, test_fraction)
    block_sizes = {
        cls: [count, order_stats.sizes[cls] - count]
        for cls, count in train_counts.items()
    }
    split = F.when(
        _assign_block_index(label, order, order_stats, block_sizes) == 0, TRAIN
    ).otherwise(TEST)
    return keyed_df.withColumn(SPLIT, split).drop(_RANDOM_KEY_COL)


def stratified_folds(
    df: DataFrame,
    key: Sequence[str],
    label: str,
    num_folds: int = DEFAULT_NUM_FOLDS,
    seed: int | None = None,
) -> DataFrame:
    """Add a ``fold`` column. Fold sizes differ by at most one, overall and within each class.

    Each class fills the folds sequentially, ordered by the unique ``key`` or, given a ``seed``, in a
    reproducible random order. Without a seed, fold counts are allocated to the classes in order of
    first appearance by key.
    """
    if num_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {num_folds}")
    random_key = None if seed is None else F.xxhash64(F.lit(FOLD), F.lit(seed), *key)
    keyed_df, order, order_stats = _build_class_ordering(df, key, label, random_key)
    class_order = sorted(order_stats.sizes)
    if seed is None:
        first_keys = order_stats.keys_at([(cls, 0) for cls in class_order])
        class_order = [cls for _, cls in sorted(zip(first_keys, class_order))]
    fold_counts = allocate_fold_counts(
        {cls: order_stats.sizes[cls] for cls in class_order}, num_folds
    )
    fold = _assign_block_index(label, order, order_stats, fold_counts)
    return keyed_df.withColumn(FOLD, fold).drop(_RANDOM_KEY_COL)


def allocate_train_counts(
    class_sizes: Mapping[Hashable, int], test_fraction: float
) -> dict[Hashable, int]:
    """Allocate training rows to each class by the largest remainder method; ties go to the lower label."""
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"the test share must lie between 0 and 1, not {test_fraction}"
        )
    for cls, size in class_sizes.items():
        if size == 1:
            raise ClassBalanceError(
                f"class {cls!r} has a single row and cannot be on both sides"
            )
    total = sum(class_sizes.values())
    test_size = math.ceil(Fraction(str(test_fraction)) * total)
    train_size = total - test_size
    if min(train_size, test_size) < len(class_sizes):
        raise ClassBalanceError(
            f"{train_size} train and {test_size} test rows cannot each hold {len(class_sizes)} classes"
        )
    train_counts = {
        cls: size * train_size // total for cls, size in class_sizes.items()
    }
    by_remainder = sorted(
        class_sizes, key=lambda cls: (-(class_sizes[cls] * train_size % total), cls)
    )
    for cls in by_remainder[: train_size - sum(train_counts.values())]:
        train_counts[cls] += 1
    return train_counts


def allocate_fold_counts(
    class_sizes: Mapping[Hashable, int], num_folds: int
) -> dict[Hashable, list[int]]:
    """Return each class's row count per fold, allocating round-robin with the classes in the given order."""
    offsets = accumulate(class_sizes.values(), initial=0)
    return {
        cls: [
            len(range((fold - offset) % num_folds, size, num_folds))
            for fold in range(num_folds)
        ]
        for (cls, size), offset in zip(class_sizes.items(), offsets)
    }


def get_first_row(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the row with the lowest key, e.g. as the input example saved with a model."""
    return df.orderBy(*key).limit(1)


def _build_class_ordering(
    df: DataFrame, key: Sequence[str], label: str, random_key: Column | None
) -> tuple[DataFrame, list[str], OrderStatistics]:
    if random_key is None:
        order = list(key)
        range_id = build_range_id(df, key)
    else:
        df = with_column_computed_once(df, _RANDOM_KEY_COL, random_key)
        order = [_RANDOM_KEY_COL, *key]
        range_id = F.shiftright(
            _RANDOM_KEY_COL, 64 - choose_num_ranges(df).bit_length()
        )
    order_stats = OrderStatistics(df, label, order, range_id)
    if None in order_stats.sizes:
        raise ClassBalanceError(
            f"{order_stats.sizes[None]} rows have no {label}; drop them first"
        )
    return df, order, order_stats


def _assign_block_index(
    label: str,
    order: Sequence[str],
    order_stats: OrderStatistics,
    block_sizes: Mapping[Hashable, Sequence[int]],
) -> Column:
    """Return a row's block index within its class, which is the number of boundaries at or before it."""
    boundaries = [
        (cls, position)
        for cls, sizes in block_sizes.items()
        for position in accumulate(sizes)
        if position < order_stats.sizes[cls]
    ]
    return sum_columns(
        ((F.col(label) == cls) & is_at_or_after(order, boundary_key)).cast("int")
        for (cls, _), boundary_key in zip(boundaries, order_stats.keys_at(boundaries))
    )
