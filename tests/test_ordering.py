"""Tests for running totals, skewed lookup joins, and exact stratified splits and folds."""

import random
import re
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tabflow.errors import ClassBalanceError, TooLargeError
from tabflow.operators import joins, ordering
from tabflow.operators.frames import collect_small
from tabflow.operators.ordering import (
    build_range_id,
    choose_num_ranges,
    add_running_totals,
    add_group_position,
)
from tabflow.operators.sampling import (
    allocate_fold_counts,
    stratified_folds,
    stratified_split,
    allocate_train_counts,
)
from tests.helpers import get_physical_plan, collect_sorted_rows, make_df
from tests.rough_tables import EDGE_CASE_STRINGS


def create_labelled_df(spark, num_negatives, num_positives, num_partitions=3):
    labels = [0] * num_negatives + [1] * num_positives
    return make_df(
        spark, "id bigint, y bigint", list(enumerate(labels)), num_partitions
    )


def test_running_totals_match_python_reference_including_null_group(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), rng.uniform(-9, 9), rng.randrange(5))
        for _ in range(900)
    ]
    rows += [("hot", float("inf"), 1), ("hot", float("-inf"), 1)]
    expected = set()
    for group in ("hot", "cold", None):
        keys, amounts = zip(
            *sorted((key, amount) for name, key, amount in rows if name == group)
        )
        expected |= {
            (group, key, running, sum(amounts))
            for key, running in zip(keys, accumulate(amounts))
        }
    totals_df = add_running_totals(
        make_df(spark, "g string, k double, n bigint", rows), ["g"], ["k"], ["n"]
    )
    assert (
        set(collect_sorted_rows(totals_df, "g", "k", "running_n", "total_n"))
        == expected
    )


def test_group_position_orders_by_code_point_and_breaks_ties_by_next_column(spark):
    rows = [(text, number) for text in EDGE_CASE_STRINGS for number in range(40)]
    ranked_df = add_group_position(
        make_df(spark, "text string, number int", rows), [], ["text", "number"]
    )
    assert collect_sorted_rows(ranked_df, "position", "text", "number") == [
        (i, *row) for i, row in enumerate(sorted(rows))
    ]


def test_key_ranges_stay_balanced_with_skewed_sort_key(spark):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 0.5D, exp(id / 999)) AS score", "id"
    )
    range_sizes = [
        size
        for _, size in df.groupBy(build_range_id(df, ["score", "id"])).count().collect()
    ]
    assert max(range_sizes) < 2.5 * 60_000 / choose_num_ranges(df)


def test_range_count_scales_with_rows_and_long_keys_are_not_collected(
    spark, monkeypatch
):
    monkeypatch.setattr(ordering, "ROWS_PER_SORT", 100)
    df = spark.range(20_000).selectExpr("concat(id, repeat('x', 2000)) AS key")
    range_id = build_range_id(df, ["key"])
    assert df.select(range_id).distinct().count() == 200
    assert len(str(range_id)) < 200 * 400


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_large_lookup_is_salted_instead_of_broadcast(spark, monkeypatch, set_conf, how):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    facts_df = spark.range(6000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS k", "id"
    )
    lookup_df = spark.range(5000).selectExpr("id AS k", "-id AS v")
    assert "BroadcastHashJoin" in get_physical_plan(
        joins.lookup_join(facts_df, lookup_df, ["k"], ["id"], how)
    )

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    joined_df = joins.lookup_join(facts_df, lookup_df, ["k"], ["id"], how)
    join_keys = set(re.findall(r"(\w+Join) \[(\w+)#", get_physical_plan(joined_df)))
    assert join_keys == {("SortMergeJoin", "k"), ("BroadcastHashJoin", "_key_hash")}
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts_df.join(lookup_df, "k", how)
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 5


def test_collect_small_raises_instead_of_truncating(spark):
    assert len(collect_small(spark.range(5), 5, "five")) == 5
    with pytest.raises(TooLargeError, match="six"):
        collect_small(spark.range(6), 5, "six")


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        ({0: 8, 1: 3}, {0: 6, 1: 2}),
        ({1: 7, 0: 7}, {0: 6, 1: 5}),
        ({0: 15}, {0: 12}),
        ({}, {}),
    ],
)
def test_train_counts_use_largest_remainder_and_break_ties_by_lower_label(
    sizes, quotas
):
    assert allocate_train_counts(sizes, 0.2) == quotas


def test_stratified_split_is_exact_and_depends_only_on_seed(spark):
    def run_split(num_partitions, seed):
        return collect_sorted_rows(
            stratified_split(
                create_labelled_df(spark, 1603, 401, num_partitions),
                ["id"],
                "y",
                seed=seed,
            )
        )

    assignments = run_split(1, 42)
    expected_counts = {
        (0, "train"): 1282,
        (0, "test"): 321,
        (1, "train"): 321,
        (1, "test"): 80,
    }
    assert Counter(row[1:] for row in assignments) == expected_counts
    assert run_split(7, 42) == assignments
    assert run_split(1, 43) != assignments
    test_counts_by_quartile = Counter(
        key // 501 for key, _, split in assignments if split == "test"
    )
    assert all(70 < test_counts_by_quartile[quartile] < 130 for quartile in range(4))


@pytest.mark.parametrize(
    ("negatives", "positives", "message"),
    [(9, 1, "single row"), (2, 2, "cannot each hold")],
)
def test_infeasible_split_raises_class_balance_error(
    spark, negatives, positives, message
):
    with pytest.raises(ClassBalanceError, match=message):
        stratified_split(create_labelled_df(spark, negatives, positives), ["id"], "y")


def test_null_labels_are_rejected_and_empty_input_is_accepted(spark):
    with pytest.raises(ClassBalanceError, match="have no y"):
        stratified_split(
            make_df(spark, "id bigint, y bigint", [(1, None)]), ["id"], "y"
        )
    assert stratified_split(create_labelled_df(spark, 0, 0), ["id"], "y").isEmpty()
    assert stratified_folds(create_labelled_df(spark, 0, 0), ["id"], "y").isEmpty()


def test_round_robin_fold_allocation_continues_across_classes():
    assert allocate_fold_counts({1: 8, 0: 12}, 5) == {
        1: [2, 2, 2, 1, 1],
        0: [2, 2, 2, 3, 3],
    }


def test_class_with_fewer_rows_than_folds_skips_unallocated_folds(spark):
    folds_df = stratified_folds(create_labelled_df(spark, 3, 3), ["id"], "y")
    assert [fold for _, fold in collect_sorted_rows(folds_df, "id", "fold")] == [
        0,
        1,
        2,
        0,
        3,
        4,
    ]


def test_shuffled_folds_are_balanced_with_composite_key(spark):
    df = create_labelled_df(spark, 83, 21).selectExpr(
        "concat('file ', id % 4) AS name", "id div 4 AS line", "y"
    )
    counts = Counter(
        collect_sorted_rows(
            stratified_folds(df, ["name", "line"], "y", seed=1), "fold", "y"
        )
    )
    assert sorted(counts[fold, 1] for fold in range(5)) == [4, 4, 4, 4, 5]
    assert sorted(counts[fold, 0] + counts[fold, 1] for fold in range(5)) == [
        20,
        21,
        21,
        21,
        21,
    ]
