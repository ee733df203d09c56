"""Tests for physical plan properties that matter at scale but do not show up in results on small data."""

import re

import pytest

from tabflow.operators.sampling import stratified_folds, stratified_split
from tabflow.queries import features, metrics, predictions, profiles, uploads
from tests.helpers import get_physical_plan


@pytest.mark.parametrize(
    "query",
    [
        predictions.best_product_to_pitch,
        predictions.compare_models,
        predictions.follow_up_list,
        predictions.form_code_impact,
        predictions.model_save_load,
        predictions.request_outcomes,
    ],
)
def test_scoring_uses_single_vectorized_udf_pass(spark, small_folder, query):
    plan = get_physical_plan(query(spark, small_folder))
    assert (plan.count("ArrowEvalPython"), plan.count("BatchEvalPython")) == (1, 0)


@pytest.mark.parametrize(
    "query",
    [
        features.stratified_split,
        features.label_encode,
        features.assemble_features,
        profiles.drop_incomplete,
    ],
)
def test_row_wise_queries_do_not_shuffle(spark, small_folder, query):
    assert "Exchange" not in get_physical_plan(query(spark, small_folder))


def test_top_n_uses_partial_window_group_limit(spark, small_folder):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(predictions.follow_up_list(spark, small_folder)),
    )


def test_roc_auc_window_is_partitioned_by_key_range_not_by_run(spark, small_folder):
    plan = get_physical_plan(metrics.roc_auc(spark, small_folder))
    assert set(re.findall(r"windowspecdefinition\((\w+)#\d+, falling", plan)) == {
        "_range"
    }


def test_filter_does_not_duplicate_csv_parsing(spark, small_folder):
    plan = get_physical_plan(uploads.csv_scan(spark, small_folder).filter("age > 30"))
    assert plan.count("regexp_extract_all(concat(line_text") == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_folder, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "2000")
    assert "EqualTo(split,test)" in get_physical_plan(
        metrics.threshold_sweep(spark, small_folder)
    )
    assert "monthly_income" not in get_physical_plan(
        profiles.class_distribution(spark, small_folder)
    )


def test_split_or_fold_filter_does_not_duplicate_sampling_hash(spark):
    df = spark.range(100).selectExpr("id", "id % 2 AS y")
    test_df = stratified_split(df, ["id"], "y").filter("split = 'test'")
    fold_df = stratified_folds(df, ["id"], "y", seed=1).filter("fold = 0")
    assert [
        (subset_df.count(), get_physical_plan(subset_df).count("xxhash64"))
        for subset_df in (test_df, fold_df)
    ] == [(20, 1), (20, 1)]
