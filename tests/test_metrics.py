"""Tests for metrics against hand-computed values and for the error bounds of approximate queries."""

import numpy as np
import pytest

from tabflow.customers import CUSTOMER_SPEC
from tabflow.operators import curves, evaluation
from tabflow.queries import metrics, metrics_sql, predictions, predictions_sql, profiles
from tests.helpers import run_sql, make_df

SAMPLE_SCORES = [
    (0, 0.1),
    (0, 0.2),
    (0, 0.4),
    (0, 0.5),
    (0, 0.8),
    (1, 0.4),
    (1, 0.5),
    (1, 0.9),
]


@pytest.fixture(params=["medium_folder", "rough_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def create_scores_df(spark, rows):
    return make_df(spark, "y int, p1 double", rows)


def test_metrics_match_hand_computed_values(spark):
    result = curves.evaluate(create_scores_df(spark, SAMPLE_SCORES), "y").first()
    assert tuple(result) == pytest.approx(
        (8, 4, 1, 2, 1, 0.625, 0.5, 1 / 3, 0.4, 11 / 15)
    )


def test_classification_report_matches_hand_computed_f1(spark):
    report = evaluation.classification_report(
        evaluation.confusion_matrix(create_scores_df(spark, SAMPLE_SCORES), "y")
    )
    expected_f1 = {
        "0": 8 / 11,
        "1": 0.4,
        "accuracy": 0.625,
        "macro avg": 0.563636,
        "weighted avg": 0.604545,
    }
    assert {row.report_row: row.f1 for row in report.collect()} == pytest.approx(
        expected_f1, abs=1e-6
    )


def test_single_class_gives_zero_rates_null_auc_and_omits_missing_class(spark):
    scores_df = create_scores_df(spark, [(0, 0.1), (0, 0.5)])
    result = curves.evaluate(scores_df, "y").first()
    assert (
        result.accuracy,
        result.precision,
        result.recall,
        result.f1,
        result.roc_auc,
    ) == (1, 0, 0, 0, None)
    report = evaluation.classification_report(
        evaluation.confusion_matrix(scores_df, "y")
    ).collect()
    assert {row.report_row: row.f1 for row in report} == {
        "0": 1,
        "accuracy": 1,
        "macro avg": 1,
        "weighted avg": 1,
    }


def test_ninety_percent_accuracy_meets_target(spark):
    scores_df = make_df(
        spark,
        "split string, y int, p1 double",
        [("test", 1, 0.9)] * 9 + [("test", 0, 0.9)],
    )
    assert curves.evaluate_splits(scores_df, "y").first().meets_target is True


def test_approx_roc_auc_is_within_tolerance_for_clustered_scores(spark, any_folder):
    exact = {
        (row["run_id"], row["split"]): row
        for row in run_sql(any_folder, metrics_sql.ROC_AUC).to_pylist()
    }
    estimates = metrics.approx_roc_auc(spark, any_folder).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        expected = exact[row.run_id, row.split]
        assert row.asDict() == expected | {
            "roc_auc": pytest.approx(expected["roc_auc"], abs=0.002)
        }


def test_approx_cardinality_is_within_five_percent(spark, folder):
    prospects = run_sql(folder, "FROM prospects").to_pandas()
    estimates = profiles.approx_cardinality(spark, folder).collect()
    assert sorted(row.column_name for row in estimates) == sorted(prospects.columns)
    for name, count, distinct_count in estimates:
        assert count == prospects[name].count()
        assert distinct_count == pytest.approx(
            prospects[name].nunique(), rel=0.05, abs=1
        )


def test_approx_bin_edges_are_observed_values_near_exact_quantiles(spark, folder):
    train_pdf = run_sql(folder, "FROM split_features WHERE split = 'train'").to_pandas()
    bins_pdf = (
        profiles.approx_feature_bins(spark, folder).toPandas().sort_values("edge_no")
    )
    ranks = np.arange(1, 256) / 256 * len(train_pdf)
    tolerance = 0.001 * len(train_pdf) + 1
    assert (bins_pdf["row_count"] == len(train_pdf)).all()
    for feature in CUSTOMER_SPEC.numeric:
        values = np.sort(train_pdf[feature])
        edges = bins_pdf.loc[bins_pdf["feature"] == feature, "edge"]
        assert edges.is_monotonic_increasing
        assert edges.isin(values).all()
        assert (np.searchsorted(values, edges, "left") <= ranks + tolerance).all()
        assert (np.searchsorted(values, edges, "right") >= ranks - tolerance).all()


def test_approx_score_cutoffs_select_expected_top_percentages(spark, folder):
    p1 = run_sql(folder, predictions_sql.PREDICT_PROSPECTS)["p1"].drop_null().to_numpy()
    cutoffs = sorted(predictions.approx_score_cutoffs(spark, folder).collect())
    assert [row[:2] for row in cutoffs] == [
        (percent, len(p1)) for percent in (1, 5, 10, 20, 50)
    ]
    for percent, count, cutoff in cutoffs:
        assert (p1 > cutoff + 1e-9).sum() <= (percent / 100 + 0.001) * count + 1
        assert (p1 >= cutoff - 1e-9).sum() >= (percent / 100 - 0.001) * count - 1
