"""Tests for fitting one-hot encoding levels for multiple held-out folds at once."""

from tabflow.operators import preprocessing
from tabflow.operators.frames import collect_small
from tabflow.operators.preprocessing import NO_FOLD, fit_preprocessing_per_fold
from tests.helpers import get_physical_plan, make_df


def test_levels_preserve_types_and_plan_avoids_expand(spark, monkeypatch):
    plans, large_code = [], 2**53 + 1

    def record_plan_and_collect(df, *args):
        plans.append(get_physical_plan(df))
        return collect_small(df, *args)

    monkeypatch.setattr(preprocessing, "collect_small", record_plan_and_collect)
    rows = [
        (0, 10, "10", 1),
        (0, large_code, None, 1),
        (1, 9, "9", None),
        (2, 9, "10", 2),
    ]
    train_df = make_df(spark, "fold int, code bigint, name string, size bigint", rows)
    fitted_by_fold = fit_preprocessing_per_fold(
        train_df, [0, 1, NO_FOLD], [], ["code", "name", "size"]
    )
    assert {
        fold: [feature.levels for feature in fitted.inputs]
        for fold, fitted in fitted_by_fold.items()
    } == {
        0: [(9,), ("10", "9"), (2,)],
        1: [(9, 10, large_code), ("10",), (1, 2)],
        NO_FOLD: [(9, 10, large_code), ("10", "9"), (1, 2)],
    }
    assert ["Expand" in plan for plan in plans] == [False]
