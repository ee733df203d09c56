"""Convert a model's margin into sales-facing outputs: probability, class, confidence and recommended action."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECISION_THRESHOLD = 0.5


def sigmoid(margin: Column) -> Column:
    """Convert the log-odds ``margin`` to a probability."""
    return 1 / (1 + F.exp(-margin))


def is_predicted_positive(p1: Column) -> Column:
    """Check whether class 1 is predicted. A probability of exactly 0.5 predicts class 0."""
    return p1 > DECISION_THRESHOLD


def predicted_class(p1: Column) -> Column:
    """Return the predicted class (1 or 0), or null if the probability is null."""
    return is_predicted_positive(p1).cast("long")


def prediction_columns(p1: Column) -> dict[str, Column]:
    """Return the prediction output columns, keyed by name. All are null if ``p1`` is null."""
    p0_pct, p1_pct = 100 * (1 - p1), 100 * p1
    is_positive = is_predicted_positive(p1)

    def choose_by_class(if_positive: Column | str, if_negative: Column | str) -> Column:
        return F.when(is_positive, if_positive).when(~is_positive, if_negative)

    return {
        "prediction": predicted_class(p1),
        "verdict": choose_by_class("likely", "not_likely"),
        "confidence_pct": choose_by_class(p1_pct, p0_pct),
        "p0_pct": p0_pct,
        "p1_pct": p1_pct,
        "p0_delta": p0_pct - 50,
        "p1_delta": p1_pct - 50,
        "action": choose_by_class("follow_up", "other_marketing"),
    }
