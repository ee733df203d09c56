"""Brute-force reference implementations of the tree algorithms that evaluate every split on every row."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from tabflow.schema import FeatureSpec


class CandidateSplit(NamedTuple):
    feature: str
    cut: float
    gain: float
    goes_left: np.ndarray


TOY_SPEC = FeatureSpec(
    label="y", numeric=("size", "price", "flat"), categorical=("colour", "shape")
)


def make_toy_data(num_rows: int, seed: int = 0) -> pd.DataFrame:
    """Generate synthetic data with a noisy signal, a constant feature, an outlier and non-contiguous category codes."""
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(
        {
            "id": np.arange(num_rows) * 3,
            "size": rng.integers(0, 12, num_rows),
            "price": rng.normal(size=num_rows),
            "flat": 0.1,
            "colour": rng.choice([2, 10, 11, 40], num_rows),
            "shape": rng.integers(0, 3, num_rows),
        }
    )
    signal = 1.5 * pdf["price"] + (pdf["size"] > 7) + 2 * (pdf["colour"] == 10) - 1.8
    pdf["y"] = (signal + rng.logistic(size=num_rows) * 0.6 > 0).astype("int64")
    pdf.loc[0, "price"] = 50.0
    return pdf
