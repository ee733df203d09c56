"""Helpers for embedding tables, which have a ``vec_id`` column and a numeric array column ``embedding``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tabflow.llm.arrays import flatten


def is_valid_vector(vector_col: str) -> Column:
    """Return whether a vector is non-null, nonzero and has only finite components."""
    all_finite = F.forall(
        vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    return F.coalesce(all_finite & F.exists(vector_col, lambda x: x != 0), F.lit(False))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    return flatten(vectors)[0].astype(np.float64).reshape(len(vectors), -1)
