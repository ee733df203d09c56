"""Deterministic sampling by hashing row keys, so that reruns and task retries produce the same results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deterministic_uniform(salt: str, *columns: str) -> Column:
    """Return a uniform value in ``[0, 1)`` that depends only on ``salt`` and the given columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(salt), *columns), 11) / float(1 << 53)


def stratified_sample(
    labelled_df: DataFrame, fractions: Mapping[int, float]
) -> DataFrame:
    """Sample ``fractions[target]`` of the rows in each ``target`` class by hashing ``doc_id``."""
    fraction_by_target = F.lit(
        [
            float(fractions.get(target, 0))
            for target in range(max(fractions, default=0) + 1)
        ]
    )
    return labelled_df.filter(
        deterministic_uniform("sample", "doc_id") < F.get(fraction_by_target, "target")
    )
