"""A fitted model: preprocessing and trees in one object that scores batch and streaming tables alike."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tabflow.boosting.trees import BatchRouter, Tree
from tabflow.errors import UnservableModelError
from tabflow.functions.columns import encode_category
from tabflow.functions.decisions import predicted_class, sigmoid
from tabflow.functions.records import Record, align_record, record_of
from tabflow.operators.preprocessing import ONE_HOT, Preprocessing


class BatchScorer(NamedTuple):
    """Walks trees on Arrow batches. As nested CASE expressions they would overflow code generation."""

    scaling: tuple[tuple[float, float], ...]
    trees: tuple[Tree, ...]
    base_margin: float

    def scaled(self, inputs: Sequence[pa.Array]) -> list[np.ndarray]:
        """The inputs as the trees see them; a null becomes NaN."""
        numbers = (
            array.cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)
            for array in inputs
        )
        return [
            (values - center) / spread
            for values, (center, spread) in zip(numbers, self.scaling)
        ]

    def stages(self, columns: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
        """The rows' log-odds after each tree."""
        return islice(
            accumulate(
                map(BatchRouter(columns).values, self.trees), initial=self.base_margin
            ),
            1,
            None,
        )

    def margins(self, *inputs: pa.Array) -> pa.Array:
        """The rows' log-odds after the last tree; null for a row with a gap."""
        columns = self.scaled(inputs)
        start = np.full(len(columns[0]), self.base_margin)
        has_gap = np.logical_or.reduce([np.isnan(column) for column in columns])
        return pa.array(
            sum(map(BatchRouter(columns).values, self.trees), start), mask=has_gap
        )


@dataclass(frozen=True)
class TreeModel:
    """Boosted trees over scaled and one-hot encoded inputs.

    Attributes:
        base_margin: The log-odds before the first tree.
        example: One training row, to show callers what the model expects.
    """

    preprocessing: Preprocessing
    trees: tuple[Tree, ...]
    base_margin: float = 0.0
    example: dict | None = None

    def first_trees(self, trees: int) -> TreeModel:
        """The model as it was after that many trees."""
        return replace(self, trees=self.trees[:trees])

    def vocabularies(self) -> dict[str, tuple[str, ...]]:
        """The texts behind the codes of each category; ``UnservableModelError`` if a category has none."""
        vocabularies = self.preprocessing.vocabularies
        if nameless := [name for name, texts in vocabularies.items() if not texts]:
            raise UnservableModelError(
                f"the model was fitted on codes alone and has no vocabularies for {nameless}"
            )
        return vocabularies

    def encode(self, record: Record) -> Record:
        """``record`` with its category texts in this model's codes; an unknown text matches no code."""
        vocabularies = self.vocabularies()
        return {
            name: (
                encode_category(value.cast("string"), vocabularies[name])
                if name in vocabularies
                else value
            )
            for name, value in record.items()
        }

    def probability(self, record: Record) -> Column:
        """The probability of class 1 for a record whose categories are model codes.

        An input that the record lacks counts as 0. A null or NaN in one that it has gives null.
        """
        margins = F.arrow_udf(self.scorer().margins, DoubleType())
        return sigmoid(
            margins(*align_record(record, self.preprocessing.columns).values())
        )

    def scorer(self) -> BatchScorer:
        """The part of the model that tasks need."""
        inputs = self.preprocessing.inputs
        scaling = tuple(
            (0.0, 1.0) if item.treatment == ONE_HOT else (item.center, item.spread)
            for item in inputs
        )
        return BatchScorer(scaling, self.trees, self.base_margin)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``p1`` and ``prediction`` to a table whose categories are model codes."""
        scored = df.withColumn("p1", self.probability(record_of(df)))
        return scored.withColumn("prediction", predicted_class(F.col("p1")))

    def to_record(self) -> dict:
        """The model as plain data for JSON."""
        trees = [
            {
                "tests": [[node, *test] for node, test in tree.tests.items()],
                "values": tree.values,
            }
            for tree in self.trees
        ]
        return {
            **vars(self),
            "preprocessing": self.preprocessing.to_record(),
            "trees": trees,
        }

    @classmethod
    def from_record(cls, record: dict) -> TreeModel:
        """The inverse of ``to_record``."""
        trees = tuple(
            Tree(
                {node: tuple(test) for node, *test in tree["tests"]},
                tuple(tree["values"]),
            )
            for tree in record["trees"]
        )
        return cls(
            Preprocessing.from_record(record["preprocessing"]),
            trees,
            record["base_margin"],
            record["example"],
        )
