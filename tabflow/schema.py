"""Column roles for labelled tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

SPLIT = "split"
TRAIN = "train"
TEST = "test"
FOLD = "fold"
DEFAULT_SEED = 42
MAX_CATEGORIES = 100_000


@dataclass(frozen=True)
class FeatureSpec:
    """Declares a table's binary (0/1) label and feature columns. Name matching is exact and case-sensitive.

    Attributes:
        label: The target column to predict.
        numeric: Features that are centred and scaled.
        categorical: Features that are indexed and one-hot encoded.
        identifier: An integer entity ID column; never used as a feature.
        stray: Irrelevant columns, such as an export index, to drop if present.
        stored_order: The feature order in written tables, if different from the declared order.
        most_categories: The maximum number of category values in a model, summed over all features. Exceeding it
            raises an error instead of truncating, as it usually means free text was treated as categorical.
    """

    label: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    identifier: str | None = None
    stray: tuple[str, ...] = ()
    stored_order: tuple[str, ...] = ()
    most_categories: int = MAX_CATEGORIES

    @property
    def features(self) -> tuple[str, ...]:
        """All features in declared order: numeric, then categorical."""
        return (*self.numeric, *self.categorical)

    @property
    def stored_features(self) -> tuple[str, ...]:
        """All features in the column order of stored tables."""
        return self.stored_order or self.features

    @property
    def required(self) -> tuple[str, ...]:
        """The columns required for training: the label and all features."""
        return (self.label, *self.stored_features)

    def present_in(self, columns: Iterable[str]) -> FeatureSpec:
        """Return a copy of this spec restricted to the features in ``columns``."""
        present = set(columns)
        return replace(
            self,
            numeric=tuple(name for name in self.numeric if name in present),
            categorical=tuple(name for name in self.categorical if name in present),
            stored_order=tuple(name for name in self.stored_order if name in present),
        )

    def undeclared(
        self, columns: Iterable[str], key_columns: Sequence[str]
    ) -> list[str]:
        """Return the ``columns`` that are not a key column, the identifier, the label or a declared feature."""
        known = {*key_columns, self.identifier, *self.required}
        return [name for name in columns if name not in known]
