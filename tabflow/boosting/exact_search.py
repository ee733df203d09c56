"""Exact split finding over all distinct feature values, with no binning approximation or global sort.

A single aggregation sums the gradients into a fixed grid of cells per node and feature. This gives the
exact gain at each cell boundary and, because the gain is convex in the sums, an upper bound for all splits
inside the cell. Only cells whose upper bound reaches the best boundary gain are then searched value by value,
also on the executors. The rest are pruned, since they provably cannot contain the best split.

A row goes left if its numeric value is at most ``cut``, or if its category code equals ``cut``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from tabflow.boosting.params import SMALLEST_CURVATURE, BoostingParams
from tabflow.functions.columns import constant_array
from tabflow.operators.frames import collect_bounded
from tabflow.operators.ordering import ROWS_PER_SORT, add_running_totals
from tabflow.sources.workspace import checkpoint

GRID_CELLS = 1024
# Limit on grid cells, and on candidate splits, per tree level. A tree that needs more is too deep to interpret anyway.
MAX_CELLS = 1_000_000
# Gains within this relative tolerance are tied. Ties are broken by lowest feature index, then lowest cut.
GAIN_TOLERANCE = 1e-9
# If the searched cells total at most this many rows, collect every split that beats the boundaries, not just the best.
_SMALL_ROW_COUNT = 20_000
_SUM_AGGREGATES = {"rows": "count(*)", "g": "sum(g)", "h": "sum(h)"}
_CELL_KEY = ["node", "feature_no", "cell"]


class Split(NamedTuple):
    """A node's split, with the row count and gradient and hessian sums of the left child and of the whole node."""

    node: int
    feature_no: int
    cut: float
    gain: float
    left_rows: int
    left_g: float
    left_h: float
    node_rows: int
    node_g: float
    node_h: float

    def sides(self) -> tuple[tuple[int, float, float], ...]:
        """Return ``(rows, g, h)`` for the left and right children."""
        left = self.left_rows, self.left_g, self.left_h
        return left, (
            self.node_rows - self.left_rows,
            self.node_g - self.left_g,
            self.node_h - self.left_h,
        )


class SplitSearch:
    """Finds the best splits for subsets of ``rows``, whose features are in the array column ``x``.

    Args:
        numeric: Number of leading features that are numeric; the rest are category codes.
    """

    def __init__(self, rows: DataFrame, numeric: int, params: BoostingParams):
        self._numeric, self._params = numeric, params
        ranges_df = (
            rows.select(F.posexplode("x"))
            .groupBy("pos")
            .agg(F.min("col"), F.max("col"))
        )
        feature_ranges = sorted(ranges_df.collect())
        min_values = constant_array((low for _, low, _ in feature_ranges), DoubleType())
        cell_widths = constant_array(
            (high / GRID_CELLS - low / GRID_CELLS for _, low, high in feature_ranges),
            DoubleType(),
        )
        grid_position = F.try_divide(
            F.col("value") - F.get(min_values, "feature_no"),
            F.get(cell_widths, "feature_no"),
        )
        self._cell = F.zeroifnull(grid_position).cast("int").alias("cell")

    def best_splits(
        self, gradients: DataFrame, per: Sequence[str], min_gain: float = -math.inf
    ) -> list[Split]:
        """Return the best valid split per ``node`` or ``feature_no``, if its gain exceeds ``min_gain``.

        Args:
            gradients: Rows with features ``x``, their assigned ``node``, gradient ``g`` and hessian ``h``.
        """
        per = list(per)
        values_df = gradients.selectExpr(
            "node", "g", "h", "posexplode(x) AS (feature_no, value)"
        )
        cells = self._cells(values_df)
        cells["floor"] = _min_tied_gain(cells, per).clip(lower=min_gain)
        candidates = cells.loc[np.isfinite(cells["gain"]), list(Split._fields)]
        cells_to_search = cells[
            (cells["lowest"] < cells["cut"]) & (cells["ceiling"] >= cells["floor"])
        ]
        if len(cells_to_search):
            candidates = pd.concat(
                [candidates, self._best_inside(gradients, cells_to_search, per)],
                ignore_index=True,
            )
        tied = candidates[
            (candidates["gain"] >= _min_tied_gain(candidates, per))
            & (candidates["gain"] > min_gain)
        ]
        best = tied.sort_values(["node", "feature_no", "cut"]).drop_duplicates(per)
        return [Split(**row) for row in best.to_dict("records")]

    def _cells(self, values_df: DataFrame) -> pd.DataFrame:
        """Return up to ``GRID_CELLS + 1`` cells per node and feature, each with its boundary gain and upper bound."""
        aggregates = _SUM_AGGREGATES | {
            "rise": "sum(greatest(g, 0D))",
            "lowest": "min(value)",
            "cut": "max(value)",
        }
        grid_df = values_df.groupBy("node", "feature_no", self._cell).agg(
            *_build_aggregates(aggregates)
        )
        cells = collect_bounded(grid_df, MAX_CELLS, "the grid of one tree level")
        cells = cells.sort_by([(name, "ascending") for name in _CELL_KEY]).to_pandas()
        per_feature = cells.groupby(["node", "feature_no"])[list(_SUM_AGGREGATES)]
        totals = per_feature.transform("sum")
        running_totals = per_feature.cumsum()

        stats = {name: column.to_numpy() for name, column in cells.items()}
        is_numeric = stats["feature_no"] < self._numeric
        for name in _SUM_AGGREGATES:
            stats[f"node_{name}"] = totals[name].to_numpy()
            stats[f"left_{name}"] = np.where(
                is_numeric, running_totals[name], stats[name]
            )
            stats[f"before_{name}"] = stats[f"left_{name}"] - stats[name]
        params = self._params
        node_g = stats["node_g"]
        node_h = stats["node_h"]
        is_candidate = (is_numeric | (stats["lowest"] == stats["cut"])) & (
            stats["left_rows"] < stats["node_rows"]
        )
        gains = params.gain(stats["left_g"], stats["left_h"], node_g, node_h)
        stats["gain"] = np.where(
            is_candidate & params.allows(stats["left_h"], node_h), gains, -np.inf
        )

        # The left sums of any valid split inside a cell lie in a bounding box, and a convex gain is maximal at a corner.
        min_weight = params.min_child_weight
        corner_gains = [
            params.gain(
                left_g, np.clip(left_h, min_weight, node_h - min_weight), node_g, node_h
            )
            for left_g in (
                stats["before_g"] + stats["rise"],
                stats["left_g"] - stats["rise"],
            )
            for left_h in (stats["before_h"], stats["left_h"])
        ]
        stats["ceiling"] = np.where(
            node_h >= 2 * min_weight, np.max(corner_gains, axis=0), np.nan
        )
        return pd.DataFrame(stats)

    def _best_inside(
        self, gradients: DataFrame, cells: pd.DataFrame, per: list[str]
    ) -> pd.DataFrame:
        """Return splits inside ``cells`` whose gain reaches ``floor``, including all that could be the best."""
        cell_stats = cells[
            [
                *_CELL_KEY,
                "floor",
                *(
                    f"{prefix}_{name}"
                    for prefix in ("before", "node")
                    for name in _SUM_AGGREGATES
                ),
            ]
        ]
        # Safe to broadcast: a subset of the grid, so at most MAX_CELLS rows of ten numeric columns.
        cells_df = F.broadcast(
            gradients.sparkSession.createDataFrame(
                pa.table(cell_stats.reset_index(drop=True))
            )
        )
        feature_indices = constant_array(
            cells["feature_no"].unique().tolist(), IntegerType()
        )
        value_sums_df = (
            gradients.withColumn("feature_no", F.explode(feature_indices))
            .selectExpr("node", "g", "h", "feature_no", "x[feature_no] AS value")
            .select("*", self._cell)
            .join(cells_df, _CELL_KEY, "left_semi")
            .groupBy(*_CELL_KEY, F.col("value").alias("cut"))
            .agg(*_build_aggregates(_SUM_AGGREGATES))
        )
        max_cell_rows = int(cells["rows"].max())
        value_sums_df = (
            checkpoint(value_sums_df)
            if max_cell_rows > ROWS_PER_SORT
            else value_sums_df
        )
        cumulative_df = add_running_totals(
            value_sums_df,
            _CELL_KEY,
            ["cut"],
            list(_SUM_AGGREGATES),
            largest_group=max_cell_rows,
        ).join(cells_df, _CELL_KEY)
        left_sum_exprs = (
            f"if(feature_no < {self._numeric}, before_{x} + running_{x}, {x}) AS left_{x}"
            for x in _SUM_AGGREGATES
        )
        candidates_df = (
            cumulative_df.selectExpr("*", *left_sum_exprs)
            .selectExpr("*", f"{self._gain_sql()} AS gain")
            .where(f"least(left_h, node_h - left_h) >= {self._params.min_child_weight}")
            .where("left_rows < node_rows AND gain >= floor")
            .selectExpr(*Split._fields)
        )
        if cells["rows"].sum() > _SMALL_ROW_COUNT:
            candidates_df = _filter_best_splits(checkpoint(candidates_df), per)
        return collect_bounded(
            candidates_df, MAX_CELLS, "the list of contending cuts"
        ).to_pandas()

    def _gain_sql(self) -> str:
        """Return ``BoostingParams.gain`` as a SQL expression."""
        reg_alpha = self._params.reg_alpha
        reg_lambda = self._params.reg_lambda
        left_score, right_score, parent_score = (
            f"pow(greatest(abs({g}) - {reg_alpha}D, 0D), 2) / greatest({h} + {reg_lambda}D, {SMALLEST_CURVATURE}D)"
            for g, h in (
                ("left_g", "left_h"),
                ("node_g - left_g", "node_h - left_h"),
                ("node_g", "node_h"),
            )
        )
        return f"{left_score} + {right_score} - {parent_score}"


def _build_aggregates(aggregates: dict[str, str]) -> list:
    return [F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()]


def _min_tied_gain(splits: pd.DataFrame, per: list[str]) -> pd.Series:
    """Return, for each row, the lowest gain that ties with the maximum in its group."""
    max_gain = splits.groupby(per)["gain"].transform("max")
    return max_gain - GAIN_TOLERANCE * max_gain.abs()


def _filter_best_splits(splits_df: DataFrame, per: list[str]) -> DataFrame:
    """Keep the splits tied for the best gain in their group, taking the lowest cut per node, feature and gain."""
    max_gains_df = splits_df.groupBy(*per).agg(F.max("gain").alias("peak"))
    tied_df = splits_df.join(max_gains_df, per).where(
        f"gain >= peak - {GAIN_TOLERANCE} * abs(peak)"
    )
    lowest_cuts_df = tied_df.groupBy("node", "feature_no", "gain").agg(
        F.min(F.struct(*Split._fields)).alias("split")
    )
    return lowest_cuts_df.select("split.*")
