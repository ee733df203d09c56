"""Small interpretable models built with exact split finding: per-feature gains, a single tree and a scorecard.

All start from a base probability of 0.5 and expect rows with no missing values, a 0/1 label and encoded categories.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabflow.boosting.exact_search import Split, SplitSearch
from tabflow.boosting.params import BoostingParams
from tabflow.boosting.trees import ROOT
from tabflow.functions.columns import constant_array, quoted
from tabflow.functions.metrics import class_weight, log_loss_from_margin
from tabflow.operators.frames import cached, create_small_dataframe
from tabflow.schema import FeatureSpec

# The splits chosen so far are passed to tasks as a single constant array, ``all_made``. This keeps the
# generated code identical across passes, so it is compiled only once.
_SPLIT_SCHEMA = "node int, feature_no int, is_number boolean, cut double, left_value double, right_value double"
_GOES_LEFT = (
    "if(made.is_number, x[made.feature_no] <= made.cut, x[made.feature_no] = made.cut)"
)
_LEAF_VALUE = f"if({_GOES_LEFT}, made.left_value, made.right_value)"
_NODE_ID = f"aggregate(all_made, {ROOT}, (n, made) -> if(n = made.node, 2 * n + int(NOT {_GOES_LEFT}), n))"
_MARGIN = f"aggregate(all_made, 0D, (margin, made) -> margin + {_LEAF_VALUE})"
_SPLIT_COLUMNS = "feature string, cut double, gain double"
_LEAF_VALUE_COLUMNS = "left_value double, right_value double"


def best_split_per_feature(
    train: DataFrame, spec: FeatureSpec, params: BoostingParams
) -> DataFrame:
    """Return the best valid root split for each feature, even if its gain is negative."""
    with _cached_split_search(train, spec, params) as (df, search):
        splits = search.best_splits(_compute_gradients(df), per=["feature_no"])
    records = (
        _split_to_dict(split, spec, params)
        | {
            "left_rows": split.left_rows,
            "right_rows": split.node_rows - split.left_rows,
        }
        for split in splits
    )
    schema = (
        f"{_SPLIT_COLUMNS}, left_rows bigint, right_rows bigint, {_LEAF_VALUE_COLUMNS}"
    )
    return create_small_dataframe(train.sparkSession, records, schema)


def grow_tree(train: DataFrame, spec: FeatureSpec, params: BoostingParams) -> DataFrame:
    """Grow the first tree of a boosting run and return one row per node."""
    splits: dict[int, Split] = {}
    with _cached_split_search(train, spec, params) as (df, search):
        node_stats = {
            ROOT: _compute_gradients(df)
            .selectExpr("count(*)", "zeroifnull(sum(g))", "zeroifnull(sum(h))")
            .first()
        }
        for depth in range(params.max_depth):
            gradients = _compute_gradients(
                _with_splits(df, splits.values(), spec, params), node=_NODE_ID
            )
            if not (
                new_splits := search.best_splits(
                    gradients.filter(f"node >= {2**depth}"), ["node"], params.gamma
                )
            ):
                break
            for split in new_splits:
                splits[split.node] = split
                node_stats[2 * split.node], node_stats[2 * split.node + 1] = (
                    split.sides()
                )
    records = (
        {"node_no": node, "row_count": row_count}
        | (
            _split_to_dict(splits[node], spec, params)
            if node in splits
            else {"leaf_value": params.leaf_value(g, h)}
        )
        for node, (row_count, g, h) in node_stats.items()
    )
    return create_small_dataframe(
        train.sparkSession,
        records,
        f"node_no int, row_count bigint, {_SPLIT_COLUMNS}, leaf_value double",
    )


def boost_stumps(
    train: DataFrame, spec: FeatureSpec, params: BoostingParams
) -> DataFrame:
    """Fit a scorecard of up to ``n_estimators`` decision stumps, with the weighted ``log_loss`` after each round."""
    stumps: list[Split] = []
    with _cached_split_search(train, spec, params) as (df, search):
        while len(stumps) < params.n_estimators:
            gradients = _compute_gradients(
                _with_splits(df, stumps, spec, params), margin=_MARGIN
            )
            if not (
                new_splits := search.best_splits(gradients, ["node"], params.gamma)
            ):
                break
            stumps += new_splits
        losses = _compute_staged_losses(_with_splits(df, stumps, spec, params))
    records = (
        {"round_no": round_no, **_split_to_dict(stump, spec, params), "log_loss": loss}
        for round_no, (stump, loss) in enumerate(zip(stumps, losses), start=1)
    )
    return create_small_dataframe(
        train.sparkSession,
        records,
        f"round_no int, {_SPLIT_COLUMNS}, {_LEAF_VALUE_COLUMNS}, log_loss double",
    )


@contextmanager
def _cached_split_search(
    train: DataFrame, spec: FeatureSpec, params: BoostingParams
) -> Iterator[tuple[DataFrame, SplitSearch]]:
    label = F.col(spec.label)
    features = F.array(*map(quoted, spec.features)).cast("array<double>")
    columns = (
        label.alias("y"),
        class_weight(label, params.class_weight).alias("w"),
        features.alias("x"),
    )
    with cached(train.select(*columns)) as df:
        yield df, SplitSearch(df, len(spec.numeric), params)


def _with_splits(
    df: DataFrame, splits: Iterable[Split], spec: FeatureSpec, params: BoostingParams
) -> DataFrame:
    split_records = (
        split._asdict()
        | _split_to_dict(split, spec, params)
        | {"is_number": split.feature_no < len(spec.numeric)}
        for split in splits
    )
    return df.withColumn(
        "all_made", constant_array(split_records, StructType.fromDDL(_SPLIT_SCHEMA))
    )


def _compute_gradients(
    df: DataFrame, node: str = str(ROOT), margin: str = "0D"
) -> DataFrame:
    scored_df = df.selectExpr(
        "y", "w", "x", f"{node} AS node", f"1 / (1 + exp(-{margin})) AS p"
    )
    return scored_df.selectExpr("x", "node", "w * (p - y) AS g", "w * p * (1 - p) AS h")


def _compute_staged_losses(df: DataFrame) -> Sequence[float]:
    """Return the weighted mean loss after each stump, pre-aggregating rows with the same label and leaf values."""
    grouped_df = df.groupBy(
        "y", F.expr(f"transform(all_made, made -> {_LEAF_VALUE}) AS steps")
    ).agg(F.sum("w").alias("w"))
    margins_sql = "transform(steps, (_, no) -> aggregate(slice(steps, 1, no + 1), 0D, (total, step) -> total + step))"
    staged_df = grouped_df.selectExpr(
        "y", "w", f"posexplode({margins_sql}) AS (stage, margin)"
    )
    loss = F.sum(
        F.col("w") * log_loss_from_margin(F.col("y"), F.col("margin"))
    ) / F.sum("w")
    return [
        value for _, value in sorted(staged_df.groupBy("stage").agg(loss).collect())
    ]


def _split_to_dict(split: Split, spec: FeatureSpec, params: BoostingParams) -> dict:
    left_value, right_value = (
        float(params.leaf_value(g, h)) for _, g, h in split.sides()
    )
    split_fields = {
        "feature": spec.features[split.feature_no],
        "cut": split.cut,
        "gain": split.gain,
    }
    return split_fields | {"left_value": left_value, "right_value": right_value}
