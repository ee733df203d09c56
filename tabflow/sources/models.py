"""Load and save models using a versioned model store or a pair of externally exported tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tabflow.boosting.model import TreeModel
from tabflow.boosting.trees import ROOT, Test, Tree
from tabflow.errors import ModelNotFoundError
from tabflow.operators.frames import collect_small
from tabflow.operators.preprocessing import ONE_HOT, InputColumn, Preprocessing
from tabflow.sources import files
from tabflow.sources.tables import read_table, table_path

_MAX_ROWS = 2_000_000


class ModelStore:
    """A registry of named model versions under ``root``, one of which may be the serving version.

    Each version is a single journal record holding its preprocessing, vocabularies, trees and example
    row, so saves are atomic. The store is created when the first version is saved.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self.root = root
        self._service = files.Journal(spark, files.join(root, "in_service"))

    def location(self, name: str) -> str:
        """Return the folder path of version ``name``."""
        return files.join(self.root, "versions", files.validate_folder_name(name))

    def save(self, name: str, model: TreeModel) -> None:
        """Save ``model`` as version ``name``, replacing any existing version with that name."""
        files.Journal(self._spark, self.location(name)).append(model.to_record())

    def load(self, name: str) -> TreeModel:
        """Load version ``name``, raising ``ModelNotFoundError`` if it is missing or incomplete."""
        location = self.location(name)
        try:
            record = files.Journal(self._spark, location).latest()
            if record is not None:
                return TreeModel.from_record(record)
        except (KeyError, ValueError, Py4JJavaError) as error:
            raise ModelNotFoundError(
                f"model {name!r} at {location} is damaged or unreadable"
            ) from error
        raise ModelNotFoundError(f"no complete model {name!r} at {location}")

    def in_service(self) -> str | None:
        """Return the name of the serving version, or ``None`` if no version has been promoted."""
        return (self._service.latest() or {}).get("name")

    def put_in_service(self, name: str) -> None:
        """Promote version ``name`` to serving. On failure, the serving version is unchanged.

        Raises:
            ModelNotFoundError: The version cannot be loaded.
            UnservableModelError: The version lacks the vocabularies required to score requests.
        """
        self.load(name).vocabularies()
        self._service.append({"name": name})


def load_model(
    spark: SparkSession, source: str, name: str | None = None
) -> tuple[str, TreeModel]:
    """Load ``(name, model)`` from a model store or from a data folder containing the two model tables.

    If ``name`` is omitted, load the store's serving version.
    """
    if name is not None and files.exists(spark, table_path(source, "model_nodes")):
        return name, read_model_tables(spark, source, [name])[name]
    store = ModelStore(spark, source)
    name = name or store.in_service()
    if name is None:
        raise ModelNotFoundError(f"no model is in service at {source}")
    return name, store.load(name)


def load_vocabularies(
    spark: SparkSession, source: str, name: str | None = None
) -> dict[str, tuple[str, ...]]:
    """Load the vocabularies of a model resolved as in ``load_model``. A data folder only needs ``model_inputs``."""
    if name is None or not files.exists(spark, table_path(source, "model_inputs")):
        return load_model(spark, source, name)[1].vocabularies()
    if not (preprocessing_by_model := read_input_tables(spark, source, [name])):
        raise ModelNotFoundError(
            f"the tables at {source} lack the inputs of model {name!r}"
        )
    return preprocessing_by_model[name].vocabularies


def read_input_tables(
    spark: SparkSession, folder: str, model_names: Sequence[str] = ()
) -> dict[str, Preprocessing]:
    """Read the preprocessing of the given models (default: all) from the ``model_inputs`` table."""
    inputs_by_model = defaultdict(list)
    for row in sorted(
        _rows(spark, folder, "model_inputs", model_names),
        key=lambda row: row["input_no"],
    ):
        vocabulary = tuple(row["vocabulary"])
        codes = tuple(range(len(vocabulary)))
        inputs_by_model[row["model_name"]].append(
            InputColumn(
                row["feature"],
                row["treatment"],
                row["center"],
                row["spread"],
                codes,
                vocabulary,
            )
        )
    return {
        name: Preprocessing(tuple(inputs_by_model[name]))
        for name in sorted(inputs_by_model)
    }


def read_model_tables(
    spark: SparkSession, folder: str, model_names: Sequence[str] = ()
) -> dict[str, TreeModel]:
    """Read the given models (default: all) from the ``model_inputs`` and ``model_nodes`` tables."""
    preprocessing = read_input_tables(spark, folder, model_names)
    nodes: dict[str, dict[int, dict]] = defaultdict(lambda: defaultdict(dict))
    for row in _rows(spark, folder, "model_nodes", model_names):
        nodes[row["model_name"]][row["tree_no"]][row["node_no"]] = row
    models = {}
    for name in model_names or preprocessing:
        if name not in preprocessing or name not in nodes:
            raise ModelNotFoundError(
                f"the tables at {folder} lack the inputs or trees of model {name!r}"
            )
        try:
            trees = tuple(
                _build_tree(tree, preprocessing[name])
                for _, tree in sorted(nodes[name].items())
            )
        except KeyError as error:
            raise ModelNotFoundError(
                f"model {name!r} at {folder} lacks the node or input {error}"
            ) from error
        models[name] = TreeModel(preprocessing[name], trees)
    return models


def _rows(
    spark: SparkSession, folder: str, table_name: str, model_names: Sequence[str]
) -> list[dict]:
    df = read_table(spark, folder, table_name)
    return collect_small(
        df.filter(F.col("model_name").isin(*model_names)) if model_names else df,
        _MAX_ROWS,
        table_name,
    )


def _build_tree(nodes: Mapping[int, dict], preprocessing: Preprocessing) -> Tree:
    """Build a tree from node rows, where inputs below a node's ``threshold`` go to its left child."""
    feature_indices = {
        name: feature_index for feature_index, name in enumerate(preprocessing.columns)
    }
    split_conditions: dict[int, Test] = {}
    leaf_values: list[float] = []

    def copy_subtree(source_id: int, target_id: int) -> None:
        row = nodes[source_id]
        if row["is_leaf"]:
            leaf_values.append(row["leaf_value"])
            return
        feature_index = feature_indices[row["feature"]]
        threshold = row["threshold"]
        is_categorical = preprocessing.inputs[feature_index].treatment == ONE_HOT
        if is_categorical and not 0 < threshold <= 1:
            # Both one-hot values (0 and 1) go to the same child, so replace this node with that child.
            copy_subtree(2 * source_id + (threshold <= 0), target_id)
            return
        split_conditions[target_id] = (
            feature_index,
            is_categorical,
            row["category_code"] if is_categorical else threshold,
        )
        copy_subtree(2 * source_id, 2 * target_id)
        copy_subtree(2 * source_id + 1, 2 * target_id + 1)

    copy_subtree(ROOT, ROOT)
    return Tree(split_conditions, tuple(leaf_values))
