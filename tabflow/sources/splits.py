"""Train/test splits passed from data preparation to training, stored as four CSV outputs or two Parquet tables.

The CSV round trip is lossless. Line breaks, NULs and percent signs in string values are percent-encoded, so
each row occupies one line and the files stay splittable. Nulls are written as ``%null``.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabflow.functions.columns import column, quoted
from tabflow.operators.frames import run_concurrently, create_small_dataframe
from tabflow.schema import SPLIT, TEST, TRAIN
from tabflow.sources import files
from tabflow.sources.tables import read_table, table_path

logger = logging.getLogger(__name__)

OUTPUTS = {
    f"{split}_{kind}": (split, kind)
    for kind in ("features", "labels")
    for split in (TRAIN, TEST)
}
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": "%null",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_ESCAPES = [(char, f"%{ord(char):02X}") for char in "%\n\r\0"]


@dataclass(frozen=True)
class Splits:
    """Separate feature and label DataFrames. Both have a ``split`` column, and ``key`` is unique within a split."""

    features: DataFrame
    labels: DataFrame
    key: Sequence[str]

    def output(self, name: str) -> DataFrame:
        """Return one of the four outputs, without the ``split`` column."""
        split, kind = OUTPUTS[name]
        return getattr(self, kind).filter(F.col(SPLIT) == split).drop(SPLIT)


class SplitFolder:
    """A folder of four CSV outputs with headers, plus a manifest listing the outputs published together."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = folder
        self._journal = files.Journal(spark, files.join(folder, "_manifest"))

    def withdraw(self) -> None:
        """Invalidate the outputs until the next ``publish`` completes, so readers never mix old and new data."""
        self._journal.append({"schemas": {}, "notes": {}})

    def publish(
        self, splits: Splits, metadata: Mapping[str, object] | None = None
    ) -> list[str]:
        """Overwrite the four outputs and return the names of any that failed. The rest are still written."""
        self.withdraw()
        outputs = {name: splits.output(name) for name in OUTPUTS}
        write_results = run_concurrently(
            self._spark,
            *(partial(self._write, name, df) for name, df in outputs.items()),
        )
        row_counts = {
            name: count
            for name, count in zip(outputs, write_results)
            if count is not None
        }
        schemas = {name: outputs[name].schema.jsonValue() for name in row_counts}
        self._journal.append(
            {
                "key": list(splits.key),
                "schemas": schemas,
                "rows": row_counts,
                "notes": dict(metadata or {}),
            }
        )
        logger.info(
            "published %d of %d outputs to %s", len(schemas), len(outputs), self.folder
        )
        return [name for name in outputs if name not in schemas]

    def notes(self) -> dict:
        """Return the metadata passed to ``publish``, or an empty dict unless all four outputs are published."""
        manifest = self._manifest()
        return manifest["notes"] if manifest["schemas"].keys() == OUTPUTS.keys() else {}

    def outputs(self) -> dict[str, DataFrame]:
        """Read each of the four outputs with the schema it was written with, and validate its row count.

        Raises:
            FileNotFoundError: An output is missing.
            OSError: An output is unreadable, or its row count does not match the manifest.
        """
        manifest = self._manifest()
        outputs = {name: self._read(name, manifest) for name in OUTPUTS}
        try:
            row_counts = run_concurrently(
                self._spark, *(df.count for df in outputs.values())
            )
        except (PySparkException, Py4JJavaError) as error:
            raise OSError(f"an output in {self.folder} is unreadable") from error
        for name, count in zip(outputs, row_counts):
            if count != manifest["rows"][name]:
                raise OSError(
                    f"{name} in {self.folder} has {count} rows, but {manifest['rows'][name]} were written"
                )
        return outputs

    def read(self) -> Splits:
        """Return the validated ``outputs`` as feature and label DataFrames with a ``split`` column."""
        dfs_by_kind: dict[str, list[DataFrame]] = {"features": [], "labels": []}
        for name, df in self.outputs().items():
            split, kind = OUTPUTS[name]
            dfs_by_kind[kind].append(df.withColumn(SPLIT, F.lit(split)))
        return Splits(
            *(reduce(DataFrame.unionByName, dfs) for dfs in dfs_by_kind.values()),
            self._manifest()["key"],
        )

    def scan(self) -> DataFrame:
        """Union the validated ``outputs``, tagging each row with its ``output_name``. Missing columns are null."""
        tagged_dfs = (
            df.select(F.lit(name).alias("output_name"), "*")
            for name, df in reversed(self.outputs().items())
        )
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
        )

    def verify(self) -> DataFrame:
        """Read back each output and return one row with its ``status``, row count, column count and value sum."""
        manifest = self._manifest()
        published_schemas = manifest["schemas"]

        def summarize_output(name: str) -> DataFrame:
            if name not in published_schemas:
                failure_row = {"output_name": name, "status": "failed"}
                stats_schema = "row_count bigint, column_count int, value_sum double"
                return create_small_dataframe(
                    self._spark,
                    [failure_row],
                    f"output_name string, status string, {stats_schema}",
                )
            df = self._read(name, manifest)
            value_exprs = (
                f"zeroifnull(double({quoted(col_name)}))"
                for col_name in df.columns
                if col_name not in manifest["key"]
            )
            return df.selectExpr(
                f"'{name}' AS output_name",
                "'published' AS status",
                "count(*) AS row_count",
                f"{len(df.columns)} AS column_count",
                f"zeroifnull(sum({' + '.join(value_exprs)})) AS value_sum",
            )

        return reduce(DataFrame.unionByName, map(summarize_output, OUTPUTS)).withColumn(
            "published_total", F.lit(len(published_schemas))
        )

    def _manifest(self) -> dict:
        return self._journal.latest() or {"schemas": {}}

    def _write(self, name: str, df: DataFrame) -> int | None:
        """Write one output as CSV and return its row count, or ``None`` if the write fails."""
        observation = Observation()
        try:
            escaped_df = _replace_in_string_columns(df, _ESCAPES).observe(
                observation, F.count("*").alias("rows")
            )
            escaped_df.write.options(**_CSV_OPTIONS).csv(
                files.join(self.folder, name), mode="overwrite"
            )
        except (PySparkException, Py4JJavaError) as error:
            logger.error("could not publish %s to %s: %s", name, self.folder, error)
            return None
        return observation.get["rows"]

    def _read(self, name: str, manifest: dict) -> DataFrame:
        if name not in manifest["schemas"]:
            raise FileNotFoundError(f"{name} has not been published to {self.folder}")
        path = files.require_path(self._spark, files.join(self.folder, name), name)
        reader = self._spark.read.schema(
            StructType.fromJson(manifest["schemas"][name])
        ).options(**_CSV_OPTIONS)
        df = reader.csv(path, enforceSchema=False, mode="FAILFAST")
        return _replace_in_string_columns(
            df, [(code, char) for char, code in reversed(_ESCAPES)]
        )


def _replace_in_string_columns(
    df: DataFrame, replacements: Iterable[tuple[str, str]]
) -> DataFrame:
    def apply_replacements(col: Column) -> Column:
        return reduce(
            lambda acc, pair: F.replace(acc, *map(F.lit, pair)), replacements, col
        )

    return df.withColumns(
        {
            name: apply_replacements(column(name))
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )


def read_split_tables(spark: SparkSession, folder: str) -> Splits:
    """Read the ``split_features`` and ``split_labels`` tables from a data folder."""
    return Splits(
        read_table(spark, folder, "split_features"),
        read_table(spark, folder, "split_labels"),
        ["row_no"],
    )


def read_splits(spark: SparkSession, folder: str) -> Splits:
    """Read the train/test splits in ``folder``, detecting whether they use the Parquet or CSV layout."""
    if files.exists(spark, table_path(folder, "split_features")):
        return read_split_tables(spark, folder)
    return SplitFolder(spark, folder).read()
