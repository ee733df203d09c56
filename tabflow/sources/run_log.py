"""Experiment tracking table with one row per parameter, metric, tag or classification report of a training run."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import reduce, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tabflow.functions.columns import column, explode_records
from tabflow.functions.metrics import METRIC_NAMES
from tabflow.operators.evaluation import classification_report
from tabflow.operators.frames import create_small_dataframe
from tabflow.schema import SPLIT
from tabflow.sources import files

logger = logging.getLogger(__name__)

PARAM = "param"
METRIC = "metric"
TAG = "tag"
REPORT = "report"
_ENTRY_SCHEMA = "run_id bigint, entry_name string, entry_kind string, num_value double, text_value string"
_REPORT_SCHEMA = "array<struct<report_row: string, precision: double, recall: double, f1: double, support: bigint>>"
_COLUMNS = [
    "run_id",
    "entry_name",
    "experiment",
    "entry_kind",
    "num_value",
    "text_value",
]


def only_warns(write: Callable[..., bool]) -> Callable[..., bool]:
    """Log any exception as a warning and return ``False``, so a tracking failure never loses a trained model."""

    @wraps(write)
    def wrapper(*args, **kwargs) -> bool:
        try:
            return write(*args, **kwargs)
        except Exception as error:
            logger.warning("could not write the run log: %s", error)
            return False

    return wrapper


class RunLog:
    """The experiment tracking table at ``path``, partitioned by ``run_id``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    @only_warns
    def write(self, runs_df: DataFrame, entry_dfs: Sequence[DataFrame]) -> bool:
        """Overwrite the entries of the runs in ``runs_df`` (``run_id``, ``experiment``), leaving other runs intact.

        Entries without a value are dropped. Returns whether the write succeeded.
        """
        non_null_df = reduce(DataFrame.unionByName, entry_dfs).dropna(
            how="all", subset=["num_value", "text_value"]
        )
        output_df = non_null_df.join(
            runs_df.select("run_id", "experiment"), "run_id"
        ).repartition("run_id")
        writer = output_df.write.partitionBy("run_id").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self._path, mode="overwrite")
        return True

    @only_warns
    def write_run(
        self,
        run_id: int,
        experiment: str,
        values_by_kind: Mapping[str, Mapping[str, float | str]],
        evaluation_df: DataFrame,
    ) -> bool:
        """Call ``write`` for a single run, given its named values by entry kind and its per-split evaluation."""
        run = {"run_id": run_id, "experiment": experiment}
        entries = (
            {**run, "entry_name": name, "entry_kind": kind}
            | (
                {"text_value": value}
                if isinstance(value, str)
                else {"num_value": float(value)}
            )
            for kind, named_values in values_by_kind.items()
            for name, value in named_values.items()
        )
        values_df = create_small_dataframe(self._spark, entries, _ENTRY_SCHEMA)
        metrics_df = evaluation_to_entries(
            evaluation_df.withColumn("run_id", F.lit(run_id))
        )
        return self.write(
            create_small_dataframe(
                self._spark, [run], "run_id bigint, experiment string"
            ),
            [values_df, metrics_df],
        )

    def entries(self) -> DataFrame:
        """Return the parameters, metrics and tags of all runs."""
        return self._read().filter(F.col("entry_kind") != REPORT).select(*_COLUMNS)

    def class_reports(self) -> DataFrame:
        """Return the classification report rows for every run and split."""
        reports_df = self._read().filter(F.col("entry_kind") == REPORT)
        report_rows = F.inline(F.from_json("text_value", _REPORT_SCHEMA))
        return reports_df.select(
            "run_id", F.col("entry_name").alias(SPLIT), report_rows
        )

    def _read(self) -> DataFrame:
        path = files.require_path(self._spark, self._path, "the run log")
        return self._spark.read.schema(f"{_ENTRY_SCHEMA}, experiment string").parquet(
            path
        )


def columns_to_entries(runs_df: DataFrame, kind: str) -> DataFrame:
    """Unpivot a DataFrame with one row per ``run_id`` into one entry per run and column."""

    def build_entry(name: str) -> dict:
        is_numeric = isinstance(runs_df.schema[name].dataType, NumericType)
        return {
            "entry_name": F.lit(name),
            "num_value": (column(name) if is_numeric else F.lit(None)).cast("double"),
            "text_value": (F.lit(None) if is_numeric else column(name)).cast("string"),
        }

    entries = explode_records(
        build_entry(name) for name in runs_df.columns if name != "run_id"
    )
    return runs_df.select("run_id", F.lit(kind).alias("entry_kind"), entries)


def evaluation_to_entries(evaluation_df: DataFrame) -> DataFrame:
    """Build metric entries (e.g. ``test_recall``) and a classification report entry per ``run_id`` and ``split``."""
    metrics_df = evaluation_df.unpivot(
        ["run_id", SPLIT], [*METRIC_NAMES, "roc_auc"], "metric", "num_value"
    ).select(
        "run_id",
        F.concat_ws("_", SPLIT, "metric").alias("entry_name"),
        F.lit(METRIC).alias("entry_kind"),
        "num_value",
    )
    report_rows = F.sort_array(
        F.collect_list(F.struct("report_row", "precision", "recall", "f1", "support"))
    )
    reports_df = (
        classification_report(evaluation_df, ["run_id", SPLIT])
        .groupBy("run_id", F.col(SPLIT).alias("entry_name"))
        .agg(
            F.lit(REPORT).alias("entry_kind"),
            F.to_json(report_rows).alias("text_value"),
        )
    )
    return metrics_df.unionByName(reports_df, allowMissingColumns=True)
