"""The output folder for training artifacts: models, the run log and reports."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from tabflow.sources import files
from tabflow.sources.models import ModelStore
from tabflow.sources.run_log import RunLog
from tabflow.sources.tables import overwrite_table


@dataclass(frozen=True)
class TrainingRun:
    """The result of a training job.

    Attributes:
        params: The hyperparameters of the published model, as ``BoostingParams`` fields.
        candidates: The number of hyperparameter combinations evaluated.
        best_score: The mean cross-validation score of the best candidate.
        metrics: The row of the ``metrics`` report for each split.
    """

    run_id: int
    model_name: str
    params: dict
    candidates: int
    best_score: float
    metrics: dict[str, dict]


class TrainingFolder:
    """A folder holding the model store (``models``), run log (``runs``) and reports (``reports/<model name>``)."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self.models = ModelStore(spark, files.join(folder, "models"))
        self.log = RunLog(spark, files.join(folder, "runs"))

    def write_report(
        self, model_name: str, report_name: str, df: DataFrame
    ) -> DataFrame:
        """Write a report table for a model and return it read back from storage."""
        return overwrite_table(df, self._reports(model_name), report_name)

    def report(self, model_name: str, report_name: str) -> DataFrame:
        """Read a report table for a model."""
        return self._spark.read.parquet(
            files.join(self._reports(model_name), report_name)
        )

    def finish(self, run: TrainingRun) -> None:
        """Mark ``run`` as complete, meaning its model is published and all its reports are written."""
        self._journal(run.model_name).append(asdict(run))

    def finished_run(self, model_name: str) -> TrainingRun | None:
        """Return the completed run that published ``model_name``, or ``None`` if there is none."""
        record = self._journal(model_name).latest()
        return TrainingRun(**record) if record else None

    def _reports(self, model_name: str) -> str:
        return files.join(
            self._folder, "reports", files.validate_folder_name(model_name)
        )

    def _journal(self, model_name: str) -> files.Journal:
        return files.Journal(self._spark, files.join(self._reports(model_name), "_run"))
