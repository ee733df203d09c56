"""Command-line interface: ``python -m tabflow <job> ...`` or ``spark-submit tabflow/__main__.py <job> ...``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from tabflow.boosting.search_space import SearchEffort
from tabflow.customers import CUSTOMER_SPEC
from tabflow.plans.prepare import prepare_dataset
from tabflow.plans.register import register_uploads
from tabflow.plans.release import release
from tabflow.plans.score import OUTCOME, score_submitted_forms
from tabflow.plans.search import ACCURACY_OBJECTIVE, RECALL_OBJECTIVE
from tabflow.plans.train import train_model
from tabflow.schema import MAX_CATEGORIES, FeatureSpec
from tabflow.sources.models import ModelStore, load_vocabularies
from tabflow.sources.training_folder import TrainingFolder
from tabflow.streaming.ingest import start_ingest
from tabflow.streaming.retrain import start_retraining
from tabflow.streaming.runtime import TriggerConfig
from tabflow.streaming.scorer import start_scoring

_GOALS_BY_SCORING = {
    goal.scoring: goal for goal in (ACCURACY_OBJECTIVE, RECALL_OBJECTIVE)
}
_OPTIONS = {
    "--upload-id": {
        "type": int,
        "help": "the number that a folder of files needs; higher is later",
    },
    "--infer-columns": {
        "action": "store_true",
        "help": "skip absent features and keep undeclared numeric columns",
    },
    "--vocabularies": {
        "nargs": 2,
        "metavar": ("MODELS", "NAME"),
        "help": "the model that the category codes follow",
    },
    "--most-categories": {
        "type": int,
        "default": MAX_CATEGORIES,
        "help": "the most category values in a model",
    },
    "--goal": {
        "choices": _GOALS_BY_SCORING,
        "default": ACCURACY_OBJECTIVE.scoring,
        "help": "what the search optimises",
    },
    "--candidates": {"type": int, "help": "try only this many parameter combinations"},
    "--trees": {"type": int, "help": "fit at most this many trees per model"},
    "--model": {"help": "the name of the model version"},
    "--poll-seconds": {
        "type": float,
        "help": "keep running, and look for new files this often",
    },
    "--files-per-batch": {
        "type": int,
        "help": "take at most this many files at a time",
    },
}
_SEARCH_OPTIONS = "--candidates --trees"
_STREAM_OPTIONS = "--poll-seconds --files-per-batch"


def _register(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a folder of CSV files, or a table of uploaded lines, to a named dataset."""
    register_uploads(
        spark, args.source, args.root, args.name, args.upload_id
    ).contents().show(truncate=False)


def _prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean and encode a dataset, then write stratified train and test splits."""
    prepare_dataset(
        spark, args.dataset, args.output, infer_columns=args.infer_columns
    ).verify().show()


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tune hyperparameters, then publish and evaluate a new model version."""
    vocabularies = args.vocabularies and load_vocabularies(spark, *args.vocabularies)
    inputs = (
        args.splits,
        args.search_grids,
        args.output,
        _GOALS_BY_SCORING[args.goal],
        _build_search_budget(args),
    )
    run = train_model(
        spark,
        *inputs,
        model_name=args.model,
        spec=_build_feature_spec(args),
        vocabularies=vocabularies,
    )
    print(f"published the model {run.model_name}")
    TrainingFolder(spark, args.output).report(run.model_name, "metrics").show()


def _promote(spark: SparkSession, args: argparse.Namespace) -> None:
    """Promote a published model version to serving, or roll back to an earlier one."""
    ModelStore(spark, args.models).put_in_service(args.name)


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a table of submitted forms, using the serving model by default."""
    results = score_submitted_forms(
        spark, args.requests, args.form_fields, args.models, args.model, args.output
    )
    results.groupBy(OUTCOME, "action").count().show()


def _release(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run register, prepare, train and score in order, then promote the new model."""
    inputs = args.uploads, args.search_grids, args.requests, args.form_fields
    release(
        spark,
        *inputs,
        args.home,
        _build_search_budget(args),
        args.upload_id,
        _build_feature_spec(args),
    ).show(vertical=True)


def _score_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score forms as they arrive, using the current serving model by default."""
    inputs = args.source, args.form_fields, args.models, args.model
    start_scoring(
        spark, *inputs, args.output, args.progress, _build_trigger_config(args)
    ).awaitTermination()


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert incoming uploads into a table with one row per customer."""
    start_ingest(
        spark, args.source, args.output, args.progress, _build_trigger_config(args)
    ).awaitTermination()


def _retrain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train and promote a model whenever uploads arrive."""
    paths = args.source, args.search_grids, args.home, args.progress
    start_retraining(
        spark, *paths, _build_search_budget(args), _build_trigger_config(args)
    ).awaitTermination()


_JOBS: dict[str, tuple[Callable[[SparkSession, argparse.Namespace], None], str]] = {
    "register": (_register, "source root name --upload-id"),
    "prepare": (_prepare, "dataset output --infer-columns"),
    "train": (
        _train,
        f"splits search_grids output --goal --model --vocabularies --most-categories {_SEARCH_OPTIONS}",
    ),
    "promote": (_promote, "models name"),
    "score": (_score, "requests form_fields models output --model"),
    "release": (
        _release,
        f"uploads search_grids requests form_fields home --upload-id --most-categories {_SEARCH_OPTIONS}",
    ),
    "score-stream": (
        _score_stream,
        f"source form_fields models output progress --model {_STREAM_OPTIONS}",
    ),
    "ingest": (_ingest, f"source output progress {_STREAM_OPTIONS}"),
    "retrain": (
        _retrain,
        f"source search_grids home progress {_SEARCH_OPTIONS} {_STREAM_OPTIONS}",
    ),
}


def _build_search_budget(args: argparse.Namespace) -> SearchEffort:
    return SearchEffort(args.candidates, args.trees)


def _build_feature_spec(args: argparse.Namespace) -> FeatureSpec:
    return replace(CUSTOMER_SPEC, most_categories=args.most_categories)


def _build_trigger_config(args: argparse.Namespace) -> TriggerConfig:
    return TriggerConfig(args.files_per_batch, args.poll_seconds)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="tabflow", description="Prepare data, train models and score requests."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (handler, arguments) in _JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        job_parser.set_defaults(run=handler)
        for argument in arguments.split():
            job_parser.add_argument(argument, **_OPTIONS.get(argument, {}))
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tabflow").setLevel(logging.INFO)
    args.run(
        SparkSession.builder.appName("tabflow")
        .config("spark.ui.enabled", "false")
        .getOrCreate(),
        args,
    )
