"""Registration: ingest uploaded files into a named dataset."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import SparkSession

from tabflow.sources.datasets import Dataset
from tabflow.sources.uploads import read_upload_folders, read_uploads
from tabflow.sources.workspace import temporary_checkpoints

logger = logging.getLogger(__name__)


@temporary_checkpoints()
def register_uploads(
    spark: SparkSession,
    source: str,
    root: str,
    name: str,
    upload_id: int | Mapping[str, int] | None = None,
) -> Dataset:
    """Upsert the files at ``source`` into the dataset ``name`` under ``root``, creating it if needed.

    A file fully replaces a stored file with the same name and a lower ``upload_id``. The change is a
    single commit, and registering the same upload again is a no-op, so the job is idempotent.

    Args:
        source: A folder, whose files are identified by their relative paths, or a Parquet table of numbered
            lines from any number of uploads.
        upload_id: The folder's sequence number; higher is newer. File timestamps are ignored. For a backlog of
            uploads, pass a mapping from folder names directly under ``source`` to sequence numbers. The uploads
            then share one set of Spark jobs and yield the same files as registering them one at a time.

    Raises:
        FileNotFoundError: ``source`` or a backlog folder is missing or unreadable.
        ValueError: ``source`` is a folder of files and no ``upload_id`` is given.
    """
    if isinstance(upload_id, Mapping):
        lines = read_upload_folders(spark, source, upload_id)
    else:
        lines = read_uploads(spark, source, upload_id, every_file=True)
    dataset = Dataset.named(spark, root, name)
    changed = dataset.register(lines)
    logger.info(
        "%s brought %s to %s",
        source,
        "new files" if changed else "nothing new",
        dataset.path,
    )
    if dataset.revision > 1 and (outdated_count := dataset.outdated(lines).count()):
        logger.warning(
            "%d files of %s are older than those in %s, which stay",
            outdated_count,
            source,
            dataset.path,
        )
    return dataset
