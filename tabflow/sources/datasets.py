"""Named datasets of uploaded files, where a later upload fully replaces the file with the same name.

Lines are partitioned by ``upload_id``, so readers can prune uploads whose files have all been superseded.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.operators.csv_lines import FILE_VERSION_KEY
from tabflow.operators.frames import collect_small
from tabflow.operators.joins import lookup_join
from tabflow.sources import files
from tabflow.sources.table_store import TableStore
from tabflow.sources.uploads import LINE_COLUMNS

_VERSIONS, _LINES = "versions", "lines"
_MAX_UPLOADS = 1_000_000


def record_versions(store: TableStore, lines: DataFrame) -> DataFrame:
    """Append the new file versions in ``lines`` to ``store`` and return those that are now current."""
    incoming_versions = lines.select(*FILE_VERSION_KEY).distinct()
    if not store.has(_VERSIONS):
        store.append(_VERSIONS, incoming_versions)
        return get_current_versions(store)
    new_versions = store.append(
        _VERSIONS,
        incoming_versions.join(store.read(_VERSIONS), FILE_VERSION_KEY, "left_anti"),
    )
    return get_current_versions(store).join(new_versions, FILE_VERSION_KEY, "left_semi")


def get_current_versions(store: TableStore) -> DataFrame:
    """Return the highest ``upload_id`` recorded in ``store`` for each ``file_name``."""
    return (
        store.read(_VERSIONS)
        .groupBy("file_name")
        .agg(F.max("upload_id").alias("upload_id"))
    )


def filter_by_versions(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Filter ``lines`` to the given file versions, pruning the partitions of other uploads."""
    uploads = collect_small(
        versions.select("upload_id").distinct(), _MAX_UPLOADS, "the list of uploads"
    )
    upload_ids_sql = ", ".join(f"{row['upload_id']}L" for row in uploads)
    pruned = lines.filter(f"upload_id IN ({upload_ids_sql or 'NULL'})")
    return lookup_join(
        pruned, versions, FILE_VERSION_KEY, spread_by=["line_no"], how="left_semi"
    )


def in_current_files(store: TableStore, lines: DataFrame) -> DataFrame:
    """Filter ``lines`` to the current file versions in ``store``."""
    return filter_by_versions(lines, get_current_versions(store))


class Dataset:
    """A dataset stored at ``path``, created on its first registration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path

    @classmethod
    def named(cls, spark: SparkSession, root: str, name: str) -> Dataset:
        """Return the dataset ``name`` under ``root``."""
        return cls(spark, files.join(root, files.validate_folder_name(name)))

    @property
    def revision(self) -> int:
        """The number of registrations that added new file versions."""
        return self._store().revision

    def register(self, lines: DataFrame) -> bool:
        """Store, unchanged, the files in ``lines`` that are newer than their stored versions.

        Only these files are written, regardless of the dataset's size. Returns True if any version
        was not yet registered; otherwise this is a no-op and returns False.
        """
        store = self._store()
        if (
            store.has(_VERSIONS)
            and lines.select(*FILE_VERSION_KEY)
            .distinct()
            .subtract(store.read(_VERSIONS))
            .isEmpty()
        ):
            return False
        new_lines = filter_by_versions(lines, record_versions(store, lines)).select(
            *LINE_COLUMNS
        )
        store.append(
            _LINES,
            new_lines,
            partition_by=["upload_id"],
            live=partial(in_current_files, store),
            read_back=False,
        )
        store.commit()
        return True

    def lines(self) -> DataFrame:
        """Return the lines of the current file versions."""
        store = self._store()
        return in_current_files(store, store.read(_LINES))

    def outdated(self, lines: DataFrame) -> DataFrame:
        """Return the files whose latest version in ``lines`` is superseded by a version in the dataset."""
        latest_versions = lines.groupBy("file_name").agg(
            F.max("upload_id").alias("upload_id")
        )
        return latest_versions.join(
            get_current_versions(self._store()), FILE_VERSION_KEY, "left_anti"
        )

    def contents(self) -> DataFrame:
        """Return one row per file with its current version, version count, line count and byte count."""
        store = self._store()
        versions = (
            store.read(_VERSIONS)
            .groupBy("file_name")
            .agg(
                F.max("upload_id").alias("upload_id"),
                F.count("*").alias("version_count"),
            )
        )
        sizes = (
            self.lines()
            .groupBy(*FILE_VERSION_KEY)
            .agg(
                F.count("*").alias("line_count"),
                F.sum(F.octet_length("line_text")).alias("byte_count"),
            )
        )
        return versions.join(sizes, FILE_VERSION_KEY)

    def _store(self) -> TableStore:
        return TableStore(self._spark, self.path)
