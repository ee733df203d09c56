"""Local Spark session setup and context managers for temporary configuration."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession


def get_local_session(
    app_name: str = "tabflow", cores: int | str = "*", memory: str = "8g"
) -> SparkSession:
    """Get or create a local session. On a cluster, use the ``spark-submit`` session instead."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` within a ``with`` block, without overriding any already set on the session."""
    defaults = {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in defaults.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in defaults:
            spark.conf.unset(name)


def disable_batch_byte_limit(spark: SparkSession) -> AbstractContextManager[None]:
    """Disable the Arrow batch byte limit within a ``with`` block, unless the session sets it explicitly.

    Use this only when sending numeric data to Python, where the row limit already keeps batches small.
    With any byte limit below the maximum, Spark recomputes the size of every column in a batch after each row.
    """
    return default_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}
    )
