"""Key-based deduplication for operators that require a unique id per document or vector."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.staging import StagingArea


def deduplicate_by_key(
    df: DataFrame, key_col: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key_col`` and keep the row with the greatest ``order_col`` for each key.

    Keys are counted first, so only the key column is shuffled when all keys are unique. Duplicate keys are
    materialised so Spark knows their size: if they can be broadcast, only the matching rows are shuffled, once.
    """
    non_null_df = df.filter(F.col(key_col).isNotNull())
    duplicate_keys = (
        non_null_df.groupBy(F.col(key_col).alias("key"))
        .agg(F.count("*").alias("rows"))
        .filter("rows > 1")
    )
    if duplicate_keys.isEmpty():
        return non_null_df
    duplicate_keys = StagingArea.keep(duplicate_keys.select("key"))
    row_struct = F.struct("*")
    rank = F.struct(order_col, F.xxhash64(row_struct.cast("string")))
    ranked_df = non_null_df.select(
        F.col(key_col).alias("key"), row_struct.alias("row"), rank.alias("rank")
    )
    deduplicated_df = (
        ranked_df.join(duplicate_keys, "key", "left_semi")
        .groupBy("key")
        .agg(F.max_by("row", "rank").alias("row"))
    )
    return (
        ranked_df.join(duplicate_keys, "key", "left_anti")
        .select("row.*")
        .union(StagingArea.result(deduplicated_df).select("row.*"))
    )


def select_unique_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` (long) and ``text`` (string), deduplicated with ``deduplicate_by_key``."""
    return deduplicate_by_key(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    )
