"""A many-to-one join that handles skewed join keys on the large side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.operators.frames import collect_small, create_small_dataframe

BROADCAST_BYTES = 32 << 20
_BYTES_PER_ROW = 48
# Skewed keys are salted into buckets this many times smaller than a partition, so that they distribute evenly.
_PIECES_PER_PARTITION = 16
_KEY_HASH = "_key_hash"
_SALTS = "_salts"
_SALT = "_salt"


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``fact_df`` to a lookup table that has at most one row per join key.

    The lookup table is measured and broadcast if it is small. Otherwise both sides are shuffled, and each
    key with more than one partition's share of the fact rows is salted in proportion to its row count.

    Args:
        spread_by: Columns of ``fact_df`` that distinguish rows with the same key; hashed to derive the salt.
        how: ``inner``, ``left`` or ``left_semi``.
    """
    if can_broadcast(lookup_df):
        return fact_df.join(F.broadcast(lookup_df), list(on), how)
    key_hash = F.xxhash64(F.struct(*on).cast("string"))
    skewed_keys = F.broadcast(
        _find_skewed_keys(fact_df.select(key_hash.alias(_KEY_HASH)))
    )
    fact_df, lookup_df = (
        df.withColumn(_KEY_HASH, key_hash).join(skewed_keys, _KEY_HASH, "left")
        for df in (fact_df, lookup_df)
    )
    num_salts = F.coalesce(_SALTS, F.lit(1))
    salted_df = fact_df.withColumn(_SALT, F.pmod(F.hash(*spread_by), num_salts)).drop(
        _KEY_HASH, _SALTS
    )
    replicated_df = lookup_df.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop(_KEY_HASH, _SALTS)
    return salted_df.join(replicated_df, [*on, _SALT], how).drop(_SALT)


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast threshold. Triggers a Spark job."""
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _BYTES_PER_ROW
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def _find_skewed_keys(key_hashes: DataFrame) -> DataFrame:
    """Return the key hashes with over ``1 / num_partitions`` of the rows, and the number of salts for each.

    There are always fewer than ``num_partitions`` such keys, so they are safe to collect.
    """
    num_partitions = int(
        key_hashes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    counts = key_hashes.groupBy(_KEY_HASH).count()
    skew_ratio = F.col("count") / counts.agg(F.sum("count")).scalar() * num_partitions
    num_salts = F.ceil(skew_ratio * _PIECES_PER_PARTITION).alias(_SALTS)
    skewed_keys = collect_small(
        counts.filter(skew_ratio > 1).select(_KEY_HASH, num_salts),
        num_partitions,
        "the hot keys",
    )
    return create_small_dataframe(
        key_hashes.sparkSession, skewed_keys, f"{_KEY_HASH} bigint, {_SALTS} bigint"
    )
