"""Tiling of pairwise comparisons within a group that is too large for a single task."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def assign_block(key_col: str, num_blocks: Column) -> Column:
    """Hash ``key_col`` to a block index in ``[0, num_blocks)``."""
    return F.pmod(F.xxhash64(key_col), num_blocks).cast("int")


def explode_tiles(
    block: Column, num_blocks: Column, num_probe_blocks: Column
) -> Column:
    """Return a generator expression with one row per tile ``(low, high)`` that includes ``block``.

    A tile is a pair of blocks processed by one task. Each of the first ``num_probe_blocks`` blocks is paired
    once with itself and with every other block. The remaining blocks are not paired with each other.
    """
    paired_blocks = F.sequence(
        F.lit(0),
        (
            F.when(block < num_probe_blocks, num_blocks).otherwise(num_probe_blocks) - 1
        ).cast("int"),
    )
    return F.inline(
        F.transform(
            paired_blocks,
            lambda other: F.struct(
                F.least(block, other).alias("low"),
                F.greatest(block, other).alias("high"),
            ),
        )
    )
