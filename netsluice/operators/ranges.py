"""Rewrite a point-in-range join as an equi-join.

Block `b` at level `k` contains the integers that equal `b` when shifted right by `k` bits.
Any range is a disjoint union of at most two blocks per level, and a point lies in one block per
level. A point is in a range exactly when they share a block, so joining on (`level`, `block`)
needs only a few rows per input row, regardless of how wide or deeply nested the ranges are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_KEYS = ["level", "block"]


def explode_range_blocks(
    ranges_df: DataFrame, start_col: str, end_col: str, max_level: int
) -> DataFrame:
    """Explode each inclusive range into one row per block.

    Ranges must contain fewer than 2^(max_level + 1) integers. A reversed range produces no rows.
    """
    # At each level, the range fully contains the blocks in [low, high).
    low = F.expr(f"-shiftright(-{start_col}, level)")
    high = F.expr(f"shiftright({end_col} + 1, level)")
    # Aligned pairs of blocks merge at the next level; only an unpaired block at either end is emitted here.
    unpaired_blocks = F.array(
        F.when(low.bitwiseAND(1) == 1, low), F.when(high.bitwiseAND(1) == 1, high - 1)
    )
    levels_df = _explode_levels(ranges_df, max_level).filter(low < high)
    return levels_df.withColumn("block", F.explode(unpaired_blocks)).filter(
        F.isnotnull("block")
    )


def explode_point_blocks(
    points_df: DataFrame, point_col: str, max_level: int
) -> DataFrame:
    """Explode each point into one row per level, with the block that contains it."""
    return _explode_levels(points_df, max_level).withColumn(
        "block", F.expr(f"shiftright({point_col}, level)")
    )


def _explode_levels(df: DataFrame, max_level: int) -> DataFrame:
    return df.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(max_level))))
