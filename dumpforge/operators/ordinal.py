"""Row numbers within large groups without putting a group on one task.

A window over a whole file would sort the file in a single task.  Instead the
rows are cut into blocks by a monotone position column (the line number), the
block sizes are counted and prefix-summed per group (one small row per block),
and each block is numbered on its own.  Every task then sees at most one
block, whatever the size of the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 20


def number_within(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                  position_col: str, name: str, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``name``: the 1-based rank of each row within ``group_cols``.

    Rows are ordered by ``order_cols``, whose first column must be
    ``position_col`` (a non-negative integer that never decreases in that
    order), so that blocks of ``position_col // block_size`` are ordered too.
    """
    group_cols = list(group_cols)
    with_block = df.withColumn("_blk", F.floor(F.col(position_col) / F.lit(block_size)))
    counts = with_block.groupBy(*group_cols, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, "_blk",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(*group_cols, "_blk").orderBy(*order_cols)
    return (
        with_block.join(offsets, [*group_cols, "_blk"])
        .withColumn(name, (F.row_number().over(inside) + F.col("_off")).cast("bigint"))
        .drop("_blk", "_off")
    )
