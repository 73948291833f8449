"""Top-k with ties per group, without sorting a whole group in one task.

rank = 1 + number of rows of the group with a strictly greater value, so
every row tied at rank <= k is kept.  Rows are first reduced to a histogram
of distinct values per group; those are salted into buckets and only the k
largest distinct values of each bucket survive.  The k largest distinct
values of the group are among the survivors, and so is every value above a
survivor that could still rank, so ranks computed over the survivors are
exact.  No task ever holds more than a bucket's distinct values, and the
final window holds at most ``k * buckets`` rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, group_cols: Sequence[str], value_col: str, k: int,
                    rank_col: str = "rank", buckets: int = 64) -> DataFrame:
    """Rows of ``df`` whose value ranks at most ``k`` in their group (NULL values never rank)."""
    group_cols = list(group_cols)
    values = df.where(F.col(value_col).isNotNull())
    hist = values.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_n"))
    salted = hist.withColumn("_salt", F.pmod(F.hash(F.col(value_col)), F.lit(buckets)))
    in_bucket = Window.partitionBy(*group_cols, "_salt").orderBy(F.col(value_col).desc())
    survivors = salted.withColumn("_r", F.row_number().over(in_bucket)).where(F.col("_r") <= k)
    above = Window.partitionBy(*group_cols).orderBy(F.col(value_col).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = survivors.withColumn("_greater", F.coalesce(F.sum("_n").over(above), F.lit(0))) \
        .where(F.col("_greater") < k) \
        .select(*group_cols, value_col, (F.col("_greater") + 1).cast("int").alias(rank_col))
    return values.join(ranked, [*group_cols, value_col])


def rank_in_group(df: DataFrame, group_cols: Sequence[str], value_col: str, rank_col: str = "rank") -> DataFrame:
    """All rows with 1 plus the number of rows of their group that have a greater value (no NULL values).

    The running count is taken over a group's distinct values, not over its rows.
    """
    group_cols = list(group_cols)
    above = Window.partitionBy(*group_cols).orderBy(F.col(value_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_n")).select(
        *group_cols, value_col, (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int").alias(rank_col))
    return df.join(ranks, [*group_cols, value_col])
