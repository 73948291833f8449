"""Per-post and per-user counts attached to the post table.

All three aggregate before any join, so each shuffles one small partial row
per key and map task; a hot post (millions of votes) collapses map-side.
Keys keep ``SourceId`` first so later joins reuse the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dumpforge.schemas import ACCEPT_VOTE, DOWN_VOTE, UP_VOTE


def count_votes(votes: DataFrame) -> DataFrame:
    """One row per (SourceId, PostId): rows of vote kinds '1', '2' and '3'.

    Kinds compare as exact text, so ' 2' or '02' count nowhere but still make
    the post appear with zeros.  Rows with a NULL PostId are dropped.
    """
    vt = F.col("VoteTypeId")
    return (
        votes.where(F.col("PostId").isNotNull())
        .groupBy("SourceId", "PostId")
        .agg(
            F.count_if(vt == ACCEPT_VOTE).alias("Acceptance"),
            F.count_if(vt == UP_VOTE).alias("Upvotes"),
            F.count_if(vt == DOWN_VOTE).alias("Downvotes"),
        )
    )


def count_comments(comments: DataFrame) -> DataFrame:
    """One row per (SourceId, PostId) with a non-NULL PostId: its number of comment rows."""
    return (
        comments.where(F.col("PostId").isNotNull())
        .groupBy("SourceId", "PostId")
        .agg(F.count(F.lit(1)).alias("Comments"))
    )


def count_badges(badges: DataFrame) -> DataFrame:
    """One row per (SourceId, UserId) with a non-NULL UserId: badge rows that have an Id."""
    return (
        badges.where(F.col("UserId").isNotNull())
        .groupBy("SourceId", "UserId")
        .agg(F.count("Id").alias("Badges"))
    )
