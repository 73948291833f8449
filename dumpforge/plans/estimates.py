"""Approximate per-site statistics: distinct counts, quantiles and frequent tags.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries, both merged map-side, so each site's estimate costs one small
sketch per task whatever the site's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpforge.functions.text import digits_value, tag_list
from dumpforge.plans.community import question_tags
from dumpforge.schemas import QUESTION_TYPE
from dumpforge.sources import tables

S = "SourceId"
# Relative standard deviation of the distinct-count sketches (well inside 5%).
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: relative rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Per site with tagged questions: estimated number of distinct tags."""
    questions = tables.posts(spark, folder).where((F.col("PostTypeId") == QUESTION_TYPE) & F.col("Id").isNotNull())
    return questions.select(S, F.explode(tag_list("Tags")).alias("tag")).groupBy(S).agg(
        F.approx_count_distinct("tag", DISTINCT_RSD).cast("double").alias("distinct_tags"))


def approx_distinct_commenters(spark: SparkSession, folder: str) -> DataFrame:
    """Per site with commenters: estimated number of distinct commenting user ids."""
    return tables.comments(spark, folder).where(F.col("UserId").isNotNull()).groupBy(S).agg(
        F.approx_count_distinct("UserId", DISTINCT_RSD).cast("double").alias("commenters"))


def approx_view_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per site: estimated median, 90th and 99th percentile of question view counts."""
    views = tables.posts(spark, folder).where(F.col("PostTypeId") == QUESTION_TYPE).select(
        S, digits_value("ViewCount").alias("v")).where(F.col("v").isNotNull())
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return views.groupBy(S).agg(q.alias("q")).select(
        S, *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def approx_top_tags(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Per site, tags on more than ``share`` of its questions, with their question counts.

    The per-tag counts are an ordinary map-side-combined aggregate, so they
    are computed exactly (zero estimation error) at the cost of one row per
    distinct (site, tag).
    """
    posts = tables.posts(spark, folder)
    tags = question_tags(posts)
    counts = tags.groupBy(S, "tag").agg(F.count(F.lit(1)).alias("est_questions"))
    sizes = posts.where((F.col("PostTypeId") == QUESTION_TYPE) & F.col("Id").isNotNull()) \
        .groupBy(S).agg(F.count_distinct("Id").alias("n"))
    return counts.join(sizes, S).where(F.col("est_questions") >= F.lit(share) * F.col("n")) \
        .select(S, "tag", F.col("est_questions").cast("double").alias("est_questions"))
