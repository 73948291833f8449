"""Read the parsed dump tables and raw inputs stored as parquet in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

QA_TABLES = ("qa_posts", "qa_users", "qa_votes", "qa_comments", "qa_badges")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame (lazy; columns are pruned later)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "qa_posts")


def users(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "qa_users")


def votes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "qa_votes")


def comments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "qa_comments")


def badges(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "qa_badges")


def dump_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dump_lines")


def index_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "index_pages")


def qa_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The five parsed dump tables keyed by short name (posts, users, ...)."""
    return {name[3:]: read_table(spark, folder, name) for name in QA_TABLES}
