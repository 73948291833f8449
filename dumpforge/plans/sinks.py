"""Post-table outputs: CSV per site, read-back checks, and site-level refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpforge.operators import stored_table
from dumpforge.operators.counts import count_votes
from dumpforge.plans.post_table import post_table
from dumpforge.plans.quality import latest_users
from dumpforge.schemas import POST_TABLE_COLUMNS
from dumpforge.session import scratch_path
from dumpforge.sources.csv_sink import SITE_COLUMN, read_post_table_csv, site_folder, write_post_table_csv


def post_table_sink(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the post table as CSV per site, then read every written file back as text."""
    path = write_post_table_csv(post_table(spark, folder), out_path or scratch_path(spark, "csv"))
    return read_post_table_csv(spark, path)


def read_stored_post_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored post table of all sites."""
    return spark.read.parquet(path).select(*POST_TABLE_COLUMNS)


def refresh_sites(fresh: DataFrame, path: str, sites: list[str]) -> None:
    """Replace the rows of ``sites`` in the post table stored at ``path`` by those of ``fresh``.

    The table has one partition per site, and only those of ``sites`` are
    written; a site without fresh rows ends with none.  The same refresh twice
    leaves the same table.  A new path starts a table.
    """
    rows = fresh.where(F.col("SourceId").isin(sites)).select(*POST_TABLE_COLUMNS)
    rows.withColumn(SITE_COLUMN, F.col("SourceId")).hint("rebalance", SITE_COLUMN).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy(SITE_COLUMN).parquet(path)
    spark = fresh.sparkSession
    filled = {r.SourceId for r in rows.select("SourceId").distinct().collect()}
    for site in set(sites) - filled:
        spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(site_folder(spark, path, site))


def merge_users(spark: SparkSession, path: str, snapshots: DataFrame) -> DataFrame:
    """Merge user snapshots into the current users stored at ``path``, and return those; a new path starts with them.

    The newest snapshot of a user stays, so the same snapshots again change nothing.
    """
    known = snapshots.where(F.col("Id").isNotNull())
    stored_table.merge(path, known, ["SourceId", "Id"], lambda old, new: latest_users(old.unionByName(new)))
    return stored_table.read(spark, path)


def merge_vote_counts(spark: SparkSession, path: str, votes: DataFrame, batch_id: str) -> DataFrame:
    """Add a batch of vote rows to the counts per post stored at ``path``, and return those; the same batch again changes nothing."""
    stored_table.add(path, count_votes(votes), ["SourceId", "PostId"], batch_id)
    return stored_table.read(spark, path)
