"""Exact de-duplication of whole texts that no large group of copies can slow down.

Copies are combined in three steps, each comparing the full text: within the
task that reads them, within a salted slice of their digest's group, and across
the salts.  After the first step a text is one row per task, however many
copies it had, so no task ever gathers a group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpforge.llm.common import column, ids_and_texts
from dumpforge.session import stored


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _classes(rows: DataFrame, salts: int) -> DataFrame:
    """One row per distinct text: digest, text, keep_id (the largest id) and group_size."""
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)))
    per_salt = salted.groupBy("digest", "salt", "text").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return per_salt.groupBy("digest", "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))


def _groups(spark: SparkSession, rows: DataFrame, salts: int) -> tuple[DataFrame, DataFrame | None]:
    """Groups of several rows by digest, and those by digest and text whose digest two texts share.

    The second is None unless digests collide, which full comparison found out.
    """
    by_digest = _classes(rows, salts).groupBy("digest").agg(
        F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"),
        F.count(F.lit(1)).alias("texts"))
    repeated = stored(spark, by_digest.filter("group_size > 1 or texts > 1"), "text-groups")
    shared = repeated.filter("texts > 1").select("digest")
    if shared.isEmpty():
        return repeated.drop("texts"), None
    exact = _classes(rows.join(shared, "digest", "left_semi"), salts)
    return repeated.filter("texts = 1").drop("texts"), stored(spark, exact, "text-groups-exact")


def copy_groups(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                salts: int = 16, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Per row its group of equal texts: doc_id, keep_id, group_size, kept, digest.

    The largest id of a group is kept.  Null texts equal empty ones.  Rows that
    repeat an id with the same text count separately and share their fate.  A
    row without an id is kept only where its whole group has none.
    """
    rows = ids_and_texts(docs, id_col, text_col).withColumn("digest", digest(F.col("text")))
    groups, exact = _groups(spark, rows, salts)
    found = rows.join(groups, "digest", "left")
    if exact is not None:
        by_text = exact.select("digest", "text", F.col("keep_id").alias("k"), F.col("group_size").alias("n"))
        found = (found.join(by_text, ["digest", "text"], "left").withColumn("keep_id", F.coalesce("k", "keep_id"))
                 .withColumn("group_size", F.coalesce("n", "group_size")))
    keep_id = F.coalesce("keep_id", "doc_id")
    return found.select("doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "digest")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16) -> DataFrame:
    """One row of ``docs``, that of the largest id, for each different text; rows without an id come last.

    The other columns travel with the texts through the same steps, so that
    nothing is joined afterwards.
    """
    text, others = column(docs, text_col), [c for c in docs.columns if c != text_col]
    rest = F.struct(text.isNull().alias("no_text"), F.struct(*[column(docs, c) for c in others]).alias("columns"))
    rows = docs.select(F.coalesce(text, F.lit("")).alias("text"), F.struct(column(docs, id_col).alias("id")).alias("rank"),
                       rest.alias("rest"))
    salted = rows.withColumn("digest", F.unhex(sha256(F.col("text")))).withColumn("salt", F.pmod(F.xxhash64("rank"), F.lit(salts)))
    best = [F.max("rank").alias("rank"), F.max_by("rest", "rank").alias("rest")]
    kept = salted.groupBy("digest", "salt", "text").agg(*best).groupBy("digest", "text").agg(*best)
    own_text = F.when(~F.col("rest.no_text"), F.col("text")).alias(text_col)
    return kept.select(*[own_text if c == text_col else F.col("rest.columns")[c].alias(c) for c in docs.columns])


def copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for it, its group's size and its text's SHA-256."""
    groups = copy_groups(spark, spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.withColumnRenamed("digest", "text_sha256")


#: What ``copy_report`` returns, over the table ``documents``.
COPY_REPORT_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
