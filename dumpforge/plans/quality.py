"""Data-quality checks of the parsed dump tables: orphans, duplicates, NULLs, dates, profiles.

Listings keep every offending row (repeats included); reports aggregate per
site.  Anti-joins run against one distinct key row per id, and all
aggregates combine map-side before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpforge.functions.text import valid_timestamp
from dumpforge.session import shared_dir
from dumpforge.sources import tables

S = "SourceId"

# Columns checked for NULLs, per table.
NULL_CHECKED = (
    ("qa_posts", "Id"), ("qa_posts", "OwnerUserId"), ("qa_users", "Id"),
    ("qa_votes", "Id"), ("qa_votes", "PostId"), ("qa_votes", "VoteTypeId"),
    ("qa_comments", "Id"), ("qa_comments", "PostId"), ("qa_badges", "Id"),
    ("qa_badges", "UserId"),
)
# Date columns checked against the dump period, per table.
DATE_CHECKED = (
    ("qa_posts", "CreationDate"), ("qa_posts", "LastActivityDate"),
    ("qa_users", "CreationDate"), ("qa_users", "LastAccessDate"),
    ("qa_votes", "CreationDate"), ("qa_comments", "CreationDate"), ("qa_badges", "Date"),
)
PERIOD_START = "2008-01-01T00:00:00.000"
PERIOD_END = "2024-07-01T00:00:00.000"


def _ids(df: DataFrame, col: str = "Id") -> DataFrame:
    return df.where(F.col(col).isNotNull()).select(S, F.col(col).alias("_key")).distinct()


def _orphans(rows: DataFrame, ref_col: str, targets: DataFrame) -> DataFrame:
    keyed = rows.where(F.col(ref_col).isNotNull()).withColumn("_key", F.col(ref_col))
    return keyed.join(targets, [S, "_key"], "left_anti").drop("_key")


def orphan_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Vote rows whose PostId names no post of their site."""
    votes = tables.votes(spark, folder).select(S, F.col("Id").alias("VoteId"), "PostId", "VoteTypeId")
    return _orphans(votes, "PostId", _ids(tables.posts(spark, folder)))


def orphan_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Comment rows whose PostId names no post of their site."""
    comments = tables.comments(spark, folder).select(S, F.col("Id").alias("CommentId"), "PostId")
    return _orphans(comments, "PostId", _ids(tables.posts(spark, folder)))


def orphan_badges(spark: SparkSession, folder: str) -> DataFrame:
    """Badge rows awarded to a user id with no user row in the site."""
    badges = tables.badges(spark, folder).select(S, F.col("Id").alias("BadgeId"), "UserId", "Name")
    return _orphans(badges, "UserId", _ids(tables.users(spark, folder)))


def missing_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Post rows whose owner id has no user row in the site."""
    posts = tables.posts(spark, folder).select(S, F.col("Id").alias("PostId"), "OwnerUserId")
    return _orphans(posts, "OwnerUserId", _ids(tables.users(spark, folder)))


def dangling_parents(spark: SparkSession, folder: str) -> DataFrame:
    """Post rows whose ParentId names no post of their site."""
    posts = tables.posts(spark, folder)
    rows = posts.select(S, F.col("Id").alias("PostId"), "ParentId", "PostTypeId")
    return _orphans(rows, "ParentId", _ids(posts))


def duplicate_ids(df: DataFrame) -> DataFrame:
    """Ids on two or more rows of a site: rows and distinct versions (NULL equals NULL).

    Versions are told apart by a digest of the whole row, in which NULL columns
    are absent, so that long texts are not shuffled.
    """
    version = F.unhex(F.sha2(F.to_json(F.struct(*df.columns)), 256))
    versions = df.where(F.col("Id").isNotNull()).groupBy(S, "Id", version.alias("_version")).agg(
        F.count(F.lit(1)).alias("_copies"))
    return versions.groupBy(S, "Id").agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("versions")) \
        .where(F.col("rows") >= 2)


def duplicate_post_ids(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_ids(tables.posts(spark, folder))


def duplicate_user_ids(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_ids(tables.users(spark, folder))


def _unpivot_report(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per checked key column and site: rows and rows where the column is NULL."""
    parts = []
    for table in dict.fromkeys(t for t, _ in NULL_CHECKED):
        cols = [c for t, c in NULL_CHECKED if t == table]
        counts = tables.read_table(spark, folder, table).groupBy(S).agg(
            F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        lines = counts.select(S, "rows", F.inline(F.array(*[
            F.struct(F.lit(c).alias("col"), F.col(c).alias("null_rows")) for c in cols])))
        parts.append(lines.select(F.lit(table).alias("tbl"), "col", S, "rows", "null_rows"))
    return _unpivot_report(parts)


def date_validation(spark: SparkSession, folder: str, start: str = PERIOD_START,
                    end: str = PERIOD_END) -> DataFrame:
    """Per date column and site: NULLs, invalid values, and valid values outside the period."""
    parts = []
    for table in dict.fromkeys(t for t, _ in DATE_CHECKED):
        counts = []
        for c in (c for t, c in DATE_CHECKED if t == table):
            v, ok = F.col(c), valid_timestamp(c)
            counts.append(F.struct(
                F.lit(c).alias("col"), F.count_if(v.isNull()).alias("nulls"),
                F.count_if(v.isNotNull() & ~ok).alias("invalid"),
                F.count_if(ok & ((v < start) | (v >= end))).alias("outside")))
        lines = tables.read_table(spark, folder, table).groupBy(S).agg(F.array(*counts).alias("counts"))
        parts.append(lines.select(S, F.inline("counts")).select(
            F.lit(table).alias("tbl"), "col", S, "nulls", "invalid", "outside"))
    return _unpivot_report(parts)


def profile_table(df: DataFrame, table: str) -> DataFrame:
    """Per site and column: rows, non-NULL values, distinct values and empty strings.

    The table is unpivoted to (site, column, value) and counted per distinct
    value first, so the shuffle carries one row per distinct value, as a
    SHA-256 digest of its text.
    """
    cols = [c for c in df.columns if c != S]
    value = F.col("_v")
    key = F.unhex(F.sha2(value, 256))
    stacked = df.select(S, F.explode(F.array(*[
        F.struct(F.lit(c).alias("col"), F.col(c).cast("string").alias("_v")) for c in cols]))
        .alias("_cv")).select(S, "_cv.col", F.col("_cv._v").alias("_v"))
    per_value = stacked.groupBy(S, "col", key.alias("_k")).agg(
        F.count(F.lit(1)).alias("_n"), F.max(value == "").alias("_empty"))
    return per_value.groupBy(S, "col").agg(
        F.sum("_n").alias("rows"),
        F.sum(F.when(F.col("_k").isNotNull(), F.col("_n")).otherwise(0)).alias("non_null"),
        F.count("_k").alias("distinct_values"),
        F.sum(F.when(F.col("_empty"), F.col("_n")).otherwise(0)).alias("empty"),
    ).select(F.lit(table).alias("tbl"), S, "col", "rows", "non_null", "distinct_values", "empty")


def dump_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every column of the five parsed tables, per site."""
    parts = [profile_table(tables.read_table(spark, folder, t), t) for t in tables.QA_TABLES]
    return _unpivot_report(parts)


def votes_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct rows of the votes table, each once."""
    return tables.votes(spark, folder).distinct()


def latest_users(users: DataFrame) -> DataFrame:
    """One row per (SourceId, Id): the newest snapshot by LastAccessDate, then the other
    columns in order, NULL lowest.  Applying it to its own output changes nothing."""
    order = ["LastAccessDate", "Reputation", "CreationDate", "DisplayName", "LastAccessDate",
             "Location", "Views", "AccountId"]
    cols = list(users.columns)
    best = F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                          F.struct(*cols).alias("_row")))
    return users.where(F.col("Id").isNotNull()).groupBy(S, "Id").agg(best.alias("_b")) \
        .select(*[F.col(f"_b._row.{c}").alias(c) for c in cols])


def users_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Current user table: newest snapshot per user."""
    return latest_users(tables.users(spark, folder))


def thread_roots_of(posts: DataFrame) -> DataFrame:
    """Root and depth of every post by pointer jumping (NULL for posts on a cycle).

    Each round doubles the distance every pointer covers, so a thread of depth
    d settles in about log2(d) rounds; a post still unsettled after
    ceil(log2(posts per site)) + 1 rounds lies on or leads into a cycle.
    Each round's table is checkpointed to the shared folder, so the lineage
    stays short and a lost executor only repeats one round.
    """
    spark = posts.sparkSession
    shared_dir(spark)
    ids = posts.where(F.col("Id").isNotNull())
    parent = ids.groupBy(S, F.col("Id").alias("PostId")).agg(F.min("ParentId").alias("parent"))
    known = parent.select(S, F.col("PostId").alias("parent"), F.lit(True).alias("_is_post"))
    nodes = parent.join(known, [S, "parent"], "left").select(
        S, "PostId", F.when(F.col("_is_post"), F.col("parent")).alias("parent"))
    terminal = F.col("parent").isNull()
    state = nodes.select(
        S, "PostId",
        F.when(terminal, F.col("PostId")).otherwise(F.col("parent")).alias("ptr"),
        F.when(terminal, F.lit(0)).otherwise(F.lit(1)).cast("int").alias("dist"),
        terminal.alias("done"))
    # A pointer is settled once it reaches a terminal post.
    term = nodes.where(terminal).select(S, F.col("PostId").alias("ptr"),
                                        F.lit(True).alias("_t"))
    state = state.join(term, [S, "ptr"], "left").select(
        S, "PostId", "ptr", "dist", F.coalesce(F.col("_t"), F.lit(False)).alias("done")) \
        .checkpoint()
    largest = parent.groupBy(S).count().agg(F.max("count")).first()[0] or 1
    for _ in range(int(math.ceil(math.log2(max(largest, 2)))) + 1):
        if state.where(~F.col("done")).limit(1).count() == 0:
            break
        hop = state.select(S, F.col("PostId").alias("ptr"), F.col("ptr").alias("_ptr"),
                           F.col("dist").alias("_dist"), F.col("done").alias("_done"))
        moved = state.where(~F.col("done")).join(hop, [S, "ptr"], "left").select(
            S, "PostId", F.col("_ptr").alias("ptr"),
            (F.col("dist") + F.col("_dist")).cast("int").alias("dist"),
            F.col("_done").alias("done"))
        state = state.where("done").unionByName(moved).checkpoint()
    return state.select(S, "PostId",
                        F.when(F.col("done"), F.col("ptr")).alias("root_id"),
                        F.when(F.col("done"), F.col("dist")).alias("depth"))


def thread_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Every post's thread root and depth, following parent links within the site."""
    return thread_roots_of(tables.posts(spark, folder))


# Orphan votes in plain SQL over the stored tables.
ORPHAN_VOTES_SQL = """
        SELECT v.SourceId, v.Id, v.PostId, v.VoteTypeId FROM qa_votes v
        WHERE v.PostId IS NOT NULL AND NOT EXISTS (
          SELECT 1 FROM qa_posts p WHERE p.SourceId = v.SourceId AND p.Id = v.PostId)"""

# Duplicate user ids in plain SQL over the stored tables.
DUPLICATE_USER_IDS_SQL = """
        SELECT SourceId, Id, count(*), count(DISTINCT (SourceId, Id, Reputation, CreationDate,
               DisplayName, LastAccessDate, Location, Views, AccountId))
        FROM qa_users WHERE Id IS NOT NULL GROUP BY ALL HAVING count(*) >= 2"""

# Orphan comments in plain SQL over the stored tables.
ORPHAN_COMMENTS_SQL = """
        SELECT r.SourceId, r.Id, r.PostId FROM qa_comments r WHERE r.PostId IS NOT NULL AND NOT EXISTS (
          SELECT 1 FROM qa_posts t WHERE t.SourceId = r.SourceId AND t.Id = r.PostId)"""

# Orphan badges in plain SQL over the stored tables.
ORPHAN_BADGES_SQL = """
        SELECT r.SourceId, r.Id, r.UserId, r.Name FROM qa_badges r WHERE r.UserId IS NOT NULL AND NOT EXISTS (
          SELECT 1 FROM qa_users t WHERE t.SourceId = r.SourceId AND t.Id = r.UserId)"""

# Posts of unknown owners in plain SQL over the stored tables.
MISSING_OWNERS_SQL = """
        SELECT r.SourceId, r.Id, r.OwnerUserId FROM qa_posts r WHERE r.OwnerUserId IS NOT NULL AND NOT EXISTS (
          SELECT 1 FROM qa_users t WHERE t.SourceId = r.SourceId AND t.Id = r.OwnerUserId)"""

# Posts with unknown parents in plain SQL over the stored tables.
DANGLING_PARENTS_SQL = """
        SELECT r.SourceId, r.Id, r.ParentId, r.PostTypeId FROM qa_posts r WHERE r.ParentId IS NOT NULL AND NOT EXISTS (
          SELECT 1 FROM qa_posts t WHERE t.SourceId = r.SourceId AND t.Id = r.ParentId)"""

# Duplicate post ids in plain SQL over the stored tables.
DUPLICATE_POST_IDS_SQL = """
        SELECT SourceId, Id, sum(n), count(*) FROM (SELECT *, count(*) AS n FROM qa_posts WHERE Id IS NOT NULL GROUP BY ALL)
        GROUP BY SourceId, Id HAVING sum(n) >= 2"""

# Missing keys in plain SQL over the stored tables.
NULL_KEY_REPORT_SQL = """
        SELECT 'qa_posts', 'Id', SourceId, count(*), count(*) - count(Id) FROM qa_posts GROUP BY SourceId
        UNION ALL SELECT 'qa_posts', 'OwnerUserId', SourceId, count(*), count(*) - count(OwnerUserId) FROM qa_posts GROUP BY SourceId
        UNION ALL SELECT 'qa_users', 'Id', SourceId, count(*), count(*) - count(Id) FROM qa_users GROUP BY SourceId
        UNION ALL SELECT 'qa_votes', 'Id', SourceId, count(*), count(*) - count(Id) FROM qa_votes GROUP BY SourceId
        UNION ALL SELECT 'qa_votes', 'PostId', SourceId, count(*), count(*) - count(PostId) FROM qa_votes GROUP BY SourceId
        UNION ALL SELECT 'qa_votes', 'VoteTypeId', SourceId, count(*), count(*) - count(VoteTypeId) FROM qa_votes GROUP BY SourceId
        UNION ALL SELECT 'qa_comments', 'Id', SourceId, count(*), count(*) - count(Id) FROM qa_comments GROUP BY SourceId
        UNION ALL SELECT 'qa_comments', 'PostId', SourceId, count(*), count(*) - count(PostId) FROM qa_comments GROUP BY SourceId
        UNION ALL SELECT 'qa_badges', 'Id', SourceId, count(*), count(*) - count(Id) FROM qa_badges GROUP BY SourceId
        UNION ALL SELECT 'qa_badges', 'UserId', SourceId, count(*), count(*) - count(UserId) FROM qa_badges GROUP BY SourceId"""
