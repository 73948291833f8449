"""Analyses of the parsed dump tables: questions, answers, tags, votes and users.

Every job compares ids as exact text within one site (``SourceId`` first in
every key), aggregates before joining, and reads only the columns it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dumpforge.functions.text import (digits_value, epoch_seconds, signed_integer_value,
                                      tag_list, valid_or_null)
from dumpforge.operators.ranking import top_k_with_ties
from dumpforge.schemas import (ANSWER_TYPE, BOUNTY_CLOSE_VOTE, BOUNTY_START_VOTE, DOWN_VOTE,
                               QUESTION_TYPE, UP_VOTE)
from dumpforge.sources import tables

S = "SourceId"


# -- building blocks over posts ----------------------------------------------

def question_ids(posts: DataFrame) -> DataFrame:
    """(SourceId, QuestionId): non-NULL Ids with a row of post type '1'."""
    return posts.where((F.col("PostTypeId") == QUESTION_TYPE) & F.col("Id").isNotNull()) \
        .select(S, F.col("Id").alias("QuestionId")).distinct()


def answer_ids(posts: DataFrame) -> DataFrame:
    """(SourceId, AnswerId): non-NULL Ids with a row of post type '2'."""
    return posts.where((F.col("PostTypeId") == ANSWER_TYPE) & F.col("Id").isNotNull()) \
        .select(S, F.col("Id").alias("AnswerId")).distinct()


def answer_links(posts: DataFrame) -> DataFrame:
    """Distinct (SourceId, AnswerId, ParentId) over rows of answer Ids with a ParentId."""
    links = posts.where(F.col("Id").isNotNull() & F.col("ParentId").isNotNull()) \
        .select(S, F.col("Id").alias("AnswerId"), "ParentId").distinct()
    return links.join(answer_ids(posts), [S, "AnswerId"], "left_semi")


def question_answer_links(posts: DataFrame) -> DataFrame:
    """Distinct (SourceId, AnswerId, QuestionId): the parent links that lead to a question."""
    return answer_links(posts).select(S, "AnswerId", F.col("ParentId").alias("QuestionId")) \
        .join(question_ids(posts), [S, "QuestionId"], "left_semi")


def question_tags(posts: DataFrame) -> DataFrame:
    """Distinct (SourceId, QuestionId, tag) of question rows."""
    q = posts.where((F.col("PostTypeId") == QUESTION_TYPE) & F.col("Id").isNotNull())
    return q.select(S, F.col("Id").alias("QuestionId"),
                    F.explode(tag_list("Tags")).alias("tag")).distinct()


def unanswered_questions_of(posts: DataFrame) -> DataFrame:
    targets = answer_links(posts).select(S, F.col("ParentId").alias("QuestionId"))
    return question_ids(posts).join(targets, [S, "QuestionId"], "left_anti")


def answers_per_question_of(posts: DataFrame) -> DataFrame:
    counts = answer_links(posts).groupBy(S, F.col("ParentId").alias("QuestionId")).agg(
        F.count(F.lit(1)).alias("answers"))
    return question_ids(posts).join(counts, [S, "QuestionId"], "left").select(
        S, "QuestionId", F.coalesce(F.col("answers"), F.lit(0)).alias("answers"))


def accepted_answer_check_of(posts: DataFrame) -> DataFrame:
    claims = posts.where((F.col("PostTypeId") == QUESTION_TYPE)
                         & F.col("AcceptedAnswerId").isNotNull()) \
        .select(S, F.col("Id").alias("QuestionId"), "AcceptedAnswerId").distinct()
    per_id = posts.where(F.col("Id").isNotNull()).groupBy(S, F.col("Id").alias("AcceptedAnswerId")) \
        .agg(F.max(F.coalesce(F.col("PostTypeId") == ANSWER_TYPE, F.lit(False))).alias("is_answer"))
    answered = posts.where((F.col("PostTypeId") == ANSWER_TYPE) & F.col("Id").isNotNull()
                           & F.col("ParentId").isNotNull()) \
        .select(S, F.col("Id").alias("AcceptedAnswerId"), F.col("ParentId").alias("QuestionId"),
                F.lit(True).alias("ok")).distinct()
    joined = claims.join(per_id, [S, "AcceptedAnswerId"], "left") \
        .join(answered, [S, "AcceptedAnswerId", "QuestionId"], "left")
    status = (F.when(F.col("ok"), F.lit("ok"))
              .when(F.col("is_answer"), F.lit("other_question"))
              .when(F.col("is_answer").isNotNull(), F.lit("not_answer"))
              .otherwise(F.lit("missing")))
    return joined.select(S, "QuestionId", "AcceptedAnswerId", status.alias("status"))


def question_answer_pairs_of(posts: DataFrame) -> DataFrame:
    accepted = posts.where(F.col("Id").isNotNull() & F.col("AcceptedAnswerId").isNotNull()) \
        .select(S, F.col("Id").alias("QuestionId"), F.col("AcceptedAnswerId").alias("AnswerId"),
                F.lit(True).alias("accepted")).distinct()
    return question_answer_links(posts).join(accepted, [S, "QuestionId", "AnswerId"], "left").select(
        S, "AnswerId", "QuestionId", F.coalesce(F.col("accepted"), F.lit(False)).alias("accepted"))


def net_votes(votes: DataFrame) -> DataFrame:
    """(SourceId, PostId, net): upvotes minus downvotes of posts that have either."""
    vt = F.col("VoteTypeId")
    return votes.where(F.col("PostId").isNotNull() & vt.isin(UP_VOTE, DOWN_VOTE)) \
        .groupBy(S, "PostId").agg((F.count_if(vt == UP_VOTE) - F.count_if(vt == DOWN_VOTE)).alias("net"))


def tag_counts_of(posts: DataFrame) -> DataFrame:
    return question_tags(posts).groupBy(S, "tag").agg(F.count(F.lit(1)).alias("questions"))


# -- registered jobs ------------------------------------------------------------

def answers_per_question(spark: SparkSession, folder: str) -> DataFrame:
    """Per question, the number of distinct answers whose parent it is (0 included)."""
    return answers_per_question_of(tables.posts(spark, folder))


def unanswered_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Questions no answer row points at."""
    return unanswered_questions_of(tables.posts(spark, folder))


def question_answer_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each (answer, question) parent link to a real question, flagged when accepted."""
    return question_answer_pairs_of(tables.posts(spark, folder))


def accepted_answer_check(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every question's accepted-answer reference: ok, other_question, not_answer, missing."""
    return accepted_answer_check_of(tables.posts(spark, folder))


def acceptance_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per site: answered questions, those whose accepted answer is their own, and the share."""
    posts = tables.posts(spark, folder)
    answered = answers_per_question_of(posts).where(F.col("answers") > 0)
    ok = accepted_answer_check_of(posts).where(F.col("status") == "ok") \
        .select(S, "QuestionId").distinct().withColumn("is_ok", F.lit(1))
    return (
        answered.join(ok, [S, "QuestionId"], "left")
        .groupBy(S)
        .agg(F.count(F.lit(1)).alias("answered"), F.count("is_ok").alias("accepted"))
        .select(S, "answered", "accepted",
                (F.col("accepted") / F.col("answered")).cast("double").alias("rate"))
    )


def tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and tag, the number of distinct questions carrying it (both tag formats)."""
    return tag_counts_of(tables.posts(spark, folder))


def top_tags_per_site(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per site, tags ranked by question count; ties share a rank and all stay."""
    ranked = top_k_with_ties(tag_counts_of(tables.posts(spark, folder)), [S], "questions", k)
    return ranked.select(S, "tag", "questions", "rank")


def top_posts_by_net_votes(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per site, posts ranked by upvotes minus downvotes; ties kept."""
    posts = tables.posts(spark, folder).where(F.col("Id").isNotNull()) \
        .select(S, F.col("Id").alias("PostId")).distinct()
    scored = posts.join(net_votes(tables.votes(spark, folder)), [S, "PostId"], "left").select(
        S, "PostId", F.coalesce(F.col("net"), F.lit(0)).cast("bigint").alias("net"))
    return top_k_with_ties(scored, [S], "net", k).select(S, "PostId", "net", "rank")


def user_reputation(users: DataFrame) -> DataFrame:
    """(SourceId, UserId, reputation): largest integer Reputation of each user with one."""
    return users.where(F.col("Id").isNotNull()).groupBy(S, F.col("Id").alias("UserId")).agg(
        F.max(signed_integer_value("Reputation")).alias("reputation"))


def top_users_by_reputation(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per site, users ranked by their largest integer reputation; ties kept."""
    rep = user_reputation(tables.users(spark, folder)).where(F.col("reputation").isNotNull())
    return top_k_with_ties(rep, [S], "reputation", k).select(S, "UserId", "reputation", "rank")


def top_questions_by_views(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per site, questions ranked by their largest integer view count; ties kept."""
    views = tables.posts(spark, folder).where(
        (F.col("PostTypeId") == QUESTION_TYPE) & F.col("Id").isNotNull()) \
        .groupBy(S, F.col("Id").alias("QuestionId")).agg(
            F.max(digits_value("ViewCount")).alias("views")) \
        .where(F.col("views").isNotNull())
    return top_k_with_ties(views, [S], "views", k).select(S, "QuestionId", "views", "rank")


def user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: questions and answers owned, comments and badges, upvotes received."""
    posts = tables.posts(spark, folder)
    owned = posts.where(F.col("Id").isNotNull() & F.col("OwnerUserId").isNotNull())
    qa = owned.groupBy(S, F.col("OwnerUserId").alias("UserId")).agg(
        F.count_distinct(F.when(F.col("PostTypeId") == QUESTION_TYPE, F.col("Id"))).alias("questions"),
        F.count_distinct(F.when(F.col("PostTypeId") == ANSWER_TYPE, F.col("Id"))).alias("answers"))
    comments = tables.comments(spark, folder).where(F.col("UserId").isNotNull()) \
        .groupBy(S, "UserId").agg(F.count(F.lit(1)).alias("comments"))
    badges = tables.badges(spark, folder).where(F.col("UserId").isNotNull()) \
        .groupBy(S, "UserId").agg(F.count(F.lit(1)).alias("badges"))
    ups = tables.votes(spark, folder).where(
        (F.col("VoteTypeId") == UP_VOTE) & F.col("PostId").isNotNull()) \
        .groupBy(S, "PostId").agg(F.count(F.lit(1)).alias("ups"))
    owners = owned.select(S, F.col("Id").alias("PostId"),
                          F.col("OwnerUserId").alias("UserId")).distinct()
    upvotes = owners.join(ups, [S, "PostId"]).groupBy(S, "UserId").agg(
        F.sum("ups").alias("upvotes"))
    users = tables.users(spark, folder).where(F.col("Id").isNotNull()) \
        .select(S, F.col("Id").alias("UserId")).distinct()
    out = users
    for part in (qa, comments, badges, upvotes):
        out = out.join(part, [S, "UserId"], "left")
    return out.select(S, "UserId", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                      for c in ("questions", "answers", "comments", "badges",
                                                "upvotes")])


def badge_name_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and badge name: awards (rows) and distinct users."""
    return tables.badges(spark, folder).where(F.col("Name").isNotNull()).groupBy(S, "Name").agg(
        F.count(F.lit(1)).alias("awards"), F.count_distinct("UserId").alias("users"))


def tag_trends_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per site, tag and year of a question's first valid date: distinct questions."""
    posts = tables.posts(spark, folder)
    first = posts.where(F.col("Id").isNotNull()).groupBy(S, F.col("Id").alias("QuestionId")).agg(
        F.min(valid_or_null("CreationDate")).alias("first"))
    return question_tags(posts).join(first.where(F.col("first").isNotNull()), [S, "QuestionId"]) \
        .groupBy(S, "tag", F.substring("first", 1, 4).alias("year")) \
        .agg(F.count(F.lit(1)).alias("questions"))


def posts_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per site, month of a valid creation date (NULL otherwise) and post type: distinct posts."""
    posts = tables.posts(spark, folder)
    return posts.groupBy(S, F.substring(valid_or_null("CreationDate"), 1, 7).alias("month"),
                         "PostTypeId").agg(F.count_distinct("Id").alias("posts"))


def vote_type_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and exact vote kind: rows and their share of the site's votes."""
    counts = tables.votes(spark, folder).groupBy(S, "VoteTypeId").agg(
        F.count(F.lit(1)).alias("votes"))
    total = F.sum("votes").over(Window.partitionBy(S))
    return counts.select(S, "VoteTypeId", "votes", (F.col("votes") / total).alias("share"))


def answer_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per answered question: seconds from its earliest valid date to its first answer's."""
    posts = tables.posts(spark, folder).where(F.col("Id").isNotNull())
    asked = posts.groupBy(S, F.col("Id").alias("QuestionId")).agg(
        F.min(epoch_seconds("CreationDate")).alias("asked")) \
        .join(question_ids(posts), [S, "QuestionId"], "left_semi")
    answers = posts.where(F.col("ParentId").isNotNull()).join(
        answer_ids(posts).select(S, F.col("AnswerId").alias("Id")), [S, "Id"], "left_semi")
    first = answers.groupBy(S, F.col("ParentId").alias("QuestionId")).agg(
        F.min(epoch_seconds("CreationDate")).alias("first"))
    return asked.join(first, [S, "QuestionId"]).where(
        F.col("asked").isNotNull() & F.col("first").isNotNull()).select(
        S, "QuestionId", (F.col("first") - F.col("asked")).alias("first_answer_seconds"))


def tag_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and ordered tag pair: distinct questions carrying both tags.

    Pairs are formed inside each question's own (small) tag set.
    """
    tags = question_tags(tables.posts(spark, folder)).groupBy(S, "QuestionId").agg(
        F.array_sort(F.collect_set("tag")).alias("tags"))
    n = F.size("tags")
    pairs = tags.select(S, "QuestionId", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(0), F.greatest(n - 2, F.lit(0))),
        lambda i: F.transform(
            F.slice("tags", i + 2, F.greatest(n - i - 1, F.lit(1))),
            lambda b: F.struct(F.element_at("tags", i + 1).alias("tag_a"), b.alias("tag_b"))))))
        .alias("pair")).where(F.col("pair.tag_a") < F.col("pair.tag_b"))
    return pairs.groupBy(S, F.col("pair.tag_a").alias("tag_a"), F.col("pair.tag_b").alias("tag_b")) \
        .agg(F.count(F.lit(1)).alias("questions"))


def reputation_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and decimal order of magnitude of reputation: distinct users (NULL bucket
    for users without a reputation of at least 1)."""
    rep = user_reputation(tables.users(spark, folder))
    bucket = F.when(F.col("reputation") >= 1,
                    (F.length(F.col("reputation").cast("string")) - 1).cast("int"))
    return rep.groupBy(S, bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("users"))


def bounty_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per site with bounty votes: bounties started, awarded, and the amount offered."""
    vt = F.col("VoteTypeId")
    return tables.votes(spark, folder).where(vt.isin(BOUNTY_START_VOTE, BOUNTY_CLOSE_VOTE)) \
        .groupBy(S).agg(
            F.count_if(vt == BOUNTY_START_VOTE).alias("started"),
            F.count_if(vt == BOUNTY_CLOSE_VOTE).alias("awarded"),
            F.sum(F.when(vt == BOUNTY_START_VOTE, digits_value("BountyAmount"))).alias(
                "amount_started"))


def votes_before_post(spark: SparkSession, folder: str) -> DataFrame:
    """Votes dated on a day before their post's first valid creation day."""
    post_day = tables.posts(spark, folder).where(F.col("Id").isNotNull()) \
        .groupBy(S, F.col("Id").alias("PostId")).agg(
            F.substring(F.min(valid_or_null("CreationDate")), 1, 10).alias("post_day")) \
        .where(F.col("post_day").isNotNull())
    votes = tables.votes(spark, folder).where(F.col("PostId").isNotNull()).select(
        S, F.col("Id").alias("VoteId"), "PostId",
        F.substring(valid_or_null("CreationDate"), 1, 10).alias("vote_day")) \
        .where(F.col("vote_day").isNotNull())
    return votes.join(post_day, [S, "PostId"]).where(F.col("vote_day") < F.col("post_day")) \
        .select(S, "VoteId", "PostId", "vote_day", "post_day")


def active_months(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """(SourceId, user, month) of every post or comment with a user and a valid date, repeats included."""
    dated = [rows.select(S, F.col(user).alias("user"), F.substring(valid_or_null("CreationDate"), 1, 7).alias("month"))
             for rows, user in ((posts, "OwnerUserId"), (comments, "UserId"))]
    return dated[0].unionByName(dated[1]).where(F.col("user").isNotNull() & F.col("month").isNotNull())


def monthly_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and month: distinct users who posted or commented with a valid date."""
    return active_months(tables.posts(spark, folder), tables.comments(spark, folder)) \
        .groupBy(S, "month").agg(F.count_distinct("user").alias("users"))


def site_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per site: distinct posts, questions, answers and users; vote, comment and badge rows."""
    posts = tables.posts(spark, folder).where(F.col("Id").isNotNull()).groupBy(S).agg(
        F.count_distinct("Id").alias("posts"),
        F.count_distinct(F.when(F.col("PostTypeId") == QUESTION_TYPE, F.col("Id"))).alias("questions"),
        F.count_distinct(F.when(F.col("PostTypeId") == ANSWER_TYPE, F.col("Id"))).alias("answers"))
    users = tables.users(spark, folder).groupBy(S).agg(F.count_distinct("Id").alias("users"))
    parts = [posts, users] + [
        getattr(tables, name)(spark, folder).groupBy(S).agg(F.count(F.lit(1)).alias(name))
        for name in ("votes", "comments", "badges")]
    sites = None
    for name in ("posts", "users", "votes", "comments", "badges"):
        ids = getattr(tables, name)(spark, folder).select(S).distinct()
        sites = ids if sites is None else sites.unionByName(ids)
    out = sites.distinct()
    for part in parts:
        out = out.join(part, S, "left")
    return out.select(S, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
                           ("posts", "questions", "answers", "users", "votes", "comments",
                            "badges")])


# Tag counts in plain SQL over the stored tables.
TAG_COUNTS_SQL = """
        WITH t AS (SELECT DISTINCT SourceId, Id, unnest(string_split_regex(Tags, '[<>|]')) AS tag
                   FROM qa_posts WHERE PostTypeId = '1' AND Id IS NOT NULL)
        SELECT SourceId, tag, count(*) FROM t WHERE tag <> '' GROUP BY ALL"""

# Answers per question in plain SQL over the stored tables.
ANSWERS_PER_QUESTION_SQL = """
        WITH q AS (SELECT DISTINCT SourceId, Id FROM qa_posts WHERE PostTypeId = '1' AND Id IS NOT NULL),
             a AS (SELECT DISTINCT SourceId, Id FROM qa_posts WHERE PostTypeId = '2' AND Id IS NOT NULL),
             l AS (SELECT DISTINCT p.SourceId, p.Id, p.ParentId FROM qa_posts p
                   JOIN a ON a.SourceId = p.SourceId AND a.Id = p.Id WHERE p.ParentId IS NOT NULL)
        SELECT q.SourceId, q.Id, count(l.Id) FROM q LEFT JOIN l
          ON l.SourceId = q.SourceId AND l.ParentId = q.Id GROUP BY ALL"""

# Vote type distribution in plain SQL over the stored tables.
VOTE_TYPE_DISTRIBUTION_SQL = """
        WITH c AS (SELECT SourceId, VoteTypeId, count(*) AS votes FROM qa_votes
                   GROUP BY SourceId, VoteTypeId)
        SELECT SourceId, VoteTypeId, votes, votes / sum(votes) OVER (PARTITION BY SourceId)
        FROM c"""

# Bounty summary in plain SQL over the stored tables.
BOUNTY_SUMMARY_SQL = """
        SELECT SourceId, count(*) FILTER (WHERE VoteTypeId = '8'), count(*) FILTER (WHERE VoteTypeId = '9'),
               sum(CAST(BountyAmount AS BIGINT)) FILTER (WHERE VoteTypeId = '8'
                   AND regexp_matches(BountyAmount, '^[0-9]+$'))
        FROM qa_votes WHERE VoteTypeId IN ('8', '9') GROUP BY ALL"""

# Questions without answers in plain SQL over the stored tables.
UNANSWERED_QUESTIONS_SQL = """
        SELECT DISTINCT q.SourceId, q.Id FROM qa_posts q
        WHERE q.PostTypeId = '1' AND q.Id IS NOT NULL AND NOT EXISTS (
          SELECT 1 FROM qa_posts l JOIN qa_posts a ON a.SourceId = l.SourceId AND a.Id = l.Id AND a.PostTypeId = '2'
          WHERE l.SourceId = q.SourceId AND l.ParentId = q.Id)"""

# Question and answer pairs in plain SQL over the stored tables.
QUESTION_ANSWER_PAIRS_SQL = """
        SELECT DISTINCT l.SourceId, l.Id, q.Id, EXISTS (
          SELECT 1 FROM qa_posts c WHERE c.SourceId = q.SourceId AND c.Id = q.Id AND c.AcceptedAnswerId = l.Id)
        FROM qa_posts l
        JOIN qa_posts a ON a.SourceId = l.SourceId AND a.Id = l.Id AND a.PostTypeId = '2'
        JOIN qa_posts q ON q.SourceId = l.SourceId AND q.Id = l.ParentId AND q.PostTypeId = '1'"""

# Badge names in plain SQL over the stored tables.
BADGE_NAME_COUNTS_SQL = """
        SELECT SourceId, Name, count(*), count(DISTINCT UserId) FROM qa_badges WHERE Name IS NOT NULL GROUP BY ALL"""

# Posts per month in plain SQL over the stored tables.
POSTS_PER_MONTH_SQL = """
        SELECT SourceId, CASE WHEN regexp_full_match(CreationDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{3}')
               AND try_cast(substr(CreationDate, 1, 10) AS DATE) IS NOT NULL THEN substr(CreationDate, 1, 7) END AS month, PostTypeId, count(DISTINCT Id)
        FROM qa_posts GROUP BY ALL"""

# Monthly active users in plain SQL over the stored tables.
MONTHLY_ACTIVE_USERS_SQL = """
        WITH a AS (SELECT SourceId, OwnerUserId AS u, CreationDate FROM qa_posts
                   UNION ALL SELECT SourceId, UserId, CreationDate FROM qa_comments)
        SELECT SourceId, substr(CreationDate, 1, 7) AS month, count(DISTINCT u) FROM a
        WHERE u IS NOT NULL AND regexp_full_match(CreationDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{3}')
               AND try_cast(substr(CreationDate, 1, 10) AS DATE) IS NOT NULL GROUP BY ALL"""

# Site sizes in plain SQL over the stored tables.
SITE_SUMMARY_SQL = """
        WITH s AS (SELECT SourceId FROM qa_posts UNION SELECT SourceId FROM qa_users UNION SELECT SourceId FROM qa_votes
                   UNION SELECT SourceId FROM qa_comments UNION SELECT SourceId FROM qa_badges)
        SELECT SourceId, (SELECT count(DISTINCT Id) FROM qa_posts t WHERE t.SourceId = s.SourceId),
               (SELECT count(DISTINCT Id) FROM qa_posts t WHERE t.SourceId = s.SourceId AND PostTypeId = '1'),
               (SELECT count(DISTINCT Id) FROM qa_posts t WHERE t.SourceId = s.SourceId AND PostTypeId = '2'),
               (SELECT count(DISTINCT Id) FROM qa_users t WHERE t.SourceId = s.SourceId),
               (SELECT count(*) FROM qa_votes t WHERE t.SourceId = s.SourceId),
               (SELECT count(*) FROM qa_comments t WHERE t.SourceId = s.SourceId),
               (SELECT count(*) FROM qa_badges t WHERE t.SourceId = s.SourceId) FROM s"""

# Users' activity in plain SQL over the stored tables.
USER_ACTIVITY_SQL = """
        WITH u AS (SELECT DISTINCT SourceId, Id FROM qa_users WHERE Id IS NOT NULL),
             o AS (SELECT DISTINCT SourceId, OwnerUserId AS u, Id, PostTypeId FROM qa_posts
                   WHERE Id IS NOT NULL AND OwnerUserId IS NOT NULL),
             p AS (SELECT SourceId, u, count(DISTINCT Id) FILTER (WHERE PostTypeId = '1') AS q,
                          count(DISTINCT Id) FILTER (WHERE PostTypeId = '2') AS a FROM o GROUP BY ALL),
             c AS (SELECT SourceId, UserId AS u, count(*) AS n FROM qa_comments GROUP BY ALL),
             b AS (SELECT SourceId, UserId AS u, count(*) AS n FROM qa_badges GROUP BY ALL),
             v AS (SELECT d.SourceId, d.u, count(*) AS n FROM (SELECT DISTINCT SourceId, u, Id FROM o) d
                   JOIN qa_votes v ON v.SourceId = d.SourceId AND v.PostId = d.Id AND v.VoteTypeId = '2' GROUP BY ALL)
        SELECT u.SourceId, u.Id, coalesce(p.q, 0), coalesce(p.a, 0), coalesce(c.n, 0), coalesce(b.n, 0), coalesce(v.n, 0)
        FROM u LEFT JOIN p ON p.SourceId = u.SourceId AND p.u = u.Id LEFT JOIN c ON c.SourceId = u.SourceId AND c.u = u.Id
        LEFT JOIN b ON b.SourceId = u.SourceId AND b.u = u.Id LEFT JOIN v ON v.SourceId = u.SourceId AND v.u = u.Id"""
