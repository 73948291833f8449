"""Whole threads: each question as one nested record with its comments, its answers and theirs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpforge.functions.text import tag_list
from dumpforge.plans.community import net_votes, question_answer_pairs_of
from dumpforge.schemas import ANSWER_TYPE, QUESTION_TYPE
from dumpforge.sources import tables

S = "SourceId"
COMMENTS = "array<struct<created:string,id:string,user_id:string,text:string>>"
ANSWERS = f"array<struct<id:string,accepted:boolean,score:bigint,body:string,comments:{COMMENTS}>>"


def _or_empty(c: str, kind: str) -> Column:
    return F.coalesce(F.col(c), F.array().cast(kind)).alias(c)


def comment_lists(comments: DataFrame) -> DataFrame:
    """(SourceId, PostId, comments): the different comments on each post, oldest first, NULL dates before all."""
    different = comments.where(F.col("PostId").isNotNull()).select(
        S, "PostId", F.col("CreationDate").alias("created"), F.col("Id").alias("id"),
        F.col("UserId").alias("user_id"), F.col("Text").alias("text")).distinct()
    comment = F.struct("created", "id", "user_id", "text")
    return different.groupBy(S, "PostId").agg(F.sort_array(F.collect_list(comment)).alias("comments"))


def current_texts(posts: DataFrame, post_type: str) -> DataFrame:
    """(SourceId, PostId, row): per post of one type, the texts of the row that was active last, ties by the greatest text."""
    return posts.where((F.col("PostTypeId") == post_type) & F.col("Id").isNotNull()) \
        .groupBy(S, F.col("Id").alias("PostId")).agg(F.max(F.struct("LastActivityDate", "Body", "Title", "Tags")).alias("row"))


def question_threads_of(posts: DataFrame, votes: DataFrame, comments: DataFrame) -> DataFrame:
    """One row per question: title, body, tags, score, comments, and answers with theirs.

    Accepted answers come first, then those with a higher score, then by id.
    Repeated rows change nothing, and missing lists are empty.  Comments are
    put together per post, before posts meet, so a long text moves twice at
    most; what one task holds at a time is one thread, as the result does.
    """
    scores, remarks = net_votes(votes), comment_lists(comments)

    def described(post_type: str) -> DataFrame:
        return current_texts(posts, post_type).join(scores, [S, "PostId"], "left").join(remarks, [S, "PostId"], "left").select(
            S, "PostId", "row", F.coalesce("net", F.lit(0)).alias("score"), _or_empty("comments", COMMENTS))

    answer = F.struct((~F.col("accepted")).alias("late"), (-F.col("score")).alias("low"), F.col("AnswerId").alias("id"),
                      F.col("row.Body").alias("body"), "comments")
    answers = question_answer_pairs_of(posts).join(described(ANSWER_TYPE).withColumnRenamed("PostId", "AnswerId"), [S, "AnswerId"]) \
        .groupBy(S, "QuestionId").agg(F.sort_array(F.collect_list(answer)).alias("found")) \
        .select(S, "QuestionId", F.transform("found", lambda a: F.struct(
            a["id"].alias("id"), (~a["late"]).alias("accepted"), (-a["low"]).alias("score"),
            a["body"].alias("body"), a["comments"].alias("comments"))).alias("answers"))
    tags = F.coalesce(F.array_distinct(tag_list("row.Tags")), F.array().cast("array<string>"))
    return described(QUESTION_TYPE).withColumnRenamed("PostId", "QuestionId").join(answers, [S, "QuestionId"], "left").select(
        S, "QuestionId", F.col("row.Title").alias("title"), F.col("row.Body").alias("body"), tags.alias("tags"), "score",
        "comments", _or_empty("answers", ANSWERS))


def question_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Every question with all that was said about it, ready for export or display."""
    return question_threads_of(tables.posts(spark, folder), tables.votes(spark, folder), tables.comments(spark, folder))


# The threads in plain SQL over the stored tables.
QUESTION_THREADS_SQL = """
        WITH p AS (SELECT DISTINCT * FROM qa_posts WHERE Id IS NOT NULL),
             latest AS (SELECT * FROM p WHERE PostTypeId IN ('1', '2') QUALIFY row_number() OVER (
                        PARTITION BY SourceId, Id, PostTypeId ORDER BY LastActivityDate DESC NULLS LAST,
                        Body DESC NULLS LAST, Title DESC NULLS LAST, Tags DESC NULLS LAST) = 1),
             v AS (SELECT SourceId, PostId, count(*) FILTER (WHERE VoteTypeId = '2')
                          - count(*) FILTER (WHERE VoteTypeId = '3') AS net FROM qa_votes GROUP BY ALL),
             d AS (SELECT DISTINCT SourceId, PostId, CreationDate, Id, UserId, Text FROM qa_comments),
             c AS (SELECT SourceId, PostId, list({'created': CreationDate, 'id': Id, 'user_id': UserId, 'text': Text}
                          ORDER BY CreationDate NULLS FIRST, Id NULLS FIRST, UserId NULLS FIRST, Text NULLS FIRST) AS comments
                   FROM d GROUP BY ALL),
             t AS (SELECT l.*, coalesce(net, 0) AS score, coalesce(comments, []) AS comments FROM latest l
                   LEFT JOIN v ON v.SourceId = l.SourceId AND v.PostId = l.Id
                   LEFT JOIN c ON c.SourceId = l.SourceId AND c.PostId = l.Id),
             pairs AS (SELECT DISTINCT a.SourceId, a.Id AS answer, a.ParentId AS question,
                              EXISTS (SELECT 1 FROM p q WHERE q.SourceId = a.SourceId AND q.Id = a.ParentId
                                      AND q.AcceptedAnswerId = a.Id) AS accepted FROM p a),
             a AS (SELECT t.SourceId, question, list({'id': t.Id, 'accepted': accepted, 'score': score, 'body': Body, 'comments': comments}
                          ORDER BY accepted DESC, score DESC, t.Id) AS answers
                   FROM t JOIN pairs ON pairs.SourceId = t.SourceId AND answer = t.Id WHERE PostTypeId = '2' GROUP BY ALL)
        SELECT t.SourceId, t.Id, Title, Body,
               coalesce(list_filter(string_split_regex(Tags, '[<>|]'), lambda x, i: x <> ''
                        AND list_position(string_split_regex(Tags, '[<>|]'), x) = i), []),
               CAST(score AS BIGINT), comments, coalesce(answers, [])
        FROM t LEFT JOIN a ON a.SourceId = t.SourceId AND question = t.Id WHERE PostTypeId = '1'"""
