"""Who should be asked: for each unanswered question, the users whose answers on its tags were received best.

Popular tags have very many experts and very many open questions, so they never
all meet.  Questions with the same tags share one ranking.  A ranking starts from
the best few experts of each tag; whoever is missing can't have more than the next
scores of its tags add up to.  A ranking is done once its last place is above
that, and the others go on with more experts per tag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dumpforge.plans.community import question_tags, unanswered_questions_of
from dumpforge.plans.people import post_owners, tag_experts_of
from dumpforge.schemas import QUESTION_TYPE, SYSTEM_USER
from dumpforge.session import stored
from dumpforge.sources import tables

S = "SourceId"
#: How many times as many experts of each tag are looked at in the next step.
GROWTH = 8


#: How many experts are compared within one row, about.
TOGETHER = 64


def _first_places(users: Column, places: Column) -> Column:
    """The elements (score, UserId) with the highest scores, as many as ``places``, and all that tie with the last."""

    def first(ordered: Column) -> Column:
        return F.filter(ordered, lambda u: u["score"] >= F.coalesce(F.get(ordered, places - 1)["score"], F.lit(0)))

    # A lambda's argument is found once, however often it is used.
    return F.transform(F.array(F.sort_array(users, asc=False)), first)[0]


def best_by_tags(spark: SparkSession, tag_sets: DataFrame, experts: DataFrame) -> DataFrame:
    """(SourceId, tags, UserId, score): per set of tags, the users with the highest sums of scores above 0.

    ``tag_sets`` has SourceId, tags and ``places``: as many users are found, and all that tie with
    the last.  ``experts`` has SourceId, tag, UserId and score, once for each tag and user.  The result is exact.

    The experts of a tag bring their scores under all tags along, so sums are known where a set
    meets them, and only those who may take a place are shuffled.
    """
    group = [S, "tags"]
    experts = stored(spark, experts, "tag-scores")
    # A sum above 0 needs a score above 0.
    good = experts.where(F.col("score") > 0)
    up_to = Window.partitionBy(S, "tag").orderBy(F.col("score").desc())
    levels = stored(spark, good.groupBy(S, "tag", "score").agg(F.count(F.lit(1)).alias("n"))
                    .select(S, "tag", "score", F.sum("n").over(up_to).alias("depth")), "tag-score-levels")
    placed = stored(spark, good.join(levels, [S, "tag", "score"]), "placed-experts")
    scores = experts.groupBy(S, "UserId").agg(F.map_from_entries(F.collect_list(F.struct("tag", "score"))).alias("scores"))
    waiting, found = stored(spark, tag_sets, "tag-sets"), []
    depth = GROWTH * (waiting.agg(F.max("places")).first()[0] or 1)

    def total(user: Column) -> Column:
        return F.aggregate("tags", F.lit(0).cast("bigint"), lambda sum_, tag: sum_ + F.coalesce(user["scores"][tag], F.lit(0)))

    while not waiting.isEmpty():
        by_tag = waiting.select(*group, "places", F.explode("tags").alias("tag"))
        lists = placed.where(F.col("depth") <= depth).select(S, "tag", "UserId").join(scores, [S, "UserId"]) \
            .groupBy(S, "tag", F.pmod(F.xxhash64("UserId"), F.lit(depth // TOGETHER + 1)).alias("_list")) \
            .agg(F.collect_list(F.struct("UserId", "scores")).alias("users"))
        sums = F.filter(F.transform("users", lambda u: F.struct(total(u).alias("score"), u["UserId"].alias("UserId"))), lambda u: u["score"] > 0)
        best = by_tag.join(lists, [S, "tag"]).select(*group, "places", _first_places(sums, F.col("places")).alias("best")) \
            .groupBy(*group, "places").agg(F.array_distinct(F.flatten(F.collect_list("best"))).alias("best")) \
            .select(*group, _first_places(F.col("best"), F.col("places")).alias("best"))
        unseen = levels.where(F.col("depth") > depth).groupBy(S, "tag").agg(F.max("score").alias("next"))
        limits = by_tag.join(unseen, [S, "tag"], "left").groupBy(*group, "places").agg(F.coalesce(F.sum("next"), F.lit(0)).alias("limit"))
        full = (F.size("best") >= F.col("places")) & (F.element_at("best", -1)["score"] > F.col("limit"))
        done = (F.col("limit") == 0) | F.coalesce(full, F.lit(False))
        judged = stored(spark, limits.join(best, group, "left").select(*group, "places", done.alias("done"), F.when(done, F.col("best")).alias("best")),
                        "judged-tag-sets")
        found.append(judged.where("done").select(*group, F.inline("best")).select(*group, "UserId", "score"))
        waiting, depth = judged.where("NOT done").select(*group, "places"), depth * GROWTH
    result = found[0] if found else experts.select(S, F.array("tag").alias("tags"), "UserId", "score").limit(0)
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def question_routing_of(posts: DataFrame, users: DataFrame, votes: DataFrame, k: int = 10) -> DataFrame:
    """Per unanswered question, the ``k`` best users to answer it, ties included: UserId, score and rank.

    The score adds up what a user's answers got under each of the question's tags, and is above 0.  Whoever
    asked the question isn't named, nor is the system user, nor anyone without a user row.
    """
    spark = posts.sparkSession
    members = users.where(F.col("Id") != SYSTEM_USER).select(S, F.col("Id").alias("UserId")).distinct()
    experts = tag_experts_of(posts, votes).join(members, [S, "UserId"], "left_semi").select(S, "tag", "UserId", "score")
    askers = post_owners(posts, QUESTION_TYPE).groupBy(S, F.col("Id").alias("QuestionId")).agg(F.collect_set("UserId").alias("askers"))
    questions = stored(spark, question_tags(posts).join(unanswered_questions_of(posts), [S, "QuestionId"], "left_semi")
                       .groupBy(S, "QuestionId").agg(F.sort_array(F.collect_set("tag")).alias("tags"))
                       .join(askers, [S, "QuestionId"], "left")
                       .select(S, "QuestionId", "tags", F.coalesce("askers", F.array().cast("array<string>")).alias("askers")), "open-questions")
    # Each asker may take one of the places.
    tag_sets = questions.groupBy(S, "tags").agg((F.max(F.size("askers")) + k).alias("places"))
    best = questions.join(best_by_tags(spark, tag_sets, experts), [S, "tags"]).where(~F.array_contains("askers", F.col("UserId")))
    by_score = Window.partitionBy(S, "QuestionId").orderBy(F.col("score").desc())
    return best.select(S, "QuestionId", "UserId", "score", F.rank().over(by_score).alias("rank")).where(F.col("rank") <= k)


def question_routing(spark: SparkSession, folder: str) -> DataFrame:
    """The users best placed to answer each open question."""
    return question_routing_of(tables.posts(spark, folder), tables.users(spark, folder), tables.votes(spark, folder))


# The same in plain SQL over the stored tables, with all experts of all tags.
QUESTION_ROUTING_SQL = """
        WITH q AS (SELECT * FROM qa_posts WHERE PostTypeId = '1' AND Id IS NOT NULL),
             a AS (SELECT * FROM qa_posts WHERE PostTypeId = '2' AND Id IS NOT NULL),
             t AS (SELECT DISTINCT SourceId, Id, unnest(string_split_regex(Tags, '[<>|]')) AS tag FROM q),
             e AS (SELECT DISTINCT a.SourceId, tag, o.OwnerUserId AS u, a.Id FROM a
                   JOIN t ON t.SourceId = a.SourceId AND t.Id = a.ParentId AND tag <> ''
                   JOIN a o ON o.SourceId = a.SourceId AND o.Id = a.Id
                   JOIN qa_users m ON m.SourceId = o.SourceId AND m.Id = o.OwnerUserId AND m.Id <> '-1'),
             v AS (SELECT SourceId, PostId, count(*) FILTER (WHERE VoteTypeId = '2')
                          - count(*) FILTER (WHERE VoteTypeId = '3') AS net FROM qa_votes GROUP BY ALL),
             s AS (SELECT e.SourceId, tag, u, coalesce(sum(net), 0) AS score
                   FROM e LEFT JOIN v ON v.SourceId = e.SourceId AND v.PostId = e.Id GROUP BY ALL),
             c AS (SELECT t.SourceId, t.Id, u, CAST(sum(score) AS BIGINT) AS score FROM t JOIN s ON s.SourceId = t.SourceId AND s.tag = t.tag
                   WHERE NOT EXISTS (SELECT 1 FROM q WHERE q.SourceId = t.SourceId AND q.Id = t.Id AND OwnerUserId = u)
                   AND NOT EXISTS (SELECT 1 FROM qa_posts r JOIN a ON a.SourceId = r.SourceId AND a.Id = r.Id
                                   WHERE r.SourceId = t.SourceId AND r.ParentId = t.Id)
                   GROUP BY ALL HAVING sum(score) > 0)
        SELECT *, rank() OVER (PARTITION BY SourceId, Id ORDER BY score DESC) AS place FROM c QUALIFY place <= 10"""
