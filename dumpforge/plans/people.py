"""Analyses of people: tag experts, network accounts, authority and retention.

Ids compare as exact text within one site; only network accounts span sites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dumpforge.functions.text import epoch_seconds, signed_integer_value, valid_or_null
from dumpforge.operators.ranking import rank_in_group
from dumpforge.plans.community import active_months, question_answer_links, question_tags
from dumpforge.plans.quality import latest_users
from dumpforge.schemas import ANSWER_TYPE, DOWN_VOTE, QUESTION_TYPE, UP_VOTE
from dumpforge.session import stored
from dumpforge.sources import tables

S = "SourceId"
# The share of authority that is passed on to the people who answer; the rest is spread evenly.
PASSED_ON = 0.85


def post_owners(posts: DataFrame, post_type: str) -> DataFrame:
    """Distinct (SourceId, Id, UserId) over rows of one post type that have an owner."""
    return posts.where((F.col("PostTypeId") == post_type) & F.col("Id").isNotNull() & F.col("OwnerUserId").isNotNull()) \
        .select(S, "Id", F.col("OwnerUserId").alias("UserId")).distinct()


def tag_experts_of(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Per site, tag and author of answers: answers, their upvotes minus downvotes, and the rank by that score."""
    vote = F.col("VoteTypeId")
    scores = votes.where(vote.isin(UP_VOTE, DOWN_VOTE)).groupBy(S, F.col("PostId").alias("Id")) \
        .agg(F.sum(F.when(vote == UP_VOTE, 1).otherwise(-1)).alias("score"))
    authors = post_owners(posts, ANSWER_TYPE).join(scores, [S, "Id"], "left")
    answered = posts.where((F.col("PostTypeId") == ANSWER_TYPE) & F.col("Id").isNotNull()) \
        .select(S, "Id", F.col("ParentId").alias("QuestionId")).distinct()
    answer_tags = answered.join(question_tags(posts), [S, "QuestionId"]).select(S, "Id", "tag").distinct()
    experts = answer_tags.join(authors, [S, "Id"]).groupBy(S, "tag", "UserId").agg(
        F.count(F.lit(1)).alias("answers"), F.coalesce(F.sum("score"), F.lit(0)).alias("score"))
    return rank_in_group(experts, [S, "tag"], "score").select(S, "tag", "UserId", "answers", "score", "rank")


def tag_experts(spark: SparkSession, folder: str) -> DataFrame:
    """Who answers a tag's questions best: every author ranked by the votes on their answers."""
    return tag_experts_of(tables.posts(spark, folder), tables.votes(spark, folder))


def account_profiles_of(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Per network account: sites, total reputation, the site with the highest one, posts, and the first date."""
    members = latest_users(users).where(F.col("AccountId").isNotNull()).select(
        "AccountId", S, F.col("Id").alias("UserId"), signed_integer_value("Reputation").alias("reputation"),
        valid_or_null("CreationDate").alias("joined"))
    # The complement falls as the reputation rises, so the least pair is the best site, ties by name.
    best = F.min(F.when(F.col("reputation").isNotNull(), F.struct(F.bitwise_not("reputation").alias("r"), S)))
    profiles = members.groupBy("AccountId").agg(
        F.count_distinct(S).alias("sites"), F.coalesce(F.sum("reputation"), F.lit(0)).alias("reputation"),
        best[S].alias("main_site"), F.min("joined").alias("joined"))
    owned = posts.where(F.col("Id").isNotNull()).select(S, "Id", F.col("OwnerUserId").alias("UserId")).distinct()
    written = owned.join(members.select("AccountId", S, "UserId"), [S, "UserId"]) \
        .select("AccountId", S, "Id").distinct().groupBy("AccountId").agg(F.count(F.lit(1)).alias("posts"))
    return profiles.join(written, "AccountId", "left").select(
        "AccountId", "sites", "reputation", "main_site", F.coalesce("posts", F.lit(0)).alias("posts"), "joined")


def account_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One profile per person over all sites, joined through their network account."""
    return account_profiles_of(tables.users(spark, folder), tables.posts(spark, folder))


def answerer_rank_of(posts: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Per site and user, their share of the site's authority.

    Who asks passes authority on to those who answer, in proportion to their
    answers; whatever is not passed on is spread evenly over the site.  Steps
    repeat until no user's value changes by more than ``tolerance`` of itself,
    and each is written to the shared folder, so a lost executor costs one step.
    """
    spark = posts.sparkSession
    askers = post_owners(posts, QUESTION_TYPE).select(S, F.col("Id").alias("QuestionId"), F.col("UserId").alias("asker"))
    answerers = post_owners(posts, ANSWER_TYPE).select(S, F.col("Id").alias("AnswerId"), F.col("UserId").alias("answerer"))
    answers = question_answer_links(posts).join(askers, [S, "QuestionId"]).join(answerers, [S, "AnswerId"]) \
        .where(F.col("asker") != F.col("answerer")).groupBy(S, "asker", "answerer").agg(F.count(F.lit(1)).alias("n"))
    totals = answers.groupBy(S, "asker").agg(F.sum("n").alias("of"))
    shares = stored(spark, answers.join(totals, [S, "asker"]).select(
        S, "asker", "answerer", (F.col("n") / F.col("of")).alias("share")), "answer-shares")

    users = posts.where(F.col("PostTypeId").isin(QUESTION_TYPE, ANSWER_TYPE) & F.col("OwnerUserId").isNotNull()) \
        .select(S, F.col("OwnerUserId").alias("UserId")).distinct()
    asking = shares.select(S, F.col("asker").alias("UserId"), F.lit(True).alias("passes")).distinct()
    sizes = users.groupBy(S).agg(F.count(F.lit(1)).alias("users"))
    state = stored(spark, users.join(asking, [S, "UserId"], "left").join(sizes, S).select(
        S, "UserId", F.coalesce("passes", F.lit(False)).alias("passes"), "users",
        (1 / F.col("users")).alias("authority"), F.lit(1.0).alias("change")), "authority")
    while not state.where(F.col("change") > tolerance).isEmpty():
        passed = state.groupBy(S).agg(F.sum(F.when(F.col("passes"), F.col("authority")).otherwise(0.0)).alias("passed"))
        received = shares.join(state.select(S, F.col("UserId").alias("asker"), "authority"), [S, "asker"]) \
            .groupBy(S, F.col("answerer").alias("UserId")).agg(F.sum(F.col("share") * F.col("authority")).alias("received"))
        new = (1 - PASSED_ON * F.col("passed")) / F.col("users") + PASSED_ON * F.coalesce("received", F.lit(0.0))
        state = stored(spark, state.join(passed, S).join(received, [S, "UserId"], "left").select(
            S, "UserId", "passes", "users", new.alias("authority"),
            F.abs(1 - F.col("authority") / new).alias("change")), "authority")
    return state.select(S, "UserId", "authority")


def answerer_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Authority in each site's question-and-answer network, where answering well-regarded users counts for more."""
    return answerer_rank_of(tables.posts(spark, folder))


def user_retention_of(active: DataFrame) -> DataFrame:
    """Per site, first active month and months since then: the users still active, and their share of the cohort."""
    months = active.groupBy(S, "user").agg(F.collect_set("month").alias("months"))
    since = months.select(S, F.array_min("months").alias("cohort"), F.explode("months").alias("month"))

    def number(month: str):
        return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")

    counts = since.groupBy(S, "cohort", (number("month") - number("cohort")).alias("months_later")) \
        .agg(F.count(F.lit(1)).alias("users"))
    cohort_size = F.max(F.when(F.col("months_later") == 0, F.col("users"))).over(Window.partitionBy(S, "cohort"))
    return counts.select(S, "cohort", "months_later", "users", (F.col("users") / cohort_size).alias("share"))


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the users who became active in a month are still active in later ones."""
    return user_retention_of(active_months(tables.posts(spark, folder), tables.comments(spark, folder)))


def badge_effect_of(badges: DataFrame, posts: DataFrame, days: int = 30, end: str = "2024-07-01T00:00:00.000") -> DataFrame:
    """Per site and badge: its earners, and their posts in the ``days`` before and after they first earned it.

    Earners whose time after the badge isn't wholly before ``end``, when the dump was made, don't count.
    Time is cut into slots as long as the window.  A post goes to its own slot and those next to it, so that a
    running count within one user's slot sees all posts around a badge, and a user with very many posts is
    dealt out over their slots.
    """
    window = days * 86_400_000

    def instant(c: str):
        return F.round(epoch_seconds(c) * 1000).cast("bigint")

    def slot(c: str):
        return F.floor(F.col(c) / window)

    earned = badges.where(F.col("Name").isNotNull() & F.col("UserId").isNotNull()).groupBy(S, "UserId", "Name") \
        .agg(F.min(instant("Date")).alias("at")).where(F.col("at") + window <= instant(F.lit(end)))
    # The least date is taken over all rows of a post, whoever owns them.
    written = posts.where(F.col("Id").isNotNull()).groupBy(S, "Id").agg(
        F.min(instant("CreationDate")).alias("at"), F.collect_set("OwnerUserId").alias("owners")) \
        .where(F.col("at").isNotNull()).select(S, F.explode("owners").alias("UserId"), "at")
    both = earned.select(S, "UserId", "Name", "at", slot("at").alias("slot"), F.lit(0).alias("post")).unionByName(
        written.select(S, "UserId", F.lit(None).cast("string").alias("Name"), "at",
                       F.explode(F.sequence(slot("at") - 1, slot("at") + 1)).alias("slot"), F.lit(1).alias("post")))
    by_time = Window.partitionBy(S, "UserId", "slot").orderBy("at")
    around = both.select(S, "Name", F.coalesce(F.sum("post").over(by_time.rangeBetween(-window, -1)), F.lit(0)).alias("before"),
                         F.sum("post").over(by_time.rangeBetween(0, window - 1)).alias("after"))
    return around.where(F.col("Name").isNotNull()).groupBy(S, "Name").agg(
        F.count(F.lit(1)).alias("users"), F.sum("before").alias("posts_before"), F.sum("after").alias("posts_after"))


def badge_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Whether people post more or less once they have a badge."""
    return badge_effect_of(tables.badges(spark, folder), tables.posts(spark, folder))


# Tag experts in plain SQL over the stored tables.
TAG_EXPERTS_SQL = """
        WITH a AS (SELECT * FROM qa_posts WHERE PostTypeId = '2' AND Id IS NOT NULL),
             t AS (SELECT DISTINCT SourceId, Id, unnest(string_split_regex(Tags, '[<>|]')) AS tag
                   FROM qa_posts WHERE PostTypeId = '1'),
             e AS (SELECT DISTINCT a.SourceId, t.tag, o.OwnerUserId AS u, a.Id FROM a
                   JOIN t ON t.SourceId = a.SourceId AND t.Id = a.ParentId AND t.tag <> ''
                   JOIN a o ON o.SourceId = a.SourceId AND o.Id = a.Id AND o.OwnerUserId IS NOT NULL),
             v AS (SELECT SourceId, PostId, count(*) FILTER (WHERE VoteTypeId = '2')
                          - count(*) FILTER (WHERE VoteTypeId = '3') AS net FROM qa_votes GROUP BY ALL),
             s AS (SELECT e.SourceId, tag, u, count(*) AS answers, CAST(coalesce(sum(net), 0) AS BIGINT) AS score
                   FROM e LEFT JOIN v ON v.SourceId = e.SourceId AND v.PostId = e.Id GROUP BY ALL)
        SELECT *, rank() OVER (PARTITION BY SourceId, tag ORDER BY score DESC) FROM s"""

# Retention in plain SQL over the stored tables.
USER_RETENTION_SQL = """
        WITH r AS (SELECT SourceId, OwnerUserId AS u, CreationDate FROM qa_posts
                   UNION ALL SELECT SourceId, UserId, CreationDate FROM qa_comments),
             m AS (SELECT DISTINCT SourceId, u, substr(CreationDate, 1, 7) AS month FROM r
                   WHERE u IS NOT NULL AND regexp_full_match(CreationDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{3}')
               AND try_cast(substr(CreationDate, 1, 10) AS DATE) IS NOT NULL),
             c AS (SELECT *, min(month) OVER (PARTITION BY SourceId, u) AS cohort FROM m),
             n AS (SELECT SourceId, cohort, datediff('month', CAST(cohort || '-01' AS DATE), CAST(month || '-01' AS DATE)) AS later,
                          count(*) AS users FROM c GROUP BY ALL)
        SELECT *, users / max(users) FILTER (WHERE later = 0) OVER (PARTITION BY SourceId, cohort) FROM n"""

# Posts around the first award of a badge in plain SQL over the stored tables.
BADGE_EFFECT_SQL = """
        WITH e AS (SELECT SourceId, Name, UserId, min(try_cast(Date AS TIMESTAMP)) AS t FROM qa_badges
                   WHERE regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{3}')
                   AND Name IS NOT NULL AND UserId IS NOT NULL GROUP BY ALL),
             w AS (SELECT SourceId, Id, min(try_cast(CreationDate AS TIMESTAMP)) AS made FROM qa_posts
                   WHERE regexp_full_match(CreationDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{3}')
                   AND Id IS NOT NULL GROUP BY ALL),
             o AS (SELECT DISTINCT p.SourceId, p.Id, OwnerUserId, made FROM qa_posts p JOIN w ON w.SourceId = p.SourceId AND w.Id = p.Id),
             n AS (SELECT e.SourceId, e.Name, e.UserId, count(*) FILTER (WHERE made >= t - INTERVAL 720 HOUR AND made < t) AS before,
                          count(*) FILTER (WHERE made >= t AND made < t + INTERVAL 720 HOUR) AS after
                   FROM e LEFT JOIN o ON o.SourceId = e.SourceId AND OwnerUserId = UserId
                   WHERE t + INTERVAL 720 HOUR <= TIMESTAMP '2024-07-01' GROUP BY ALL)
        SELECT SourceId, Name, count(*), CAST(sum(before) AS BIGINT), CAST(sum(after) AS BIGINT) FROM n GROUP BY ALL"""
