"""Analyses and checks against plain SQL, and top-k against a brute-force ranking."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duckdb_rows, spark_rows
from dumpforge.operators.ranking import top_k_with_ties
from dumpforge.plans import community, people, quality, routing

SQL = {
    "tag_counts": (community.tag_counts, community.TAG_COUNTS_SQL),
    "answers_per_question": (community.answers_per_question, community.ANSWERS_PER_QUESTION_SQL),
    "vote_type_distribution": (community.vote_type_distribution, community.VOTE_TYPE_DISTRIBUTION_SQL),
    "bounty_summary": (community.bounty_summary, community.BOUNTY_SUMMARY_SQL),
    "orphan_votes": (quality.orphan_votes, quality.ORPHAN_VOTES_SQL),
    "duplicate_user_ids": (quality.duplicate_user_ids, quality.DUPLICATE_USER_IDS_SQL),
    "unanswered_questions": (community.unanswered_questions, community.UNANSWERED_QUESTIONS_SQL),
    "question_answer_pairs": (community.question_answer_pairs, community.QUESTION_ANSWER_PAIRS_SQL),
    "badge_name_counts": (community.badge_name_counts, community.BADGE_NAME_COUNTS_SQL),
    "posts_per_month": (community.posts_per_month, community.POSTS_PER_MONTH_SQL),
    "monthly_active_users": (community.monthly_active_users, community.MONTHLY_ACTIVE_USERS_SQL),
    "site_summary": (community.site_summary, community.SITE_SUMMARY_SQL),
    "user_activity": (community.user_activity, community.USER_ACTIVITY_SQL),
    "orphan_comments": (quality.orphan_comments, quality.ORPHAN_COMMENTS_SQL),
    "orphan_badges": (quality.orphan_badges, quality.ORPHAN_BADGES_SQL),
    "missing_owners": (quality.missing_owners, quality.MISSING_OWNERS_SQL),
    "dangling_parents": (quality.dangling_parents, quality.DANGLING_PARENTS_SQL),
    "duplicate_post_ids": (quality.duplicate_post_ids, quality.DUPLICATE_POST_IDS_SQL),
    "null_key_report": (quality.null_key_report, quality.NULL_KEY_REPORT_SQL),
    "tag_experts": (people.tag_experts, people.TAG_EXPERTS_SQL),
    "user_retention": (people.user_retention, people.USER_RETENTION_SQL),
    "badge_effect": (people.badge_effect, people.BADGE_EFFECT_SQL),
    "question_routing": (routing.question_routing, routing.QUESTION_ROUTING_SQL),
}


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql(spark, odd, name):
    job, sql = SQL[name]
    assert_same_rows(spark_rows(job(spark, odd)), duckdb_rows(odd, sql))


def test_top_k_with_ties_brute_force(spark):
    # Made-up scores with ties across the cut and NULL values.
    data = [("a", f"p{i}", v) for i, v in enumerate([5, 5, 4, 4, 4, 3, 2, 2, 1, None])] + \
           [("b", "q1", 7), ("b", "q2", 7)]
    df = spark.createDataFrame(data, "g string, id string, v bigint")
    for k in (1, 2, 3, 5, 6, 20):
        got = sorted((r.g, r.id, r.rank) for r in
                     top_k_with_ties(df, ["g"], "v", k, buckets=3).collect())
        expected = []
        for g, i, v in data:
            if v is None:
                continue
            rank = 1 + sum(1 for g2, _, v2 in data if g2 == g and v2 is not None and v2 > v)
            if rank <= k:
                expected.append((g, i, rank))
        assert got == sorted(expected), k


def test_thread_roots_cycles(spark):
    # Made-up parent links: a chain, a missing parent and a two-post cycle.
    posts = spark.createDataFrame(
        [("s", "1", None), ("s", "2", "1"), ("s", "3", "2"), ("s", "4", "99"),
         ("s", "5", "6"), ("s", "6", "5"), ("s", "7", "5")],
        "SourceId string, Id string, ParentId string")
    got = {r.PostId: (r.root_id, r.depth) for r in quality.thread_roots_of(posts).collect()}
    assert got == {"1": ("1", 0), "2": ("1", 1), "3": ("1", 2), "4": ("4", 0),
                   "5": (None, None), "6": (None, None), "7": (None, None)}
