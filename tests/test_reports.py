"""Analyses and reports on one small made-up community, with results worked out by hand."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, spark_rows
from dumpforge.plans import community, quality, sinks
from dumpforge.schemas import TABLE_COLUMNS


def at(day: str, time: str = "00:00:00.000") -> str:
    return f"{day}T{time}"


# Two made-up sites; "t" repeats ids of "s".  Question 1 has two versions and one repeated row.
POSTS = [
    dict(Id="1", PostTypeId="1", Tags="<b><a>", CreationDate=at("2020-03-01", "10:00:00.500"), ViewCount="7", AcceptedAnswerId="3"),
    dict(Id="1", PostTypeId="1", Tags="<b><a>", CreationDate=at("2020-03-01", "10:00:00.500"), ViewCount="7", AcceptedAnswerId="3"),
    dict(Id="1", PostTypeId="1", Tags="|B|", CreationDate=at("2021-01-01"), ViewCount="9", AcceptedAnswerId="4"),
    dict(Id="2", PostTypeId="1", Tags="<a><a><é>", CreationDate="2020-02-30T00:00:00.000", ViewCount="9", AcceptedAnswerId="3"),
    dict(Id="3", PostTypeId="2", ParentId="1", CreationDate=at("2020-03-01", "10:00:02.000")),
    dict(Id="4", PostTypeId="2", ParentId="2", CreationDate=at("2020-03-01")),
    dict(Id="5", PostTypeId="1", CreationDate=at("2019-12-31"), ViewCount=" 9", LastActivityDate=at("2024-07-01")),
    dict(Id="6", PostTypeId="2", ParentId="5", CreationDate=at("2019-12-30"), LastActivityDate=at("2007-12-31", "23:59:59.999")),
    dict(SourceId="t", Id="1", PostTypeId="1", Tags="<a>", CreationDate=at("2020-06-01")),
]
USERS = [
    dict(Id="1", Reputation="99", LastAccessDate=at("2020-01-01"), Location=""),
    dict(Id="1", Reputation="100", LastAccessDate=None, Location="x"),
    dict(Id="2", Reputation="100", LastAccessDate=at("2020-01-01")),
    dict(Id="2", Reputation="20", LastAccessDate=at("2020-01-01")),
    dict(Id="3", Reputation="-5", LastAccessDate="soon"),
    dict(Id="4", Reputation=" 7"),
    dict(Id=None, Reputation="1000"),
    dict(SourceId="t", Id="1", Reputation="9"),
]
VOTES = [
    dict(Id="1", PostId="1", VoteTypeId="2", CreationDate=at("2020-02-29")),
    dict(Id="1", PostId="1", VoteTypeId="2", CreationDate=at("2020-02-29")),
    dict(Id="2", PostId="1", VoteTypeId="3", CreationDate=at("2020-03-01")),
    dict(Id="3", PostId="3", VoteTypeId="2", CreationDate=at("2020-03-02")),
    dict(Id="4", PostId="4", VoteTypeId="3", CreationDate="2020-01-01"),
    dict(Id="5", PostId="99", VoteTypeId="2", CreationDate=at("2000-01-01")),
    dict(Id="6", PostId="4", VoteTypeId=" 2", CreationDate=None),
    dict(Id="7", PostId=None, VoteTypeId="2", CreationDate=None),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("made-up-community"))
    made_up = {"posts": POSTS, "users": USERS, "votes": VOTES,
               "comments": [dict(Id="1", CreationDate=at("2020-01-01"))], "badges": [dict(Id="1", Date="never")]}
    for name, rows in made_up.items():
        columns = ("SourceId", *TABLE_COLUMNS[name])
        table = [tuple(({"SourceId": "s"} | row).get(c) for c in columns) for row in rows]
        spark.createDataFrame(table, ", ".join(f"{c} string" for c in columns)).write.parquet(f"{path}/qa_{name}.parquet")
    return path


EXPECTED = {
    # Question 1 accepts its own answer in one version, 2 and 5 accept none of theirs.
    community.acceptance_rate: [("s", 3, 1, 1 / 3)],
    # The date of question 2 is no real day; question 5 has no tags.
    community.tag_trends_by_year: [("s", "a", "2020", 1), ("s", "b", "2020", 1), ("s", "B", "2020", 1), ("t", "a", "2020", 1)],
    community.answer_latency: [("s", "1", 1.5), ("s", "5", -86400.0)],
    community.tag_cooccurrence: [("s", "B", "a", 1), ("s", "B", "b", 1), ("s", "a", "b", 1), ("s", "a", "é", 1)],
    # Users 1 and 2 have 100 at most; 3 and 4 have no value of at least 1.
    community.reputation_histogram: [("s", 2, 2), ("s", None, 2), ("t", 0, 1)],
    community.votes_before_post: [("s", "1", "1", "2020-02-29", "2020-03-01")] * 2,
    community.top_tags_per_site: [("s", "a", 2, 1), ("s", "b", 1, 2), ("s", "B", 1, 2), ("s", "é", 1, 2), ("t", "a", 1, 1)],
    community.top_posts_by_net_votes: [("s", "1", 1, 1), ("s", "3", 1, 1), ("s", "2", 0, 3), ("s", "5", 0, 3), ("s", "6", 0, 3),
                                       ("s", "4", -1, 6), ("t", "1", 0, 1)],
    community.top_users_by_reputation: [("s", "1", 100, 1), ("s", "2", 100, 1), ("s", "3", -5, 3), ("t", "1", 9, 1)],
    community.top_questions_by_views: [("s", "1", 9, 1), ("s", "2", 9, 1)],
    quality.date_validation: [
        ("qa_posts", "CreationDate", "s", 0, 1, 0), ("qa_posts", "CreationDate", "t", 0, 0, 0),
        ("qa_posts", "LastActivityDate", "s", 6, 0, 2), ("qa_posts", "LastActivityDate", "t", 1, 0, 0),
        ("qa_users", "CreationDate", "s", 7, 0, 0), ("qa_users", "CreationDate", "t", 1, 0, 0),
        ("qa_users", "LastAccessDate", "s", 3, 1, 0), ("qa_users", "LastAccessDate", "t", 1, 0, 0),
        ("qa_votes", "CreationDate", "s", 2, 1, 1), ("qa_comments", "CreationDate", "s", 0, 0, 0), ("qa_badges", "Date", "s", 0, 1, 0)],
    quality.votes_dedup: [tuple(({"SourceId": "s"} | v).get(c) for c in ("SourceId", *TABLE_COLUMNS["votes"])) for v in VOTES[1:]],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_report(spark, folder, job):
    assert_same_rows(spark_rows(job(spark, folder)), EXPECTED[job])


def test_top_lists_keep_ties_at_the_cut(spark, folder):
    assert_same_rows(spark_rows(community.top_users_by_reputation(spark, folder, 1)),
                     [("s", "1", 100, 1), ("s", "2", 100, 1), ("t", "1", 9, 1)])
    assert {r.tag for r in community.top_tags_per_site(spark, folder, 2).filter("SourceId = 's'").collect()} == {"a", "b", "B", "é"}


def test_dump_profile(spark, folder):
    found = {(r.tbl, r.SourceId, r.col): (r.rows, r.non_null, r.distinct_values, r.empty)
             for r in quality.dump_profile(spark, folder).collect()}
    assert len(found) == 2 * (11 + 8) + 6 + 7 + 6
    assert found["qa_users", "s", "Id"] == (7, 6, 4, 0)
    assert found["qa_users", "s", "Location"] == (7, 2, 2, 1)
    assert found["qa_votes", "s", "VoteTypeId"] == (8, 8, 3, 0)
    assert found["qa_posts", "t", "Body"] == (1, 0, 0, 0)


def test_users_latest(spark, folder, tmp_path):
    users = quality.users_latest(spark, folder)
    assert_same_rows([(r.SourceId, r.Id, r.Reputation, r.Location) for r in users.collect()],
                     [("s", "1", "99", ""), ("s", "2", "20", None), ("s", "3", "-5", None), ("s", "4", " 7", None), ("t", "1", "9", None)])
    snapshots, store = spark.read.parquet(f"{folder}/qa_users.parquet"), str(tmp_path / "users")
    for part in ("Reputation = '100'", "true", "Reputation = '100'"):
        stored = sinks.merge_users(spark, store, snapshots.filter(part))
    assert_same_rows(spark_rows(stored), spark_rows(users))
