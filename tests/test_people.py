"""Analyses of people on small made-up tables with results worked out by hand."""

from __future__ import annotations

import numpy as np
import pytest

from dumpforge.plans import community, people

POSTS = "SourceId string, Id string, PostTypeId string, ParentId string, OwnerUserId string, Tags string, AcceptedAnswerId string"


def posts(spark, *rows):
    return spark.createDataFrame([(*r, None) for r in rows], POSTS)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_tag_experts(spark):
    # Made-up threads: two questions, an answer stored twice, one without an owner, one to no question.
    table = posts(spark, ("s", "1", "1", None, "a", "<x><y>"), ("s", "2", "1", None, "a", "|x|"),
                  ("s", "3", "2", "1", "b", None), ("s", "3", "2", "1", "b", None), ("s", "4", "2", "2", "b", None),
                  ("s", "5", "2", "2", "c", None), ("s", "6", "2", "1", None, None), ("s", "7", "2", "9", "d", None),
                  ("t", "3", "2", "1", "b", None))
    votes = spark.createDataFrame([("s", "3", "2"), ("s", "3", "2"), ("s", "4", "3"), ("s", "5", "2"), ("s", "5", "1"),
                                   ("t", "5", "2"), ("s", None, "2")], "SourceId string, PostId string, VoteTypeId string")
    assert rows(people.tag_experts_of(table, votes)) == [
        ("s", "x", "b", 2, 1, 1), ("s", "x", "c", 1, 1, 1), ("s", "y", "b", 1, 2, 1)]


def test_account_profiles(spark):
    # Made-up users: an account on two sites with equal reputation, an older snapshot, and no valid values.
    users = spark.createDataFrame([
        ("t", "1", "50", "2020-01-01T00:00:00.000", "n", "2021-01-01T00:00:00.000", None, None, "7"),
        ("s", "9", "50", "2019-01-01T00:00:00.000", "n", "2021-01-01T00:00:00.000", None, None, "7"),
        ("s", "9", "900", "2018-01-01T00:00:00.000", "n", "2020-01-01T00:00:00.000", None, None, "7"),
        ("s", "8", "many", "once", "m", None, None, None, "07"),
        ("s", "6", "1", None, "o", None, None, None, None)],
        "SourceId string, Id string, Reputation string, CreationDate string, DisplayName string, "
        "LastAccessDate string, Location string, Views string, AccountId string")
    table = posts(spark, ("s", "1", "1", None, "9", None), ("s", "1", "1", None, "9", None), ("t", "1", "2", "1", "1", None),
                  ("t", "2", "2", "1", "9", None), ("s", None, "1", None, "9", None))
    assert rows(people.account_profiles_of(users, table)) == [
        ("07", 1, 0, None, 0, None), ("7", 2, 100, "s", 2, "2019-01-01T00:00:00.000")]


def test_answerer_rank_equals_the_solved_equations(spark):
    # A made-up site: who asks (a, b, c, b) and who answers; d only asks without an answer, a answers itself once.
    table = posts(spark, ("s", "1", "1", None, "a", None), ("s", "2", "1", None, "b", None), ("s", "3", "1", None, "c", None),
                  ("s", "4", "1", None, "d", None), ("s", "5", "2", "1", "b", None), ("s", "6", "2", "1", "c", None),
                  ("s", "7", "2", "1", "c", None), ("s", "8", "2", "2", "c", None), ("s", "9", "2", "3", "a", None),
                  ("s", "10", "2", "1", "a", None), ("s", "11", "2", "3", "e", None), ("t", "1", "1", None, "z", None))
    names, weights = "abcde", np.zeros((5, 5))
    for asker, answerer, n in (("a", "b", 1), ("a", "c", 2), ("b", "c", 1), ("c", "a", 1), ("c", "e", 1)):
        weights[names.index(answerer), names.index(asker)] = n
    totals = weights.sum(axis=0)
    passed = np.where(totals > 0, weights / np.where(totals > 0, totals, 1), 1 / 5)
    exact = np.linalg.solve(np.eye(5) - 0.85 * passed, np.full(5, 0.15 / 5))
    got = {(r.SourceId, r.UserId): r.authority for r in people.answerer_rank_of(table).collect()}
    assert got.pop(("t", "z")) == pytest.approx(1)
    assert got == {("s", n): pytest.approx(v, rel=0.01) for n, v in zip(names, exact)}


def test_user_retention(spark):
    # Made-up activity over a turn of the year, with a repeated row, an invalid date and a row without a user.
    dated = "SourceId string, {} string, CreationDate string"
    wrote = spark.createDataFrame([("s", "a", "2020-11-05T00:00:00.000"), ("s", "a", "2020-11-05T00:00:00.000"),
                                   ("s", "b", "2020-11-30T00:00:00.000"), ("t", "a", "2021-02-01T00:00:00.000"),
                                   ("s", "c", "soon"), ("s", None, "2020-11-05T00:00:00.000")], dated.format("OwnerUserId"))
    commented = spark.createDataFrame([("s", "a", "2021-01-09T00:00:00.000")], dated.format("UserId"))
    assert rows(people.user_retention_of(community.active_months(wrote, commented))) == [
        ("s", "2020-11", 0, 2, 1.0), ("s", "2020-11", 2, 1, 0.5), ("t", "2021-02", 0, 1, 1.0)]


def test_badge_effect(spark):
    # Made up: posts exactly 30 days before, at, and 30 days after the first award; a repeated award; one too close to the end.
    badges = spark.createDataFrame([("s", "b", "u", "2020-03-01T12:00:00.000"), ("s", "b", "u", "2020-05-01T00:00:00.000"),
                                    ("s", "b", "v", "2020-03-01T12:00:00.000"), ("s", "late", "u", "2024-06-01T00:00:00.001"),
                                    ("s", "just", "u", "2024-06-01T00:00:00.000"), ("s", "b", None, "2020-03-01T12:00:00.000"),
                                    ("s", "odd", "u", "soon")], "SourceId string, Name string, UserId string, Date string")
    wrote = spark.createDataFrame([("s", str(i), "u", at) for i, at in enumerate((
        "2020-01-31T11:59:59.999", "2020-01-31T12:00:00.000", "2020-03-01T11:59:59.999", "2020-03-01T12:00:00.000",
        "2020-03-31T11:59:59.999", "2020-03-31T12:00:00.000", None))] + [
        # Stored twice, first by nobody at an earlier time.
        ("s", "x", "u", "2021-01-01T00:00:00.000"), ("s", "x", None, "2020-03-02T00:00:00.000"), ("t", "1", "u", "2020-03-02T00:00:00.000")],
        "SourceId string, Id string, OwnerUserId string, CreationDate string")
    assert rows(people.badge_effect_of(badges, wrote)) == [("s", "b", 2, 2, 3), ("s", "just", 1, 0, 0)]
