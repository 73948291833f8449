"""The models against posts they have not seen, and on small made-up tables with odd rows."""

from __future__ import annotations

from math import log

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from dumpforge.plans import models
from dumpforge.schemas import POST_TABLE_COLUMNS, POST_TABLE_DDL

QUESTIONS = "SourceId string, question_id bigint, Title string, Body string, Tags string"


def answers(spark, *rows):
    return spark.createDataFrame([tuple(({"SourceId": "s", "PostTypeId": "2"} | r).get(c) for c in POST_TABLE_COLUMNS) for r in rows],
                                 POST_TABLE_DDL)


def test_acceptance_on_held_out_answers(spark, sf01):
    unseen = models.acceptance_model(spark, sf01).where("held_out").withColumn("label", F.col("accepted").cast("double"))
    assert BinaryClassificationEvaluator(rawPredictionCol="chance").evaluate(unseen) > 0.75


def test_answer_features(spark):
    # Made-up rivals for question 1, one of them stored twice, an answer without a parent, and a question.
    table = answers(spark, dict(PostId="2", ParentId="1", Upvotes=3, Downvotes=1, Acceptance=1, Reputation="-4"),
                    dict(PostId="2", ParentId="1", Upvotes=3, Downvotes=1, Acceptance=1, Reputation="9"),
                    dict(PostId="3", ParentId="1", CreationDate="2020-01-01T00:00:00.000"), dict(PostId="4", Reputation="many"),
                    dict(PostId="1", PostTypeId="1"), dict(PostId=None, ParentId="1"))
    found = {r.PostId: r for r in models.answer_features(table).collect()}
    assert found.keys() == {"2", "3", "4"}
    assert [found[i].accepted for i in "234"] == [True, False, False]
    assert [found[i].is_best for i in "234"] == [1, 0, 1]
    assert [found[i].is_first for i in "234"] == [0, 1, 0]
    assert [found[i].Reputation for i in "234"] == pytest.approx([log(10), 0, 0])
    assert [found[i].answers for i in "234"] == pytest.approx([log(3), log(3), log(2)])


def test_acceptance_without_answers(spark):
    assert models.acceptance_chances(spark, answers(spark, dict(PostId="1", PostTypeId="1"))).collect() == []


def test_tags_of_held_out_questions(spark, sf01):
    first = models.tag_suggestion(spark, sf01).where("held_out AND rank = 1")
    assert first.agg(F.avg(F.col("carried").cast("double"))).first()[0] > 0.8


def test_suggested_tags(spark):
    # Made-up questions: "loop" goes with one tag and "table" with the other; "the" is everywhere.
    rows = [("s", i, "The loop" if i % 2 else "the <table>", "<p class='loop'>the</p>" if i % 2 else "<p>TABLE</p>",
             "<code><code>" if i % 2 else "|data|") for i in range(60)]
    odd = [("s", 100, None, None, None), ("s", 101, "the", "", ""), ("t", 102, None, "loop", None), ("s", 103, "loop table", None, "<code>")]
    found = [tuple(r) for r in models.suggested_tags(spark, spark.createDataFrame(rows + odd, QUESTIONS))
             .select("question_id", "rank", "tag", "carried").where("question_id >= 100").orderBy("question_id", "rank").collect()]
    assert [f for f in found if f[0] < 103] == [(102, 1, "code", False)]
    assert sorted(f[2:] for f in found if f[0] == 103) == [("code", True), ("data", False)]
    assert models.suggested_tags(spark, spark.createDataFrame([], QUESTIONS)).collect() == []
