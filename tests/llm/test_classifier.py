"""The quality classifier on made-up texts, the stored labels, and formulas written out."""

from __future__ import annotations

import numpy as np

from dumpforge.llm import classifier
from tests.llm.conftest import by_id, prose


def test_log_odds_equal_the_normal_densities():
    rng = np.random.default_rng(1)
    groups = [rng.normal(0, 1, (400, 3)), rng.normal(1, 2, (300, 3))]
    model = classifier.discriminant([400, 300], [g.mean(axis=0) for g in groups], [np.cov(g.T, bias=True) for g in groups], prior=0, ridge=0)

    def density(x, g, share):
        covariance, off = np.cov(g.T, bias=True), x - g.mean(axis=0)
        return np.log(share) - 0.5 * (off @ np.linalg.inv(covariance) @ off + np.log(np.linalg.det(covariance)))

    x = rng.normal(0.5, 2, (20, 3))
    odds = [density(row, groups[1], 3 / 7) - density(row, groups[0], 4 / 7) for row in x]
    assert np.allclose(model.log_odds(x), odds, atol=1e-6)


def test_statistics_that_never_vary_do_no_harm():
    model = classifier.discriminant([5, 5], [np.zeros(3), np.zeros(3)], [np.zeros((3, 3))] * 2)
    assert np.allclose(model.log_odds(np.zeros((2, 3))), 0)


def test_learned_from_labels(spark, docs, no_docs, texts):
    good = [(100 + i, prose(i, 60), 1) for i in range(30)]
    bad = [(200 + i, " ".join(w + "%%" for w in prose(i, 60).split()), 0) for i in range(30)]
    table = spark.createDataFrame([(i, t) for i, t, _ in good + bad], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in good + bad if i % 5] + [(100, None), (7, 3), (None, 1)], "doc_id bigint, quality int")
    found = by_id(classifier.quality_scores(spark, table, labels))
    assert all((found[i]["score"] >= 0.7) == (q == 1) for i, _, q in good + bad)
    odd = by_id(classifier.quality_scores(spark, docs.unionByName(table, allowMissingColumns=True), labels))
    assert all(0 <= odd[i]["score"] <= 1 for i in range(len(texts)))
    assert {r["score"] for r in classifier.quality_scores(spark, docs, labels.limit(0)).collect()} == {0.5}
    only_good = spark.createDataFrame([(3, 1)], "doc_id bigint, quality int")
    assert {r["score"] for r in classifier.quality_scores(spark, docs, only_good).collect()} == {1.0}
    assert classifier.quality_scores(spark, no_docs, labels).count() == 0


def test_held_out_accuracy(spark, sf01):
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{sf01}/labels.parquet").collect()}
    rows = [r for r in classifier.score_report(spark, sf01).collect() if r["held_out"] and labels.get(r["doc_id"]) is not None]
    assert len(rows) > 40
    assert sum(r["predicted"] == labels[r["doc_id"]] for r in rows) >= 0.97 * len(rows)
