"""The best users for a set of tags against all sums, also where a ranking needs several steps."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from dumpforge.plans import routing


@pytest.mark.parametrize("growth,most,several", [(2, 3, True), (8, 200, False)])
def test_best_by_tags_brute_force(spark, monkeypatch, growth, most, several):
    # Made-up scores: many ties, some below 0, and tags whose best experts differ.
    steps, stored = [], routing.stored
    monkeypatch.setattr(routing, "GROWTH", growth)
    monkeypatch.setattr(routing, "stored", lambda spark, df, label: steps.append(label) or stored(spark, df, label))
    draw = random.Random(5)
    experts = [("s", f"t{t}", f"u{u}", draw.choice([-3, 0, 1, *[draw.randrange(40)] * 5]))
               for t in range(5) for u in draw.sample(range(80), 50)]
    sets = [("s", tags, places) for tags, places in ((["t0"], 1), (["t0", "t1"], 3), (["t1", "t2", "t3"], 2), (["t4"], most), (["none"], 3))]
    expected = set()
    for site, tags, places in sets:
        sums = defaultdict(int)
        for _, tag, user, score in experts:
            sums[user] += score if tag in tags else 0
        for user, score in sums.items():
            if score > 0 and sum(other > score for other in sums.values()) < places:
                expected.add((site, tuple(tags), user, score))
    best = routing.best_by_tags(spark, spark.createDataFrame(sets, "SourceId string, tags array<string>, places int"),
                                spark.createDataFrame(experts, "SourceId string, tag string, UserId string, score bigint"))
    rows = [(r.SourceId, tuple(r.tags), r.UserId, r.score) for r in best.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected
    assert (steps.count("judged-tag-sets") > 1) == several


def test_best_without_tag_sets(spark):
    none = spark.createDataFrame([], "SourceId string, tags array<string>, places int")
    assert routing.best_by_tags(spark, none, spark.createDataFrame([], "SourceId string, tag string, UserId string, score bigint")).collect() == []


def test_only_possible_places_are_stored(spark, monkeypatch):
    # Made-up scores: many experts of two tags, which many sets share.
    sizes, stored = {}, routing.stored

    def counted(spark, df, label):
        result = stored(spark, df, label)
        sizes[label] = result.count()
        return result

    monkeypatch.setattr(routing, "stored", counted)
    experts = [("s", f"t{u % 2}", f"u{u}", u + 1) for u in range(60)]
    sets = [("s", [f"t{i % 2}", f"x{i}"], 2) for i in range(50)]
    best = routing.best_by_tags(spark, spark.createDataFrame(sets, "SourceId string, tags array<string>, places int"),
                                spark.createDataFrame(experts, "SourceId string, tag string, UserId string, score bigint"))
    assert {(r.tags[0], r.UserId, r.score) for r in best.collect()} == {("t0", "u58", 59), ("t0", "u56", 57), ("t1", "u59", 60), ("t1", "u57", 58)}
    assert best.count() == 100 and max(sizes.values()) <= 60
