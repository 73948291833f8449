"""Exact copies, near copies and repeated passages against plain Python over all pairs or positions."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dumpforge.llm import exact_dedup, simhash, suffix_dedup
from dumpforge.llm.components import connected_components, with_lowest
from dumpforge.session import stored
from tests.conftest import assert_same_rows, duckdb_rows
from tests.llm.conftest import by_id, prose


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.length(text)], ids=["sha256", "colliding"])
def test_copy_groups_compare_whole_texts(spark, docs, texts, digest):
    found = by_id(exact_dedup.copy_groups(spark, docs, salts=3, digest=digest))
    for i, text in enumerate(texts):
        same = [j for j, t in enumerate(texts) if (t or "") == (text or "")]
        assert (found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) == (max(same), len(same), i == max(same))


def test_drop_copies_keeps_whole_rows(spark, docs, no_docs, texts):
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    expected = {max(j for j, t in enumerate(texts) if (t or "") == (text or "")) for text in texts}
    rows = {r["doc_id"]: r for r in kept.collect()}
    assert rows.keys() == expected
    assert all(rows[i]["text"] == texts[i] and rows[i]["size"] == i for i in expected)
    assert exact_dedup.drop_copies(no_docs).count() == 0
    assert exact_dedup.copy_groups(spark, no_docs).count() == 0


def test_rows_without_id_and_repeated_rows(spark):
    rows = spark.createDataFrame([(None, "t"), (None, "t"), (4, "u"), (4, "u"), (None, "u")], "doc_id bigint, text string")
    assert_same_rows(exact_dedup.copy_groups(spark, rows).select("doc_id", "keep_id", "group_size", "kept").collect(),
                     [(None, None, 2, True)] * 2 + [(4, 4, 3, True)] * 2 + [(None, 4, 3, False)])
    assert_same_rows(exact_dedup.drop_copies(rows).collect(), [(None, "t"), (4, "u")])


def test_copy_report_equals_sql(spark, sf001):
    report = exact_dedup.copy_report(spark, sf001)
    assert_same_rows(report.select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect(),
                     duckdb_rows(sf001, exact_dedup.COPY_REPORT_SQL, ("documents",)))


def test_close_fingerprints_finds_all_pairs(spark):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(60)} | {0}
    for v in list(values)[:40]:
        for _ in range(4):
            values.add(v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    table = spark.createDataFrame([(v,) for v in signed], "fp bigint")
    for distance in (1, 2, 3):
        expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= distance}
        for crowd in (500, 2):
            found = [tuple(r) for r in simhash.close_fingerprints(spark, table, distance, crowd).collect()]
            assert len(found) == len(set(found)) and set(found) == expected


def test_near_copies(spark, docs, no_docs, texts):
    found = by_id(simhash.near_copies(spark, docs))
    assert len(found) == len(texts)
    assert found[0]["fp"] == 0 and {found[i]["component_id"] for i in (0, 1, 2, 16)} == {0}
    assert found[3]["component_id"] == found[4]["component_id"] == found[5]["component_id"] == 3
    assert found[6]["component_id"] == found[7]["component_id"] == found[8]["component_id"] == 6
    kept = simhash.drop_near_copies(spark, docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {r["component_id"] for r in found.values()}
    assert simhash.near_copies(spark, no_docs).count() == 0


def test_connected_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (300, 200), (200, 300)]
    found = {r["node"]: r["root"] for r in connected_components(spark, spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200, 300: 200}


def test_links_of_one_node_are_split(spark, many_tasks):
    links = stored(spark, spark.range(1, 60_000, 1, 6).select(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("u"), F.col("id").alias("v")), "links")
    found = with_lowest(spark, links, F.min("v"))
    assert found.filter("u = 0 and m = 2").count() == 29_999
    found.collect()
    assert "SortMergeJoin(skew=true)" in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("crowd", [2000, 1])
def test_repeated_passages(spark, docs, no_docs, texts, crowd):
    length, data = suffix_dedup.LENGTH, [(t or "").encode() for t in texts]
    times = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    found = {r["doc_id"]: r for r in suffix_dedup.repeated_spans(spark, docs, crowd=crowd).collect()}
    for i, d in enumerate(data):
        covered, end = bytearray(len(d)), 0
        for at in range(len(d) - length + 1):
            if times[d[at:at + length]] > 1:
                covered[max(at, end):at + length] = b"\1" * (at + length - max(at, end))
                end = at + length
        kept, spans = suffix_dedup.cut(bytes(found[i]["data"]), found[i]["windows"])
        assert kept == bytes(b for b, c in zip(d, covered) if not c)
        assert len(spans) == len([x for x in bytes(covered).split(b"\0") if x])
    assert suffix_dedup.repeated_spans(spark, no_docs).count() == 0


def test_texts_are_shuffled_once_for_both_joins(spark, docs, many_tasks):
    found = suffix_dedup.repeated_spans(spark, docs)
    found.collect()
    assert re.search(r"ReusedExchange \[doc_id#\d+, data#\d+\]", found._jdf.queryExecution().executedPlan().toString())


def repeated_places(texts: list[bytes], length: int) -> set[tuple[int, int]]:
    times = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    return {(d, i) for d, t in enumerate(texts) for i in range(len(t) - length + 1) if times[t[i:i + length]] > 1}


def test_stored_index_takes_later_batches(spark):
    shared = [prose(i, 30).encode() for i in range(20, 24)]
    data = [prose(30 + i, 60).encode() + shared[i % 4] + prose(60 + i, 10).encode() for i in range(12)] + [b"", shared[0]]
    expected = repeated_places(data, 60)
    index, levels = None, []
    for first, last in ((0, 3), (3, 8), (8, 9), (9, 14)):
        before, new = (spark.createDataFrame([(i, data[i]) for i in range(*span)], "doc_id int, data binary") for span in ((0, first), (first, last)))
        index = suffix_dedup.SuffixIndex(spark, index.levels, index.matches) if index else suffix_dedup.SuffixIndex(spark)
        found = suffix_dedup.repeated_windows(spark, new, 60, 16, 1, index=index, earlier=before).collect()
        levels.append([size for size, _ in index.levels])
        places = {(r["doc_id"], r["start"] + i) for r in found for i in range(r["windows"])}
        assert places == {p for p in repeated_places(data[:last], 60) if p[0] >= first}
    assert levels == [[1], [2], [2, 1], [4]] and places <= expected


def test_rows_without_an_id_and_with_a_repeated_one(spark):
    shared = prose(9, 100)
    texts = [shared + " end", "start " + shared, prose(10, 90), prose(10, 90), None, "x" + shared]
    rows = spark.createDataFrame(list(zip([None, None, 5, 5, 5, 5], texts)), "doc_id bigint, text string")
    found = suffix_dedup.repeated_spans(spark, rows).collect()
    kept = Counter((r["doc_id"], suffix_dedup.cut(bytes(r["data"]), r["windows"])[0]) for r in found)
    assert kept == Counter([(None, b" end"), (None, b"start "), (5, b""), (5, b""), (5, b""), (5, b"x")])


def test_equal_hashes_are_checked_by_bytes():
    rng = random.Random(6)
    data = bytes(rng.choice(b"ab") for _ in range(400))
    at = np.array(sorted(rng.sample(range(390), 300)))
    times = Counter(data[i:i + 7] for i in at)
    expected = [times[data[i:i + 7]] > 1 for i in at]
    right = np.array([hash(data[i:i + 7]) for i in at])
    for hashes in (right, right % 5, np.zeros(len(at))):
        assert suffix_dedup.occur_again(data, at, hashes, 7).tolist() == expected
    assert suffix_dedup.occur_again(b"", at[:0], right[:0], 7).tolist() == []


def test_report_of_repeats_reads_whole_texts(spark, tmp_path):
    shared, short = prose(9, 200), prose(8, 200)[:399]
    texts = [shared + " end", "start " + shared, None, "a" + short, "b" + short, "c" + short + "!", "d" + short + "!"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(os.path.join(tmp_path, "documents.parquet"))
    found = by_id(suffix_dedup.repeat_report(spark, str(tmp_path)))
    assert [found[i]["n_removed"] for i in range(7)] == [len(shared), len(shared), 0, 0, 0, 400, 400]
    assert found[0]["kept_sha256"] == hashlib.sha256(b" end").hexdigest()
    assert [found[i]["kept_text"] for i in range(7)] == [" end", "start ", "", texts[3], texts[4], "c", "d"]
