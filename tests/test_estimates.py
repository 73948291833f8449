"""Estimates lie within their error of exact results from plain SQL."""

from __future__ import annotations

import pytest

from conftest import duckdb_rows, spark_rows
from dumpforge.plans import community, estimates


def test_distinct_counts(spark, odd):
    tags = duckdb_rows(odd, f"SELECT SourceId, count(*) FROM ({community.TAG_COUNTS_SQL}) GROUP BY SourceId")
    assert dict(spark_rows(estimates.approx_distinct_tags(spark, odd))) == {s: pytest.approx(n, rel=0.05) for s, n in tags}
    users = duckdb_rows(odd, "SELECT SourceId, count(DISTINCT UserId) FROM qa_comments WHERE UserId IS NOT NULL GROUP BY SourceId")
    assert dict(spark_rows(estimates.approx_distinct_commenters(spark, odd))) == {s: pytest.approx(n, rel=0.05) for s, n in users}


def test_frequent_tags(spark, odd):
    sizes = dict(duckdb_rows(odd, "SELECT SourceId, count(DISTINCT Id) FROM qa_posts WHERE PostTypeId = '1' GROUP BY SourceId"))
    exact = {(s, t): n for s, t, n in duckdb_rows(odd, community.TAG_COUNTS_SQL)}
    found = {(r.SourceId, r.tag): r.est_questions for r in estimates.approx_top_tags(spark, odd, share=0.05).collect()}
    assert found and {k for k, n in exact.items() if n >= 0.055 * sizes[k[0]]} <= found.keys()
    assert all(exact[k] >= 0.045 * sizes[k[0]] and abs(n - exact[k]) <= 0.005 * sizes[k[0]] for k, n in found.items())


def test_view_quantiles(spark, odd):
    views = {}
    for site, value in duckdb_rows(odd, "SELECT SourceId, CAST(ViewCount AS BIGINT) FROM qa_posts "
                                        "WHERE PostTypeId = '1' AND regexp_full_match(ViewCount, '[0-9]+')"):
        views.setdefault(site, []).append(value)
    found = {r.SourceId: (r.p50, r.p90, r.p99) for r in estimates.approx_view_quantiles(spark, odd).collect()}
    assert found.keys() == views.keys()
    for site, values in views.items():
        for share, value in zip((0.5, 0.9, 0.99), found[site]):
            below, up_to = sum(v < value for v in values), sum(v <= value for v in values)
            assert below <= share * len(values) + 1 and up_to >= share * len(values) - 1
