"""Jobs over dump files and stored tables, on small invented sites with results written by hand."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from conftest import assert_same_rows

from dumpforge.functions.text import digits_value, valid_timestamp
from dumpforge.plans import community, links
from dumpforge.session import scratch_path, shared_dir
from dumpforge.sources.xml_document import DumpReader

LINES = "SourceId string, file string, line_no bigint, line string"
FILES = {"Posts.xml": "posts", "Users.xml": "users", "Votes.xml": "votes", "Comments.xml": "comments", "Badges.xml": "badges"}


def site(name: str, posts: list[str], files=tuple(FILES)) -> list[tuple]:
    """The dump lines of an invented site; damaged lines may be among its posts."""
    rows = []
    for file in files:
        body = posts if file == "Posts.xml" else []
        text = ['<?xml version="1.0"?>', f"<{FILES[file]}>", *body, f"</{FILES[file]}>"]
        rows += [(name, file, i + 1, line) for i, line in enumerate(text)]
    return rows


def index_page(spark, names: list[str]):
    anchors = "".join(f'<a class="stealth download-pill" href="/d/{n}.com.7z">x</a>' for n in names)
    return spark.createDataFrame([(1, "u", f"<html>{anchors}</html>")], "page_id bigint, url string, html string")


def test_text_readings_end_with_the_text(spark):
    row = spark.createDataFrame([("12\n", "2020-01-01T10:00:00.510\n")], "n string, t string").select(
        digits_value("n").alias("n"), valid_timestamp("t").alias("t")).first()
    assert row.n is None and row.t is False


def test_comment_ends_inside_a_record_line(spark):
    text = ["<posts>", "<!-- note", '<row Id="1" Title="a --> b"/>', '<row Id="2"/>', "</posts>"]
    lines = spark.createDataFrame([("s", "Posts.xml", i + 1, x) for i, x in enumerate(text)], LINES)
    reader = DumpReader(lines)
    # The comment ends in the first record, which leaves plain text and one child of the root.
    assert [(r.line_no, r.attrs["Id"]) for r in reader.records("auto").collect()] == [(4, "2")]
    assert reader.file_status().first().well_formed


def test_accepted_answer_of_unknown_type(spark):
    posts = spark.createDataFrame([("s", "1", "1", "2", None), ("s", "2", None, None, None), ("s", "3", "1", "9", None)],
                                  "SourceId string, Id string, PostTypeId string, AcceptedAnswerId string, ParentId string")
    assert_same_rows(community.accepted_answer_check_of(posts).collect(), [("s", "1", "2", "not_answer"), ("s", "3", "9", "missing")])


def test_manifest_keeps_empty_and_missing_names_apart(spark):
    rows = [(1, 1, "u1", ""), (1, 2, "u2", None), (1, 3, 'a,"b" ', " é ")]
    path = links.write_manifest(spark.createDataFrame(rows, "page_id bigint, pos int, download_links string, platform_name string"),
                                scratch_path(spark, "test-manifest"))
    assert [tuple(r) for r in links.read_manifest(spark, path).orderBy("pos").collect()] == [
        (1, "u1", ""), (2, "u2", None), (3, 'a,"b" ', " é ")]


def test_a_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(SimpleNamespace(conf={}, sparkContext=context))
