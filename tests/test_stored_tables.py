"""Stored tables: batches touch only their parts, and a repeated batch changes nothing."""

from __future__ import annotations

import os
import shutil

from conftest import assert_same_rows
from dumpforge.operators import stored_table

SCHEMA = "k string, l string, n bigint"


def rows(spark, path):
    return [tuple(r) for r in stored_table.read(spark, path).collect()]


def files(path):
    return {os.path.join(folder, f) for folder, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_added_counts(spark, tmp_path):
    path, key = str(tmp_path / "counts"), ["k", "l"]
    first = spark.createDataFrame([(str(i), None, i) for i in range(200)], SCHEMA)
    second = spark.createDataFrame([("7", None, 5), ("7", "x", 1), (None, None, 2)], SCHEMA)
    stored_table.add(path, first, key, "first")
    before = files(path)
    stored_table.add(path, second, key, "second")
    expected = [(str(i), None, i + 5 * (i == 7)) for i in range(200)] + [("7", "x", 1), (None, None, 2)]
    assert_same_rows(rows(spark, path), expected)
    assert len(before - files(path)) <= 3 < len(before)
    after = files(path)
    for batch, name in ((first, "first"), (second, "second")):
        stored_table.add(path, batch, key, name)
    assert files(path) == after


def test_batch_that_was_cut_short_reaches_the_other_parts(spark, tmp_path):
    before, after, cut = (str(tmp_path / name) for name in ("before", "after", "cut"))
    batch = spark.createDataFrame([(str(i), None, 1) for i in range(200)], SCHEMA)
    stored_table.add(before, batch, ["k", "l"], "first")
    shutil.copytree(before, after)
    stored_table.add(after, batch, ["k", "l"], "second")
    # As if the second write had ended after half of the parts.
    for i in range(stored_table.PARTS):
        if os.path.isdir(f"{before}/part={i}"):
            shutil.copytree(f"{after if i % 2 else before}/part={i}", f"{cut}/part={i}")
    assert {n for *_, n in rows(spark, cut)} == {1, 2}
    stored_table.add(cut, batch, ["k", "l"], "second")
    assert_same_rows(rows(spark, cut), [(str(i), None, 2) for i in range(200)])


def test_parts_remember_the_last_batch_of_a_series(spark, tmp_path):
    path, batch = str(tmp_path / "counts"), spark.createDataFrame([("a", None, 1)], SCHEMA)
    stored_table.add(path, batch, ["k", "l"], "by hand")
    for i in (0, 1, 1, 2, 2):
        stored_table.add(path, batch, ["k", "l"], f"stream:{i}", "stream:")
    assert rows(spark, path) == [("a", None, 4)]
    assert [r["batches"] for r in spark.read.parquet(path).collect()] == [["by hand", "stream:2"]]
