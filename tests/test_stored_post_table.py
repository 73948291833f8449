"""A refresh of the stored post table touches the named sites alone."""

from __future__ import annotations

from dumpforge.plans.sinks import read_stored_post_table, refresh_sites
from dumpforge.schemas import POST_TABLE_COLUMNS


def test_refresh_replaces_named_sites(spark, tmp_path):
    schema = ", ".join(f"{c} string" for c in POST_TABLE_COLUMNS)

    def table(*ids_and_sites):
        return spark.createDataFrame([(i, *[""] * 14, s) for i, s in ids_and_sites], schema)

    def stored():
        return sorted((r.PostId, r.SourceId, r.Tags) for r in read_stored_post_table(spark, path).collect())

    # Made-up sites: 01 is refreshed, "b/c" lost its posts, k is kept though the new dump has another row for it.
    path = str(tmp_path / "post-table")
    refresh_sites(table(("1", "01"), ("2", "b/c"), ("3", "k")), path, ["01", "b/c", "k"])
    assert stored() == [("1", "01", ""), ("2", "b/c", ""), ("3", "k", "")]
    for _ in range(2):
        refresh_sites(table(("4", "01"), ("5", "01"), ("6", "k")), path, ["01", "b/c", "never seen"])
        assert stored() == [("3", "k", ""), ("4", "01", ""), ("5", "01", "")]
