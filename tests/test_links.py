"""Index pages to the manifest, on a made-up page covering each anchor rule."""

from __future__ import annotations

from dumpforge.plans.links import build_manifest, read_manifest, take_until_prefix, write_manifest
from dumpforge.session import scratch_path
from dumpforge.sources.html_anchors import page_anchors

# A made-up index page: matching, reordered, extra-class, commented, upper-case,
# script-quoted and non-archive anchors.
PAGE = """
<a class="stealth download-pill" href="/d/alpha.example.com.7z">kept</a>
<a href='/d/beta.net.7z' class="stealth  download-pill">kept, suffix stays</a>
<a class="download-pill stealth" href="/d/order.com.7z">dropped: order</a>
<a class="stealth download-pill x" href="/d/extra.com.7z">dropped: extra class</a>
<!-- <a class="stealth download-pill" href="/d/comment.com.7z">dropped</a> -->
<script>var s = '<a class="stealth download-pill" href="/d/script.com.7z">';</script>
<A CLASS="stealth download-pill" HREF="/d/hobby.com.7z">kept</A>
<a class="stealth download-pill">no href</a>
<a class="stealth download-pill" href="/d/notes.txt?a=1&amp;b=2">kept, not an archive</a>
<a class="stealth download-pill" href="/d/x,&quot;q&quot;.com.7z">quoted</a>
"""

EXPECTED = [
    (1, "https://archive.org/d/alpha.example.com.7z", "alpha.example"),
    (2, "https://archive.org/d/beta.net.7z", "beta.net.7z"),
    (3, "https://archive.org/d/hobby.com.7z", "hobby"),
    (4, "https://archive.org/d/notes.txt?a=1&b=2", "notes.txt?a=1&b=2"),
    (5, 'https://archive.org/d/x,"q".com.7z', 'x,"q"'),
]


def test_page_anchors_skip_comments_and_scripts():
    hrefs = [a["href"] for a in page_anchors(PAGE)]
    assert "/d/comment.com.7z" not in hrefs and "/d/script.com.7z" not in hrefs
    assert len(hrefs) == 8 and hrefs.count(None) == 1


def test_manifest_and_take_while(spark):
    pages = spark.createDataFrame([(7, "u", PAGE)], "page_id bigint, url string, html string")
    manifest = build_manifest(pages)
    got = [(r.pos, r.download_links, r.platform_name) for r in manifest.orderBy("pos").collect()]
    assert got == EXPECTED
    kept = take_until_prefix(manifest, "h").orderBy("pos").collect()
    assert [r.pos for r in kept] == [1, 2]
    assert take_until_prefix(manifest, "").count() == 5


def test_manifest_round_trip(spark):
    pages = spark.createDataFrame([(7, "u", PAGE), (3, "v", PAGE)],
                                  "page_id bigint, url string, html string")
    manifest = build_manifest(pages)
    path = write_manifest(manifest, scratch_path(spark, "manifest-test"))
    back = [(r.pos, r.download_links, r.platform_name) for r in read_manifest(spark, path).collect()]
    ordered = [(i + 1, r.download_links, r.platform_name) for i, r in
               enumerate(manifest.orderBy("page_id", "pos").collect())]
    assert sorted(back) == ordered
