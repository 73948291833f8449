"""Anchor extraction from stored HTML pages with the standard library's HTML parser.

Pages are bounded documents (tens of kB), so each one is parsed whole inside
an Arrow-batched pandas UDF; Spark spreads the pages over the tasks and the
anchors come back as an array that is exploded on the JVM.  The parser skips
comments and treats script and style bodies as text, so links quoted there
are not anchors; tag and attribute names are case-insensitive and character
references in values are decoded.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

ANCHORS_TYPE = ArrayType(StructType([StructField("href", StringType()),
                                     StructField("class", StringType())]))


class _AnchorCollector(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.anchors: list[dict] = []

    def handle_starttag(self, tag, attrs):
        if tag != "a":
            return
        values: dict[str, str] = {}
        for name, value in attrs:
            values[name] = "" if value is None else value
        self.anchors.append({"href": values.get("href"), "class": values.get("class")})


def page_anchors(html: str | None) -> list[dict]:
    """Every ``<a>`` start tag of one page in document order: its href and class."""
    if html is None:
        return []
    collector = _AnchorCollector()
    collector.feed(html)
    collector.close()
    return collector.anchors


@F.pandas_udf(ANCHORS_TYPE)
def _anchors_udf(html: pd.Series) -> pd.Series:
    return html.map(page_anchors)


def html_anchors(pages: DataFrame) -> DataFrame:
    """page_id, pos (1-based among the page's anchors), href and class of every anchor."""
    return pages.select("page_id", F.posexplode(_anchors_udf(F.col("html")))).select(
        "page_id",
        (F.col("pos") + 1).cast("int").alias("pos"),
        F.col("col.href").alias("href"),
        F.col("col.class").alias("class"),
    )
