"""Download-link expressions: absolute URLs, site names and archive locations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Host prefixed to every download href found on an index page.
ARCHIVE_HOST = "https://archive.org"
# Download folder of the 2024-06-30 dump collection, used to rebuild archive URLs.
DUMP_COLLECTION_URL = "https://archive.org/download/stackexchange_20240630/stackexchange_20240630/"
# Where archives are staged and where their files are unpacked, by default.
ARCHIVE_FOLDER = "../ZippedFiles/"
DUMP_FOLDER = "../UnzippedFiles/"
# The suffix removed from a link's last segment to name its site.
SITE_SUFFIX = ".com.7z"
# Default class of download anchors, and the default stop prefix of the main job.
DOWNLOAD_CLASS = "stealth download-pill"
STOP_PREFIX = "h"

HTML_SPACE = "[ \\t\\n\\f\\r]+"


def absolute_url(href: Column, base: str = ARCHIVE_HOST) -> Column:
    """The base followed by the href, unchanged (plain concatenation)."""
    return F.concat(F.lit(base), href)


def platform_name(url: Column) -> Column:
    """Text after the last '/' with every '.com.7z' removed."""
    return F.replace(F.regexp_extract(url, "[^/]*$", 0), F.lit(SITE_SUFFIX), F.lit(""))


def class_tokens(value: Column) -> Column:
    """A class attribute split on HTML white space, empty pieces dropped."""
    return F.filter(F.split(value, HTML_SPACE), lambda t: t != F.lit(""))


def has_exact_classes(value: Column, wanted: str = DOWNLOAD_CLASS) -> Column:
    """True when the class tokens equal ``wanted``'s tokens, in order."""
    tokens = [t for t in wanted.replace("\t", " ").replace("\n", " ").split(" ") if t]
    return F.coalesce(class_tokens(value) == F.array(*[F.lit(t) for t in tokens]), F.lit(False))
