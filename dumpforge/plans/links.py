"""Index pages to the download manifest, and the manifest to site selections."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dumpforge.functions import links as L
from dumpforge.session import scratch_path, stored
from dumpforge.sources import tables
from dumpforge.sources.html_anchors import html_anchors

LOG = logging.getLogger(__name__)
MANIFEST_HEADER = ("Download Links", "Platform Name")


def download_anchors(pages: DataFrame, wanted_class: str = L.DOWNLOAD_CLASS) -> DataFrame:
    """Anchors with exactly the download classes and an href: page_id, pos, href.

    ``pos`` is the anchor's rank among the page's kept anchors.
    """
    kept = html_anchors(pages).where(
        L.has_exact_classes(F.col("class"), wanted_class) & F.col("href").isNotNull())
    rank = Window.partitionBy("page_id").orderBy("pos")
    return kept.select("page_id", F.row_number().over(rank).cast("int").alias("pos"), "href")


def build_manifest(pages: DataFrame, base: str = L.ARCHIVE_HOST,
                   wanted_class: str = L.DOWNLOAD_CLASS) -> DataFrame:
    """page_id, pos, download_links and platform_name of every kept anchor."""
    anchors = download_anchors(pages, wanted_class)
    url = L.absolute_url(F.col("href"), base)
    return anchors.select("page_id", "pos", url.alias("download_links"),
                          L.platform_name(url).alias("platform_name"))


def take_until_prefix(manifest: DataFrame, prefix: str | None = None) -> DataFrame:
    """Manifest rows before the first one whose platform_name starts with ``prefix``.

    The stop position is one scalar, found by an aggregate and applied as a
    literal filter, so no row ever meets every other row.
    """
    if not prefix:
        return manifest
    stop = (
        manifest.where(F.col("platform_name").startswith(prefix))
        .agg(F.min(F.struct("page_id", "pos")).alias("stop"))
        .first()["stop"]
    )
    if stop is None:
        return manifest
    page, pos = stop["page_id"], stop["pos"]
    return manifest.where((F.col("page_id") < page) | ((F.col("page_id") == page)
                                                       & (F.col("pos") < pos)))


def write_manifest(manifest: DataFrame, path: str) -> str:
    """Write the manifest as one CSV file with its two-field header, in page and pos order.

    A manifest has one row per archive, so a single ordered file is small.
    """
    (
        manifest.orderBy("page_id", "pos")
        .select(F.col("download_links").alias(MANIFEST_HEADER[0]),
                F.col("platform_name").alias(MANIFEST_HEADER[1]))
        .coalesce(1)
        .write.mode("overwrite")
        .option("header", True).option("quote", '"').option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a written manifest with its declared two-text-column schema, keeping order.

    ``pos`` is the 1-based position of each data line in the file.
    """
    schema = f"`{MANIFEST_HEADER[0]}` string, `{MANIFEST_HEADER[1]}` string"
    raw = (
        spark.read.schema(schema)
        .option("header", True).option("quote", '"').option("escape", '"')
        .option("multiLine", True)
        # An empty field is NULL and a quoted one is '': the reader must not take '' for its sign of NULL.
        .option("nullValue", "\x00")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path)
        .withColumn("_order", F.monotonically_increasing_id())
    )
    return raw.select(
        F.row_number().over(Window.orderBy("_order")).cast("bigint").alias("pos"),
        F.col(f"`{MANIFEST_HEADER[0]}`").alias("download_links"),
        F.col(f"`{MANIFEST_HEADER[1]}`").alias("platform_name"),
    )


def archive_locations_of(manifest: DataFrame, base_url: str = L.DUMP_COLLECTION_URL,
                         archive_folder: str = L.ARCHIVE_FOLDER,
                         dump_folder: str = L.DUMP_FOLDER) -> DataFrame:
    """Per distinct site name: archive URL, staged archive path and dump folder."""
    name = F.col("name")
    return manifest.select(F.col("platform_name").alias("name")).where(name.isNotNull()).distinct().select(
        "name",
        F.concat(F.lit(base_url), name, F.lit(L.SITE_SUFFIX)).alias("archive_url"),
        F.concat(F.lit(archive_folder), name, F.lit(".7z")).alias("archive_path"),
        F.concat(F.lit(dump_folder), name).alias("dump_dir"),
    )


# -- registered jobs over a table folder ------------------------------------

def html_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every anchor of the stored index pages with its href and class."""
    return html_anchors(tables.index_pages(spark, folder))


def filter_links_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Anchors whose classes are exactly the download classes, in order, with an href."""
    kept = html_anchors(tables.index_pages(spark, folder)).where(
        L.has_exact_classes(F.col("class")) & F.col("href").isNotNull())
    return kept.select("page_id", "pos", "href")


def absolute_url(spark: SparkSession, folder: str) -> DataFrame:
    """Kept download anchors as absolute links."""
    return filter_links_by_class(spark, folder).select(
        "page_id", "pos", L.absolute_url(F.col("href")).alias("url"))


def platform_name(spark: SparkSession, folder: str) -> DataFrame:
    """Absolute links with the site name taken from their last segment."""
    return absolute_url(spark, folder).select(
        "page_id", "pos", "url", L.platform_name(F.col("url")).alias("name"))


def link_manifest(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """The download manifest of the stored index pages, written as one CSV file; logs the number of links."""
    manifest = stored(spark, build_manifest(tables.index_pages(spark, folder)), "links")
    path = write_manifest(manifest, out_path or scratch_path(spark, "manifest"))
    LOG.info("%d download links written to %s", manifest.count(), path)
    return manifest


def link_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of manifest rows over all pages (0 when there are none)."""
    return build_manifest(tables.index_pages(spark, folder)).agg(F.count(F.lit(1)).alias("links"))


def sites_until_prefix(spark: SparkSession, folder: str, prefix: str = L.STOP_PREFIX) -> DataFrame:
    """Manifest rows before the first site name starting with ``prefix``."""
    return take_until_prefix(build_manifest(tables.index_pages(spark, folder)), prefix)


def archive_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Archive URL, archive path and dump folder of every manifest site."""
    return archive_locations_of(build_manifest(tables.index_pages(spark, folder)))


def duplicate_manifest_links(spark: SparkSession, folder: str) -> DataFrame:
    """Download links listed more than once, with the count and their first position."""
    return (
        build_manifest(tables.index_pages(spark, folder))
        .groupBy("download_links")
        .agg(F.count(F.lit(1)).alias("times"), F.min(F.struct("page_id", "pos")).alias("first"))
        .where(F.col("times") >= 2)
        .select("download_links", "times", F.col("first.page_id").alias("first_page"),
                F.col("first.pos").alias("first_pos"))
    )


def manifest_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Write the manifest as CSV, then read it back with its schema and row order."""
    path = write_manifest(build_manifest(tables.index_pages(spark, folder)), scratch_path(spark, "manifest"))
    return read_manifest(spark, path)
