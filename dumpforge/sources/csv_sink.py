"""The post table as CSV: one folder per site, written and read in one dialect.

Dialect: a header row, fields quoted only when they hold a comma, quote or
line break, embedded quotes doubled, NULL and '' both written as an empty
field, spaces kept, counts as plain integers.  Each site is a partition
folder, and a write replaces exactly the sites it contains (dynamic partition
overwrite), so rewriting one site leaves every other site's output as it was.
Spark commits a write only when every task has finished, so an interrupted
write leaves no partial site folder behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpforge.schemas import POST_TABLE_COLUMNS

SITE_COLUMN = "site"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_post_table_csv(post_table: DataFrame, path: str) -> str:
    """Write one CSV folder per SourceId below ``path``, replacing only those sites."""
    (
        post_table.select(*POST_TABLE_COLUMNS, F.col("SourceId").alias(SITE_COLUMN))
        .hint("rebalance", SITE_COLUMN)  # few files per site, and large sites still split
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_OPTIONS)
        .partitionBy(SITE_COLUMN)
        .csv(path)
    )
    return path


def site_folder(spark: SparkSession, path: str, site: str) -> str:
    """The partition folder of a site, its name escaped as Spark does it."""
    names = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return f"{path}/{SITE_COLUMN}={names.escapePathName(site)}"


def write_empty_site_csv(spark: SparkSession, path: str, site: str) -> None:
    """Replace the output of a site that has no posts any more by a file with the header alone."""
    schema = ", ".join(f"`{c}` string" for c in POST_TABLE_COLUMNS)
    spark.createDataFrame([], schema).write.mode("overwrite").options(**CSV_OPTIONS).csv(site_folder(spark, path, site))


def read_post_table_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read written post-table CSV back, every column as text (empty fields as NULL)."""
    schema = ", ".join(f"`{c}` string" for c in POST_TABLE_COLUMNS) + f", `{SITE_COLUMN}` string"
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("basePath", path)
        .csv(path)
        .select(*POST_TABLE_COLUMNS)
    )
