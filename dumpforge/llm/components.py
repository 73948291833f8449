"""Connected components of a link table, by joins that never need all links of a node in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpforge.session import stored


def with_lowest(spark: SparkSession, links: DataFrame, lowest) -> DataFrame:
    """``links`` (u, v), which are stored, with m, the aggregate ``lowest`` over the links of u.

    The aggregate is stored before the join.  Thus nothing but the join needs the links
    by node, and adaptive execution can split those of a node with very many.
    """
    return links.join(stored(spark, links.groupBy("u").agg(lowest.alias("m")), "lowest"), "u")


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, root) for each node of ``links`` (a, b); root is the smallest node that can be reached.

    Alternately hands each node's larger and smaller neighbours to its smallest
    one, which turns every component into a star around its smallest node in a
    number of rounds that grows with the logarithm of its size.
    """
    down = stored(spark, links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .distinct(), "links")
    before = None
    while True:
        both = down.union(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = stored(spark, with_lowest(spark, both, F.least(F.min("v"), F.min("u"))).filter("v > u")
                        .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "links")
        smaller = with_lowest(spark, larger, F.min("v"))
        down = stored(spark, smaller.select(F.when(F.col("v") > F.col("m"), F.col("v")).otherwise(F.col("u")).alias("u"),
                                            F.col("m").alias("v")).distinct(), "links")
        now = down.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))"), F.expr("sum(xxhash64(v, u) % 1000003)")).first()
        if now == before:
            break
        before = now
    roots = down.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return down.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)
