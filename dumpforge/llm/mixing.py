"""Mix sources to target weights by choosing how often each document is taken.

Every document of a source should be taken ``target / source_size`` times on
average.  The whole part is certain; the fraction is settled by pivotal
rounding: two documents exchange words until one of them is taken or left, and
the other one goes on with what remains.  The words of a pair never change, so
a source misses its target by the rounding of one document at most.  Blocks of
documents are settled side by side, and the one open document of each block
goes into the next round's blocks: a tree whose width is ``BLOCK``.  Long
documents come first in a block, so that mostly a short one stays open.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dumpforge.llm.common import WORD, column
from dumpforge.session import stored

#: Documents that are settled together; a task holds one such block at a time.
BLOCK = 64
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_COPIES = 2


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """One row per source of ``sizes`` (source, size): source_size, n_docs, target.

    Sources in code point order, null last, get the weights in turn.  Together
    they share ``share`` times all words; none gets more than ``most_copies``
    times its own, and what it can't use goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))) + 1)
    everything = Window.partitionBy()
    fullest_first = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fullest_first.rowsBetween(Window.unboundedPreceding, -1)
    sources = sources.withColumn("weight", turn).withColumn("cap", F.col("source_size").cast("double") * most_copies)
    # The words per unit of weight if exactly the sources before this one were at their cap.
    level = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    sources = sources.withColumn("level", level).withColumn("place", F.row_number().over(fullest_first))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct("place", "level"))
    sources = sources.withColumn("common", F.min(fits).over(everything)["level"])
    target = F.least(F.col("cap"), F.coalesce(F.col("common") * F.col("weight"), F.col("cap")))
    return sources.select("source", "source_size", "n_docs", target.alias("target"))


def _settle(state: Column, unit: Column, seed: int) -> Column:
    """Let the open document and the next one exchange words until one of them is settled."""
    a, b = state["open"], unit
    to_a = F.least((1 - a["part"]) * a["size"], b["part"] * b["size"])
    to_b = F.least(a["part"] * a["size"], (1 - b["part"]) * b["size"])
    a_gains = _uniform(seed, a["doc_id"], b["doc_id"]) * (to_a + to_b) < to_b
    a_settled = F.when(a_gains, (1 - a["part"]) * a["size"] <= b["part"] * b["size"]).otherwise(
        a["part"] * a["size"] <= (1 - b["part"]) * b["size"])
    flow = F.when(a_gains, to_a).otherwise(-to_b)

    def unit_of(x: Column, part: Column) -> Column:
        return F.struct(x["doc_id"].alias("doc_id"), x["size"].alias("size"), part.alias("part"))

    def bounded(part: Column) -> Column:
        return F.greatest(F.lit(0.0), F.least(F.lit(1.0), part))

    gain = a_gains.cast("double")
    settled = F.when(a_settled, unit_of(a, gain)).otherwise(unit_of(b, 1 - gain))
    still_open = F.when(a_settled, unit_of(b, bounded(b["part"] - flow / b["size"]))).otherwise(
        unit_of(a, bounded(a["part"] + flow / a["size"])))
    first = a.isNull()
    return F.struct(F.when(first, unit_of(b, b["part"])).otherwise(still_open).alias("open"),
                    F.when(first, state["settled"]).otherwise(F.concat(state["settled"], F.array(settled))).alias("settled"))


def _uniform(seed: int, *keys: Column) -> Column:
    """A number from 0 to below 1 that depends on the keys alone, so that reruns agree."""
    return F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(1 << 52)) / F.lit(float(1 << 52))


def copies_to_take(spark: SparkSession, sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Per row of ``sizes`` (doc_id, source, size) how often to take it: adds source_size, target, copies.

    Rows without words are drawn alone.  Rows that repeat an id count as documents
    of their own.  The same rows and seed give the same result.
    """
    groups = ["source", "source_size", "target", "n_docs"]
    t = targets.withColumnRenamed("source", "_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    docs = (sizes.join(t, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            .withColumn("whole", F.floor(rate)).withColumn("part", rate - F.floor(rate)))
    alone = (F.col("size") == 0) | (F.col("part") == 0)
    drawn = (_uniform(seed, F.col("doc_id")) < F.col("part")).cast("double")
    results = [docs.filter(alone).select(*groups, "doc_id", "size", drawn.alias("part"))]
    units = docs.filter(~alone).select(*groups, "doc_id", F.col("size").cast("double").alias("size"), "part")

    unit_type = "struct<doc_id:{0},size:double,part:double>".format(dict(sizes.dtypes)["doc_id"])
    start = F.struct(F.lit(None).cast(unit_type).alias("open"), F.array().cast(f"array<{unit_type}>").alias("settled"))
    left = targets.agg(F.max("n_docs")).first()[0] or 0
    width = 1
    while width < left:
        width *= BLOCK
        blocks = F.ceil(F.col("n_docs") / F.lit(width))
        round_seed = seed + width
        folded = (units.withColumn("block", F.pmod(F.xxhash64(F.lit(round_seed), "doc_id"), blocks))
                  .groupBy(*groups, "block")
                  .agg(F.sort_array(F.collect_list(F.struct("size", "doc_id", "part")), asc=False).alias("units"))
                  .select(*groups, F.aggregate("units", start, lambda s, u: _settle(s, u, round_seed)).alias("s")))
        folded = stored(spark, folded, "mix-blocks")
        results.append(folded.select(*groups, F.explode("s.settled").alias("u")).select(*groups, "u.*"))
        units = folded.select(*groups, "s.open.*")
    last = (_uniform(seed, F.col("doc_id")) < F.col("part")).cast("double")
    results.append(units.select(*groups, "doc_id", "size", last.alias("part")))
    taken = results[0]
    for more in results[1:]:
        taken = taken.unionByName(more)
    return taken.select("doc_id", "source", F.col("size").cast("long").alias("size"), "source_size", "target",
                        (F.floor(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                                 .otherwise(F.lit(0.0))) + F.col("part")).cast("int").alias("copies"))


def word_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(doc_id, source, size): the words of each whole text, none for a null one."""
    text = F.coalesce(column(docs, text_col), F.lit(""))
    return docs.select(column(docs, id_col).alias("doc_id"), column(docs, source_col).alias("source"),
                       F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"))


def mix_plan(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source", weights: Sequence[float] = WEIGHTS, share: float = SHARE,
             most_copies: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, copies."""
    sizes = stored(spark, word_counts(docs, id_col, text_col, source_col), "mix-sizes")
    targets = stored(spark, source_targets(sizes, weights, share, most_copies), "mix-targets")
    return copies_to_take(spark, sizes, targets, seed)


def mixed(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          source_col: str = "source", **how) -> DataFrame:
    """The rows of the mix: each document as often as it is taken, with all its columns.

    Rows that repeat an id are each taken as often as the most taken of them.
    """
    plan = mix_plan(spark, docs, id_col, text_col, source_col, **how)
    times = (plan.filter("copies > 0").groupBy(F.col("doc_id").alias("_taken_id"))
             .agg(F.max("copies").alias("_copies")))
    whole = docs.select(column(docs, id_col).alias("_id"),
                        F.struct(*[column(docs, c) for c in docs.columns]).alias("_row"))
    return (whole.join(times, F.col("_id").eqNullSafe(F.col("_taken_id")))
            .select("_row", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy")).select("_row.*"))


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its words, its source's words and target, and the words that the mix takes from it."""
    plan = mix_plan(spark, spark.read.parquet(f"{folder}/documents.parquet"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                       "copies")
