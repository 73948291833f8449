"""Near-duplicates by SimHash, found through signatures with one bit left out.

Two fingerprints that differ in at most ``k`` bits are cut into ``k // 2 + 1``
segments, so that some segment differs in at most one.  Every segment is indexed
once per bit with that bit left out; segments one bit apart share such a
variant.  Fingerprints are joined on equal variants and then compared whole.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpforge.llm.common import ids_and_texts, measure_texts, without_ids
from dumpforge.llm.components import connected_components
from dumpforge.session import stored

SHINGLE = 3
MAX_DISTANCE = 2
SEED = 42
BITS = 64
#: Fingerprints that share a variant; beyond this many, the variant is split by further bits.
CROWD = 500
#: Hashes whose bits are counted at a time.
_CHUNK = 1 << 16


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """The SimHash of a text's word shingles; bit i is set if over half of the hashes have it. No words: 0."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), dtype=">u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), _CHUNK):
        ones += np.unpackbits(hashes[at:at + _CHUNK].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def _fingerprints(shingle: int):
    @F.arrow_udf("fp bigint")
    def of_texts(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(x.as_py(), shingle) for x in texts), dtype=np.uint64, count=len(texts))
        return pa.StructArray.from_arrays([pa.array(found.view(np.int64))], ["fp"])

    return of_texts


def _segments(bits: Sequence[int], pieces: int) -> list[list[int]]:
    return [x.tolist() for x in np.array_split(np.array(bits), pieces)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _variants(segments: list[list[int]]) -> Column:
    """A row per segment and bit in it: a hash of the segment's other bits. Equal hashes are only candidates."""
    masks = [(left_out, _signed(sum(1 << b for b in segment if b != left_out))) for segment in segments for left_out in segment]
    lists = F.array(*[F.struct(F.lit(b).alias("bit"), F.lit(m).alias("mask")) for b, m in masks])
    return F.explode(F.transform(lists, lambda v: F.xxhash64(v["bit"], F.col("fp").bitwiseAND(v["mask"]))))


def _near(max_distance: int) -> Column:
    return F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance


def _joined(members: DataFrame, keys: Sequence[str], max_distance: int) -> DataFrame:
    """The close pairs among members (keys, fp) that agree on all keys."""
    left, right = members.withColumnRenamed("fp", "a"), members.withColumnRenamed("fp", "b")
    return left.join(right, list(keys)).filter((F.col("a") < F.col("b")) & _near(max_distance)).select("a", "b")


def close_fingerprints(spark: SparkSession, fingerprints: DataFrame, max_distance: int = MAX_DISTANCE,
                       crowd: int = CROWD) -> DataFrame:
    """All pairs (a, b), a < b, of different values of ``fp`` that differ in at most ``max_distance`` bits.

    A variant with two fingerprints gives its pair at once.  Those with more are
    joined.  Those with over ``crowd`` are first split by the variants of a second
    cut of the 64 bits, which close pairs share as well, so none is lost.
    """
    pieces = max_distance // 2 + 1
    # As many tasks as for any shuffle: the few bytes of a fingerprint become many rows.  Dealt out by
    # a hash, since Spark leaves out a repartition by the column that the rows are grouped by already.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = fingerprints.select("fp").distinct().repartition(tasks, F.xxhash64("fp"))
    variants = distinct.select("fp", _variants(_segments(range(BITS), pieces)).alias("key"))
    shared = stored(spark, variants.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("fp").alias("a"), F.max("fp").alias("b"))
                    .filter("n > 1"), "shared-variants")
    pairs = shared.filter("n = 2").filter(_near(max_distance)).select("a", "b")
    several = shared.filter(F.col("n").between(3, crowd)).select("key")
    pairs = pairs.union(_joined(variants.join(several, "key"), ["key"], max_distance))
    crowded = shared.filter(F.col("n") > crowd).select("key")
    if not crowded.isEmpty():
        # Every n-th bit, so that each of these segments meets each of the first ones.
        across = _segments(sorted(range(BITS), key=lambda b: b % pieces), pieces)
        finer = variants.join(crowded, "key").select("key", "fp", _variants(across).alias("finer"))
        pairs = pairs.union(_joined(finer, ["key", "finer"], max_distance))
    return pairs.distinct()


def near_copies(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                shingle: int = SHINGLE, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Per row: doc_id, fp, and component_id, the smallest id that links of close fingerprints reach.

    Null and wordless texts have fingerprint 0 and link like any other.
    """
    rows = stored(spark, measure_texts(ids_and_texts(docs, id_col, text_col), _fingerprints(shingle), "doc_id"), "fingerprints")
    smallest = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(spark, close_fingerprints(spark, rows, max_distance))
    rooted = smallest.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    component = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rows.join(rooted.join(component, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def drop_near_copies(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle: int = SHINGLE, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with the document of the smallest id left of each group of near copies."""
    found = near_copies(spark, docs, id_col, text_col, shingle, max_distance)
    return without_ids(docs, found.filter("doc_id <> component_id"), id_col)


def near_copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its group of near copies."""
    found = near_copies(spark, spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
