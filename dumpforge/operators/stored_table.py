"""Stored tables that take new batches: Parquet, split into parts by a hash of the key.

A batch reads and replaces only the parts that hold its keys, by Spark's dynamic
partition overwrite.  Replacing the same rows again changes nothing.  Counts that are
added are another matter: each part remembers which batches it has, so that a batch that
is applied again, or was cut short, only reaches the parts that lack it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpforge.session import stored

PARTS = 32


def _part(key: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(PARTS)).cast("int").alias("part")


def _stored_parts(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        # Batches without rows leave a folder without files.
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def _replace(rows: DataFrame, path: str) -> None:
    """Write the parts that ``rows`` has. They may be made from the old ones, which go only when all new ones are written."""
    rows.hint("rebalance", "part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(path)


def read(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The table at ``path``; if nothing was stored yet, an empty one of ``schema``."""
    table = _stored_parts(spark, path)
    if table is None:
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    return table.drop("part", "batches")


def merge(path: str, batch: DataFrame, key: Sequence[str], combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Replace the parts that hold keys of ``batch`` by what ``combine`` makes of their rows and those of the batch."""
    spark = batch.sparkSession
    batch = stored(spark, batch, "batch")
    old = _stored_parts(spark, path)
    touched = [r["part"] for r in batch.select(_part(key)).distinct().collect()]
    rows = combine(batch.limit(0) if old is None else old.where(F.col("part").isin(touched)).select(*batch.columns), batch)
    _replace(rows.select("*", _part(key)), path)


def upsert(path: str, batch: DataFrame, key: Sequence[str]) -> None:
    """Rows of ``batch`` replace those with the same key, NULLs included; the others stay."""

    def newer(old: DataFrame, new: DataFrame) -> DataFrame:
        same = [F.col(f"new.{k}").eqNullSafe(F.col(f"old.{k}")) for k in key]
        return old.alias("old").join(new.alias("new"), same, "left_anti").unionByName(new)

    merge(path, batch, key, newer)


def add(path: str, batch: DataFrame, key: Sequence[str], batch_id: str, series: str | None = None) -> None:
    """Add the counts of ``batch``, all columns but the key, to those stored; a batch that is there already changes nothing.

    Batches whose ids begin with ``series`` come one after the other, and only the last one may
    come again.  So parts remember just that one of them, however many there are.
    """
    spark, counts = batch.sparkSession, [c for c in batch.columns if c not in key]
    batch = stored(spark, batch.select("*", _part(key)), "batch")
    old = _stored_parts(spark, path)
    known = {} if old is None else {r["part"]: r["batches"] for r in old.groupBy("part").agg(F.any_value("batches").alias("batches")).collect()}
    lacking = [r["part"] for r in batch.select("part").distinct().collect() if batch_id not in known.get(r["part"], [])]
    if not lacking:
        return
    rows = batch if old is None else old.select(*batch.columns).unionByName(batch)
    kept = {p: [b for b in known.get(p, []) if series is None or not b.startswith(series)] for p in lacking}
    batches = F.broadcast(spark.createDataFrame([(p, [*kept[p], batch_id]) for p in lacking], "part int, batches array<string>"))
    _replace(rows.where(F.col("part").isin(lacking)).groupBy("part", *key).agg(*[F.sum(c).alias(c) for c in counts]).join(batches, "part"), path)
