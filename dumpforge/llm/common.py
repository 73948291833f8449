"""Pieces that several text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
GAP_BYTES = b" \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]++"


def column(docs: DataFrame, name: str) -> Column:
    """The column of exactly this name, dots and all."""
    return docs["`" + name.replace("`", "``") + "`"]


def ids_and_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text) alone, so that other columns can neither clash nor be shuffled; null texts are empty."""
    return docs.select(column(docs, id_col).alias("doc_id"),
                       F.coalesce(column(docs, text_col), F.lit("")).alias("text"))


def measure_texts(docs: DataFrame, measure, *keep: str) -> DataFrame:
    """The columns ``keep`` and the fields of the struct that the Arrow function makes of ``text`` as bytes.

    The function is marked as non-deterministic, which makes Spark run it once
    per row however many of its fields are used above.
    """
    once = measure.asNondeterministic()
    return docs.select(*keep, once(F.col("text").cast("binary")).alias("_m")).select(*keep, "_m.*")


def decoded(text: bytes) -> str:
    """The text of some bytes; those that are no UTF-8 count as U+FFFD, as Python's own replacement has it."""
    return text.decode(errors="replace")


def without_ids(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is not among the ids of ``dropped``; rows without an id stay."""
    gone = dropped.select(F.col("doc_id").alias("_dropped_id"))
    return docs.join(gone, column(docs, id_col) == F.col("_dropped_id"), "left_anti")
