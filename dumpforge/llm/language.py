"""Language identification by prediction by partial matching (PPM) over bytes.

Each language has a tree of byte contexts with the counts of what follows them.
The cost of a byte is the code length that its longest known context gives it;
where a context hasn't seen the byte, an escape to the next shorter one is paid.
After learning, the trees are frozen into tables of costs, which hold every context
and byte seen in the sample and nothing else, and a text belongs to the language that
codes it in the fewest bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpforge.llm.common import column, measure_texts

ORDER = 3
#: Documents to learn from per language, chosen by a hash of their id; others are not needed.
SAMPLE = 1500
_CHUNK = 1 << 20


def _joined(data: bytes) -> np.ndarray:
    """Each byte from the fourth on with the three before it, as one number."""
    b = np.frombuffer(data, dtype=np.uint8).astype(np.uint32)
    return (b[:-3] << 24) | (b[1:-2] << 16) | (b[2:-1] << 8) | b[3:]


def _grams(data: bytes) -> np.ndarray:
    """The numbers of all bytes of a text, which begins after spaces."""
    return _joined(b" " * ORDER + data)


def gram_counts(rows: DataFrame) -> DataFrame:
    """(lang, gram, n): how often each byte follows each context in ``rows`` (lang, text)."""

    def count(batches):
        for batch in batches:
            texts: dict[str, list[bytes]] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                texts.setdefault(lang, []).append(text)
            for lang, own in texts.items():
                grams, n = np.unique(np.concatenate([_grams(t) for t in own]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)),
                                                  pa.array(n.astype(np.int64))], ["lang", "gram", "n"])

    counted = rows.select("lang", F.col("text").cast("binary").alias("text")).mapInArrow(count, "lang string, gram bigint, n bigint")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of ``wanted`` among the sorted ``keys``, and which of them are there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class Order:
    """Code lengths after contexts of one length, for all languages at once.

    A string is a context and the byte after it, as one number.  ``strings`` and
    ``contexts`` are those seen in any language, with a row of bits for each: what the
    byte costs, and what it costs to escape to the next shorter context.
    """

    def __init__(self, strings: np.ndarray, lang: np.ndarray, n: np.ndarray, langs: int, shorter):
        self.strings, own = np.unique(strings, return_inverse=True)
        counts = np.zeros((len(self.strings), langs))
        np.add.at(counts, (own, lang), n)
        self.contexts, of_string = np.unique(self.strings >> 8, return_inverse=True)
        kinds, total = np.zeros((2, len(self.contexts), langs))
        np.add.at(kinds, of_string, counts > 0)
        np.add.at(total, of_string, counts)
        # A language that never saw the context escapes for nothing.
        escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
        seen = counts / np.maximum(total + kinds, 1)[of_string]
        self.chances = np.where(counts > 0, seen, escape[of_string] * shorter(self.strings))
        self.bits, self.escape_bits = (-np.log2(x).astype(np.float32) for x in (self.chances, escape))


class FrozenModel:
    """The code lengths of all contexts seen, by languages."""

    def __init__(self, langs: list[str], of_gram: np.ndarray, lang: np.ndarray, n: np.ndarray):
        self.langs, self.orders = langs, []
        grams = of_gram.astype(np.uint32)
        for order in range(ORDER + 1):
            mask = np.uint32((1 << 8 * (order + 1)) - 1)
            self.orders.append(Order(grams & mask, lang, n, len(langs), self._shorter))

    def _shorter(self, strings: np.ndarray) -> np.ndarray | float:
        """The chances of the last byte of each string after a context that is one byte shorter; all of these were seen."""
        if not self.orders:
            return 1 / 256
        last = self.orders[-1]
        return last.chances[_found(last.strings, strings & np.uint32((1 << 8 * len(self.orders)) - 1))[0]]

    def code_lengths(self, data: bytes) -> np.ndarray:
        """The bits that each language needs for the whole text."""
        total = np.zeros(len(self.langs))
        for start in range(0, len(data), _CHUNK):
            before = (b" " * ORDER + data[:start])[-ORDER:] if start < ORDER else data[start - ORDER:start]
            left = _joined(before + data[start:start + _CHUNK])
            for i, order in reversed(list(enumerate(self.orders))):
                left = left & np.uint32((1 << 8 * (i + 1)) - 1)
                at, seen = _found(order.strings, left)
                total += order.bits[at[seen]].sum(axis=0, dtype=np.float64)
                left = left[~seen]
                at, seen = _found(order.contexts, left >> 8)
                total += order.escape_bits[at[seen]].sum(axis=0, dtype=np.float64)
            total += 8 * len(left)
        return total


def learn(spark: SparkSession, labelled: DataFrame, sample: int = SAMPLE) -> FrozenModel | None:
    """The model of all languages in ``labelled`` (doc_id, lang, text), from about ``sample`` whole texts of each.

    What reaches the driver is bounded by the sample: the distinct sequences of four bytes in it.
    """
    labelled = labelled.filter("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    chosen = F.lit(False)
    for lang, n in sizes.items():
        chosen = chosen | ((F.col("lang") == lang) & (F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < sample / n * 1_000_000))
    counts = gram_counts(labelled.filter(chosen)).toArrow()
    if not counts.num_rows:
        return None
    langs = sorted(set(counts["lang"].to_pylist()))
    numbers = {x: i for i, x in enumerate(langs)}
    return FrozenModel(langs, counts["gram"].to_numpy(), np.array([numbers[x] for x in counts["lang"].to_pylist()]), counts["n"].to_numpy())


def languages(spark: SparkSession, docs: DataFrame, model: FrozenModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, lang_pred and score (its probability if all languages are equally likely beforehand).

    ``und`` with score 0 where a text is null or has no letter, or nothing was
    learned. Of equally good languages the first by name wins.
    """
    text = column(docs, text_col)
    lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(column(docs, id_col).alias("doc_id"), F.when(lettered, text).alias("text"))
    frozen = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(batch: pa.Array) -> pa.Array:
        own, names, scores = frozen.value, [], []
        for text in batch:
            if own is None or not text.is_valid:
                names.append("und")
                scores.append(0.0)
                continue
            bits = own.code_lengths(text.as_py())
            best = int(bits.argmin())
            names.append(own.langs[best])
            scores.append(float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return measure_texts(rows, predict, "doc_id")


def held_out(doc_id: Column) -> Column:
    """One document in five, by a checksum of its id, is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its predicted language; the model learns from the documents that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn(spark, docs.filter(~held_out(F.col("doc_id"))).select("doc_id", "lang", "text"))
    return languages(spark, docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
