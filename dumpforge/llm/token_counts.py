"""Token counts that are remembered by content, so that no text is encoded twice.

The cache is a Parquet table of digests and counts, in one folder per tokenizer
version.  Counting looks up the digests of all texts, encodes the distinct texts
that are missing, appends them, and reads every count from the cache.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from dumpforge.llm.bpe import vocabulary_file
from dumpforge.llm.common import decoded, ids_and_texts, measure_texts
from dumpforge.session import scratch_path, stored

_LOADED: dict[str, object] = {}


def _tokenizer(content: bytes):
    """The tokenizer of a file's content, built once per Python worker."""
    key = hashlib.sha256(content).hexdigest()
    if key not in _LOADED:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        _LOADED[key] = Tokenizer.from_str(content.decode())
    return _LOADED[key]


def _cached(spark: SparkSession, path: str) -> DataFrame | None:
    """One row per digest in the cache; runs at the same time may have added some twice."""
    try:
        return spark.read.schema("digest binary, n_tokens bigint").parquet(path).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def token_counts(spark: SparkSession, docs: DataFrame, tokenizer_file: str, cache: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per row: doc_id, n_bytes (UTF-8) and n_tokens of its whole text; a null text is empty.

    Tokens are those of the ``tokenizers`` library without added begin or end
    tokens; bytes that are no UTF-8 count as U+FFFD.  ``cache`` is a shared folder; it is created if it doesn't exist and
    grows by the texts that are new to it.
    """
    content = vocabulary_file(spark, tokenizer_file)
    path = f"{cache}/tokenizer={hashlib.sha256(content.value).hexdigest()[:32]}"

    @F.arrow_udf("n_tokens bigint")
    def count(texts: pa.Array) -> pa.Array:
        encode, counts = _tokenizer(content.value).encode_batch_fast, []
        for start in range(0, len(texts), 64):
            batch = [decoded(x) for x in texts.slice(start, 64).to_pylist()]
            counts += [len(x.ids) for x in encode(batch, add_special_tokens=False)]
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64())], ["n_tokens"])

    rows = ids_and_texts(docs, id_col, text_col).withColumn("digest", F.unhex(F.sha2(F.col("text").cast("binary"), 256)))
    texts, known = rows.select("digest", "text").distinct(), _cached(spark, path)
    if known is not None:
        texts = texts.join(known, "digest", "left_anti")
    measure_texts(texts, count, "digest").write.mode("append").parquet(path)
    # A text may have very many copies.  Spark can split them over tasks, as nothing else needs them by digest.
    counts = stored(spark, _cached(spark, path), "known-counts")
    return (rows.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest")
            .join(counts, "digest").drop("digest"))


def token_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its bytes, its tokens, and whether it has more than 512 of them. Starts from an empty cache."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts(spark, spark.read.parquet(f"{folder}/documents.parquet"), tokenizer, scratch_path(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)
