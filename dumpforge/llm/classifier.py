"""Document quality by a regularised quadratic discriminant over statistics of the text.

Each class of labelled documents is a normal distribution over transformed statistics:
lengths by their logarithm, shares by their square root, so that rare signs count as
well.  A class's covariance is shrunk towards that of both classes together, the more
the fewer labels it has, and a little towards a multiple of the identity, so that its
Cholesky factor exists.  A document's score is the probability of class 1 that follows
from the difference of the two log-densities, each a Mahalanobis distance and a
determinant taken from the factor, which is computed once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpforge.llm.common import GAP_BYTES, ids_and_texts, measure_texts
from dumpforge.session import stored

STATISTICS = ("words", "word_length", "upper_share", "sign_share", "stop_share", "new_word_share", "new_line_share")
#: Labelled documents that the common covariance counts for in that of a class.
PRIOR = 50
#: The part of the average variance that is added to every variance.
RIDGE = 0.01
THRESHOLD = 0.7

_UPPER = bytes(range(65, 91))
_LETTERS_AND_DIGITS = _UPPER + bytes(range(97, 123)) + bytes(range(48, 58)) + bytes(range(128, 256))
_STOPS = b".,;:?!'\"()-"
_CONTINUATION = bytes(range(128, 192))


def text_statistics(text: bytes) -> tuple[float, ...]:
    """The transformed statistics of a whole text, in the order of ``STATISTICS``."""
    words = text.split()
    visible = text.translate(None, GAP_BYTES + _CONTINUATION)
    signs = visible.translate(None, _LETTERS_AND_DIGITS)
    lines = [x for x in text.split(b"\n") if x.strip()]
    size, n = max(len(visible), 1), max(len(words), 1)
    rare_signs = len(signs.translate(None, _STOPS))
    return (np.log1p(len(words)), np.log1p(len(visible) / n), ((len(visible) - len(visible.translate(None, _UPPER))) / size) ** 0.5,
            (rare_signs / size) ** 0.5, ((len(signs) - rare_signs) / size) ** 0.5,
            # Long texts repeat words as a matter of course, so new words are set against what their number lets expect.
            np.log1p(len(set(words))) / np.log1p(n), (len(set(lines)) / max(len(lines), 1)) ** 0.5)


def _statistics(texts: pa.Array) -> pa.Array:
    table = np.array([text_statistics(t.as_py()) for t in texts], dtype=float).reshape(-1, len(STATISTICS))
    return pa.StructArray.from_arrays([pa.array(c) for c in table.T], list(STATISTICS))


@dataclass
class Discriminant:
    """Per class its mean, the Cholesky factor of its covariance, and the logarithm of its share; classes are 0 and 1."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    log_shares: list[float]

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """How much likelier each row of ``x`` belongs to class 1 than to class 0, as a logarithm."""
        return np.subtract(*(self._log_density(x, k) for k in (1, 0)))

    def _log_density(self, x: np.ndarray, k: int) -> np.ndarray:
        scaled = np.linalg.solve(self.factors[k], (x - self.means[k]).T)
        return self.log_shares[k] - 0.5 * (scaled**2).sum(axis=0) - np.log(np.diag(self.factors[k])).sum()


def discriminant(sizes: list[int], means: list[np.ndarray], covariances: list[np.ndarray], prior: float = PRIOR, ridge: float = RIDGE) -> Discriminant:
    """The model of two classes from their numbers of rows, means and covariances."""
    common = sum(n * c for n, c in zip(sizes, covariances)) / sum(sizes)
    floor = max(ridge * np.trace(common) / len(common), 1e-9) * np.eye(len(common))
    shrunk = [(n * c + prior * common) / (n + prior) + floor for n, c in zip(sizes, covariances)]
    return Discriminant(means, [np.linalg.cholesky(c) for c in shrunk], [float(np.log(n / sum(sizes))) for n in sizes])


def learn(measured: DataFrame, labels: DataFrame) -> Discriminant | float:
    """The model of all rows of ``measured`` that ``labels`` (doc_id, quality 0 or 1) covers.

    Means and covariances are aggregated by Spark: the driver gets one row per
    class.  With one class only, or none, the model is its score, or one half.
    """
    moments = [F.avg(a).alias(a) for a in STATISTICS]
    moments += [F.covar_pop(a, b).alias(f"{a} {b}") for i, a in enumerate(STATISTICS) for b in STATISTICS[i:]]
    labelled = measured.join(labels.filter("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality")), "doc_id")
    classes = {r["quality"]: r for r in labelled.groupBy("quality").agg(F.count(F.lit(1)).alias("n"), *moments).collect()}
    if len(classes) < 2:
        return float(next(iter(classes), 0.5))
    covariances = [np.array([[r[f"{a} {b}" if i <= j else f"{b} {a}"] for j, b in enumerate(STATISTICS)] for i, a in enumerate(STATISTICS)])
                   for r in (classes[0], classes[1])]
    return discriminant([classes[k]["n"] for k in (0, 1)], [np.array([classes[k][a] for a in STATISTICS]) for k in (0, 1)], covariances)


def scored(measured: DataFrame, model: Discriminant | float) -> DataFrame:
    """Per row of ``measured``: doc_id and score, the probability of class 1."""

    @F.arrow_udf("double")
    def score(*columns: pa.Array) -> pa.Array:
        x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in columns])
        if isinstance(model, float):
            return pa.array(np.full(len(x), model))
        return pa.array(1 / (1 + np.exp(-np.clip(model.log_odds(x), -700, 700))))

    return measured.select("doc_id", score(*STATISTICS).alias("score"))


def quality_scores(spark: SparkSession, docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id and score, from 0 to 1, of its whole text; a null text is empty.

    A document that ``labels`` has twice counts twice in learning; labels other than 0 and 1 don't count.
    """
    measure = F.arrow_udf(_statistics, ", ".join(f"{name} double" for name in STATISTICS))
    measured = stored(spark, measure_texts(ids_and_texts(docs, id_col, text_col), measure, "doc_id"), "text-statistics")
    return scored(measured, learn(measured, labels))


def held_out(doc_id: Column) -> Column:
    """One document in four, by a checksum of its id, is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def score_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its score, and whether that is high enough to predict good quality."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out(F.col("doc_id")))
    scores = quality_scores(spark, spark.read.parquet(f"{folder}/documents.parquet"), labels)
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
