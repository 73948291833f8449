"""Quality rules whose cutoffs are chosen so that few good documents are lost.

Each rule is a share that grows as a text gets worse.  Labelled documents show
how many good ones a cutoff would reject.  Per stratum the rules are tightened
together, step by step in one fixed order, and the last step is taken before the
exact binomial test can no longer vouch for the allowed false rejections of all
rules together.  Testing in a fixed order needs no correction among the steps; the
error probability is divided by the number of strata.  A small part of it is kept
for testing each rule alone, in case good texts often fail the rule that comes first.
One of these orders is used for a stratum, never cutoffs from several, as only those
of one order are tested together.

What the bound covers: with probability 1 - ``ERROR``, the rules together reject at
most ``MAX_FALSE_REJECTION`` of the good documents of any stratum that has enough labels
of its own (447 with four strata).  Smaller strata are tested on their labels
together, with those of the next larger strata if that is still too few; for them
the bound holds for the pooled documents, not for each stratum, and a cutoff is
loosened where a stratum's own labels speak against it.  A stratum without any
labelled good document has no cutoff, and no stratum has one if all labels together
are too few: there only the base rules reject.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from functools import reduce
from math import ceil, log, log1p
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpforge.llm.common import GAP_BYTES, column, measure_texts
from dumpforge.session import stored

SYMBOLS = b"#*$%&|<>"
#: Bytes that continue a character in UTF-8.
CONTINUATION = bytes(range(0x80, 0xC0))
FEWEST_WORDS = 50
#: Cutoffs per rule, from the loosest to the tightest; a share above the cutoff rejects.
CUTOFFS = {
    "symbol_share": (0.50, 0.40, 0.30, 0.25, 0.20, 0.15, 0.10, 0.08, 0.06, 0.04),
    "repeat_share": (0.45, 0.40, 0.35, 0.30, 0.25, 0.20, 0.15, 0.10),
    "dup_line_share": (0.90, 0.80, 0.70, 0.60, 0.50, 0.40, 0.30, 0.20, 0.10),
}
#: The share of a stratum's good documents that the rules may reject, and the probability that any stratum exceeds it.
MAX_FALSE_REJECTION = 0.01
ERROR = 0.05
#: The part of the error probability for tightening all rules together; the rest is for each rule alone.
TOGETHER = 0.9

_COUNTS = "n_words bigint, word_chars bigint, n_symbols bigint, n_lines bigint, n_dup_lines bigint, n_repeat_words bigint"


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found twice or more in the list."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered = end = 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def text_counts(text: bytes) -> tuple[int, int, int, int, int, int]:
    """The counts of one text, in the order of the columns that ``measured`` adds."""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    return (len(words), len(text.translate(None, GAP_BYTES + CONTINUATION)),
            len(text) - len(text.translate(None, SYMBOLS)), len(lines), len(lines) - len(set(lines)), repeated_words(words))


def _count_texts(texts: pa.Array) -> pa.Array:
    table = np.array([text_counts(x.as_py()) for x in texts], dtype=np.int64).reshape(-1, 6)
    return pa.StructArray.from_arrays([pa.array(c) for c in table.T], [x.split()[0] for x in _COUNTS.split(", ")])


def _share(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang",
             carried: Sequence[str] = ()) -> DataFrame:
    """Per row: doc_id, stratum, counts of its whole text, the rules' shares and base_failed. A null text has no words.

    The columns ``carried`` follow in a struct ``row``.
    """
    row = [F.struct(*[column(docs, c) for c in carried]).alias("row")] if carried else []
    rows = docs.select(*row, column(docs, id_col).alias("doc_id"), column(docs, stratum_col).cast("string").alias("stratum"),
                       F.coalesce(column(docs, text_col), F.lit("")).alias("text"))
    return (measure_texts(rows, F.arrow_udf(_count_texts, _COUNTS), "doc_id", "stratum", *["row"][:len(row)])
            .withColumn("symbol_share", _share("n_symbols", "word_chars"))
            .withColumn("repeat_share", _share("n_repeat_words", "n_words"))
            .withColumn("dup_line_share", _share("n_dup_lines", "n_lines"))
            .withColumn("base_failed", (F.col("n_words") < FEWEST_WORDS)
                        | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))))


def binomial_tail(hits: int, trials: int, share: float) -> float:
    """The probability of at most ``hits`` among ``trials`` when each has the probability ``share``."""
    if hits >= trials:
        return 1.0
    k = np.arange(hits + 1, dtype=float)
    steps = np.log(trials - k[:-1]) - np.log(k[1:]) + np.log(share) - np.log1p(-share)
    return float(np.exp(trials * np.log1p(-share) + np.concatenate([[0.0], np.cumsum(steps)])).sum())


def _paths() -> list[tuple[float, list[dict[str, float]]]]:
    """Fixed orders of tests: the part of the error probability of each, and its steps, every one tighter than the last.

    The first tightens all rules together: the first rule to its end, then the others in turn.
    """
    first, *others = CUTOFFS
    turns = [(rule, i) for i in range(max(map(len, CUTOFFS.values()))) for rule in others if i < len(CUTOFFS[rule])]
    together = [{}]
    for rule, i in [(first, i) for i in range(len(CUTOFFS[first]))] + turns:
        together.append(together[-1] | {rule: CUTOFFS[rule][i]})
    alone = [((1 - TOGETHER) / len(CUTOFFS), [{rule: cut} for cut in cuts]) for rule, cuts in CUTOFFS.items()]
    return [(TOGETHER, together[1:]), *alone]


def _certified(rows: list[dict], max_false_rejection: float, error: float) -> dict[str, float]:
    """The cutoffs that the labels of ``rows`` can vouch for together: as many rules as possible, as tight as possible."""
    best, reached = {}, (0, 0.0)
    for p, (part, steps) in enumerate(_paths()):
        passed, done = {}, 0
        for i, cuts in enumerate(steps):
            if binomial_tail(sum(r[f"{p}_{i}"] for r in rows), sum(r["n"] for r in rows), max_false_rejection) > part * error:
                break
            passed, done = cuts, i + 1
        if (len(passed), done / len(steps)) > reached:
            best, reached = passed, (len(passed), done / len(steps))
    return best


def _loosened(row: dict, cutoffs: dict[str, float], max_false_rejection: float) -> dict[str, float]:
    """``cutoffs``, each as loose as it must be to reject no more than the allowed share of the stratum's own good documents."""
    fitting = {}
    for p, (rule, cuts) in enumerate(CUTOFFS.items(), 1):
        for i, cut in enumerate(cuts):
            if rule in cutoffs and cut >= cutoffs[rule] and row[f"{p}_{i}"] <= max_false_rejection * row["n"]:
                fitting[rule] = cut
    return fitting


def choose_cutoffs(measures: DataFrame, labels: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION,
                   error: float = ERROR) -> list[tuple[str | None, str, float]]:
    """(stratum, rule, cutoff) wherever the labelled good documents can vouch for a cutoff.

    ``labels`` has doc_id and quality (1: good).  All labelled documents that
    pass the base rules count.  What reaches the driver is one row per stratum.
    """
    good = labels.filter("quality = 1").select(F.col("doc_id").alias("_good_id")).distinct()
    rejected = [F.count(F.when(reduce(or_, [F.col(rule) > cut for rule, cut in cuts.items()]), 1)).alias(f"{p}_{i}")
                for p, (_, steps) in enumerate(_paths()) for i, cuts in enumerate(steps)]
    found = (measures.filter(~F.col("base_failed")).join(good, F.col("doc_id") == F.col("_good_id"))
             .groupBy("stratum").agg(F.count(F.lit(1)).alias("n"), *rejected).collect())
    if not found:
        return []
    strata = sorted((r.asDict() for r in found), key=lambda r: (r["n"], r["stratum"] or ""))
    each = error / len(strata)
    enough = ceil(log(TOGETHER * each) / log1p(-max_false_rejection))
    small = sum(r["n"] < enough for r in strata)
    pooled = small
    while pooled < len(strata) and sum(r["n"] for r in strata[:pooled]) < enough:
        pooled += 1
    shared = _certified(strata[:pooled], max_false_rejection, each * small) if small else {}
    chosen = [_loosened(r, shared, max_false_rejection) for r in strata[:small]]
    chosen += [_certified([r], max_false_rejection, each) for r in strata[small:]]
    return [(r["stratum"], rule, cut) for r, cutoffs in zip(strata, chosen) for rule, cut in cutoffs.items()]


def verdicts(measures: DataFrame, cutoffs: list[tuple[str | None, str, float]]) -> DataFrame:
    """``measures`` with kept: it passes the base rules and is above no cutoff of its stratum."""
    above = F.lit(False)
    for stratum, rule, cut in cutoffs:
        above = above | (F.col("stratum").eqNullSafe(F.lit(stratum)) & (F.col(rule) > cut))
    return measures.withColumn("kept", ~F.col("base_failed") & ~above)


def judged(spark: SparkSession, docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           stratum_col: str = "lang", carried: Sequence[str] = ()) -> DataFrame:
    """The measures and the verdict of every row of ``docs``; texts are measured once, and nothing is joined to them."""
    measures = stored(spark, measured(docs, id_col, text_col, stratum_col, carried), "text-measures")
    return verdicts(measures, choose_cutoffs(measures, labels))


def drop_rejected(spark: SparkSession, docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` that are kept."""
    return judged(spark, docs, labels, id_col, text_col, stratum_col, docs.columns).filter("kept").select("row.*")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the counts that the rules use, whether it fails the base rules, and whether it is kept."""
    found = judged(spark, spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                        "kept", "stratum", "symbol_share", "repeat_share", "dup_line_share")
