"""Spelling variants: words one edit apart, found by pivotal grams, and the common form of each.

Bigrams are ordered by how few words have them.  A word's prefix are its three rarest
bigrams, and its two pivots are the disjoint pair of least total frequency among these,
chosen by dynamic programming.  One edit can't touch both pivots.  So of two words one
edit apart, that whose prefix ends earlier in the order has a pivot that the other's
prefix holds too, at most one place away.  The edit also leaves two thirds of the word as
they are.  So pivots are joined with prefixes on bigram, place, length and those letters
together, and the pairs that meet are verified whole.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpforge.llm.common import column
from dumpforge.session import stored

#: Letters of words. Only A to Z are lower-cased, so there are 90 letters and at most 8,100 bigrams.
RUN = re.compile("[A-Za-zÀ-ÿ]+")
SHORTEST = 5
FEWEST = 3
#: A form occurs so many times as often as the word, at least.
TIMES = 2
#: Bigrams of a prefix: one more than a single edit can touch.
PREFIX = 3
#: Different words that a task counts before it hands them on.
_HELD = 500_000


def lowered(text: bytes) -> str:
    """The text with A to Z in lower case; bytes that are no UTF-8 separate words."""
    return text.lower().decode(errors="replace")


def word_counts(docs: DataFrame, text_col: str = "text", shortest: int = SHORTEST, fewest: int = FEWEST) -> DataFrame:
    """(word, n): the words of all texts with their occurrences, without short and rare ones. Null texts have none."""

    def handed_on(times: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(times.keys(), pa.string()), pa.array(times.values(), pa.int64())], ["word", "n"])

    def count(batches):
        times: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                times.update(RUN.findall(lowered(text.as_py())))
                if len(times) >= _HELD:
                    yield handed_on(times)
                    times.clear()
        yield handed_on(times)

    text = column(docs, text_col)
    counted = docs.filter(text.isNotNull()).select(text.cast("binary").alias("text")).mapInArrow(count, "word string, n bigint")
    return (counted.filter(F.length("word") >= shortest).groupBy("word").agg(F.sum("n").alias("n"))
            .filter(F.col("n") >= fewest))


def _bigrams(word: str) -> list[str]:
    return [word[i:i + 2] for i in range(len(word) - 1)]


def bigram_order(words: DataFrame) -> dict[str, tuple[int, int]]:
    """Each bigram's place in the order from rare to common, and the number of words that have it."""

    def count(batches):
        times: Counter[str] = Counter()
        for batch in batches:
            for word in batch["word"]:
                times.update(set(_bigrams(word.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(times.keys(), pa.string()), pa.array(times.values(), pa.int64())], ["gram", "n"])

    found = words.select("word").mapInArrow(count, "gram string, n bigint").groupBy("gram").agg(F.sum("n").alias("n")).collect()
    return {gram: (i, n) for i, (n, gram) in enumerate(sorted((r["n"], r["gram"]) for r in found))}


def pivots(grams: list[tuple[int, int]], wanted: int = 2) -> list[int]:
    """The places of ``wanted`` bigrams that don't overlap and have the least total weight; ``grams`` are (place, weight) by place.

    The best choice of k among the first i bigrams either leaves the last one
    out, or takes it with the best k - 1 of those that end before it.
    """
    best: list[list[tuple[int, list[int]] | None]] = [[(0, [])] + [None] * wanted]
    for place, weight in grams:
        before = best[sum(p <= place - 2 for p, _ in grams)]
        row = list(best[-1])
        for k in range(1, wanted + 1):
            if before[k - 1] is not None:
                taken = (before[k - 1][0] + weight, [*before[k - 1][1], place])
                row[k] = taken if row[k] is None else min(row[k], taken)
        best.append(row)
    return best[-1][wanted][1]


def signature(word: str, order: dict[str, tuple[int, int]]) -> tuple[int, list[int], list[int]]:
    """Where the prefix of a word of four letters or more ends in the order, the prefix's places, and those of the pivots, rarest first."""
    ranks = [order[g] for g in _bigrams(word)]
    rarest = sorted(range(len(ranks)), key=lambda i: (ranks[i], i))
    end = ranks[rarest[PREFIX - 1]][0]
    chosen = pivots([(i, ranks[i][1]) for i in sorted(rarest[:PREFIX])])
    # Repetitions of the last bigram belong to the prefix, as any of them may be the one that the words share.
    return end, [i for i in rarest if ranks[i][0] <= end], sorted(chosen, key=rarest.index)


def _thirds(size: int) -> list[tuple[int, int]]:
    return [(size * i // 3, size * (i + 1) // 3) for i in range(3)]


def prefix_keys(word: str, prefix: list[int]) -> set[str]:
    """What a word is found by: a bigram of its prefix, its place, and the word without one of its thirds."""
    return {f"{low} {len(word)} {i} {word[i:i + 2]}{word[:low]}{word[high:]}" for low, high in _thirds(len(word)) for i in prefix}


def pivot_keys(word: str, chosen: list[int]) -> set[str]:
    """The keys of ``prefix_keys`` under which the words one edit away are looked for.

    An edit changes one third of the other word.  If a pivot lies outside, it is
    enough; else one of the two is whole, but it may have moved by a place.
    """
    keys = set()
    for more in (-1, 0, 1):
        size = len(word) + more
        for low, high in _thirds(size):
            after = high - more
            whole = [(i, i if i + 2 <= low else i + more) for i in chosen if i + 2 <= low or i >= after]
            places = whole[:1] or [(i, i + m) for i in chosen for m in {0, more}]
            keys |= {f"{low} {size} {place} {word[i:i + 2]}{word[:low]}{word[after:]}" for i, place in places}
    return keys


def _keyed(order, of_pivots: bool):
    """A row per word and key."""

    def run(batches):
        for batch in batches:
            rows, keys, ends = [], [], []
            for row, word in enumerate(batch["word"].to_pylist()):
                end, prefix, chosen = signature(word, order.value)
                own = pivot_keys(word, chosen) if of_pivots else prefix_keys(word, prefix)
                keys += own
                rows += [row] * len(own)
                ends += [end] * len(own)
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(rows, pa.int64())).columns, pa.array(keys, pa.string()), pa.array(ends, pa.int32())],
                                             ["word", "n", "key", "end"])

    return run


def near_words(spark: SparkSession, words: DataFrame) -> DataFrame:
    """(word, near, near_n): all pairs of ``words`` (word, n; distinct, of four letters or more) one edit apart, both ways round."""
    order = spark.sparkContext.broadcast(bigram_order(words))

    def side(name: str, of_pivots: bool) -> DataFrame:
        keyed = words.select("word", "n").mapInArrow(_keyed(order, of_pivots), "word string, n bigint, key string, end int")
        return keyed.select(F.xxhash64("key").alias("key"), F.struct("word", "n", "end").alias(name))

    # Few bytes of words become many keys, so a broadcast judged by the size of the words would be too large.
    met = side("a", True).join(side("b", False).hint("merge"), "key").filter((F.col("a.end") <= F.col("b.end")) & (F.levenshtein("a.word", "b.word", 1) == 1))
    both = F.explode(F.array(*[F.struct(F.col(f"{x}.word").alias("word"), F.col(f"{y}.word").alias("near"), F.col(f"{y}.n").alias("near_n"))
                               for x, y in ("ab", "ba")]))
    return met.select(both.alias("pair")).select("pair.*").distinct()


def _roots(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """(word, root) for each word with a form, from (word, form): where the forms lead in the end.

    Each round doubles the way, and a form is more frequent than its word, so there are few.
    """
    links = stored(spark, forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(onward, "root", "left_semi").isEmpty():
            return links
        links = stored(spark, links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "forms")


def variants(spark: SparkSession, words: DataFrame, times: int = TIMES) -> DataFrame:
    """Per word of ``words`` (word, n): form, root, n, n_near and form_n.

    Two words are near if one inserted, deleted or replaced letter makes one the
    other.  The form is the near word that occurs most (of equals the first in
    code-point order), if it occurs ``times`` as often as the word.  The root is
    where the forms lead; it is the word itself if there is no form.
    """
    words = stored(spark, words, "words")
    best = near_words(spark, words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near"))).alias("best"))
    frequent = -F.col("best.rank") >= times * F.col("n")
    found = stored(spark, words.join(best, "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(frequent, -F.col("best.rank")).alias("form_n")), "word-forms")
    roots = _roots(spark, found.filter("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
