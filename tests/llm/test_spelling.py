"""Spelling variants against plain Python over all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from dumpforge.llm import spelling
from tests.conftest import assert_same_rows


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(n: dict[str, int]) -> list[tuple]:
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in form.items() if n[v] >= 2 * n[w]}
    rows = []
    for w in n:
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, n[w], len(near[w]), n[form[w]] if w in form else None))
    return rows


def test_variants_equal_all_pairs(spark):
    rng = random.Random(8)
    words = {"".join(rng.choice("abcé") for _ in range(rng.randint(5, 8))) for _ in range(250)} | {"aaaaa", "aaaaaa", "aaaaaaa", "x" * 3000, "x" * 3001}
    n = {w: rng.randint(3, 60) for w in words}
    found = spelling.variants(spark, spark.createDataFrame(list(n.items()), "word string, n bigint"))
    assert_same_rows(found.collect(), expected(n))
    assert spelling.variants(spark, spark.createDataFrame([], "word string, n bigint")).count() == 0


def test_chain_of_forms_leads_to_its_root(spark):
    n = {"planet" + "s" * i: 3 * 2**(12 - i) for i in range(12)}
    rows = spelling.variants(spark, spark.createDataFrame(list(n.items()), "word string, n bigint")).collect()
    assert {r["root"] for r in rows} == {"planet"}


def test_words_of_whole_texts(spark, docs, no_docs, texts):
    times = Counter()
    for text in texts:
        times.update(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    found = {r["word"]: r["n"] for r in spelling.word_counts(docs).collect()}
    assert found == {w: n for w, n in times.items() if len(w) >= 5 and n >= 3}
    assert spelling.word_counts(no_docs).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text("abc", min_size=4, max_size=12), st.integers(0, 12), st.sampled_from("abcd"), st.sampled_from("+-="))
def test_words_one_edit_apart_share_a_key(word, place, letter, kind):
    place %= len(word)
    other = word[:place] + (letter if kind != "-" else "") + word[place + (kind != "+"):]
    if len(other) < 4 or other == word:
        return
    grams = Counter(g for w in (word, other) for g in set(spelling._bigrams(w)))
    order = {g: (i, n) for i, (n, g) in enumerate(sorted((n, g) for g, n in grams.items()))}
    (end, prefix, chosen), (other_end, other_prefix, other_chosen) = (spelling.signature(w, order) for w in (word, other))
    if end <= other_end:
        assert spelling.pivot_keys(word, chosen) & spelling.prefix_keys(other, other_prefix)
    if other_end <= end:
        assert spelling.pivot_keys(other, other_chosen) & spelling.prefix_keys(word, prefix)


def test_pivots_are_the_lightest_disjoint_pair():
    rng = random.Random(4)
    for _ in range(300):
        grams = sorted((i, rng.randint(1, 9)) for i in rng.sample(range(9), 4))
        pairs = [(a[1] + b[1]) for a in grams for b in grams if b[0] - a[0] >= 2]
        first, second = spelling.pivots(grams)
        assert second - first >= 2 and dict(grams)[first] + dict(grams)[second] == min(pairs)
