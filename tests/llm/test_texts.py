"""Operators that judge, mix or encode texts, against plain Python or the tokenizer libraries."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dumpforge.llm import bpe, language, licenses, mixing, pii, quality, token_counts
from dumpforge.session import scratch_path
from tests.llm.conftest import by_id, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_mix_meets_the_targets(spark, no_docs):
    rng = random.Random(1)
    sizes = [(i, None if i % 11 == 0 else f"s{min(i % 7, 3)}", 0 if i % 13 == 0 else rng.choice([1, 5, 40, 300])) for i in range(3000)]
    table = spark.createDataFrame(sizes, "doc_id bigint, source string, size bigint")
    targets = mixing.source_targets(table)
    plan = by_id(mixing.copies_to_take(spark, table, targets))
    assert plan == by_id(mixing.copies_to_take(spark, table, targets)) and len(plan) == len(sizes)
    own, taken, target = defaultdict(int), defaultdict(int), {}
    for i, source, size in sizes:
        assert plan[i]["size"] == size and 0 <= plan[i]["copies"] <= 2
        own[source] += size
        taken[source] += size * plan[i]["copies"]
        target[source] = plan[i]["target"]
    assert all(abs(taken[s] - target[s]) <= 300 for s in own)
    assert abs(sum(target.values()) - 1.5 * sum(own.values())) < 1e-3
    order = sorted(s for s in own if s) + [None]
    free = [target[s] / w for s, w in zip(order, (3, 1, 2, 3, 1)) if target[s] < 2 * own[s] - 1e-6]
    assert free and max(free) - min(free) < 1e-6
    assert mixing.mix_plan(spark, no_docs).count() == 0


def test_mixed_repeats_whole_rows(spark, docs):
    plan = by_id(mixing.mix_plan(spark, docs))
    rows = mixing.mixed(spark, docs)
    assert rows.columns == docs.columns
    assert Counter(r["doc_id"] for r in rows.collect()) == Counter({i: r["copies"] for i, r in plan.items() if r["copies"]})


def test_quality_counts(spark, docs, texts):
    found = by_id(quality.measured(docs))
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = [tuple(words[j:j + 3]) for j in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {j + k for j, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        assert (found[i]["n_words"], found[i]["word_chars"], found[i]["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
    assert quality.text_counts(b"a#\n\n a#\na#\n|") == (4, 7, 4, 4, 1, 0)


def test_cutoffs_keep_good_documents(spark, docs, no_docs):
    rows = [(i, "en", False, 0.9 if i % 2 else 0.0, 0.0, 0.0) for i in range(4000)]
    measures = spark.createDataFrame(rows, "doc_id bigint, stratum string, base_failed boolean, symbol_share double, repeat_share double, dup_line_share double")
    labels = measures.select("doc_id", F.when(F.col("doc_id") % 2 == 0, 1).otherwise(0).alias("quality"))
    cutoffs = quality.choose_cutoffs(measures, labels)
    assert ("en", "symbol_share", quality.CUTOFFS["symbol_share"][-1]) in cutoffs
    kept = by_id(quality.verdicts(measures, cutoffs))
    assert all(r["kept"] == (i % 2 == 0) for i, r in kept.items())
    # With few labels, or where good texts have many symbols too, nothing vouches for a cutoff.
    assert quality.choose_cutoffs(measures.limit(40), labels) == []
    assert all(rule != "symbol_share" for _, rule, _ in quality.choose_cutoffs(measures, labels.withColumn("quality", F.lit(1))))
    no_labels = labels.limit(0)
    assert quality.drop_rejected(spark, docs, no_labels).columns == docs.columns
    assert quality.judged(spark, no_docs, no_labels).count() == 0


def test_small_strata_get_cutoffs(spark):
    sizes, tightest = {"en": 2000, "de": 475, "es": 307, "pt": 400, "odd": 5}, quality.CUTOFFS["symbol_share"][-1]
    strata = [s for s, n in sizes.items() for _ in range(n)]
    # Two of the five good documents of the last stratum have many symbols.
    rows = [(i, s, False, 0.9 if i >= len(strata) - 2 else 0.0, 0.0, 0.0) for i, s in enumerate(strata)] + [(-1, "unlabelled", False, 0.9, 0.0, 0.0)]
    measures = spark.createDataFrame(rows, "doc_id bigint, stratum string, base_failed boolean, symbol_share double, repeat_share double, dup_line_share double")
    labels = measures.filter("doc_id >= 0").select("doc_id", F.lit(1).alias("quality"))
    cutoffs = {(stratum, rule): cut for stratum, rule, cut in quality.choose_cutoffs(measures, labels)}
    assert {s for s, rule in cutoffs if rule == "symbol_share"} == {"en", "de", "es", "pt"}
    assert all(cutoffs[s, "symbol_share"] == tightest for s in ("en", "de", "es", "pt"))
    # A stratum that is too small even alone borrows labels from the next larger one.
    two = quality.choose_cutoffs(measures.filter("stratum in ('en', 'es')"), labels)
    assert ("es", "symbol_share", tightest) in two


def test_all_rules_together_keep_the_bound():
    """Made-up strata in which every rule alone would reject almost the allowed share of good documents."""
    import numpy as np

    rng, cuts, wrong, used = np.random.default_rng(3), quality.CUTOFFS, 0, 0

    def rejected(shares: dict, cutoffs: dict) -> int:
        return int(np.any([shares[rule] > cut for rule, cut in cutoffs.items()], axis=0).sum()) if cutoffs else 0

    def sample(n: int) -> dict:
        # Of the good documents 0.7% lie above each rule's tightest cutoff, others for each rule, up to its loosest.
        return {rule: np.where(rng.random(n) < 0.007, rng.uniform(min(c), max(c) + 0.05, n), 0) for rule, c in cuts.items()}

    truth = sample(400_000)
    for _ in range(200):
        labelled = sample(6000)
        row = {"n": 6000} | {f"{p}_{i}": rejected(labelled, step) for p, (_, steps) in enumerate(quality._paths()) for i, step in enumerate(steps)}
        chosen = quality._certified([row], 0.01, 0.05)
        used += len(chosen) > 0
        wrong += rejected(truth, chosen) > 0.01 * 400_000
    assert used == 200 and wrong <= 0.05 * 200


def test_binomial_tail():
    assert abs(quality.binomial_tail(0, 10, 0.1) - 0.9**10) < 1e-12
    assert abs(quality.binomial_tail(1, 3, 0.5) - 0.5) < 1e-12
    assert quality.binomial_tail(3, 3, 0.5) == 1.0


def _ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_encoding_equals_the_library(spark, docs, no_docs, texts):
    import tiktoken

    with open(_ranks(), "rb") as file:
        ranks = bpe.read_ranks(file.read())
    library = tiktoken.Encoding("plain", pat_str=bpe.SPLIT.replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S"),
                                mergeable_ranks=ranks, special_tokens={})
    content = bpe.vocabulary_file(spark, _ranks())
    ids, digests = by_id(bpe.encoded(docs, content)), by_id(bpe.encoding_digests(docs, content))
    for i, text in enumerate(texts):
        expected = library.encode_ordinary(text or "")
        assert ids[i]["ids"] == expected and digests[i]["n_tokens"] == len(expected)
        assert digests[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    assert bpe.encoded(no_docs, content).count() == 0


def test_prefix_table_appends_and_edits():
    with open(_ranks(), "rb") as file:
        vocabulary = bpe.Vocabulary(bpe.read_ranks(file.read()))
    rng, table = random.Random(5), bpe.PrefixTable(vocabulary)
    for _ in range(60):
        more = "".join(rng.choice("abcdeinorst") for _ in range(rng.randint(0, 30))).encode()
        if rng.random() < 0.4:
            table.append(more)
        else:
            start = rng.randint(0, len(table.data))
            table.edit(start, rng.randint(start, len(table.data)), more)
        assert table.last == bpe.PrefixTable(vocabulary, table.data).last
        assert vocabulary.decode(table.tokens()) == table.data


def test_token_counts_and_their_cache(spark, docs, texts):
    from tokenizers import Tokenizer

    path, cache = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), scratch_path(spark, "test-cache")
    own = Tokenizer.from_file(path)
    special = spark.createDataFrame([(100, "a <|endoftext|> b")], "doc_id bigint, text string")
    first = by_id(token_counts.token_counts(spark, docs.filter("doc_id < 9"), path, cache))
    stored = spark.read.parquet(cache).count()
    again = by_id(token_counts.token_counts(spark, docs.select("doc_id", "text").union(special), path, cache))
    assert stored == len({t or "" for t in texts[:9]})
    assert spark.read.parquet(cache).count() == len({t or "" for t in texts}) + 1
    assert first == {i: r for i, r in again.items() if i < 9}
    for i, text in [*enumerate(texts), (100, "a <|endoftext|> b")]:
        assert again[i]["n_tokens"] == len(own.encode(text or "", add_special_tokens=False).ids)
        assert again[i]["n_bytes"] == len((text or "").encode())


def test_personal_data(spark, no_docs):
    # Invented addresses and numbers; the card and account numbers only have valid check digits.
    text = ("é🎉 a.b@mail.example.com, 10.0.0.256 10.0.0.25 card 4111 1111 1111 1111 or 4111111111111112 tel +1 (017) 555-7713. "
            "IBAN GB82 WEST 1234 5698 7654 32, GB82WEST12345698765431; born 1980-02-03, on 1990-01-01 x@y.zz_u@v.ww")
    rows = [(1, text), (2, None), (3, ""), (4, "9" * 50_000), (5, "a" * 50_000 + "@"), (6, "7.7.7.7 " * 3000)]
    found = by_id(pii.personal_data(spark.createDataFrame(rows, "doc_id bigint, text string")))
    spans = [(s["kind"], text[s["start"]:s["end"]]) for s in found[1]["spans"]]
    assert spans == [("email", "a.b@mail.example.com"), ("email", "x@y.zz"), ("email", "_u@v.ww"), ("ip", "10.0.0.25"),
                     ("card", "4111 1111 1111 1111"), ("phone", "+1 (017) 555-7713"), ("iban", "GB82 WEST 1234 5698 7654 32"),
                     ("birth_date", "1980-02-03"), ("birth_date", "1990-01-01")]
    assert [len(found[i]["spans"]) for i in (2, 3, 4, 5, 6)] == [0, 0, 0, 0, 3000]
    assert found[6]["spans"][-1]["end"] == 8 * 3000 - 1
    assert pii.personal_data(no_docs).count() == 0


def test_account_numbers_end_where_their_country_says(spark):
    # Well-known sample account numbers, not real ones.
    numbers = ["GB82WEST12345698765432", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947", "MT84MALT011000012345MTLCAST001S"]
    rows = [(i, f"{n}{after}") for i, (n, after) in enumerate((n, a) for n in numbers for a in (" Please pay", " BIC COBADEFFXXX", " 2024-01-01", " 7", ""))]
    found = by_id(pii.personal_data(spark.createDataFrame(rows, "doc_id bigint, text string")))
    for i, text in rows:
        assert [text[s["start"]:s["end"]] for s in found[i]["spans"] if s["kind"] == "iban"] == [numbers[i // 5]]


def test_context_reaches_across_other_matches(spark):
    # Invented numbers and dates.
    rows = [(1, "SSN: 123-45-6789, 234-56-7890"), (2, "born 1980-02-03 1981-02-03 1982-02-03"), (3, "123-45-6789, 234-56-7890 (SSN)"),
            (4, "SSN" + " " * 37 + "123-45-6789"), (5, "SSN" + " " * 38 + "123-45-6789"), (6, "SSN: " + "123-45-6789, " * 2000),
            (7, "1980-02-03 is a date, 1981-02-03 too")]
    found = by_id(pii.personal_data(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert [len(found[i]["spans"]) for i in range(1, 8)] == [2, 3, 2, 1, 0, 3, 0]
    assert [(s["start"], s["end"]) for s in found[1]["spans"]] == [(5, 16), (18, 29)]


def test_licenses(spark, docs, no_docs, texts):
    notes = [(0, "x\nReleased under the MIT License."), (1, "Creative cc-BY\ncc by CC.BY"), (2, prose(1, 500) + " Licensed under the Apache License, version 2.0"),
             (3, "all rights reserved? All rights, reserved"), (4, "the license is under version control"), (5, None)]
    found = by_id(licenses.license_notices(spark.createDataFrame(notes, "doc_id bigint, text string")))
    assert [found[i]["labels"] for i in range(6)] == ["mit", "cc-by", "apache-2.0", "reserved", "", ""]
    assert (found[1]["n_base"], found[1]["first_word"], found[1]["last_word"]) == (3, 1, 5)
    assert found[3]["n_base"] == 2 and found[4]["score"] == 0.0 and found[5]["first_word"] is None
    assert len(by_id(licenses.license_notices(docs))) == len(texts)
    assert licenses.license_notices(no_docs).count() == 0


def test_licenses_are_told_apart_by_name():
    index = licenses.TemplateIndex(dict.fromkeys(licenses.template_words(), 1))
    german = "Das Werk mit allen Teilen. Released under the Apache License"
    notices = {"Licensed under CC BY 4.0": set(), "Licensed under CC BY-NC 4.0": {"cc-by-nc"}, "Released under the Apache License": set(),
               "Released under the BSD License": {"bsd"}, "Released under the MIT License": {"mit"}, german: set(),
               "Arbeit mit Text, licensed under the Apache License, Version 2.0. released": {"apache-2.0"},
               "Licensed under the Apache License, Version 1.0": set(), "Licensed under version 2.0 of the Apache License": {"apache-2.0"},
               "Licensed under a Creative Commons Zero 4.0 International License": set(),
               licenses.TEMPLATES["mit"][1]: {"mit"}}
    for text, labels in notices.items():
        assert index.met(licenses.plain_words(text.encode()), by_name=True).keys() == labels, text


def test_whole_license_texts(spark):
    for label, (text,) in licenses.LICENSE_TEXTS.items():
        index = licenses.TemplateIndex(dict.fromkeys(licenses.template_words(), 1))
        assert index.met(licenses.plain_words(text.encode()), by_name=True) == {label: 1.0}
    # A made-up license of 3,000 words, as a whole, with a tenth of its words changed, cut to a third, and another text.
    text = prose(7, 3000)
    words = text.split()
    changed = " ".join("other" if i % 10 == 0 else w for i, w in enumerate(words))
    notes = [(0, prose(8, 5000) + " " + text + " " + prose(9, 700)), (1, changed), (2, " ".join(words[:1000])), (3, prose(10, 3000))]
    own = {"house": [text + " " + " ".join(f"clause{i}" for i in range(2000))], "none": [""]}
    found = by_id(licenses.license_notices(spark.createDataFrame(notes, "doc_id bigint, text string"), {"house": [text]}))
    assert [found[i]["labels"] for i in range(4)] == ["house", "house", "", ""]
    assert {r["labels"] for r in by_id(licenses.license_notices(spark.createDataFrame(notes, "doc_id bigint, text string"), own)).values()} == {""}


def test_license_filters_lose_no_block():
    rng, words = random.Random(2), licenses.template_words()
    index = licenses.TemplateIndex({w: rng.randint(0, 50) for w in words})
    templates = [(label, licenses.plain_words(t.encode())) for label, texts in licenses.TEMPLATES.items() for t in texts]
    for i in range(400):
        # Every other text has the words of one template, so that long ones are met too.
        chosen = words if i % 2 else rng.choice(templates)[1]
        text = rng.choices(words, k=rng.randint(0, 300)) + rng.choices(chosen, k=rng.randint(1, 600)) + rng.choices(words, k=rng.randint(0, 300))
        expected = {}
        for label, template in templates:
            step, wanted = licenses.step_for(len(template)), set(template)
            for start in range(0, max(1, len(text) - step), step):
                share = len(wanted.intersection(text[start:start + 2 * step])) / len(wanted)
                if share >= licenses.CONTAINMENT:
                    expected[label] = max(share, expected.get(label, 0))
        assert index.met(text) == expected


def test_languages_of_held_out_texts(spark, sf01, docs, no_docs, texts):
    table = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    report = language.language_report(spark, sf01).join(table.select("doc_id", "lang"), "doc_id").filter("held_out")
    assert report.count() == report.filter("lang = lang_pred").count() > 100
    model = language.learn(spark, table.filter("doc_id % 2 = 0"))
    found = by_id(language.languages(spark, docs, model))
    assert [i for i, t in enumerate(texts) if found[i]["lang_pred"] == "und"] == [0, 1, 2, 16]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert language.learn(spark, no_docs) is None
    assert {r["lang_pred"] for r in by_id(language.languages(spark, docs, None)).values()} == {"und"}


def plain_code_length(samples: list[bytes], data: bytes) -> float:
    """Prediction by partial matching, one byte after the other."""
    follows = defaultdict(Counter)
    for sample in samples:
        padded = b"   " + sample
        for i in range(3, len(padded)):
            for order in range(4):
                follows[padded[i - order:i]][padded[i]] += 1
    bits, padded = 0.0, b"   " + data
    for i in range(3, len(padded)):
        for order in (3, 2, 1, 0):
            seen = follows.get(padded[i - order:i])
            if seen:
                whole = seen.total() + len(seen)
                if padded[i] in seen:
                    bits -= math.log2(seen[padded[i]] / whole)
                    break
                bits -= math.log2(len(seen) / whole)
        else:
            bits += 8
    return bits


def test_code_lengths_equal_plain_matching(spark):
    samples = {"a": [prose(1, 60), "ab", ""], "b": [prose(2, 40).upper(), "é日本"]}
    table = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate((k, t) for k, own in samples.items() for t in own)], "doc_id int, lang string, text string")
    model = language.learn(spark, table)
    for text in ("", "a", prose(3, 50), prose(4, 20).upper(), "日本é!", "\0\0"):
        expected = [plain_code_length([t.encode() for t in samples[k]], text.encode()) for k in model.langs]
        assert model.code_lengths(text.encode()).tolist() == pytest.approx(expected, rel=1e-5)


def test_code_lengths_do_not_depend_on_chunks(monkeypatch, spark, sf001):
    model = language.learn(spark, spark.read.parquet(os.path.join(sf001, "documents.parquet")))
    text = prose(1, 300).encode()
    whole = model.code_lengths(text)
    monkeypatch.setattr(language, "_CHUNK", 7)
    assert abs(model.code_lengths(text) - whole).max() < 1e-2


def test_bytes_that_are_no_utf8(spark):
    # Made-up damaged text: a byte that starts a character without its end.
    table = spark.sql("SELECT * FROM VALUES (1L, CAST(X'61C320FF62' AS STRING)), (2L, 'plain') AS t(doc_id, text)")
    mended = spark.createDataFrame([(1, b"a\xc3 \xffb".decode(errors="replace")), (2, "plain")], "doc_id bigint, text string")
    content = bpe.vocabulary_file(spark, _ranks())
    assert by_id(bpe.encoded(table, content)) == by_id(bpe.encoded(mended, content))
    assert by_id(bpe.encoding_digests(table, content)) == by_id(bpe.encoding_digests(mended, content))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found, expected = (by_id(token_counts.token_counts(spark, t, path, scratch_path(spark, "test-cache"))) for t in (table, mended))
    assert {i: r["n_tokens"] for i, r in found.items()} == {i: r["n_tokens"] for i, r in expected.items()}
    assert found[1]["n_bytes"] == 5


def test_copies_of_one_text_are_split(spark, many_tasks):
    table = spark.range(0, 40_000, 1, 6).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "same").otherwise(F.col("id").cast("string")).alias("text"))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = token_counts.token_counts(spark, table, path, scratch_path(spark, "test-cache"))
    assert len(found.collect()) == 40_000
    assert "SortMergeJoin(skew=true)" in found._jdf.queryExecution().executedPlan().toString()
