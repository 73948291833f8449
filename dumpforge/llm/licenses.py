"""License notices in texts, by an exact containment join of text blocks with notice templates.

A block is a window of words; windows overlap by half, so that a passage of up to half
a window lies whole in one of them.  Notices of up to ``STEP`` words are looked for in
windows of twice that; longer templates, up to whole license texts, in windows of twice,
four times, ... that length, whichever is the first to hold them.  A block meets a template
if it has at least ``CONTAINMENT`` of its distinct words.  Words are ordered by how many
documents have them, rarest first: a block that meets a template must have one of
the template's first few words, must be long enough, and must have enough words
left after that one.  Only blocks that pass these filters are compared.

Notices of different licenses can differ in one word alone.  So where a template
names its license, the words of a name must also stand together in the block; blocks
without them get no label, however many of the template's words they have.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpforge.llm.common import ids_and_texts, measure_texts
from dumpforge.llm.license_texts import LICENSE_TEXTS

CONTAINMENT = 0.8
STEP = 48

#: Notices as their licenses word them, by label.
NOTICES = {
    "mit": ("Released under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    "apache-2.0": ("Licensed under the Apache License, Version 2.0",),
    "gpl": ("licensed under the GNU General Public License",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    "bsd": ("Released under the BSD License",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",),
    "mpl-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License",),
    "cc-by": ("licensed under a Creative Commons Attribution 4.0 International License",),
    "cc-by-nc": ("Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution NonCommercial 4.0 International License"),
}
#: What is looked for unless a caller has templates of their own: notices, and license texts as a whole.
TEMPLATES = {label: (*NOTICES.get(label, ()), *LICENSE_TEXTS.get(label, ())) for label in sorted(NOTICES.keys() | LICENSE_TEXTS.keys())}
#: Words that name a license when they stand together, by label.
NAMES = {
    "mit": (b"mit license", b"mit licence", b"under the mit", b"under mit"),
    "apache-2.0": (b"apache license version 2", b"apache license 2", b"apache software license version 2", b"apache version 2",
                   b"apache 2", b"2 0 of the apache license"),
    "gpl": (b"general public license", b"gnu general public", b"gnu public license", b"gnu gpl"),
    "bsd": (b"bsd license", b"bsd licence", b"under the bsd", b"under bsd"),
    "mpl-2.0": (b"mozilla public",),
    "cc-by": (b"commons attribution",),
    "cc-by-nc": (b"by nc", b"attribution noncommercial", b"attribution non commercial"),
}
#: Phrases that are a label by themselves.
PHRASES = {b"cc by": "cc-by", b"general public license": "gpl", b"all rights reserved": "reserved"}

#: Lower-cases A-Z; all of ASCII but digits and letters separates words.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def plain_words(text: bytes) -> list[bytes]:
    return text.translate(_PLAIN).split()


def phrase_places(words: list[bytes]) -> list[tuple[int, str]]:
    """(first word, label) of every place where the words of a phrase stand together, in the order of ``PHRASES``."""
    joined, found = b" " + b" ".join(words) + b" ", []
    for phrase, label in PHRASES.items():
        at = word = 0
        while (place := joined.find(b" " + phrase + b" ", at)) >= 0:
            word += joined.count(b" ", at, place)
            found.append((word, label))
            at, word = place + 1, word + 1
    return found


def has_name(words: list[bytes], label: str) -> bool:
    """Whether the words of a name of the license stand together."""
    joined = b" " + b" ".join(words) + b" "
    return any(b" " + name + b" " in joined for name in NAMES.get(label, ()))


def template_words(templates: Mapping[str, Sequence[str]] = TEMPLATES) -> list[bytes]:
    return sorted({w for texts in templates.values() for t in texts for w in plain_words(t.encode())})


def step_for(n_words: int) -> int:
    """Half the window for a template of so many words."""
    step = STEP
    while step < n_words:
        step *= 2
    return step


def template_word_frequencies(texts: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES) -> dict[bytes, int]:
    """In how many rows of ``texts`` each word of the templates occurs; one number per such word reaches the driver."""
    wanted = template_words(templates)

    @F.arrow_udf("found array<int>")
    def present(batch: pa.Array) -> pa.Array:
        numbers = {w: i for i, w in enumerate(wanted)}
        found = [[numbers[w] for w in numbers.keys() & plain_words(t.as_py())] for t in batch]
        return pa.StructArray.from_arrays([pa.array(found, pa.list_(pa.int32()))], ["found"])

    counted = measure_texts(texts, present).select(F.explode("found").alias("word")).groupBy("word").count().collect()
    return {w: 0 for w in wanted} | {wanted[r["word"]]: r["count"] for r in counted}


class TemplateIndex:
    """The templates with their words in order of frequency, and the first words of each as an index."""

    def __init__(self, frequencies: dict[bytes, int], templates: Mapping[str, Sequence[str]] = TEMPLATES, containment: float = CONTAINMENT):
        self.order = {w: i for i, w in enumerate(sorted(frequencies, key=lambda w: (frequencies[w], w)))}
        self.templates, self.by_step = [], {}
        for label, texts in templates.items():
            for text in texts:
                plain = plain_words(text.encode())
                words = sorted(self.order[w] for w in set(plain))
                needed = ceil(containment * len(words) - 1e-9)
                by_word = self.by_step.setdefault(step_for(len(plain)), {})
                for place, word in enumerate(words[: len(words) - needed + 1]):
                    by_word.setdefault(word, []).append((len(self.templates), place))
                self.templates.append((label, frozenset(words), needed, has_name(plain, label)))

    def met(self, words: list[bytes], by_name: bool = False) -> dict[str, float]:
        """The labels of all templates that some block of the text meets, each with its highest containment.

        With ``by_name``, a template that names its license is met only by blocks that name it too.
        """
        best: dict[str, float] = {}
        known = self.order.keys() & words
        for step, by_word in self.by_step.items():
            # Whatever a window can meet, the text as a whole can meet too.
            if not self._candidates(sorted(self.order[w] for w in known), by_word):
                continue
            for start in range(0, max(1, len(words) - step), step):
                window = words[start:start + 2 * step]
                block = sorted(self.order[w] for w in known.intersection(window))
                for t in self._candidates(block, by_word):
                    label, wanted, needed, named = self.templates[t]
                    if (common := len(wanted.intersection(block))) >= needed and not (by_name and named and not has_name(window, label)):
                        best[label] = max(best.get(label, 0.0), common / len(wanted))
        return best

    def _candidates(self, block: list[int], by_word: dict[int, list[tuple[int, int]]]) -> set[int]:
        """The templates of which the block has one of the first words, and enough words from there on."""
        return {t for i, word in enumerate(block) for t, place in by_word.get(word, ())
                if len(block) - i >= self.templates[t][2] - place}


def license_notices(docs: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, n_words, places of phrases (n_base, first_word, last_word), base_labels, labels and score.

    Labels are sorted and joined by commas.  The score is 1 for a phrase, else the
    highest containment of a template that is met, else 0.  Null texts are empty.
    ``templates`` has texts by label, from single notices to whole licenses; templates
    without a word are met by nothing.
    """
    texts = ids_and_texts(docs, id_col, text_col)
    frequencies = template_word_frequencies(texts, templates)
    fields = "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double"

    @F.arrow_udf(fields)
    def scan(batch: pa.Array) -> pa.Array:
        index, rows = TemplateIndex(frequencies, templates), []
        for text in batch:
            words = plain_words(text.as_py())
            places, met = phrase_places(words), index.met(words, by_name=True)
            starts, base = [p for p, _ in places], {label for _, label in places}
            rows.append((len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
                         ",".join(sorted(base | met.keys())), 1.0 if base else max(met.values(), default=0.0)))
        types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        columns = list(zip(*rows)) if rows else [()] * len(types)
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [f.split()[0] for f in fields.split(", ")])

    return measure_texts(texts, scan, "doc_id")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its words, the places of license phrases, and the labels of all notices found in it."""
    return license_notices(spark.read.parquet(f"{folder}/documents.parquet"))
