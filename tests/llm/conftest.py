"""Small tables of texts, made up for these tests, with the odd rows that real ones have."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, digest string, `size` int"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    long, shared = prose(1, 20_000), prose(2, 150)
    return [None, "", " \t\n", "a b", "A  B", "a b", long, long, long[:-1] + "x", prose(3, 80), prose(4, 60) + "\n" + shared,
            shared + " " + prose(5, 70), prose(6, 90).upper(), prose(3, 80), "é日本 🎉" * 30, "x" * 3000, None, "one two three one two three " * 9]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Rows with columns whose names the operators use themselves."""
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", "own", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    rows = df.collect()
    found = {r["doc_id"]: r.asDict() for r in rows}
    assert len(found) == len(rows)
    return found
