"""Small documents and pages that the tests build; all of their text is made up."""

from __future__ import annotations

import random

import pytest

WORDS = "the of and river stone light over under green quiet seven paper window city".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + (rng.choice([",", ".", ""]) if rng.random() < 0.2 else "") for _ in range(n))


@pytest.fixture(scope="session")
def documents(spark):
    """Copies, near copies, ties, nulls, empty and long texts, and columns whose
    names clash with those that operators add."""
    base = prose(1, 300)
    rows = [
        (1, base, "a"),
        (2, base.upper(), "a"),
        (3, base + " tail", "b"),
        (4, None, None),
        (5, "", "b"),
        (6, " \t\n ", None),
        (7, "É\u00a0é word\x1cword  <|endoftext|>\n", "c"),
        (8, prose(2, 30_000), "a"),
        (9, "one two", "b"),
        (9, "one two", "b"),
        (9, "ONE two", "c"),
        (None, "one two", "c"),
        (None, "no id", "c"),
    ] + [(100 + i, prose(i, 40), "abc"[i % 3]) for i in range(60)]
    rows = [(*row, "en", 7, 8, "x") for row in rows]
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string, lang string, group_size int, part int, ids string"
    )


@pytest.fixture(scope="session")
def empty(documents):
    return documents.limit(0)
