"""Made-up documents with the odd cases every operator must take: null and empty texts, repeated
rows and ids, a very long text, and columns named like those the operators use inside."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, id long, key string, row int, n long, f long, found string"


def prose(rng: random.Random, words: int) -> str:
    syllables = ["ka", "lo", "mi", "ru", "te", "sa", "vo", "ne", "Pi", "du"]
    line = []
    for i in range(words):
        line.append("".join(rng.choices(syllables, k=rng.randint(1, 4))) + ("\n" if i % 11 == 10 else " "))
    return "".join(line)


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    rng = random.Random(3)
    texts = [None, "", " \t ", "\n\n", "one", "one two", "Ein  Straße-Test 東京 🙂\x85   end", prose(rng, 20_000)]
    texts += [prose(rng, 80) for _ in range(12)]
    texts += [texts[-1], texts[-1].upper(), texts[-2] + " tail"]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [rows[9], rows[9], (3, "another text of a repeated id"), (None, "no id"), (None, None)]
    return [(i, t, 5, "k", 1, 2, 3, None) for i, t in rows]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, COLUMNS).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
