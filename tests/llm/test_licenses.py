"""License notices found in texts, whole, changed and wrapped; the alignment against its definition."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from strand.llm import licenses


def test_notices_are_found_and_placed(spark, odd_docs, no_docs):
    apache, bsd = [next(t for t, n in licenses.NOTICES.items() if n == name) for name in ("Apache-2.0", "BSD")]
    texts = {
        1: f"some code\n# {apache}\nmore",
        2: "intro " * 5000 + bsd.upper().replace(" ", "\n * ", 5),
        3: bsd.replace("modification", "changes"),
        4: " ".join(sorted(bsd.split())),
        5: "Licensed to nobody under no version",
        6: f"{apache}. {apache}.",
        7: None,
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = docs.select("doc_id", F.inline(licenses.licenses(F.col("text")))).collect()
    assert sorted((r["doc_id"], r["license"]) for r in rows) == [(1, "Apache-2.0"), (2, "BSD"), (3, "BSD"), (6, "Apache-2.0"), (6, "Apache-2.0")]
    by_doc = {r["doc_id"]: r for r in rows}
    assert by_doc[1]["coverage"] == 1.0 and by_doc[3]["coverage"] < 1.0 and by_doc[2]["first_word"] == 5000
    for df in (odd_docs, no_docs):
        assert df.select(F.inline(licenses.licenses(F.col("text")))).collect() == []


def test_whole_texts_headers_and_the_closest_of_similar_licenses(spark):
    texts = {name: text for text, name in reversed(licenses.license_texts())}
    gnu = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    cases = [
        (gnu.format("General Public License", 2), "GPL-2.0"),
        (gnu.format("General Public License", 3), "GPL-3.0"),
        (gnu.format("Lesser General Public License", "2.1"), "LGPL-2.1"),
        ("This work is licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
        ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
        ("Released under the Example License", None),
        ("The above copyright notice" + texts["MIT"].partition("The above copyright notice")[2], "MIT"),
        ("1. Redistributions" + texts["BSD-3-Clause"].partition("1. Redistributions")[2], "BSD-3-Clause"),
        *((text, name) for name, text in texts.items()),
    ]
    rows = [(i, f"Some words before. {text} And some behind.") for i, (text, _) in enumerate(cases)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = docs.select("doc_id", F.inline(licenses.licenses(F.col("text")))).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [(i, name) for i, (_, name) in enumerate(cases) if name]


def test_the_most_common_words_are_those_of_the_longest_common_sequence():
    rng = random.Random(4)
    for _ in range(200):
        a, b = ([rng.randint(1, 6) for _ in range(rng.randint(1, 15))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            row = longest_row(x, b, row)
        places = {w: sum(1 << i for i, x in enumerate(b) if x == w) for w in b}
        assert licenses.common_words(a, places) == row[-1]


def longest_row(x: int, b: list[int], above: list[int]) -> list[int]:
    row = [0]
    for j, y in enumerate(b):
        row.append(above[j] + 1 if x == y else max(above[j + 1], row[j]))
    return row


def test_alignment_rises_in_both_and_keeps_unique_common_runs():
    rng = random.Random(2)
    for _ in range(300):
        a, b = ([rng.randint(0, 12) for _ in range(rng.randint(0, 20))] for _ in range(2))
        pairs = licenses.align(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))
    words = list(range(30))
    assert licenses.align([99, *words[:10], 98, *words[10:], 97], words) == [(i + 1 + (i >= 10), i) for i in words]
