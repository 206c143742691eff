"""Counts of the quality rules against plain Python; the cascade's verdict in any order."""

from __future__ import annotations

import re
from collections import Counter

from strand.llm import quality


def counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, duplicates = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            duplicates += line in seen
            seen.add(line)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    n = len(words)
    return n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), duplicates, len(repeated), n < 50 or 100 * len(repeated) > 50 * n


TEXTS = [
    "a b c a b c", "a a a a", "x y z\nx y z\n\n\nx y z ", "same\nsame\nSame", "# * <b> & |", "a b c d a b c e b c d",
    " ".join(f"w{i % 40}" for i in range(200)), " ".join(f"word{i}" for i in range(120)), "!! " * 80 + " ".join(f"w{i}" for i in range(300)),
    "\n".join(["menu"] * 4 + [f"item {i} of it" for i in range(2)]), " ".join(f"LOUD{i}" for i in range(90)),
]


def test_counts_match_plain_python(spark, odd_docs, odd_rows, no_docs):
    more = spark.createDataFrame([(100 + i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    judged = quality.judge(odd_docs.unionByName(more, allowMissingColumns=True))
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    found = Counter((r["row"]["doc_id"], *(r[c] for c in columns)) for r in judged.collect())
    rows = [(r[0], r[1]) for r in odd_rows] + [(100 + i, t) for i, t in enumerate(TEXTS)]
    assert found == Counter((i, *counts(t)) for i, t in rows)
    assert quality.judge(no_docs).collect() == []


def test_order_changes_no_verdict(spark):
    docs = quality.with_counts(spark.createDataFrame([(t,) for t in TEXTS], "text string"))
    names = list(quality.RULES)
    verdicts = [
        [r[0] is None for r in docs.orderBy("text").select(quality.first_rejection(order)).collect()]
        for order in (names, names[::-1], quality.order_rules(docs))
    ]
    assert verdicts[0] == verdicts[1] == verdicts[2] and len(set(verdicts[0])) == 2


def test_costly_rules_come_after_cheap_ones_that_reject_as_much(spark):
    docs = quality.with_counts(spark.createDataFrame([(" ".join(f"w{i * j}" for i in range(400)),) for j in range(1, 300)], "text string"))
    rules = {
        "rejects nothing": "n_words < 0",
        "costly": "regexp_count(text, '[0-4]') >= 0",
        "cheap": "n_words > 0",
    }
    for _ in range(3):
        assert quality.order_rules(docs, rules) == ["cheap", "costly", "rejects nothing"]


def test_kept_and_reasons_match_plain_python(spark):
    """Each rule stated anew; the reason is the first declared rule that holds."""
    docs = spark.createDataFrame([(t,) for t in TEXTS + [None, ""]], "text string")
    for r in quality.judge(docs).collect():
        text = r["text"]
        n_words, word_chars, symbols, duplicates, _, base_failed = counts(text)
        letters, capitals = sum(c.isalpha() for c in text), sum(c.isupper() for c in text)
        holds = [
            symbols > 0.1 * n_words, word_chars < 2.5 * n_words or word_chars > 12 * n_words,
            duplicates >= 3 and 2 * duplicates > text.count("\n") + 1, 2 * capitals > letters,
            2 * text.count("!") > n_words, 4 * letters < 2 * word_chars,
        ]
        reasons = ["base"] * base_failed + [name for name, bad in zip(quality.RULES, holds) if bad] + [None]
        assert (r["rejected_by"], r["kept"]) == (reasons[0], reasons[0] is None)
