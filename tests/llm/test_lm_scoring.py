"""Language-model scores against counts kept in plain Python."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from strand.llm import lm_scoring


def expected(texts: list[str | None], order: int = 2) -> list[tuple]:
    """(words, score) of each text under the n-gram counts of all other texts."""
    docs = [(t or "").encode().lower().split() for t in texts]
    grams = lambda d: Counter(tuple(d[i : i + n]) for n in range(1, order + 1) for i in range(len(d) - n + 1))
    total, n_words = sum(map(grams, docs), Counter()), sum(map(len, docs))
    out = []
    for d in docs:
        own, others, logs = grams(d), max(1, n_words - len(d)), []
        left = lambda gram: total[gram] - own[gram]

        def score(gram: tuple) -> float:
            if len(gram) == 1:
                return max(left(gram), lm_scoring.BACKOFF) / others
            return left(gram) / left(gram[:-1]) if left(gram) else lm_scoring.BACKOFF * score(gram[1:])

        logs = [math.log(score(tuple(d[max(0, i - order + 1) : i + 1]))) for i in range(len(d))]
        out.append((len(d), sum(logs) / len(d) if d else None))
    return out


@pytest.mark.parametrize("frequent, order", [(0.0, 2), (2e-3, 2), (1.0, 2), (2e-3, 1), (2e-3, 4)])
def test_scores_match_plain_python(odd_docs, odd_rows, monkeypatch, frequent, order):
    """With all n-grams known to all tasks, with some, and with none."""
    monkeypatch.setattr(lm_scoring, "FREQUENT", frequent)
    monkeypatch.setattr(lm_scoring, "LOOKUP_WORDS", 300)
    rank = lambda r: (r[0] is None, r[0] or 0, r[1], r[2] or 0)
    found = sorted(map(tuple, lm_scoring.score(odd_docs, order=order).collect()), key=rank)
    want = sorted(((r[0], *e) for r, e in zip(odd_rows, expected([r[1] for r in odd_rows], order))), key=rank)
    assert [f[:2] for f in found] == [w[:2] for w in want]
    assert [f[2] for f in found] == [w[2] if w[2] is None else pytest.approx(w[2]) for w in want]


def test_pairs_found_nowhere_else_back_off(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "a c"), (3, "b a c")], "doc_id long, text string")
    found = {r["doc_id"]: r["score"] for r in lm_scoring.score(docs).collect()}
    # "a b" is only in the first text, where b backs off to 1 of 5 words; "a c" follows 1 of 2 other a's.
    assert found[1] == pytest.approx((math.log(2 / 5) + math.log(0.4 * 1 / 5)) / 2)
    assert found[2] == pytest.approx((math.log(2 / 5) + math.log(1 / 2)) / 2)


def test_many_words_have_hashes_of_their_own():
    words = np.array([lm_scoring.word_hash(b"%d" % i) for i in range(300_000)], np.uint64)
    pairs = lm_scoring.pair_hash(words, words[::-1])
    assert len(np.unique(np.concatenate([words, pairs]))) == 600_000


def test_no_documents(no_docs):
    assert lm_scoring.score(no_docs).collect() == []
