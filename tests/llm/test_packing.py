"""Packed rows taken apart again, and the search for room against a plain scan."""

from __future__ import annotations

from collections import defaultdict

import random

import numpy as np
from sentencepiece import SentencePieceProcessor

from strand.llm import packing
from strand.llm.pieces import default_model


def word_lengths():
    """An encoder for the tests: each word's length is its token."""
    return lambda texts: [np.array([len(w) for w in text.split()], np.int32) for text in texts]


def test_no_token_is_lost(odd_docs, odd_rows, no_docs):
    packed = packing.pack(odd_docs.withColumn("row_id", odd_docs.doc_id), word_lengths, row_tokens=64, pool_tokens=500)
    parts = defaultdict(list)
    for r in packing.unpack(packed).collect():
        parts[r["doc_id"]].append((r["first_token"], r["ids"]))
    for doc_id in {r[0] for r in odd_rows}:
        texts = [[len(w) for w in (t or "").split()] for i, t, *_ in odd_rows if i == doc_id]
        want = sorted((s, t[s : s + 64]) for t in texts for s in range(0, len(t), 64))
        assert sorted(parts[doc_id]) == want
    assert packing.pack(no_docs, word_lengths).collect() == []


def test_layout_of_a_row(odd_docs):
    for r in packing.pack(odd_docs, word_lengths, row_tokens=64, pad=9999).collect():
        ids, positions, ends = np.frombuffer(r["ids"], "<u2"), np.frombuffer(r["positions"], "<u2"), r["cumulative_lengths"]
        assert len(ids) == len(positions) == 64 and ends[0] == 0 and ends[-1] == r["n_tokens"]
        assert (ids[r["n_tokens"] :] == 9999).all() and len(ends) == len(r["segments"]) + 1
        for a, b in zip(ends, ends[1:]):
            assert positions[a:b].tolist() == list(range(b - a))


def test_long_rows_and_large_vocabularies(spark):
    docs = spark.createDataFrame([(1, 70_000), (2, 5)], "doc_id long, text int").selectExpr("doc_id", "CAST(text AS STRING) AS text")
    encoder = lambda: lambda texts: [np.arange(int(t)) + 100_000 for t in texts]
    r = packing.pack(docs, encoder, row_tokens=80_000, id_bytes=4).first()
    assert np.frombuffer(r["positions"], "<u4")[69_999] == 69_999 and np.frombuffer(r["ids"], "<u4")[69_999] == 169_999
    parts = packing.unpack(packing.pack(docs, encoder, row_tokens=80_000, id_bytes=4), 4).collect()
    assert {p["doc_id"]: len(p["ids"]) for p in parts} == {1: 70_000, 2: 5}


def test_best_fit_matches_a_plain_scan():
    rng = np.random.default_rng(7)
    for capacity in (1, 10, 63, 64, 100):
        lengths = rng.integers(1, capacity + 1, 300)
        room = []
        for length in sorted(lengths.tolist(), reverse=True):
            fits = [(r, i) for i, r in enumerate(room) if r >= length]
            if fits:
                room[min(fits)[1]] -= length
            else:
                room.append(capacity - length)
        rows = packing.best_fit(lengths, capacity)
        assert sorted(i for row in rows for i in row) == list(range(300))
        assert sorted(capacity - int(lengths[row].sum()) for row in rows) == sorted(room)


def test_words_encoded_once_give_the_tokenizers_ids():
    tokenizer = SentencePieceProcessor(model_file=default_model())
    encode, rng = packing.word_encoder(tokenizer), random.Random(3)
    # Made-up scraps: spaces of all kinds, the tokenizer's own space sign, control strings, accents.
    scraps = ["a", "The", "the ", " ", "  ", "\n", "\t", "\u2581", "é", "漢", ".", "x1", "</s>", "<0x0A>", "\xa0", "\x00", "🙂", "long" * 30]
    texts = ["".join(rng.choices(scraps, k=rng.randint(1, 12))) for _ in range(5000)]
    for some in (texts, ["  "], ["one"], []):
        assert [t.tolist() for t in encode(some)] == [tokenizer.encode(t) for t in some]
