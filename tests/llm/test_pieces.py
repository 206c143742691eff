"""SentencePiece encoding: the model's own ids, also in chunks, and exact round trips."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from strand.llm import pieces


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Vocabulary.load(pieces.default_model())


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(model_file=pieces.default_model())


def test_odd_documents(odd_docs, odd_rows, no_docs, vocabulary, model):
    for chunk_chars in (pieces.CHUNK_CHARS, 50):
        found = pieces.encode(odd_docs, vocabulary, chunk_chars=chunk_chars).withColumn("back", pieces.decode(F.col("ids"), vocabulary))
        rows = found.collect()
        assert len(rows) == len(odd_rows) and found.columns == [*odd_docs.columns, "ids", "back"]
        assert all(r["back"] == r["text"] for r in rows)
        assert all(r["ids"] == (None if r["text"] is None else model.encode(r["text"])) for r in rows)
    assert pieces.encode(no_docs, vocabulary).collect() == []


def test_the_models_ids_whatever_the_chunks(spark, vocabulary, model):
    rng = random.Random(5)
    # Made-up scraps: words cut anywhere, spaces of all kinds, the model's own space sign, characters it lacks.
    scraps = ["the ", "ing", " ", ".", ",", "St", "\n", "e", "北", "京都", "  ", "▁", "é", "🙂", "tion", "un", "believ", "able", "12", "\t", "www."]
    texts = ["".join(rng.choices(scraps, k=rng.randint(5, 80))) for _ in range(150)]
    texts += ["".join(rng.choices("abetion", k=200)) for _ in range(50)] + ["a" * 300, " " * 300, "x" + " " * 99]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(4)
    for chunk_chars in (vocabulary.longest + 1, 64, pieces.CHUNK_CHARS):
        for r in pieces.encode(docs, vocabulary, chunk_chars=chunk_chars).collect():
            assert r["ids"] == model.encode(r["text"]), r["text"]


def test_the_models_ids_for_all_documents(spark, data_root, vocabulary, model):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("text")
    for chunk_chars in (1000, pieces.CHUNK_CHARS):
        for r in pieces.encode(docs, vocabulary, chunk_chars=chunk_chars).collect():
            assert r["ids"] == (None if r["text"] is None else model.encode(r["text"]))


def test_chunks_must_be_longer_than_pieces(odd_docs, vocabulary):
    with pytest.raises(ValueError):
        pieces.encode(odd_docs, vocabulary, chunk_chars=vocabulary.longest)


def test_products_of_matrices_are_associative():
    rng = np.random.default_rng(0)
    a, b, c = (rng.integers(pieces.NEVER, 1, size).astype(np.int8) for size in ((3, 6), (6, 4), (4, 5)))
    assert (pieces.combine(pieces.combine(a, b), c) == pieces.combine(a, pieces.combine(b, c))).all()
