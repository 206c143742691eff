"""Byte-level BPE: the ids of whole texts, however they are cut, and exact round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from strand.llm import byte_pairs


def load(**options) -> byte_pairs.Tokenizer:
    return byte_pairs.Tokenizer.load(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS), **options)


@pytest.mark.parametrize("chunk_chars", [20, byte_pairs.CHUNK_CHARS])
def test_ids_are_the_librarys_and_decode_to_the_text(odd_docs, odd_rows, no_docs, chunk_chars):
    tokenizer = load(chunk_chars=chunk_chars)
    whole = tokenizer.encoding()
    found = odd_docs.withColumn("ids", byte_pairs.encode(F.col("text"), tokenizer)).withColumn("bytes", byte_pairs.decode(F.col("ids"), tokenizer))
    rows = found.collect()
    assert len(rows) == len(odd_rows)
    for r in rows:
        if r["text"] is None:
            assert r["ids"] is None and r["bytes"] is None
        else:
            assert np.frombuffer(r["ids"], "<u4").tolist() == whole.encode_ordinary(r["text"])
            assert bytes(r["bytes"]) == r["text"].encode()
    assert no_docs.select(byte_pairs.encode(F.col("text"), tokenizer)).collect() == []


def test_no_cut_changes_the_ids():
    rng, whole, one_match = random.Random(1), load().encoding(), load().encoding("(?s:.+)")
    # Made-up scraps around which the split pattern behaves differently.
    scraps = ["don't", "'s", "'", "a", "B9", "7", " ", "  ", "\n", "\t", "\x1c", "\x85", "é", "é", "東京。", "٣", "²", "!", "?!", "_", "🙂", "<|endoftext|>"]
    for _ in range(3000):
        text = "".join(rng.choices(scraps, k=rng.randint(0, 15)))
        one = [i for part, is_match in byte_pairs.parts(text, 3, 1) for i in (one_match if is_match else whole).encode_ordinary(part)]
        assert one == whole.encode_ordinary(text), text


def test_white_space_beyond_the_librarys_stack():
    encode = load().encoder()
    for text in (" " * 1_000_000, "a" + "\n" * 1_000_000 + "b"):
        ids = np.frombuffer(encode(text), "<u4").tolist()
        assert load().encoding().decode_bytes(ids) == text.encode()
