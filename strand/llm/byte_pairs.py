"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file.

Ids are kept as binary columns of little-endian unsigned 32-bit numbers, the form in which
training files hold them. Decoding gives bytes, since an id may stand for a part of a character.

Texts of more than ``chunk_chars`` characters are encoded in parts. They are cut only between a
letter or digit and a following space or punctuation mark. No match of the split pattern
reaches over such a place, so the ids are those of the whole text. White space of more than
``LONG_SPACE`` characters is a match of its own; it is found here, as the library's regular
expressions run out of stack on it.

Null texts give null, empty texts no ids. Special tokens are ordinary text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strand.llm.common import Memo, read_documents, slices

RANKS = "byte_bpe_multi_50k.tiktoken"
# The split pattern that the rank file was made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 1 << 18
SAFE_CUT = regex.compile(r"(?<=[\p{L}\p{N}])(?=[\p{White_Space}\p{P}])")
LONG_SPACE = 10_000


def parts(text: str, chunk_chars: int, long_space: int = LONG_SPACE) -> Iterator[tuple[str, bool]]:
    """``text`` in parts of ``chunk_chars`` characters and however many more the next safe cut
    needs; long white space apart from them, marked as one match."""
    start, spaces = 0, []
    if len(text) > long_space:
        # The last space before a word belongs to the word's match.
        spaces = [(m.start(), m.end() - (m.end() < len(text))) for m in regex.finditer(rf"\p{{White_Space}}{{{long_space + 1},}}", text)]
    for space, after in [*spaces, (len(text), len(text))]:
        while space - start > chunk_chars and (cut := SAFE_CUT.search(text, start + chunk_chars, space)):
            yield text[start : cut.start()], False
            start = cut.start()
        yield text[start:space], False
        if after > space:
            yield text[space:after], True
        start = after


@dataclass(frozen=True)
class Tokenizer:
    ranks: dict[bytes, int]
    pattern: str = PATTERN
    chunk_chars: int = CHUNK_CHARS

    @classmethod
    def load(cls, path: str, **options) -> "Tokenizer":
        """Read a rank file: a token in base64 and its rank on each line."""
        with open(path, "rb") as file:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}, **options)

    def encoding(self, pattern: str = ""):
        import tiktoken

        return tiktoken.Encoding("ranks", pat_str=pattern or self.pattern, mergeable_ranks=self.ranks, special_tokens={})

    def encoder(self) -> Callable[[str], bytes]:
        """The function from a text to its ids."""
        encodings = Memo(lambda is_match: self.encoding("(?s:.+)" if is_match else self.pattern))

        def encode(text: str) -> bytes:
            found = (encodings[is_match].encode_ordinary(part) for part, is_match in parts(text, self.chunk_chars))
            return b"".join(np.array(ids, "<u4").tobytes() for ids in found)

        return encode


def encode(text: Column, tokenizer: Tokenizer) -> Column:
    """The token ids of a text column."""

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode_text = tokenizer.encoder()
        for batch in slices(batches):
            yield pd.Series([None if t is None else encode_text(t) for t in batch], dtype=object)

    return ids(text)


def decode(ids: Column, tokenizer: Tokenizer) -> Column:
    """The bytes that a column of token ids stands for."""

    @F.pandas_udf("binary")
    def joined(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        token = {rank: piece for piece, rank in tokenizer.ranks.items()}.__getitem__
        for batch in slices(batches):
            yield pd.Series([None if i is None else b"".join(map(token, np.frombuffer(i, "<u4").tolist())) for i in batch], dtype=object)

    return joined(ids)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to; a null text counts as empty."""
    tokenizer = Tokenizer.load(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    docs = read_documents(spark, data_dir).select("doc_id", encode(F.coalesce("text", F.lit("")), tokenizer).alias("ids"))
    return docs.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), tokenizer), 256).alias("decoded_sha256"),
    )
