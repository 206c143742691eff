"""Token ids packed into rows of one length, as binary matrices for training.

Texts longer than a row are split into pieces, none of whose tokens is lost. Pieces are placed
by best-fit-decreasing: the longest first, each into the row with the least room that still
holds it. A segment tree over the possible amounts of room finds that row.

Each task packs what it reads, in pools of about ``pool_tokens`` tokens, so nothing is shuffled
and memory does not grow with the input. Only a pool's last rows may stay partly empty.

Null texts and texts without tokens take no place. Repeated documents are packed repeatedly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from strand.llm.common import read_documents
from strand.llm.pieces import default_model, word_encoder

ROW_TOKENS = 4096
POOL_TOKENS = 4_000_000
# Characters encoded at a time; a longer text is encoded on its own.
ENCODE_CHARS = 8_000_000
# ids and positions: little-endian unsigned numbers, one for each place in the row. ids have as many
# bytes as asked for, positions 2, or 4 in rows of more than 65,536 tokens.
PACKED = ("ids binary, positions binary, cumulative_lengths array<int>, "
          "segments array<struct<doc_id: {id_type}, first_token: int>>, n_tokens int")


class Room:
    """Rows by the room left in them. ``tree[1]`` is the root; leaves count the rows with each amount."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self._count(room, 1)

    def take(self, at_least: int) -> tuple[int, int] | None:
        """Remove and return a row with the least room of ``at_least`` or more, and that room."""
        node = at_least + self.size
        if not self.tree[node]:
            while node > 1 and (node & 1 or not self.tree[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node + (not self.tree[2 * node])
        room = node - self.size
        self._count(room, -1)
        return self.rows[room].pop(), room

    def _count(self, room: int, change: int) -> None:
        node = room + self.size
        while node:
            self.tree[node] += change
            node >>= 1


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Rows of positions in ``lengths``, by best-fit-decreasing; ties keep their order."""
    room, rows = Room(capacity), []
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        row, left = room.take(length) or (len(rows), capacity)
        if row == len(rows):
            rows.append([])
        rows[row].append(i)
        room.put(row, left - length)
    return rows


def unsigned(n_bytes: int) -> np.dtype:
    return np.dtype(f"<u{n_bytes}")


def pack_pool(ids: list, tokens: list[np.ndarray], capacity: int, pad: int, id_bytes: int = 2) -> pd.DataFrame:
    parts = [(i, start) for i, t in enumerate(tokens) for start in range(0, len(t), capacity)]
    lengths = np.array([min(capacity, len(tokens[i]) - start) for i, start in parts], np.int64)
    out = []
    for row in best_fit(lengths, capacity):
        matrix, positions = np.full(capacity, pad, unsigned(id_bytes)), np.zeros(capacity, unsigned(2 if capacity <= 65_536 else 4))
        ends = np.append(0, np.cumsum(lengths[row]))
        for part, a, b in zip(row, ends, ends[1:]):
            i, start = parts[part]
            matrix[a:b], positions[a:b] = tokens[i][start : start + b - a], np.arange(b - a)
        segments = [{"doc_id": ids[parts[p][0]], "first_token": parts[p][1]} for p in row]
        out.append((matrix.tobytes(), positions.tobytes(), ends.astype(np.int32), segments, int(ends[-1])))
    return pd.DataFrame(out, columns=["ids", "positions", "cumulative_lengths", "segments", "n_tokens"])


def text_groups(parts: Iterator[pd.DataFrame], chars: int = ENCODE_CHARS) -> Iterator[tuple[list, list[str]]]:
    """(ids, texts) of about so many characters; null and empty texts are left out."""
    for part in parts:
        part = part[part.iloc[:, 1].str.len() > 0]
        group = part.iloc[:, 1].str.len().cumsum() // chars
        for _, rows in part.groupby(group.to_numpy()):
            yield rows.iloc[:, 0].tolist(), rows.iloc[:, 1].tolist()


def pack(docs: DataFrame, make_encoder: Callable[[], Callable[[list[str]], list[np.ndarray]]], id_col: str = "doc_id", text_col: str = "text",
         row_tokens: int = ROW_TOKENS, pad: int = 0, pool_tokens: int = POOL_TOKENS, id_bytes: int = 2) -> DataFrame:
    """Packed rows of the texts' token ids, encoded where they are packed. Vocabularies of more than
    65,536 tokens need 4 ``id_bytes``.

    ``make_encoder`` is called once in each task and returns the function from texts to their ids.
    ``positions`` restart at 0 with every segment; ``cumulative_lengths`` has each segment's
    start and the last one's end; ``segments`` says where each came from.
    """

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, ids, tokens, held = make_encoder(), [], [], 0
        for names, texts in text_groups(parts):
            for i, own in zip(names, encode(texts)):
                if len(own):
                    if own.max() >= 256**id_bytes:
                        raise ValueError(f"token id {own.max()} does not fit {id_bytes} bytes")
                    ids.append(i)
                    tokens.append(own.astype(unsigned(id_bytes)))
                    held += len(own)
                if held >= pool_tokens:
                    yield pack_pool(ids, tokens, row_tokens, pad, id_bytes)
                    ids, tokens, held = [], [], 0
        if ids:
            yield pack_pool(ids, tokens, row_tokens, pad, id_bytes)

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInPandas(run, PACKED.format(id_type=id_type))


def unpack(packed: DataFrame, id_bytes: int = 2) -> DataFrame:
    """(doc_id, first_token, ids) of every segment: the pieces of the documents' token ids."""

    @F.pandas_udf("array<array<int>>")
    def cut(ids: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([np.split(np.frombuffer(row, unsigned(id_bytes)).astype(np.int32), e[1:])[:-1] for row, e in zip(ids, ends)])

    pairs = F.arrays_zip("segments", cut("ids", "cumulative_lengths").alias("ids"))
    return packed.select(F.explode(pairs).alias("s")).select("s.segments.doc_id", "s.segments.first_token", "s.ids")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' SentencePiece ids in rows of ``ROW_TOKENS``."""
    with open(default_model(), "rb") as file:
        model = file.read()

    return pack(read_documents(spark, data_dir), lambda: word_encoder(SentencePieceProcessor(model_proto=model)))
