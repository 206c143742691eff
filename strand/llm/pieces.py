"""SentencePiece encoding and decoding with a BPE model, giant documents in parallel chunks.

The ids are those of the model's own library, also for texts of more than ``chunk_chars``
characters, which different tasks encode in chunks. A piece may reach over a cut, so a chunk is
described by a matrix between boundary states: a state is the piece that ends at or reaches over
the cut. An entry is 0 if the encoding of the text from the first state's piece to the last
one's begins and ends with those pieces, and ``NEVER`` otherwise. Neighbouring pieces that the
model would give for their joined text fit together in any text, so exactly one way through all
chunks has no ``NEVER``, the model's encoding. Matrices combine associatively (max-plus
products). Their product tree fixes the state at each cut, and then each chunk is encoded on its own.

Characters outside the vocabulary become their UTF-8 bytes, so decoding gives back every text,
except that the model takes the character U+2581 for a space.

Null texts give null, empty texts an empty array.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from strand.llm.common import Memo, read_documents, slices
from strand.workspace import cut_lineage

CHUNK_CHARS = 32_768
MODEL = "piece_bpe_32k.model"
SPACE = "\u2581"  # what stands for a space inside pieces
EDGE = re.compile(r"(?<=[^ ]) ")
NEVER = -1


@dataclass(frozen=True)
class Vocabulary:
    """``model``: the model file; ``pieces``: ids by text, spaces as spaces; ``texts``: bytes of each id."""

    model: bytes
    pieces: dict[str, int]
    texts: list[bytes]
    byte_ids: list[int]
    longest: int
    apart: bool

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        with open(path, "rb") as file:
            proto = file.read()
        model = SentencePieceProcessor(model_proto=proto)
        pieces, texts, byte_ids = {}, [], [model.unk_id()] * 256
        for i in range(model.get_piece_size()):
            if model.is_byte(i):
                value = int(model.id_to_piece(i)[3:-1], 16)
                byte_ids[value] = i
                texts.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                texts.append(b"")
            else:
                piece = model.id_to_piece(i).replace(SPACE, " ")
                pieces[piece] = i
                texts.append(piece.encode())
        if model.unk_id() in byte_ids:
            raise ValueError(f"{path} has no pieces for single bytes, so texts could not be restored")
        if any("\n" in piece for piece in pieces):
            raise ValueError(f"{path} has pieces with line breaks, which this encoder uses as an edge")
        # Whether spaces only begin pieces, so that none reaches from a word to the next space.
        apart = all(" " not in p.lstrip(" ") for p in pieces)
        return cls(proto, pieces, texts, byte_ids, max(map(len, pieces)), apart)


def word_encoder(tokenizer: SentencePieceProcessor) -> Callable[[list[str]], list[np.ndarray]]:
    """Encodes texts as ``tokenizer`` does, but each distinct word of a call once.

    Pieces do not reach from one word into the next where one space parts them. Texts with other
    spaces, and all texts where the model has such pieces, go to the tokenizer whole.
    """
    space = "\u2581"
    pieces = map(tokenizer.id_to_piece, range(tokenizer.get_piece_size()))
    apart = not any(space in p.lstrip(space) for p in pieces) and tokenizer.encode("a a") == 2 * tokenizer.encode("a")
    ids = lambda text: np.array(tokenizer.encode(text), np.int32)

    def plain(text: str) -> bool:
        return apart and "  " not in text and space not in text and text.strip(" ") == text != ""

    def encode(texts: list[str]) -> list[np.ndarray]:
        lists = pc.split_pattern(pa.array([t for t in texts if plain(t)], pa.large_string()), " ")
        words = lists.flatten().dictionary_encode()
        if not len(words):
            return [ids(t) for t in texts]
        own = tokenizer.encode(words.dictionary.to_pylist(), num_threads=1)
        sizes, at = np.fromiter(map(len, own), np.int64, len(own)), words.indices.to_numpy()
        starts, taken = np.cumsum(sizes) - sizes, sizes[at]
        ends = np.append(0, np.cumsum(taken))
        flat = np.fromiter(chain.from_iterable(own), np.int32, sizes.sum())
        tokens = flat[np.repeat(starts[at] - ends[:-1], taken) + np.arange(ends[-1])]
        done = iter(np.split(tokens, ends[lists.offsets.to_numpy()[1:-1]]))
        return [next(done) if plain(t) else ids(t) for t in texts]

    return encode


class ChunkEncoder:
    """Encodes parts of a text, given as their characters with up to ``longest`` more on both sides."""

    def __init__(self, vocabulary: Vocabulary):
        self.v, self.model = vocabulary, SentencePieceProcessor(model_proto=vocabulary.model)
        self.alone = Memo(lambda piece: self.ids(piece) == self.own(piece))

    def ids(self, part: str) -> list[int]:
        """The ids of a part as if inside a text: the line break keeps off the space put before texts."""
        return self.model.encode("\n" + part)[2:]

    def own(self, piece: str) -> list[int]:
        return [self.v.pieces[piece]] if piece in self.v.pieces else [self.v.byte_ids[b] for b in piece.encode()]

    def states(self, chunk: str, cut: int) -> list[tuple[int, int]]:
        """Where the pieces start and end that may end at or reach over the cut."""
        spans = [(a, b) for a in range(max(0, cut - self.v.longest), cut) for b in range(cut, min(len(chunk), a + self.v.longest) + 1)]
        return [(a, b) for a, b in spans if (chunk[a:b] in self.v.pieces or b - a == 1) and self.alone[chunk[a:b]]]

    def ends(self, chunk: str, start: int, cut: int) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
        """The states at both cuts; where the text begins or ends, there is one."""
        return self.states(chunk, start) if start else [(0, 0)], self.states(chunk, cut) if cut < len(chunk) else [(cut, cut)]

    def transfer(self, chunk: str, start: int, cut: int) -> np.ndarray:
        """``matrix[i, j]``: 0 if the text between the cuts leads from state i to state j."""
        before, after = self.ends(chunk, start, cut)

        def leads(a: tuple[int, int] | None, b: tuple[int, int] | None, part: str) -> bool:
            ids = self.ids(part)
            first, last = self.own(chunk[slice(*a)]) if a else [], self.own(chunk[slice(*b)]) if b else []
            return ids[: len(first)] == first and ids[len(ids) - len(last) :] == last

        # Edges that no piece crosses: what happens before the first and after the last is independent.
        edges = [m.start() for m in EDGE.finditer(chunk, start + self.v.longest, cut)] if self.v.apart else []
        if edges:
            into = np.array([leads(a, None, chunk[a[0] : edges[0]]) for a in before])
            out = np.array([leads(None, b, chunk[edges[-1] : b[1]]) for b in after])
            found = into[:, None] & out
        else:
            found = np.array([[leads(a, b, chunk[a[0] : b[1]]) for b in after] for a in before])
        return np.where(found, 0, NEVER).astype(np.int8)

    def encode(self, chunk: str, start: int, cut: int, into: int, out: int) -> np.ndarray:
        """The pieces after that of state ``into``, up to that of state ``out``."""
        before, after = self.ends(chunk, start, cut)
        (a, b), (_, end) = before[into], after[out]
        return np.array(self.ids(chunk[a:end])[len(self.own(chunk[a:b])) :], np.int32)


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The max-plus product of two transfer matrices."""
    return np.maximum((a[:, :, None] + b[None]).max(axis=1), NEVER).astype(np.int8)


def way_through(matrices: list[np.ndarray]) -> list[int]:
    """The state at each cut on the best way through all chunks."""
    levels = [matrices]
    while len(levels[-1]) > 1:
        row = levels[-1]
        levels.append([combine(*row[i : i + 2]) if i + 1 < len(row) else row[i] for i in range(0, len(row), 2)])
    known = [0, 0]
    for row in reversed(levels[:-1]):
        finer = [known[0]]
        for i, (a, b) in enumerate(zip(known, known[1:])):
            if 2 * i + 1 < len(row):
                finer.append(int(np.argmax(row[2 * i][a] + row[2 * i + 1][:, b])))
            finer.append(b)
        known = finer
    return known


def encode_short(text: Column, vocabulary: Vocabulary) -> Column:
    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ids = word_encoder(SentencePieceProcessor(model_proto=vocabulary.model))
        for batch in slices(batches):
            found = iter(ids([t for t in batch if t is not None]))
            yield pd.Series([None if t is None else next(found) for t in batch], dtype=object)

    return encode(text)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text of a column of id arrays."""

    @F.pandas_udf("string")
    def join(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        text_of = vocabulary.texts.__getitem__
        for batch in slices(batches):
            yield pd.Series([None if i is None else b"".join(map(text_of, i.tolist())).decode("utf-8", "replace")[1:] for i in batch], dtype=object)

    return join(ids)


def encode_long(docs: DataFrame, text_col: str, into: str, vocabulary: Vocabulary, chunk_chars: int) -> DataFrame:
    """``docs`` with ids, every text cut into chunks that are encoded by different tasks."""
    if chunk_chars <= vocabulary.longest:
        raise ValueError(f"chunks must be longer than the longest piece, {vocabulary.longest} characters")
    text = F.concat(F.lit(" "), F.translate(text_col, SPACE, " "))
    # The rows are numbered once and stored, so that a lost executor cannot number them anew.
    rows = cut_lineage(docs.select(F.struct("*").alias("row"), text.alias("text")).withColumn("n", F.monotonically_increasing_id()))

    def one(at: Column) -> Column:
        before = F.least(at, F.lit(vocabulary.longest))
        length = F.least(F.lit(chunk_chars), F.length("text") - at)
        chunk = F.substring("text", at - before + 1, before + length + vocabulary.longest)
        return F.struct(at.alias("at"), chunk.alias("chunk"), before.alias("start"), (before + length).alias("cut"))

    chunks = rows.select("n", F.inline(F.transform(F.sequence(F.lit(0), F.length("text") - 1, F.lit(chunk_chars)), one)))

    @F.pandas_udf("struct<states: int, entries: binary>")
    def transfer(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        encoder = ChunkEncoder(vocabulary)
        for columns in batches:
            matrices = [encoder.transfer(*x) for x in zip(*columns)]
            yield pd.DataFrame({"states": [len(m) for m in matrices], "entries": [m.tobytes() for m in matrices]})

    @F.pandas_udf("array<int>")
    def on_best_way(matrices: pd.Series) -> pd.Series:
        read = lambda m: np.frombuffer(m["entries"], np.int8).reshape(m["states"], -1)
        return matrices.map(lambda ms: way_through([read(m["matrix"]) for m in ms]))

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        encoder = ChunkEncoder(vocabulary)
        for columns in batches:
            yield pd.Series([encoder.encode(*x) for x in zip(*columns)], dtype=object)

    matrices = chunks.select("n", "at", transfer("chunk", "start", "cut").alias("matrix"))
    ways = matrices.groupBy("n").agg(F.array_sort(F.collect_list(F.struct("at", "matrix"))).alias("m")).select("n", on_best_way("m").alias("way"))
    k = (F.col("at") / chunk_chars).cast("int")
    ids = chunks.join(ways, "n").select("n", "at", encode("chunk", "start", "cut", F.get("way", k), F.get("way", k + 1)).alias("ids"))
    whole = ids.groupBy("n").agg(F.array_sort(F.collect_list(F.struct("at", "ids"))).alias("parts"))
    joined = rows.select("n", "row").join(whole, "n").select("row", F.flatten("parts.ids").alias("ids"))
    return joined.select("row.*", F.col("ids").alias(into))


def encode(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", into: str = "ids", chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``docs`` with the piece ids of ``text_col`` in the column ``into``."""
    long = F.coalesce(F.length(text_col) > chunk_chars, F.lit(False))
    plain = [c for c in docs.columns if c != into]
    docs = docs.select(*plain)
    short = docs.filter(~long).withColumn(into, encode_short(F.col(text_col), vocabulary))
    return short.unionByName(encode_long(docs.filter(long), text_col, into, vocabulary, chunk_chars))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's piece ids, and whether decoding them gives back its text."""
    vocabulary = Vocabulary.load(default_model())
    found = encode(read_documents(spark, data_dir).select("doc_id", "text"), vocabulary)
    restored = decode(F.col("ids"), vocabulary).eqNullSafe(F.col("text"))
    return found.select("doc_id", F.size("ids").alias("n_pieces"), "ids", restored.alias("restored"))
