"""Removal of lines that many documents share, kept up to date as documents come and go.

The exact table counts, for every line key, the documents that hold it. Keys that reach the
threshold are also in cuckoo filters, one for each shard of the key space. A filter takes
insertions and deletions, so adding documents and removing them again restores both. The
filters are what rewriting looks lines up in; the few rare keys that a filter confuses with a
common one are found by running the count table through the filters, so the answer is exact.

A line's key is the line without ASCII white space at its ends and with A-Z lower-cased, held
as a 128-bit hash. Keys shorter than ``MIN_KEY_CHARS`` are never dropped. Every row counts as a
document. A null or empty text is one empty line, which stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strand.llm.common import read_documents
from strand.workspace import cut_lineage

MIN_KEY_CHARS = 1
SPACE = b" \t\n\x0b\x0c\r"
SLOTS = 4
KEYS_PER_SHARD = 200_000
# Filters up to this size are sent to every executor; beyond it, lines are joined by key.
MAX_FILTER_BYTES = 64 << 20
COUNTS = "k1 long, k2 long, n_docs long"


def line_keys(lines: list[bytes]) -> np.ndarray:
    """Two 64-bit halves for each line's key; (0, 0) for keys that are too short."""
    keys = [line.strip(SPACE).lower() for line in lines]
    digests = b"".join(
        xxhash.xxh3_128_digest(k) if len(k.decode("utf-8", "replace")) >= MIN_KEY_CHARS else bytes(16) for k in keys
    )
    return np.frombuffer(digests, dtype=np.int64).reshape(-1, 2)


def split_lines(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").split(b"\n")


class ShardedFilter:
    """Cuckoo filters of equal size, ``slots[shard, bucket, slot]``, holding 32-bit fingerprints."""

    def __init__(self, slots: np.ndarray):
        self.slots, self.buckets = slots, slots.shape[1]

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        k1, k2 = keys[:, 0].view(np.uint64), keys[:, 1].view(np.uint64)
        mark = np.maximum(k2 >> np.uint64(32), 1).astype(np.uint32)
        first = (k2 & np.uint64(0xFFFFFFFF)).astype(np.int64) % self.buckets
        return (k1 % np.uint64(len(self.slots))).astype(np.int64), mark, first, first ^ self.jump(mark)

    def jump(self, mark):
        return (np.asarray(mark, dtype=np.uint64) * np.uint64(0x9E3779B1) >> np.uint64(7)).astype(np.int64) % self.buckets

    def contains(self, keys: np.ndarray) -> np.ndarray:
        shard, mark, a, b = self.places(np.ascontiguousarray(keys))
        return ((self.slots[shard, a] == mark[:, None]) | (self.slots[shard, b] == mark[:, None])).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """False if a key found no place; the filter must then be built anew, larger."""
        rng = np.random.default_rng(0)
        for s, mark, a, b in zip(*self.places(np.ascontiguousarray(keys))):
            for bucket in (a, b):
                if len(free := np.flatnonzero(self.slots[s, bucket] == 0)):
                    self.slots[s, bucket, free[0]] = mark
                    break
            else:
                for _ in range(500):
                    slot = rng.integers(SLOTS)
                    mark, self.slots[s, bucket, slot] = self.slots[s, bucket, slot], mark
                    bucket = bucket ^ int(self.jump(mark))
                    if len(free := np.flatnonzero(self.slots[s, bucket] == 0)):
                        self.slots[s, bucket, free[0]] = mark
                        break
                else:
                    return False
        return True

    def delete(self, keys: np.ndarray) -> None:
        for s, mark, a, b in zip(*self.places(np.ascontiguousarray(keys))):
            for bucket in (a, b):
                if len(held := np.flatnonzero(self.slots[s, bucket] == mark)):
                    self.slots[s, bucket, held[0]] = 0
                    break


@dataclass(frozen=True)
class LineIndex:
    """``counts``: k1, k2, n_docs of every key; ``filters``: shard, slots of the common keys."""

    counts: DataFrame
    filters: DataFrame
    shards: int
    buckets: int
    min_docs: int

    @property
    def filter_bytes(self) -> int:
        return self.shards * self.buckets * SLOTS * 4

    def common(self) -> DataFrame:
        return self.counts.filter(F.col("n_docs") >= self.min_docs).select("k1", "k2")


def count_lines(texts: DataFrame) -> DataFrame:
    """For each key, the documents that hold it, from the single text column of ``texts``."""

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            own = [np.unique(line_keys(split_lines(t)), axis=0) for t in part.iloc[:, 0]]
            keys, n = np.unique(np.concatenate(own), axis=0, return_counts=True) if own else (np.empty((0, 2), int), [])
            yield pd.DataFrame({"k1": keys[:, 0], "k2": keys[:, 1], "n_docs": n})

    return texts.mapInPandas(count, COUNTS).filter("k1 != 0 or k2 != 0").groupBy("k1", "k2").agg(F.sum("n_docs").alias("n_docs"))


def build_index(counts: DataFrame, min_docs: int) -> LineIndex:
    """An index over a table of counts; its filters have room for half as many common keys again."""
    common = counts.filter(F.col("n_docs") >= min_docs)
    n = common.count()
    shards = -(-n // KEYS_PER_SHARD) or 1
    buckets = 1 << max(4, int(np.ceil(np.log2(1.5 * (n / shards + 4 * np.sqrt(n / shards) + 1) / SLOTS / 0.9))))
    index = LineIndex(counts, counts.sparkSession.createDataFrame([], "shard int, slots binary"), shards, buckets, min_docs)
    return replace(index, filters=cut_lineage(changed_filters(index, common.select("k1", "k2", F.lit(1).alias("change")))))


def changed_filters(index: LineIndex, changes: DataFrame) -> DataFrame:
    """The filters after inserting (change 1) and deleting (change -1) keys; null slots where one overflowed."""
    shards, buckets = index.shards, index.buckets

    def change(old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        shard = int((old if len(old) else new)["shard"].iloc[0])
        slots = np.frombuffer(old["slots"].iloc[0], np.uint32) if len(old) else np.zeros(buckets * SLOTS, np.uint32)
        one = ShardedFilter(slots.copy().reshape(1, buckets, SLOTS))
        keys, sign = new[["k1", "k2"]].to_numpy(np.int64), new["change"].to_numpy()
        one.delete(keys[sign < 0])
        fits = one.insert(keys[sign > 0])
        return pd.DataFrame({"shard": [shard], "slots": [one.slots.tobytes() if fits else None]})

    # The remainder of the unsigned key, as the filters take it.
    high, low = F.shiftrightunsigned("k1", 32), F.col("k1").bitwiseAND(F.lit(0xFFFFFFFF))
    shard = ((high % shards) * (2**32 % shards) + low % shards) % shards
    keyed = changes.withColumn("shard", shard.cast("int"))
    return index.filters.groupBy("shard").cogroup(keyed.groupBy("shard")).applyInPandas(change, "shard int, slots binary")


def update_index(index: LineIndex, added: DataFrame | None = None, removed: DataFrame | None = None) -> LineIndex:
    """The index after adding and removing documents, each given as a table of one text column.

    Only keys that cross the threshold change the filters. Removing exactly what was added
    gives back the counts and the set of common keys.
    """
    deltas = [count_lines(added)] if added is not None else []
    if removed is not None:
        deltas.append(count_lines(removed).withColumn("n_docs", -F.col("n_docs")))
    old = index.counts.select("k1", "k2", "n_docs", F.col("n_docs").alias("before"))
    both = old
    for delta in deltas:
        both = both.unionByName(delta.withColumn("before", F.lit(0).cast("long")))
    merged = cut_lineage(both.groupBy("k1", "k2").agg(F.sum("n_docs").alias("n_docs"), F.sum("before").alias("before")))
    was, is_now = F.col("before") >= index.min_docs, F.col("n_docs") >= index.min_docs
    crossed = merged.filter(was != is_now).select("k1", "k2", F.when(is_now, 1).otherwise(-1).alias("change"))
    counts = merged.filter("n_docs > 0").select("k1", "k2", "n_docs")
    filters = cut_lineage(changed_filters(index, crossed))
    if filters.filter("slots is null").count():
        return build_index(counts, index.min_docs)
    return replace(index, counts=counts, filters=filters)


def rewrite(lines: list[bytes], drop: np.ndarray) -> tuple[str, int, int]:
    kept = lines if not drop.any() else [line for line, gone in zip(lines, drop) if not gone]
    return b"\n".join(kept).decode("utf-8"), len(lines), int(drop.sum())


REWRITTEN = "text string, n_lines long, n_dropped long"


def drop_common_lines(docs: DataFrame, index: LineIndex, text_col: str = "text", into: str = "kept",
                      max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """``docs`` with a column ``into``: struct(text, n_lines, n_dropped) without the common lines.

    The documents must be part of the index. With filters of up to ``max_filter_bytes`` this
    is one pass without a shuffle.
    """
    if index.filter_bytes > max_filter_bytes:
        return _drop_by_join(docs, index, text_col, into)
    slots = np.zeros((index.shards, index.buckets, SLOTS), np.uint32)
    for row in index.filters.toLocalIterator():
        slots[row["shard"]] = np.frombuffer(row["slots"], np.uint32).reshape(index.buckets, SLOTS)
    sent = docs.sparkSession.sparkContext.broadcast(slots)

    def confused(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                yield part[ShardedFilter(sent.value).contains(part.to_numpy(np.int64))]

    rare = index.counts.filter(F.col("n_docs") < index.min_docs).select("k1", "k2").mapInPandas(confused, "k1 long, k2 long")
    # With 32-bit fingerprints, about one rare key in 500 million is confused.
    exceptions = {(r["k1"], r["k2"]) for r in rare.collect()}

    @F.pandas_udf(REWRITTEN)
    def kept(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = ShardedFilter(sent.value)
        for batch in batches:
            rows = []
            for t in batch:
                lines = split_lines(t)
                keys = line_keys(lines)
                drop = known.contains(keys) & keys.any(axis=1)
                if exceptions and drop.any():
                    drop &= np.array([tuple(k) not in exceptions for k in keys.tolist()])
                rows.append(rewrite(lines, drop))
            yield pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    return docs.withColumn(into, kept(F.col(text_col)))


def _drop_by_join(docs: DataFrame, index: LineIndex, text_col: str, into: str) -> DataFrame:
    """The same without any table in memory: distinct texts' lines joined to the common keys."""

    def lines_of(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for t in part.iloc[:, 0].drop_duplicates():
                keys = np.unique(line_keys(split_lines(t)), axis=0)
                yield pd.DataFrame({"t": text_digest(t), "k1": keys[:, 0], "k2": keys[:, 1]})

    @F.pandas_udf("binary")
    def digest(texts: pd.Series) -> pd.Series:
        return texts.map(text_digest, na_action=None)

    @F.pandas_udf(REWRITTEN)
    def kept(texts: pd.Series, common: pd.Series) -> pd.DataFrame:
        rows = []
        for t, found in zip(texts, common):
            gone = set() if found is None else {(k["k1"], k["k2"]) for k in found}
            lines = split_lines(t)
            rows.append(rewrite(lines, np.array([tuple(k) in gone for k in line_keys(lines).tolist()])))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    lines = docs.select(text_col).mapInPandas(lines_of, "t binary, k1 long, k2 long")
    found = lines.join(index.common(), ["k1", "k2"], "left_semi").groupBy("t").agg(F.collect_set(F.struct("k1", "k2")).alias("common"))
    own = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("own_text")).withColumn("t", digest("own_text"))
    joined = own.join(found, "t", "left").select("row", kept("own_text", "common").alias("kept"))
    return joined.select("row.*", F.col("kept").alias(into))


def text_digest(text: str | None) -> bytes:
    return xxhash.xxh3_128_digest((text or "").encode("utf-8", "replace"))


def dedup_lines(docs: DataFrame, min_docs: int = 10, into: str = "kept") -> DataFrame:
    """Index ``docs`` and drop from each the lines found in ``min_docs`` documents or more."""
    return drop_common_lines(docs, build_index(cut_lineage(count_lines(docs.select("text"))), min_docs), into=into)


def dedup_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, those dropped as common to 10 documents, and a digest of the rest."""
    kept = dedup_lines(read_documents(spark, data_dir).select("doc_id", "text"))
    return kept.select("doc_id", "kept.n_lines", "kept.n_dropped", F.sha2("kept.text", 256).alias("kept_sha256"))
