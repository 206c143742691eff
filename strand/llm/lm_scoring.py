"""Stupid-backoff language-model scores of documents, under counts from the rest of the corpus.

A word after its context scores ``c(context word) / c(context)`` where the corpus has that n-gram, and
``BACKOFF`` times its score after the context without its first word where it has not. Without
context it scores ``c(word) / N``; a word found nowhere else counts as seen ``BACKOFF`` times. A document's own
n-grams are left out of all counts, so its score says how well the other documents predict it.
The score is the mean logarithm over its words. ``order`` is the length of the longest n-grams.

Counts are looked up relationally. The count table is partitioned by hash. Documents are read in
pools; each pool asks every partition once for the different n-grams that it has there, and
gets their counts back in the same order. Between its questions and their answers a pool is kept as
compressed text. Tasks count what they read before anything is shuffled and send n-grams
as compressed arrays. N-grams with more than ``FREQUENT`` of all words' occurrences, fewer than
``order / FREQUENT`` by that definition, are known to all tasks, and n-grams that occur once have no row.

Words are runs of characters other than ASCII white space, with A-Z lower-cased. N-grams are known by
their partition and 48 bits of a hash, the last of which is set for all but single words. Partitions
keep their size as the corpus grows, and so does the chance that two n-grams share a count, about one in
500 million. Null texts and texts without words
have no score. Repeated rows all count, also for each other, and score alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strand.llm.common import Memo, read_documents
from strand.workspace import new_run_dir

ORDER = 2
BACKOFF = 0.4
FREQUENT = 2e-5
# Words counted at a time in one task, and words looked up at a time, which takes twice the memory for each.
POOL_WORDS = 1_000_000
LOOKUP_WORDS = 500_000
PARTITION_CHARS = 20_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hash(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) & ~1


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    key = (first ^ first >> np.uint64(31)) * MIX + second
    key = (key ^ key >> np.uint64(32)) * MIX
    return key ^ key >> np.uint64(29) | np.uint64(1)


def squeeze(values: np.ndarray) -> bytes:
    """Compressed with all first bytes first, as many of those are alike."""
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T))


def expand(data: bytes, kind: type) -> np.ndarray:
    turned = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(turned.reshape(np.dtype(kind).itemsize, -1).T).view(kind).reshape(-1)


def word_numbers(texts: list[str], hashes: Memo) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all texts' words in a row, and the number of words of each text."""
    words = [np.fromiter(map(hashes.__getitem__, t.encode("utf-8", "replace").lower().split()), np.uint64) for t in texts]
    return np.concatenate(words), np.array([len(w) for w in words], np.int64)


def ngrams(words: np.ndarray, lengths: np.ndarray, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n-grams of one word to ``order`` words, where they end and their hashes."""
    place = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    keys = words
    for n in range(1, order + 1):
        if n > 1:
            keys = np.append(np.uint64(0), pair_hash(keys[:-1], words[1:])) if len(words) else words
        ends = np.flatnonzero(place >= n - 1)
        yield ends, keys[ends]


def partition_of(keys: np.ndarray, partitions: int) -> np.ndarray:
    return ((keys * MIX) >> np.uint64(33)).astype(np.int64) % partitions


def short(keys: np.ndarray) -> np.ndarray:
    """What tells n-grams of one partition apart; in the order of ``keys``, but for a few."""
    return keys >> np.uint64(16) & ~np.uint64(1) | keys & np.uint64(1)


def squeeze_sorted(keys: np.ndarray) -> bytes:
    return squeeze(np.diff(keys, prepend=np.uint64(0)))


def expand_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(expand(data, np.uint64), dtype=np.uint64)


def pools(parts: Iterator[pd.DataFrame], words: int) -> Iterator[tuple[np.ndarray, list[str]]]:
    """(keys, texts) of about so many words at a time."""
    keys, texts, chars = [], [], 0
    for part in parts:
        for key, text in zip(part["doc"], part["text"]):
            if text:
                keys.append(key)
                texts.append(text)
                chars += len(text)
            if chars > 6 * words:
                yield np.array(keys, np.int64), texts
                keys, texts, chars = [], [], 0
    if texts:
        yield np.array(keys, np.int64), texts


def count_ngrams(texts: DataFrame, partitions: int, order: int) -> DataFrame:
    """(p, key, n) of every word and of the longer n-grams that occur more than once; all others occur once."""

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = Memo(word_hash)
        for _, pool in pools(parts, POOL_WORDS):
            found = ngrams(*word_numbers(pool, hashes), order)
            keys, n = np.unique(np.concatenate([keys for _, keys in found]), return_counts=True)
            where = partition_of(keys, partitions)
            by_partition = np.argsort(where, kind="stable")
            ends = np.searchsorted(where[by_partition], np.arange(partitions + 1))
            keys, n = keys[by_partition], n[by_partition].astype(np.uint32)
            rows = [(p, squeeze_sorted(short(keys[a:b])), squeeze(n[a:b])) for p, (a, b) in enumerate(zip(ends, ends[1:])) if b > a]
            yield pd.DataFrame(rows, columns=["p", "keys", "n"])

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        keys, at = np.unique(np.concatenate([expand_sorted(k) for k in rows["keys"]]), return_inverse=True)
        n = np.bincount(at, np.concatenate([expand(k, np.uint32) for k in rows["n"]]), len(keys)).astype(np.int64)
        kept = (keys & np.uint64(1) == 0) | (n > 1)
        return pd.DataFrame({"p": rows["p"].iloc[0], "key": keys[kept].view(np.int64), "n": n[kept]})

    return texts.mapInPandas(count, "p int, keys binary, n binary").groupBy("p").applyInPandas(add_up, "p int, key long, n long")


def look_up(keys: np.ndarray, known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The value of each key; 0 for those that are not known."""
    if not len(known):
        return np.zeros(len(keys), np.int64)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, values[at], 0)


def log_scores(words: np.ndarray, lengths: np.ndarray, order: int, n_total: int, count_of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of its words' log scores for each text. ``count_of`` gives the corpus's counts of sorted n-grams."""
    doc = np.repeat(np.arange(len(lengths)), lengths)
    others = np.maximum(n_total - lengths, 1)[doc]
    score, before = np.zeros(len(words)), None
    grams = list(ngrams(words, lengths, order))
    keys, at = np.unique(np.concatenate([keys for _, keys in grams]), return_inverse=True)
    counts = count_of(keys)
    for n, (ends, own) in enumerate(grams, 1):
        at_n, at = at[: len(own)], at[len(own) :]
        _, same, in_doc = np.unique(doc[ends] * len(keys) + at_n, return_inverse=True, return_counts=True)
        left = np.zeros(len(words))
        left[ends] = counts[at_n] - in_doc[same]
        if n == 1:
            score = np.log(np.maximum(left, BACKOFF)) - np.log(others)
        else:
            # A context is seen as often at least; where it is not, two n-grams shared a count.
            seen = ends[(left[ends] > 0) & (before[ends - 1] > 0)]
            score[ends] += np.log(BACKOFF)
            score[seen] = np.log(left[seen]) - np.log(before[seen - 1])
        before = left
    return np.bincount(doc, score, len(lengths))


def score(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER) -> DataFrame:
    """(``id_col``, n_words, score) of every row of ``docs``, which should be read from a stored table."""
    named = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("doc"), F.col(text_col).alias("text"))
    chars = named.agg(F.sum(F.length("text"))).first()[0] or 0
    partitions = max(12, -(-chars // PARTITION_CHARS))
    folder = new_run_dir(docs.sparkSession, "ngram_counts")
    count_ngrams(named.select("doc", "text"), partitions, order).write.parquet(folder)
    counts = docs.sparkSession.read.parquet(folder)
    n_total = counts.filter(F.col("key").bitwiseAND(F.lit(1)) == 0).agg(F.sum("n")).first()[0] or 0
    common = F.col("n") > FREQUENT * n_total
    hot = counts.filter(common).toPandas()
    everywhere = lambda p, keys: keys ^ p.astype(np.uint64) * MIX  # apart over all partitions
    hot_keys = everywhere(hot["p"].to_numpy(np.int64), hot["key"].to_numpy(np.int64).view(np.uint64))
    by_key = np.argsort(hot_keys)
    hot_keys, hot_counts = hot_keys[by_key], hot["n"].to_numpy(np.int64)[by_key]

    def known_count(keys: np.ndarray) -> np.ndarray:
        """The counts of the n-grams that are known to all tasks; 0 for others."""
        return look_up(everywhere(partition_of(keys, partitions), short(keys)), hot_keys, hot_counts)

    def rare(keys: np.ndarray, known: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(partition, places of its keys) for the keys without a known count."""
        at = np.flatnonzero(known == 0)
        where = partition_of(keys[at], partitions)
        at = at[np.argsort(where, kind="stable")]
        ends = np.cumsum(np.bincount(where, minlength=partitions))
        return ((p, part) for p, part in enumerate(np.split(at, ends[:-1])) if len(part))

    def ask(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """For each partition, a pool's different n-grams there; one row of each pool has its documents instead."""
        hashes = Memo(word_hash)
        for number, (ids, pool) in enumerate(pools(parts, LOOKUP_WORDS)):
            words, lengths = word_numbers(pool, hashes)
            keys = np.unique(np.concatenate([keys for _, keys in ngrams(words, lengths, order)]))
            seed = TaskContext.get().partitionId() << 32 | number
            name = xxhash.xxh64_intdigest(ids.tobytes(), seed) - 2**63
            text = zstandard.ZstdCompressor(level=3).compress(" ".join(pool).encode("utf-8", "replace"))
            own = (name % partitions, name, None, text, squeeze(ids), squeeze(lengths)) if len(words) else None
            rows = [(p, name, squeeze_sorted(short(keys[part])), None, None, None) for p, part in rare(keys, known_count(keys))]
            yield pd.DataFrame(rows + [own] * (own is not None), columns=["p", "pool", "keys", "text", "docs", "lengths"])

    def answer(asked: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        keys = known["key"].to_numpy(np.int64).view(np.uint64)
        by_key = np.argsort(keys)
        keys, n = keys[by_key], known["n"].to_numpy(np.int64)[by_key]
        for row, wanted in enumerate(asked["keys"]):
            if wanted is not None:
                found = np.maximum(look_up(expand_sorted(wanted), keys, n), 1)  # no row: it occurs once
                asked.at[row, "keys"] = squeeze(found.astype(np.uint32))
        return asked

    def add_up(pool: pd.DataFrame) -> pd.DataFrame:
        whole = pool["text"].notna()
        if whole.sum() != 1:
            raise ValueError("the documents came in another order when a lost task ran again; store them first")
        text, ids, lengths = pool.loc[whole, ["text", "docs", "lengths"]].iloc[0]
        words, _ = word_numbers([zstandard.ZstdDecompressor().decompress(text).decode()], Memo(word_hash))
        answers = dict(zip(pool.loc[~whole, "p"], pool.loc[~whole, "keys"]))

        def count_of(keys: np.ndarray) -> np.ndarray:
            found = known_count(keys)
            for p, part in rare(keys, found):
                found[part] = expand(answers[p], np.uint32)
            return found

        lengths = expand(lengths, np.int64)
        total = log_scores(words, lengths, order, n_total, count_of)
        return pd.DataFrame({"doc": expand(ids, np.int64), "total": total, "n_words": lengths})

    row = "p int, pool long, keys binary, text binary, docs binary, lengths binary"
    asked = named.select("doc", "text").mapInPandas(ask, row)
    others = counts.filter(~common)
    answered = asked.groupBy("p").cogroup(others.groupBy("p")).applyInPandas(answer, row)
    summed = answered.groupBy("pool").applyInPandas(add_up, "doc long, total double, n_words long")
    by_doc = summed.groupBy("doc").agg(F.sum("n_words").alias("n_words"), F.sum("total").alias("total"))
    # Rows that repeat id and text share one sum, so their mean is each one's own.
    copies = named.groupBy("doc").agg(F.count("*").alias("copies"))
    scored = by_doc.join(copies, "doc").select("doc", (F.col("n_words") / F.col("copies")).cast("long").alias("n_words"), F.try_divide("total", "n_words").alias("score"))
    return named.select("id", "doc").join(scored, "doc", "left").select(F.col("id").alias(id_col), F.coalesce("n_words", F.lit(0)).alias("n_words"), "score")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean log score of every document's words under all other documents."""
    return score(read_documents(spark, data_dir))
