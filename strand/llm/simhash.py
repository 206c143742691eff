"""Near-duplicate groups by SimHash fingerprints.

Documents whose 64-bit fingerprints differ in at most ``max_bits`` bits are linked, and the
connected components of the links are the groups.

Two fingerprints that differ in at most k bits agree in one of k + 1 segments. So there are
k + 1 tables, each with another segment rotated to the front. Every table is cut into ranges
of that leading segment, and each range is searched through an index of its own: fingerprints
in the order of their Gray-code rank, where neighbours share most bits, under a hierarchy of
nodes that each hold the bits all fingerprints below them have in common. Two nodes whose
common bits already differ too much are dropped with everything below them.

Texts are compared by words with A-Z lower-cased. A text with fewer words than a shingle is one
shingle; null texts and those without words have fingerprint 0, which links like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strand.llm.common import link, read_documents
from strand.llm.graph import components
from strand.workspace import cut_lineage

SEED = 42
LEAF = FAN = 8
# Fingerprints in one range of a table, and the most that one task takes of a crowded range.
RANGE_ROWS = 100_000
PART_ROWS = 1_000_000
PAIRS_AT_ONCE = 1 << 17


def simhash(text: str | None, words: int) -> int:
    """The fingerprint as a signed integer: a bit is set if it is set in over half the shingles' hashes."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    n = max(1, len(tokens) - words + 1)
    digest, last = xxhash.xxh64_digest, ends[min(words, len(tokens)) - 1 :]
    hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), last.tolist())])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(n, 8), axis=1)
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > n).view(">i8")[0])


def fingerprint(text: Column, words: int) -> Column:
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([simhash(t, words) for t in batch], dtype="int64")

    return of(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def cluster(codes: np.ndarray, lead_bits: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Group distinct codes that agree in the leading bits and differ in at most ``max_bits`` others.

    Returns the codes in Gray order and, for each, the position of its group's first member.
    """
    codes = codes[np.argsort(gray_rank(codes))]
    n, parent = len(codes), np.arange(len(codes))
    levels, size = [], LEAF
    while True:
        starts = np.arange(0, n, size)
        ones, some = np.bitwise_and.reduceat(codes, starts), np.bitwise_or.reduceat(codes, starts)
        levels.append((starts, ones, ~(ones ^ some)))
        if len(starts) == 1:
            break
        size *= FAN
    lead = np.uint64(((1 << lead_bits) - 1) << (64 - lead_bits)) if lead_bits else np.uint64(0)

    def near(xor: np.ndarray) -> np.ndarray:
        return ((xor & lead) == 0) & (np.bitwise_count(xor) <= max_bits)

    def whole(level: int) -> np.ndarray:
        """The group of nodes that lie in one group entirely, else -1 and -2 by turns."""
        low = np.minimum.reduceat(parent, levels[level][0])
        return np.where(low == np.maximum.reduceat(parent, levels[level][0]), low, -1)

    first = np.zeros(1, np.int64)
    stack = [(len(levels) - 1, first, first)]
    groups, seen = [whole(i) for i in range(len(levels))], 0
    while stack:
        level, a, b = stack.pop()
        if len(a) > PAIRS_AT_ONCE:
            half = len(a) // 2
            stack += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
            continue
        joined = (groups[level][a] >= 0) & (groups[level][a] == groups[level][b])
        a, b = a[~joined], b[~joined]
        fan = FAN if level else LEAF
        below = len(levels[level - 1][0]) if level else n
        i = np.repeat(a, fan * fan) * fan + np.tile(np.repeat(np.arange(fan), fan), len(a))
        j = np.repeat(b, fan * fan) * fan + np.tile(np.arange(fan), len(b) * fan)
        there = (i < below) & (j < below) & (i <= j if level else i < j)
        i, j = i[there], j[there]
        if level:
            _, ones, common = levels[level - 1]
            keep = near((ones[i] ^ ones[j]) & common[i] & common[j])
            if keep.any():
                stack.append((level - 1, i[keep], j[keep]))
        else:
            keep = near(codes[i] ^ codes[j])
            link(parent, i[keep], j[keep])
            if (seen := seen + len(i)) > 64 * n and keep.any():
                groups, seen = [whole(k) for k in range(len(levels))], 0
    return codes, parent


def similar(fingerprints: DataFrame, max_bits: int, range_rows: int = RANGE_ROWS, part_rows: int = PART_ROWS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` bits of each other.

    ``fingerprints`` has one column ``f`` of distinct values. Within a range, a group of k
    fingerprints gives k - 1 links. A range of more than ``part_rows`` is split, and every two
    parts meet in a task of their own.
    """
    tables = max_bits + 1
    width = 64 // tables
    ranges = int(min(2**width, -(-fingerprints.count() // range_rows) or 1))
    turned = fingerprints.select("f", F.explode(F.sequence(F.lit(0), F.lit(tables - 1))).alias("t"))
    turned = turned.withColumn(
        "lead", F.expr(f"shiftrightunsigned(shiftleft(f, t * {width}), {64 - width})")
    ).select("f", "t", F.floor(F.col("lead") * ranges / 2**width).cast("int").alias("r"))
    # One row for each table and range: (max_bits + 1) * 2**width at most.
    parts = turned.groupBy("t", "r").count().select("t", "r", F.ceil(F.col("count") / part_rows).cast("int").alias("parts"))
    own = turned.join(F.broadcast(parts), ["t", "r"]).withColumn("p", F.pmod(F.xxhash64("f"), "parts").cast("int"))
    met = own.withColumn("other", F.explode(F.expr("sequence(0, parts - 1)"))).filter("parts = 1 or p != other or parts = 0")
    groups = met.withColumns({"p": F.least("p", "other"), "other": F.greatest("p", "other")})

    def search(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        turn = np.uint64(key[0] * width)
        f = rows["f"].to_numpy(np.int64).view(np.uint64)
        back = np.uint64(64) - turn
        codes, group = cluster((f << turn) | (f >> back) if turn else f, width, max_bits)
        f = ((codes >> turn) | (codes << back) if turn else codes).view(np.int64)
        linked = group != np.arange(len(f))
        return pd.DataFrame({"a": f[linked], "b": f[group[linked]]})

    return groups.groupBy("t", "r", "p", "other").applyInPandas(search, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, max_bits: int = 4) -> DataFrame:
    """(``id_col``, fingerprint as a long, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id that links reach from the row. Copies share a
    fingerprint and are searched once.
    """
    prints = cut_lineage(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), words).alias("f")))
    classes = prints.groupBy("f").agg(F.min("id").alias("first"))
    roots = components(similar(classes.select("f"), max_bits)).withColumnRenamed("node", "f")
    rooted = cut_lineage(classes.join(roots, "f", "left").select("f", "first", F.coalesce("root", "f").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("f", "component_id")
    return prints.join(named, "f").select(F.col("id").alias(id_col), F.col("f").alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the smallest by id, then by text hash.

    Of rows that repeat id and text, one stays. Null ids come first.
    """
    own = docs.select(F.struct("*").alias("row"), F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("h")).alias("key"), F.col(text_col).alias("text"))
    kept = near_duplicates(own, "key", "text", words, max_bits).select(F.col("component_id").alias("key")).distinct()
    once = own.select("row", "key", F.row_number().over(W.partitionBy("key").orderBy(F.lit(0))).alias("copy")).filter("copy = 1")
    return once.join(kept, "key", "left_semi").select("row.*")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the smallest id of its group."""
    found = near_duplicates(read_documents(spark, data_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
