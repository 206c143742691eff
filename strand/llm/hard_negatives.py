"""Hard negatives: rows of other labels that score almost as high as an anchor's best own ones.

A row's score for an anchor is the inner product of their vectors. An anchor's positives are its
best rows of the same label. The hard negatives of each positive are the best rows of other labels
whose score lies in a window of percentages of the positive's. Ties go to the smaller id.

Spark deals the rows into slabs of bounded size by their first component, then by id, so equal
vectors spread as well. Every slab is packed sort-tile-recursively into an R-tree: its rows are
halved by one component after another until the parts fit a leaf. A node's bounding box gives an
interval for each component, and so an interval for the inner product with an anchor. The search
takes the box with the highest upper end first. It leaves out boxes that lie outside the score
window, hold only labels not asked for, or lie strictly below the k-th best row so far.

Every anchor is searched in every slab. A task holds one slab and reads the anchors in batches.

Rows with a null label, id or vector, or with a null or infinite component or NaN, take no part.
Of rows that share an id, the one with the smallest label, then vector, counts. Shorter vectors
count as if zeros followed. Scores must fit 64 bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import heappop, heappush, heappushpop

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strand.workspace import cut_lineage

SLAB_ROWS = 16_384
LEAF_ROWS = 256
FAN = 8
FOUND = "id long, part long, other long, score long"
ANY_SCORE = (1 << 63) - 1


def pack(points: np.ndarray, leaf_rows: int) -> np.ndarray:
    """The rows' order in the tree: every ``leaf_rows`` of them are a leaf."""
    order = np.arange(len(points))
    columns = np.argsort(-np.ptp(points, axis=0), kind="stable") if len(points) else order

    def tile(part: np.ndarray, depth: int) -> list[np.ndarray]:
        leaves = -(-len(part) // leaf_rows)
        if leaves <= 1 or depth == len(columns):
            return [part]
        slabs = math.ceil(leaves ** (1 / (len(columns) - depth)))
        part = part[np.argsort(points[part, columns[depth]], kind="stable")]
        step = leaf_rows * -(-leaves // slabs)
        return [leaf for s in range(0, len(part), step) for leaf in tile(part[s : s + step], depth + 1)]

    return np.concatenate([order[:0], *tile(order, 0)])


class Tree:
    """The R-tree over one slab. ``boxes[0]`` are the leaves' boxes, every further level's hold ``FAN`` of the one before."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS):
        by_id = np.argsort(ids)
        order = by_id[pack(np.column_stack([labels, vectors])[by_id], leaf_rows)]
        self.ids, self.labels, self.vectors, self.leaf_rows = ids[order], labels[order], vectors[order], leaf_rows
        low = high = self.vectors
        label_low = label_high = self.labels
        first, self.boxes, run = self.ids, [], leaf_rows
        while not self.boxes or len(first) > 1:
            at = np.arange(0, len(first), run)
            low, high = np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)
            label_low, label_high = np.minimum.reduceat(label_low, at), np.maximum.reduceat(label_high, at)
            first, run = np.minimum.reduceat(first, at), FAN
            self.boxes.append((low, high, label_low, label_high, first))

    def search(self, asked: pd.DataFrame, vectors: np.ndarray, k: int, same_label: bool) -> pd.DataFrame:
        """The k best rows for each asked one within its score window."""
        peak = vectors.shape[1] * float(np.abs(vectors).max(initial=0)) * float(np.abs(self.vectors).max(initial=0))
        kind = np.float64 if peak < 2**53 else np.int64  # both exact; the first is faster
        anchors, rows = vectors.astype(kind), self.vectors.astype(kind)
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        levels = []
        for low, high, label_low, label_high, first in self.boxes:
            low, high = low.astype(kind).T, high.astype(kind).T
            levels.append((up @ high + down @ low, up @ low + down @ high, label_low, label_high, first.tolist()))
        out = []
        asks = zip(asked["id"].tolist(), asked["part"].tolist(), asked["label"].tolist(), asked["least"].tolist(), asked["most"].tolist())
        for i, (own, part, label, least, most) in enumerate(asks):
            best: list[tuple[int, int]] = []  # (score, -id), the worst first
            queue: list[tuple] = []

            def put(level: int, a: int, b: int) -> None:
                upper, lower, label_low, label_high, first = levels[level]
                fits = (upper[i, a:b] >= least) & (lower[i, a:b] <= most)
                if same_label:
                    fits &= (label_low[a:b] <= label) & (label <= label_high[a:b])
                else:
                    fits &= (label_low[a:b] != label) | (label != label_high[a:b])
                for node in (a + np.flatnonzero(fits)).tolist():
                    heappush(queue, (-int(upper[i, node]), first[node], level, node))

            put(len(levels) - 1, 0, 1)
            while queue:
                upper, first, level, node = heappop(queue)
                if len(best) == k and (-upper, -first) < best[0]:
                    break
                if level:
                    put(level - 1, node * FAN, (node + 1) * FAN)
                    continue
                start = node * self.leaf_rows
                scores = rows[start : start + self.leaf_rows] @ anchors[i]
                at = np.flatnonzero(scores >= (best[0][0] if len(best) == k else least))
                if not len(at):
                    continue
                scores, ids, labels = scores[at], self.ids[start + at], self.labels[start + at]
                at = np.flatnonzero((scores <= most) & (ids != own) & ((labels == label) == same_label))
                at = at[np.lexsort((ids[at], -scores[at]))[:k]]
                for score, other in zip(scores[at].tolist(), ids[at].tolist()):
                    (heappush if len(best) < k else heappushpop)(best, (int(score), -other))
            out += [(own, part, -other, score) for score, other in best]
        return pd.DataFrame(out, columns=["id", "part", "other", "score"], dtype=np.int64)


def deal(vectors: DataFrame, slab_rows: int) -> DataFrame:
    """The rows (id, label, vector) that take part, stored with the number of their slab."""
    slabs = max(1, math.ceil(vectors.count() / slab_rows))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    rows = vectors.filter(usable).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    return cut_lineage(rows.repartitionByRange(slabs, F.get("vector", 0), "id").withColumn("slab", F.spark_partition_id()))


def search(rows: DataFrame, asked: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The k best rows (other, score) for each of ``asked``: id, part (which tells apart several
    searches of one id), label, vector, and the least and most score."""
    size = rows.agg(F.coalesce(F.max("slab"), F.lit(0)).alias("last"), F.coalesce(F.max(F.size("vector")), F.lit(0)).alias("width")).first()
    width = size["width"]

    def matrix(vectors: pd.Series) -> np.ndarray:
        out = np.zeros((len(vectors), width), np.int64)
        for i, v in enumerate(vectors):
            out[i, : len(v)] = v
        return out

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slab, held, tree = None, [], None
        for batch in batches:
            for number, part in batch.groupby("slab"):
                if number != slab:
                    slab, held, tree = number, [], None
                own, asks = part[~part["asks"]], part[part["asks"]]
                if len(own):
                    held.append((own["id"].to_numpy(), own["label"].to_numpy(), matrix(own["vector"])))
                if len(asks) and (tree or held):
                    if held:
                        tree, held = Tree(*map(np.concatenate, zip(*held))), []
                    yield tree.search(asks, matrix(asks["vector"]), k, same_label)

    zero = F.lit(0).cast("long")
    stored = rows.select("slab", F.lit(False).alias("asks"), "id", "label", "vector", zero.alias("part"), zero.alias("least"), zero.alias("most"))
    asking = asked.select(F.explode(F.sequence(F.lit(0), F.lit(size["last"]))).alias("slab"), F.lit(True).alias("asks"),
                          "id", "label", "vector", "part", "least", "most")
    slabs = stored.union(asking).repartitionById(size["last"] + 1, "slab").sortWithinPartitions("slab", "asks")
    best = Window.partitionBy("id", "part").orderBy(F.desc("score"), "other")
    return slabs.mapInPandas(run, FOUND).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 5, window: tuple[int, int] = (80, 100),
         slab_rows: int = SLAB_ROWS) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for all anchors.

    ``vectors`` has id (long), label (long) and vector (array of long). ``window`` gives the
    least and most percentage of the positive's score that a negative may have.
    """
    rows = deal(vectors.select("id", "label", "vector"), slab_rows)
    anchors = rows.filter(is_anchor).select("id", "label", "vector")
    anything = anchors.select("*", F.lit(0).cast("long").alias("part"), F.lit(-ANY_SCORE).alias("least"), F.lit(ANY_SCORE).alias("most"))
    positives = cut_lineage(search(rows, anything, n_positives, True).select("id", F.col("other").alias("part"), F.col("score").alias("positive_score")))
    # The whole scores s with low <= 100 * s <= high, without fractions.
    low, high = (f"{percent} * positive_score" for percent in window)
    windows = positives.join(anchors, "id").select(
        "id", "label", "vector", "part",
        F.expr(f"({low} + pmod(-{low}, 100)) div 100").alias("least"), F.expr(f"({high} - pmod({high}, 100)) div 100").alias("most"))
    negatives = search(rows, windows, n_negatives, False)
    return negatives.join(positives, ["id", "part"]).select(
        F.col("id").alias("anchor_id"), F.col("part").alias("positive_id"), "rank", F.col("other").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Components times ``scale``, rounded down; null where one is null, infinite or NaN."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))
