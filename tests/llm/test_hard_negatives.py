"""Hard negatives against a brute-force search, with ties, odd rows and slabs of every size."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from strand.llm import hard_negatives as hn

SCHEMA = "id long, label long, vector array<long>, score long, slab string"


def brute(rows: list[tuple], every: int, window: tuple[int, int]) -> list[tuple]:
    usable = {}
    for id_, label, vector, *_ in rows:
        if id_ is not None and label is not None and vector is not None and None not in vector:
            usable[id_] = min(usable.get(id_, (label, vector)), (label, vector))
    score = lambda a, b: sum(x * y for x, y in zip(usable[a][1], usable[b][1]))
    out = []
    for a in usable:
        if a % every == 0:
            ranked = sorted((-score(a, b), b) for b in usable if b != a)
            for s, positive in [(s, b) for s, b in ranked if usable[b][0] == usable[a][0]][:5]:
                near = [(t, b) for t, b in ranked if usable[b][0] != usable[a][0] and window[0] * -s <= 100 * -t <= window[1] * -s][:5]
                out += [(a, positive, i + 1, b, -s, -t) for i, (t, b) in enumerate(near)]
    return sorted(out)


@pytest.fixture(scope="module")
def odd_vectors() -> list[tuple]:
    rng = np.random.default_rng(4)
    # Few distinct values make many ties; every third row is the same vector.
    vectors = [[3, 1, -2, 0] if i % 3 == 0 else rng.integers(-4, 5, 4).tolist() for i in range(400)]
    rows = [(i, int(rng.integers(0, 3)), v) for i, v in enumerate(vectors)]
    rows += [(400, 1, None), (401, None, [1, 2, 3, 4]), (402, 1, [1, None, 3, 4]), (None, 1, [1, 2, 3, 4]), (403, 2, []), (404, 0, [5]), (410, 1, [0, 0, 0, 0])]
    rows += [rows[20], rows[20], (30, 2, [9, 9, 9, 9])]
    return [(*r, 1, "x") for r in rows]


@pytest.mark.parametrize("slab_rows", [50, 10_000])
@pytest.mark.parametrize("window", [(80, 100), (33, 150)])
def test_same_rows_as_brute_force(spark, odd_vectors, slab_rows, window):
    docs = spark.createDataFrame(odd_vectors, SCHEMA)
    found = hn.mine(docs, F.col("id") % 10 == 0, window=window, slab_rows=slab_rows)
    assert sorted(tuple(r) for r in found.collect()) == brute(odd_vectors, 10, window)


def test_no_rows_or_no_anchors(spark, odd_vectors):
    assert hn.mine(spark.createDataFrame([], SCHEMA), F.col("id") == 0).collect() == []
    assert hn.mine(spark.createDataFrame(odd_vectors, SCHEMA), F.col("id") < 0).collect() == []


def test_tree_with_many_levels_prunes_and_finds_the_best():
    rng = np.random.default_rng(5)
    centres = rng.integers(-200, 200, (20, 8))
    vectors = centres[rng.integers(0, 20, 3000)] + rng.integers(-5, 6, (3000, 8))
    ids, labels = rng.permutation(3000), rng.integers(0, 2, 3000)
    tree = hn.Tree(ids, labels, vectors, leaf_rows=10)
    assert len(tree.boxes) > 2 and all(len(b[0]) == -(-n // 8) for b, n in zip(tree.boxes[1:], [len(b[0]) for b in tree.boxes]))
    asked = pd.DataFrame({"id": ids[:40], "part": 0, "label": labels[:40], "least": -hn.ANY_SCORE, "most": hn.ANY_SCORE})
    found = tree.search(asked, vectors[:40], 7, True)
    for i in range(40):
        scores = vectors @ vectors[i]
        want = sorted((-s, j) for s, j, other in zip(scores.tolist(), ids.tolist(), labels) if other == labels[i] and j != ids[i])[:7]
        own = found[found["id"] == ids[i]]
        assert sorted(zip((-own["score"]).tolist(), own["other"].tolist())) == want


def test_whole_numbers_round_down_and_refuse_what_is_not_finite(spark):
    rows = [([0.5, -0.001],), ([float("nan")],), ([float("inf")],), ([None, 1.0],), (None,), ([],)]
    found = spark.createDataFrame(rows, "v array<float>").select(hn.whole_numbers(F.col("v")).alias("v")).collect()
    assert [r["v"] for r in found] == [[128, -1], None, None, None, None, []]
