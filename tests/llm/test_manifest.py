"""Merkle manifests against a plain recomputation, and copies of rows checked by their proofs."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from strand.llm import manifest as mf


def sha(parts: list[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*values) -> str:
    return sha(["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and every node's (left, right) siblings from below."""
    proofs, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(s, min(s + mf.FAN, len(nodes))) for s in range(0, len(nodes), mf.FAN)]
        for run in runs:
            for i in run:
                for first in under[i]:
                    proofs[first].append(("".join(nodes[run[0] : i]), "".join(nodes[i + 1 : run[-1] + 1])))
        nodes, under = [sha([nodes[i] for i in run]) for run in runs], [[f for i in run for f in under[i]] for run in runs]
    return nodes[0], proofs


def built(docs, group):
    leaf = mf.leaf(F.col("doc_id"), F.col("text"))
    altered = mf.leaf(F.col("doc_id"), F.concat("text", F.lit("!")))
    found = mf.manifest(docs, leaf, group, F.col("doc_id"), F.struct("doc_id", "text", altered.alias("altered")))
    return found.select("*", mf.fold(F.col("leaf"), F.col("proof")).alias("folded"), mf.fold(F.col("item.altered"), F.col("proof")).alias("other"))


def test_odd_rows_in_odd_groups(odd_docs, odd_rows, no_docs):
    # Groups by length of text: null, lone and larger ones.
    rows = built(odd_docs, F.length("text") % 3).collect()
    assert sorted(str(r["item"][:2]) for r in rows) == sorted(str(r[:2]) for r in odd_rows)
    groups = {}
    for doc_id, text, *_ in odd_rows:
        groups.setdefault("" if text is None else f"={len(text) % 3}", []).append((doc_id is not None, doc_id or 0, plain_leaf(doc_id, text)))
    subroots = {g: plain_tree([leaf for *_, leaf in sorted(found)])[0] for g, found in groups.items()}
    root = plain_tree([subroots[g] for g in sorted(subroots)])[0]
    for r in rows:
        text = r["item"]["text"]
        assert r["root"] == root == r["folded"]
        assert r["subroot"] == subroots["" if text is None else f"={len(text) % 3}"]
        assert (r["other"] == root) == (text is None)
    assert built(no_docs, F.col("key")).collect() == []


@pytest.mark.parametrize("count", [1, 16, 17, 4096, 4097, 9000])
def test_proofs_at_every_size(spark, count):
    docs = spark.range(count).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    root, proofs = plain_tree([plain_leaf(i, "x") for i in range(count)])
    rows = built(docs, F.lit(None)).collect()
    assert len(rows) == count
    for r in rows:
        assert (r["root"], r["subroot"], r["folded"]) == (root, root, root)
        assert [tuple(p) for p in r["proof"]] == proofs[r["item"]["doc_id"]]
