"""Fingerprints and their groups against brute force."""

from __future__ import annotations

import random

import xxhash

from strand.llm import simhash


def fingerprint(text: str | None, words: int = 4) -> int:
    tokens = [w for w in (text or "").encode().lower().split()]
    if not tokens:
        return 0
    shingles = [b" ".join(tokens[i : i + words]) for i in range(max(1, len(tokens) - words + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: list[int], max_bits: int) -> list[int]:
    """For every fingerprint, the smallest position that links reach."""
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= max_bits and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_documents_match_brute_force(odd_docs, odd_rows, no_docs):
    found = {(r["doc_id"], r["fingerprint"] % 2**64): r["component_id"] for r in simhash.near_duplicates(odd_docs).collect()}
    rows = sorted({(r[0], fingerprint(r[1])) for r in odd_rows}, key=lambda r: (r[0] is None, r))
    root = groups([p for _, p in rows], 4)
    assert found == {row: rows[root[i]][0] for i, row in enumerate(rows)}
    assert simhash.near_duplicates(no_docs).collect() == []


def test_no_link_is_lost_in_small_ranges_and_split_parts(spark):
    rng = random.Random(8)
    prints = []
    for _ in range(60):
        code = rng.getrandbits(64)
        for _ in range(rng.randint(1, 12)):  # chains whose ends may differ in many bits
            prints.append(code)
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                code ^= 1 << bit
    prints = sorted({p - 2**64 if p >= 2**63 else p for p in prints} | {0, -1, 1, -2})
    table = spark.createDataFrame([(p,) for p in prints], "f long")
    want = [prints[i] for i in groups([p % 2**64 for p in prints], 4)]
    for sizes in ({}, {"range_rows": 20}, {"range_rows": 1000, "part_rows": 30}):
        links = simhash.similar(table, 4, **sizes)
        roots = {r["node"]: r["root"] for r in simhash.components(links).collect()}
        assert [roots.get(p, p) for p in prints] == want


def test_one_row_of_each_group_stays_whole(odd_docs, odd_rows, no_docs):
    kept = simhash.keep_one_of_each_group(odd_docs)
    prints = [fingerprint(r[1]) for r in odd_rows]
    stays = [tuple(r) for r in kept.collect()]
    assert kept.columns == odd_docs.columns and set(stays) <= set(odd_rows)
    assert len(stays) == len(set(groups(prints, 4)))
    assert simhash.keep_one_of_each_group(no_docs).collect() == []
