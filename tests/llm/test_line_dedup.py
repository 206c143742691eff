"""Line removal against counts kept in plain Python."""

from __future__ import annotations

from collections import Counter

import numpy as np

from strand.llm import line_dedup
from strand.workspace import cut_lineage

SPACE = " \t\n\x0b\x0c\r"


def key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def expected(texts: list[str | None], min_docs: int) -> list[tuple]:
    split = [(t or "").split("\n") for t in texts]
    held_by = Counter(k for lines in split for k in {key(x) for x in lines} if k)
    out = []
    for lines in split:
        kept = [x for x in lines if held_by[key(x)] < min_docs]
        out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


def shared_lines() -> list[str | None]:
    texts = [None, "", "\n", "Menu\n menu \nbody"]
    return texts + [f"{'MENU' if i % 2 else 'menu '}\nline {i % 3}\nİ own {i}\n" for i in range(9)]


def result(df) -> list[tuple]:
    return sorted((r["kept"]["text"], r["kept"]["n_lines"], r["kept"]["n_dropped"]) for r in df.collect())


def test_both_ways_of_dropping_match_plain_python(spark):
    texts = shared_lines()
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, k1 int, t string")
    for min_docs in (1, 3, 10):
        index = line_dedup.build_index(cut_lineage(line_dedup.count_lines(docs.select("text"))), min_docs)
        assert result(line_dedup.drop_common_lines(docs, index)) == expected(texts, min_docs)
        joined = line_dedup.drop_common_lines(docs, index, max_filter_bytes=0)
        assert result(joined) == expected(texts, min_docs) and joined.columns == [*docs.columns, "kept"]


def test_odd_documents(odd_docs, odd_rows, no_docs):
    assert result(line_dedup.dedup_lines(odd_docs, 3)) == expected([r[1] for r in odd_rows], 3)
    assert line_dedup.dedup_lines(no_docs).collect() == []


def test_adding_and_removing_documents_is_reversible(spark):
    texts = spark.createDataFrame([(t,) for t in shared_lines()], "text string")
    more = spark.createDataFrame([("line 0\nnew",)] * 8, "text string")
    before = line_dedup.build_index(cut_lineage(line_dedup.count_lines(texts)), 10)
    grown = line_dedup.update_index(before, added=more)
    after = line_dedup.update_index(grown, removed=more)
    rows = lambda df: sorted(map(tuple, df.collect()))
    assert len(rows(grown.common())) == len(rows(before.common())) + 1
    assert rows(after.counts) == rows(before.counts) and rows(after.common()) == rows(before.common())
    assert result(line_dedup.drop_common_lines(texts, after)) == expected(shared_lines(), 10)


def test_filter_holds_what_was_inserted_until_it_is_deleted():
    keys = np.random.default_rng(1).integers(-(2**62), 2**62, (3000, 2))
    held = line_dedup.ShardedFilter(np.zeros((1, 1024, line_dedup.SLOTS), np.uint32))
    assert held.insert(keys) and held.contains(keys).all()
    held.delete(keys[:1000])
    assert held.contains(keys[1000:]).all() and held.contains(keys[:1000]).mean() < 0.01
    assert not held.insert(np.random.default_rng(2).integers(-(2**62), 2**62, (4000, 2)))
