"""License texts, headers and notices found in documents by patience alignment.

Words that occur once in a passage and once in a license's text are anchors. The longest
sequence of anchors in the same order in both is kept, and the gaps between them are aligned in
the same way. Coverage is the share of the license's words that are aligned.

Only passages that can reach the coverage are aligned; every such passage is. Where several
licenses share most of their words, the place counts for the one with the most aligned words,
less its missing ones. The words that name a license in a notice, and its version, must be there.

Case and punctuation do not count. Null and empty texts hold no license; a license found several
times gives a row for each place.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import cache
from importlib.resources import files

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strand.llm.common import Memo, read_documents

MIN_COVERAGE = 0.8
# A notice may be spread over so many times its own length by words put between its own.
STRETCH = 1.5
EDGE = ".,;:!?\"'()[]{}<>*#/-|"

# Notices of common licenses and the SPDX identifier of each.
NOTICES = {
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3": "GPL-3.0",
    "Released under the MIT License": "MIT",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "MIT",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "BSD",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "MPL-2.0",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "CC-BY-4.0",
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "Released under the BSD License": "BSD",
    "Released under the ISC License": "ISC",
    "This is free and unencumbered software released into the public domain": "Unlicense",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "ISC",
    "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work": "CC0-1.0",
    "This Font Software is licensed under the SIL Open Font License, Version 1.1": "OFL-1.1",
    "Distributed under the Boost Software License, Version 1.0": "BSL-1.0",
    """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
    with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required
    by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
    WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
    governing permissions and limitations under the License.""": "Apache-2.0",
}


def family_notices() -> dict[str, str]:
    """Notices and headers of each version of the GNU and Creative Commons licenses."""
    found = {}
    gnu = [("General", "GPL", "1 2 3"), ("Lesser General", "LGPL", "2.1 3"), ("Library General", "LGPL", "2"), ("Affero General", "AGPL", "3")]
    for kind, short, versions in gnu:
        for v in versions.split():
            for notice in (
                f"This work is licensed under the GNU {kind} Public License, version {v}",
                f"under the terms of the GNU {kind} Public License as published by the Free Software Foundation; either version {v} of the License",
                f"under the terms of the GNU {kind} Public License version {v} as published by the Free Software Foundation",
            ):
                found[notice] = f"{short}-{float(v)}"
    kinds = {"BY": "", "BY-SA": "-ShareAlike", "BY-NC": "-NonCommercial", "BY-ND": "-NoDerivatives",
             "BY-NC-SA": "-NonCommercial-ShareAlike", "BY-NC-ND": "-NonCommercial-NoDerivatives"}
    for short, kind in kinds.items():
        for v, scope in {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}.items():
            found[f"This work is licensed under a Creative Commons Attribution{kind} {v} {scope} License"] = f"CC-{short}-{v}"
            found[f"Licensed under CC {short} {v}"] = f"CC-{short}-{v}"
    return found


NOTICES |= family_notices()
# Words of a notice without which it is another license's, or none's.
TELLING = re.compile(r"\d+(\.\d+)*|apache|mit|bsd|isc|lesser|library|affero|mozilla|boost|sil|attribution.*|by-.*")
# Texts that are also found without their opening paragraph.
WITH_BODY = ("MIT", "BSD-2-Clause", "BSD-3-Clause")


@cache
def license_texts() -> tuple[tuple[str, str], ...]:
    """(text, SPDX identifier) of whole licenses.

    Those of one family that differ in a few sentences are made from one text, close enough to tell them apart.
    """
    folder = files("strand.llm") / "license_texts"
    texts = {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8") for f in folder.iterdir() if f.name.endswith(".txt")}
    affero = re.sub(r"(?i)GNU(\s+)General", r"GNU\1Affero General", texts["GPL-3.0"])
    share_alike = texts["CC-BY-SA-4.0"]
    paragraphs = [p for p in share_alike.split("\n\n") if not re.search(r"Adapter's License|BY-SA|ShareAlike\.", p)]
    attribution = "\n\n".join(paragraphs).replace("-ShareAlike", "")
    non_commercial = lambda text: re.sub(r"(in whole or\s+in part|Adapted Material)(; and|\.)", r"\1 for NonCommercial purposes only\2", text)
    texts |= {
        "AGPL-3.0": affero,
        "CC-BY-4.0": attribution,
        "CC-BY-NC-4.0": non_commercial(attribution).replace("Attribution 4.0", "Attribution-NonCommercial 4.0"),
        "CC-BY-NC-SA-4.0": non_commercial(share_alike).replace("-ShareAlike", "-NonCommercial-ShareAlike"),
    }
    bodies = [(texts[name].partition("conditions")[2].partition("\n")[2], name) for name in WITH_BODY]
    return tuple((text, name) for name, text in texts.items()) + tuple(bodies)


def words_of(text: str) -> list[str]:
    return [w for w in (w.strip(EDGE).lower() for w in text.split()) if w]


def in_order(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, sorted by their first part, whose second parts rise as well."""
    tops, ends, back = [], [], [-1] * len(pairs)
    for i, (_, b) in enumerate(pairs):
        pile = bisect_left(tops, b)
        back[i] = ends[pile - 1] if pile else -1
        tops[pile : pile + 1], ends[pile : pile + 1] = [b], [i]
    chain, i = [], ends[-1] if ends else -1
    while i >= 0:
        chain.append(pairs[i])
        i = back[i]
    return chain[::-1]


def align(text: list, license_: list) -> list[tuple[int, int]]:
    """Pairs of positions of equal words, rising in both, found by patience alignment."""
    found, gaps = [], [(0, len(text), 0, len(license_))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and text[a] == license_[b]:
            found.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == license_[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            found.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        here, there = Counter(text[a:a_end]), Counter(license_[b:b_end])
        place = {w: i for i, w in enumerate(license_[b:b_end], b)}
        anchors = in_order([(i, place[w]) for i, w in enumerate(text[a:a_end], a) if here[w] == 1 and there.get(w) == 1])
        if anchors:
            found += anchors
            edges = [(a - 1, b - 1), *anchors, (a_end, b_end)]
            gaps += [(i + 1, j, k + 1, m) for (i, k), (j, m) in zip(edges, edges[1:])]
    return sorted(found)


def common_words(text: list[int], places: dict[int, int]) -> int:
    """The most words that can be aligned; ``places`` has a bit for each position of a license's words."""
    whole = 0
    for mask in places.values():
        whole |= mask
    left = whole
    for word in text:
        if mask := places.get(word):
            hit = left & mask
            left = ((left + hit) | (left - hit)) & whole
    return whole.bit_count() - left.bit_count()


def scan(words: np.ndarray, license_: list[int], min_coverage: float, telling: frozenset = frozenset()) -> Iterator[list[tuple[int, int]]]:
    """Pairs of (position in the text, in the license) for each place where the license's word numbers are found."""
    need, width = min_coverage * len(license_), int(STRETCH * len(license_)) + 1
    own = np.flatnonzero(np.isin(words, license_))
    least, start = int(np.ceil(need)), 0
    if len(own) < least:
        return
    # A passage begins where enough of the license's words follow within the width.
    dense = own[: len(own) - least + 1][own[least - 1 :] - own[: len(own) - least + 1] < width]
    places = {}
    for i, word in enumerate(license_):
        places[word] = places.get(word, 0) | 1 << i
    while (i := int(np.searchsorted(dense, start))) < len(dense):
        first = int(dense[i])
        passage = words[first : first + width].tolist()
        missing = least - common_words(passage, places)
        if missing > 0:
            # Each word further on brings one more aligned word at most.
            start = first + missing
            continue
        pairs = align(passage, license_)
        if len(pairs) < need:
            start = first + 1
        elif pairs[0][0] > 0:
            start = first + pairs[0][0]
        elif not telling <= {b for _, b in pairs}:
            start = first + 1
        else:
            start = first + pairs[-1][0] + 1
            yield [(first + a, b) for a, b in pairs]


def best_of_each_place(found: list[tuple[str, int, list[int]]]) -> list[dict]:
    """Rows from (license, its length, positions in the text), without those whose words mostly belong to a better match."""
    taken, rows = set(), []
    aligned_less_missing = lambda f: 2 * len(f[2]) - f[1]
    for name, length, at in sorted(found, key=aligned_less_missing, reverse=True):
        if 2 * len(taken.intersection(at)) < len(at):
            taken.update(at)
            rows.append({"license": name, "coverage": len(at) / length, "first_word": at[0], "last_word": at[-1]})
    return sorted(rows, key=lambda r: r["first_word"])


def licenses(text: Column, notices: dict[str, str] | None = None, min_coverage: float = MIN_COVERAGE) -> Column:
    """array of (license, coverage, first_word, last_word); words are counted from 0.

    ``notices``: texts to look for and their names, in place of the known notices and whole licenses.
    """
    short = NOTICES if notices is None else notices
    split = [(name, words_of(t), t in short) for t, name in [*short.items(), *(license_texts() if notices is None else ())]]
    number = {w: i for i, w in enumerate(sorted({w for _, words, _ in split for w in words}), 1)}
    known = [
        (name, [number[w] for w in words], frozenset(i for i, w in enumerate(words) if is_short and TELLING.fullmatch(w)))
        for name, words, is_short in split if words
    ]

    @F.pandas_udf("array<struct<license: string, coverage: double, first_word: int, last_word: int>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        # Words that no license has are 0; those of punctuation alone stay in the count.
        code = Memo(lambda word: number.get(word.strip(EDGE).lower(), 0))
        # How often each license (column) has each word (row).
        has = np.array([np.bincount(own, minlength=len(number) + 1) for _, own, _ in known], np.int32).reshape(len(known), -1).T.copy()
        least = np.array([min_coverage * len(own) for _, own, _ in known])
        for batch in batches:
            out = []
            for text in batch:
                words = (text or "").split()
                codes = np.fromiter(map(code.__getitem__, words), np.int64, len(words))
                present, n = np.unique(codes[codes > 0], return_counts=True)
                enough = np.minimum(has[present], n[:, None]).sum(axis=0) >= least
                found = []
                for i in np.flatnonzero(enough).tolist():
                    name, own, telling = known[i]
                    found += [(name, len(own), [a for a, _ in pairs]) for pairs in scan(codes, own, min_coverage, telling)]
                out.append(best_of_each_place(found))
            yield pd.Series(out)

    return find(text)


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license text, header and notice in the documents, with its place and coverage."""
    return read_documents(spark, data_dir).select("doc_id", F.inline(licenses(F.col("text"))))
