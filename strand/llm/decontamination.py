"""Benchmark questions found in documents, also with other numbers, names and units.

Both sides are rewritten as templates: numbers, units after a number and capitalised words
inside a sentence become typed placeholders; words all in capitals are ordinary ones. Windows of
``WINDOW`` template words are joined by hash, once with names as placeholders and once as plain words
without case, so that a copy in other case is found as well. A document contains a question if
at least ``MIN_COVERAGE`` of the question's windows lie in it along one alignment and each value of
the question is replaced by one value throughout. Where words were added or left out, alignments
next to the best one give the windows that it lacks.

Windows with fewer than ``MIN_LITERALS`` ordinary words say too little and do not count. Questions
with fewer than ``FEW_WINDOWS`` others are also searched as they are, without case and punctuation;
in scripts without spaces each character is a word there. A document that has all words of such a
question in a row contains it. Questions of one or two words, and of up to ``FEW_WORDS`` short
ones ("What is it?"), must be a whole sentence or line there. Null and empty texts contain nothing.
Repeated documents are each found; repeated questions are each reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strand.llm.common import Memo, read_documents

WINDOW = 5
MIN_LITERALS = 3
MIN_COVERAGE = 0.8
FEW_WINDOWS = 5
FEW_WORDS = 7
SHORT_WORD = re.compile("[a-z]{1,4}")
SENTENCE_END = re.compile("[.!?:。！？：\n]+")
# Sets apart the hashes of texts that must be whole sentences.
ALONE = np.uint64(0x5851F42D4C957F2D)
# Alignments of a question that differ by at most so many words are one occurrence.
MAX_SHIFT = 3
# Questions with more windows than this are joined by a shuffle, without a table of hashes in memory.
MAX_KNOWN_WINDOWS = 2_000_000

# With a currency sign, or with a unit or ending of up to three letters, as in $5, 5€, 5kg and 5th.
NUMBER = re.compile(r"[+-]?[$€£¥]?[+-]?\d[\d.,:/]*(%|[$€£¥]|[^\W\d_]{1,3})?")
NUMBER_WORDS = set("zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
                   "eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion".split())
JOINED = re.compile(r"(.*\d)([^\W\d_]+)(\W*)")
UNITS = set("mm cm m km in ft yd mi mg g kg t ml l s min h hour hours minute minutes second seconds day days week weeks "
            "month months year years meter meters metre metres mile miles foot feet inch inches gram grams liter liters "
            "litre litres dollar dollars euro euros cent cents percent degrees mph kmh".split())
# Characters of scripts without spaces: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
SPACELESS = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")
# Words, and signs such as those of arithmetic, but no punctuation.
TOKEN = re.compile(r"\w+|[^\w\s.,;:!?\"'()\[\]{}*_#、。「」『』（），：；？！“”‘’…]")
EDGE = ".,;:!?\"'()[]{}"
FLAGS = np.uint64(31)
CAPITAL, ENDS, IS_NUMBER, IS_UNIT, IS_JOINED = (np.uint64(1 << i) for i in range(5))
# Template words 32, 64 and 96 are the placeholders; literals are hashes.
NUM, UNIT, NAME = (np.uint64(32 * i) for i in (1, 2, 3))


def split_unit(word: str) -> list[str]:
    """``5kg`` as ``5`` and ``kg``; other words as they are."""
    found = JOINED.fullmatch(word)
    return [found[1], found[2] + found[3]] if found and found[2].lower() in UNITS else [word]


def word_code(word: str) -> int:
    """The hash of a word without case and punctuation, with flags in its lowest five bits."""
    core = word.strip(EDGE)
    low = core.lower()
    flags = 8 * (low in UNITS)
    if core != low:
        flags |= core[:1].isupper() and not core.isupper()
    if core != word:
        flags |= 2 * word.rstrip("\"')]}").endswith((".", "!", "?", ":"))
    if core.isalpha():
        flags |= 4 * (low in NUMBER_WORDS)
    else:
        is_number = NUMBER.fullmatch(core) or all(part in NUMBER_WORDS for part in low.split("-"))
        flags |= 4 * bool(is_number) | 16 * (len(split_unit(word)) > 1)
    return (max(4, xxhash.xxh64_intdigest(low) >> 5) << 5) | flags


def coded_words(texts: Iterable[str | None], code: Memo) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The words of all texts in a row, units apart from their numbers; their codes; each one's text."""
    lists = [(text or "").split() for text in texts]
    words = list(chain.from_iterable(lists))
    codes = np.fromiter(map(code.__getitem__, words), np.uint64, len(words))
    doc = np.repeat(np.arange(len(lists)), [len(own) for own in lists])
    joined = (codes & IS_JOINED) > 0
    if joined.any():
        parts = [split_unit(word) if both else [word] for word, both in zip(words, joined.tolist())]
        doc = np.repeat(doc, [len(p) for p in parts])
        words = list(chain.from_iterable(parts))
        codes = np.fromiter(map(code.__getitem__, words), np.uint64, len(words))
    return words, codes, doc


def templates(codes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Template words from word codes, with names as plain words and as placeholders."""
    before = np.append(ENDS, codes[:-1])[: len(codes)]
    before[1:][doc[1:] != doc[:-1]] = ENDS
    number = (codes & IS_NUMBER) > 0
    unit = ((codes & IS_UNIT) > 0) & ((before & IS_NUMBER) > 0)
    name = ((codes & CAPITAL) > 0) & ((before & ENDS) == 0) & ~number & ~unit
    plain = codes & ~FLAGS
    plain[unit], plain[number] = UNIT, NUM
    return plain, np.where(name, NAME, plain)


def mixed(key: np.ndarray, word: np.ndarray) -> np.ndarray:
    key = (key ^ word) * np.uint64(0x9E3779B97F4A7C15)
    return key ^ (key >> np.uint64(29))


def windows(plain: np.ndarray, named: np.ndarray, doc: np.ndarray, of_question: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions and hashes of the windows with enough literals, and whether names are placeholders there.

    A window with names has a hash of either kind. In a question, names do not count as literals.
    """
    n = len(plain) - WINDOW + 1
    if n < 1:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, bool)
    within = lambda marks: (total := np.cumsum(np.append(0, marks)))[WINDOW:] - total[:-WINDOW]
    in_one_text = doc[:n] == doc[WINDOW - 1 :]
    enough = in_one_text & (within(named > NAME) >= MIN_LITERALS)
    key = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        key = mixed(key, plain[i : i + n])
    at = np.flatnonzero(enough if of_question else in_one_text & (within(plain > NAME) >= MIN_LITERALS))
    with_names = np.flatnonzero(enough & (within(named == NAME) > 0))
    named_key = np.zeros(len(with_names), np.uint64)
    for i in range(WINDOW):
        named_key = mixed(named_key, named[with_names + i])
    return np.append(at, with_names), np.append(key[at], named_key), np.repeat([False, True], [len(at), len(with_names)])


def text_groups(texts: pd.Series, chars: int = 2_000_000) -> Iterator[pd.Series]:
    """The texts in groups of about so many characters; numpy works on a group at once."""
    group = texts.str.len().fillna(0).cumsum() // chars
    for _, own in texts.groupby(group.to_numpy()):
        yield own


def template_windows(text: Column, known: np.ndarray | None = None, of_question: bool = False) -> Column:
    """array of (at, key, slots): each window's position, hash and the values in its placeholders.

    ``known``: sorted hashes; other windows are left out.
    """

    @F.pandas_udf("array<struct<at int, key long, slots array<string>>>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        code = Memo(word_code)
        for batch in batches:
            out = []
            for texts in text_groups(batch):
                words, codes, doc = coded_words(texts, code)
                plain, named = templates(codes, doc)
                at, key, is_named = windows(plain, named, doc, of_question)
                if known is not None and len(at):
                    hit = known[np.minimum(np.searchsorted(known, key), len(known) - 1)] == key
                    at, key, is_named = at[hit], key[hit], is_named[hit]
                starts = np.searchsorted(doc, np.arange(len(texts)))
                found = [[] for _ in texts]
                for a, own, k, by_name in zip(at.tolist(), doc[at].tolist(), key.view(np.int64).tolist(), is_named.tolist()):
                    template = (named if by_name else plain)[a : a + WINDOW].tolist()
                    slots = [word.strip(EDGE).lower() for word, t in zip(words[a : a + WINDOW], template) if t <= NAME]
                    found[own].append({"at": a - int(starts[own]), "key": k, "slots": slots})
                out += found
            yield pd.Series(out, dtype=object)

    return of(text)


def tokens(text: str | None) -> list[str]:
    return TOKEN.findall(SPACELESS.sub(r" \1 ", (text or "").lower()))


def hashes(words: list[str], code: Memo) -> np.ndarray:
    return np.fromiter(map(code.__getitem__, words), np.uint64, len(words))


def is_vague(words: list[str]) -> bool:
    """Whether other texts have these words in a row by chance."""
    return len(words) < 3 or len(words) <= FEW_WORDS and all(map(SHORT_WORD.fullmatch, words))


def runs(codes: np.ndarray, lengths: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """(length, hash of each run of so many tokens) for rising lengths, as far as the text is long enough."""
    key = np.zeros(len(codes), np.uint64)
    wanted = set(lengths)
    for i in range(min(max(lengths, default=0), len(codes))):
        key = mixed(key[: len(codes) - i], codes[i:])
        if i + 1 in wanted:
            yield i + 1, key


def whole_question(text: Column) -> Column:
    """struct(length, key, alone) of a question with few windows: its number of tokens, their hash and
    whether it must be a whole sentence; null for others."""

    @F.pandas_udf("length int, key long, alone boolean")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        code, token = Memo(word_code), Memo(xxhash.xxh64_intdigest)
        for batch in batches:
            rows = []
            for text in batch:
                _, codes, doc = coded_words([text], code)
                at = windows(*templates(codes, doc), doc, of_question=True)[0]
                words = tokens(text) if len(np.unique(at)) < FEW_WINDOWS else []
                alone = is_vague(words)
                found = [(n, int((key ^ ALONE if alone else key).view(np.int64)[0]), alone) for n, key in runs(hashes(words, token), [len(words)])]
                rows += found or [(None, None, None)]
            found = pd.DataFrame(rows, columns=["length", "key", "alone"])
            yield found.astype({"length": "Int64", "key": "Int64", "alone": "boolean"})

    return of(text)


def token_runs(text: Column, lengths: list[int], alone: list[int], known: np.ndarray | None) -> Column:
    """array of (length, key) of the different runs of tokens: anywhere those of ``lengths``, and whole
    sentences those of ``alone``. ``known``: sorted hashes, others are left out."""

    @F.pandas_udf("array<struct<length int, key long>>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        token = Memo(xxhash.xxh64_intdigest)

        def all_runs(text: str | None) -> Iterator[tuple[int, np.ndarray]]:
            if lengths:
                yield from runs(hashes(tokens(text), token), lengths)
            for sentence in SENTENCE_END.split(text or "") if alone else []:
                # A token has a character at least, so long sentences need no splitting.
                if len(sentence) < 100 * max(alone) and len(words := tokens(sentence)) in alone:
                    yield from ((n, key ^ ALONE) for n, key in runs(hashes(words, token), [len(words)]))

        for batch in batches:
            out = []
            for text in batch:
                found = set()
                for n, key in all_runs(text):
                    if known is not None:
                        key = key[known[np.minimum(np.searchsorted(known, key), len(known) - 1)] == key]
                    found.update((n, k) for k in key.view(np.int64).tolist())
                out.append([{"length": n, "key": k} for n, k in found])
            yield pd.Series(out)

    return of(text)


def find_whole_questions(docs: DataFrame, benchmark: DataFrame, id_col: str, text_col: str, item_col: str, item_text_col: str) -> DataFrame | None:
    """(doc_id, text_hash, item_id, coverage) of the questions with few windows; None if there are none."""
    short = benchmark.select(F.col(item_col).alias("item_id"), whole_question(F.col(item_text_col)).alias("q"))
    short = short.select("item_id", "q.*").filter("key is not null").distinct()
    lengths = [(r["length"], r["alone"]) for r in short.select("length", "alone").distinct().collect()]
    if not lengths:
        return None
    known = None
    if short.count() <= MAX_KNOWN_WINDOWS:
        known = np.sort(short.select("key").distinct().toPandas()["key"].to_numpy(np.int64).view(np.uint64))
        short = F.broadcast(short)
    found = token_runs(F.col(text_col), sorted(n for n, alone in lengths if not alone), sorted(n for n, alone in lengths if alone), known)
    own = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.inline(found))
    return own.join(short, ["length", "key"]).select("doc_id", "text_hash", "item_id", F.lit(1.0).alias("coverage"))


def agreed_windows(found: Column) -> Column:
    """How many of a question's windows were found; none if one of its values became two."""
    pairs = F.array_distinct(F.flatten(found["pairs"]))
    values = F.array_distinct(F.transform(pairs, lambda p: p["was"]))
    return F.when(F.size(values) == F.size(pairs), F.size(F.array_distinct(found["item_at"]))).otherwise(0)


def find_questions(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(doc_id, text_hash, item_id, coverage) of every document and question found in it.

    ``text_hash`` is ``xxhash64`` of the document's text; with the id it tells rows apart whose
    ids repeat or are null.
    """
    items = benchmark.select(F.col(item_col).alias("item_id"), F.xxhash64(item_text_col).alias("item"),
                             F.inline(template_windows(F.col(item_text_col), of_question=True))).distinct()
    items = items.toDF("item_id", "item", "item_at", "key", "item_slots")
    total = F.size(F.collect_set("item_at").over(W.partitionBy("item_id", "item")))
    items = items.withColumn("total", total)
    known = None
    if items.count() <= MAX_KNOWN_WINDOWS:
        keys = items.select("key").distinct().toPandas()["key"].to_numpy(np.int64).view(np.uint64)
        known = np.sort(keys) if len(keys) else np.zeros(1, np.uint64)
        items = F.broadcast(items)
    own = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
                      F.inline(template_windows(F.col(text_col), known)))
    met = own.join(items, "key").withColumn("shift", F.col("at") - F.col("item_at"))
    # Slots of windows with the same hash pair up in order.
    pairs = F.arrays_zip(F.col("item_slots").alias("was"), F.col("slots").alias("is"))
    doc_item = ["doc_id", "text_hash", "item_id", "item", "total"]
    aligned = met.groupBy(*doc_item, "shift").agg(F.collect_set(F.struct("item_at", pairs.alias("pairs"))).alias("windows"))
    order = W.partitionBy(*doc_item).orderBy("shift")
    apart = F.coalesce(F.col("shift") - F.lag("shift").over(order) > MAX_SHIFT, F.lit(True))
    placed = aligned.withColumn("apart", apart.cast("int")).withColumn("occurrence", F.sum("apart").over(order))
    placed = placed.withColumn("own", agreed_windows(F.col("windows")))
    found = placed.groupBy(*doc_item, "occurrence").agg(
        F.max("own").alias("own"), F.sort_array(F.collect_list(F.struct(F.size("windows").alias("n"), "shift", "windows")), False).alias("shifts"))
    # The best alignment first; each further one adds the windows still missing.
    added = F.aggregate("shifts", F.slice(F.col("shifts")[0]["windows"], 1, 0), lambda have, s: F.concat(
        have, F.filter(s["windows"], lambda w: ~F.array_contains(have["item_at"], w["item_at"]))))
    found = found.withColumn("n", F.greatest("own", agreed_windows(added))).filter(F.col("n") >= MIN_COVERAGE * F.col("total"))
    found = found.select("doc_id", "text_hash", "item_id", (F.col("n") / F.col("total")).alias("coverage"))
    whole = find_whole_questions(docs, benchmark, id_col, text_col, item_col, item_text_col)
    found = found.unionByName(whole) if whole is not None else found
    return found.groupBy("doc_id", "text_hash", "item_id").agg(F.max("coverage").alias("coverage"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that contain a benchmark question."""
    found = find_questions(docs, benchmark, id_col, text_col).select(F.col("doc_id").alias("id"), "text_hash").distinct().alias("found")
    own = docs.alias("own")
    same = F.col(f"own.{id_col}").eqNullSafe(F.col("found.id")) & (F.xxhash64(F.col(f"own.{text_col}")) == F.col("found.text_hash"))
    return own.join(found, same, "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document that holds a question of the benchmark, with the question and its coverage."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return find_questions(read_documents(spark, data_dir), benchmark).select("doc_id", "item_id", "coverage")
