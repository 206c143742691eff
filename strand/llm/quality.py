"""Quality rules as a short-circuit cascade, in DataFrame functions only.

A document is rejected once any rule holds for it, and further rules are not evaluated. The order
does not change which documents are kept, only what that costs. Every rule is first run on a
sample of documents that pass the base rule, as often as it takes for its own cost to stand out from
that of running a job, and rules that reject the most for each second come first. Rejected
documents name the first rule that holds in the order in which rules are declared, so the
result does not depend on any measured time.

Words are runs of characters other than ASCII white space. Null and empty texts have none and
fail the base rule. Each row is judged by its text alone.
"""

from __future__ import annotations

import time
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strand.llm.common import read_documents
from strand.workspace import cut_lineage

SPACE = r"[\x20\x09-\x0D]"
SPACES = " \t\n\x0b\x0c\r"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SAMPLE_DOCS = 2_000
# A rule is run on its sample so many times in one job.
REPEATS = 30

# Each rule says when a document is poor, from the text and the counts of ``with_counts``.
RULES = {
    "symbols": "n_symbols > 0.1 * n_words",
    "word length": "word_chars < 2.5 * n_words or word_chars > 12 * n_words",
    "repeated lines": "n_dup_lines >= 3 and 2 * n_dup_lines > regexp_count(text, '\\n') + 1",
    "shouting": r"2 * regexp_count(text, '\\p{Lu}') > regexp_count(text, '\\p{L}')",
    "exclamations": "2 * regexp_count(text, '!') > n_words",
    "few letters": r"4 * regexp_count(text, '\\p{L}') < 2 * word_chars",
}


def with_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(row, text, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words), ``row`` being the input row.

    ``n_repeat_words`` counts the words in windows of three words that occur twice or more,
    the first time included. Windows are told apart by 64-bit hashes.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    own = docs.select(F.struct("*").alias("row"), text.alias("text"), F.btrim(text, F.lit(SPACES)).alias("trimmed"))
    words = F.when(F.col("trimmed") == "", F.array().cast("array<string>")).otherwise(F.split("trimmed", SPACE + "+"))
    own = own.select("row", "text", words.alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    own = own.select(
        "row", "text", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        lines.alias("lines"), F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    windows = F.transform("hashes", lambda h, i: F.xxhash64(h, F.get("hashes", i + 1), F.get("hashes", i + 2)))
    own = own.withColumn("windows", F.slice(windows, F.lit(1), F.greatest(F.size("hashes") - 2, F.lit(0)))).drop("hashes")
    # Only texts in which some window repeats are sorted, by window and then by position.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    own = own.withColumn("placed", F.when(repeats, F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))))
    twice = F.filter("placed", lambda p, k: F.coalesce((F.get("placed", k - 1)["w"] == p["w"]) | (F.get("placed", k + 1)["w"] == p["w"]),
                                                       F.get("placed", k - 1)["w"] == p["w"], F.get("placed", k + 1)["w"] == p["w"]))
    own = own.withColumn("at", F.sort_array(F.transform(twice, lambda p: p["i"])))
    # A window adds the words that the window before it does not cover.
    added = F.transform("at", lambda a, k: F.least(F.lit(3), a - F.coalesce(F.get("at", k - 1), F.lit(-3))).cast("long"))
    return own.select(
        "row", "text", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(added, F.lit(0).cast("long"), lambda a, b: a + b), F.lit(0).cast("long")).alias("n_repeat_words"),
    )


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def order_rules(counted: DataFrame, rules: dict[str, str] = RULES, sample_docs: int = SAMPLE_DOCS) -> list[str]:
    """The names of the rules by rejected documents per second, on about ``sample_docs`` documents."""
    share = min(1.0, sample_docs / max(1, counted.count()))
    sample = counted.drop("row").filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    # Stored before it is filtered: Spark would otherwise copy the counts' whole computation into the filter.
    sample = cut_lineage(sample).filter(~base_failed())
    repeated = sample.withColumn("again", F.explode(F.sequence(F.lit(1), F.lit(REPEATS))))

    def run(condition: str) -> tuple[float, int]:
        times = []
        for _ in range(3):
            began = time.perf_counter()
            # A count over all repeats; as a filter, Spark would evaluate the rule once for each document.
            rejected = repeated.agg(F.count_if(F.expr(condition))).first()[0]
            times.append(time.perf_counter() - began)
        return min(times), rejected

    idle, _ = run("again < 0")
    worth = {}
    for name, condition in rules.items():
        seconds, rejected = run(condition)
        worth[name] = rejected / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda name: -worth[name])


def first_rejection(order: Iterable[str], rules: dict[str, str] = RULES) -> Column:
    """The name of the first rule that holds, or null; later ones are not evaluated."""
    cascade = F.when(F.lit(False), F.lit(None).cast("string"))
    for name in order:
        cascade = cascade.when(F.expr(rules[name]), F.lit(name))
    return cascade


def judge(docs: DataFrame, text_col: str = "text", rules: dict[str, str] = RULES) -> DataFrame:
    """The columns of ``with_counts`` with base_failed, rejected_by and kept."""
    counted = with_counts(docs, text_col)
    order = order_rules(counted, rules)
    judged = counted.withColumn("base_failed", base_failed())
    judged = judged.withColumn("kept", ~F.col("base_failed") & first_rejection(order, rules).isNull())
    named = F.when(F.col("base_failed"), "base").when(~F.col("kept"), first_rejection(rules, rules))
    return judged.withColumn("rejected_by", named)


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts and verdict."""
    judged = judge(read_documents(spark, data_dir).select("doc_id", "text"))
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by")
