"""Conversations cut into training windows of a token budget, in DataFrame functions only.

Running sums of the turns' tokens cut a conversation into spans of whole turns, each filled up to
the budget. A reply stays with the turn before it where both fit one window. Every window
holds the system turn if the conversation opens with one, some turns of the span before as
history, and its own span. The loss mask covers the assistant's texts of the own span alone, so
each counts once however often it is repeated as history.

A turn is written ``<|turn|>role<|text|>text<|end|>``. Control strings inside roles and texts
get a backslash after their bracket, which ``unescape`` takes out again.

Turns follow the column ``turn``, ties by role and text. Null roles and texts are empty. A turn
larger than the budget has a window of its own that exceeds it. After every ``BLOCK`` turns of a
conversation a new span begins, so that no more of them are gathered at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# What follows the bracket of a control string: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
CONTROL = r"(?=\||/?s>|/?INST\]|/?SYS>>)"
BUDGET = 1024
HISTORY = 256
BLOCK = 1024


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2")


def estimated_tokens(text: Column) -> Column:
    """A token for every four characters, and one for every two bytes that characters take beyond
    their first, as tokenizers cut scripts other than the Latin one into more pieces."""
    return F.ceil(F.length(text) / 4 + (F.octet_length(text) - F.length(text)) / 2)


def fill_spans(turns: DataFrame) -> DataFrame:
    """``turns`` with ``span``, which rises where a new span begins. They have conv_id, block, place,
    ``own`` (tokens), ``need`` (tokens that must fit as well for it to begin here) and ``room``."""
    rest = [c for c in turns.columns if c not in ("conv_id", "block")]
    start = F.struct(F.lit(0).cast("long").alias("used"), F.lit(0).alias("span"), F.array().cast("array<int>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        full = (state["used"] > 0) & (state["used"] + turn["need"] > turn["room"])
        span = state["span"] + full.cast("int")
        used = F.when(full, turn["own"]).otherwise(state["used"] + turn["own"])
        return F.struct(used.alias("used"), span.alias("span"), F.concat(state["spans"], F.array(span)).alias("spans"))

    blocks = turns.groupBy("conv_id", "block").agg(F.array_sort(F.collect_list(F.struct("place", *[c for c in rest if c != "place"]))).alias("t"))
    spans = F.aggregate("t", start, add, lambda state: state["spans"])
    each = blocks.select("conv_id", "block", F.explode(F.arrays_zip(F.col("t"), spans.alias("span"))).alias("x"))
    return each.select("conv_id", "block", "x.t.*", "x.span")


def windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY, tokens=estimated_tokens) -> DataFrame:
    """(conv_id, window, formatted, fresh, loss) from rows of (conv_id, turn, role, text).

    ``fresh`` is where the window's own span begins in ``formatted``; ``loss`` lists the
    positions and lengths of the texts to learn. Both count characters from 0.
    """
    own = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    own = own.withColumn("body", escape(F.col("text"))).withColumn("head", F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT)))
    own = own.withColumn("tokens", tokens(F.concat("head", "body", F.lit(END))))
    talk = W.partitionBy("conv_id")
    order = talk.orderBy("turn", "role", "text").rowsBetween(W.unboundedPreceding, 0)
    own = own.withColumn("place", F.row_number().over(talk.orderBy("turn", "role", "text"))).withColumn("upto", F.sum("tokens").over(order))
    own = own.withColumn("system", (F.col("place") == 1) & (F.col("role") == "system")).drop("text", "turn")
    fixed = F.max(F.when(F.col("system"), F.col("tokens")).otherwise(0)).over(talk)
    own = own.withColumn("left", budget - fixed)  # for all but the system turn
    own = own.withColumn("room", F.greatest(F.lit(1), F.col("left") - history)).withColumn("own", F.when(F.col("system"), 0).otherwise(F.col("tokens")))
    after = talk.orderBy("place")
    with_reply = F.col("own") + F.lead("own").over(after)
    waits = (F.col("role") != "assistant") & (F.lead("role").over(after) == "assistant") & (with_reply <= F.col("room"))
    own = own.withColumn("need", F.when(waits, with_reply).otherwise(F.col("own"))).withColumn("whole", F.max("upto").over(talk) <= budget)
    own = fill_spans(own.withColumn("block", F.floor((F.col("place") - 1) / BLOCK)))
    own = own.withColumn("window", F.when(F.col("whole"), 1).otherwise(F.dense_rank().over(talk.orderBy("block", "span"))))
    own = own.withColumn("windows", F.max("window").over(talk)).withColumn("span_end", F.max("upto").over(W.partitionBy("conv_id", "window")))
    # History takes what the next window's own span leaves of the budget.
    own = own.withColumn("taken", F.sum("own").over(W.partitionBy("conv_id", "window")))
    own = own.withColumn("next_taken", F.max("taken").over(talk.orderBy("window").rangeBetween(1, 1)))
    recent = F.col("span_end") - F.col("upto") + F.col("tokens") <= F.least(F.lit(history), F.col("left") - F.col("next_taken"))
    used = (
        F.when(F.col("system"), F.sequence("window", "windows"))
        .when(recent & (F.col("window") < F.col("windows")), F.array("window", F.col("window") + 1))
        .otherwise(F.array("window"))
    )
    placed = own.withColumn("into", F.explode(used)).withColumn("new", F.col("into") == F.col("window"))
    piece = F.struct("place", "head", "body", "new", (F.col("new") & (F.col("role") == "assistant")).alias("learn"))
    # One window's turns: no more than the budget, or one large turn.
    grouped = placed.groupBy("conv_id", F.col("into").alias("window")).agg(F.array_sort(F.collect_list(piece)).alias("p"))
    size = lambda p: F.length(p["head"]) + F.length(p["body"]) + len(END)
    before = lambda i: F.aggregate(F.slice("p", F.lit(1), i), F.lit(0), lambda n, p: n + size(p))
    spans = F.transform("p", lambda p, i: F.struct(p["learn"].alias("learn"), (before(i) + F.length(p["head"])).alias("start"), F.length(p["body"]).alias("length")))
    return grouped.select(
        "conv_id", "window",
        F.array_join(F.transform("p", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "").alias("formatted"),
        F.aggregate("p", F.lit(0), lambda n, p: n + F.when(p["new"], 0).otherwise(size(p))).alias("fresh"),
        F.transform(F.filter(spans, lambda s: s["learn"]), lambda s: F.struct(s["start"].alias("start"), s["length"].alias("length"))).alias("loss"),
    )


def read_turns() -> Column:
    """array of (role, text): the turns of a window's own span, read back from ``formatted``."""
    fresh = F.expr("substring(formatted, fresh + 1)")
    parts = F.filter(F.split(fresh, r"<\|end\|>"), lambda p: p != "")
    text_at = lambda p: F.instr(p, F.lit(TEXT))
    return F.transform(parts, lambda p: F.struct(
        unescape(F.substring(p, F.lit(len(TURN) + 1), text_at(p) - len(TURN) - 1)).alias("role"),
        unescape(F.substring(p, text_at(p) + len(TEXT), F.length(p))).alias("text"),
    ))


def read_targets() -> Column:
    """The texts under a window's loss mask, one after another."""
    return F.array_join(F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"]))), "")


def digest(formatted: DataFrame) -> DataFrame:
    """Per conversation, what its windows give when read back: counts and digests of turns and targets."""
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = formatted.withColumn("turns", read_turns()).select(
        "conv_id", F.length("formatted").cast("long").alias("chars"), F.size("turns").cast("long").alias("n"),
        F.struct("window", F.array_join(said, "").alias("said"), read_targets().alias("learnt")).alias("w"),
    )
    whole = read.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.array_sort(F.collect_list("w")).alias("w"))
    learnt = F.array_join("w.learnt", "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(F.array_join("w.said", ""), 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"), "formatted_chars",
    )
