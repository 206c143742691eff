"""Batch operators over message feeds: splitting, offsets, start positions, publishing order.

All of them are column expressions, aggregates or joins against small per-partition
tables, so they run the same way over a stored feed and inside a streaming micro-batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strand.functions.ranking import number_rows
from strand.functions.text import decode_utf8, interval_start, split_fields

MESSAGE_ID = ["topic", "part_id", "msg_offset"]


def split_messages(feed: DataFrame, delimiter: str, pos_name: str, item_name: str) -> DataFrame:
    """One row per field of each decoded ``msg_value``, split the way Java's ``String.split``
    does on a one-character delimiter: ``topic, part_id, msg_offset, <pos>, <item>``.

    ``pos`` is 1-based. Null values give no rows; an empty value gives one empty field.
    """
    fields = split_fields(decode_utf8(F.col("msg_value")), delimiter)
    return feed.select(*MESSAGE_ID, F.posexplode(fields).alias("_p", item_name)).select(
        *MESSAGE_ID, (F.col("_p") + 1).cast("int").alias(pos_name), item_name
    )


def message_words(feed: DataFrame) -> DataFrame:
    """Words of every message, split on the single space only."""
    return split_messages(feed, " ", "word_no", "word")


def log_records(feed: DataFrame) -> DataFrame:
    """Log records packed into each message, split on ``;`` with no quoting or trimming."""
    return split_messages(feed, ";", "record_no", "record")


def word_counts(feed: DataFrame, seconds: int = 5) -> DataFrame:
    """Occurrences of each word per ``seconds``-long interval of ``msg_ts``: ``batch_start, word, n``.

    Only words are shuffled, after a map-side partial count.
    """
    fields = split_fields(decode_utf8(F.col("msg_value")), " ")
    words = feed.select(
        interval_start(F.col("msg_ts"), seconds).alias("batch_start"), F.explode(fields).alias("word")
    )
    return words.groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("n"))


def trending_words(feed: DataFrame, minutes: int = 10, windows_before: int = 6, top: int = 10) -> DataFrame:
    """The ``top`` words of every window of ``minutes`` that rose most against the windows before it.

    ``n`` and ``n_before`` count messages that hold the word, in the window and in the
    ``windows_before`` ones before; ``rise`` is ``n / (n_before + windows_before)``. The empty word is
    left out, and ties go to the lower word. Messages are counted per window and word
    first, so what follows has at most one row for each window of a word.
    """
    width = minutes * 60
    held = F.array_distinct(split_fields(decode_utf8(F.col("msg_value")), " "))
    words = feed.select(interval_start(F.col("msg_ts"), width).alias("window_start"), F.explode(held).alias("word"))
    counts = words.where(F.col("word") != "").groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("word").orderBy(F.unix_seconds("window_start")).rangeBetween(-windows_before * width, -1)
    risen = counts.withColumn("n_before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    risen = risen.withColumn("rise", F.col("n") / (F.col("n_before") + windows_before))
    best = Window.partitionBy("window_start").orderBy(F.desc("rise"), "word")
    return risen.withColumn("pos", F.row_number().over(best)).where(F.col("pos") <= top).select(
        "window_start", "pos", "word", "n", "n_before", "rise"
    )


def interval_message_stats(feed: DataFrame, seconds: int = 5) -> DataFrame:
    """Per interval of ``msg_ts``: ``batch_start, n_messages, n_null``."""
    return feed.groupBy(interval_start(F.col("msg_ts"), seconds).alias("batch_start")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(F.col("msg_value").isNull(), 1)).alias("n_null"),
    )


def ingest_stats(feed: DataFrame, seconds: int = 5) -> DataFrame:
    """Per interval of ``msg_ts``: messages, records the ingest keeps, empty records and
    null values, computed per message and summed (no record rows are materialised)."""
    fields = split_fields(decode_utf8(F.col("msg_value")), ";")
    per_msg = feed.select(
        interval_start(F.col("msg_ts"), seconds).alias("batch_start"),
        F.coalesce(F.size(fields), F.lit(0)).alias("_recs"),
        F.coalesce(F.size(F.filter(fields, lambda r: r == "")), F.lit(0)).alias("_empty"),
        F.col("msg_value").isNull().cast("int").alias("_null"),
    )
    return per_msg.groupBy("batch_start").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.sum("_recs").cast("long").alias("n_records"),
        F.sum("_empty").cast("long").alias("n_empty"),
        F.sum("_null").cast("long").alias("n_null"),
    )


# Six whole numbers and five decimals, as vehicle terminals send them.
POSITION_REPORT = r"\A-?[0-9]+(,-?[0-9]+){5}(,-?[0-9]+(\.[0-9]+)?){5}\z"


def position_reports(feed: DataFrame) -> DataFrame:
    """Every message with ``row_key`` (its key as text), ``fields`` (the texts between its commas)
    and ``valid``: whether it has a key and exactly the fields of a position report."""
    value = decode_utf8(F.col("msg_value"))
    valid = F.col("msg_key").isNotNull() & F.coalesce(value.rlike(POSITION_REPORT), F.lit(False))
    return feed.select(
        decode_utf8(F.col("msg_key")).alias("row_key"), F.split(value, ",").alias("fields"), "msg_ts", *MESSAGE_ID, valid.alias("valid")
    )


# Offsets of one partition that one task compares, however long the partition is.
SLICE_OFFSETS = 1_000_000


def without_retries(feed: DataFrame, slice_offsets: int = SLICE_OFFSETS) -> DataFrame:
    """``feed`` without producer retries: messages whose key and value equal those of the message
    before them in their partition, be it a retry itself or not.

    Partitions are cut into slices by offset, so that one with most of the messages is compared
    by many tasks. Each slice also gets the last message of the one before it. That takes
    one row per slice, which is broadcast: some megabytes for a million million messages.
    """
    cut = F.floor(F.col("msg_offset") / slice_offsets)
    slices = feed.groupBy("topic", "part_id", cut.alias("_slice")).agg(F.max("msg_offset").alias("msg_offset"))
    after = Window.partitionBy("topic", "part_id").orderBy("_slice")
    handed_on = slices.withColumn("_slice", F.lead("_slice").over(after)).where(F.col("_slice").isNotNull())
    handed_on = feed.join(F.broadcast(handed_on), MESSAGE_ID).withColumn("_handed_on", F.lit(True))
    own = feed.withColumns({"_slice": cut, "_handed_on": F.lit(False)})
    order = Window.partitionBy("topic", "part_id", "_slice").orderBy("msg_offset")
    content = F.struct("msg_key", "msg_value")
    is_retry = F.lag(content).over(order).eqNullSafe(content)
    compared = own.unionByName(handed_on).withColumn("_retry", is_retry)
    return compared.where(~F.col("_retry") & ~F.col("_handed_on")).select(*feed.columns)


def partition_offsets(feed: DataFrame) -> DataFrame:
    """Per topic partition: ``earliest_offset``, ``end_offset`` (highest + 1), ``n_messages``."""
    return feed.groupBy("topic", "part_id").agg(
        F.min("msg_offset").alias("earliest_offset"),
        (F.max("msg_offset") + 1).alias("end_offset"),
        F.count(F.lit(1)).alias("n_messages"),
    )


def start_at_time(feed: DataFrame, instant: dt.datetime) -> DataFrame:
    """Messages of each partition from the first offset created at or after ``instant``.

    Later offsets are read even when their ``msg_ts`` is earlier (late messages); a
    partition with nothing at or after ``instant`` contributes nothing. The table of starts has
    one row per partition, so it is broadcast and the feed stays where it is.
    """
    starts = (
        feed.where(F.col("msg_ts") >= F.lit(instant))
        .groupBy("topic", "part_id")
        .agg(F.min("msg_offset").alias("_start"))
    )
    return feed.join(F.broadcast(starts), ["topic", "part_id"]).where(
        F.col("msg_offset") >= F.col("_start")
    ).drop("_start")


def from_positions(feed: DataFrame, positions: DataFrame) -> DataFrame:
    """Messages at or above a per-partition ``next_offset``; partitions without a position
    are read from their oldest message. ``positions`` has one row per partition."""
    pos = F.broadcast(positions.select("topic", "part_id", "next_offset"))
    joined = feed.join(pos, ["topic", "part_id"], "left")
    return joined.where(
        F.col("next_offset").isNull() | (F.col("msg_offset") >= F.col("next_offset"))
    ).drop("next_offset")


def sequential_keys(feed: DataFrame, order: list[str]) -> DataFrame:
    """Add ``msg_seq``: 1, 2, 3, ... in ``order`` (which must identify a message), computed
    by range-partitioned sort and per-partition offsets, never in one task."""
    return number_rows(feed, order, name="msg_seq")
