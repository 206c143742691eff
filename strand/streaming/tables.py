"""Streams kept in stored tables that every batch updates.

Each job merges its batches into a :class:`KeyedStore`, or writes them to a folder of their own,
so late messages, restarts and retried batches leave the same table as one pass over everything.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strand.functions.text import decode_utf8, interval_start
from strand.operators.keyed_store import KeyedStore, newest_row
from strand.operators.messages import MESSAGE_ID, position_reports
from strand.sources.feeds import ENVELOPE
from strand.streaming.jobs import open_stream, start_query, write_batch
from strand.workspace import read_written

LATEST_REPORT = T.StructType(
    [T.StructField("row_key", T.StringType()), T.StructField("fields", T.ArrayType(T.StringType()))]
    + [ENVELOPE[c] for c in ("msg_ts", "topic", "part_id", "msg_offset")]
)


def latest_report_store(spark: SparkSession, path: str, buckets: int = 64) -> KeyedStore:
    """The table of every terminal's newest position report."""
    return KeyedStore(spark, path, LATEST_REPORT, ("row_key",), newest_row(["row_key"], ["msg_ts", *MESSAGE_ID]), buckets)


def run_latest_reports(
    spark: SparkSession,
    source: str,
    out_root: str,
    checkpoint: str,
    topics: Iterable[str] | None = None,
    buckets: int = 64,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep each terminal's newest valid position report in the table ``<out_root>/latest``.

    Invalid reports are set aside by topic, partition and offset in ``invalid/batch_id=N``.
    Late older reports, restarts and retried batches leave the same table.
    """
    stream = open_stream(spark, source, topics, max_files_per_trigger)
    store = latest_report_store(spark, f"{out_root}/latest", buckets)

    def batch(df: DataFrame, batch_id: int) -> None:
        reports = position_reports(df)
        write_batch(reports.where(~F.col("valid")).select(*MESSAGE_ID), out_root, "invalid", batch_id)
        store.merge(reports.where("valid"), batch_id)

    return start_query(stream, batch, checkpoint, trigger)


def read_invalid_reports(spark: SparkSession, out_root: str) -> DataFrame:
    return read_written(spark, f"{out_root}/invalid", "topic STRING, part_id INT, msg_offset BIGINT")


SESSION = T.StructType(
    [T.StructField("terminal", T.StringType()), T.StructField("started_at", T.TimestampType()),
     T.StructField("ended_at", T.TimestampType()), T.StructField("n_messages", T.LongType())]
)
SESSION_GAP_SECONDS = 300


def join_sessions(rows: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of each terminal from spans of its activity: spans that follow each other by
    ``gap_seconds`` or less become one, and their messages add up."""
    by_start = Window.partitionBy("terminal").orderBy("started_at", "ended_at")
    last_end = F.max("ended_at").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.unix_micros("started_at") - F.unix_micros(last_end) > gap_seconds * 1_000_000, F.lit(True))
    numbered = rows.withColumn("_apart", apart.cast("int")).withColumn("_session", F.sum("_apart").over(by_start))
    return numbered.groupBy("terminal", "_session").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("n_messages").alias("n_messages")
    ).drop("_session")


def activity(feed: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Spans of each terminal's messages within aligned intervals of ``gap_seconds``. Messages in
    one interval are always of one session, so tasks collapse busy terminals before the shuffle."""
    seen = feed.where(F.col("msg_key").isNotNull()).select(decode_utf8(F.col("msg_key")).alias("terminal"), "msg_ts")
    return seen.groupBy("terminal", interval_start(F.col("msg_ts"), gap_seconds).alias("_interval")).agg(
        F.min("msg_ts").alias("started_at"), F.max("msg_ts").alias("ended_at"), F.count(F.lit(1)).alias("n_messages")
    ).drop("_interval")


def session_store(spark: SparkSession, path: str, buckets: int = 64) -> KeyedStore:
    """The table of all terminals' sessions."""
    return KeyedStore(spark, path, SESSION, ("terminal",), join_sessions, buckets)


def run_terminal_sessions(
    spark: SparkSession,
    source: str,
    out_root: str,
    checkpoint: str,
    topics: Iterable[str] | None = None,
    buckets: int = 64,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the table ``<out_root>/sessions`` of when each terminal was online.

    Every message with a key counts, whatever its value. A late one may join two sessions.
    """
    store = session_store(spark, f"{out_root}/sessions", buckets)
    stream = open_stream(spark, source, topics, max_files_per_trigger)
    return start_query(stream, lambda df, batch_id: store.merge(activity(df), batch_id), checkpoint, trigger)


ENRICHED = "topic STRING, part_id INT, msg_offset BIGINT, msg_ts TIMESTAMP, row_key STRING, name STRING, city STRING, msg_value STRING"


def with_sender(messages: DataFrame, history: DataFrame) -> DataFrame:
    """Chat messages with their sender's name and city as they were when the message was written.

    ``history`` has a row per profile and period (``row_key, valid_from, valid_to, name, city``, times
    in epoch ms, the end excluded). The key ``u0030000012`` belongs to profile ``up003-0000012``; messages
    with other keys have no profile and are not joined, so they do not gather in one task.
    """
    key = decode_utf8(F.col("msg_key"))
    row_key = F.when(key.rlike(r"\Au[0-9]{10}\z"), F.concat(F.lit("up"), F.substring(key, 2, 3), F.lit("-"), F.substring(key, 5, 7)))
    own = messages.select(*MESSAGE_ID, "msg_ts", row_key.alias("row_key"), decode_utf8(F.col("msg_value")).alias("msg_value"))
    at = F.floor(F.unix_micros("msg_ts") / 1000)
    then = (at >= F.col("valid_from")) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    periods = history.select(F.col("row_key").alias("_key"), "valid_from", "valid_to", "name", "city")
    known = own.where(F.col("row_key").isNotNull()).join(periods, (F.col("row_key") == F.col("_key")) & then, "left")
    none = F.lit(None).cast("string")
    others = own.where(F.col("row_key").isNull()).withColumns({"name": none, "city": none})
    columns = [c.split()[0] for c in ENRICHED.split(", ")]
    return known.select(*columns).unionByName(others.select(*columns))


def run_chat_profiles(
    spark: SparkSession,
    source: str,
    history: DataFrame,
    out_root: str,
    checkpoint: str,
    topics: Iterable[str] | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Write every chat message with its sender's profile to ``<out_root>/messages``, a folder per batch.

    ``history`` should be a stored table, as every batch reads it.
    """
    stream = open_stream(spark, source, topics, max_files_per_trigger)

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(with_sender(df, history), out_root, "messages", batch_id)

    return start_query(stream, batch, checkpoint, trigger)


def read_chat_profiles(spark: SparkSession, out_root: str) -> DataFrame:
    return read_written(spark, f"{out_root}/messages", ENRICHED)
