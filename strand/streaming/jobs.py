"""Streaming jobs: word count, log ingest, warehouse table, rate-limited intake, latest start.

Every job reads a feed as a stream with a declared schema, does its work per micro-batch
inside ``foreachBatch`` (or a file sink), and keeps its progress in a checkpoint folder.
Per-batch outputs go to ``<out_root>/<kind>/batch_id=N`` and are written with overwrite,
so a batch that Spark retries replaces its own folder instead of adding to it, and a
restart on the same checkpoint continues after the last finished batch. Batches without
data write nothing.

Counting per interval of *message* time must survive late messages that arrive in later
batches, so each batch writes partial counts and readers add the partials up; nothing is
kept in streaming state, and no message is dropped for being late.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strand.functions.ranking import number_rows
from strand.functions.text import format_second
from strand.workspace import read_written, write_once
from strand.operators.messages import (
    interval_message_stats,
    log_records,
    partition_offsets,
    word_counts,
)
from strand.sources.feeds import ENVELOPE, from_kafka, kafka_reader_options, read_feed, stream_feed, stream_path
from strand.sources.offset_ranges import file_offsets, files_with, stream_ranges

log = logging.getLogger(__name__)

RECORDS = "topic STRING, part_id INT, msg_offset BIGINT, record_no INT, record STRING"


def start_query(
    stream: DataFrame,
    fn: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None,
) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def write_batch(df: DataFrame, root: str, kind: str, batch_id: int, fmt: str = "parquet") -> None:
    target = f"{root}/{kind}/batch_id={batch_id}"
    w = df.write.mode("overwrite")
    if fmt == "text":
        w.text(target)
    else:
        w.parquet(target)


KAFKA_PREFIX = "kafka://"


def open_stream(
    spark: SparkSession,
    source: str,
    topics: Iterable[str] | None,
    max_files_per_trigger: int | None = None,
    max_messages_per_trigger: int | None = None,
    starting: str = "earliest",
    group_id: str | None = None,
    readers: int | None = None,
) -> DataFrame:
    """The feed at ``source`` as a stream in the envelope.

    ``source`` is a Parquet topic folder, or ``kafka://host:port[,host:port...]`` for a
    Kafka cluster, where ``topics`` must be named. On folders the intake cap is a file
    count and the start is the oldest file; on Kafka the cap is a message count and the
    start is ``starting`` (``earliest`` or ``latest``), read under ``group_id`` with at
    least ``readers`` parallel tasks.
    """
    if source.startswith(KAFKA_PREFIX):
        if topics is None:
            raise ValueError("name the topics to subscribe to on Kafka")
        opts = kafka_reader_options(
            source[len(KAFKA_PREFIX):],
            topics,
            starting,
            group_id=group_id,
            min_partitions=readers,
            max_offsets_per_trigger=max_messages_per_trigger,
        )
        return from_kafka(spark.readStream.format("kafka").options(**opts).load())
    return stream_feed(spark, stream_path(spark, source), topics, ENVELOPE, max_files_per_trigger)


def _at_least(df: DataFrame, readers: int | None) -> DataFrame:
    """Spread a batch over at least ``readers`` tasks, as the parallel readers of a
    consumer group would; a batch already split wider keeps its own partitions."""
    if readers and df.rdd.getNumPartitions() < readers:
        return df.repartition(readers)
    return df


def run_word_count(
    spark: SparkSession,
    source: str,
    out_root: str,
    checkpoint: str,
    topics: Iterable[str] | None = None,
    seconds: int = 5,
    console_rows: int = 10,
    interval_rows: int = 0,
    readers: int | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    group_id: str | None = None,
) -> StreamingQuery:
    """Count space-separated words per ``seconds`` interval of ``msg_ts``, batch by batch.

    Each batch writes its partial counts (``counts``), its messages per interval
    (``messages``) and one audit row (``audit``: batch id, time label, messages, words).
    It prints its ``console_rows`` highest counts. With ``interval_rows`` it prints up to so many
    of every interval instead, which are also kept under ``preview``. ``readers`` spreads each
    batch over at least that many tasks, as parallel readers of a consumer group would.
    Returns the running query; call ``awaitTermination()`` and ``stop()`` on it.
    """
    stream = open_stream(spark, source, topics, max_files_per_trigger, group_id=group_id, readers=readers)

    def batch(df: DataFrame, batch_id: int) -> None:
        if df.isEmpty():
            return
        df = _at_least(df, readers).persist()
        # The totals are observed while the outputs are written, so nothing is read again for them.
        words, messages = Observation(), Observation()
        write_batch(word_counts(df, seconds).observe(words, F.sum("n").alias("n")), out_root, "counts", batch_id)
        stats = interval_message_stats(df, seconds).observe(messages, F.sum("n_messages").alias("n"))
        write_batch(stats, out_root, "messages", batch_id)
        df.unpersist()
        audit = spark.range(1).select(
            F.lit(batch_id).cast("long").alias("batch"),
            format_second(F.current_timestamp()).alias("batch_label"),
            F.lit(messages.get["n"] or 0).cast("long").alias("n_messages"),
            F.lit(words.get["n"] or 0).cast("long").alias("n_words"),
        )
        write_batch(audit.coalesce(1), out_root, "audit", batch_id)
        written = spark.read.parquet(f"{out_root}/counts/batch_id={batch_id}")
        if interval_rows:
            print(f"-------- batch {batch_id} --------")
            write_batch(preview(written, interval_rows).orderBy("batch_start", F.desc("n")), out_root, "preview", batch_id)
            # The rows pass through the driver one file at a time.
            for r in spark.read.parquet(f"{out_root}/preview/batch_id={batch_id}").toLocalIterator():
                print(f"|{r['batch_start']}|{r['word']}|{r['n']}|")
        elif console_rows:
            print(f"-------- batch {batch_id} --------")
            written.orderBy(F.desc("n"), "batch_start", "word").show(console_rows, truncate=False)

    return start_query(stream, batch, checkpoint, trigger)


def read_word_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Word counts per interval: the sum of every batch's partial counts."""
    parts = read_written(spark, f"{out_root}/counts", "batch_start TIMESTAMP, word STRING, n BIGINT")
    return parts.groupBy("batch_start", "word").agg(F.sum("n").cast("long").alias("n"))


def read_word_count_audit(spark: SparkSession, out_root: str) -> DataFrame:
    """Per interval holding messages: label, messages, words and distinct words."""
    stored = read_written(spark, f"{out_root}/messages", "batch_start TIMESTAMP, n_messages BIGINT")
    msgs = stored.groupBy("batch_start").agg(
        F.sum("n_messages").cast("long").alias("n_messages")
    )
    words = read_word_counts(spark, out_root).groupBy("batch_start").agg(
        F.sum("n").cast("long").alias("n_words"), F.count(F.lit(1)).alias("n_distinct")
    )
    out = msgs.join(words, "batch_start", "left")
    return out.select(
        "batch_start",
        format_second(F.col("batch_start")).alias("batch_label"),
        "n_messages",
        F.coalesce("n_words", F.lit(0)).cast("long").alias("n_words"),
        F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
    )


def preview(counts: DataFrame, rows: int = 10) -> DataFrame:
    """At most ``rows`` count rows per interval.

    A rank filter over a window lets Spark cut each interval to ``rows`` per task before
    the shuffle (window group limit), so no interval is gathered whole.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("batch_start").orderBy(F.col("n").desc(), F.col("word"))
    return counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= rows).drop("_r")


def run_word_count_by_arrival(
    spark: SparkSession,
    source: str,
    out_root: str,
    checkpoint: str,
    topics: Iterable[str] | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Count words per micro-batch, the way a live stream groups messages by arrival.

    Each batch writes ``batch_time`` (when the batch ran), ``word`` and ``n`` under
    ``counts/batch_id=N``; counts restart with every batch. Run it with
    ``trigger={"processingTime": "5 seconds"}`` for 5-second batches of a live feed.
    """
    stream = open_stream(spark, source, topics, max_files_per_trigger)

    def batch(df: DataFrame, batch_id: int) -> None:
        if df.isEmpty():
            return
        from strand.functions.text import decode_utf8, split_fields

        words = df.select(F.explode(split_fields(decode_utf8(F.col("msg_value")), " ")).alias("word"))
        counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).withColumn(
            "batch_time", F.current_timestamp()
        )
        write_batch(counts, out_root, "counts", batch_id)

    return start_query(stream, batch, checkpoint, trigger)


def run_log_ingest(
    spark: SparkSession,
    source: str,
    out_root: str,
    checkpoint: str,
    topics: Iterable[str] | None = None,
    keep_index: bool = True,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Split packed log messages on ``;`` and land each batch as text files.

    Each batch's records go to ``text/batch_id=N`` as lines. With ``keep_index`` the same
    records are also written with their message coordinates to ``records/batch_id=N``
    (Parquet), which keeps records that hold line breaks whole.
    """
    stream = open_stream(spark, source, topics, max_files_per_trigger)

    def batch(df: DataFrame, batch_id: int) -> None:
        if df.isEmpty():
            return
        records = log_records(df).persist()
        write_batch(records.select("record"), out_root, "text", batch_id, fmt="text")
        if keep_index:
            write_batch(records, out_root, "records", batch_id)
        records.unpersist()

    return start_query(stream, batch, checkpoint, trigger)


def run_group_consumer(
    spark: SparkSession,
    source: str,
    group_id: str,
    out_root: str,
    checkpoint_root: str,
    topics: Iterable[str] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Consume a feed under ``group_id``, emitting every message value once across runs.

    The group's position is the checkpoint at ``<checkpoint_root>/<group_id>``: each run
    starts after the last batch the group finished, so a run with nothing new emits
    nothing. Values land decoded under ``<out_root>/<group_id>/values/batch_id=N``.
    """
    from strand.functions.text import decode_utf8

    stream = open_stream(spark, source, topics, group_id=group_id).select(
        "topic", "part_id", "msg_offset", decode_utf8(F.col("msg_value")).alias("msg_value")
    )

    def batch(df: DataFrame, batch_id: int) -> None:
        if not df.isEmpty():
            write_batch(df, f"{out_root}/{group_id}", "values", batch_id)

    return start_query(stream, batch, f"{checkpoint_root}/{group_id}", trigger)


def run_publish_stream(
    spark: SparkSession,
    source: str,
    out_root: str,
    checkpoint: str,
    target_topic: str,
    order: list[str],
    topics: Iterable[str] | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    bootstrap_servers: str | None = None,
) -> StreamingQuery:
    """Publish every message of a feed with a value to ``target_topic`` as it arrives,
    keyed 1, 2, 3, ... in arrival order: batch after batch, and within a batch in ``order``
    (which must identify a message). Keys continue across restarts.

    Each batch writes its messages under ``published/batch_id=N`` and its last key under
    ``keys/batch_id=N`` (one row, written even when nothing was published), and starts its
    keys after the last key of batch ``N - 1``. A retried batch overwrites both folders
    with the same keys, so no key repeats or goes missing, and each batch reads one row
    however long the stream has run. Keys and values are stored as UTF-8 bytes.

    With ``bootstrap_servers`` each batch goes to Kafka instead, acknowledged by all
    in-sync replicas; a retried batch is then sent again with the same keys.
    """
    from strand.sources.feeds import publish
    from strand.functions.text import utf8_bytes

    stream = open_stream(spark, source, topics, max_files_per_trigger).where(F.col("msg_value").isNotNull())

    def batch(df: DataFrame, batch_id: int) -> None:
        base = _last_key(spark, out_root, batch_id - 1) if batch_id > 0 else 0
        last = base
        if not df.isEmpty():
            ranked = number_rows(df, order, name="_n")
            keyed = ranked.withColumn("_key", F.col("_n") + F.lit(base))
            out = keyed.select(
                F.lit(target_topic).alias("topic"),
                utf8_bytes(F.col("_key").cast("string")).alias("msg_key"),
                "msg_value",
                F.col("topic").alias("source_topic"),
                F.col("part_id").alias("source_part_id"),
                F.col("msg_offset").alias("source_offset"),
            )
            if bootstrap_servers is None:
                write_batch(out, out_root, "published", batch_id)
            else:
                publish(out.drop("topic"), target_topic, bootstrap_servers=bootstrap_servers)
            last = base + keyed.count()
        ends = spark.createDataFrame([(int(last),)], "last_key BIGINT")
        write_batch(ends.coalesce(1), out_root, "keys", batch_id)

    return start_query(stream, batch, checkpoint, trigger)


def _last_key(spark: SparkSession, out_root: str, batch_id: int) -> int:
    return int(spark.read.parquet(f"{out_root}/keys/batch_id={batch_id}").first()["last_key"])


def read_published(spark: SparkSession, out_root: str) -> DataFrame:
    """Messages written by :func:`run_publish_stream`, with the key decoded to text."""
    from strand.functions.text import decode_utf8

    stored = "topic STRING, msg_key BINARY, msg_value BINARY, source_topic STRING, source_part_id INT, source_offset BIGINT"
    return read_written(spark, f"{out_root}/published", stored).select(
        "topic",
        decode_utf8(F.col("msg_key")).alias("msg_key"),
        "msg_value",
        "source_topic",
        "source_part_id",
        "source_offset",
    )


def read_ingest_records(spark: SparkSession, out_root: str) -> DataFrame:
    """Records written by :func:`run_log_ingest` with their message coordinates."""
    return read_written(spark, f"{out_root}/records", RECORDS)


def read_ingest_text(spark: SparkSession, out_root: str) -> DataFrame:
    """Lines of the per-batch text folders written by :func:`run_log_ingest`:
    ``batch_id, line``. A record holding ``\n``, ``\r`` or ``\r\n`` reads back as
    several lines, as any line-based reader of those files sees it."""
    return read_written(spark, f"{out_root}/text", "value STRING, batch_id BIGINT", "text").select(
        F.col("batch_id").cast("long").alias("batch_id"), F.col("value").alias("line")
    )


def create_record_table(spark: SparkSession, table: str, location: str) -> None:
    """Create the warehouse table of log records if absent, as Snappy-compressed Parquet."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} "
        f"({RECORDS}) "
        f"USING parquet OPTIONS (compression 'snappy') LOCATION '{location}'"
    )


def run_to_table(
    spark: SparkSession,
    source: str,
    table: str,
    location: str,
    checkpoint: str,
    topics: Iterable[str] | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream split log records into a warehouse table (created if absent).

    The file sink commits each batch to a log beside the data, so a stop and restart on
    the same checkpoint neither loses nor repeats records; read the table through its
    folder to see only committed files.
    """
    create_record_table(spark, table, location)
    records = log_records(open_stream(spark, source, topics, max_files_per_trigger))
    writer = (
        records.writeStream.format("parquet")
        .option("compression", "snappy")
        .option("checkpointLocation", checkpoint)
        .option("path", location)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
    )
    return writer.start()


def run_rate_limited(
    spark: SparkSession,
    source: str,
    each_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    max_messages: int,
    topics: Iterable[str] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Hand ``each_batch`` the messages of a feed and the batch number, at most ``max_messages``
    at a time, each partition's in the order of their offsets.

    A stored feed is not copied: a batch reads its offset ranges from the files that hold them.
    The query keeps looking for more until it is stopped; ``processAllAvailable()`` waits until
    all is read.
    """
    trigger = trigger or {"processingTime": "0 seconds"}
    if source.startswith(KAFKA_PREFIX):
        return start_query(open_stream(spark, source, topics, max_messages_per_trigger=max_messages), each_batch, checkpoint, trigger)
    feed = read_feed(spark, source, topics)
    files, file = file_offsets(feed), F.col("_metadata.file_path")

    def batch(ranges: DataFrame, batch_id: int) -> None:
        found = ranges.toArrow()  # a row per topic partition
        names = files_with(files, found.to_pylist())
        # Spark opens only the files named. An Arrow table is broadcast without a job of its own.
        near = feed.where(file.isin(names))
        messages = near.join(F.broadcast(spark.createDataFrame(found)), ["topic", "part_id"]).where(
            "msg_offset >= first_offset AND msg_offset < end_offset"
        )
        each_batch(messages.select(*feed.columns), batch_id)

    return start_query(stream_ranges(spark, partition_offsets(feed), max_messages), batch, checkpoint, trigger)


def run_intake_report(
    spark: SparkSession, source: str, out_root: str, checkpoint: str, max_messages: int, topics: Iterable[str] | None = None
) -> StreamingQuery:
    """Read a feed with a cap of messages per batch and record each batch's messages and offsets."""

    # Made once, as there may be thousands of batches.
    taken = [
        F.count(F.lit(1)).alias("n_messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    ]

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(df.groupBy("topic", "part_id").agg(*taken).coalesce(1), out_root, "batches", batch_id)

    return run_rate_limited(spark, source, batch, checkpoint, max_messages, topics)


BATCH_RANGES = "batch_id BIGINT, topic STRING, part_id INT, n_messages BIGINT, first_offset BIGINT, last_offset BIGINT"


def read_batch_sizes(spark: SparkSession, out_root: str) -> DataFrame:
    """``batch_id, n_messages`` for every batch that held data, renumbered 0, 1, 2, ... in
    processing order (offsets that were skipped may leave a batch without messages)."""
    sizes = read_batch_ranges(spark, out_root).groupBy("batch_id").agg(F.sum("n_messages").cast("long").alias("n_messages"))
    numbered = number_rows(sizes, ["batch_id"], name="_pos")
    return numbered.select((F.col("_pos") - 1).cast("long").alias("batch_id"), "n_messages")


def read_batch_ranges(spark: SparkSession, out_root: str) -> DataFrame:
    """What every batch took from each partition: ``n_messages``, ``first_offset`` and ``last_offset``."""
    return read_written(spark, f"{out_root}/batches", BATCH_RANGES)


def run_start_latest(
    spark: SparkSession,
    source: str,
    out_root: str,
    checkpoint: str,
    topics: Iterable[str] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Read a feed from its end at the first start: only messages added later are delivered.

    The start positions (highest offset + 1 per partition) are written once beside the
    checkpoint and reused by every restart, so a restart does not move them. Partitions
    unknown at the start begin at offset 0. Delivered messages land under
    ``messages/batch_id=N`` with the value decoded.
    """
    from strand.functions.text import decode_utf8

    if source.startswith(KAFKA_PREFIX):
        # Kafka resolves "latest" once at the first start and the checkpoint keeps it.
        stream = open_stream(spark, source, topics, starting="latest").select(
            "topic", "part_id", "msg_offset", decode_utf8(F.col("msg_value")).alias("msg_value")
        )

        def deliver(df: DataFrame, batch_id: int) -> None:
            if not df.isEmpty():
                write_batch(df, out_root, "messages", batch_id)

        return start_query(stream, deliver, checkpoint, trigger)

    starts_path = f"{checkpoint}-start-positions"
    ends = partition_offsets(read_feed(spark, source, topics))
    starts = write_once(ends.select("topic", "part_id", F.col("end_offset").alias("_start")), starts_path)
    stream = open_stream(spark, source, topics)

    def batch(df: DataFrame, batch_id: int) -> None:
        # One start row per topic partition: bounded by the partition count, not the data.
        fresh = df.join(F.broadcast(starts), ["topic", "part_id"], "left").where(
            F.col("msg_offset") >= F.coalesce(F.col("_start"), F.lit(0))
        )
        out = fresh.select(
            "topic", "part_id", "msg_offset", decode_utf8(F.col("msg_value")).alias("msg_value")
        )
        if out.isEmpty():
            return
        write_batch(out, out_root, "messages", batch_id)

    return start_query(stream, batch, checkpoint, trigger)
