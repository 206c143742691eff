"""Streaming jobs over the feeds, run to completion on what is stored (``availableNow``)
and read back from their sinks. Each call uses a fresh folder of the shared checkpoint
area for its checkpoint and output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strand.plans.cells import user_profile_history
from strand.plans.tables import table_path
from strand.streaming import jobs, tables
from strand.workspace import new_run_dir, read_written

WORD_COUNT_GROUP = "wc_audit"
GROUP_READERS = 3


def _word_count_run(
    spark: SparkSession,
    data_dir: str,
    name: str,
    **options,
) -> str:
    run = new_run_dir(spark, name)
    q = jobs.run_word_count(
        spark,
        table_path(data_dir, "text_feed"),
        f"{run}/out",
        f"{run}/checkpoint",
        **options,
    )
    q.awaitTermination()
    q.stop()
    return f"{run}/out"


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed chat topics counted per word and 5-second interval of message time."""
    return jobs.read_word_counts(spark, _word_count_run(spark, data_dir, "stream_word_count"))


def stream_console_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most ten word-count rows of every interval, as the console preview shows them."""
    counts = jobs.read_word_counts(spark, _word_count_run(spark, data_dir, "stream_console_preview", interval_rows=10))
    return jobs.preview(counts, 10)


def stream_word_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word count read under group ``wc_audit`` with parallel readers, as one audit row per interval."""
    out = _word_count_run(
        spark, data_dir, f"stream_word_count_audit/{WORD_COUNT_GROUP}",
        readers=GROUP_READERS, group_id=WORD_COUNT_GROUP, console_rows=0,
    )
    return jobs.read_word_count_audit(spark, out)


def word_count_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words counted per micro-batch of arrival, as a live stream with a 5-second trigger groups them."""
    run = new_run_dir(spark, "word_count_by_arrival")
    q = jobs.run_word_count_by_arrival(
        spark, table_path(data_dir, "text_feed"), f"{run}/out", f"{run}/checkpoint"
    )
    q.awaitTermination()
    q.stop()
    return read_written(spark, f"{run}/out/counts", "batch_id INT, batch_time TIMESTAMP, word STRING, n BIGINT")


POSITION_TOPICS = ("term_up_position", "term_up_position_late")

STREAM_LATEST_REPORTS_SQL = """
WITH r AS (
  SELECT TRY(decode(msg_key)) AS row_key, TRY(decode(msg_value)) AS v, msg_ts, topic, part_id, msg_offset
  FROM report_feed WHERE topic IN ('term_up_position', 'term_up_position_late')
), valid AS (
  SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY msg_ts DESC, topic DESC, part_id DESC, msg_offset DESC) AS n
  FROM r WHERE row_key IS NOT NULL AND regexp_full_match(v, '-?[0-9]+(,-?[0-9]+){5}(,-?[0-9]+(\\.[0-9]+)?){5}')
)
SELECT row_key, string_split(v, ',') AS fields, msg_ts, topic, part_id, msg_offset FROM valid WHERE n = 1"""


def stream_latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed position reports upserted into a stored table: each terminal's newest valid one."""
    run = new_run_dir(spark, "stream_latest_reports")
    q = tables.run_latest_reports(
        spark, table_path(data_dir, "report_feed"), f"{run}/out", f"{run}/checkpoint", POSITION_TOPICS
    )
    q.awaitTermination()
    q.stop()
    return tables.latest_report_store(spark, f"{run}/out/latest").read()


UPLINK_TOPICS = (*POSITION_TOPICS, "term_up_alarm")


def stream_terminal_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each vehicle terminal was online, kept in a stored table that every streamed batch updates."""
    run = new_run_dir(spark, "stream_terminal_sessions")
    q = tables.run_terminal_sessions(
        spark, table_path(data_dir, "report_feed"), f"{run}/out", f"{run}/checkpoint", UPLINK_TOPICS
    )
    q.awaitTermination()
    q.stop()
    return tables.session_store(spark, f"{run}/out/sessions").read()


def stream_chat_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed chat messages, each with its sender's name and city as they were when it was written."""
    run = new_run_dir(spark, "stream_chat_profiles")
    q = tables.run_chat_profiles(
        spark, table_path(data_dir, "text_feed"), user_profile_history(spark, data_dir), f"{run}/out", f"{run}/checkpoint"
    )
    q.awaitTermination()
    q.stop()
    return tables.read_chat_profiles(spark, f"{run}/out")


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed log topics split into records on ';', each batch landed as text (and indexed Parquet)."""
    run = new_run_dir(spark, "stream_log_ingest")
    q = jobs.run_log_ingest(spark, table_path(data_dir, "log_feed"), f"{run}/out", f"{run}/checkpoint")
    q.awaitTermination()
    q.stop()
    return jobs.read_ingest_records(spark, f"{run}/out")


def stream_log_ingest_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log ingest's text output read back line by line, with the batch of each line."""
    run = new_run_dir(spark, "stream_log_ingest_text")
    q = jobs.run_log_ingest(
        spark, table_path(data_dir, "log_feed"), f"{run}/out", f"{run}/checkpoint", keep_index=False
    )
    q.awaitTermination()
    q.stop()
    return jobs.read_ingest_text(spark, f"{run}/out")


def stream_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed log records landed in a Snappy Parquet warehouse table that survives restarts."""
    run = new_run_dir(spark, "stream_to_table")
    table = "log_records_" + run.rsplit("/", 1)[-1][:12]
    q = jobs.run_to_table(
        spark, table_path(data_dir, "log_feed"), table, f"{run}/table", f"{run}/checkpoint"
    )
    q.awaitTermination()
    q.stop()
    spark.sql(f"DROP TABLE {table}")  # its files stay, and are the result
    return read_written(spark, f"{run}/table", jobs.RECORDS)


RATE_LIMIT_MESSAGES = 10_000


def stream_rate_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per batch when the chat topics are read with at most ``RATE_LIMIT_MESSAGES`` a batch."""
    run = new_run_dir(spark, "stream_rate_limit")
    q = jobs.run_intake_report(
        spark, table_path(data_dir, "text_feed"), f"{run}/out", f"{run}/checkpoint", RATE_LIMIT_MESSAGES
    )
    q.processAllAvailable()
    q.stop()
    return jobs.read_batch_sizes(spark, f"{run}/out")


def topic_start_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log topics read from their end at the first start: nothing already stored is delivered."""
    run = new_run_dir(spark, "topic_start_latest")
    q = jobs.run_start_latest(spark, table_path(data_dir, "log_feed"), f"{run}/out", f"{run}/checkpoint")
    q.awaitTermination()
    q.stop()
    schema = "topic STRING, part_id INT, msg_offset BIGINT, msg_value STRING"
    return read_written(spark, f"{run}/out/messages", schema)


# Report order for keys within a batch, as the batch publish ranks them.
PUBLISH_ORDER = ["msg_ts", "topic", "part_id", "msg_offset"]

# On stored input the stream takes report_feed in one batch, so its keys are those of the
# batch publish: non-null reports ranked by time, topic, partition and offset.
TOPIC_PUBLISH_STREAM_SQL = """
SELECT 'report_out' AS topic,
       CAST(row_number() OVER (ORDER BY msg_ts, topic, part_id, msg_offset) AS VARCHAR) AS msg_key,
       msg_value, topic AS source_topic, part_id AS source_part_id, msg_offset AS source_offset
FROM report_feed WHERE msg_value IS NOT NULL"""


def topic_publish_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position reports published continuously to ``report_out``: every non-null report,
    keyed 1, 2, 3, ... with keys continuing across batches and restarts; the published
    topic read back."""
    run = new_run_dir(spark, "topic_publish_stream")
    q = jobs.run_publish_stream(
        spark, table_path(data_dir, "report_feed"), f"{run}/out", f"{run}/checkpoint", "report_out", PUBLISH_ORDER
    )
    q.awaitTermination()
    q.stop()
    return jobs.read_published(spark, f"{run}/out")
