"""Batch jobs over the message feeds (``text_feed``, ``log_feed``, ``report_feed``) and
consumer-group commits (``group_offsets``), with DuckDB reference SQL for each."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strand.functions.text import decode_utf8
from strand.operators import groups as gr
from strand.operators import log_records as lr
from strand.operators import messages as ms
from strand.sources.feeds import ENVELOPE_WITH_HEADERS, binary_as_text, decoded, publish, read_feed, read_feeds
from strand.plans.tables import read_table, table_path
from strand.workspace import new_run_dir

FEEDS = ("text_feed", "log_feed", "report_feed")


def _feed(spark: SparkSession, data_dir: str, name: str, topics=None) -> DataFrame:
    return read_feed(spark, table_path(data_dir, name), topics)


def _all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    out = None
    for name in FEEDS:
        df = _feed(spark, data_dir, name)
        out = df if out is None else out.unionByName(df)
    return out


def topic_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every chat message with key and value decoded from UTF-8 (invalid bytes become U+FFFD)."""
    return decoded(_feed(spark, data_dir, "text_feed")).select(
        "topic", "part_id", "msg_offset", "msg_key", "msg_value"
    )


def topic_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oldest offset, end offset and message count of every topic partition of the three feeds."""
    return ms.partition_offsets(_all_feeds(spark, data_dir))


SUBSCRIBED_TOPICS = ("term_up_position", "term_up_position_late")


def topic_subscribe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of the subscribed report topics; the topic list reaches the scan as a filter."""
    return _feed(spark, data_dir, "report_feed", SUBSCRIBED_TOPICS)


START_INSTANT = dt.datetime(2024, 3, 4, 9, 0, 0, tzinfo=dt.timezone.utc)


def topic_start_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log partition read from its first message created at or after ``START_INSTANT``."""
    feed = _feed(spark, data_dir, "log_feed").select("topic", "part_id", "msg_offset", "msg_ts")
    return ms.start_at_time(feed, START_INSTANT)


def message_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per space-separated word occurrence of every chat message, with its position."""
    return ms.message_words(_feed(spark, data_dir, "text_feed"))


def log_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 5-second interval of message time: log messages, records, empty records, null values."""
    return ms.ingest_stats(_feed(spark, data_dir, "log_feed"))


def store_log_records(feed: DataFrame, table: str, folder: str) -> DataFrame:
    """Save every record of the packed log messages, producer retries left out, as the warehouse
    table ``table`` in ``folder``, and read it back. Its partition ``well_formed=true`` holds the
    parsed records, the other one malformed texts with their message's coordinates."""
    records = lr.parse_log_records(ms.log_records(ms.without_retries(feed)))
    records.write.partitionBy("well_formed").option("path", folder).saveAsTable(table)
    return feed.sparkSession.read.schema(records.schema).parquet(folder)


def _stored_records(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    folder = new_run_dir(spark, job)
    table = "parsed_log_" + folder.rpartition("/")[2][:12]
    records = store_log_records(_feed(spark, data_dir, "log_feed"), table, folder)
    spark.sql(f"DROP TABLE {table}")  # its files stay, and are what the reports read
    return records


def log_service_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and errors per service and minute from the packed log messages, without producer retries."""
    return lr.service_report(_stored_records(spark, data_dir, "log_service_report"))


def request_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, failures and latencies per service, path and 5 minutes, without producer retries."""
    return lr.latency_report(_stored_records(spark, data_dir, "request_latency_report"))


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words of every 10 minutes of chat that rose most against the hour before."""
    return ms.trending_words(_feed(spark, data_dir, "text_feed"))


def consumer_group_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each consumer group's current position per partition: its latest commit."""
    return gr.group_positions(read_table(spark, data_dir, "group_offsets"))


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each consumer group trails the end of every partition it committed on."""
    positions = gr.group_positions(read_table(spark, data_dir, "group_offsets"))
    return gr.group_lag(positions, _all_feeds(spark, data_dir))


def resume_group(
    feed: DataFrame, commits: DataFrame, group_id: str, out_path: str, commit_path: str
) -> DataFrame:
    """Emit every message at or after ``group_id``'s saved positions, then save new ones.

    The output is written first and the new positions (appended to ``commit_path``, in
    the same layout as the commit table) only after it, so a crash in between re-emits
    rather than loses messages. Returns the written output.
    """
    spark = feed.sparkSession
    positions = gr.group_positions(commits.where(F.col("group_id") == group_id))
    emitted = ms.from_positions(feed, positions).select(
        "topic", "part_id", "msg_offset", decode_utf8(F.col("msg_value")).alias("msg_value")
    )
    emitted.write.parquet(out_path)
    written = spark.read.parquet(out_path)
    gr.commits_after(written, group_id).write.mode("append").parquet(commit_path)
    return written


RESUME_GROUP = "log_ingest"


def topic_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume group ``log_ingest`` on the log topics from its saved positions, then save new ones."""
    run = new_run_dir(spark, "topic_resume")
    feed = _feed(spark, data_dir, "log_feed")
    commits = read_table(spark, data_dir, "group_offsets")
    return resume_group(feed, commits, RESUME_GROUP, f"{run}/out", f"{run}/commits")


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every non-null report to ``report_out`` with keys 1, 2, 3 in message order,
    then read the published topic back."""
    feed = _feed(spark, data_dir, "report_feed").where(F.col("msg_value").isNotNull())
    ranked = ms.sequential_keys(feed, ["msg_ts", "topic", "part_id", "msg_offset"])
    out = ranked.select(
        F.col("msg_seq").cast("string").alias("msg_key"),
        "msg_value",
        F.col("topic").alias("source_topic"),
        F.col("part_id").alias("source_part_id"),
        F.col("msg_offset").alias("source_offset"),
    )
    path = f"{new_run_dir(spark, 'topic_publish')}/topics"
    publish(out, "report_out", path=path)
    back = spark.read.parquet(path).where(F.col("topic") == "report_out")
    return back.select(
        "topic",
        decode_utf8(F.col("msg_key")).alias("msg_key"),
        "msg_value",
        "source_topic",
        "source_part_id",
        "source_offset",
    )


def feed_merge_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """text_feed and report_feed read together with their schemas merged by column name."""
    paths = [table_path(data_dir, "text_feed"), table_path(data_dir, "report_feed")]
    return read_feeds(spark, paths).select(*ENVELOPE_WITH_HEADERS.fieldNames())


# ---------------------------------------------------------------------------------------
# The same results in DuckDB SQL.

_ALL_FEEDS = """(SELECT topic, part_id, msg_offset FROM text_feed UNION ALL
 SELECT topic, part_id, msg_offset FROM log_feed UNION ALL
 SELECT topic, part_id, msg_offset FROM report_feed)"""

TOPIC_OFFSETS_SQL = f"""
SELECT topic, part_id, min(msg_offset) AS earliest_offset, max(msg_offset) + 1 AS end_offset,
       count(*) AS n_messages
FROM {_ALL_FEEDS} GROUP BY topic, part_id"""

TOPIC_SUBSCRIBE_SQL = """
SELECT topic, part_id, msg_offset, msg_ts, msg_key, msg_value FROM report_feed
WHERE topic IN ('term_up_position', 'term_up_position_late')"""

TOPIC_START_AT_TIME_SQL = """
WITH s AS (SELECT topic, part_id, min(msg_offset) AS start FROM log_feed
           WHERE msg_ts >= TIMESTAMPTZ '2024-03-04 09:00:00+00' GROUP BY ALL)
SELECT f.topic, f.part_id, f.msg_offset, f.msg_ts FROM log_feed f JOIN s USING (topic, part_id)
WHERE f.msg_offset >= s.start"""

CONSUMER_GROUP_POSITIONS_SQL = """
SELECT group_id, topic, part_id,
       arg_max(next_offset, (committed_at, next_offset)) AS next_offset,
       max(committed_at) AS committed_at,
       count(DISTINCT (committed_at, next_offset)) AS n_commits
FROM group_offsets GROUP BY group_id, topic, part_id"""

CONSUMER_GROUP_LAG_SQL = f"""
WITH pos AS ({CONSUMER_GROUP_POSITIONS_SQL}),
ends AS (SELECT topic, part_id, max(msg_offset) + 1 AS end_offset FROM {_ALL_FEEDS} GROUP BY ALL)
SELECT p.group_id, p.topic, p.part_id, p.next_offset, e.end_offset,
       e.end_offset - p.next_offset AS lag,
       (SELECT count(*) FROM {_ALL_FEEDS} f
        WHERE f.topic = p.topic AND f.part_id = p.part_id AND f.msg_offset >= p.next_offset) AS n_unread
FROM pos p LEFT JOIN ends e USING (topic, part_id)"""

# Record counts do not depend on decoding: ';' is ASCII and never part of an invalid UTF-8
# sequence, so splitting the raw bytes (cast to text with escapes) gives the same fields.
LOG_INGEST_AUDIT_SQL = """
WITH s AS (
  SELECT make_timestamp(CAST(floor(epoch_us(msg_ts) / 5000000) AS BIGINT) * 5000000) AS batch_start,
         msg_value IS NULL AS is_null,
         CAST(msg_value AS VARCHAR) AS v, rtrim(CAST(msg_value AS VARCHAR), ';') AS t
  FROM log_feed
), r AS (
  SELECT batch_start, is_null,
         CASE WHEN v IS NULL THEN []::VARCHAR[] WHEN v = '' THEN [''] WHEN t = '' THEN []::VARCHAR[]
              ELSE string_split(t, ';') END AS recs
  FROM s
)
SELECT batch_start, count(*) AS n_messages, CAST(sum(len(recs)) AS BIGINT) AS n_records,
       CAST(sum(len(list_filter(recs, lambda x: x = ''))) AS BIGINT) AS n_empty,
       count(*) FILTER (WHERE is_null) AS n_null
FROM r GROUP BY batch_start"""

TOPIC_PUBLISH_SQL = """
SELECT 'report_out' AS topic,
       CAST(row_number() OVER (ORDER BY msg_ts, topic, part_id, msg_offset) AS VARCHAR) AS msg_key,
       msg_value, topic AS source_topic, part_id AS source_part_id, msg_offset AS source_offset
FROM report_feed WHERE msg_value IS NOT NULL"""

FEED_MERGE_SCHEMA_SQL = """
SELECT topic, part_id, msg_offset, msg_ts, msg_key, msg_value,
       CAST(NULL AS STRUCT(hkey VARCHAR, hvalue BLOB)[]) AS headers FROM text_feed
UNION ALL
SELECT topic, part_id, msg_offset, msg_ts, msg_key, msg_value, headers FROM report_feed"""


def feed_binary_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """All position reports with every binary column, header values included, as text."""
    return binary_as_text(read_table(spark, data_dir, "report_feed"))
