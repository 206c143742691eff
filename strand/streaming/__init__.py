"""Structured Streaming jobs over topic feeds, with checkpointed, retry-safe sinks."""

from strand.streaming.jobs import (
    read_batch_ranges,
    read_batch_sizes,
    read_ingest_records,
    read_ingest_text,
    read_published,
    read_word_counts,
    read_word_count_audit,
    run_group_consumer,
    run_intake_report,
    run_log_ingest,
    run_publish_stream,
    run_rate_limited,
    run_start_latest,
    run_to_table,
    run_word_count,
    run_word_count_by_arrival,
)
from strand.streaming.tables import (
    latest_report_store,
    read_chat_profiles,
    run_chat_profiles,
    run_latest_reports,
    run_terminal_sessions,
    session_store,
)

__all__ = [
    "latest_report_store",
    "read_batch_ranges",
    "read_batch_sizes",
    "read_ingest_records",
    "read_ingest_text",
    "read_published",
    "read_word_counts",
    "read_word_count_audit",
    "run_group_consumer",
    "run_intake_report",
    "run_latest_reports",
    "run_chat_profiles",
    "run_terminal_sessions",
    "read_chat_profiles",
    "session_store",
    "run_log_ingest",
    "run_publish_stream",
    "run_rate_limited",
    "run_start_latest",
    "run_to_table",
    "run_word_count",
    "run_word_count_by_arrival",
]
