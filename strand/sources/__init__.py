"""Message envelopes, topic readers and topic writers."""

from strand.sources.feeds import (
    ENVELOPE,
    ENVELOPE_WITH_HEADERS,
    binary_as_text,
    decoded,
    kafka_reader_options,
    publish,
    read_feed,
    read_feeds,
    stream_feed,
)

__all__ = [
    "ENVELOPE",
    "ENVELOPE_WITH_HEADERS",
    "binary_as_text",
    "decoded",
    "kafka_reader_options",
    "publish",
    "read_feed",
    "read_feeds",
    "stream_feed",
]
