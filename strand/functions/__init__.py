"""Column expressions shared by batch and streaming jobs."""

from strand.functions.text import (
    contains_ignore_case,
    decode_utf8,
    dimension_key,
    format_second,
    interval_start,
    parse_strict_long,
    split_fields,
    utf8_bytes,
)
from strand.functions.ranking import number_rows

__all__ = [
    "contains_ignore_case",
    "decode_utf8",
    "dimension_key",
    "format_second",
    "interval_start",
    "number_rows",
    "parse_strict_long",
    "split_fields",
    "utf8_bytes",
]
