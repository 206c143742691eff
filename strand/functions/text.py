"""Scalar text functions, all built from Spark's JVM expressions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that have a meaning in a Java regular expression and need a backslash.
_REGEX_META = set(".$|()[]{}^?*+\\")


def decode_utf8(c: Column) -> Column:
    """Bytes to text; each maximal invalid UTF-8 subsequence becomes one U+FFFD.

    Valid input round-trips byte for byte, null stays null and empty stays empty.
    """
    return F.make_valid_utf8(c.cast("string"))


def utf8_bytes(c: Column) -> Column:
    """Text to its UTF-8 bytes, whatever the platform charset."""
    return F.encode(c, "UTF-8")


def split_fields(c: Column, delimiter: str) -> Column:
    """Split on a one-character delimiter the way Java's ``String.split`` does.

    Leading and inner empty fields are kept and trailing ones dropped, so ``""`` gives
    ``[""]``, a value made only of delimiters gives ``[]`` and null gives null (no rows
    after ``explode``). Nothing is trimmed or quoted.
    """
    if len(delimiter) != 1:
        raise ValueError("split_fields takes a one-character delimiter")
    pattern = "\\" + delimiter if delimiter in _REGEX_META else delimiter
    stripped = F.rtrim(c, F.lit(delimiter))
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def contains_ignore_case(c: Column, text: str) -> Column:
    """True when ``c`` contains ``text`` after lower-casing both; no wildcards, no trimming."""
    return F.contains(F.lower(c), F.lower(F.lit(text)))


def dimension_key(*cols: Column) -> Column:
    """Values joined by one tab, a null written as the empty string."""
    return F.concat_ws("\t", *[F.coalesce(c, F.lit("")) for c in cols])


def parse_strict_long(c: Column) -> Column:
    """An optional sign and ASCII digits within signed 64 bits, else null.

    Spark's own cast trims blanks; this one refuses ``" 5"``, ``"1.5"``, fullwidth digits,
    the empty string and numbers that overflow.
    """
    return F.when(c.rlike(r"\A[+-]?[0-9]+\z"), c.try_cast("long"))


def interval_start(ts: Column, seconds: int) -> Column:
    """Start of the ``seconds``-long interval, aligned to the Unix epoch, holding ``ts``."""
    width = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(width)) * F.lit(width))


def format_second(ts: Column) -> Column:
    """``ts`` written as ``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session time zone."""
    seconds = F.floor(F.unix_micros(ts) / 1_000_000)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (epoch + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))).cast("string")
