"""Plain-Python statements of what the feed queries return, used as brute-force checks on
small tables. Everything here runs on the driver and is meant for test-sized inputs only."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def decode(b: bytes | None) -> str | None:
    """UTF-8 with each maximal invalid subpart replaced by one U+FFFD."""
    return None if b is None else bytes(b).decode("utf-8", errors="replace")


def java_split(s: str | None, d: str) -> list[str]:
    """``String.split`` on a one-character delimiter: trailing empty fields dropped."""
    if s is None:
        return []
    if s == "":
        return [""]
    parts = s.split(d)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def interval(ts: dt.datetime, seconds: int = 5) -> dt.datetime:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    us = (ts - EPOCH) // dt.timedelta(microseconds=1)
    width = seconds * 1_000_000
    return (EPOCH + dt.timedelta(microseconds=(us // width) * width)).replace(tzinfo=None)


def words_per_interval(data_dir: str) -> Counter:
    counts: Counter = Counter()
    for r in rows(data_dir, "text_feed"):
        start = interval(r["msg_ts"])
        for w in java_split(decode(r["msg_value"]), " "):
            counts[(start, w)] += 1
    return counts


def log_records(data_dir: str) -> list[tuple]:
    out = []
    for r in rows(data_dir, "log_feed"):
        for i, rec in enumerate(java_split(decode(r["msg_value"]), ";"), start=1):
            out.append((r["topic"], r["part_id"], r["msg_offset"], i, rec))
    return out
