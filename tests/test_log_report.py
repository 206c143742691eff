"""Parsed log records, producer retries and the report per service, against plain Python."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strand.operators import messages as ms
from strand.operators.log_records import parse_log_records
from strand.plans import feeds
from strand.sources.feeds import ENVELOPE, read_feed
from tests.conftest import normalized
from tests.reference_python import decode, java_split, rows

RECORD = re.compile(r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z)\|([^|]+)\|([^|]+)\|.*", re.ASCII | re.DOTALL)


def kept_messages(messages: list[dict]) -> list[dict]:
    """Without messages that repeat the one before them in their partition."""
    before, out = {}, []
    for m in sorted(messages, key=lambda m: (m["topic"], m["part_id"], m["msg_offset"])):
        part, content = (m["topic"], m["part_id"]), (m["msg_key"], m["msg_value"])
        if before.get(part) != content:
            out.append(m)
        before[part] = content
    return out


def per_service(messages: list[dict]) -> list[tuple]:
    records, errors = Counter(), Counter()
    for m in kept_messages(messages):
        for record in java_split(decode(m["msg_value"]), ";"):
            if found := RECORD.fullmatch(record):
                try:
                    at = dt.datetime.strptime(found[1], "%Y-%m-%dT%H:%M:%S.%fZ").replace(second=0, microsecond=0)
                except ValueError:
                    continue
                records[at, found[3]] += 1
                errors[at, found[3]] += found[2].upper() == "ERROR"
    return [(*k, n, errors[k]) for k, n in records.items()]


@pytest.mark.parametrize("tables", ["odd", "sf0.001", "sf0.01"])
def test_report_of_the_test_tables(spark, data_root, tables):
    found = feeds.log_service_report(spark, f"{data_root}/{tables}")
    assert found.columns == ["minute", "service", "n_records", "n_errors"]
    assert normalized(found.collect()) == normalized(per_service(rows(f"{data_root}/{tables}", "log_feed")))


@pytest.mark.parametrize("slice_offsets", [1, 3, 10, ms.SLICE_OFFSETS])
def test_retries_are_found_across_slices(spark, slice_offsets):
    # Made up: runs of retries, gaps between offsets wider than a slice, nulls, two partitions.
    values = [b"x", b"x", b"x", b"y", None, None, b"x", b"", b"", None, b"z", b"z"]
    offsets = [0, 1, 2, 3, 4, 9, 10, 11, 30, 31, 32, 60]
    at = dt.datetime(2024, 3, 4)
    messages = [("t", p, o, at, k, v) for p in (0, 1) for o, v in zip(offsets, values) for k in [b"k" if o < 60 else None]]
    feed = spark.createDataFrame(messages, ENVELOPE).repartition(5)
    found = ms.without_retries(feed, slice_offsets)
    want = kept_messages([dict(zip(ENVELOPE.fieldNames(), m)) for m in messages])
    assert found.columns == feed.columns
    assert sorted((r["part_id"], r["msg_offset"]) for r in found.collect()) == [(m["part_id"], m["msg_offset"]) for m in want]


def test_long_partitions_are_compared_by_many_tasks(spark, data_root):
    feed = read_feed(spark, f"{data_root}/sf0.01/log_feed.parquet")
    plan = ms.without_retries(feed)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(topic#\d+, part_id#\d+, _slice#\d+L", plan)


def test_malformed_records(spark):
    good = ["2024-02-29T23:59:59.999Z|warn|auth|", "2024-03-04T09:00:00.000Z|ERROR|a b|x|y\n\tz"]
    bad = ["2024-02-30T00:00:00.000Z|E|s|r", "2024-03-04T24:00:00.000Z|E|s|r", "2024-03-04T09:00:00Z|E|s|r", "2024-03-04T09:00:00.000Z|E|s",
           "2024-03-04T09:00:00.000Z||s|r", "2024-03-04T09:00:00.000Z|E||r", " 2024-03-04T09:00:00.000Z|E|s|r", "٢024-03-04T09:00:00.000Z|E|s|r", "|"]
    records = spark.createDataFrame([(r,) for r in [*good, *bad, ""]], "record STRING")
    found = parse_log_records(records)
    assert {r["record"] for r in found.where("well_formed").collect()} == set(good)
    assert {r["record"] for r in found.where(~F.col("well_formed")).collect()} == set(bad)
