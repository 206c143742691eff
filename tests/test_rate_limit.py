"""Batches capped by messages: every message once, in order, also over restarts and retries."""

from __future__ import annotations

import datetime as dt
import shutil
from collections import defaultdict

import pytest

from strand.plans import streams
from strand.sources.feeds import ENVELOPE
from strand.sources.offset_ranges import next_ends, stream_ranges
from strand.streaming import jobs
from tests.reference_python import rows


def intake(spark, source, home, cap):
    query = jobs.run_intake_report(spark, str(source), str(home / "out"), str(home / "ck"), cap)
    query.processAllAvailable()
    query.stop()
    return sorted(jobs.read_batch_ranges(spark, str(home / "out")).collect(), key=lambda r: (r["batch_id"], r["topic"], r["part_id"]))


def check_laws(ranges, cap):
    """At most ``cap`` messages a batch, and each batch above the one before in every partition."""
    sizes, last = defaultdict(int), {}
    for r in ranges:
        sizes[r["batch_id"]] += r["n_messages"]
        assert r["first_offset"] > last.get((r["topic"], r["part_id"]), -1)
        last[r["topic"], r["part_id"]] = r["last_offset"]
    assert all(1 <= n <= cap for n in sizes.values())
    return sizes


@pytest.mark.parametrize("tables", ["odd", "sf0.1"])
def test_query_takes_every_message_once(spark, data_root, tables):
    sizes = streams.stream_rate_limit(spark, f"{data_root}/{tables}").collect()
    assert sorted(r["batch_id"] for r in sizes) == list(range(len(sizes)))
    assert all(1 <= r["n_messages"] <= streams.RATE_LIMIT_MESSAGES for r in sizes)
    assert sum(r["n_messages"] for r in sizes) == len(rows(f"{data_root}/{tables}", "text_feed"))


def test_batches_go_on_after_restarts_with_new_messages_and_partitions(spark, tmp_path):
    at, source = dt.datetime(2024, 3, 4), str(tmp_path / "topic")

    def add(part, offsets):
        spark.createDataFrame([("a/b", part, o, at, None, b"x") for o in offsets], ENVELOPE).write.mode("append").parquet(source)

    add(0, range(5, 70, 3))  # a made-up partition that skips offsets
    add(1, range(4))
    first = intake(spark, source, tmp_path, 10)
    check_laws(first, 10)
    assert intake(spark, source, tmp_path, 10) == first
    add(0, range(70, 90))
    add(2, range(100, 112))
    found = intake(spark, source, tmp_path, 7)
    check_laws(found, 10)
    assert found[: len(first)] == first
    assert sum(r["n_messages"] for r in found) == len(range(5, 70, 3)) + 4 + 20 + 12


def test_retried_batch_takes_the_same_messages(spark, data_root, tmp_path):
    source, first, again = f"{data_root}/sf0.001/text_feed.parquet", tmp_path / "first", tmp_path / "again"
    want = intake(spark, source, first, 40)
    last = max(r["batch_id"] for r in want)
    # The state after a failure in the last batch: it was planned, but its end was not noted.
    shutil.copytree(first, again, ignore=lambda folder, names: [n for n in names if folder.endswith("commits") and n.strip(".crc") == str(last)])
    assert intake(spark, source, again, 1000) == want


def test_batch_opens_only_the_files_that_hold_its_messages(spark, tmp_path):
    at, source, opened = dt.datetime(2024, 3, 4), str(tmp_path / "topic at 100%"), []
    for first in range(0, 80, 20):  # made-up partitions whose offsets lie far apart
        made = [("a b", part, part * 1000 + o, at, None, b"x") for part in (0, 1) for o in range(first, first + 20)]
        spark.createDataFrame(made, ENVELOPE).coalesce(1).write.mode("append").parquet(source)

    def batch(df, batch_id):
        execution = df._jdf.queryExecution()
        n = len(execution.executedPlan().executeCollect())
        leaves = execution.executedPlan().collectLeaves()
        scan = next(x for x in map(leaves.apply, range(leaves.size())) if x.metrics().contains("numFiles"))
        opened.append((n, scan.metrics().apply("numFiles").value()))

    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else the plan hides its scans
    try:
        query = jobs.run_rate_limited(spark, source, batch, str(tmp_path / "ck"), 40)
        query.processAllAvailable()
        query.stop()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert opened == [(40, 1)] * 4


def test_room_is_shared(spark):
    assert next_ends({"a": 0, "b": 0, "c": 5}, {"a": 2, "b": 100, "c": 100}, 12) == {"a": 2, "b": 5, "c": 10}
    assert next_ends({"a": 0, "b": 0, "c": 0}, {"a": 9, "b": 9, "c": 9}, 1) == {"a": 0, "b": 0, "c": 1}
    with pytest.raises(ValueError):
        stream_ranges(spark, spark.range(0), 0)
