"""Streams under trouble: old files that arrive late, backlogs, empty feeds and broken-off writes.
All messages here are made up for the tests or cut from the test tables."""

from __future__ import annotations

import datetime as dt
import os
import re
import time

import pyarrow.parquet as pq
import pytest

from strand.plans import streams
from strand.plans.cells import assign_uuid_keys
from strand.sources import feeds
from strand.streaming import jobs
from tests.conftest import normalized
from tests.reference_python import words_per_interval


@pytest.fixture()
def halves(data_root, tmp_path):
    """A topic folder with half a feed, and a function that adds the rest as a second file."""
    table = pq.read_table(f"{data_root}/sf0.001/text_feed.parquet")
    folder, half = tmp_path / "topic", table.num_rows // 2
    folder.mkdir()
    pq.write_table(table.slice(0, half), folder / "part-0.parquet")

    def add_rest():
        pq.write_table(table.slice(half), folder / "part-1.parquet")
        return folder / "part-1.parquet"

    return str(folder), add_rest


def whole_counts(data_root):
    return normalized([(k[0], k[1], n) for k, n in words_per_interval(f"{data_root}/sf0.001").items()])


def test_file_with_an_old_date_is_read(spark, data_root, halves, tmp_path):
    source, add_rest = halves
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "ck")
    jobs.run_word_count(spark, source, out, checkpoint, console_rows=0).awaitTermination()
    late = add_rest()
    ten_days_ago = time.time() - 10 * 86_400
    os.utime(late, (ten_days_ago, ten_days_ago))
    for _ in range(2):
        jobs.run_word_count(spark, source, out, checkpoint, console_rows=0).awaitTermination()
    assert normalized(jobs.read_word_counts(spark, out).collect()) == whole_counts(data_root)


def test_backlog_is_taken_in_bounded_batches(spark, data_root, halves, tmp_path, monkeypatch):
    source, add_rest = halves
    add_rest()
    monkeypatch.setattr(feeds, "MAX_BATCH_BYTES", 1)
    out = str(tmp_path / "out")
    jobs.run_word_count(spark, source, out, str(tmp_path / "ck"), console_rows=0).awaitTermination()
    assert spark.read.parquet(f"{out}/audit").count() == 2
    assert normalized(jobs.read_word_counts(spark, out).collect()) == whole_counts(data_root)


def test_words_are_counted_by_arrival(spark, halves, tmp_path):
    source, add_rest = halves
    out = str(tmp_path / "out")
    query = jobs.run_word_count_by_arrival(
        spark, source, out, str(tmp_path / "ck"), trigger={"processingTime": "5 seconds"}
    )
    query.processAllAvailable()
    late = add_rest()
    query.processAllAvailable()
    query.stop()
    got = spark.read.parquet(f"{out}/counts")
    own = jobs.word_counts(feeds.read_feed(spark, str(late))).groupBy("word").sum("n")
    second = got.where("batch_id = (SELECT 1)").select("word", "n")
    assert got.select("batch_id", "batch_time").distinct().count() == 2
    assert normalized(second.collect()) == normalized(own.collect())


@pytest.mark.parametrize("job", [
    streams.stream_word_count, streams.stream_word_count_audit, streams.stream_console_preview,
    streams.word_count_by_arrival, streams.stream_log_ingest, streams.stream_log_ingest_text,
    streams.stream_to_table, streams.topic_start_latest, streams.topic_publish_stream,
])
def test_empty_feed_gives_no_rows(spark, data_root, tmp_path, job):
    for name in ("text_feed", "log_feed", "report_feed"):
        table = pq.read_table(f"{data_root}/sf0.001/{name}.parquet")
        pq.write_table(table.slice(0, 0), tmp_path / f"{name}.parquet")
    assert job(spark, str(tmp_path)).collect() == []


def test_stream_to_table_leaves_no_table_in_the_catalog(spark, data_root):
    before = {t.name for t in spark.catalog.listTables()}
    assert streams.stream_to_table(spark, f"{data_root}/sf0.001").count()
    assert {t.name for t in spark.catalog.listTables()} == before


def test_broken_off_first_writes_are_done_again(spark, halves, tmp_path):
    source, _ = halves
    for folder in ("ck-start-positions", "mapping"):
        (tmp_path / folder / "attempt" / "_temporary").mkdir(parents=True)
    jobs.run_start_latest(spark, source, str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
    rows = spark.createDataFrame([("a",), ("b",)], "row_key STRING")
    first = assign_uuid_keys(rows, str(tmp_path / "mapping")).collect()
    assert len(first) == 2
    assert normalized(assign_uuid_keys(rows, str(tmp_path / "mapping")).collect()) == normalized(first)


@pytest.mark.parametrize("options, shown", [({}, 10), ({"interval_rows": 10}, 20), ({"console_rows": 0}, 0)])
def test_rows_on_the_console(spark, tmp_path, capsys, options, shown):
    """Ten rows of a batch, or of each of its two intervals, or none."""
    at = dt.datetime(2024, 3, 4, 9, 0, 0)
    words = " ".join(f"w{i:02}" for i in range(12)).encode()
    rows = [("chat", 0, i, at + dt.timedelta(seconds=10 * i), None, words) for i in range(2)]
    spark.createDataFrame(rows, feeds.ENVELOPE).write.parquet(str(tmp_path / "topic"))
    jobs.run_word_count(spark, str(tmp_path / "topic"), str(tmp_path / "out"), str(tmp_path / "ck"), **options).awaitTermination()
    assert len(re.findall(r"\|w\d", capsys.readouterr().out)) == shown
    audit = spark.read.parquet(str(tmp_path / "out" / "audit")).select("batch", "n_messages", "n_words").collect()
    assert [tuple(r) for r in audit] == [(0, 2, 24)]
