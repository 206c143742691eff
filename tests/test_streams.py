"""Streaming jobs: results against plain Python, plus restarts on the same checkpoint."""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from strand.plans import streams
from strand.sources.feeds import read_feed
from strand.streaming import jobs
from tests.conftest import normalized
from tests.reference_python import decode, interval, java_split, log_records, rows, words_per_interval

SMALL = ["odd", "sf0.001"]


@pytest.mark.parametrize("tables", SMALL)
def test_stream_word_count(spark, data_root, tables):
    d = f"{data_root}/{tables}"
    want = [(k[0], k[1], n) for k, n in words_per_interval(d).items()]
    got = streams.stream_word_count(spark, d)
    assert got.columns == ["batch_start", "word", "n"]
    assert normalized(got.collect()) == normalized(want)


@pytest.mark.parametrize("tables", SMALL)
def test_stream_word_count_audit(spark, data_root, tables):
    d = f"{data_root}/{tables}"
    msgs: Counter = Counter()
    words: dict = defaultdict(Counter)
    for r in rows(d, "text_feed"):
        start = interval(r["msg_ts"])
        msgs[start] += 1
        words[start].update(java_split(decode(r["msg_value"]), " "))
    want = [
        (s, s.strftime("%Y-%m-%d %H:%M:%S"), n, sum(words[s].values()), len(words[s]))
        for s, n in msgs.items()
    ]
    got = streams.stream_word_count_audit(spark, d)
    assert got.columns == ["batch_start", "batch_label", "n_messages", "n_words", "n_distinct"]
    assert normalized(got.collect()) == normalized(want)


def test_stream_console_preview(spark, data_root):
    d = f"{data_root}/odd"
    full = words_per_interval(d)
    per_interval = Counter(k[0] for k in full)
    got = streams.stream_console_preview(spark, d).collect()
    shown = Counter(r["batch_start"] for r in got)
    assert shown == Counter({s: min(10, n) for s, n in per_interval.items()})
    assert all(full[(r["batch_start"], r["word"])] == r["n"] for r in got)


@pytest.mark.parametrize("tables", SMALL)
def test_stream_log_ingest_and_table(spark, data_root, tables):
    d = f"{data_root}/{tables}"
    want = normalized(log_records(d))
    assert normalized(streams.stream_log_ingest(spark, d).collect()) == want
    assert normalized(streams.stream_to_table(spark, d).collect()) == want


def test_word_count_by_arrival_totals(spark, data_root):
    d = f"{data_root}/odd"
    got = streams.word_count_by_arrival(spark, d)
    n_tokens = sum(len(java_split(decode(r["msg_value"]), " ")) for r in rows(d, "text_feed"))
    assert got.agg({"n": "sum"}).first()[0] == n_tokens


def test_topic_start_latest_delivers_nothing_stored(spark, data_root):
    got = streams.topic_start_latest(spark, f"{data_root}/odd")
    assert got.columns == ["topic", "part_id", "msg_offset", "msg_value"]
    assert got.count() == 0


def _stage_halves(data_dir: str, table: str, folder) -> tuple:
    """Split a feed into two files: the first is present at the first run, the second
    arrives before the restart."""
    t = pq.read_table(f"{data_dir}/{table}.parquet")
    half = t.num_rows // 2
    folder.mkdir()
    pq.write_table(t.slice(0, half), folder / "part-0.parquet")
    return t, lambda: pq.write_table(t.slice(half), folder / "part-1.parquet")


def test_word_count_restart_neither_repeats_nor_skips(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.001"
    _, add_second = _stage_halves(d, "text_feed", tmp_path / "topic")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    q = jobs.run_word_count(spark, str(tmp_path / "topic"), out, ck, console_rows=0)
    q.awaitTermination()
    add_second()
    q = jobs.run_word_count(spark, str(tmp_path / "topic"), out, ck, console_rows=0)
    q.awaitTermination()
    want = [(k[0], k[1], n) for k, n in words_per_interval(d).items()]
    assert normalized(jobs.read_word_counts(spark, out).collect()) == normalized(want)


def test_log_ingest_restart_and_table_restart(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.001"
    _, add_second = _stage_halves(d, "log_feed", tmp_path / "topic")
    src = str(tmp_path / "topic")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    loc, ck2 = str(tmp_path / "table"), str(tmp_path / "ck2")
    jobs.run_log_ingest(spark, src, out, ck).awaitTermination()
    jobs.run_to_table(spark, src, "restart_records", loc, ck2).awaitTermination()
    add_second()
    jobs.run_log_ingest(spark, src, out, ck).awaitTermination()
    jobs.run_to_table(spark, src, "restart_records", loc, ck2).awaitTermination()
    want = normalized(log_records(d))
    assert normalized(jobs.read_ingest_records(spark, out).collect()) == want
    assert normalized(spark.read.parquet(loc).collect()) == want
    # The text sink holds one directory per batch that had data.
    batches = {p.name for p in (tmp_path / "out" / "text").iterdir() if p.name.startswith("batch_id=")}
    assert batches == {"batch_id=0", "batch_id=1"}


def test_start_latest_delivers_only_later_messages(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.001"
    t, add_second = _stage_halves(d, "log_feed", tmp_path / "topic")
    src = str(tmp_path / "topic")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    jobs.run_start_latest(spark, src, out, ck).awaitTermination()
    first = read_feed(spark, str(tmp_path / "topic" / "part-0.parquet"))
    ends = {(r[0], r[1]): r[2] for r in first.groupBy("topic", "part_id").max("msg_offset").collect()}
    add_second()
    jobs.run_start_latest(spark, src, out, ck).awaitTermination()
    later = [
        (r["topic"], r["part_id"], r["msg_offset"], decode(r["msg_value"]))
        for r in t.slice(t.num_rows // 2).to_pylist()
        if r["msg_offset"] > ends.get((r["topic"], r["part_id"]), -1)
    ]
    got = spark.read.parquet(f"{out}/messages").drop("batch_id")
    assert normalized(got.collect()) == normalized(later)


def test_kafka_addresses_build_subscription_options():
    from strand.sources.feeds import kafka_reader_options

    opts = kafka_reader_options("b1:9092,b2:9092", ["chat_ops_cn", "chat_public", "chat_public"],
                                "earliest", group_id="wc_audit", min_partitions=3, max_offsets_per_trigger=10_000)
    assert opts == {
        "kafka.bootstrap.servers": "b1:9092,b2:9092",
        "subscribe": "chat_ops_cn,chat_public",
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
        "kafka.group.id": "wc_audit",
        "minPartitions": "3",
        "maxOffsetsPerTrigger": "10000",
    }


def test_kafka_source_needs_topics(spark):
    with pytest.raises(ValueError):
        jobs.run_word_count(spark, "kafka://b1:9092", "/unused", "/unused")


@pytest.mark.parametrize("tables", SMALL)
def test_stream_log_ingest_text_lines(spark, data_root, tables):
    import re

    d = f"{data_root}/{tables}"
    want = []
    for rec in (r[4] for r in log_records(d)):
        # Each record is written followed by a newline; \r\n, \r and \n all end a line.
        want.extend(re.split(r"\r\n|\r|\n", rec + "\n")[:-1])
    got = streams.stream_log_ingest_text(spark, d)
    assert got.columns == ["batch_id", "line"]
    assert sorted(r["line"] for r in got.collect()) == sorted(want)


def test_group_consumer_resumes_from_its_checkpoint(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.001"
    t, add_second = _stage_halves(d, "log_feed", tmp_path / "topic")
    src, out, ck = str(tmp_path / "topic"), str(tmp_path / "out"), str(tmp_path / "ck")

    def emitted():
        return spark.read.parquet(f"{out}/log_ingest/values").drop("batch_id")

    jobs.run_group_consumer(spark, src, "log_ingest", out, ck).awaitTermination()
    first = emitted().count()
    jobs.run_group_consumer(spark, src, "log_ingest", out, ck).awaitTermination()
    assert emitted().count() == first  # nothing new, nothing emitted
    add_second()
    jobs.run_group_consumer(spark, src, "log_ingest", out, ck).awaitTermination()
    want = [(r["topic"], r["part_id"], r["msg_offset"], decode(r["msg_value"])) for r in t.to_pylist()]
    assert normalized(emitted().collect()) == normalized(want)


def test_publish_stream_keys_continue_across_restarts(spark, data_root, tmp_path):
    d = f"{data_root}/odd"
    t, add_second = _stage_halves(d, "report_feed", tmp_path / "topic")
    src, out, ck = str(tmp_path / "topic"), str(tmp_path / "out"), str(tmp_path / "ck")
    order = streams.PUBLISH_ORDER
    jobs.run_publish_stream(spark, src, out, ck, "report_out", order).awaitTermination()
    jobs.run_publish_stream(spark, src, out, ck, "report_out", order).awaitTermination()  # nothing new
    add_second()
    jobs.run_publish_stream(spark, src, out, ck, "report_out", order).awaitTermination()

    def ranked(part):
        kept = [r for r in part if r["msg_value"] is not None]
        return sorted(kept, key=lambda r: tuple(r[c] for c in order))

    half = t.num_rows // 2
    arrived = ranked(t.slice(0, half).to_pylist()) + ranked(t.slice(half).to_pylist())
    want = [
        ("report_out", str(i), r["msg_value"], r["topic"], r["part_id"], r["msg_offset"])
        for i, r in enumerate(arrived, start=1)
    ]
    got = jobs.read_published(spark, out).collect()
    assert normalized(got) == normalized(want)


def test_word_count_audit_rows_total_each_batch(spark, data_root, tmp_path):
    d = f"{data_root}/odd"
    t, add_second = _stage_halves(d, "text_feed", tmp_path / "topic")
    src, out, ck = str(tmp_path / "topic"), str(tmp_path / "out"), str(tmp_path / "ck")
    jobs.run_word_count(spark, src, out, ck, console_rows=0).awaitTermination()
    add_second()
    jobs.run_word_count(spark, src, out, ck, console_rows=0).awaitTermination()
    half = t.num_rows // 2

    def totals(part):
        return len(part), sum(len(java_split(decode(r["msg_value"]), " ")) for r in part)

    got = spark.read.parquet(f"{out}/audit").orderBy("batch").collect()
    assert [r["batch"] for r in got] == [0, 1]
    assert [(r["n_messages"], r["n_words"]) for r in got] == [
        totals(t.slice(0, half).to_pylist()),
        totals(t.slice(half).to_pylist()),
    ]
    assert all(len(r["batch_label"]) == 19 for r in got)
