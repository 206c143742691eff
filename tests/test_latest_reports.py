"""The stored table of newest reports: late, repeated and invalid reports, restarts and retried
batches. All reports here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest

from strand.sources.feeds import ENVELOPE
from strand.streaming import tables

START = dt.datetime(2024, 3, 4, 9, 0, 0)


def report(second: int, first: int | str = 1) -> bytes:
    return f"{first},2,-3,4,5,{second},1.5,-2,3.25,4,5".encode()


@pytest.fixture()
def feed(spark, tmp_path):
    """Adds a file of (key, second, value) messages to a topic folder, whose offsets rise over all files."""
    folder, offsets = str(tmp_path / "topic"), iter(range(1000))

    def add(*messages):
        rows = [("up", 0, next(offsets), START + dt.timedelta(seconds=s), k, v) for k, s, v in messages]
        spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(folder)
        return folder

    return add


def run(spark, folder, home):
    """Run the job in ``home`` on what is new; the store and each terminal's newest report."""
    tables.run_latest_reports(spark, folder, str(home / "out"), str(home / "ck"), buckets=4).awaitTermination()
    store = tables.latest_report_store(spark, str(home / "out" / "latest"), 4)
    return store, {r["row_key"]: int(r["fields"][5]) for r in store.read().collect()}


def test_newest_report_stays_over_restarts_and_late_files(spark, feed, tmp_path):
    folder = feed((b"a", 10, report(10)), (b"b", 5, report(5)), (b"a", 3, report(3)))
    assert run(spark, folder, tmp_path)[1] == {"a": 10, "b": 5}
    feed((b"a", 4, report(4)), (b"c", 1, report(1)))  # late, and a new terminal
    assert run(spark, folder, tmp_path)[1] == {"a": 10, "b": 5, "c": 1}
    feed((b"b", 6, report(6)))
    assert run(spark, folder, tmp_path)[1] == {"a": 10, "b": 6, "c": 1}
    assert run(spark, folder, tmp_path)[1] == {"a": 10, "b": 6, "c": 1}


def test_invalid_reports_are_set_aside(spark, feed, tmp_path):
    bad = [None, b"", report(9) + b",", report(9) + b"\n", b" " + report(9), report(9, "1.5"), report(9, "١"), report(9)[:-2], b"\xff" + report(9)]
    folder = feed((b"a", 1, report(1)), *[(b"a", 50, v) for v in bad], (None, 60, report(60)))
    assert run(spark, folder, tmp_path)[1] == {"a": 1}
    aside = tables.read_invalid_reports(spark, str(tmp_path / "out")).collect()
    assert sorted(r["msg_offset"] for r in aside) == list(range(1, len(bad) + 2))


@pytest.mark.parametrize("written", ["nothing", "rows", "rows and version"])
def test_retried_batch_leaves_the_same_table(spark, feed, tmp_path, written):
    first, again = tmp_path / "first", tmp_path / "again"
    folder = feed((b"a", 1, report(1)), (b"b", 1, report(1)))
    run(spark, folder, first)
    shutil.copytree(first, again)
    feed((b"a", 2, report(2)), (b"c", 2, report(2)))
    want = run(spark, folder, first)[1]
    # The state after a batch that broke off before the stream noted its end.
    for kind in {"nothing": [], "rows": ["rows"], "rows and version": ["rows", "versions"]}[written]:
        shutil.copytree(first / "out" / "latest" / kind / "batch=1", again / "out" / "latest" / kind / "batch=1")
    store = tables.latest_report_store(spark, str(again / "out" / "latest"), 4)
    assert store.read().count() == (3 if "version" in written else 2)
    assert run(spark, folder, again)[1] == want == {"a": 2, "b": 1, "c": 2}


def test_only_touched_buckets_are_written(spark, feed, tmp_path):
    keys = [f"k{i}".encode() for i in range(40)]
    folder = feed(*[(k, 1, report(1)) for k in keys])
    run(spark, folder, tmp_path)
    feed((keys[0], 2, report(2)))
    store, found = run(spark, folder, tmp_path)
    assert len(found) == 40 and found["k0"] == 2
    written = [p.name for p in (tmp_path / "out" / "latest" / "rows" / "batch=1").glob("bucket=*")]
    assert len(written) == 1 and len(store.superseded()) == 1 and store.superseded()[0].endswith(f"batch=0/{written[0]}")
