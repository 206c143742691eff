"""Sessions, profiles over time, latencies, trends and load ranges against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import re
import subprocess
import sys
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from strand.operators.bulk_load import range_starts
from strand.operators.cell_history import row_history
from strand.plans import cells, feeds, streams
from strand.sources.feeds import ENVELOPE
from strand.streaming import tables
from tests.conftest import normalized
from tests.reference_python import decode, interval, java_split, rows
from tests.test_log_report import RECORD, kept_messages

TABLES = ["odd", "sf0.001", "sf0.01"]


def naive(ts: dt.datetime) -> dt.datetime:
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def sessions(messages: list[tuple]) -> list[tuple]:
    """(terminal, first, last, messages) from (terminal, time)."""
    out = []
    for terminal, at in sorted(messages):
        if out and out[-1][0] == terminal and at - out[-1][2] <= dt.timedelta(minutes=5):
            out[-1][2:] = [at, out[-1][3] + 1]
        else:
            out.append([terminal, at, at, 1])
    return [tuple(s) for s in out]


@pytest.mark.parametrize("name", TABLES)
def test_terminal_sessions(spark, data_root, name):
    feed = rows(f"{data_root}/{name}", "report_feed")
    seen = [(decode(r["msg_key"]), naive(r["msg_ts"])) for r in feed if r["topic"] in streams.UPLINK_TOPICS and r["msg_key"] is not None]
    found = streams.stream_terminal_sessions(spark, f"{data_root}/{name}")
    assert found.columns == ["terminal", "started_at", "ended_at", "n_messages"]
    assert normalized(found.collect()) == normalized(sessions(seen))


def test_late_messages_join_sessions_of_earlier_batches(spark, tmp_path):
    start = dt.datetime(2024, 3, 4, 9)
    # Made-up minutes at which two terminals were heard, batch by batch.
    batches = [[("a", 0), ("a", 10), ("b", 0)], [("a", 5)], [("a", 20), ("b", 5.001)], [("a", 15), ("a", 15)]]
    folder, heard = str(tmp_path / "topic"), []
    for i, batch in enumerate(batches):
        heard += [(t, start + dt.timedelta(minutes=m)) for t, m in batch]
        messages = [("up", 0, 10 * i + j, start + dt.timedelta(minutes=m), t.encode(), None) for j, (t, m) in enumerate(batch)]
        spark.createDataFrame(messages, ENVELOPE).coalesce(1).write.mode("append").parquet(folder)
        tables.run_terminal_sessions(spark, folder, str(tmp_path / "out"), str(tmp_path / "ck"), buckets=3).awaitTermination()
        found = tables.session_store(spark, str(tmp_path / "out" / "sessions"), 3).read().collect()
        assert normalized(found) == normalized(sessions(heard))


def history(puts: list[dict], deletes: list[dict]) -> list[tuple]:
    """Profiles by replaying every instant at which something was written."""
    by_row = defaultdict(lambda: ([], []))
    names = {cell: name for name, cell in cells.PROFILE_COLUMNS.items()}
    for p in puts:
        if (p["family"], p["qualifier"]) in names and p["value"] is not None:
            by_row[p["row_key"]][0].append((p["version"], p["seq"], p["value"], names[p["family"], p["qualifier"]]))
    for d in deletes:
        by_row[d["row_key"]][1].append(d["version"])
    out = []
    for key, (own, gone) in by_row.items():
        before = None
        for at in sorted({*(p[0] for p in own), *gone}):
            deleted = max((g for g in gone if g <= at), default=-math.inf)
            state = []
            for name in cells.PROFILE_COLUMNS:
                best = max(((v, s, x.encode(), x) for v, s, x, n in own if n == name and v <= at), default=None)
                state.append(best[3] if best and best[0] > deleted else None)
            if state != before:
                if out and out[-1][0] == key and out[-1][2] is None:
                    out[-1][2] = at
                if any(v is not None for v in state):
                    out.append([key, at, None, *state])
                before = state
    return [tuple(r) for r in out]


@pytest.mark.parametrize("name", TABLES)
def test_user_profile_history(spark, data_root, name):
    folder = f"{data_root}/{name}"
    of_users = lambda table: [r for r in rows(folder, table) if r["table_name"] == cells.USER_TABLE]
    found = cells.user_profile_history(spark, folder)
    assert found.columns == ["row_key", "valid_from", "valid_to", "name", "city", "email"]
    want = history([p for p in of_users("cell_puts") if p["family"] in ("basic", "contact")], of_users("row_deletes"))
    assert normalized(found.collect()) == normalized(want)
    # What lasts is what is visible after all deletes.
    now = {(r["row_key"], f, q): r[n] for r in found.where("valid_to IS NULL").collect() for n, (f, q) in cells.PROFILE_COLUMNS.items() if r[n] is not None}
    visible = cells.cells_delete(spark, folder).where(F.col("table_name") == cells.USER_TABLE).collect()
    wanted = set(cells.PROFILE_COLUMNS.values())
    assert now == {(r["row_key"], r["family"], r["qualifier"]): r["value"] for r in visible if (r["family"], r["qualifier"]) in wanted}


def test_deletes_and_writes_of_one_instant(spark):
    put = lambda version, value, seq=0: ("r", "basic", "name", value, version, seq)
    puts = [put(5, "b"), put(5, "c", 1), put(5, "z", 0), put(1, "a"), put(3, "a"), put(9, "x"), put(9, "x"), put(12, "x")]
    schema = "row_key STRING, family STRING, qualifier STRING, value STRING, version BIGINT, seq BIGINT"
    gone = spark.createDataFrame([("r", 9), ("r", 9), ("r", 2), ("ghost", 1)], "row_key STRING, version BIGINT")
    found = row_history(spark.createDataFrame(puts, schema), gone, {"name": ("basic", "name")}).collect()
    assert normalized(found) == normalized([("r", 1, 2, "a"), ("r", 3, 5, "a"), ("r", 5, 9, "c"), ("r", 12, None, "x")])


@pytest.mark.parametrize("name", TABLES)
def test_chat_messages_with_profiles(spark, data_root, name):
    folder = f"{data_root}/{name}"
    periods = defaultdict(list)
    for r in cells.user_profile_history(spark, folder).collect():
        periods[r["row_key"]].append((r["valid_from"], math.inf if r["valid_to"] is None else r["valid_to"], r["name"], r["city"]))
    want = []
    for m in rows(folder, "text_feed"):
        key = decode(m["msg_key"])
        row_key = f"up{key[1:4]}-{key[4:]}" if key and re.fullmatch("u[0-9]{10}", key) else None
        at = naive(m["msg_ts"]).replace(tzinfo=dt.timezone.utc).timestamp() * 1000 // 1
        profile = next(((n, c) for a, b, n, c in periods[row_key] if a <= at < b), (None, None))
        want.append((m["topic"], m["part_id"], m["msg_offset"], m["msg_ts"], row_key, *profile, decode(m["msg_value"])))
    found = streams.stream_chat_profiles(spark, folder).collect()
    assert normalized(found) == normalized(want)
    assert any(r["name"] for r in found)


def latencies(messages: list[dict]) -> list[tuple]:
    groups = defaultdict(list)
    for m in kept_messages(messages):
        for record in java_split(decode(m["msg_value"]), ";"):
            if found := RECORD.fullmatch(record):
                parts = record.split("|", 3)[3].split(" ")
                path, status, ms = (next((p[len(n) :] for p in parts if p.startswith(n)), None) for n in ("path=", "status=", "ms="))
                if path and re.fullmatch("[0-9]{3}", status or "") and re.fullmatch("[0-9]{1,15}", ms or ""):
                    at = dt.datetime.strptime(found[1], "%Y-%m-%dT%H:%M:%S.%fZ")
                    groups[interval(at, 300), found[3], path].append((int(ms), status >= "500"))
    return [(*k, len(v), sum(e for _, e in v), *(sorted(v)[math.ceil(len(v) * share / 100) - 1][0] for share in (50, 95))) for k, v in groups.items()]


@pytest.mark.parametrize("name", TABLES)
def test_request_latencies(spark, data_root, name):
    found = feeds.request_latency_report(spark, f"{data_root}/{name}")
    assert found.columns == ["interval_start", "service", "path", "n_requests", "n_errors", "p50_ms", "p95_ms"]
    want = latencies(rows(f"{data_root}/{name}", "log_feed"))
    assert normalized(found.collect()) == normalized(want) and want


@pytest.mark.parametrize("name", TABLES)
def test_trending_words(spark, data_root, name):
    counts = defaultdict(Counter)
    for m in rows(f"{data_root}/{name}", "text_feed"):
        counts[interval(m["msg_ts"], 600)].update(set(java_split(decode(m["msg_value"]), " ")) - {""})
    want = []
    for start, words in counts.items():
        before = sum((counts.get(start - dt.timedelta(minutes=10 * i), Counter()) for i in range(1, 7)), Counter())
        ranked = sorted(words, key=lambda w: (-(words[w] / (before[w] + 6)), w.encode()))[:10]
        want += [(start, i + 1, w, words[w], before[w], words[w] / (before[w] + 6)) for i, w in enumerate(ranked)]
    found = feeds.trending_words(spark, f"{data_root}/{name}")
    assert found.columns == ["window_start", "pos", "word", "n", "n_before", "rise"]
    assert normalized(found.collect()) == normalized(want)


@pytest.mark.parametrize("name", [*TABLES, "sf0.1"])
def test_load_ranges(spark, data_root, name):
    folder = f"{data_root}/{name}"
    declared = {r["table_name"]: set(r["families"]) for r in cells.table_catalog(spark, folder).collect()}["page_stats"]
    puts = [p for p in rows(folder, "cell_puts") if p["table_name"] == "page_stats" and p["family"] in declared and p["value"] is not None]
    found = sorted(cells.cells_bulk_load(spark, folder).collect(), key=lambda r: r["region_no"])
    assert [r["region_no"] for r in found] == list(range(1, len(found) + 1)) and len(found) <= 33
    assert found[0]["start_key"] is None and found[-1]["stop_key"] is None
    assert [r["stop_key"] for r in found[:-1]] == [r["start_key"] for r in found[1:]]
    for r in found:
        own = [p for p in puts if (r["start_key"] or "") <= p["row_key"] and (r["stop_key"] is None or p["row_key"] < r["stop_key"])]
        n_rows = len({p["row_key"] for p in own})
        assert (r["n_rows"], r["n_puts"]) == (n_rows, len(own)) and n_rows
        assert r["n_cells"] == len({(p["row_key"], p["family"], p["qualifier"]) for p in own})
        assert n_rows == 1 or len(own) <= 1.1 * len(puts) / 16


def test_heavy_rows_get_ranges_of_their_own(spark):
    loads = [(f"k{i:04}", 5000 if i == 700 else 1 + i % 3) for i in range(1000)]
    starts = range_starts(spark.createDataFrame(loads, "row_key STRING, n_puts BIGINT").repartition(7))
    assert starts == sorted(starts) and "k0700" in starts and "k0701" in starts
    assert range_starts(spark.createDataFrame([], "row_key STRING, n_puts BIGINT")) == []


FIRST_QUERY = """
import sys
from pyspark.sql import SparkSession
from strand.plans import cells
folder, scratch = sys.argv[1:]
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4").config(
    "spark.checkpoint.dir", f"{scratch}/checkpoints").config("spark.sql.warehouse.dir", f"{scratch}/warehouse").getOrCreate()
cells.cells_bulk_load(spark, folder).write.parquet(f"{scratch}/ranges")
"""


def test_load_ranges_as_first_query_of_a_session(spark, data_root, tmp_path):
    # Spark numbers columns through a session, and only low numbers have met those it gives lambda variables.
    subprocess.run([sys.executable, "-c", FIRST_QUERY, f"{data_root}/sf0.01", str(tmp_path)], check=True, cwd=Path(__file__).parents[1])
    want = cells.cells_bulk_load(spark, f"{data_root}/sf0.01").collect()
    assert normalized(spark.read.parquet(f"{tmp_path}/ranges").select("region_no", "n_rows").collect()) == normalized((r["region_no"], r["n_rows"]) for r in want)
