"""Plan checks: key filters reach the Parquet scan, only needed columns are read, and no
Python function runs per row."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from strand.operators import cells as cl
from strand.plans import cells, feeds

BATCH_QUERIES = [
    getattr(cells, n) for n in (
        "cells_get", "cells_get_columns", "cells_scan_keys", "cells_range_scan", "cells_project",
        "cells_project_family", "cells_filter", "cells_filter_all", "cells_take",
        "pageview_grouped_sum", "cells_range_grouped_sum", "cells_row_count", "cells_row_count_approx",
        "cells_family_row_count", "cells_delete", "cells_live_row_count", "cells_rows", "cells_rows_flatten",
    )
] + [
    getattr(feeds, n) for n in (
        "topic_decode", "topic_offsets", "topic_subscribe", "topic_start_at_time", "message_words",
        "log_ingest_audit", "consumer_group_positions", "consumer_group_lag", "feed_merge_schema",
    )
]


@pytest.fixture(autouse=True)
def full_metadata(spark):
    """Plan strings shorten long filter lists unless told otherwise."""
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", BATCH_QUERIES, ids=lambda f: f.__name__)
def test_no_python_per_row(spark, data_root, fn):
    text = plan_text(fn(spark, f"{data_root}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in text


def test_range_and_table_filters_reach_the_scan(spark, data_root):
    text = plan_text(cells.cells_range_scan(spark, f"{data_root}/sf0.001"))
    assert "GreaterThanOrEqual(row_key," in text and "LessThan(row_key," in text
    assert "EqualTo(table_name,page_stats)" in text


def test_subscription_and_start_time_prune_the_scan(spark, data_root):
    text = plan_text(feeds.topic_subscribe(spark, f"{data_root}/sf0.001"))
    assert "In(topic," in text
    offsets = plan_text(feeds.topic_offsets(spark, f"{data_root}/sf0.001"))
    # Only the message coordinates are read to find offsets, never the payloads.
    assert "msg_value" not in offsets


def test_console_preview_limits_each_interval_before_the_shuffle(spark):
    from pyspark.sql import functions as F

    from strand.streaming.jobs import preview

    counts = spark.range(1000).select(
        (F.col("id") % 3).alias("batch_start"), F.col("id").cast("string").alias("word"), F.lit(1).alias("n")
    )
    text = plan_text(preview(counts, 10))
    partial = text.index("WindowGroupLimit")
    assert "Partial" in text[partial:] and text.rindex("Exchange") < text.rindex("WindowGroupLimit")


def test_bucketed_store_joins_without_shuffling_the_store(spark, data_root, tmp_path):
    from strand.operators import cells as cl
    from strand.plans.tables import read_table
    from tests.conftest import normalized

    d = f"{data_root}/odd"
    visible = cells._visible(spark, d)
    deletes = read_table(spark, d, "row_deletes")
    probes = read_table(spark, d, "key_probes")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cl.save_bucketed_store(visible, "bucketed_cells", str(tmp_path / "store"), n)
    saved = {
        "spark.sql.adaptive.enabled": spark.conf.get("spark.sql.adaptive.enabled"),
        "spark.sql.autoBroadcastJoinThreshold": spark.conf.get("spark.sql.autoBroadcastJoinThreshold"),
    }
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        store = spark.table("bucketed_cells")
        # One file per bucket: the writer hashes rows into buckets before writing.
        assert len(list((tmp_path / "store").glob("part-*.parquet"))) <= n
        for got, want in [
            (cl.apply_deletes(store, deletes), cl.apply_deletes(visible, deletes)),
            (cl.get_rows(store, probes), cl.get_rows(visible, probes)),
        ]:
            text = plan_text(got)
            assert "Bucketed: true" in text
            assert normalized(got.collect()) == normalized(want.collect())
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
        spark.sql("DROP TABLE IF EXISTS bucketed_cells")


def test_start_at_a_time_leaves_the_feed_where_it_is(spark, data_root):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")  # as for tables too large for it
        plan = feeds.topic_start_at_time(spark, f"{data_root}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    # The only shuffle is that of the partial minimum of each partition.
    assert plan.count("Exchange hashpartitioning") == 1


def test_lookup_of_an_absent_row_reads_nothing(spark, tmp_path):
    keys = spark.range(0, 200_000, 2).select(F.format_string("%08d", "id").alias("row_key"), F.lit("t").alias("table_name"))
    cl.write_store(keys.coalesce(1), str(tmp_path / "store"))

    def rows_read(key: str) -> int:
        found = spark.read.parquet(str(tmp_path / "store")).where(F.col("row_key") == key)
        execution = found._jdf.queryExecution()
        execution.executedPlan().executeCollect()
        scan = execution.executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert rows_read("00000500") > 0
    assert rows_read("00000501") == 0  # between keys that are there


BY_CELL = {
    "cells_rows": cells.cells_rows,
    "cells_rows_flatten": cells.cells_rows_flatten,
    # The stored queries return what they have written, so this is what they write.
    "cells_upsert": lambda spark, folder: cl.resolve(cl.valid_puts(*cells.load(spark, folder)), keep_seq=True),
    "cells_delete": cells._after_deletes,
    "cells_family_row_count": cells.cells_family_row_count,
    "cells_changes": cells.cells_changes,
}


@pytest.mark.parametrize("name", BY_CELL)
def test_puts_of_a_table_are_spread_over_tasks(spark, data_root, name):
    # Shuffled by table name alone, they would all be in one task. Large tables are not broadcast by themselves.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(BY_CELL[name](spark, f"{data_root}/sf0.001"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert re.search(r"hashpartitioning\(table_name#\d+, (row_key#\d+, family#|family#\d+, row_key#)", text)
