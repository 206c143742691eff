"""Cell tables at their edges: names that look like numbers or differ in case, empty stores, sums near
the limit and columns that share a qualifier. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strand.functions.text import format_second
from strand.operators import catalog as cat
from strand.operators import cell_queries as cq
from strand.operators import cells as cl
from strand.plans import cells
from tests.conftest import normalized

PUTS = "table_name STRING, row_key STRING, family STRING, qualifier STRING, value STRING, version BIGINT, seq BIGINT"
DEFS = "request_id BIGINT, action STRING, table_name STRING, families ARRAY<STRING>, requested_at TIMESTAMP"


def at(minute: int) -> dt.datetime:
    return dt.datetime(2024, 3, 1, 0, minute)


@pytest.fixture()
def store(spark, tmp_path):
    """Writes a data folder with the given puts to table "0042" and returns its path."""

    def write(puts: list[tuple]) -> str:
        spark.createDataFrame([("0042", *p, 0) for p in puts], PUTS).write.parquet(f"{tmp_path}/cell_puts.parquet")
        spark.createDataFrame([(1, "create", "0042", ["f"], at(1))], DEFS).write.parquet(f"{tmp_path}/table_defs.parquet")
        spark.createDataFrame([], "table_name STRING, row_key STRING, version BIGINT").write.parquet(f"{tmp_path}/row_deletes.parquet")
        return str(tmp_path)

    return write


def test_stored_table_names_stay_text(spark, store):
    folder = store([("r", "f", "q", "v", 1)])
    for job in (cells.cells_upsert, cells.cells_delete):
        assert [tuple(r) for r in job(spark, folder).collect()] == [("0042", "r", "f", "q", "v", 1)]


def test_empty_store_gives_no_rows(spark, store):
    folder = store([("r", "undeclared", "q", "v", 1)])
    assert cells.cells_upsert(spark, folder).collect() == []
    assert cells.cells_delete(spark, folder).collect() == []


def test_approximate_count_includes_the_empty_key(spark, store):
    got = cells.cells_row_count_approx(spark, store([("", "f", "q", "v", 1)])).first()
    assert round(got["n_rows_est"]) == 1


@pytest.mark.parametrize("parts", [1, 3])
@pytest.mark.parametrize("values", [(2**62, 2**62, -(2**62)), (-(2**62), 2**62, 2**62)])
def test_sum_that_fits_succeeds_in_any_order(spark, values, parts):
    rows = [("t", f"k{i}", "pv", "pv", str(v), 1) for i, v in enumerate(values)]
    puts = spark.createDataFrame(rows, cl.VISIBLE_SCHEMA).repartition(parts)
    sums, _ = cq.grouped_sum(puts, {}, [], "pv")
    assert sums.first()["total"] == 2**62


def test_columns_may_share_a_qualifier(spark):
    rows = [("t", "r1", "a", "q", "yes", 1), ("t", "r1", "b", "q", "5", 1), ("t", "r2", "a", "q", "no", 1), ("t", "r2", "b", "q", "7", 1)]
    visible = spark.createDataFrame(rows, cl.VISIBLE_SCHEMA)
    assert [tuple(r) for r in cq.substring_filter(visible, {"a:q": "YES"}, ["b:q"]).collect()] == [("r1", "5")]
    sums, _ = cq.grouped_sum(visible, {}, ["a:q"], "b:q")
    assert normalized(sums.collect()) == normalized([("yes", "yes", 1, 5), ("no", "no", 1, 7)])


def test_dropped_rows_stay_gone_and_case_matters(spark, tmp_path):
    columns = "row_key STRING, family STRING, qualifier STRING, value STRING, version BIGINT, seq BIGINT"
    place = str(tmp_path / "tables")
    put = lambda name, key: cat.append_puts(spark, name, spark.createDataFrame([(key, "f", "q", "v", 1, 0)], columns))
    assert cat.create_table(spark, "edge_t", ["f"], place)
    assert cat.create_table(spark, "EDGE_t", ["f"], place)
    put("edge_t", "old")
    assert cat.drop_table(spark, "edge_t")
    assert cat.create_table(spark, "edge_t", ["f"], place)
    put("edge_t", "new")
    assert [r["row_key"] for r in spark.table("edge_t").collect()] == ["new"]
    assert cat.drop_table(spark, "edge_t") and cat.drop_table(spark, "EDGE_t")


def test_lives_start_empty_and_take_puts_of_their_time(spark, tmp_path):
    ms = lambda minute: int(at(minute).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    requests = [(1, "create", "t", ["f"], at(1)), (2, "drop", "t", None, at(5)), (3, "create", "t", ["f"], at(9)),
                (4, "create", "T", ["g"], at(9)), (5, "drop", "ghost", None, at(9)), (6, "create", "page-stats", ["f", "f"], at(9))]
    puts = [("t", "r", "f", "q", "early", ms(0), 0), ("t", "r", "f", "q", "at create", ms(1), 0), ("t", "r", "f", "p", "v", ms(2), 0),
            ("t", "s", "f", "q", "at drop", ms(5), 0), ("t", "s", "f", "q", "between", ms(6), 0), ("T", "r", "f", "q", "undeclared", ms(10), 0),
            ("page-stats", "r", "f", "q", "far version", 2**62, 0), ("page-stats", "r", "f", "", None, ms(10), 0), ("t", "r", "f", "q", "v", -(2**62), 0)]
    lives = [(r[0], *r[-2:]) for r in cat.replay_requests(
        spark, spark.createDataFrame(requests, DEFS), spark.createDataFrame(puts, PUTS), str(tmp_path / "lives"), "edge_life_").collect()]
    assert sorted(lives) == [(1, 1, 2), (3, 0, 0), (4, 0, 0), (6, 1, 1)]
    assert not any(t.name.startswith(("edge_life_", "hex_")) for t in spark.catalog.listTables())


def test_changes_between_two_versions(spark):
    puts = [("t", "r", "f", "same", "v", 1, 0), ("t", "r", "f", "same", "v", 15, 0), ("t", "r", "f", "new", "n", 12, 0),
            ("t", "r", "f", "other", "a", 1, 0), ("t", "r", "f", "other", "A", 12, 0), ("t", "gone", "f", "q", "g", 1, 0),
            ("t", "r", "f", "later", "x", 20, 0)]
    deletes = spark.createDataFrame([("t", "gone", 11)], "table_name STRING, row_key STRING, version BIGINT")
    got = cl.changed_cells(spark.createDataFrame(puts, PUTS), deletes, 10, 20).select("row_key", "qualifier", "change", "old_value", "new_value")
    assert normalized(got.collect()) == normalized([
        ("r", "new", "added", None, "n"), ("r", "other", "changed", "a", "A"), ("gone", "q", "removed", "g", None)])


def test_time_label_is_utc_when_clocks_go_back(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        moment = F.timestamp_seconds(F.lit(1_730_615_400))  # 2024-11-03 06:30 UTC
        assert spark.range(1).select(format_second(moment)).first()[0] == "2024-11-03 06:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
