"""Cell-store queries whose result DuckDB cannot state directly: assembled rows, the first
rows, random keys and approximate counts."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from strand.plans import cells
from tests.conftest import duck, normalized

UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def _visible(data_dir: str) -> list[tuple]:
    return duck(data_dir).sql(cells.CELLS_UPSERT_SQL).fetchall()


def _rows(data_dir: str, table: str | None = None) -> dict:
    out: dict = defaultdict(lambda: defaultdict(dict))
    for t, key, fam, qual, value, _ in _visible(data_dir):
        if table is None or t == table:
            out[(t, key)][fam][qual] = value
    return out


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_cells_rows(spark, data_root, tables):
    d = f"{data_root}/{tables}"
    want = [(t, k, {f: dict(q) for f, q in fams.items()}) for (t, k), fams in _rows(d).items()]
    got = cells.cells_rows(spark, d)
    assert got.columns == ["table_name", "row_key", "families"]
    assert normalized(got.collect()) == normalized(want)


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_cells_take(spark, data_root, tables):
    d = f"{data_root}/{tables}"
    page = _rows(d, cells.PAGE_TABLE)
    keys = sorted((k for _, k in page), key=lambda k: k.encode("utf-8"))[:20]
    want = [(i, k, {f: dict(q) for f, q in page[(cells.PAGE_TABLE, k)].items()}) for i, k in enumerate(keys, 1)]
    got = cells.cells_take(spark, d)
    assert got.columns == ["pos", "row_key", "families"]
    assert normalized(got.collect()) == normalized(want)


def test_cells_uuid_keys(spark, data_root):
    d = f"{data_root}/sf0.01"
    keys = {k for t, k in _rows(d, cells.PAGE_TABLE)}
    got = cells.cells_uuid_keys(spark, d)
    pairs = got.collect()
    assert {r["row_key"] for r in pairs} == keys and len(pairs) == len(keys)
    assert len({r["new_key"] for r in pairs}) == len(pairs)
    assert all(UUID4.match(r["new_key"]) for r in pairs)
    # Reading the stored mapping again gives the same pairs.
    assert normalized(got.collect()) == normalized(pairs)


def test_assign_uuid_keys_reuses_a_written_mapping(spark, tmp_path):
    rows = spark.createDataFrame([("a",), ("b",), ("c",)], "row_key STRING")
    first = cells.assign_uuid_keys(rows, str(tmp_path / "m")).collect()
    second = cells.assign_uuid_keys(rows, str(tmp_path / "m")).collect()
    assert normalized(first) == normalized(second)


@pytest.mark.parametrize("tables", ["odd", "sf0.01", "sf0.1"])
def test_cells_row_count_approx_within_two_percent(spark, data_root, tables):
    d = f"{data_root}/{tables}"
    exact = dict(duck(d).sql(cells.CELLS_ROW_COUNT_SQL).fetchall())
    est = {r["table_name"]: r["n_rows_est"] for r in cells.cells_row_count_approx(spark, d).collect()}
    assert set(est) == set(exact)
    for t, n in exact.items():
        assert abs(est[t] - n) <= 0.02 * n, (t, est[t], n)


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_pageview_rejects_are_written(spark, data_root, tables, tmp_path):
    d = f"{data_root}/{tables}"
    sums = cells.pageview_sums(spark, d, "2024-03-05", str(tmp_path / "rejects"))
    assert normalized(sums.collect()) == normalized(duck(d).sql(cells.PAGEVIEW_GROUPED_SUM_SQL).fetchall())
    want = duck(d).sql(cells.VISIBLE_CELLS_SQL + f"""
        SELECT row_key, pv FROM page
        WHERE (stat_date IS NULL OR contains(lower(stat_date), '2024-03-05')) AND NOT {cells._PV_OK}""").fetchall()
    got = spark.read.parquet(str(tmp_path / "rejects")).collect()
    assert normalized(got) == normalized(want)
