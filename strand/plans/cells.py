"""Wide-column table jobs over a put log (``cell_puts``) and catalog requests (``table_defs``).

Each function rebuilds the catalog, validates and resolves the puts, and answers one
question. Functions that must persist something (resolved cells, rejects, masked tables,
key mappings) write under a fresh folder of the shared checkpoint area and return what
they read back. The ``*_SQL`` constants state the same results in DuckDB SQL over views
named like the tables; they are used to test the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strand.functions.ranking import number_rows
from strand.functions.text import contains_ignore_case
from strand.operators import bulk_load
from strand.operators import catalog as cat
from strand.operators import cells as cl
from strand.operators import cell_queries as cq
from strand.operators.cell_history import row_history
from strand.plans.tables import read_table
from strand.workspace import cut_lineage, new_run_dir, read_written, write_once

PAGE_TABLE = "page_stats"


def load(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(puts, catalog)`` for a data folder."""
    puts = read_table(spark, data_dir, "cell_puts").select(*cl.PUT_COLUMNS)
    catalog = cat.replay_catalog(read_table(spark, data_dir, "table_defs"))
    return puts, catalog


def _valid(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Accepted puts of one table, for queries that resolve versions while gathering rows."""
    puts, catalog = load(spark, data_dir)
    return cl.valid_puts(puts.where(F.col("table_name") == table), catalog)


def _visible(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    puts, catalog = load(spark, data_dir)
    if table is not None:
        puts = puts.where(F.col("table_name") == table)
    return cl.visible_cells(puts, catalog)


def table_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final catalog after replaying create and drop requests; missing drops are logged."""
    requests = read_table(spark, data_dir, "table_defs")
    cat.log_missing_drops(cat.request_outcomes(requests))
    return cat.replay_catalog(requests)


def cells_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the whole put log: resolved cells are written as a table store (see
    ``write_store``) and rejected puts are set aside with their reason."""
    puts, catalog = load(spark, data_dir)
    run = new_run_dir(spark, "cells_upsert")
    cl.rejected_puts(puts, catalog).write.parquet(f"{run}/rejects")
    store = f"{run}/cells"
    # The store keeps each winner's seq, so later batches can be merged with upsert_cells.
    cl.write_store(cl.resolve(cl.valid_puts(puts, catalog), keep_seq=True), store)
    return read_written(spark, store, cl.VISIBLE_SCHEMA)


def cells_put_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Puts the store refuses (unknown table, undeclared family, null value), each with its reason."""
    puts, catalog = load(spark, data_dir)
    return cl.rejected_puts(puts, catalog)


# The single cell written by cells_put.
PUT_CELL = {
    "table_name": PAGE_TABLE,
    "row_key": "00202403010000000000",
    "family": "pv",
    "qualifier": "pv",
    "value": "0",
    "version": 1709900000000,
    "seq": 0,
}


def put_cell(spark: SparkSession, puts: DataFrame, catalog: DataFrame, cell: dict) -> DataFrame:
    """Upsert one cell and return its row's visible cells; raises on an invalid put."""
    if cell.get("value") is None:
        raise ValueError("a put needs a value")
    row = catalog.where(F.col("table_name") == cell["table_name"]).select("families").first()
    if row is None:
        raise ValueError(f"table {cell['table_name']!r} does not exist")
    if cell["family"] not in row.families:
        raise ValueError(f"family {cell['family']!r} is not declared for {cell['table_name']!r}")
    one = spark.createDataFrame([tuple(cell[c] for c in cl.PUT_COLUMNS)], puts.schema)
    same_row = puts.where(
        (F.col("table_name") == cell["table_name"]) & (F.col("row_key") == cell["row_key"])
    )
    return cl.resolve(cl.valid_puts(same_row, catalog).unionByName(one)).select(
        "family", "qualifier", "value", "version"
    )


def cells_put(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the single cell ``PUT_CELL`` into its row and return that row's visible cells."""
    puts, catalog = load(spark, data_dir)
    return put_cell(spark, puts, catalog, PUT_CELL)


def cells_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible cells of every row named by a key probe; unknown, null or altered keys return
    nothing. Only the probed rows' puts are resolved."""
    probes = read_table(spark, data_dir, "key_probes")
    puts, catalog = load(spark, data_dir)
    cells = cl.visible_cells(cl.probed_puts(puts, probes), catalog)
    return cl.get_rows(cells, probes).select(
        "probe_id", "table_name", "row_key", "family", "qualifier", "value"
    )


def cells_get_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name and pv of each probed page-view row; only the probed rows are gathered."""
    probes = read_table(spark, data_dir, "key_probes").where(F.col("table_name") == PAGE_TABLE)
    puts = cl.probed_puts(_valid(spark, data_dir, PAGE_TABLE), probes)
    rows = cq.project(puts, ["name", "pv"])
    keys = probes.where(F.col("row_key").isNotNull()).select("probe_id", "row_key")
    return rows.join(keys, "row_key").select("probe_id", "row_key", "name", "pv")


def cells_scan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row key of every table once, with its 1-based position in byte order within its table."""
    puts, catalog = load(spark, data_dir)
    rows = cl.live_rows(cl.valid_puts(puts, catalog))
    return number_rows(rows, ["row_key"], name="pos", group_by=["table_name"]).select(
        "table_name", "row_key", "pos"
    )


RANGE_START, RANGE_STOP = "0120240303", "0320240305"


def cells_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible page-view cells of rows in the half-open key range; the bounds prune the Parquet scan."""
    cells = cl.row_range(_visible(spark, data_dir, PAGE_TABLE), RANGE_START, RANGE_STOP)
    return cells.select("row_key", "family", "qualifier", "value")


def cells_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name and pv of every page-view row holding at least one of them."""
    return cq.project(_valid(spark, data_dir, PAGE_TABLE), ["name", "pv"])


def cells_project_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visible cell of family ``basic`` in table ``user_profile``."""
    cells = cq.project_family(_visible(spark, data_dir, "user_profile"), "basic")
    return cells.select("row_key", "qualifier", "value")


def cells_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-view rows whose name contains 'HOME' in any case (rows without a name pass), as name and pv."""
    return cq.substring_filter(_valid(spark, data_dir, PAGE_TABLE), {"name": "HOME"}, ["name", "pv"])


def cells_filter_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-view rows passing both substring filters (stat_date, name), as date, name and pv."""
    return cq.substring_filter(
        _valid(spark, data_dir, PAGE_TABLE),
        {"stat_date": "03-05", "name": "home"},
        ["date", "name", "pv"],
    )


def cells_filter_take(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 100 page-view rows in key order whose name contains 'cart' in any case."""
    names = cq.project(_valid(spark, data_dir, PAGE_TABLE), ["name"])
    hits = names.where(contains_ignore_case(F.col("name"), "cart"))
    return cq.first_rows(hits, 100).select("pos", "row_key", "name")


def cells_take(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 page-view rows in key order, each with all its visible cells as nested
    maps. A row is visible exactly when it has a valid put, so the first keys are found
    without resolving anything, and only those 20 rows are resolved."""
    puts = _valid(spark, data_dir, PAGE_TABLE)
    first = cut_lineage(cq.first_rows(cl.live_rows(puts).select("row_key"), 20))
    chosen = puts.join(F.broadcast(first.select("row_key")), "row_key", "left_semi")  # 20 keys
    rows = cl.assemble_rows(cl.resolve(chosen).drop("table_name"), with_table=False)
    return rows.join(F.broadcast(first), "row_key").select("pos", "row_key", "families")


def pageview_sums(spark: SparkSession, data_dir: str, day: str, rejects_path: str | None) -> DataFrame:
    """Page views per (date, name) over rows whose stat_date contains ``day``."""
    sums, rejects = cq.grouped_sum(
        _valid(spark, data_dir, PAGE_TABLE),
        {"stat_date": day},
        ["date", "name"],
        "pv",
        shared_rows=rejects_path is not None,
    )
    if rejects_path is not None:
        rejects.write.parquet(rejects_path)
    return sums.select("date", "name", "dimension_key", "total")


def pageview_grouped_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views by (date, name) for rows of 2024-03-05; malformed pv rows go to a rejects folder."""
    run = new_run_dir(spark, "pageview_grouped_sum")
    return pageview_sums(spark, data_dir, "2024-03-05", f"{run}/rejects")


def cells_range_grouped_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views by stat_date over the rows whose keys lie in ['04', '08')."""
    cells = cl.row_range(_valid(spark, data_dir, PAGE_TABLE), "04", "08")
    sums, _ = cq.grouped_sum(cells, {}, ["stat_date"], "pv")
    return sums.select("stat_date", "n_rows", "total")


def cells_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows (not cells) of each catalog table; a row exists while it has a valid put."""
    puts, catalog = load(spark, data_dir)
    return cl.count_rows_per_table(cl.live_rows(cl.valid_puts(puts, catalog)), catalog)


def cells_row_count_approx(spark: SparkSession, data_dir: str, lg_config_k: int = 16) -> DataFrame:
    """Distinct row keys per table from mergeable HyperLogLog sketches built map-side.

    Keys are sketched by their hashes, as a sketch ignores the empty string.

    With ``2**16`` buckets the relative standard error is about 0.4%, so the 2% bound holds
    with wide margin; small tables are counted exactly by the sketch's list mode. Each
    task ships one compact sketch per table instead of its keys.
    """
    puts, catalog = load(spark, data_dir)
    est = cl.valid_puts(puts, catalog).groupBy("table_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("row_key"), lg_config_k)).alias("_est")
    )
    return catalog.select("table_name").join(est, "table_name", "left").select(
        "table_name", F.coalesce(F.col("_est"), F.lit(0)).cast("double").alias("n_rows_est")
    )


def cells_family_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each declared family, the rows holding at least one visible cell in it."""
    puts, catalog = load(spark, data_dir)
    rows = cl.valid_puts(puts, catalog).select("table_name", "family", "row_key").distinct()
    counts = rows.groupBy("table_name", "family").agg(F.count(F.lit(1)).alias("n_rows"))
    return cat.declared_families(catalog).join(counts, ["table_name", "family"], "left").select(
        "table_name", "family", F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows")
    )


def _after_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    deletes = read_table(spark, data_dir, "row_deletes")
    return cl.apply_deletes(_visible(spark, data_dir), deletes)


def cells_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells still visible after whole-row deletes, written as a new table."""
    out = f"{new_run_dir(spark, 'cells_delete')}/cells"
    cl.write_store(_after_deletes(spark, data_dir), out)
    return read_written(spark, out, cl.VISIBLE_SCHEMA)


def cells_live_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each table still holding a visible cell after the whole-row deletes."""
    puts, catalog = load(spark, data_dir)
    deletes = read_table(spark, data_dir, "row_deletes")
    rows = cl.live_rows_after_deletes(cl.valid_puts(puts, catalog), deletes)
    return cl.count_rows_per_table(rows, catalog)


# Epoch ms of 2024-03-04 and 2024-03-06, 00:00 UTC.
CHANGES_FROM, CHANGES_TO = 1_709_510_400_000, 1_709_683_200_000


def cells_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells added, removed or changed between two instants, for an incremental export."""
    puts, catalog = load(spark, data_dir)
    deletes = read_table(spark, data_dir, "row_deletes")
    return cl.changed_cells(cl.valid_puts(puts, catalog), deletes, CHANGES_FROM, CHANGES_TO)


def table_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, fill, drop and re-create the tables as requested; what each held during its life."""
    run = new_run_dir(spark, "table_lifecycle")
    puts = read_table(spark, data_dir, "cell_puts").select(*cl.PUT_COLUMNS)
    prefix = f"life_{run.rsplit('/', 1)[-1][:12]}_"
    return cat.replay_requests(spark, read_table(spark, data_dir, "table_defs"), puts, run, prefix)


USER_TABLE = "user_profile"
PROFILE_COLUMNS = {"name": ("basic", "name"), "city": ("basic", "city"), "email": ("contact", "email")}


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stored row per period in which a user's name, city and email stayed the same."""
    deletes = read_table(spark, data_dir, "row_deletes").where(F.col("table_name") == USER_TABLE)
    history = row_history(_valid(spark, data_dir, USER_TABLE), deletes, PROFILE_COLUMNS)
    path = new_run_dir(spark, "user_profile_history")
    history.write.parquet(path)
    return spark.read.schema(history.schema).parquet(path)


def cells_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page-view table written as key ranges of even write load; the ranges with their rows, puts and cells."""
    puts = _valid(spark, data_dir, PAGE_TABLE)
    loads = cut_lineage(puts.groupBy("row_key").agg(F.count(F.lit(1)).alias("n_puts")))
    starts, path = bulk_load.range_starts(loads), new_run_dir(spark, "cells_bulk_load")
    bulk_load.write_ranges(cl.resolve(puts), starts, path)
    return bulk_load.range_report(loads, read_written(spark, path, "region_no INT, row_key STRING"), starts)


def assign_uuid_keys(rows: DataFrame, path: str) -> DataFrame:
    """Give each ``row_key`` a random version-4 UUID, written to ``path`` once.

    Random keys are not reproducible, so the mapping is stored before any use and every
    later read returns the same pairs; an existing mapping at ``path`` is reused.
    """
    return write_once(rows.select("row_key", F.expr("uuid()").alias("new_key")), path)


def cells_uuid_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """A random UUID key for every page-view row, written once and read back."""
    puts, catalog = load(spark, data_dir)
    rows = cl.live_rows(cl.valid_puts(puts.where(F.col("table_name") == PAGE_TABLE), catalog))
    return assign_uuid_keys(rows, f"{new_run_dir(spark, 'cells_uuid_keys')}/mapping")


def cells_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row as one record: family → qualifier → visible value."""
    return cl.assemble_rows(_visible(spark, data_dir))


def cells_rows_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assembled rows flattened back to one record per visible cell."""
    return cl.flatten_rows(cells_rows(spark, data_dir))


# ---------------------------------------------------------------------------------------
# The same results in DuckDB SQL, over views named like the input tables.

CATALOG_SQL = """
WITH creates AS (
  SELECT * FROM table_defs WHERE action = 'create' AND coalesce(len(families), 0) > 0
), drops AS (
  SELECT * FROM table_defs WHERE action = 'drop'
), surviving AS (
  SELECT c.* FROM creates c
  WHERE NOT EXISTS (
    SELECT 1 FROM drops d
    WHERE d.table_name = c.table_name
      AND (d.requested_at > c.requested_at
           OR (d.requested_at = c.requested_at AND d.request_id > c.request_id)))
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY requested_at, request_id) AS rn
  FROM surviving
), catalog AS (
  SELECT table_name,
         list_filter(families, lambda x, i: list_position(families, x) = i) AS families,
         request_id AS created_by, requested_at AS created_at
  FROM ranked WHERE rn = 1
)"""

VISIBLE_CELLS_SQL = CATALOG_SQL + """,
valid AS (
  SELECT p.* FROM cell_puts p JOIN catalog c USING (table_name)
  WHERE list_contains(c.families, p.family) AND p.value IS NOT NULL
), visible AS (
  SELECT table_name, row_key, family, qualifier, value, version FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier
                                 ORDER BY version DESC, seq DESC, value DESC) AS rn
    FROM valid) WHERE rn = 1
), page AS (
  SELECT row_key,
    max(value) FILTER (WHERE family = 'stat_date' AND qualifier = 'stat_date') AS stat_date,
    max(value) FILTER (WHERE family = 'date' AND qualifier = 'date') AS date,
    max(value) FILTER (WHERE family = 'name' AND qualifier = 'name') AS name,
    max(value) FILTER (WHERE family = 'pv' AND qualifier = 'pv') AS pv
  FROM visible WHERE table_name = 'page_stats' GROUP BY row_key
)"""

TABLE_CATALOG_SQL = CATALOG_SQL + "\nSELECT * FROM catalog"

CELLS_UPSERT_SQL = VISIBLE_CELLS_SQL + "\nSELECT * FROM visible"

CELLS_PUT_REJECTS_SQL = CATALOG_SQL + """
SELECT p.*, CASE WHEN c.table_name IS NULL THEN 'unknown_table'
                 WHEN NOT list_contains(c.families, p.family) THEN 'undeclared_family'
                 ELSE 'null_value' END AS reason
FROM cell_puts p LEFT JOIN catalog c USING (table_name)
WHERE c.table_name IS NULL OR NOT list_contains(c.families, p.family) OR p.value IS NULL"""

CELLS_PUT_SQL = VISIBLE_CELLS_SQL.replace(
    "SELECT p.* FROM cell_puts p",
    "SELECT p.* FROM (SELECT * FROM cell_puts UNION ALL SELECT 'page_stats', "
    "'00202403010000000000', 'pv', 'pv', '0', 1709900000000, 0) p",
) + """
SELECT family, qualifier, value, version FROM visible
WHERE table_name = 'page_stats' AND row_key = '00202403010000000000'"""

CELLS_GET_SQL = VISIBLE_CELLS_SQL + """
SELECT k.probe_id, v.table_name, v.row_key, v.family, v.qualifier, v.value
FROM key_probes k JOIN visible v ON k.table_name = v.table_name AND k.row_key = v.row_key"""

CELLS_GET_COLUMNS_SQL = VISIBLE_CELLS_SQL + """
SELECT k.probe_id, p.row_key, p.name, p.pv
FROM key_probes k JOIN page p ON k.row_key = p.row_key
WHERE k.table_name = 'page_stats' AND (p.name IS NOT NULL OR p.pv IS NOT NULL)"""

CELLS_SCAN_KEYS_SQL = VISIBLE_CELLS_SQL + """
SELECT table_name, row_key,
       row_number() OVER (PARTITION BY table_name ORDER BY row_key) AS pos
FROM (SELECT DISTINCT table_name, row_key FROM visible)"""

CELLS_RANGE_SCAN_SQL = VISIBLE_CELLS_SQL + """
SELECT row_key, family, qualifier, value FROM visible
WHERE table_name = 'page_stats' AND row_key >= '0120240303' AND row_key < '0320240305'"""

CELLS_PROJECT_SQL = VISIBLE_CELLS_SQL + """
SELECT row_key, name, pv FROM page WHERE name IS NOT NULL OR pv IS NOT NULL"""

CELLS_PROJECT_FAMILY_SQL = VISIBLE_CELLS_SQL + """
SELECT row_key, qualifier, value FROM visible
WHERE table_name = 'user_profile' AND family = 'basic'"""

CELLS_FILTER_SQL = VISIBLE_CELLS_SQL + """
SELECT row_key, name, pv FROM page
WHERE (name IS NULL OR contains(lower(name), 'home')) AND (name IS NOT NULL OR pv IS NOT NULL)"""

CELLS_FILTER_ALL_SQL = VISIBLE_CELLS_SQL + """
SELECT row_key, date, name, pv FROM page
WHERE (stat_date IS NULL OR contains(lower(stat_date), '03-05'))
  AND (name IS NULL OR contains(lower(name), 'home'))
  AND (date IS NOT NULL OR name IS NOT NULL OR pv IS NOT NULL)"""

CELLS_FILTER_TAKE_SQL = VISIBLE_CELLS_SQL + """
SELECT row_number() OVER (ORDER BY row_key) AS pos, row_key, name FROM page
WHERE contains(lower(name), 'cart') ORDER BY row_key LIMIT 100"""

_PV_OK = "(pv IS NULL OR regexp_full_match(pv, '[+-]?[0-9]+') AND try_cast(pv AS BIGINT) IS NOT NULL)"

PAGEVIEW_GROUPED_SUM_SQL = VISIBLE_CELLS_SQL + f"""
SELECT date, name, concat_ws(chr(9), coalesce(date, ''), coalesce(name, '')) AS dimension_key,
       CAST(sum(coalesce(CAST(pv AS BIGINT), 0)) AS BIGINT) AS total
FROM page
WHERE (stat_date IS NULL OR contains(lower(stat_date), '2024-03-05')) AND {_PV_OK}
GROUP BY date, name"""

CELLS_RANGE_GROUPED_SUM_SQL = VISIBLE_CELLS_SQL + f"""
SELECT stat_date, count(*) AS n_rows, CAST(sum(coalesce(CAST(pv AS BIGINT), 0)) AS BIGINT) AS total
FROM page
WHERE row_key >= '04' AND row_key < '08' AND {_PV_OK}
GROUP BY stat_date"""

CELLS_ROW_COUNT_SQL = VISIBLE_CELLS_SQL + """
SELECT c.table_name, count(DISTINCT v.row_key) AS n_rows
FROM catalog c LEFT JOIN visible v USING (table_name) GROUP BY c.table_name"""

CELLS_FAMILY_ROW_COUNT_SQL = VISIBLE_CELLS_SQL + """
SELECT f.table_name, f.family, count(DISTINCT v.row_key) AS n_rows
FROM (SELECT table_name, unnest(families) AS family FROM catalog) f
LEFT JOIN visible v ON v.table_name = f.table_name AND v.family = f.family
GROUP BY f.table_name, f.family"""

_AFTER_DELETES = """,
masked AS (
  SELECT v.* FROM visible v
  LEFT JOIN (SELECT table_name, row_key, max(version) AS d FROM row_deletes GROUP BY ALL) x
    ON v.table_name = x.table_name AND v.row_key = x.row_key
  WHERE x.d IS NULL OR v.version > x.d
)"""

CELLS_DELETE_SQL = VISIBLE_CELLS_SQL + _AFTER_DELETES + "\nSELECT * FROM masked"

CELLS_LIVE_ROW_COUNT_SQL = VISIBLE_CELLS_SQL + _AFTER_DELETES + """
SELECT c.table_name, count(DISTINCT m.row_key) AS n_rows
FROM catalog c LEFT JOIN masked m USING (table_name) GROUP BY c.table_name"""

CELLS_ROWS_FLATTEN_SQL = VISIBLE_CELLS_SQL + """
SELECT table_name, row_key, family, qualifier, value FROM visible"""


def _state_sql(name: str, before: int) -> str:
    return f""",
{name} AS (
  SELECT v.* FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier
                                 ORDER BY version DESC, seq DESC, value DESC) AS rn
    FROM valid WHERE version < {before}) v
  LEFT JOIN (SELECT table_name, row_key, max(version) AS d FROM row_deletes
             WHERE version < {before} GROUP BY ALL) x USING (table_name, row_key)
  WHERE v.rn = 1 AND (x.d IS NULL OR v.version > x.d)
)"""


CELLS_CHANGES_SQL = VISIBLE_CELLS_SQL + _state_sql("older", CHANGES_FROM) + _state_sql("newer", CHANGES_TO) + """
SELECT table_name, row_key, family, qualifier,
       CASE WHEN o.value IS NULL THEN 'added' WHEN n.value IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.value AS old_value, n.value AS new_value
FROM older o FULL JOIN newer n USING (table_name, row_key, family, qualifier)
WHERE o.value IS DISTINCT FROM n.value"""

TABLE_LIFECYCLE_SQL = """
WITH events AS (
  SELECT *, coalesce(lag(action) OVER (PARTITION BY table_name ORDER BY requested_at, request_id), 'drop') AS before
  FROM table_defs WHERE action = 'drop' OR coalesce(len(families), 0) > 0
), changes AS (
  SELECT *, lead(requested_at) OVER (PARTITION BY table_name ORDER BY requested_at, request_id) AS dropped_at
  FROM events WHERE action <> before
), held AS (
  SELECT c.request_id, p.row_key, p.family, p.qualifier
  FROM changes c JOIN cell_puts p ON p.table_name = c.table_name
  WHERE c.action = 'create' AND list_contains(c.families, p.family) AND p.value IS NOT NULL
    AND p.version * 1000 >= epoch_us(c.requested_at)
    AND (c.dropped_at IS NULL OR p.version * 1000 < epoch_us(c.dropped_at))
)
SELECT c.request_id, c.table_name, c.requested_at AS created_at, c.dropped_at,
       (SELECT count(DISTINCT row_key) FROM held h WHERE h.request_id = c.request_id) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM held) h WHERE h.request_id = c.request_id) AS n_cells
FROM changes c WHERE c.action = 'create'"""
