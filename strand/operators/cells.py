"""Wide-column tables stored as cells, one row per ``(table_name, row_key, family, qualifier)``.

The put log is append-only; what a reader sees is resolved from it: for each cell the valid
put with the highest ``version``, then the highest ``seq``, then the greatest value in
binary order. Resolution is a plain aggregate with map-side partial aggregation, so a hot
row that receives millions of new versions is collapsed before the shuffle.

Row keys, qualifiers and values compare as UTF-8 bytes (Spark's binary string order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_KEY = ["table_name", "row_key", "family", "qualifier"]
PUT_COLUMNS = ["table_name", "row_key", "family", "qualifier", "value", "version", "seq"]
VISIBLE_COLUMNS = ["table_name", "row_key", "family", "qualifier", "value", "version"]
# Stored tables are read with it, as Spark would guess the type of table names in folder names.
VISIBLE_SCHEMA = "table_name STRING, row_key STRING, family STRING, qualifier STRING, value STRING, version BIGINT"


def _families(catalog: DataFrame) -> DataFrame:
    """Each table's families, sent to all tasks.

    A join that shuffles by table name would bring all puts of a table to one task, and later
    aggregates by row or cell would stay there. The catalog has one row per table.
    """
    return F.broadcast(catalog.select("table_name", F.col("families").alias("_families")))


def _checked(puts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Puts with ``reason``: null when valid, else the first rule they break.

    One join against the catalog brings each put its table's families; both checks are then
    column tests.
    """
    joined = puts.join(_families(catalog), "table_name", "left")
    reason = (
        F.when(F.col("_families").isNull(), "unknown_table")
        .when(~F.array_contains(F.col("_families"), F.col("family")), "undeclared_family")
        .when(F.col("value").isNull(), "null_value")
    )
    return joined.withColumn("reason", reason).drop("_families")


def valid_puts(puts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Puts the store accepts: known table, declared family (exact case), non-null value."""
    ok = puts.where(F.col("value").isNotNull()).join(_families(catalog), "table_name")
    return ok.where(F.array_contains(F.col("_families"), F.col("family"))).select(*PUT_COLUMNS)


def rejected_puts(puts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Puts the store refuses, unchanged, with ``reason``: ``unknown_table``,
    ``undeclared_family`` or ``null_value`` (the first that applies)."""
    return _checked(puts, catalog).where(F.col("reason").isNotNull()).select(*PUT_COLUMNS, "reason")


def resolve(puts: DataFrame, keep_seq: bool = False) -> DataFrame:
    """Visible cells of valid puts: one row per cell with its winning ``value`` and ``version``.

    Arrival order does not matter; exact repeats and old versions arriving late change
    nothing, so resolving the same log again gives the same cells. With ``keep_seq`` the
    winner's ``seq`` is kept as well, which is what a store needs to take later puts.
    """
    win = F.max(F.struct("version", "seq", "value")).alias("_w")
    kept = [F.col("_w.seq").alias("seq")] if keep_seq else []
    return puts.groupBy(*CELL_KEY).agg(win).select(
        *CELL_KEY, F.col("_w.value").alias("value"), F.col("_w.version").alias("version"), *kept
    )


def upsert_cells(store: DataFrame, puts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Upsert a batch of puts into a store of resolved cells (with ``seq``), giving the new store.

    Resolution is a maximum per cell, so resolving the stored winners together with the new
    valid puts equals resolving the whole history: each batch costs a shuffle of the store
    plus the batch, never a replay of every put ever made.
    """
    fresh = valid_puts(puts, catalog).select(*PUT_COLUMNS)
    return resolve(store.select(*PUT_COLUMNS).unionByName(fresh), keep_seq=True)


def visible_cells(puts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Validate and resolve a put log: ``table_name, row_key, family, qualifier, value, version``."""
    return resolve(valid_puts(puts, catalog))


def write_store(cells: DataFrame, path: str) -> None:
    """Write cells as a table store: a folder per table, files range-partitioned and sorted
    by row key, so each file covers its own key slice and key or range filters skip whole
    files by their statistics. Bloom filters on the row keys let lookups of single rows skip
    parts of files that would span the key but do not hold it."""
    (
        cells.repartitionByRange("table_name", "row_key")
        .sortWithinPartitions("table_name", "row_key")
        .write.partitionBy("table_name")
        .option("parquet.bloom.filter.enabled#row_key", "true")
        .parquet(path)
    )


def save_bucketed_store(cells: DataFrame, table: str, path: str, buckets: int) -> None:
    """Save resolved cells as the catalog table ``table`` at ``path``, bucketed and sorted
    by ``(table_name, row_key)``.

    Joins on the row key against this table (row deletes, key probes) then shuffle only the
    other side: Spark reads each bucket as one partition already hashed on the key. The
    cells are hash-partitioned into ``buckets`` first, the same hash the buckets use, so
    every task writes a single bucket file instead of one file per bucket it happens to
    hold. Choose ``buckets`` so one bucket is a comfortable task (a few hundred MB).
    """
    (
        cells.repartition(buckets, "table_name", "row_key")
        .write.bucketBy(buckets, "table_name", "row_key")
        .sortBy("table_name", "row_key")
        .option("path", path)
        .saveAsTable(table)
    )


def apply_deletes(cells: DataFrame, deletes: DataFrame) -> DataFrame:
    """Mask visible cells by whole-row deletes.

    A delete at version ``d`` hides every put to its row with version at or below ``d``.
    Since the winning put of a cell has the highest version, the cell survives exactly when
    its winner does, so the masking runs after resolution, on the small resolved side.
    Several deletes of a row act as the highest; deletes of unknown rows do nothing.
    """
    latest = deletes.groupBy("table_name", "row_key").agg(F.max("version").alias("_deleted"))
    # Deletes grow with the data, so this is a shuffled join on the row key; adaptive
    # execution turns it into a broadcast at run time when the deletes prove small.
    joined = cells.join(latest, ["table_name", "row_key"], "left")
    return joined.where(
        F.col("_deleted").isNull() | (F.col("version") > F.col("_deleted"))
    ).drop("_deleted")


def live_rows(puts: DataFrame) -> DataFrame:
    """Distinct ``(table_name, row_key)`` holding at least one valid put.

    A row has a visible cell exactly when it has a valid put, so row-level questions skip
    version resolution and only de-duplicate keys (a partial, map-side aggregate).
    """
    return puts.select("table_name", "row_key").distinct()


def live_rows_after_deletes(puts: DataFrame, deletes: DataFrame) -> DataFrame:
    """Distinct ``(table_name, row_key)`` still holding a visible cell after row deletes.

    A cell's winner carries its highest version, so a row keeps a visible cell exactly
    when its newest valid put is newer than its newest delete. That needs one fixed-width
    maximum per row (a hash aggregate with map-side partial results), not the full
    resolution of every cell.
    """
    newest = puts.groupBy("table_name", "row_key").agg(F.max("version").alias("_put"))
    deleted = deletes.groupBy("table_name", "row_key").agg(F.max("version").alias("_deleted"))
    joined = newest.join(deleted, ["table_name", "row_key"], "left")
    return joined.where(F.col("_deleted").isNull() | (F.col("_put") > F.col("_deleted"))).select(
        "table_name", "row_key"
    )


def changed_cells(puts: DataFrame, deletes: DataFrame, start: int, end: int) -> DataFrame:
    """Cells whose visible value before version ``end`` differs from that before ``start``.

    Valid ``puts`` and whole-row ``deletes`` count where their version is below the instant.
    ``change`` is ``added``, ``removed`` or ``changed``. Both states come from one aggregate.
    """
    put, early = F.struct("version", "seq", "value"), F.col("version") < start
    cells = puts.where(F.col("version") < end).groupBy(*CELL_KEY).agg(
        F.max(F.when(early, put)).alias("_old"), F.max(put).alias("_new")
    )
    gone = deletes.where(F.col("version") < end).groupBy("table_name", "row_key").agg(
        F.max(F.when(early, F.col("version"))).alias("_old_gone"), F.max("version").alias("_new_gone")
    )

    def value(state: str) -> F.Column:
        hidden = F.col(f"{state}.version") <= F.col(f"{state}_gone")
        return F.when(~F.coalesce(hidden, F.lit(False)), F.col(f"{state}.value"))

    both = cells.join(gone, ["table_name", "row_key"], "left").select(
        *CELL_KEY, value("_old").alias("old_value"), value("_new").alias("new_value")
    )
    change = F.when(F.col("old_value").isNull(), "added").when(F.col("new_value").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(
        *CELL_KEY, change.alias("change"), "old_value", "new_value"
    )


def count_rows_per_table(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """``table_name, n_rows`` for every catalog table, 0 for a table with no rows."""
    counts = rows.groupBy("table_name").agg(F.count(F.lit(1)).alias("n_rows"))
    return catalog.select("table_name").join(counts, "table_name", "left").select(
        "table_name", F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows")
    )


def assemble_rows(cells: DataFrame, with_table: bool = True) -> DataFrame:
    """One record per row: ``families`` maps family → (qualifier → value).

    A row's cells are gathered once and nested with higher-order functions, one shuffle.
    """
    keys = ["table_name", "row_key"] if with_table else ["row_key"]
    gathered = cells.groupBy(*keys).agg(
        F.collect_list(F.struct("family", "qualifier", "value")).alias("_cells")
    )
    fams = F.array_sort(F.array_distinct(F.transform("_cells", lambda c: c["family"])))
    nested = F.map_from_arrays(
        fams,
        F.transform(
            fams,
            lambda f: F.map_from_entries(
                F.transform(
                    F.filter("_cells", lambda c: c["family"] == f),
                    lambda c: F.struct(c["qualifier"], c["value"]),
                )
            ),
        ),
    )
    return gathered.select(*keys, nested.alias("families"))


def flatten_rows(rows: DataFrame) -> DataFrame:
    """Inverse of :func:`assemble_rows`: one row per (family, qualifier) entry."""
    keys = [c for c in ("table_name", "row_key") if c in rows.columns]
    by_family = rows.select(*keys, F.explode("families").alias("family", "_quals"))
    return by_family.select(*keys, "family", F.explode("_quals").alias("qualifier", "value"))


def row_range(cells: DataFrame, start: str | None, stop: str | None) -> DataFrame:
    """Rows with ``start <= row_key < stop`` (bytes compared unsigned); either bound optional.

    On a stored cell table the bounds reach the Parquet reader as pushed filters.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("row_key") >= F.lit(start))
    if stop is not None:
        cond = cond & (F.col("row_key") < F.lit(stop))
    return cells.where(cond)


def probed_puts(puts: DataFrame, probes: DataFrame) -> DataFrame:
    """Puts of the rows named by ``probes`` only, so a lookup resolves just those rows.

    The distinct probed keys are broadcast after a size check; beyond it the semi join
    shuffles, where adaptive execution splits a hot probed row.
    """
    keys = probes.where(F.col("row_key").isNotNull()).select("table_name", "row_key").distinct()
    return puts.join(keys, ["table_name", "row_key"], "left_semi")


def get_rows(cells: DataFrame, probes: DataFrame) -> DataFrame:
    """Cells of the rows named by ``probes`` (``probe_id, table_name, row_key``), matched exactly.

    Probes with a null key or naming unknown rows or tables return nothing; probes naming
    the same row each return its cells.
    """
    keys = probes.where(F.col("row_key").isNotNull()).select("probe_id", "table_name", "row_key")
    return cells.join(keys, ["table_name", "row_key"])


def delete_rows(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Cells outside the rows listed in ``keys`` (``table_name, row_key``)."""
    return cells.join(keys.select("table_name", "row_key").distinct(), ["table_name", "row_key"], "left_anti")
