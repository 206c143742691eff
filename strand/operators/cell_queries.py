"""Queries over visible cells that treat a wide-column row as a record of named columns.

A column is named ``"family:qualifier"``, or just ``"name"`` for family = qualifier =
``name``. Every query gathers, per row, the few columns it needs in one grouped
aggregate (one shuffle of cells, already filtered by family), so filters always see the
resolved, latest values and are applied before the projection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strand.functions.text import contains_ignore_case, dimension_key, parse_strict_long
from strand.workspace import cut_lineage


def column_spec(name: str) -> tuple[str, str]:
    """``"f:q"`` → ``(f, q)``; ``"c"`` → ``(c, c)``."""
    if ":" in name:
        family, qualifier = name.split(":", 1)
        return family, qualifier
    return name, name


def _alias(name: str) -> str:
    """Output column name: the qualifier, or the whole ``"family:"`` for an empty one."""
    if ":" not in name:
        return name
    qualifier = name.split(":", 1)[1]
    return qualifier or name


def _is(family: str, qualifier: str) -> Column:
    return (F.col("family") == family) & (F.col("qualifier") == qualifier)


def pivot_columns(
    cells: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = ("row_key",),
    every_row: bool = False,
) -> DataFrame:
    """One record per row holding ``columns`` (null where absent), for rows with any of them.

    ``cells`` are either resolved cells or valid puts (with ``version`` and ``seq``). For
    puts, each column takes the value of its put with the highest ``(version, seq, value)``,
    so resolving versions and gathering rows happen in the same grouped aggregate: one
    shuffle keyed by row, with map-side partial aggregation collapsing hot rows first.
    Only cells of the requested families reach the shuffle. With ``every_row`` each row
    holding any cell is kept.
    """
    wide, at = _gather(cells, columns, keys, every_row)
    return wide.select(*keys, *[at[c].alias(_alias(c)) for c in at])


def _gather(
    cells: DataFrame, columns: Sequence[str], keys: Sequence[str], every_row: bool = False
) -> tuple[DataFrame, dict[str, Column]]:
    """The records of ``pivot_columns`` and where each named column is in them.

    Columns are named by position, as two of them may share a qualifier.
    """
    specs = {c: column_spec(c) for c in dict.fromkeys(columns)}
    if not specs:
        raise ValueError("name at least one column")
    wanted = F.lit(False)
    for fam, qual in specs.values():
        wanted = wanted | _is(fam, qual)
    families = sorted({f for f, _ in specs.values()})
    narrowed = cells if every_row else cells.where(F.col("family").isin(families)).where(wanted)
    is_log = "seq" in cells.columns
    found = F.struct("version", "seq", "value") if is_log else F.struct("value")
    aggs = [F.max(F.when(_is(f, q), found)).alias(f"_c{i}") for i, (f, q) in enumerate(specs.values())]
    values = [F.col(f"_c{i}").getField("value").alias(f"_c{i}") for i in range(len(specs))]
    wide = narrowed.groupBy(*keys).agg(*aggs).select(*keys, *values)
    return wide, {c: F.col(f"_c{i}") for i, c in enumerate(specs)}


def project(cells: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("row_key",)) -> DataFrame:
    """Rows with at least one of ``columns``, one column each (null where absent)."""
    return pivot_columns(cells, columns, keys)


def project_family(cells: DataFrame, family: str) -> DataFrame:
    """Every visible cell of one family (exact name)."""
    return cells.where(F.col("family") == family)


def substring_filter(
    cells: DataFrame,
    filters: Mapping[str, str],
    columns: Sequence[str],
    keep_missing: bool = True,
    keys: Sequence[str] = ("row_key",),
) -> DataFrame:
    """Rows passing every case-insensitive *contains* filter, projected to ``columns``.

    ``filters`` maps a column to a text. A row lacking a filtered column passes that
    filter when ``keep_missing``. Filters run before the projection, so a filter column
    need not be projected. An empty ``filters`` keeps every row. Rows with none of the
    projected columns are left out.
    """
    wide, at = _gather(cells, [*columns, *filters], keys)
    cond = F.lit(True)
    for c, text in filters.items():
        cond = cond & F.coalesce(contains_ignore_case(at[c], text), F.lit(keep_missing))
    shown = list(dict.fromkeys(columns))
    any_present = F.lit(False)
    for c in shown:
        any_present = any_present | at[c].isNotNull()
    return wide.where(cond).where(any_present).select(*keys, *[at[c].alias(_alias(c)) for c in shown])


def grouped_sum(
    cells: DataFrame,
    filters: Mapping[str, str],
    dimensions: Sequence[str],
    measure: str,
    keys: Sequence[str] = ("row_key",),
    shared_rows: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Filtered grouped sum over rows: ``(sums, rejects)``.

    Rows must pass the substring ``filters`` (a row lacking a filtered column passes).
    A missing measure counts 0. A present measure must be an optional sign and ASCII
    digits within signed 64 bits; any other value rejects its row, which then joins no
    group and is listed in ``rejects`` (``row_key``, ``value``). Groups are the distinct
    dimension tuples, null a group of its own; ``dimension_key`` joins them by tabs with
    null written as empty. ``total`` is summed exactly and an overflow fails the job.
    ``n_rows`` counts the rows summed; a row holding none of the named columns still
    counts, in the null group with measure 0. With ``shared_rows`` the gathered rows are
    written once to the shared checkpoint folder, so using both outputs shuffles the
    cells once instead of twice.
    """
    wide, at = _gather(cells, [*dimensions, measure, *filters], keys, every_row=True)
    cond = F.lit(True)
    for c, text in filters.items():
        cond = cond & F.coalesce(contains_ignore_case(at[c], text), F.lit(True))
    rows = wide.where(cond).withColumn("_m", parse_strict_long(at[measure]))
    if shared_rows:
        rows = cut_lineage(rows)
    bad = at[measure].isNotNull() & F.col("_m").isNull()
    rejects = rows.where(bad).select(*keys, at[measure].alias("value"))
    kept = rows.where(~bad)
    dims = [at[d] for d in dimensions]
    sums = kept.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("n_rows"),
        # Only the final total has to fit, whatever the order of the rows.
        F.sum(F.coalesce(F.col("_m"), F.lit(0)).cast("decimal(20,0)")).cast("long").alias("total"),
    )
    named = [at[d].alias(_alias(d)) for d in dimensions]
    return sums.select(*named, dimension_key(*dims).alias("dimension_key"), "n_rows", "total"), rejects


def first_rows(rows: DataFrame, n: int, order_col: str = "row_key") -> DataFrame:
    """The first ``n`` rows by ``order_col`` with ``pos`` 1..n.

    Spark plans ``orderBy().limit()`` as a per-partition top-``n`` merged once, so no
    full sort happens; the numbering then runs over at most ``n`` rows.
    """
    top = rows.orderBy(order_col).limit(n)
    from pyspark.sql import Window

    return top.withColumn("pos", F.row_number().over(Window.orderBy(order_col)).cast("long"))
