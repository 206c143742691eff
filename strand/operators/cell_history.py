"""How rows of a wide-column table looked over time: one row per period without a change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def row_history(puts: DataFrame, deletes: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """The periods in which a row's ``columns`` stayed the same: ``row_key, valid_from, valid_to`` and
    the columns' values, null where a cell is absent.

    ``puts`` are valid puts of one table and ``deletes`` its whole-row deletes; ``columns`` maps names
    to (family, qualifier). Times are versions; ``valid_to`` is excluded, and null while the period
    lasts. Periods in which none of the cells is visible are left out. A delete hides all puts up to
    and at its own version, so a row's state is what was put since its last delete.

    Puts of one instant are collapsed before they are shuffled. What is left of a row, one entry for
    each instant at which it was written, is then read in order by one task, which holds no more
    than the entry before.
    """
    names = list(columns)
    wanted = {name: (F.col("family") == family) & (F.col("qualifier") == qualifier) for name, (family, qualifier) in columns.items()}
    best = [F.max(F.when(wanted[name], F.struct("seq", "value"))).alias(name) for name in names]
    is_wanted = F.array_contains(F.array(*wanted.values()), True)
    written = puts.where(is_wanted).groupBy("row_key", "version").agg(*best).select(
        "row_key", "version", F.lit(False).alias("_gone"), *[F.col(n)["value"].alias(n) for n in names])
    none = [F.lit(None).cast("string").alias(n) for n in names]
    removed = deletes.select("row_key", "version").distinct().select("row_key", "version", F.lit(True).alias("_gone"), *none)

    # At one instant a delete comes after the puts that it hides.
    in_order = Window.partitionBy("row_key").orderBy("version", "_gone")
    since_delete = Window.partitionBy("row_key", "_deletes").orderBy("version", "_gone")
    states = written.unionByName(removed).withColumn("_deletes", F.sum(F.col("_gone").cast("int")).over(in_order))
    states = states.withColumns({n: F.last(n, ignorenulls=True).over(since_delete) for n in names})
    # Of several entries of an instant, the last is what the row looked like then.
    states = states.withColumn("_next", F.lead("version").over(in_order)).where(~F.col("_next").eqNullSafe(F.col("version")))
    state = F.struct(*names)
    by_time = Window.partitionBy("row_key").orderBy("version")
    changed = states.withColumn("_before", F.lag(state).over(by_time)).where(~F.col("_before").eqNullSafe(state))
    periods = changed.withColumn("valid_to", F.lead("version").over(by_time))
    return periods.where(F.coalesce(*names).isNotNull()).select("row_key", F.col("version").alias("valid_from"), "valid_to", *names)
