"""Dense 1-based row numbers over a total order, computed without a single-task window.

A window with no ``partitionBy`` (or one whose partition holds most rows) sorts everything
in one task. Here the rows are range-partitioned and sorted by Spark, each sorted
partition numbers its own rows, and a small table of per-partition counts (one row per
partition and group) supplies the offset of every partition. The counts table grows with
the number of partitions, not with the data, so it is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strand.workspace import cut_lineage


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "pos",
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order_by`` order within ``group_by``.

    ``order_by`` must be a total order (ties broken by a unique column) for the numbers to
    be reproducible. The sorted, numbered rows are written to the shared checkpoint folder
    once, so that the counts and the rows they apply to come from the same sort even when
    an executor is lost and a task reruns.
    """
    keys = [F.col(g) for g in group_by] + [F.col(c) if isinstance(c, str) else c for c in order_by]
    numbered = cut_lineage(
        df.orderBy(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    # Row index inside its partition: monotonically_increasing_id puts the partition id in
    # the upper 31 bits and the row's index in the lower 33.
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    grp = [F.col(g) for g in group_by]
    counts = numbered.groupBy("_part", *grp).agg(
        F.count(F.lit(1)).alias("_n"), F.min(local).alias("_first")
    )
    # Offset of each (group, partition): rows of the same group in earlier partitions.
    w = Window.partitionBy(*grp).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", *group_by, "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before")
    )
    out = numbered.join(F.broadcast(offsets), ["_part", *group_by]).withColumn(
        name, (local - F.col("_first") + F.col("_before") + 1).cast("long")
    )
    return out.drop("_part", "_mono", "_first", "_before")
