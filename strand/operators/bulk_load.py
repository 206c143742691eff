"""Key ranges of even write load, for loading a wide-column table in parallel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strand.workspace import cut_lineage

# Chunks for each range of average load, from which the ranges are put together.
CHUNKS = 100


def range_starts(loads: DataFrame, ranges: int = 16, slack: float = 0.1) -> list[str]:
    """The first keys of consecutive key ranges, without the very first one.

    ``loads`` has ``row_key`` and ``n_puts``. A range of several rows holds at most ``1 + slack`` times
    the load of one of ``ranges`` even parts; rows are never divided. There are at most about twice
    as many ranges.

    The keys are sorted by range partitioning, and each partition is cut into chunks a hundredth of
    a range in load. Only the chunks, whose number does not depend on the number of rows,
    reach the driver, which joins neighbours as long as they fit.
    """
    total = loads.agg(F.sum("n_puts")).first()[0] or 0
    step = max(1.0, total / ranges / CHUNKS)
    ordered = cut_lineage(loads.orderBy("row_key").withColumn("part", F.spark_partition_id()))
    before = F.expr("sum(n_puts) OVER (PARTITION BY part ORDER BY row_key ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)")
    # A row as heavy as a chunk is a chunk of its own.
    placed = ordered.select("part", "row_key", "n_puts", F.floor(F.coalesce(before, F.lit(0)) / step).alias("at"), (F.col("n_puts") >= step).alias("heavy"))
    chunks = placed.groupBy("part", "at", "heavy").agg(F.min("row_key").alias("first"), F.sum("n_puts").alias("load"))
    limit, held, starts = (1 + slack) * total / ranges, 0, []
    for chunk in chunks.orderBy("part", "at", "heavy").collect():
        if held and held + chunk["load"] > limit:
            starts.append(chunk["first"])
            held = 0
        held += chunk["load"]
    return starts


def range_number(row_key: Column, starts: list[str]) -> Column:
    """The number, from 1, of the range that holds ``row_key``.

    One comparison for each start, and no lambda function: with one, Spark may copy the expression
    into a filter above the aggregate, where ``row_key`` is gone.
    """
    return sum((F.when(row_key >= s, 1).otherwise(0) for s in starts), F.lit(1))


def write_ranges(cells: DataFrame, starts: list[str], path: str) -> None:
    """Write cells to a folder per key range, ``region_no=N``, in files that are sorted and cover
    consecutive keys. Tasks take even shares of all cells, not one range each."""
    order = ["region_no", "row_key", "family", "qualifier"]
    numbered = cells.withColumn("region_no", range_number(F.col("row_key"), starts))
    numbered.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("region_no").parquet(path)


def range_report(loads: DataFrame, cells: DataFrame, starts: list[str]) -> DataFrame:
    """``region_no, start_key, stop_key, n_rows, n_puts, n_cells`` of every range."""
    spark = loads.sparkSession
    edges = [None, *starts, None]
    names = spark.createDataFrame([(i + 1, *e) for i, e in enumerate(zip(edges, edges[1:]))], "region_no INT, start_key STRING, stop_key STRING")
    number = range_number(F.col("row_key"), starts).alias("region_no")
    rows = loads.groupBy(number).agg(F.count(F.lit(1)).alias("n_rows"), F.sum("n_puts").alias("n_puts"))
    held = cells.groupBy("region_no").agg(F.count(F.lit(1)).alias("n_cells"))
    return names.join(rows, "region_no").join(held, "region_no").select(*names.columns, "n_rows", "n_puts", "n_cells")
