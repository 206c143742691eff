"""Questions to stored cell tables that are answered without reading them whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SKETCH_SIZE = 16  # 2**16 buckets: a relative standard error of about 0.4%


def first_stored_rows(spark: SparkSession, path: str, table: str, n: int) -> DataFrame:
    """The cells of the first ``n`` rows by key of a table in a store written by ``write_store``.

    Its files cover rising key ranges in the order of their names. They are read from the first
    on, each time twice as many, until they hold ``n`` rows.
    """
    of_table = spark.read.parquet(path).where(F.col("table_name") == table)
    wanted = f"/table_name={table}/"
    files = sorted(f for f in of_table.inputFiles() if wanted in f)
    count = 1
    while files:
        cells = spark.read.option("basePath", path).parquet(*files[:count]).where(F.col("table_name") == table)
        keys = cells.select("row_key").distinct().orderBy("row_key").limit(n).agg(F.count("*").alias("n"), F.max("row_key").alias("last")).first()
        if keys["n"] == n or count >= len(files):
            return cells.where(F.col("row_key") <= F.lit(keys["last"]))
        count *= 2
    return of_table


def save_row_sketches(puts: DataFrame, path: str, batch: int) -> None:
    """Keep a sketch of the row keys that a batch of valid puts writes to each table.

    A batch that is saved again replaces its own sketches.
    """
    # Keys are sketched by their hashes, as a sketch ignores the empty string.
    sketches = puts.groupBy("table_name").agg(F.hll_sketch_agg(F.xxhash64("row_key"), SKETCH_SIZE).alias("sketch"))
    sketches.coalesce(1).write.mode("overwrite").parquet(f"{path}/batch={batch}")


def estimated_rows(spark: SparkSession, path: str) -> DataFrame:
    """``table_name, n_rows_est`` over all saved batches; their puts are not read again."""
    sketches = spark.read.schema("table_name STRING, sketch BINARY").parquet(path)
    return sketches.groupBy("table_name").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("n_rows_est"))
