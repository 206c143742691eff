"""First rows and row counts of stored tables, and how little is read for them."""

from __future__ import annotations

from pyspark.sql import functions as F

from strand.operators import cells as cl
from strand.operators import stored_cells as sc
from tests.conftest import normalized


def made_up_cells(spark, start: int, stop: int):
    """Two cells a row in table t, and one row in another table that sorts before it."""
    rows = spark.range(start, stop).select(F.lit("t").alias("table_name"), F.format_string("%06d", "id").alias("row_key"),
                                           F.explode(F.array(F.lit("a"), F.lit("b"))).alias("qualifier"))
    other = spark.createDataFrame([("s", "000000", "a")], rows.schema)
    return rows.unionByName(other).withColumn("family", F.lit("f")).withColumn("value", F.lit("v"))


def test_first_rows_read_the_first_files_only(spark, tmp_path):
    path = str(tmp_path / "store")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        cl.write_store(made_up_cells(spark, 0, 4000), path)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    n_files = len([f for f in spark.read.parquet(path).inputFiles() if "table_name=t" in f])
    for n, most in ((1, 1), (20, 1), (900, 4), (9999, n_files)):
        found = sc.first_stored_rows(spark, path, "t", n)
        assert len(found.inputFiles()) <= most <= n_files
        want = [(f"{i:06}", q) for i in range(min(n, 4000)) for q in "ab"]
        assert normalized(found.select("row_key", "qualifier").collect()) == normalized(want)
    assert sc.first_stored_rows(spark, path, "absent", 5).collect() == []


def test_added_batches_are_counted_from_their_sketches(spark, tmp_path):
    path = str(tmp_path / "sketches")
    for batch, (start, stop) in enumerate([(0, 3000), (2000, 5000), (2000, 5000)]):
        sc.save_row_sketches(made_up_cells(spark, start, stop), path, batch)
        sc.save_row_sketches(made_up_cells(spark, start, stop), path, batch)
    found = {r["table_name"]: r["n_rows_est"] for r in sc.estimated_rows(spark, path).collect()}
    assert found["s"] == 1 and abs(found["t"] - 5000) < 100
