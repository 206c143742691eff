"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strand.workspace import cut_lineage


def _hang_on_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Edges (a, b), a > b: each node's larger (or smaller) neighbours tied to its smallest one."""
    if both_ways:  # larger neighbours of every node
        near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:  # smaller neighbours only
        near = edges
    smallest = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    tied = near.join(smallest, "a")
    if both_ways:
        return tied.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    rest = tied.filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return rest.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) of every node in ``edges`` (a, b); root is the component's smallest node.

    Alternating large-star and small-star steps end after a number of rounds that grows with
    the logarithm of the nodes. No node's neighbours are gathered in one place.
    """
    current = cut_lineage(
        edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        n, mark = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if (n, mark) == state or n == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        state = n, mark
        current = cut_lineage(_hang_on_smallest(_hang_on_smallest(current, True), False))
