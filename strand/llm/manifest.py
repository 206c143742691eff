"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

Each row is a leaf. The leaves of a group, in order of id, are hashed in runs of ``FAN`` into
nodes, and these again, until one node is left, the group's root. The groups' roots, in order of
group, lead in the same way to the dataset's root. A lone node is not hashed again.

A proof holds, for every level, the digests to the left and to the right of a row's node. With
it, ``fold`` recomputes the root from the row alone, so any copy of a row can be checked
without the rest of the dataset.

The leaves' places are written as digits in base ``FAN``. Grouping the last digit away nests each
run of nodes in its parent; after ``LEVELS`` digits a block of at most ``FAN ** LEVELS`` leaves
is one nested row. The blocks' digests are the leaves of the next round. On the way back every
block gets its own proof and unfolds its nested nodes, so no proof is shuffled and no group is
gathered whole.

Null ids come first, rows with equal ids follow their leaves' order, and null groups come
before all others, apart from empty ones. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strand.functions.ranking import number_rows
from strand.workspace import cut_lineage

FAN = 16
LEVELS = 3
BLOCK = FAN**LEVELS


def digest(parts: Column) -> Column:
    """The hexadecimal SHA-256 of an array of strings, joined."""
    return F.sha2(F.array_join(parts, ""), 256)


def leaf(*values: Column) -> Column:
    """The digest of a row's values, each with its length in bytes; ``-`` stands for null."""
    texts = [v.cast("string") for v in values]
    return digest(F.array(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def fold(leaf_digest: Column, proof: Column) -> Column:
    """The root to which a leaf and its proof lead."""
    return F.aggregate(proof, leaf_digest, lambda node, p: digest(F.array(p["left"], node, p["right"])))


def nest(nodes: DataFrame) -> DataFrame:
    """Blocks of nodes: ``nodes`` has tree, n (nodes in the tree), place (from 0), digest and item."""
    digits = [F.floor(F.col("place") / FAN**level) % FAN for level in range(LEVELS)]
    keys = ["tree", "n", "block", *[f"digit{level}" for level in reversed(range(LEVELS))]]
    # All groupings share this one shuffle, as each one's keys begin with the block.
    rows = nodes.select("*", F.floor(F.col("place") / BLOCK).alias("block"), *[d.alias(f"digit{level}") for level, d in enumerate(digits)])
    rows = rows.repartition("tree", "block")
    inner = "item"
    for level in range(LEVELS):
        run = F.array_sort(F.collect_list(F.struct(F.col(keys[-1]).alias("digit"), "digest", inner)))
        keys, inner = keys[:-1], "nodes"
        above = F.when(F.col("n") > FAN**level, digest(F.col("nodes.digest"))).otherwise(F.col("nodes")[0]["digest"])
        rows = rows.groupBy(*keys).agg(run.alias("nodes")).withColumn("digest", above)
    return rows


def unfold(blocks: DataFrame) -> DataFrame:
    """The nodes in each block, with their proofs; ``blocks`` also has its own proof."""

    def step(run: Column, digit: Column, level: int, above: Column) -> Column:
        """The proof of a node in a run, given its parent's."""
        left, right = F.slice(run["digest"], 1, digit), F.slice(run["digest"], digit + 2, FAN)
        own = F.array(F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right")))
        return F.when(F.col("n") > FAN**level, F.concat(own, above)).otherwise(above)

    def below(run: Column, level: int, proof: Column) -> Column:
        def one(node: Column) -> Column:
            own = step(run, node["digit"].cast("int"), level, proof)
            if level:
                return below(node["nodes"], level - 1, own)
            return F.struct(node["digit"].alias("digit"), node["digest"].alias("digest"), node["item"].alias("item"), own.alias("proof"))

        found = F.transform(run, one)
        return F.flatten(found) if level else found

    others = [c for c in blocks.columns if c not in ("n", "block", "nodes", "digest", "proof")]
    place = F.col("block") * BLOCK + F.col("at")
    return blocks.select(*others, "block", F.posexplode(below(F.col("nodes"), LEVELS - 1, F.col("proof"))).alias("at", "node")).select(
        *others, place.alias("place"), "node.digest", "node.item", "node.proof")


def climb(nodes: DataFrame) -> list[DataFrame]:
    """The stored blocks of every round, the last with one block for each tree."""
    rounds = []
    while not rounds or rounds[-1].filter(F.col("n") > BLOCK).head(1):
        rounds.append(cut_lineage(nest(nodes)))
        nodes = rounds[-1].select("tree", F.ceil(F.col("n") / BLOCK).alias("n"), F.col("block").alias("place"), "digest", F.lit(0).alias("item"))
    return rounds


def descend(rounds: Sequence[DataFrame], trees: DataFrame) -> DataFrame:
    """The first nodes with their proofs; ``trees`` has each tree's own proof and what else its nodes shall have."""
    above = trees.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(rounds):
        nodes = unfold(blocks.join(above, ["tree", "block"]))
        above = nodes.drop("digest", "item").withColumnRenamed("place", "block")
    return nodes


def manifest(rows: DataFrame, leaf_digest: Column, group: Column, order: Column, keep: Column) -> DataFrame:
    """``keep`` (a struct of small values) of every row as item, with its leaf, its group's root
    (subroot), the dataset's root, and the proof: an array of (left, right), from the leaf upwards."""
    name = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))  # keeps the order, null first
    leaves = number_rows(rows.select(name.alias("tree"), order.alias("order"), leaf_digest.alias("digest"), keep.alias("item")), ["tree", "order", "digest"])
    sizes = leaves.groupBy("tree").agg(F.min("pos").alias("first"), F.count("*").alias("n"))
    leaves = leaves.join(sizes, "tree").select("tree", "n", (F.col("pos") - F.col("first")).alias("place"), "digest", "item")
    rounds = climb(leaves)

    groups = number_rows(rounds[-1].select("tree", "digest"), ["tree"])
    one_tree = groups.select(
        F.lit("").alias("tree"), F.lit(groups.count()).cast("long").alias("n"), (F.col("pos") - 1).alias("place"), "digest", F.col("tree").alias("item"))
    upper = climb(one_tree)
    root = upper[-1].select("tree", F.col("digest").alias("root"), F.array().cast("array<struct<left: string, right: string>>").alias("proof"))
    trees = descend(upper, root).select(F.col("item").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    return descend(rounds, trees).select("item", F.col("digest").alias("leaf"), "subroot", "root", "proof")
