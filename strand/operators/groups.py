"""Consumer groups: committed positions, lag behind the end of each partition, resuming."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_KEY = ["group_id", "topic", "part_id"]


def group_positions(commits: DataFrame) -> DataFrame:
    """Current position per ``(group_id, topic, part_id)``.

    The commit with the latest ``committed_at`` wins, ties to the larger ``next_offset``;
    a commit that moved backwards still wins when it is the latest. Repeated rows count
    once in ``n_commits``.
    """
    win = F.max(F.struct("committed_at", "next_offset")).alias("_w")
    distinct = F.count_distinct(F.col("committed_at"), F.col("next_offset")).alias("n_commits")
    return commits.groupBy(*GROUP_KEY).agg(win, distinct).select(
        *GROUP_KEY,
        F.col("_w.next_offset").alias("next_offset"),
        F.col("_w.committed_at").alias("committed_at"),
        "n_commits",
    )


def group_lag(positions: DataFrame, feed: DataFrame) -> DataFrame:
    """How far each group trails every partition it committed on.

    ``end_offset`` is the partition's highest offset + 1 (null without messages), ``lag``
    is ``end_offset - next_offset`` and ``n_unread`` counts stored messages at or above the
    position. Each message is counted once, by the number of its partition's positions that it
    has reached; the groups' counts are then sums over that small table.
    """
    pos = positions.select(*GROUP_KEY, "next_offset")
    partition = ["topic", "part_id"]
    marks = pos.groupBy(*partition).agg(F.sort_array(F.collect_set("next_offset")).alias("marks"))
    reached = F.size(F.filter("marks", lambda mark: mark <= F.col("msg_offset")))
    counts = feed.join(marks, partition).groupBy(*partition, reached.alias("reached")).agg(
        F.count(F.lit(1)).alias("n"), (F.max("msg_offset") + 1).alias("end")
    )
    ranked = pos.join(marks, partition).withColumn("rank", F.array_position("marks", F.col("next_offset")))
    unread = ranked.join(counts, partition).groupBy(*GROUP_KEY).agg(
        F.sum(F.when(F.col("reached") >= F.col("rank"), F.col("n"))).alias("n_unread"),
        F.max("end").alias("end_offset"),
    )
    out = pos.join(unread, GROUP_KEY, "left")
    return out.select(
        *GROUP_KEY,
        "next_offset",
        "end_offset",
        (F.col("end_offset") - F.col("next_offset")).alias("lag"),
        F.coalesce(F.col("n_unread"), F.lit(0)).cast("long").alias("n_unread"),
    )


def commits_after(emitted: DataFrame, group_id: str) -> DataFrame:
    """New commit rows for ``group_id`` after ``emitted`` was written: the next offset to
    read in each partition that delivered messages."""
    return emitted.groupBy("topic", "part_id").agg((F.max("msg_offset") + 1).alias("next_offset")).select(
        F.lit(group_id).alias("group_id"),
        "topic",
        "part_id",
        "next_offset",
        F.current_timestamp().alias("committed_at"),
    )
