"""A streaming source that plans a stored feed by offsets, so that messages can be capped per batch.

Spark's file source takes whole files, however many messages they hold. This source gives the
offset ranges for each micro-batch instead, one row per topic partition that has any left:
``topic, part_id, first_offset, end_offset`` (the end excluded). Together they span at most
``cap`` offsets, and a range of offsets holds no more messages than it spans. The query's
checkpoint keeps the ends, so a restart goes on where the last batch stopped, and a retried
batch gets the same ranges.

The stored ends are read when the stream starts; messages added later come with its next start.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

# Spark plans the source in a process of its own, which need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def next_ends(starts: dict[str, int], ends: dict[str, int], cap: int) -> dict[str, int]:
    """Where the next batch stops in each partition: an equal share of ``cap`` offsets for all,
    what shorter ones leave over going to the others."""
    out, room = dict(starts), cap
    by_backlog = sorted(ends, key=lambda name: (ends[name] - starts[name], name))
    for i, name in enumerate(by_backlog):
        taken = min(max(0, ends[name] - starts[name]), room // (len(by_backlog) - i))
        out[name] += taken
        room -= taken
    return out


class RangeReader(SimpleDataSourceStreamReader):
    def __init__(self, firsts: dict[str, int], ends: dict[str, int], cap: int):
        self.firsts, self.ends, self.cap = firsts, ends, cap

    def initialOffset(self) -> dict:
        return self.firsts

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        starts = self.firsts | start  # partitions added since then begin at their first offset
        ends = next_ends(starts, starts | self.ends, self.cap)
        return self.readBetweenOffsets(starts, ends), ends if ends != starts else start

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        starts = self.firsts | start
        named = ((*name.split("/", 1), starts[name], stop) for name, stop in end.items() if stop > starts[name])
        return iter([(topic, int(part), first, stop) for part, topic, first, stop in named])


class OffsetRanges(DataSource):
    """Options: ``partitions``, a JSON object from "part/topic" to its first offset and end, and ``cap``."""

    @classmethod
    def name(cls) -> str:
        return "offset-ranges"

    def schema(self) -> str:
        return "topic STRING, part_id INT, first_offset BIGINT, end_offset BIGINT"

    def simpleStreamReader(self, schema) -> RangeReader:
        found = json.loads(self.options["partitions"])
        return RangeReader({k: first for k, (first, _) in found.items()}, {k: end for k, (_, end) in found.items()}, int(self.options["cap"]))


def stream_ranges(spark: SparkSession, partitions: DataFrame, cap: int) -> DataFrame:
    """The ranges as a stream; ``partitions`` has a row per partition: topic, part_id, earliest_offset, end_offset."""
    if cap < 1:
        raise ValueError("a batch must take one message at least")
    spark.dataSource.register(OffsetRanges)
    found = {f"{r['part_id']}/{r['topic']}": (r["earliest_offset"], r["end_offset"]) for r in partitions.collect()}
    return spark.readStream.format("offset-ranges").option("partitions", json.dumps(found)).option("cap", cap).load()


def file_offsets(feed: DataFrame) -> dict[tuple[str, int], list[tuple[int, int, str]]]:
    """For each topic and partition of a stored feed the first and last offset in each file that has any."""
    spans = feed.groupBy("topic", "part_id", F.col("_metadata.file_path").alias("file")).agg(
        F.min("msg_offset").alias("first"), F.max("msg_offset").alias("last")
    )
    out: dict[tuple[str, int], list[tuple[int, int, str]]] = {}
    for r in spans.collect():
        out.setdefault((r["topic"], r["part_id"]), []).append((r["first"], r["last"], r["file"]))
    return out


def files_with(files: dict[tuple[str, int], list[tuple[int, int, str]]], ranges: list[dict]) -> list[str]:
    """The files that may hold messages of the offset ranges."""
    return sorted({
        name
        for r in ranges
        for first, last, name in files.get((r["topic"], r["part_id"]), [])
        if first < r["end_offset"] and last >= r["first_offset"]
    })
