"""A stored table kept current by merging batches of rows into it.

What becomes of the rows of one key is the store's ``combine`` function: with ``newest_row`` the
row with the highest order columns stays, whatever order rows arrive in. Keys are spread over a fixed number of buckets by hash. A batch reads and writes only the buckets
that it has keys for, into a folder of its own, and is then published as a version: a small
table that names, for every bucket, the batch that wrote it last. Readers take the newest
published version, so they never see half a batch.

    <path>/rows/batch=N/bucket=B      the rows of bucket B as of batch N
    <path>/versions/batch=N           (bucket, batch) for all buckets with rows

Batches have rising numbers, as a streaming query gives them. A batch that broke off is done
again from the version before it; one that was published already changes nothing. A store
therefore belongs to one checkpoint. Folders that newer versions no longer use stay for readers
that still have them open; ``superseded`` lists them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strand.workspace import cut_lineage, finished_writes


def newest_row(key: Sequence[str], newest: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Keeps, for every key, the row with the highest ``newest`` columns; nulls there come lowest.
    Tasks collapse hot keys before rows are shuffled."""

    def combine(rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in (*key, *newest)]
        best = rows.groupBy(*key).agg(F.max(F.struct(*newest, *others)).alias("_best"))
        return best.select(*[F.col(c) if c in key else F.col("_best")[c].alias(c) for c in rows.columns])

    return combine


@dataclass(frozen=True)
class KeyedStore:
    """``schema`` names all columns, ``key`` some of them. ``combine`` takes rows of whole keys and
    returns fewer or as many; combining its results with further rows must equal combining all
    at once. One task handles a bucket, so choose ``buckets`` for a few hundred MB each."""

    spark: SparkSession
    path: str
    schema: T.StructType
    key: tuple[str, ...]
    combine: Callable[[DataFrame], DataFrame]
    buckets: int = 64

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("_bucket", F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int"))

    def published(self) -> list[int]:
        """The numbers of all published batches, rising."""
        return sorted(int(folder.rpartition("=")[2]) for folder in finished_writes(self.spark, f"{self.path}/versions/*"))

    def _version(self) -> dict[int, int]:
        """The batch that last wrote each bucket, as of the newest version; as many entries as buckets."""
        batches = self.published()
        if not batches:
            return {}
        rows = self.spark.read.schema("bucket INT, written BIGINT").parquet(f"{self.path}/versions/batch={batches[-1]}")
        return {r["bucket"]: r["written"] for r in rows.collect()}

    def _read(self, version: dict[int, int]) -> DataFrame:
        if not version:
            return self.spark.createDataFrame([], self.schema)
        folders = [f"{self.path}/rows/batch={batch}/bucket={bucket}" for bucket, batch in sorted(version.items())]
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read(self) -> DataFrame:
        """All rows as of the newest published batch."""
        return self._read(self._version())

    def merge(self, rows: DataFrame, batch: int) -> None:
        """Merge ``rows`` as batch number ``batch`` and publish the result."""
        done = self.published()
        if done and done[-1] >= batch:
            return
        fresh = cut_lineage(self._placed(self.combine(rows.select(*self.schema.fieldNames()))))
        touched = [r["_bucket"] for r in fresh.select("_bucket").distinct().collect()]
        if not touched:
            return
        version = self._version()
        stored = self._read({b: version[b] for b in touched if b in version})
        merged = self._placed(self.combine(stored.unionByName(fresh.drop("_bucket")))).repartition(len(touched), "_bucket")
        merged.withColumnRenamed("_bucket", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/rows/batch={batch}")
        version |= dict.fromkeys(touched, batch)
        entries = self.spark.createDataFrame(sorted(version.items()), "bucket INT, written BIGINT")
        entries.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/versions/batch={batch}")

    def superseded(self) -> list[str]:
        """Bucket folders of published batches that the newest version does not use."""
        current = {f"rows/batch={batch}/bucket={bucket}" for bucket, batch in self._version().items()}
        found = [f for b in self.published() for f in finished_writes(self.spark, f"{self.path}/rows/batch={b}", "bucket=*")]
        return sorted(f for f in found if "/".join(f.split("/")[-3:]) not in current)
