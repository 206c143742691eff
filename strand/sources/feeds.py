"""Topic feeds as DataFrames.

A feed is one row per message in the envelope ``topic, part_id, msg_offset, msg_ts, msg_key,
msg_value`` (plus ``headers`` for feeds that carry them). Two transports share it:

- a Parquet folder a publisher appends to, read with a declared schema (nothing inferred);
- a Kafka cluster, through Spark's Kafka source, whose columns are renamed to the envelope.

Readers never decode bytes themselves; :func:`decoded` turns key and value into text and
:func:`binary_as_text` every binary column.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strand.functions.text import decode_utf8, utf8_bytes

ENVELOPE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("part_id", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_ts", T.TimestampType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("msg_value", T.BinaryType()),
    ]
)

HEADERS = T.ArrayType(
    T.StructType(
        [T.StructField("hkey", T.StringType()), T.StructField("hvalue", T.BinaryType())]
    )
)

ENVELOPE_WITH_HEADERS = T.StructType(ENVELOPE.fields + [T.StructField("headers", HEADERS)])

# Spark's Kafka source columns, renamed to the envelope.
_KAFKA_COLUMNS = {
    "topic": "topic",
    "partition": "part_id",
    "offset": "msg_offset",
    "timestamp": "msg_ts",
    "key": "msg_key",
    "value": "msg_value",
}


def _subscribed(df: DataFrame, topics: Iterable[str] | None) -> DataFrame:
    if topics is None:
        return df
    names = sorted(set(topics))
    if not names:
        raise ValueError("subscribe to at least one topic")
    # An IN list on a plain column reaches the Parquet reader as a pushed filter.
    return df.where(F.col("topic").isin(names))


def read_feed(
    spark: SparkSession,
    path: str,
    topics: Iterable[str] | None = None,
    schema: T.StructType = ENVELOPE,
) -> DataFrame:
    """Batch read of a Parquet topic folder with a declared schema, optionally by topic."""
    return _subscribed(spark.read.schema(schema).parquet(path), topics)


def read_feeds(spark: SparkSession, paths: Sequence[str], merge_schema: bool = True) -> DataFrame:
    """Read several feeds at once; with ``merge_schema`` columns are matched by name and
    the result has the union of their columns (missing ones are null)."""
    return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(*paths)


MAX_FILE_AGE = "36500d"
# Bytes of files in one micro-batch, so that a backlog is worked off in several.
MAX_BATCH_BYTES = 64 << 30


def stream_feed(
    spark: SparkSession,
    path: str,
    topics: Iterable[str] | None = None,
    schema: T.StructType = ENVELOPE,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a Parquet topic folder from its oldest file, optionally by topic.

    Each file is read once; the checkpoint of the query that consumes this DataFrame
    records which. ``max_files_per_trigger`` bounds the intake of one micro-batch, which is
    ``MAX_BATCH_BYTES`` otherwise; a larger file is a batch of its own.

    Files count whatever their date: by default Spark skips those a week older than the
    newest, which would lose backfills. In return Spark's driver remembers the name of every
    file within ``MAX_FILE_AGE``, some hundred bytes each.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    return _subscribed(reader.parquet(path), topics)


def kafka_reader_options(
    bootstrap_servers: str,
    topics: Iterable[str],
    starting: str = "earliest",
    group_id: str | None = None,
    min_partitions: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Options for ``readStream.format("kafka")`` matching the Parquet transport's reader.

    ``starting`` is ``earliest`` or ``latest`` (or a JSON of per-partition offsets);
    ``group_id`` reads under a consumer group; ``min_partitions`` splits partitions over
    more readers; ``max_offsets_per_trigger`` caps the messages of one micro-batch.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(sorted(set(topics))),
        "startingOffsets": starting,
        "failOnDataLoss": "true",
    }
    if group_id is not None:
        opts["kafka.group.id"] = group_id
    if min_partitions is not None:
        opts["minPartitions"] = str(int(min_partitions))
    if max_offsets_per_trigger is not None:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    return opts


def from_kafka(df: DataFrame) -> DataFrame:
    """Rename the Kafka source's columns to the envelope."""
    return df.select([F.col(k).alias(v) for k, v in _KAFKA_COLUMNS.items()])


def decoded(df: DataFrame) -> DataFrame:
    """Replace ``msg_key`` and ``msg_value`` bytes by UTF-8 text (invalid bytes as U+FFFD)."""
    return df.withColumn("msg_key", decode_utf8(F.col("msg_key"))).withColumn(
        "msg_value", decode_utf8(F.col("msg_value"))
    )


def _has_binary(t: T.DataType) -> bool:
    if isinstance(t, T.BinaryType):
        return True
    if isinstance(t, T.StructType):
        return any(_has_binary(f.dataType) for f in t.fields)
    if isinstance(t, T.ArrayType):
        return _has_binary(t.elementType)
    if isinstance(t, T.MapType):
        return _has_binary(t.valueType)
    return False


def _as_text(c: Column, t: T.DataType) -> Column:
    if not _has_binary(t):
        return c
    if isinstance(t, T.BinaryType):
        return decode_utf8(c)
    if isinstance(t, T.StructType):
        fields = [_as_text(c[f.name], f.dataType).alias(f.name) for f in t.fields]
        return F.when(c.isNotNull(), F.struct(*fields))
    if isinstance(t, T.ArrayType):
        return F.transform(c, lambda x: _as_text(x, t.elementType))
    return F.transform_values(c, lambda _, v: _as_text(v, t.valueType))


def binary_as_text(df: DataFrame) -> DataFrame:
    """Every binary column, also inside structs, arrays and map values, decoded from UTF-8.

    This is what Parquet's ``binaryAsString`` reading asks for. Spark's setting of that
    name only applies to files whose writer left strings unmarked, so the columns are
    decoded explicitly; invalid bytes become U+FFFD. Map keys are left as they are.
    """
    return df.select(*[_as_text(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])


def publish(
    df: DataFrame,
    topic: str,
    path: str | None = None,
    bootstrap_servers: str | None = None,
) -> None:
    """Append ``df`` (columns ``msg_key``, ``msg_value`` as text or bytes) to ``topic``.

    With ``bootstrap_servers`` the rows go to Kafka acknowledged by all in-sync replicas.
    Otherwise they are appended to the Parquet folder ``path`` with ``topic`` and ``msg_ts``,
    the time of publishing. Partitions and offsets are a broker's to give, so that folder has
    none. Extra columns are kept there.
    """
    def as_bytes(c: str):
        field = df.schema[c].dataType
        return F.col(c) if isinstance(field, T.BinaryType) else utf8_bytes(F.col(c))

    out = df.withColumn("msg_key", as_bytes("msg_key")).withColumn("msg_value", as_bytes("msg_value"))
    if bootstrap_servers is not None:
        (
            out.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("kafka.acks", "all")
            .option("topic", topic)
            .save()
        )
        return
    if path is None:
        raise ValueError("give a Parquet topic folder or Kafka servers")
    stamped = out.withColumn("topic", F.lit(topic)).withColumn("msg_ts", F.current_timestamp())
    stamped.write.mode("append").parquet(path)


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a glob.

    Spark's file stream source watches folders; a glob that matches exactly one file lets
    it consume a feed stored as one file with the same checkpointed bookkeeping.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path
