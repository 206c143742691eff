"""Where jobs keep the files they write: checkpoints, sink folders and lineage cuts.

All of it lives under the shared folder the cluster names in ``spark.checkpoint.dir``, or
under the warehouse folder, which is shared as well, where none is named.
Each job run takes a fresh sub-folder so that reruns never mix their output.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, else one in the warehouse.

    Spark applies that setting to the context at start-up, so a folder given later with
    ``SparkContext.setCheckpointDir`` is used as well.
    """
    root = (
        spark.conf.get(CHECKPOINT_CONF, None)
        or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
        or spark.sparkContext.getCheckpointDir()
        or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"
    )
    return root.rstrip("/")


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{work_root(spark)}/lineage")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no other run uses, ``<root>/strand/<job>/<random id>``."""
    return f"{work_root(spark)}/strand/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared folder and read it back."""
    ensure_rdd_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def read_written(spark: SparkSession, path: str, schema: str, kind: str = "parquet") -> DataFrame:
    """The files of format ``kind`` under ``path``, or no rows where nothing was ever written."""
    none = spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).format(kind).load(path).select(*none.columns)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return none


def finished_writes(spark: SparkSession, pattern: str, below: str = "") -> list[str]:
    """Folders matching ``pattern`` that Spark finished writing, or the folders ``below`` them."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    done = path(f"{pattern}/_SUCCESS")
    fs = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = sorted(f.getPath().getParent().toString() for f in fs.globStatus(done) or [])
    if below:
        return sorted(f.getPath().toString() for folder in folders for f in fs.globStatus(path(f"{folder}/{below}")) or [])
    return folders


def write_once(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` as first written in full under ``path``; later calls read that copy.

    Every attempt writes a folder of its own, so one that broke off does no harm.
    """
    spark = rows.sparkSession
    finished = finished_writes(spark, f"{path}/*")
    if not finished:
        finished = [f"{path}/{uuid.uuid4().hex}"]
        rows.write.parquet(finished[0])
    return spark.read.schema(rows.schema).parquet(finished[0])
