"""From raw documents to token ids for training, stage by stage.

``run`` applies the stages to ``documents``. Each stage's result is written as Parquet in the
shared folder and read again by the next one, so a lost executor costs one stage's tasks at most.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strand.llm import decontamination, line_dedup, pieces, simhash, toxicity
from strand.llm.common import read_documents
from strand.workspace import new_run_dir

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity, learned from the labelled ones, is below the limit.

    Null and empty texts are scored like any text without toxic words, and stay. Copies share a score.
    """
    model = toxicity.learn_from_labels(spark, docs, sf_dir)
    return docs.filter(toxicity.toxicity(F.col("text"), model)["score"] < TOXIC_FROM)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share.

    Null texts stay null. A text of shared lines only becomes empty. Repeated rows count as documents.
    """
    into = "_".join(["kept", *docs.columns])  # no column has this name
    kept = line_dedup.dedup_lines(docs, into=into)
    text = F.when(F.col("text").isNotNull(), F.col(into)["text"])
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return kept.select(*[new.get(c, F.col(c)).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked.

    Texts without words, null ones included, have the same fingerprint, so one of them stays.
    """
    return simhash.keep_one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no question of the benchmark; null and empty texts hold none."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's id, piece ids and their number; ids and number are null for a null text."""
    found = pieces.encode(docs.select("doc_id", "text"), pieces.Vocabulary.load(pieces.default_model()))
    return found.select("doc_id", "ids", F.when(F.col("ids").isNotNull(), F.size("ids")).alias("n_pieces"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_common_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("piece ids", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs, folder = read_documents(spark, sf_dir), new_run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
