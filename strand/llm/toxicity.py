"""Toxicity by multiple-instance learning.

Only whole documents carry labels. A sentence's probability of being toxic is a logistic
function of its words and word beginnings, and a document is toxic if any of its sentences
is: ``1 - product(1 - p)`` (noisy-or). The likelihood of the document labels trains the
sentence model, which can then point at the offending sentences.

Null and empty texts and those of white space have no sentence; they score 0. Repeated rows score alike. A document's
score depends on its text alone.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strand.llm.common import Memo, read_documents, slices

SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
EDGE = ".,;:!?\"'()[]{}|*#$%&<>"
# Word beginnings of these lengths are features, beside whole words.
PREFIXES = range(3, 10)


@dataclass(frozen=True)
class ToxicityModel:
    """``logit(sentence) = bias - slope * log(sentences in the document) + sum of weights``."""

    weights: dict[str, float]
    bias: float
    slope: float


def sentences_of(text: str | None) -> list[str]:
    return [s for s in SENTENCE.findall(text or "") if not s.isspace()]


def word_features(word: str) -> list[str]:
    """The word without punctuation at its edges, in lower case, and its beginnings (``abc*``)."""
    w = word.lower().strip(EDGE)
    return ([f"{w[:n]}*" for n in PREFIXES if n < len(w)] + [w]) if w else []


def _feature_counts(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = (Counter(), Counter())
    for part in parts:
        for text, label in zip(part["text"], part["label"]):
            counts[int(label)].update({f for w in set(text.split()) for f in word_features(w)})
    names = list(counts[0].keys() | counts[1].keys())
    for start in range(0, len(names), 50_000):
        part = names[start : start + 50_000]
        yield pd.DataFrame({"feature": part, "clean": [counts[0][f] for f in part], "toxic": [counts[1][f] for f in part]})


def choose_features(sample: DataFrame, max_features: int) -> list[str]:
    """The features whose share of toxic documents is furthest from their share of clean ones."""
    n = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    n0, n1 = n.get(0, 0), n.get(1, 0)
    if not n0 or not n1:
        return []
    counts = (
        sample.mapInPandas(_feature_counts, "feature string, clean long, toxic long")
        .groupBy("feature").agg(F.sum("clean").alias("c0"), F.sum("toxic").alias("c1"))
        .filter(F.col("c0") + F.col("c1") >= 4)
    )
    share = (F.col("c0") + F.col("c1")) / (n0 + n1)
    z = (F.col("c1") / n1 - F.col("c0") / n0) / F.sqrt(share * (1 - share) * (1 / n0 + 1 / n1) + 1e-12)
    top = counts.select("feature", z.alias("z")).filter("z > 3 or z < -6")
    return [r["feature"] for r in top.orderBy(F.desc(F.abs("z")), "feature").limit(max_features).collect()]


def sample_labelled(labelled: DataFrame, id_col: str, max_docs: int) -> DataFrame:
    """About ``max_docs`` rows of (text, label) at most, chosen by a hash of the id."""
    known = labelled.filter("text is not null and label in (0, 1)")
    share = min(1.0, max_docs / max(1, known.count()))
    picked = F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(share * 1_000_000)
    return known.filter(picked).select("text", F.col("label").cast("int").alias("label"))


def train(labelled: DataFrame, id_col: str = "doc_id", max_docs: int = 12_000, max_features: int = 4_000,
          steps: int = 600, penalty: float = 2e-4) -> ToxicityModel:
    """Fit the sentence model on ``labelled`` (``id_col``, text, label 0 or 1).

    At most about ``max_docs`` documents take part. Executors reduce each to the chosen
    features of its sentences, which is all that reaches the driver. With one class only,
    the model has no features and scores every document by that class's share.
    """
    sample = sample_labelled(labelled, id_col, max_docs)
    names = choose_features(sample, max_features)
    number = {f: i for i, f in enumerate(names)}

    def reduce_docs(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = Memo(lambda word: [number[f] for f in word_features(word) if f in number])
        for part in parts:
            rows = []
            for text, label in zip(part["text"], part["label"]):
                found, sentences = [], sentences_of(text)
                for s in sentences:
                    if fs := [f for w in s.split() for f in ids[w]]:
                        found.append(fs)
                rows.append((label, len(sentences), [len(f) for f in found], [x for f in found for x in f]))
            yield pd.DataFrame(rows, columns=["label", "n", "sizes", "features"])

    bags = sample.mapInPandas(reduce_docs, "label int, n int, sizes array<int>, features array<int>").toPandas()
    return fit(bags, names, steps, penalty)


def fit(bags: pd.DataFrame, names: list[str], steps: int, penalty: float) -> ToxicityModel:
    """Maximise the noisy-or likelihood of the document labels with Adam; both labels weigh the same in all."""
    bags = bags[bags["n"] > 0]
    y, n = bags["label"].to_numpy(float), bags["n"].to_numpy(float)
    if not len(y):
        return ToxicityModel({}, -20.0, 0.0)
    with_features = bags["sizes"].map(len).to_numpy()
    doc = np.repeat(np.arange(len(y)), with_features)
    sizes = np.concatenate([np.asarray(s, dtype=int) for s in bags["sizes"]])
    entry = np.concatenate([np.asarray(f, dtype=int) for f in bags["features"]])
    sentence = np.repeat(np.arange(len(sizes)), sizes)
    rest, log_n = n - with_features, np.log(n)
    share = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, len(y) - y.sum()))
    theta = np.zeros(len(names) + 2)
    theta[-2:] = -2.0, 1.0
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -40, 40)))
    for step in range(1, steps + 1):
        base = theta[-2] - theta[-1] * log_n
        z = base[doc] + np.bincount(sentence, theta[entry], len(sizes))
        none = -rest * np.logaddexp(0, base) - np.bincount(doc, np.logaddexp(0, z), len(y))
        clean = np.exp(np.minimum(none, -1e-9))
        by_doc = np.where(y == 1, -clean / (1 - clean), 1.0) * share
        dz, dbase = by_doc[doc] * sigmoid(z), by_doc * rest * sigmoid(base)
        dbase = dbase + np.bincount(doc, dz, len(y))
        grad = np.append(np.bincount(entry, dz[sentence], len(names)), [dbase.sum(), -(dbase * log_n).sum()])
        grad[:-2] += penalty * theta[:-2]
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2
        theta -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    weights = {f: float(w) for f, w in zip(names, theta) if abs(w) > 1e-3}
    return ToxicityModel(weights, float(theta[-2]), float(theta[-1]))


def toxicity(text: Column, model: ToxicityModel, sentence_threshold: float = 0.5) -> Column:
    """``struct(score, sentences)`` of a text column.

    ``sentences`` lists every sentence whose own probability reaches the threshold, worst
    first; the score uses all sentences.
    """

    @F.pandas_udf("score double, sentences array<struct<sentence string, score double>>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weight = Memo(lambda word: sum(model.weights.get(f, 0.0) for f in word_features(word)))
        for batch in slices(batches):
            scores, listed = [], []
            for t in batch:
                sentences = sentences_of(t)
                if not sentences:
                    scores.append(0.0)
                    listed.append([])
                    continue
                z = np.array([sum(map(weight.__getitem__, s.split())) for s in sentences], float)
                z += model.bias - model.slope * np.log(len(z))
                scores.append(float(-np.expm1(-np.logaddexp(0, z).sum())))
                p = 1 / (1 + np.exp(-np.clip(z, -40, 40)))
                worst = [i for i in np.argsort(-p, kind="stable") if p[i] >= sentence_threshold]
                listed.append([{"sentence": sentences[i].strip(), "score": float(p[i])} for i in worst])
            yield pd.DataFrame({"score": scores, "sentences": listed})

    return score(text)


def training_rows(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The labelled documents that are not held out: crc32 of the id as text, modulo 3, is not 1."""
    marks = labels.select(F.col("doc_id").alias("label_id"), F.col("toxic").alias("label"))
    docs = documents.select("doc_id", "text").filter(~held_out("doc_id"))
    return docs.join(marks, F.col("doc_id") == F.col("label_id")).select("doc_id", "text", "label")


def held_out(id_col: str) -> Column:
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def learn_from_labels(spark: SparkSession, documents: DataFrame, data_dir: str) -> ToxicityModel:
    return train(training_rows(documents, spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, learning from the labels of those not held out."""
    docs = read_documents(spark, data_dir)
    model = learn_from_labels(spark, docs, data_dir)
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity(F.col("text"), model).alias("t"))
    return scored.select(
        "doc_id", "held_out", F.col("t.score").alias("score"),
        (F.col("t.score") >= 0.7).cast("int").alias("predicted"), F.col("t.sentences").alias("sentences"),
    )
