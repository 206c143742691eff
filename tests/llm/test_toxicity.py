"""Toxicity learned from document labels: accuracy on documents that took no part in training."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from strand.llm import toxicity


def labelled_documents(n: int, seed: int) -> list[tuple]:
    """Invented documents; a toxic one has one sentence with a made-up insult among clean ones."""
    rng = random.Random(seed)
    clean, bad = [f"word{i}" for i in range(150)], ["zorkface", "blimhead", "grunkbag"]
    rows = []
    for i in range(n):
        sentences = [" ".join(rng.choices(clean, k=8)) + "." for _ in range(rng.randint(1, 12))]
        toxic = i % 3 == 0
        if toxic:
            sentences.insert(rng.randint(0, len(sentences)), f"You {rng.choice(bad)} {rng.choice(clean)}!")
        rows.append((i, " ".join(sentences), int(toxic)))
    return rows


def test_unseen_documents_and_their_offending_sentences(spark, odd_docs):
    schema = "doc_id long, text string, label int"
    odd = [(900, None, 1), (901, "", 0), (902, "no label", None), (903, "odd label", 7)]
    model = toxicity.train(spark.createDataFrame(labelled_documents(600, 1) + odd, schema))
    unseen = spark.createDataFrame(labelled_documents(300, 2), schema).withColumn("t", toxicity.toxicity(F.col("text"), model))
    rows = unseen.collect()
    assert sum((r["t"]["score"] >= 0.7) == bool(r["label"]) for r in rows) >= 0.98 * len(rows)
    worst = [r["t"]["sentences"][0]["sentence"] for r in rows if r["label"] and r["t"]["sentences"]]
    assert len(worst) > 90 and all(s.startswith("You ") for s in worst)
    odd_scores = odd_docs.select("text", toxicity.toxicity(F.col("text"), model)["score"].alias("s")).collect()
    assert all(0 <= r["s"] <= 1 for r in odd_scores) and {r["s"] for r in odd_scores if not r["text"]} == {0.0}


def test_every_offending_sentence_of_a_long_document_is_listed(spark):
    """The insult is made up for the test."""
    model = toxicity.ToxicityModel({"zorkface": 9.0}, -5.0, 0.0)
    text = " ".join(f"You zorkface number{i}! Clean words follow." for i in range(700))
    docs = spark.createDataFrame([(text,)] * 3, "text string")
    for row in docs.select(toxicity.toxicity(F.col("text"), model)["sentences"].alias("s")).collect():
        assert [s["sentence"] for s in row["s"]] == [f"You zorkface number{i}!" for i in range(700)]


def test_labels_of_one_class_or_none(spark):
    schema = "doc_id long, text string, label int"
    for rows in ([], [(1, "fine text.", 0)] * 5, [(1, "foul text.", 1)] * 5):
        model = toxicity.train(spark.createDataFrame(rows, schema))
        score = spark.createDataFrame([("some text.",)], "text string").select(toxicity.toxicity(F.col("text"), model)["score"]).first()[0]
        assert score > 0.5 if rows and rows[0][2] else score < 0.5


def test_held_out_documents_of_the_test_tables(spark, data_root):
    scored = toxicity.score_documents(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").filter("toxic is not null")
    right = scored.filter("held_out").join(labels, "doc_id").groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")).alias("share"))
    shares = {r["toxic"]: r["share"] for r in right.collect()}
    assert shares[0] >= 0.98 and shares[1] >= 0.9, shares
