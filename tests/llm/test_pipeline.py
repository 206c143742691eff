"""The stages in their order over the test tables."""

from __future__ import annotations

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from strand.llm.pieces import default_model
from strand.llm.common import read_documents


def test_every_stage_hands_documents_to_the_next(spark, data_root):
    data_dir = f"{data_root}/odd"
    docs = read_documents(spark, data_dir)
    left = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data_dir)
        assert kept.columns == docs.columns
        assert 0.5 * left < kept.count() <= left
    assert [name for name, _ in corpus_pipeline.STAGES][-1] == "piece ids"
    found = corpus_pipeline.run(spark, data_dir)
    assert found.columns == ["doc_id", "ids", "n_pieces"] and 0 < found.count() <= left


def test_line_dedup_keeps_null_texts_and_columns_of_any_name(spark):
    texts = [None, "", *[f"shared line\nown line {i}" for i in range(12)], "shared line"]
    docs = spark.createDataFrame([(i, t, 99, "k") for i, t in enumerate(texts)], "doc_id long, text string, n_chars long, kept string")
    rows = {r["doc_id"]: r for r in corpus_pipeline.drop_common_lines(spark, docs, "").collect()}
    assert [rows[i]["text"] for i in (0, 1, 2, 14)] == [None, "", "own line 0", ""]
    assert [rows[i]["n_chars"] for i in (0, 1, 2)] == [None, 0, 10] and {r["kept"] for r in rows.values()} == {"k"}


def test_last_stage_gives_the_models_ids(spark, data_root):
    docs = read_documents(spark, f"{data_root}/odd")
    model, texts = SentencePieceProcessor(model_file=default_model()), dict(docs.select("doc_id", F.col("text")).collect())
    for doc_id, ids, n_pieces in corpus_pipeline.encode_pieces(spark, docs, "").collect():
        want = None if texts[doc_id] is None else model.encode(texts[doc_id])
        assert ids == want and n_pieces == (None if want is None else len(want))
