"""The corpus pipeline, stage by stage, on made-up documents."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_clean_documents_once(spark):
    words = [f"word{i}" for i in range(1800)]
    rows = [(i, " ".join(words[i * 60 : i * 60 + 60]), "en", f"s{i % 2}", 1) for i in range(30)]
    rows += [(100, rows[3][1].replace(" ", "\n"), "en", "s1", 1), (101, "12345 !!", None, None, 1), (102, None, "en", "s0", 1), (None, "no id", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    left = []
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
        left.append({r.doc_id for r in docs.collect()})
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    everything = {None, *range(30)}
    assert left == [everything | {100}, everything, everything]
    for name, stage in corpus_pipeline.STAGES[3:]:
        docs = stage(spark, docs, "")
    assert docs.columns == ["doc_id", "pieces"] and docs.count() > 0


def test_stages_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0
