"""The corpus pipeline on documents with odd rows and extra columns."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_clean_documents_once(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    long_enough = F.size(F.split("text", r"\s+")) >= 60
    clean = {r.doc_id for r in docs.where(long_enough).join(labels.where("quality = 1"), "doc_id").select("doc_id").collect()}
    junk = {r.doc_id for r in labels.where("quality = 0").collect()}
    odd = spark.createDataFrame([(-1, None, None, None, None), (-2, "", "", "", 0), (None, None, None, None, None)], docs.schema)
    kept = docs.union(odd)
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, folder).cache()
        assert kept.columns == docs.columns
        ids = {r.doc_id for r in kept.select("doc_id").collect()}
        assert len(ids & junk) <= 0.05 * len(junk)
        if name != "near copies":
            assert len(ids & clean) >= 0.98 * len(clean)
    cut = corpus_pipeline.cut_repeats(spark, kept, folder).cache()
    assert cut.columns == docs.columns and cut.count() == kept.count()
    assert cut.where("n_chars <> length(text)").count() == 0
    assert corpus_pipeline.pack(spark, cut, folder).select("doc_id").distinct().count() == cut.count()


def test_empty_table(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf_small).count() == 0


def test_cuts_leave_other_characters_alone(spark, sf_small):
    # Made-up texts: the second repeats part of the first, up to the middle of a character.
    passage = "".join(chr(0x4E00 + 7 * i % 5000) for i in range(60))
    rows = [(1, passage + "é" + "x"), (2, "\ufffd a " + passage + "è \ufffd z"), (3, "\ufffd")]
    docs = spark.createDataFrame([(i, t, None, None, len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    got = {r.doc_id: r.text for r in corpus_pipeline.cut_repeats(spark, docs, sf_small).collect()}
    assert got == {1: rows[0][1], 2: "\ufffd a  \ufffd z", 3: "\ufffd"}
