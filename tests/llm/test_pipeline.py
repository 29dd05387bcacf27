"""All stages of the corpus pipeline, one after the other."""

from __future__ import annotations

import os

import corpus_pipeline


def test_pipeline_of_empty_tables(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    mixed = corpus_pipeline.run(spark, scratch)
    assert mixed.isEmpty() and mixed.columns == ["shard", "place", "in_block", "doc_id", "text"]


def test_pipeline_keeps_good_documents_once(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    docs, labels, benchmark = (
        spark.read.parquet(f"{data_dir}/{name}.parquet").toPandas() for name in ("documents", "labels", "benchmark")
    )
    mixed = corpus_pipeline.run(spark, data_dir).select("doc_id").distinct().toPandas()
    quality = labels.set_index("doc_id")["quality"].reindex(mixed["doc_id"]).dropna()
    assert quality.mean() > 0.97 > labels["quality"].mean()
    texts = docs.set_index("doc_id")["text"].reindex(mixed["doc_id"]).fillna("")
    assert texts.str.lower().is_unique
    assert len(texts) > len(docs) / 2
    assert not any(text.count(item) for item in benchmark["text"] for text in texts)
