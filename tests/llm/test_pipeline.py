"""The stages in order, on the small tables."""

import os
import re

import corpus_pipeline
from shoplens.sources.sinks import saved


def test_each_stage_takes_effect_and_keeps_the_columns(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, results = docs.columns, [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(saved(stage(spark, results[-1], folder)))
    raw, kept, shorter, single, masked, packed = results
    assert all(r.columns == columns for r in results[:-1])
    assert raw.count() > kept.count() == shorter.count() > single.count() == masked.count()
    assert masked.where("n_chars != length(text)").count() == 0
    mail = re.compile(r"[a-z0-9.]+@[a-z0-9]+\.")
    assert any(mail.search(r.text) for r in single.collect())
    assert not any(mail.search(r.text) for r in masked.collect())
    assert packed.select("doc_id").distinct().count() == masked.select("doc_id").distinct().count()
    assert packed.where("length(tokens) = 4 * length").count() == packed.count()
