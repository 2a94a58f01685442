"""The corpus pipeline, stage by stage and as a whole, on a small folder of tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskweave.llm.language_id import fit_languages, in_known_languages, label_languages


@pytest.fixture(scope="module")
def folder(spark, corpus, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    corpus.withColumn("source", F.concat(F.lit("src"), F.col("doc_id") % 3)).write.parquet(f"{path}/documents.parquet")
    # A made-up benchmark item: the start of one of the documents.
    item = corpus.where("doc_id = 5").select(F.lit(1).cast("long").alias("item_id"), "text")
    item.write.parquet(f"{path}/benchmark.parquet")
    return path


def test_mix_has_no_copies_and_no_emptied_texts(spark, folder):
    mix = corpus_pipeline.run(spark, folder)
    texts = [r.text for r in mix.dropDuplicates(["doc_id"]).select("text").collect()]
    assert texts and all(text and text.strip() for text in texts)
    assert len(set(texts)) == len(texts)
    assert mix.where("doc_id = 5").isEmpty()


def test_every_stage_takes_odd_rows_and_empty_tables(spark, corpus, empty, folder):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).isEmpty(), name
        kept = stage(spark, corpus, folder)
        assert kept.count() <= 2 * corpus.count(), name
        if name != corpus_pipeline.STAGES[-1][0]:
            assert kept.schema.names == corpus.schema.names, name


def test_known_languages_are_those_not_rejected(corpus):
    model = fit_languages(corpus)
    want = label_languages(corpus, model).where("not rejected").select("doc_id")
    assert sorted(in_known_languages(corpus, model).select("doc_id").collect()) == sorted(want.collect())
