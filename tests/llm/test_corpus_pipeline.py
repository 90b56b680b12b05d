"""The stages in a row: what each leaves out, and that they keep the documents' columns."""

from __future__ import annotations

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_columns_and_drop_what_they_should(spark, data_dir, folder):
    location = str(data_dir / folder)
    docs = spark.read.parquet(f"{location}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, location)
        assert kept.columns == docs.columns, name
        assert docs.count() / 2 < kept.count() <= docs.count(), name
    assert corpus_pipeline.run(spark, location).where("n_pieces > 0").count() > 0


def test_language_stage_needs_no_labels(spark):
    rows = [(1, "quite a text", None, "s", 1), (2, "...", None, "s", 1), (3, None, None, "s", 1), (4, "é", None, "s", 1)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    assert {r.doc_id for r in corpus_pipeline.language(spark, docs, "").collect()} == {1, 4}


def test_language_stage_keeps_the_wanted_languages(spark):
    texts = {"en": "the house and the garden with the dog", "de": "das haus und der garten mit dem hund"}
    rows = [(n, texts[lang], lang, "s", 1) for n, lang in enumerate(["en", "de"] * 5)]
    docs = spark.createDataFrame([*rows, (99, "der hund und das haus", None, "s", 1)], DOCUMENTS)
    kept = {r.doc_id for r in corpus_pipeline.language(spark, docs, "", wanted=("de",)).collect()}
    assert kept == {1, 3, 5, 7, 9, 99}


def test_stages_take_an_empty_table(spark, out_dir):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{out_dir}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{out_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, out_dir).count() == 0
