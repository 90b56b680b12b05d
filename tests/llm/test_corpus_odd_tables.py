"""The corpus jobs over empty tables, and over odd rows with columns named like their results."""

from __future__ import annotations

import pytest

from crease.llm import licenses, pseudonyms, quality, simhash, token_store, toxicity, warc

COLUMNS = ("doc_id", "text", "key", "label", "kept", "score", "n_words", "fingerprint", "frame")
SCHEMA = "doc_id long, " + ", ".join(f"{c} string" for c in COLUMNS[1:])
TEXTS = [(1, None), (2, ""), (2, ""), (None, "a b c"), (5, "word " * 40_000)]


def _store(spark, folder, rows):
    spark.createDataFrame([(*row, *[None] * (len(COLUMNS) - 2)) for row in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


@pytest.mark.parametrize("rows", [TEXTS, []], ids=["odd", "empty"])
def test_jobs_return_a_row_per_document(spark, out_dir, rows):
    _store(spark, out_dir, rows)
    assessed = quality.document_quality(spark, out_dir).collect()
    assert len(assessed) == len(rows) and not any(r.kept for r in assessed)
    scored = toxicity.document_toxicity(spark, out_dir).collect()
    assert len(scored) == len(rows) and all(0 <= r.score < 0.5 for r in scored)
    for job in (licenses.document_licenses, pseudonyms.pseudonymized_documents, simhash.near_duplicates, token_store.stored_tokens):
        assert job(spark, out_dir).count() == len(rows), job


def test_repeated_pages_are_one_capture(spark, out_dir):
    pages = [(1, "u", "a"), (1, "u", "a"), (None, "u", "a"), (2, None, None), (3, None, "x" * 3_000_000)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{out_dir}/pages.parquet")
    rows = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.archived_pages(spark, out_dir).collect()}
    assert rows == {1: (1, "response", None), None: (1, "revisit", 1), 2: (0, "response", None), 3: (3_000_000, "response", None)}


def test_archives_are_cut_by_the_bytes_of_their_pages(spark, out_dir, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 1 << 22)
    sizes = [10] * 50 + [3_000_000] * 5 + [100_000] * 9
    pages = spark.createDataFrame([(n, "u", chr(48 + n) * size) for n, size in enumerate(sizes)], "page_id long, url string, html string")
    warc.write_captures(pages.coalesce(1), f"{out_dir}/a")
    captures = warc.assemble_captures(warc.read_records(spark, f"{out_dir}/a"))
    assert sorted(r.n for r in captures.selectExpr("length(response.payload) AS n").collect()) == sorted(sizes)
    files = spark.read.format("binaryFile").load(f"{out_dir}/a").count()
    assert files == 1 + 5 + 3
