"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that its predecessor kept, stored as Parquet, and returns those that
go on. All but the last return the columns of ``documents``:

``language``         leaves out texts without a letter, and languages that are not wanted
``near_duplicates``  keeps one document of each group of near copies
``benchmarks``       leaves out documents that hold a benchmark passage
``personal_data``    replaces personal data by pseudonyms of the same format
``token_ids``        returns the SentencePiece ids of every document
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import decontamination, language_id, pseudonyms, sentencepiece_codec, simhash
from crease.llm.corpus import read_table
from crease.workspace import work_folder


def language(spark: SparkSession, docs: DataFrame, sf_dir: str, wanted: tuple[str, ...] | None = None) -> DataFrame:
    """Documents in one of the ``wanted`` languages, or in any; null texts and those without a letter go.

    The languages are learned from the documents that name theirs. If none does, there is nothing to
    choose by, and every text with a letter stays.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language_id.predicted(spark, "text", model)["lang_pred"].isin(*(wanted or model.languages)))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document per group of texts whose fingerprints are chained by steps of at most two bits."""
    return simhash.without_near_duplicates(docs)


def benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the ``benchmark`` table, exact or with some words replaced."""
    return decontamination.without_overlaps(docs, read_table(spark, sf_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with ``n_chars`` kept in line with the changed text."""
    changed = pseudonyms.pseudonymize(docs, pseudonyms.pseudonym_key(spark))
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else changed


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``piece_ids``, ``n_pieces`` and the text ``decoded`` from the ids."""
    return sentencepiece_codec.encode_documents(docs, sentencepiece_codec.read_model())


STAGES = [
    ("language", language),
    ("near_duplicates", near_duplicates),
    ("benchmarks", benchmarks),
    ("personal_data", personal_data),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; what each returns is stored before the next one starts."""
    folder = work_folder(spark, f"corpus_pipeline/{uuid.uuid4().hex}")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
