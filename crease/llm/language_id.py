"""Language identification by multinomial naive Bayes over hashed character n-grams.

The letters of a text are lowered and everything between them counts as one kind of gap. Two and
three neighbouring characters are hashed into a fixed number of buckets; the model is a matrix of
log-probabilities, one row per bucket and one column per language, broadcast to the executors. A
batch of texts is scored at once: its n-grams form a sparse matrix with one row per text, and its
product with the model is a gather followed by one sum per text.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.corpus import bounded_sample, id_remainder, read_table, text_blocks

UNDETERMINED = "und"
BUCKETS = 1 << 15
SMOOTHING = 0.5
# Texts to learn from; the model hardly changes beyond a few thousand.
TRAINING_TEXTS = 8_000
FOLDS, HELD_OUT_FOLD = 4, 2


@dataclass(frozen=True)
class LanguageModel:
    """Languages and the log-probability of each n-gram bucket in each of them."""

    languages: tuple[str, ...]
    weights: np.ndarray
    priors: np.ndarray


@lru_cache(maxsize=1)
def _lowered() -> np.ndarray:
    """Per code point the lower-case letter, or 0 for anything that is no letter."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for code in range(sys.maxunicode + 1):
        if unicodedata.category(chr(code))[0] == "L":
            lower = chr(code).lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def _ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of every n-gram of the texts, where each text's n-grams start, and which texts have letters."""
    # Two gaps on either side: the n-grams of a text never reach into its neighbours.
    codes = np.frombuffer("".join(f"\0\0{t}\0\0" for t in texts).encode("utf-32-le", "surrogatepass"), "<u4")
    sizes = np.fromiter((len(t) + 4 for t in texts), np.int64, len(texts))
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    letters = _lowered()[codes]
    lettered = np.maximum.reduceat(letters, starts) > 0
    second, third = np.roll(letters, -1), np.roll(letters, -2)
    pairs = letters * np.uint32(0x9E3779B1) + second * np.uint32(0x85EBCA6B)
    triples = pairs ^ (third * np.uint32(0xC2B2AE35) + np.uint32(0x27D4EB2F))
    shift = np.uint32(32 - BUCKETS.bit_length() + 1)
    return np.stack(((pairs * np.uint32(0x2C1B3C6D)) >> shift, (triples * np.uint32(0x2C1B3C6D)) >> shift), axis=1), starts, lettered


def score_texts(texts: list[str | None], model: LanguageModel) -> pd.DataFrame:
    """``lang_pred`` and ``score``, the posterior probability of that language, per text."""
    names, scores = [], []
    for block in text_blocks([t or "" for t in texts]):
        buckets, starts, lettered = _ngrams(block)
        likelihood = np.add.reduceat(model.weights[buckets[:, 0]] + model.weights[buckets[:, 1]], starts, axis=0) + model.priors
        best = likelihood.argmax(axis=1)
        posterior = 1 / np.exp(likelihood - likelihood.max(axis=1, keepdims=True)).sum(axis=1)
        names += [model.languages[b] if known else UNDETERMINED for b, known in zip(best, lettered, strict=True)]
        scores.append(np.where(lettered, posterior, 0.0))
    return pd.DataFrame({"lang_pred": pd.Series(names, dtype=object), "score": np.concatenate(scores) if scores else np.zeros(0)})


def train(documents: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id", texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn from at most ``texts`` rows whose language is known, chosen by hashed ``key``.

    N-grams are counted on the executors; the driver gets one number per language and bucket. A
    null text teaches nothing. Without any row to learn from there is no language to predict,
    and every text is ``und``.
    """
    known = documents.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    chosen = bounded_sample(known.select(F.col(key).alias("key")), "key", texts).distinct()
    sample = known.select(F.col(key).alias("key"), F.col(language).alias("language"), F.col(text).alias("text"))

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, rows in batch.groupby("language"):
                total = np.zeros(BUCKETS, np.int64)
                for block in text_blocks(list(rows["text"])):
                    total += np.bincount(_ngrams(block)[0].ravel(), minlength=BUCKETS)
                found = np.flatnonzero(total)
                yield pd.DataFrame({"language": name, "bucket": found, "n": total[found], "texts": np.where(found == found[0], len(rows), 0)})

    counted = sample.join(F.broadcast(chosen), "key").select("language", "text").mapInPandas(counts, "language string, bucket int, n long, texts long")
    table = counted.groupBy("language", "bucket").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts")).toPandas()
    languages = tuple(sorted(table["language"].unique()))
    weights = np.full((BUCKETS, len(languages)), SMOOTHING)
    column = table["language"].map({name: i for i, name in enumerate(languages)}).to_numpy(np.int64)
    weights[table["bucket"].to_numpy(np.int64), column] += table["n"].to_numpy(np.float64)
    texts_of = np.bincount(column, table["texts"].to_numpy(np.float64), len(languages)) if languages else np.zeros(0)
    return LanguageModel(languages, np.log(weights / weights.sum(axis=0)), np.log(texts_of / max(texts_of.sum(), 1)))


def predicted(spark: SparkSession, text: str, model: LanguageModel) -> Column:
    """Struct column ``lang_pred``, ``score`` for ``text``; ``und`` and 0 for a text without a letter."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            if shared.value.languages:
                yield score_texts(list(texts), shared.value)
            else:
                yield pd.DataFrame({"lang_pred": [UNDETERMINED] * len(texts), "score": 0.0})

    return of_batches(F.col(text))


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the quarter that the model has not seen, on which its accuracy is measured.
    """
    documents = read_table(spark, location, "documents")
    held_out = id_remainder("doc_id", FOLDS) == HELD_OUT_FOLD
    model = train(documents.where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), predicted(spark, "text", model).alias("p")).select("doc_id", "held_out", "p.*")
