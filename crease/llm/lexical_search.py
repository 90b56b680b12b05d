"""Ranked search of documents by the Best Position Algorithm over impact lists.

Every term of a query has a list of the documents that hold it, by falling impact (its share of
the score). The lists are read side by side from the top. A document met in one list is looked up
in all the others at once, which gives its whole score and its place in each of them. The *best
position* of a list is the end of the unbroken run of places seen so far, by reading or by lookup.
No unseen document scores more than the sum of the impacts there. The search stops once that sum
is strictly below the k-th best score, so documents that tie with it are never missed.

Spark deals the documents out: each task turns its documents into impact lists, block by block,
and passes on the best k documents it found for each query, which one last ranking merges. Scores
depend on counts over all documents, which a first pass adds up. Queries come in blocks of bounded
size, so that their terms can be sent to every task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from crease.llm.corpus import read_table

BEST = 10
# Characters of query text that are sent to the tasks at once.
QUERY_CHARACTERS = 8_000_000
# Postings that a task holds at once; a longer document is a block of its own.
POSTINGS_AT_ONCE = 1_500_000
# Documents times lists that are looked up in one step.
LOOKUPS_AT_ONCE = 4_000_000
# Places read from every list in the first round; each further round reads twice as many.
FIRST_READ = 32

_TERM_BYTES = bytes([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
_TO_TERMS = bytes(b if b in _TERM_BYTES else 0x20 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, as UTF-8; only A to Z are lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TO_TERMS).split()


@dataclass
class Queries:
    """A block of queries: the number of each of their terms, and the terms of each query."""

    numbers: dict[bytes, int]
    terms: list[np.ndarray]


@dataclass
class Postings:
    """Impact lists of a block of documents.

    ``doc`` and ``impact`` hold the lists one after another, that of term t from ``start[t]`` to
    ``start[t + 1]``. ``key`` (term * documents + document, rising) and ``place`` look a document up.
    """

    doc: np.ndarray
    impact: np.ndarray
    start: np.ndarray
    key: np.ndarray
    place: np.ndarray
    documents: int


def number_terms(texts: Iterable[str | None]) -> Queries:
    numbers: dict[bytes, int] = {}
    terms = [np.array(sorted({numbers.setdefault(t, len(numbers)) for t in terms_of(text)}), np.int64) for text in texts]
    return Queries(numbers, terms)


def _counted(text: str | None, numbers: dict[bytes, int]) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of terms of ``text``, and those that a query has, with their occurrences."""
    terms = terms_of(text)
    known = [n for n in map(numbers.get, terms) if n is not None]
    found, times = np.unique(np.array(known, np.int64), return_counts=True)
    return len(terms), found, times


def impacts(weight: np.ndarray, times: np.ndarray, length: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """The share of the score that each posting brings; all in 64-bit integers."""
    damping = 10 + (90 * length * documents) // all_terms
    return weight * ((1_000_000_000 * times) // (1_000 * times + 8 * damping))


def make_postings(term: np.ndarray, doc: np.ndarray, impact: np.ndarray, terms: int, documents: int) -> Postings:
    order = np.lexsort((doc, -impact, term))
    term, doc, impact = term[order], doc[order], impact[order]
    start = np.searchsorted(term, np.arange(terms + 1))
    key = term * documents + doc
    by_key = np.argsort(key)
    return Postings(doc, impact, start, key[by_key], by_key, documents)


def best_documents(lists: Postings, query: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Documents of the block that can be among the best ``k`` of ``query``, with their scores.

    Those below ``least`` are of no use to the caller and are left out. Documents that tie for the
    k-th place all come back.
    """
    start, end = lists.start[query], lists.start[query + 1]
    query, start, end = query[end > start], start[end > start], end[end > start]
    base = np.concatenate(([0], np.cumsum(end - start)))
    seen = np.zeros(base[-1] + 1, bool)  # the last place stays unseen and ends every run
    met = np.zeros(lists.documents, bool)
    best = np.zeros(len(query), np.int64)
    docs, scores, read, step = [], [], 0, FIRST_READ
    while len(query):
        places = start[:, None] + np.arange(read, read + step)
        new = np.unique(lists.doc[places[places < end[:, None]]])
        new = new[~met[new]]
        met[new] = True
        read, step = read + step, step * 2

        docs.append(new)
        for some in np.array_split(new, 1 + len(new) * len(query) // LOOKUPS_AT_ONCE):
            wanted = query[:, None] * lists.documents + some
            at = np.minimum(np.searchsorted(lists.key, wanted), len(lists.key) - 1)
            held = lists.key[at] == wanted
            place = lists.place[at]
            scores.append(np.where(held, lists.impact[place], 0).sum(axis=0))
            seen[(place - start[:, None] + base[:-1, None])[held]] = True

        for i in range(len(query)):
            run = seen[base[i] + best[i] : base[i + 1]]
            best[i] += len(run) if run.all() else run.argmin()
        beyond = best < end - start
        ceiling = lists.impact[(start + best - 1)[beyond]].sum()
        found = np.concatenate(scores)
        kth = np.partition(found, -k)[-k] if len(found) >= k else 0
        if ceiling < max(kth, least) or not beyond.any():
            keep = found >= max(kth, least)
            return np.concatenate(docs)[keep], found[keep]
    return np.zeros(0, np.int64), np.zeros(0, np.int64)


@dataclass
class _Block:
    """Documents gathered until their postings fill a block."""

    ids: list = field(default_factory=list)
    lengths: list[int] = field(default_factory=list)
    terms: list[np.ndarray] = field(default_factory=list)
    times: list[np.ndarray] = field(default_factory=list)
    postings: int = 0

    def add(self, key: object, length: int, terms: np.ndarray, times: np.ndarray) -> None:
        self.ids.append(key)
        self.lengths.append(length)
        self.terms.append(terms)
        self.times.append(times)
        self.postings += len(terms)


def _count_terms(documents: DataFrame, text: str, queries: Queries) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all terms, and the number of documents that hold each query term."""
    shared = documents.sparkSession.sparkContext.broadcast(queries.numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, filled, total = np.zeros(len(shared.value), np.int64), 0, 0
        for batch in batches:
            for value in batch.column(0):
                length, found, _ = _counted(value.as_py(), shared.value)
                holding[found] += 1
                filled, total = filled + (length > 0), total + length
        term = np.flatnonzero(holding)
        numbers = pa.array(np.concatenate((term, [-1, -2])))
        yield pa.RecordBatch.from_arrays([numbers, pa.array(np.concatenate((holding[term], [filled, total])))], ["term", "n"])

    counted = documents.select(text).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    of = dict(zip(counted["term"].tolist(), counted["n"].tolist(), strict=True))
    return of.get(-1, 0), of.get(-2, 0), np.array([of.get(t, 0) for t in range(len(queries.numbers))], np.int64)


def _search(documents: DataFrame, key: str, text: str, queries: Queries, k: int) -> DataFrame:
    """``query`` (its place in ``queries``), ``key`` and ``score``: each task's best ``k`` for each query."""
    filled, total, holding = _count_terms(documents, text, queries)
    weight = np.array([math.floor(1_000 * math.log((2 * filled + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    shared = documents.sparkSession.sparkContext.broadcast((queries, weight))
    id_type = documents.schema[key].dataType
    columns = {"query": pa.int64(), "id": to_arrow_type(id_type), "score": pa.int64()}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weight = shared.value
        best: list[list[tuple]] = [[] for _ in queries.terms]  # (-score, has an id, id)

        def take(block: _Block) -> None:
            sizes = [len(t) for t in block.terms]
            term, times = np.concatenate(block.terms), np.concatenate(block.times)
            doc, length = np.repeat(np.arange(len(sizes)), sizes), np.repeat(np.array(block.lengths, np.int64), sizes)
            useful = weight[term] > 0
            impact = impacts(weight[term], times, length, filled, max(total, 1))
            lists = make_postings(term[useful], doc[useful], impact[useful], len(weight), len(sizes))
            for number, query in enumerate(queries.terms):
                known = best[number]
                least = -known[-1][0] if len(known) == k else 1
                docs, scores = best_documents(lists, query, k, least)
                if len(docs):
                    found = [(-s, block.ids[d] is not None, block.ids[d]) for d, s in zip(docs.tolist(), scores.tolist(), strict=True)]
                    best[number] = sorted(known + found)[:k]

        block = _Block()
        for batch in batches:
            for one, value in zip(batch.column(0), batch.column(1), strict=True):
                length, terms, times = _counted(value.as_py(), queries.numbers)
                if len(terms):
                    block.add(one.as_py(), length, terms, times)
                if block.postings >= POSTINGS_AT_ONCE:
                    take(block)
                    block = _Block()
        if block.postings:
            take(block)
        rows = [(number, one, -score) for number, found in enumerate(best) for score, _, one in found]
        if rows:
            arrays = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), columns.values(), strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, list(columns))

    return documents.select(key, text).mapInArrow(search, f"query long, id {id_type.simpleString()}, score long")


def search_documents(
    documents: DataFrame,
    items: DataFrame,
    k: int = BEST,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    query_characters: int = QUERY_CHARACTERS,
) -> DataFrame:
    """The ``k`` best documents for the text of each item: ``item``, ``rank``, ``key``, ``score``.

    A term counts once for an item. Rarer terms weigh more, further occurrences in a document bring
    less and less, and long documents need more of them. Equal scores rank by rising id, a null id
    first. Null or empty texts find nothing and are not found; only scores above 0 count. Repeated
    documents are ranked one by one; repeated items give one ranking, and items that share an id but
    not the text give one each. Other columns of the inputs play no part.
    """
    spark = documents.sparkSession
    asked = items.select(F.col(item).alias("item"), F.col(item_text).alias("asked")).where("asked IS NOT NULL").distinct()
    size = asked.agg(F.sum(F.length("asked"))).first()[0] or 0
    parts = 1 + size // query_characters
    schema = f"query long, item {items.schema[item].dataType.simpleString()}"
    ranked = None
    for part in range(parts):
        # Sorted, so that a task that is run again sees the same numbers.
        chosen = asked.where(F.pmod(F.xxhash64("item", "asked"), F.lit(parts)) == part).orderBy("item", "asked").collect()
        found = _search(documents, key, text, number_terms(row["asked"] for row in chosen), k)
        names = spark.createDataFrame([(number, row["item"]) for number, row in enumerate(chosen)], schema)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("id"))
        best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(names, "query")
        best = best.select(F.col("item").alias(item), "rank", F.col("id").alias(key), "score")
        ranked = best if ranked is None else ranked.unionByName(best)
    return ranked


def benchmark_sources(spark: SparkSession, location: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, best first."""
    return search_documents(read_table(spark, location, "documents"), read_table(spark, location, "benchmark"))
