"""Ranked search against a search that scores every document. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re

import pytest

from crease.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text):
    return TERM.findall((text or "").translate(LOWER))


def _brute_force(documents, items, k=10):
    held = [(doc, _terms(text)) for doc, text in documents]
    filled, total = sum(bool(t) for _, t in held), sum(len(t) for _, t in held)
    ranking = set()
    for item, text in items:
        scored = []
        for doc, terms in held:
            score = 0
            for term in set(_terms(text)) & set(terms):
                df = sum(term in t for _, t in held)
                weight = math.floor(1000 * math.log((2 * filled + 2) / (2 * df + 1)))
                damping = 100 - 90 + (90 * len(terms) * filled) // total
                tf = terms.count(term)
                score += weight * ((1_000_000_000 * tf) // (1000 * tf + 8 * damping))
            if score > 0:
                scored.append((-score, doc))
        ranking |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)}
    return ranking


@pytest.mark.parametrize(("words", "block", "characters"), [(12, 1_500_000, 8_000_000), (60, 40, 8_000_000), (400, 300, 50)])
def test_search_equals_scoring_every_document(spark, monkeypatch, words, block, characters):
    monkeypatch.setattr(lexical_search, "POSTINGS_AT_ONCE", block)
    monkeypatch.setattr(lexical_search, "FIRST_READ", 2)
    rng = random.Random(words)
    vocabulary = [rng.choice(["é", "Ä", "X", "q", "7"]) + str(n) for n in range(words)]
    weights = [1 / (n + 1) for n in range(words)]

    def text(most):
        return " ,".join(rng.choices(vocabulary, weights, k=rng.randint(0, most)))

    documents = [(n, text(12)) for n in range(300)] + [(900, None), (901, ""), (902, "--"), (903, text(12) * 2_000)]
    documents += [(n + 1_000, documents[n][1]) for n in range(0, 300, 7)]
    items = [(n, text(25)) for n in range(15)] + [(50, None), (51, ""), (52, "nowhere")]
    frames = spark.createDataFrame(documents, "doc_id long, text string").repartition(3), spark.createDataFrame(items, "item_id long, text string")
    found = lexical_search.search_documents(*frames, query_characters=characters).collect()
    assert {tuple(r) for r in found} == _brute_force(documents, items)


def test_odd_rows_have_defined_results(spark):
    schema = "doc_id long, text string, score string, rank string, query string, item_id string"
    documents = spark.createDataFrame([(None, "b c", *"wxyz"), (1, "b c", *"wxyz"), (1, "b c", *"wxyz"), (2, "d", *"wxyz")], schema)
    items = spark.createDataFrame([(7, "b", "s"), (7, "b", "t"), (7, "d", None), (None, "b", None)], "item_id long, text string, score string")
    found = [(r.item_id, r["rank"], r.doc_id) for r in lexical_search.search_documents(documents, items).where("item_id = 7").collect()]
    assert sorted(found, key=str) == sorted([(7, 1, None), (7, 2, 1), (7, 3, 1), (7, 1, 2)], key=str)
    assert lexical_search.search_documents(documents.limit(0), items).count() == 0
    assert lexical_search.search_documents(documents, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
