"""Benchmark passages against laying every item beside every place of a document. All texts are made up."""

from __future__ import annotations

import random

from crease.llm import decontamination


def _best(document, item):
    """The largest share of equal words over all places of the item; None if no share is large enough."""
    length, best = min(len(item), 15), 0
    for place in range(-len(item), len(document)):
        equal = [0 <= place + j < len(document) and document[place + j] == word for j, word in enumerate(item)]
        best = max(best, *(sum(equal[s : s + length]) for s in range(len(item) - length + 1)))
    return best / length if best / length >= 0.8 else None


def test_items_of_every_length_are_found(spark):
    rng = random.Random(4)
    words = [f"w{n}" for n in range(300)]
    items = {n: rng.choices(words, k=n) for n in range(1, 21)}
    items[30] = items[9]
    documents = {}
    for number in range(400):
        item = list(items[rng.randint(1, 20)])
        for place in rng.sample(range(len(item)), min(len(item), rng.randint(0, 4))):
            item[place] = rng.choice(words)
        before, after = rng.choices(words, k=rng.choice([0, 0, 3, 30])), rng.choices(words, k=rng.choice([0, 0, 5, 30]))
        documents[number] = before + item[rng.choice([0, 0, 0, 1]) :] + after
    want = {(d, i): share for d, text in documents.items() for i, item in items.items() if (share := _best(text, item))}
    docs = spark.createDataFrame([(d, " ".join(t)) for d, t in documents.items()], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string")
    found = decontamination.find_overlaps(docs, bench, {"doc_id": docs["doc_id"]}).collect()
    assert {(r.doc_id, r.item_id): r.overlap for r in found} == want
    assert {n for _, n in want} == set(items)

    kept = {r.doc_id for r in decontamination.without_overlaps(docs, bench).collect()}
    assert kept == set(documents) - {d for d, i in want if len(items[i]) >= 5}


def test_many_items_may_share_a_passage(spark):
    shared = " ".join(f"opening{n}" for n in range(40))
    bench = spark.createDataFrame([(n, f"{shared} own{n}") for n in range(3_000)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"x {shared} y"), (2, "opening1 opening2 opening3")], "doc_id long, text string")
    found = decontamination.find_overlaps(docs, bench, {"doc_id": docs["doc_id"]})
    assert {(r.doc_id, r.overlap) for r in found.collect()} == {(1, 1.0)} and found.count() == 3_000


def test_empty_benchmarks_match_nothing(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, ""), (3, None)], "doc_id long, text string")
    for rows in ([], [(1, None), (2, ""), (3, "..")]):
        bench = spark.createDataFrame(rows, "item_id long, text string")
        assert decontamination.find_overlaps(docs, bench, {"doc_id": docs["doc_id"]}).count() == 0
        assert decontamination.without_overlaps(docs, bench).count() == 3
