"""Corpus operators against plain Python that follows their definitions word by word, on random texts.

The texts are made up for the tests from a few words each, so that repeats and near misses are common.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from crease.llm import licenses, pseudonyms, quality, simhash, toxicity

WORDS = ["a", "B", "c#", "É", "x*y", "日本", "under", "THE", "mit", "license", "Apache", "version", "2", "cc", "by", "nc"]
GAPS = [" ", " ", " ", "  ", "\n", "\n\n", "\t", " ", "-", ". "]


def _texts(seed: int, count: int = 400) -> list[str]:
    rng = random.Random(seed)
    phrases = [*WORDS, *licenses.PHRASES]
    return ["", " \n ", "one", *["".join(rng.choice(phrases) + rng.choice(GAPS) for _ in range(rng.randint(1, 40))) for _ in range(count)]]


def _lowered(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_fingerprints():
    for text in _texts(1):
        words = re.findall(r"[^\x20\x09-\x0D]+", _lowered(text))
        shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        wanted = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash.text_fingerprint(text) % (1 << 64) == wanted, text


def test_quality_counts():
    for text in _texts(2):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        again = sum(line in lines[:i] for i, line in enumerate(lines))
        wanted = [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)]
        assert quality.text_statistics(text)[0] == wanted, text


def test_license_phrases(spark):
    texts = _texts(3)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in licenses.scan_licenses(frame).collect()}
    assert len(rows) == len(texts)
    for n, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lowered(text))
        places = [
            (i, label)
            for phrase, label in licenses.PHRASES.items()
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        starts, labels = [i for i, _ in places], sorted({label for _, label in places})
        wanted = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(labels))
        assert tuple(rows[n])[1:6] == wanted, text
        assert set(labels) <= set(rows[n].labels.split(","))


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_misspelled_terms():
    rng = random.Random(4)
    terms = {"".join(rng.choices("abc", k=rng.randint(4, 7))): rng.uniform(4.5, 9) for _ in range(40)}
    root = toxicity.build_trie(terms)
    for _ in range(3_000):
        word = "".join(rng.choices("abcd", k=rng.randint(3, 8)))
        near = max([w for t, w in terms.items() if _edits(t, word) == 1], default=0.0) * toxicity.EDIT_DISCOUNT
        assert toxicity.closest_weight(root, word) == pytest.approx(terms.get(word, near)), word


def test_pseudonyms_permute_all_values_of_a_format(spark):
    """No two values share a pseudonym, every one is used, and each can be turned back."""
    moduli = F.array(*[F.lit(m) for m in (10, 10, 20)])
    values = spark.range(2_000).select(F.array(*[F.expr(f"CAST(id DIV {d} % {m} AS INT)") for d, m in ((200, 10), (20, 10), (1, 20))]).alias("v"))
    moved = values.withColumn("new", pseudonyms.permuted(F.col("v"), moduli, F.lit("a key")))
    rows = moved.withColumn("back", pseudonyms.permuted(F.col("new"), moduli, F.lit("a key"), reveal=True)).collect()
    assert {tuple(r.new) for r in rows} == {tuple(r.v) for r in rows} and len({tuple(r.new) for r in rows}) == 2_000
    assert all(r.back == r.v for r in rows) and sum(r.new == r.v for r in rows) < 20
