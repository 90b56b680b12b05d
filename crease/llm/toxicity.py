"""Toxicity scores from a learned lexicon, tolerant of misspellings and aware of quotation.

Words that occur in toxic documents far more often than in others form the lexicon, each with its
log-odds as weight. They are stored in a trie. A word of a text is looked up by running its
Levenshtein automaton along the trie: both advance letter by letter, and a branch ends when the
word has used up its one edit. That finds every lexicon word at most one edit away without
comparing the word with the lexicon.

What a found term counts depends on the words around it. A quotation that a word of speech leads into
tells of abuse that is reported rather than done; another term nearby tells of the opposite.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.corpus import bounded_sample, id_remainder, read_table, stored

WORD = re.compile(r"[^\W\d_]+")
WORD_SQL = r"[^\p{L}]+"
TRAINING_TEXTS = 20_000
LEAST_LOG_ODDS = 4.5
LEAST_EVIDENCE = 14.0  # lets about one word in a million in by chance
# Misspellings are looked up for terms of so many letters, and may be one letter shorter.
FUZZY_LETTERS = 4
EDIT_DISCOUNT = 0.7
WINDOW = 6
QUOTED, REPEATED = 0.3, 1.2
# A quotation within a line, from its opening to its closing mark.
QUOTATION = re.compile('"[^"\\n]*"|“[^”\\n]*”|„[^“”\\n]*[“”]|«[^»\\n]*»')
# Words between the word of speech and the quotation, at most.
LEAD_IN = 2
SPEECH = frozenset("said says called wrote quote quoted word term slur dijo llamó palabra dit appelé mot sagte nannte wort".split())
WORDS_KEPT = 500_000
FOLDS, HELD_OUT_FOLD = 5, 0


@dataclass
class Node:
    """A trie node: where each letter leads, the weight of the term that ends here, and what may follow.

    ``endings`` has the rest of every term that passes through, ``skipped`` the same with its next
    letter left out. They are the automaton's transitions after its one edit is used up.
    """

    next: dict[str, Node] = field(default_factory=dict)
    weight: float = 0.0
    endings: dict[str, float] = field(default_factory=dict)
    skipped: dict[str, float] = field(default_factory=dict)


def build_trie(terms: dict[str, float]) -> Node:
    root = Node()
    for term, weight in sorted(terms.items(), key=lambda t: t[1]):  # of equal endings the largest weight stays
        node = root
        for i, letter in enumerate(term):
            node.endings[term[i:]] = node.skipped[term[i + 1 :]] = weight
            node = node.next.setdefault(letter, Node())
        node.endings[""] = node.weight = weight
    return root


def closest_weight(root: Node, word: str) -> float:
    """The weight of ``word`` as a term, else the largest one of a term one edit away, at a discount; 0 if none.

    The word follows the trie as far as it can. At every step it may spend its edit: replace the
    letter, miss one out or have one too many. The rest must then be an ending below.
    """
    best, node = 0.0, root
    for i, letter in enumerate(word):
        rest = word[i + 1 :]
        best = max(best, node.skipped.get(rest, 0.0), node.skipped.get(word[i:], 0.0), node.endings.get(rest, 0.0))
        following = node.next.get(letter)
        if following is None:
            return best * EDIT_DISCOUNT
        node = following
    return node.weight or max(best, node.skipped.get("", 0.0)) * EDIT_DISCOUNT


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon weights, and slope and offset of the logistic curve that turns a sum into a score.

    A term of weight 0 is a word of its own that merely resembles another term.
    """

    terms: dict[str, float]
    slope: float = 1.0
    offset: float = 0.0


class Scorer:
    """Scores texts under one lexicon, remembering the weights of recent words."""

    def __init__(self, terms: dict[str, float]) -> None:
        self.terms, self.trie, self.words = terms, build_trie({t: w for t, w in terms.items() if w and len(t) >= FUZZY_LETTERS}), {}

    def weight(self, word: str) -> float:
        known = self.words.get(word)
        if known is None:
            known = self.terms.get(word)
            if known is None:
                known = closest_weight(self.trie, word) if len(word) >= FUZZY_LETTERS - 1 else 0.0
            self.words[word] = known
        return known

    def total(self, text: str | None) -> float:
        """The sum of the found terms' weights, each in the light of its context; a repeated term counts once."""
        if len(self.words) > WORDS_KEPT:
            self.words.clear()
        lowered = (text or "").lower()
        found = {w: x for w in set(WORD.findall(lowered)) if (x := self.weight(w))}
        if not found:
            return 0.0
        words = [(m[0], m.start()) for m in WORD.finditer(lowered)]
        hits = [i for i, (w, _) in enumerate(words) if w in found]
        reported = [m.span() for m in QUOTATION.finditer(lowered) if SPEECH & set(WORD.findall(lowered, max(0, m.start() - 80), m.start())[-LEAD_IN - 1 :])]
        best: dict[str, float] = {}
        for k, i in enumerate(hits):
            word, at = words[i]
            place = bisect_right(reported, (at, at)) - 1
            factor = QUOTED if place >= 0 and at < reported[place][1] else 1.0
            if any(0 <= j < len(hits) and abs(hits[j] - i) <= WINDOW for j in (k - 1, k + 1)):
                factor *= REPEATED
            best[word] = max(best.get(word, 0.0), factor * found[word])
        return sum(best.values())


@lru_cache(maxsize=2)
def _scorer(terms: tuple[tuple[str, float], ...]) -> Scorer:
    """One scorer per Python worker and lexicon, so that its word table outlives a batch."""
    return Scorer(dict(terms))


def fit_curve(totals: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression of one variable by Newton's method, with a weak pull towards a slope of one."""
    slope, offset = 1.0, -3.0
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(slope * totals + offset, -30, 30)))
        w = p * (1 - p) + 1e-6
        gradient = np.array([((toxic - p) * totals).sum() - (slope - 1), (toxic - p).sum() - 0.1 * (offset + 3)])
        cross = (w * totals).sum()
        step = np.linalg.solve([[(w * totals**2).sum() + 1, cross], [cross, w.sum() + 0.1]], gradient)
        slope, offset = slope + np.clip(step[0], -1, 1), offset + np.clip(step[1], -1, 1)
    return float(max(slope, 1e-3)), float(offset)


def train(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learn lexicon and curve from at most ``TRAINING_TEXTS`` labelled rows.

    Words are counted on the executors, once per distinct text. The driver gets the terms, the clean
    words that resemble one, and one number per text, all of them from the sample alone. Without a toxic example the lexicon is
    empty and all scores are low.
    """
    known = labels.where(F.col(label).isNotNull()).select(F.col(id_column).alias("key"), F.col(label).cast("int").alias("toxic"))
    chosen = bounded_sample(known, "key", TRAINING_TEXTS)
    sample = documents.select(F.col(id_column).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key").select("text", "toxic")
    sample = stored(sample.where("text IS NOT NULL").dropDuplicates())
    n = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"), F.count("*").alias("all")).first()
    words = sample.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), WORD_SQL))).alias("term")).where("term <> ''")
    counted = stored(words.groupBy("term").agg(F.sum("toxic").alias("hits"), F.count("*").alias("texts")))
    rate, clean = (n["toxic"] + 0.5) / (n["all"] + 1), F.col("texts") - F.col("hits")
    # How much likelier the counts are with a rate of the word's own than with the common one (log of the ratio).
    evidence = F.col("hits") * F.log(F.col("hits") / F.col("texts") / rate) + F.when(clean > 0, clean * F.log(clean / F.col("texts") / (1 - rate))).otherwise(0)
    odds = F.log((F.col("hits") + 0.5) / (n["toxic"] + 1)) - F.log((clean + 0.5) / (n["all"] - n["toxic"] + 1))
    weighed = counted.where("hits > 0").select("term", odds.alias("weight"), evidence.alias("evidence"))
    best = weighed.where((F.col("weight") >= LEAST_LOG_ODDS) & (F.col("evidence") >= LEAST_EVIDENCE))
    terms = {r["term"]: r["weight"] for r in best.collect()}
    # A word that clean texts use is no misspelling, however close it is to a term.
    alike = counted.where(clean > 0).withColumn("near", _totals("term", terms)).where("near > 0")
    terms |= {r["term"]: 0.0 for r in alike.collect() if r["term"] not in terms}
    totals = sample.select(_totals("text", terms).alias("total"), "toxic").toPandas()
    return ToxicityModel(terms, *fit_curve(totals["total"].to_numpy(np.float64), totals["toxic"].to_numpy(np.float64)))


def _totals(text: str, terms: dict[str, float]) -> Column:
    lexicon = tuple(sorted(terms.items()))

    @F.pandas_udf("double")
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = _scorer(lexicon)
        for texts in batches:
            yield pd.Series([scorer.total(t) for t in texts], dtype="float64")

    return of_batches(F.col(text))


def toxicity(text: str, model: ToxicityModel) -> Column:
    """Column with the toxicity of ``text`` between 0 and 1; a null or empty text scores like one without terms."""
    return 1 / (1 + F.exp(-(_totals(text, model.terms) * model.slope + model.offset)))


def document_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones.

    ``held_out`` marks the fifth that the model has not seen, on which its accuracy is measured.
    """
    documents, labels = read_table(spark, location, "documents"), read_table(spark, location, "labels")
    model = train(documents, labels.where(id_remainder("doc_id", FOLDS) != HELD_OUT_FOLD))
    held_out = id_remainder("doc_id", FOLDS) == HELD_OUT_FOLD
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
