"""Quality rules: fixed repetition and length rules, then gradient-boosted trees over text statistics.

The trees are grown here by the usual histogram method on a bounded sample of labelled documents.
For some statistics more can only be worse (symbols, repeated lines and words, capitals); splits on
them are constrained so that the score never rises with them. The finished trees are flattened into
arrays, and a batch of documents walks down all of them one level at a time in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.corpus import bounded_sample, read_table

WHITE_SPACE = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
CAPITALS, DIGITS, PUNCTUATION = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:!?"
LEAST_WORDS = 50
MOST_REPEATED = 50  # per cent of all words
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each statistic with the direction in which it may move the score: -1 down only, 0 either way.
STATISTICS = {
    "log_words": 0,
    "word_length": 0,
    "symbols_per_word": -1,
    "repeated_lines": -1,
    "repeated_words": -1,
    "capitals": -1,
    "digits": -1,
    "punctuation_per_word": 0,
    "words_per_line": 0,
    "distinct_words": 0,
}
TRAINING_TEXTS = 20_000
TREES, DEPTH, BINS, LEARNING_RATE, LEAST_ROWS, PENALTY = 40, 4, 64, 0.2, 20, 1.0


def _repeated_words(words: list[bytes]) -> tuple[int, int]:
    """Words inside three-word windows that occur twice or more, and the number of distinct words."""
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    if len(ids) < 4:
        return 0, len(numbers)
    pairs = ids[:-2] * len(numbers) + ids[1:-1]
    if len(numbers) >= 1 << 20:  # keeps the product below in range
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs * len(numbers) + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    repeated = np.zeros(len(ids), bool)
    for found in (order[1:][same], order[:-1][same]):
        for offset in range(3):
            repeated[found + offset] = True
    return int(repeated.sum()), len(numbers)


def text_statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The numbers in ``COUNTS`` and in ``STATISTICS``; a null text has no words."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    n = len(words)
    lines = [line for line in raw.split(b"\n") if line.strip(WHITE_SPACE.encode())]
    duplicates = len(lines) - len(set(lines))
    chars = len(text) - sum(map(text.count, WHITE_SPACE))
    symbols = sum(map(text.count, SYMBOLS))
    repeated, distinct = _repeated_words(words)
    capitals, digits, marks = (len(raw) - len(raw.translate(None, kind)) for kind in (CAPITALS, DIGITS, PUNCTUATION))
    w, c, k = max(n, 1), max(chars, 1), max(len(lines), 1)
    shares = [np.log1p(n), chars / w, symbols / w, duplicates / k, repeated / w, capitals / c, digits / c, marks / w, n / k, distinct / w]
    return [n, chars, symbols, duplicates, repeated], shares


@dataclass(frozen=True)
class Trees:
    """Complete binary trees of one depth as arrays of one row per tree; node i leads to 2i + 1 and 2i + 2."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of good quality for each row of statistics."""
        total = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def _grow(binned: np.ndarray, edges: list[np.ndarray], gradient: np.ndarray, weight: np.ndarray, directions: list[int]) -> tuple:
    """One tree on binned rows: features, thresholds, leaves, and each row's leaf value."""
    inner = (1 << DEPTH) - 1
    feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
    bounds = {0: (-np.inf, np.inf)}
    rows_of = {0: np.arange(len(binned))}

    def value(g: np.ndarray, h: np.ndarray, low: float, high: float) -> np.ndarray:
        return np.clip(g / (h + PENALTY), low, high)

    def gain(g: np.ndarray, h: np.ndarray, v: np.ndarray) -> np.ndarray:
        return 2 * g * v - (h + PENALTY) * v * v

    for node in range(inner):
        rows, (low, high) = rows_of[node], bounds[node]
        best, middle = (1e-9, None), None
        g_all, h_all = gradient[rows].sum(), weight[rows].sum()
        whole = gain(g_all, h_all, value(g_all, h_all, low, high))
        for f, direction in enumerate(directions):
            column = binned[rows, f]
            g, h, n = (np.bincount(column, x, BINS).cumsum()[:-1] for x in (gradient[rows], weight[rows], np.ones(len(rows))))
            left, right = value(g, h, low, high), value(g_all - g, h_all - h, low, high)
            gains = gain(g, h, left) + gain(g_all - g, h_all - h, right) - whole
            allowed = (n >= LEAST_ROWS) & (len(rows) - n >= LEAST_ROWS) & ((right - left) * direction >= 0)
            gains = np.where(allowed, gains, 0)[: len(edges[f])]
            if len(gains) and gains.max() > best[0]:
                cut = int(gains.argmax())
                best, middle = (gains[cut], (f, cut)), (left[cut] + right[cut]) / 2
        bounds[2 * node + 1] = bounds[2 * node + 2] = (low, high)
        goes_right = np.zeros(len(rows), bool)
        if best[1]:
            f, cut = best[1]
            feature[node], threshold[node] = f, edges[f][cut]
            goes_right = binned[rows, f] > cut
            # Both sides stay on their side of the middle, however they are split further down.
            if directions[f] < 0:
                bounds[2 * node + 1], bounds[2 * node + 2] = (middle, high), (low, middle)
            elif directions[f] > 0:
                bounds[2 * node + 1], bounds[2 * node + 2] = (low, middle), (middle, high)
        rows_of[2 * node + 1], rows_of[2 * node + 2] = rows[~goes_right], rows[goes_right]
    leaf, fitted = np.zeros(inner + 1), np.zeros(len(binned))
    for i in range(inner + 1):
        rows = rows_of[inner + i]
        leaf[i] = LEARNING_RATE * value(gradient[rows].sum(), weight[rows].sum(), *bounds[inner + i])
        fitted[rows] = leaf[i]
    return feature, threshold, leaf, fitted


def fit_trees(rows: np.ndarray, good: np.ndarray, directions: list[int]) -> Trees:
    """Boosted trees for the probability that ``good`` is 1. Without rows every score is one half."""
    share = np.clip(good.mean(), 0.01, 0.99) if len(good) else 0.5
    base = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T] if len(rows) else []
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, rows.T, strict=True)], axis=1) if edges else rows
    total, grown = np.full(len(rows), base), []
    for _ in range(TREES if len(rows) else 0):
        p = 1 / (1 + np.exp(-total))
        *tree, fitted = _grow(binned, edges, good - p, p * (1 - p), directions)
        grown.append(tree)
        total += fitted
    arrays = [np.array(part) for part in zip(*grown, strict=True)] or [np.zeros((0, 0))] * 3
    return Trees(*arrays, base)


def train(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "quality") -> Trees:
    """Learn from at most ``TRAINING_TEXTS`` labelled documents; only their statistics reach the driver."""
    chosen = bounded_sample(labels.where(F.col(label).isNotNull()).select(F.col(id_column).alias("key"), F.col(label).alias("label")), "key", TRAINING_TEXTS)

    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(t)[1] for t in texts], dtype=object)

    texts = documents.select(F.col(id_column).alias("key"), F.col(text).alias("text"))
    sample = texts.join(F.broadcast(chosen), "key").select(statistics("text").alias("x"), "label").toPandas()
    rows = np.array(sample["x"].tolist(), np.float64).reshape(len(sample), len(STATISTICS))
    return fit_trees(rows, sample["label"].to_numpy(np.float64), list(STATISTICS.values()))


def assessed(text: str, trees: Trees) -> Column:
    """Struct column with the counts in ``COUNTS``, ``base_failed``, ``kept`` and ``score``.

    ``base_failed``: fewer than 50 words, or more than half of them inside repeated three-word
    windows. Other texts are kept when the trees give good quality at least even odds.
    """
    fields = ", ".join([f"{c} long" for c in COUNTS] + ["base_failed boolean", "kept boolean", "score double"])

    @F.pandas_udf(fields)
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            measured = [text_statistics(t) for t in texts]
            result = pd.DataFrame([m[0] for m in measured], columns=list(COUNTS))
            failed = (result["n_words"] < LEAST_WORDS) | (100 * result["n_repeat_words"] > MOST_REPEATED * result["n_words"])
            score = trees.score(np.array([m[1] for m in measured], np.float64).reshape(len(texts), len(STATISTICS)))
            yield result.assign(base_failed=failed, kept=~failed & (score >= 0.5), score=score)

    return of_batches(F.col(text))


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Counts, rule outcome and verdict for every document; null and empty texts fail the rules."""
    documents = read_table(spark, location, "documents")
    trees = train(documents, read_table(spark, location, "labels"))
    return documents.select("doc_id", assessed("text", trees).alias("a")).select("doc_id", "a.*")
