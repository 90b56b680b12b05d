"""Find benchmark passages inside training documents, even with some words replaced.

Spaced-seed hashing: two fixed masks each pick five words out of a short span and ignore the
words between them. A document and a benchmark item that agree in the picked words of any span
share a hash. Around every such hit the two texts are laid side by side, and the hit counts when
some stretch of 15 words agrees in at least 12. The masks are chosen so that every stretch with
up to three replaced words keeps one span untouched: no such stretch is missed. Items of fewer than
twelve words have shorter masks of their own, which find them anywhere in a document.

The search is one pass over the documents. The hashes at each of their words are first held
against a bit table of the benchmark's hashes, whose size is bounded. Where one passes, the words
around it are cut out, and these few words alone are joined to the benchmark's passages: in the same
stage if the benchmark is small enough to be broadcast, else by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.corpus import read_table, stored, text_key

STRETCH_WORDS = 15
LEAST_EQUAL = 0.8
# Word positions that each mask compares, and the least and most words of the items it is laid on.
# The first two find every 15-word stretch with 12 equal words. Of shorter items each one is found
# that has the same share of equal words: one word in five may differ.
MASKS = (
    ((0, 1, 5, 7, 8), 12, None),
    ((0, 1, 3, 6, 7), 12, None),
    ((0, 1, 3), 4, 11),
    ((0, 2, 3), 5, 5),
    ((0, 1, 2), 3, 3),
    ((0, 1), 2, 2),
    ((0,), 1, 1),
)
SPAN = 9
# A benchmark with more hashes than this (about 40 MB) is joined by a shuffle instead of a broadcast.
MAX_BROADCAST_HASHES = 200_000
# Shorter items turn up in documents by chance, so no document is left out for them.
LEAST_TELLING_WORDS = 5
# Cells of 64 bits in the table that sorts out most hashes before the join.
CELLS = 1 << 22
# The most words that a passage has before and from the position of its hash.
WORDS_BEFORE, WORDS_FROM = 7, STRETCH_WORDS

NOT_A_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def word_hashes(text: str) -> Column:
    """One hash per word; words are runs of letters and digits in any script, in lower case."""
    return F.transform(F.split(F.trim(F.regexp_replace(F.lower(text), NOT_A_WORD, " ")), " "), lambda w: F.xxhash64(w))


def _seeds(words: Column, position: Column, masks: list[int], items: bool = False) -> Column:
    """The hash of each of ``masks`` laid on ``words`` at ``position``; null where it reaches past the end.

    On ``items`` only the masks for their number of words are laid.
    """
    hashes = []
    for number in masks:
        mask, least, most = MASKS[number]
        fits = F.get(words, position + mask[-1]).isNotNull()
        if items:
            fits &= F.size(words).between(least, most or 1 << 30)
        hashes.append(F.when(fits, F.xxhash64(F.lit(number), *[F.get(words, position + offset) for offset in mask])))
    return F.array(*hashes)


def _item_words(benchmark: DataFrame, item: str, text: str) -> DataFrame:
    """``item`` and ``words`` of every item that has a word."""
    words = word_hashes(text)
    return benchmark.where(words[0] != F.xxhash64(F.lit(""))).select(F.col(item).alias("item"), words.alias("words")).distinct()


def _masks_of(items: DataFrame) -> list[int]:
    """The masks that the items' numbers of words call for."""
    sizes = [row["n"] for row in items.select(F.least(F.size("words"), F.lit(12)).alias("n")).distinct().collect()]
    return [number for number, (_, least, most) in enumerate(MASKS) if any(least <= n <= (most or n) for n in sizes)] or [0]


def _passages(items: DataFrame, masks: list[int]) -> DataFrame:
    """Every seed of every item, with the item's words around it that a stretch can reach."""
    n, i = F.size("words"), F.col("i")
    start = F.greatest(F.lit(0), F.least(i - (STRETCH_WORDS - SPAN), n - STRETCH_WORDS))
    return (
        items.withColumn("i", F.explode(F.sequence(F.lit(0), n - 1)))
        .select(
            "item",
            F.explode(_seeds(F.col("words"), i, masks, items=True)).alias("seed"),
            (i - start).alias("lead"),
            F.slice("words", start + 1, F.least(n, i + STRETCH_WORDS) - start).alias("expected"),
        )
        .where("seed IS NOT NULL")
    )


def _cell(seed: Column) -> tuple[Column, Column]:
    """The cell of ``seed`` in the bit table, and the two bits (or one) that stand for it there."""
    one = F.lit(1).cast("long")
    bits = [F.call_function("shiftleft", one, F.shiftright(seed, at).bitwiseAND(63).cast("int")) for at in (0, 6)]
    return F.shiftright(seed, 12).bitwiseAND(CELLS - 1), bits[0].bitwiseOR(bits[1])


def _best_stretch() -> Column:
    """The largest share of equal words in any stretch of the aligned texts around a hit."""
    length = F.least(F.size("expected"), F.lit(STRETCH_WORDS))
    equal = F.transform(
        "expected",
        lambda word, j: F.coalesce((word == F.get("near", j + F.col("place") - F.col("lead"))).cast("int"), F.lit(0)),
    )
    sums = F.transform(
        F.sequence(F.lit(1), F.size("expected") - length + 1),
        lambda s: F.aggregate(F.slice(equal, s, length), F.lit(0), lambda a, b: a + b),
    )
    return F.array_max(sums) / length


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    keys: dict[str, Column],
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    max_broadcast: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """One row per document and benchmark item that overlap: ``keys``, ``item``, ``overlap``.

    ``keys`` names the columns that identify a document. ``overlap`` is the largest share of equal
    words found in a stretch, from 0.8 to 1. Items of fewer than fifteen words are compared whole, so
    those of up to four must be found word for word. Null or empty texts match nothing, repeated
    rows give one row per key, and other columns of the inputs play no part.

    Passages that several items share are looked up once; their items are added to what was found.
    """
    items = _item_words(benchmark, item, item_text)
    masks = _masks_of(items)
    of_items = stored(_passages(items, masks).withColumn("passage", F.xxhash64("lead", "expected")))
    passages = of_items.select("seed", "lead", "expected", "passage").distinct()
    if of_items.count() <= max_broadcast:
        passages = F.broadcast(passages)
    names = [f"key_{n}" for n in range(len(keys))]
    words = documents.select(*[c.alias(n) for n, c in zip(names, keys.values(), strict=True)], word_hashes(text).alias("words"))
    shortest = min(MASKS[number][0][-1] + 1 for number in masks)
    # The outer explode keeps the optimizer from testing, and so computing, the word list twice.
    placed = words.withColumn("i", F.explode_outer(F.sequence(F.lit(0), F.greatest(F.size("words") - shortest, F.lit(0)))))
    seeds = placed.withColumn("seed", F.explode(_seeds(F.col("words"), F.col("i"), masks)))
    cell, bits = _cell(F.col("seed"))
    table = passages.groupBy(cell.alias("cell")).agg(F.bit_or(bits).alias("held"))
    likely = seeds.join(F.broadcast(table), cell == F.col("cell")).where(F.col("held").bitwiseAND(bits) == bits)
    # Only the words around a hash go on. Exploding them as a one-element array is what keeps the
    # optimizer from putting it off, which would send the whole word list along with every hash.
    start = F.greatest(F.col("i") - WORDS_BEFORE, F.lit(0))
    near = F.explode_outer(F.array(F.slice("words", start + 1, F.lit(WORDS_BEFORE + WORDS_FROM)))).alias("near")
    hits = likely.select(*names, "seed", (F.col("i") - start).alias("place"), near).join(passages, "seed")
    found = hits.groupBy(*names, "passage").agg(F.max(_best_stretch()).alias("overlap")).where(F.col("overlap") >= LEAST_EQUAL)
    return (
        found.join(of_items.select("passage", "item").distinct(), "passage")
        .groupBy(*names, "item")
        .agg(F.max("overlap").alias("overlap"))
        .select(*[F.col(n).alias(k) for n, k in zip(names, keys, strict=True)], F.col("item").alias(item), "overlap")
    )


def without_overlaps(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` without those that hold a benchmark passage; all columns are kept.

    Items of fewer than five words are passed over: they turn up by chance.
    A document is known by its id and text together, so rows that share an id (or have none) are
    judged one by one.
    """
    keys = {"leaked_id": F.col(id_column), "leaked_text": text_key(text)}
    telling = benchmark.where(F.size(word_hashes("text")) >= LEAST_TELLING_WORDS)
    leaked = find_overlaps(documents, telling, keys, text).select(*keys).distinct()
    match = documents[id_column].eqNullSafe(leaked["leaked_id"]) & (text_key(text) == leaked["leaked_text"])
    return documents.join(leaked, match, "left_anti")


def benchmark_overlaps(spark: SparkSession, location: str) -> DataFrame:
    """Every pair of a document and a benchmark item that share a passage."""
    documents, benchmark = (read_table(spark, location, name) for name in ("documents", "benchmark"))
    return find_overlaps(documents, benchmark, {"doc_id": F.col("doc_id")})
