"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint has 64 bits; two documents are linked when theirs differ in at most two. Comparing
all pairs is out of the question, so each fingerprint is embedded as 16 small numbers: the bits
set in each of its 16 segments of four bits. The Manhattan distance of two such vectors is never
larger than the number of differing bits, so fingerprints two bits apart lie at most two steps
apart on this grid, and then both lie within one step of some common cell.

1. Every distinct fingerprint is placed in its own cell and the (at most 32) cells one step away.
2. Cells with one fingerprint are dropped. That is the range join: what is left may be close.
3. In the cells that are left, a fingerprint is written out as the values within one bit of it
   that fall into the cell. Two fingerprints share such a value exactly when they differ in at
   most two bits, which settles the question without comparing pairs.
4. All holders of one value are linked to the smallest of them, and connected components follow.

The work grows with the number of distinct fingerprints, however large a group of copies is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.components import connected_components
from crease.llm.corpus import free_name, read_table, stored, text_key

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text, as a signed 64-bit number.

    ASCII letters are lowered, words are runs of anything but ASCII white space, and a shingle is
    ``shingle_words`` of them joined by spaces; a shorter text is one shingle. A bit is set when
    it is set in more than half of the shingles' XXH64 hashes. No words give 0.
    """
    # bytes.lower and bytes.split know ASCII only, which is what is wanted here.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = [b" ".join(s) for s in zip(*(words[i:] for i in range(shingle_words)), strict=False)]
    counts = np.zeros(64, np.int64)
    for start in range(0, len(shingles), SHINGLES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles[start : start + SHINGLES_AT_ONCE]], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(shingles), bitorder="little").view("<i8")[0])


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Column with the fingerprint of ``text``; never null."""

    @F.pandas_udf("long")
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of_batches(F.col(text))


def _bits_per_segment(value: Column) -> Column:
    """The set bits of each four-bit segment, as sixteen numbers of four bits in one long."""
    odd = F.lit(0x5555555555555555)
    first, second = value.bitwiseAND(odd), F.shiftrightunsigned(value, 1).bitwiseAND(odd)
    # Bitwise addition of single bits; an arithmetic one would overflow the signed long.
    pairs = first.bitwiseXOR(second).bitwiseOR(F.shiftleft(first.bitwiseAND(second), 1))
    low = pairs.bitwiseAND(F.lit(0x3333333333333333))
    return low + F.shiftrightunsigned(pairs, 2).bitwiseAND(F.lit(0x3333333333333333))


def _cells(value: Column) -> Column:
    """The grid cells within one step of a fingerprint, each with the bits that lead into it.

    ``bits`` masks the bits whose change moves the fingerprint into the cell; 0 in its own cell.
    """
    own = _bits_per_segment(value)
    around = [F.struct(own.alias("cell"), F.lit(0).cast("long").alias("bits"))]
    for segment in range(16):
        mask = 15 << 4 * segment
        mask = F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")
        step = F.shiftleft(F.lit(1).cast("long"), 4 * segment)
        around.append(F.struct((own + step).alias("cell"), F.bitwise_not(value).bitwiseAND(mask).alias("bits")))
        around.append(F.struct((own - step).alias("cell"), value.bitwiseAND(mask).alias("bits")))
    return F.filter(F.array(*around), lambda c: (c["bits"] != 0) | (c["cell"] == own))


def near_links(fingerprints: DataFrame, column: str = "fingerprint") -> DataFrame:
    """Links ``a``, ``b`` whose components are those of all pairs of at most two differing bits.

    ``fingerprints`` has one row per distinct value in ``column``. Each link is itself such a pair.
    All values within one bit of a common one are linked to the smallest of them only, so a group
    of n close fingerprints gives links in proportion to n, not to its pairs.
    """
    placed = fingerprints.select(F.col(column).alias("value"), F.explode(_cells(F.col(column))).alias("at")).select("value", "at.*")
    shared = placed.groupBy("cell").agg(F.min("value").alias("low"), F.max("value").alias("high")).where("low <> high")
    close = placed.join(shared.select("cell"), "cell")
    one = F.lit(1).cast("long")
    flipped = F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(63)), lambda b: F.getbit("bits", b) == 1),
        lambda b: F.col("value").bitwiseXOR(F.call_function("shiftleft", one, b)),
    )
    within = close.select("value", F.explode(F.when(F.col("bits") == 0, F.array("value")).otherwise(flipped)).alias("common"))
    star = within.groupBy("common").agg(F.min("value").alias("low"), F.max("value").alias("high")).where("low <> high")
    return within.join(star, "common").where("value <> low").select(F.col("low").alias("a"), F.col("value").alias("b")).distinct()


def near_duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the id, ``text_key``, ``fingerprint`` and ``component_id``, the smallest id of its group.

    Null and empty texts have fingerprint 0 and are linked like any others. A null id never names
    a group; a group of rows without ids has a null ``component_id``. Repeated rows stay. An
    empty table gives an empty result.
    """
    marked = stored(documents.select(F.col(id_column), text_key(text).alias("text_key"), fingerprint(text).alias("fingerprint")))
    distinct = stored(marked.groupBy("fingerprint").agg(F.min(id_column).alias("first_id")))
    groups = connected_components(near_links(distinct))
    named = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(id_column, "text_key", "fingerprint", "component_id")


def without_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id; all columns stay.

    Of rows that repeat the same id and text, one stays. In a group where no row has an id, one
    row per distinct text stays.
    """
    groups = near_duplicate_groups(documents, id_column, text)
    first = groups.where(F.col(id_column).eqNullSafe(F.col("component_id")))
    first_id, first_text = free_name(documents, "first_id"), free_name(documents, "first_text")
    first = first.select(F.col(id_column).alias(first_id), F.col("text_key").alias(first_text)).distinct()
    match = documents[id_column].eqNullSafe(first[first_id]) & (text_key(text) == first[first_text])
    return documents.join(first, match).dropDuplicates([first_id, first_text]).drop(first_id, first_text)


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, location, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
