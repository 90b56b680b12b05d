"""License notices in documents: exact phrases, and an exact set-similarity join with templates.

Every line of a text is a block; the short lines of a wrapped notice are read together with their
neighbours. A block matches a notice template when it contains at least 80 %
of the template's distinct words. The join finds all such pairs without comparing every block with
every template:

- the words of the templates are counted over all documents and ordered from rare to frequent;
- a block can only match if it has one of the template's rarest words, so these alone are joined
  (prefix filter);
- such a block is reduced to its template words in that order. It is dropped if they are too few
  (length filter) or too few of them can still agree, given where both have the shared word
  (positional filter);
- what remains is compared in full.

Notices share most of their words, so a template also asks for what names its license, such as
``mit license`` or a version number. Every template that fits a block counts.

All of it is DataFrame operations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.corpus import read_table, text_key

LEAST_CONTAINED = 0.8
# Lines of a wrapped text have at most this many characters. A notice may run over three of them.
WRAPPED, NEIGHBOURS = 100, 2
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Phrases that name a license wherever their words follow each other.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# What may stand between the name of a license and its version.
VERSION = "(?: [a-z]+){0,9} v?"
NO_VERSION = f"(?!{VERSION}[0-9])"
GPL, LGPL, AGPL = (rf"\bgnu {kind}general public license\b" for kind in ("", "lesser ", "affero "))
MIT, BSD = (rf"\b{name}(?: [a-z0-9]+){{0,2}} licen[sc]e\b|\bunder(?: [a-z]+){{0,4}} {name}\b" for name in ("mit", "bsd"))

SPDX = r"\bspdx license identifier"

# Usual notices and first sentences of longer ones, in lower case and without punctuation, and a pattern for what names the license.
TEMPLATES = (
    ("agpl", "licensed under the gnu affero general public license", AGPL + NO_VERSION),
    ("agpl-3", "licensed under the gnu affero general public license version 3", rf"{AGPL}{VERSION}3\b"),
    ("apache-2", "licensed under the apache license version 2 0", rf"\bapache{VERSION}2\b"),
    ("bsd", "use of this source code is governed by a bsd style license", BSD),
    ("bsd", "released under the bsd license", BSD),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
        r"\bredistribution and use in source\b",
    ),
    ("cc-by", "licensed under cc by 4 0", r"\bcc by\b(?! (?:nc|sa|nd)\b)"),
    (
        "cc-by",
        "this work is licensed under a creative commons attribution 4 0 international license",
        r"\battribution\b(?! (?:non ?commercial|share ?alike|no ?deriv))",
    ),
    ("cc-by-nc", "licensed under cc by nc 4 0", r"\bcc by nc\b"),
    (
        "cc-by-nc",
        "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
        r"\battribution non ?commercial\b",
    ),
    ("cc-by-sa", "licensed under cc by sa 4 0", r"\bcc by (?:nc )?sa\b"),
    (
        "cc-by-sa",
        "this work is licensed under a creative commons attribution sharealike 4 0 international license",
        r"\battribution (?:non ?commercial )?share ?alike\b",
    ),
    ("gpl", "this work is licensed under the gnu general public license", GPL + NO_VERSION),
    ("gpl-2", "this work is licensed under the gnu general public license version 2", rf"{GPL}{VERSION}2\b"),
    ("gpl-3", "this work is licensed under the gnu general public license version 3", rf"{GPL}{VERSION}3\b"),
    ("lgpl", "licensed under the gnu lesser general public license", LGPL + NO_VERSION),
    ("lgpl-2", "licensed under the gnu lesser general public license version 2 1", rf"{LGPL}{VERSION}2\b"),
    ("lgpl-3", "licensed under the gnu lesser general public license version 3", rf"{LGPL}{VERSION}3\b"),
    ("mit", "released under the mit license", MIT),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", r"\bhereby granted\b"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", rf"\bmozilla public license{VERSION}2\b"),
    ("proprietary", "all rights reserved", r"\ball rights reserved\b"),
    ("proprietary", "all rights reserved no part of this work may be reproduced without written permission", r"\brights reserved\b|\bno part of\b"),
    *[
        (label, f"spdx license identifier {name}", rf"{SPDX} {name}\b")
        for label, name in {
            "agpl-3": "agpl 3", "apache-2": "apache 2", "gpl-2": "gpl 2", "gpl-3": "gpl 3", "lgpl-2": "lgpl 2",
            "lgpl-3": "lgpl 3", "mit": "mit", "mpl-2": "mpl 2", "unlicense": "unlicense",
        }.items()
    ],
    ("bsd", "spdx license identifier bsd", rf"{SPDX} (?:0 ?)?bsd\b"),
    ("unlicense", "this is free and unencumbered software released into the public domain", r"\bunencumbered\b|\binto the public domain\b"),
)


def words(text: Column) -> Column:
    """The words of ``text`` with ASCII letters lowered; an empty array for a null or empty text."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    plain = F.translate(F.trim(F.regexp_replace(text, SEPARATORS, " ")), upper, lower)
    return F.when(F.coalesce(F.length(plain), F.lit(0)) == 0, F.array().cast("array<string>")).otherwise(F.split(plain, " "))


def _starts(cut: Column, phrase: str) -> Column:
    """Where the words of ``phrase`` stand in ``cut``, counted from 0."""
    own = phrase.split()

    def stands(i: Column) -> Column:
        condition = F.get(cut, i) == own[0]
        for offset, word in enumerate(own[1:], 1):
            condition = condition & (F.get(cut, i + offset) == word)
        return F.coalesce(condition, F.lit(False))

    return F.filter(F.sequence(F.lit(0), F.size(cut) - 1), stands)


def phrase_places(text: Column, lowered: Column, phrases: dict[str, str]) -> Column:
    """Struct of arrays with the start of every place of each phrase; null for a text without any.

    Only texts in whose ``lowered`` form all letters of a phrase's words occur are cut into words.
    """
    held = F.lit(False)
    for phrase in phrases:
        every = F.lit(True)
        for word in sorted(phrase.split(), key=len, reverse=True):
            every = every & F.contains(lowered, F.lit(word))
        held = held | every

    def places(cut: Column) -> Column:
        return F.struct(*[_starts(cut, phrase).alias(f"p{n}") for n, phrase in enumerate(phrases)])

    return F.when(held, F.element_at(F.transform(F.array(words(text)), places), 1))


def count_words(text: Column) -> Column:
    """The number of words: the pieces between separators, less an empty one at either end."""
    pieces = F.split(text, SEPARATORS)
    ends = F.when(F.get(pieces, F.lit(0)) == "", 1).otherwise(0) + F.when((F.size(pieces) > 1) & (F.element_at(pieces, -1) == ""), 1).otherwise(0)
    return F.coalesce(F.greatest(F.size(pieces), F.lit(0)) - ends, F.lit(0)).cast("long")


def _blocks(text: str) -> Column:
    """Struct of every ``line`` of ``text`` and the ``block`` that it is read in."""

    def with_neighbours(lines: Column) -> Column:
        def block(line: Column, i: Column) -> Column:
            start = F.greatest(i - NEIGHBOURS, F.lit(0))
            near = F.filter(F.slice(lines, start + 1, i + NEIGHBOURS + 1 - start), lambda other: F.length(other) <= WRAPPED)
            return F.struct(line.alias("line"), F.when(F.length(line) <= WRAPPED, F.array_join(near, " ")).otherwise(line).alias("block"))

        return F.transform(lines, block)

    return F.element_at(F.transform(F.array(F.split(text, "\n")), with_neighbours), 1)


def match_templates(documents: DataFrame, templates: tuple[tuple[str, str, str], ...], keys: dict[str, Column], text: str = "text") -> DataFrame:
    """``keys``, ``block``, ``label`` and ``containment`` for every line and the labels of the templates that fit it.

    The words and templates brought to the driver and broadcast are those of ``templates``, never
    the documents'.
    """
    sets = [(label, sorted(set(notice.split())), naming) for label, notice, naming in templates]
    vocabulary = sorted({w for _, own, _ in sets for w in own})
    # Outer explodes: the optimizer would test an inner one's array first, and so compute it twice.
    every = documents.select(F.explode_outer(F.split(F.lower(text), SEPARATORS)).alias("word"))
    counts = {r["word"]: r["count"] for r in every.where(F.col("word").isin(vocabulary)).groupBy("word").count().collect()}
    ordered = sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))
    rows = []
    for label, own, naming in sets:
        own = sorted(own, key=ordered.index)
        least = math.ceil(LEAST_CONTAINED * len(own))
        rows += [(w, label, own, least, i, naming) for i, w in enumerate(own[: len(own) - least + 1])]
    prefixes = documents.sparkSession.createDataFrame(rows, "word string, label string, template array<string>, least int, rank int, naming string")
    lines = documents.select(*[c.alias(k) for k, c in keys.items()], F.posexplode_outer(_blocks(text)).alias("block", "read"))
    lines = lines.select(*keys, "block", F.col("read.line").alias("line"), F.col("read.block").alias("whole"))
    shared = lines.select("*", F.explode_outer(F.split(F.lower("line"), SEPARATORS)).alias("word")).join(F.broadcast(prefixes), "word")
    reduced = shared.withColumn("words", F.array_intersect(F.array(*map(F.lit, ordered)), words(F.col("whole")))).where(F.size("words") >= F.col("least"))
    place = F.array_position("words", F.col("word")) - 1
    before = F.least(place, F.col("rank"))
    enough = before + F.least(F.size("words") - place, F.size("template") - F.col("rank")) >= F.col("least")
    matched = reduced.where(enough).withColumn("containment", F.size(F.array_intersect("template", "words")) / F.size("template"))
    named = F.rlike(F.array_join(words(F.col("whole")), " "), F.col("naming"))
    matched = matched.where(F.col("containment") >= LEAST_CONTAINED).where(named)
    # A line meets each template at most once per prefix word, so these groups are small.
    return matched.groupBy(*keys, "block", "label").agg(F.max("containment").alias("containment"))


def scan_licenses(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    phrases: dict[str, str] = PHRASES,
    templates: tuple[tuple[str, str, str], ...] = TEMPLATES,
) -> DataFrame:
    """Per row: its words, the places of exact phrases, and the labels found by phrase or template.

    ``n_words``, ``n_base`` (all places), ``first_word`` and ``last_word`` (their smallest and
    largest start, null without one), ``base_labels``, ``labels`` (both sorted, without repeats,
    joined by commas) and ``score``: 1 with a phrase, else the best containment of a template in a
    line, else 0. Null and empty texts have no words and no labels. Repeated rows stay.
    """
    lowered = documents.select(F.col(id_column), F.col(text).alias("text"), F.lower(text).alias("lowered"))
    places = phrase_places(F.col("text"), F.col("lowered"), phrases).alias("p")
    base = lowered.select(id_column, text_key("text").alias("key"), count_words(F.col("text")).alias("n_words"), places)
    each = [F.coalesce(F.col(f"p.p{n}"), F.array().cast("array<int>")) for n in range(len(phrases))]
    found = F.array_compact(F.array(*[F.when(F.size(e) > 0, F.lit(label)) for e, label in zip(each, phrases.values(), strict=True)]))
    base = base.select(id_column, "key", "n_words", F.concat(*each).alias("places"), F.array_sort(F.array_distinct(found)).alias("own"))
    matches = match_templates(documents, templates, {"match_id": F.col(id_column), "match_key": text_key(text)}, text)
    matches = matches.groupBy("match_id", "match_key").agg(F.collect_set("label").alias("more"), F.max("containment").alias("best"))
    joined = base.join(matches, base[id_column].eqNullSafe(matches["match_id"]) & (base["key"] == matches["match_key"]), "left")
    none = F.array().cast("array<string>")
    return joined.select(
        id_column,
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        F.array_join("own", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("own", F.coalesce("more", none))), ",").alias("labels"),
        F.when(F.size("places") > 0, F.lit(1.0)).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, location: str) -> DataFrame:
    """License phrases and notices of every document."""
    return scan_licenses(read_table(spark, location, "documents"))
