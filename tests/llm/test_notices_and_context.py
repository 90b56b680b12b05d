"""License notices as they stand in files, abuse in and out of quotations, long runs of spaces, and counts of
pseudonyms. All texts are made up for the tests, the insults included."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from crease.llm import licenses, pseudonyms, sentencepiece_codec, token_store, toxicity

GPL_HEADER = """x = 1
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
BSD_CLAUSE = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""


def test_notices_of_files_and_wrapped_notices(spark):
    texts = {
        GPL_HEADER: "gpl-3",
        BSD_CLAUSE: "bsd",
        "// SPDX-License-Identifier: MIT": "mit",
        "/* SPDX-License-Identifier: GPL-2.0-or-later */": "gpl-2",
        "This work is licensed under a Creative Commons\nAttribution 4.0 International License.": "cc-by",
        "The terms of the license were changed.\nRedistribution was public.\n" * 3: "",
    }
    frame = spark.createDataFrame([(t, t) for t in texts], "doc_id string, text string")
    assert {r.doc_id: r.labels for r in licenses.scan_licenses(frame).collect()} == texts


def test_only_reported_quotations_are_discounted():
    scorer = toxicity.Scorer({"idiot": 5.0, "dumb": 4.0, "oaf": 4.0})
    for text in ('"Hi" you idiot "bye"', "what you said makes you an idiot", 'they said "hi", idiot', '"you idiot"'):
        assert scorer.total(text) == 5.0, text
    for text in ('they said "you idiot" to me', "la palabra «idiot» es fea", 'she called him an "idiot".'):
        assert scorer.total(text) == 5.0 * toxicity.QUOTED, text
    assert scorer.total("so dmb") == scorer.total("so dumbb") == 4.0 * toxicity.EDIT_DISCOUNT
    assert scorer.total("an oa or oak") == 0.0


def test_long_runs_of_spaces_merge_like_the_library():
    model = sentencepiece_codec.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    codec = sentencepiece_codec.PieceCodec(model)
    rng = random.Random(8)
    texts = [" " * n for n in (1, 2, 63, 64, 65, 1_000, 4_097)] + ["a" + " " * 900 + "b", "  ".join("xy" * 90)]
    texts += ["".join(rng.choices(" ab.", [9, 1, 1, 1], k=500)) for _ in range(50)]
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        assert ids.tolist() == library.encode(text), text
    long = " " * 1_000_000
    assert codec.decode(codec.encode([long])[0]) == long
    short = [text for text in texts if len(text) <= sentencepiece_codec.LONG]
    assert [codec.merged_long(text) for text in short] == [codec.merged(text) for text in short]


def test_only_replaced_values_count_and_plans_hide_the_key(spark, capsys):
    texts = ["born 25/12/2020", "not 99/99/2020 nor 999.1.1.1", None, ""]
    hidden = pseudonyms.pseudonymize(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "my-own-key", count="n")
    assert [r.n for r in hidden.orderBy("doc_id").collect()] == [1, 0, 0, 0]
    hidden.explain("extended")
    assert "my-own-key" not in capsys.readouterr().out


def test_other_tokenizers_are_refused():
    folder = os.environ["TOKENIZER_DIR"]
    token_store.WordEncoder(token_store.read_tokenizer())
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file, pytest.raises(ValueError, match="supported"):
        token_store.WordEncoder(file.read())
