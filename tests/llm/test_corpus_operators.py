"""Each corpus operator against a brute-force version, an exact round trip or its own rules.

All texts are made up for the tests, including addresses, card numbers and insults.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from crease.llm import (
    decontamination,
    language_id,
    licenses,
    pseudonyms,
    quality,
    sentencepiece_codec,
    simhash,
    token_store,
    toxicity,
    warc,
)

SCHEMA = "doc_id long, text string, score string, key string"
ODD = [(1, None, "x", "y"), (2, "", None, None), (2, "", None, None), (None, "a b c", "x", None), (5, "word " * 40_000, None, "z")]


@pytest.fixture()
def odd(spark):
    """Null, empty, repeated and very long texts, a null id, and columns that clash with results."""
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture()
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_pseudonyms_keep_format_and_links_and_can_be_revealed(spark, odd, empty):
    texts = ["card 4337166598464399 or 4337-1665-9846-4399", "call +1 (319) 555-5132, born 2001-02-28", "not a card: 1234567890123456", "a.b7@mail.example.com from 10.20.30.40."]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    hidden = pseudonyms.pseudonymize(frame, "key", count="n")
    new = [r.text for r in hidden.orderBy("doc_id").collect()]
    first, second = new[0].split(" or ")
    assert first[5:] == second.replace("-", "") != "4337166598464399"
    assert new[2] == texts[2] and all(a != b for a, b in zip(new[:2] + new[3:], texts[:2] + texts[3:], strict=True))
    assert [r.text for r in pseudonyms.pseudonymize(hidden, "key", reveal=True).orderBy("doc_id").collect()] == texts
    assert sorted(map(str, pseudonyms.pseudonymize(odd, "key").collect())) == sorted(map(str, odd.collect()))
    assert pseudonyms.pseudonymize(empty, "key").columns == empty.columns


def test_numbers_beside_cards_and_phones_do_not_hide_them(spark):
    card, phone = "4337166598464399", "555-123-4567"  # made up for the test
    texts = [f"{card} 123", f"{card} 12/27", f"2020 {card}", f"{phone} 2020", f"{card} {phone}"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    hidden = pseudonyms.pseudonymize(frame, "key", count="n")
    rows = hidden.orderBy("doc_id").collect()
    assert not any(card in r.text or phone in r.text for r in rows) and [r.n for r in rows] == [1, 1, 1, 1, 2]
    assert [r.text for r in pseudonyms.pseudonymize(hidden, "key", reveal=True).orderBy("doc_id").collect()] == texts


def test_dates_are_hidden_with_the_day_first_and_with_single_digits(spark):
    texts = ["25/12/2020", "12/25/2020", "3.4.2021", "1/2/2020", "25/1/2020", "3.04.2021", "31.12.1999", "2001-02-28", "31/31/2020"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    hidden = pseudonyms.pseudonymize(frame, "key")
    new = [r.text for r in hidden.orderBy("doc_id").collect()]
    assert [a != b for a, b in zip(new, texts, strict=True)] == [True] * 8 + [False]
    assert [r.text for r in pseudonyms.pseudonymize(hidden, "key", reveal=True).orderBy("doc_id").collect()] == texts


def test_passages_are_found_with_up_to_three_words_replaced(spark, odd, empty):
    rng = random.Random(5)
    item = [f"w{i}" for i in range(15)]
    texts = {}
    for n in range(40):
        changed = list(item)
        for place in rng.sample(range(15), n % 6):
            changed[place] = f"other{place}"
        texts[n] = " ".join([f"x{i}" for i in range(n)] + changed + ["end"])
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item)), (7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    want = {n for n in texts if n % 6 <= 3}
    for limit in (decontamination.MAX_BROADCAST_HASHES, 0):
        found = decontamination.find_overlaps(frame, bench, {"doc_id": frame["doc_id"]}, max_broadcast=limit).collect()
        assert sorted(r.doc_id for r in found) == sorted(want)
    assert {r.doc_id for r in decontamination.without_overlaps(frame, bench).collect()} == set(texts) - want
    assert decontamination.without_overlaps(odd, bench).count() == len(ODD)
    assert decontamination.without_overlaps(empty, bench).count() == 0


def test_large_benchmarks_are_joined_to_the_words_around_a_hash_alone(spark, capsys):
    words = [f"w{i}" for i in range(3_000)]
    frame = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[::-1]))], "doc_id long, text string")
    places = (0, 1, 1_500, 2_960)
    bench = spark.createDataFrame([(n, " ".join(words[n : n + 40])) for n in places], "item_id long, text string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = decontamination.find_overlaps(frame, bench, {"doc_id": frame["doc_id"]}, max_broadcast=0)
        assert {(r.doc_id, r.item_id): r.overlap for r in found.collect()} == {(1, n): 1.0 for n in places}
        found.explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    of_documents = [columns for columns in shuffled if "key_0#" in columns]
    assert len(of_documents) >= 2 and not any("words#" in columns for columns in of_documents)


def test_fingerprint_groups_equal_all_pairs(spark, odd, empty):
    rng = random.Random(1)
    values = {0}
    for _ in range(25):
        base = rng.getrandbits(64)
        for _ in range(6):
            values.add(base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    root = {v: v for v in signed}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for i, a in enumerate(signed):
        for b in signed[i + 1 :]:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    got = {r.node: r.component for r in simhash.connected_components(links).collect()}
    assert {v: got.get(v, v) for v in signed} == {v: find(v) for v in signed}
    kept = simhash.without_near_duplicates(odd)
    assert kept.columns == odd.columns and kept.count() == 3
    assert simhash.without_near_duplicates(empty).count() == 0


def test_piece_ids_are_those_of_the_library(odd, empty):
    model = sentencepiece_codec.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = ["", "  a b   c", "don't stop.\n\nNow", "日本語 😀 <s> x", " lead", "trail  ", "x" * 300, "thereandou therein there,"]
    codec = sentencepiece_codec.PieceCodec(model)
    ids = codec.encode(texts)
    assert [i.tolist() for i in ids] == library.encode(texts)
    assert [codec.decode(i) for i in ids] == texts
    rows = sentencepiece_codec.encode_documents(odd, model).collect()
    assert sorted((str(r.doc_id), str(r.decoded)) for r in rows) == sorted((str(r[0]), str(r[1])) for r in ODD)
    assert sentencepiece_codec.encode_documents(empty, model).count() == 0


def test_languages_are_told_on_held_out_documents(spark, data_dir, odd):
    rows = language_id.document_languages(spark, str(data_dir / "sf0.01")).where("held_out")
    known = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet")).select("doc_id", "lang")
    joined = rows.join(known, "doc_id")
    assert joined.where("lang = lang_pred").count() >= 0.97 * joined.count()
    model = language_id.train(odd, language="key")
    predicted = odd.select(language_id.predicted(spark, "text", model).alias("p")).select("p.*").collect()
    assert sum(r.lang_pred == language_id.UNDETERMINED for r in predicted) == 3
    nothing = language_id.train(odd.where("false"), language="key")
    assert odd.select(language_id.predicted(spark, "text", nothing)["score"].alias("s")).where("s = 0").count() == len(ODD)


def test_archives_give_back_every_page(spark, out_dir):
    pages = [(1, "http://a.example/", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "u", None), (4, "v", "WARC/1.1\r\n\r\n\r\n é")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{out_dir}/pages.parquet")
    rows = {r.page_id: tuple(r)[1:] for r in warc.archived_pages(spark, out_dir, out_dir).collect()}
    last = {(p[2] or ""): p[0] for p in pages}
    for page, _, html in pages:
        payload = (html or "").encode()
        first = last[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert rows[page] == (len(payload), digest, "response" if first == page else "revisit", None if first == page else first)


def test_captures_hold_the_payload_that_was_read(spark):
    # Made up for the test: the headers tell of a longer payload than the archive still has.
    record = ("response", "<a>", None, None, "u", None, "sha1:WHOLE", {"content-length": "9"}, {}, b"<p>cut")
    response = warc.assemble_captures(spark.createDataFrame([record], warc.RECORD_SCHEMA)).first().response
    digest = base64.b32encode(hashlib.sha1(b"<p>cut").digest()).decode()
    assert (bytes(response.payload), response.payload_bytes, response.payload_digest) == (b"<p>cut", 6, digest)


def test_quality_score_never_rises_with_symbols():
    assert quality.text_statistics("a b c a b c\n\n#x\n#x")[0] == [8, 10, 2, 1, 6]
    assert quality.text_statistics(None)[0] == [0] * 5
    rng = np.random.default_rng(3)
    rows = rng.random((3_000, 2))
    good = ((rows[:, 0] < 0.5) ^ (rng.random(3_000) < 0.1)).astype(float)
    trees = quality.fit_trees(rows, good, [-1, 0])
    assert ((trees.score(rows) >= 0.5) == (rows[:, 0] < 0.5)).mean() > 0.97
    assert (trees.score(rows + [0.1, 0]) <= trees.score(rows) + 1e-12).all()
    assert (quality.fit_trees(np.zeros((0, 2)), np.zeros(0), [0, 0]).score(rows) == 0.5).all()


def test_stored_tokens_are_those_of_the_library(spark, odd, out_dir):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_store.TOKENIZER_FILE))
    texts = [(3, "Don't  panic: 42!"), (1, "é x\u0085y"), (2, None), (9, "<|endoftext|> Σας")]
    token_store.write_tokens(spark.createDataFrame(texts, "doc_id long, text string"), f"{out_dir}/a", token_store.read_tokenizer())
    start = 0
    rows = {r.doc_id: r for r in token_store.read_tokens(spark, f"{out_dir}/a").collect()}
    for doc_id, text in sorted(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert (rows[doc_id].start, rows[doc_id].n_tokens, zlib.crc32(rows[doc_id].ids)) == (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    assert [r.doc_id for r in token_store.read_tokens(spark, f"{out_dir}/a", doc_id=3).collect()] == [3]
    token_store.write_tokens(odd, f"{out_dir}/b", token_store.read_tokenizer())
    assert token_store.read_tokens(spark, f"{out_dir}/b").count() == len(ODD)


def test_license_phrases_and_notices(spark, odd, empty):
    texts = [(1, "Under the MIT License under the-mit license"), (2, "This work is licensed under the GNU General Public License, version 3."), (3, "a license"), (4, "(Apache) License; VERSION 2.0"), (5, "Some text.\nAll rights reserved.")]
    rows = {r.doc_id: tuple(r)[1:] for r in licenses.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert rows[1] == (8, 2, 0, 4, "mit", "mit", 1.0)
    assert rows[2] == (12, 0, None, None, "", "gpl-3", 1.0)
    assert rows[3] == (2, 0, None, None, "", "", 0.0)
    assert rows[4] == (5, 1, 0, 0, "apache-2", "apache-2", 1.0)
    assert rows[5] == (5, 0, None, None, "", "proprietary", 1.0)
    assert licenses.scan_licenses(odd).count() == len(ODD) and licenses.scan_licenses(empty).count() == 0


def test_every_notice_of_a_line_counts_if_it_names_its_license(spark):
    texts = {
        "Released under the MIT License. This work is licensed under the GNU General Public License v3.": "gpl-3,mit",
        "Released under the Apache License.": "",
        "This work is licensed under the GNU General Public License.": "gpl",
        "This program is licensed under the GNU Affero General Public License, version 3.": "agpl-3",
        "Licensed under CC BY-SA 4.0": "cc-by-sa",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
    }
    rows = licenses.scan_licenses(spark.createDataFrame([(t,) for t in texts], "doc_id string").selectExpr("doc_id", "doc_id AS text")).collect()
    assert {r.doc_id: r.labels for r in rows} == texts


def test_misspelled_terms_are_found_and_quotation_counts_less(odd):
    root = toxicity.build_trie({"moron": 5.0, "idiot": 4.0})
    assert toxicity.closest_weight(root, "moron") == 5.0
    assert all(toxicity.closest_weight(root, w) == 5.0 * toxicity.EDIT_DISCOUNT for w in ("moran", "mron", "morron", "moro", "morons"))
    assert toxicity.closest_weight(root, "mran") == 0.0
    scorer = toxicity.Scorer({"moron": 5.0})
    assert scorer.total("you moron") > scorer.total('they said "moron" to me') > scorer.total("hello") == scorer.total(None) == 0.0
    model = toxicity.ToxicityModel({"moron": 5.0}, 1.0, -3.0)
    assert odd.select(toxicity.toxicity("text", model).alias("s")).where("s > 0 AND s < 0.5").count() == len(ODD)
