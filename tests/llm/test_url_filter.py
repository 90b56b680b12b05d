"""Site rules by their definition, and learned rules against counting every combination of words."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from crease.llm import url_filter


def _rows(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def test_longest_fitting_site_rule_decides(spark):
    cases = {
        "http://example.net/en/1": ("example.net", "/en/1", "example.net/en/", "allow"),
        "https://M.Example.NET/en/É?x=/fr/": ("m.example.net", "/en/É", "example.net/en/", "allow"),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "http://myexample.com/de/": ("myexample.com", "/de/", None, "allow"),
        "http://a.example.com/de/1#top": ("a.example.com", "/de/1", "example.com/de/", "block"),
        "x://a.org/fr/?u=http://b.net/": ("a.org", "/fr/", "org/fr/", "allow"),
        "http://a.org?/fr/": ("a.org", "", None, "allow"),
        "a.net/1": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://" + "a" * 300_000 + ".net/": ("a" * 300_000 + ".net", "/", "net/", "block"),
    }
    judged = url_filter.judge_urls(_rows(spark, cases)).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in judged} == cases


def test_learned_rules_equal_counting_all_combinations(spark):
    rng = random.Random(2)
    words = [f"path:{c}" for c in "abcdef"]
    rows = []
    for n in range(400):
        held = sorted(w for w in words if rng.random() < 0.4)
        blocked = {"path:a", "path:b"} <= set(held) or "path:c" in held or rng.random() < 0.02
        rows.append((str(n), held, "block" if blocked else "allow"))
    rules = url_filter.learn_rules(spark.createDataFrame(rows, "url string, words array<string>, verdict string"))
    seen, of = Counter(), Counter()
    for _, held, verdict in rows:
        for size in (1, 2, 3):
            for part in combinations(held, size):
                seen[part] += 1
                of[part, verdict] += 1
    sure = {key: n / seen[key[0]] for key, n in of.items() if n >= 5 and n / seen[key[0]] >= 0.9}
    least = {
        (part, verdict): share
        for (part, verdict), share in sure.items()
        if not any(sure.get((p, verdict), 0) >= share for size in range(1, len(part)) for p in combinations(part, size))
    }
    found = rules.collect()
    assert {(tuple(r.needs), r.verdict): round(r.confidence, 9) for r in found} == {k: round(v, 9) for k, v in least.items()}

    lists = spark.createDataFrame([(list(c),) for n in range(5) for c in combinations(words, n)], "words array<string>")
    judged = {tuple(r.words): r.verdict for r in url_filter.apply_rules(lists, rules).collect()}
    for (held,) in lists.collect():
        fired = [(r.confidence, len(r.needs), r.support, r.verdict) for r in found if set(r.needs) <= set(held)]
        assert judged.get(tuple(held)) == (max(fired)[-1] if fired else None)


def test_words_of_ruled_addresses_judge_the_others(spark):
    urls = [f"http://casino{n}.net/en/{n}" for n in range(20)] + [f"http://news.org/fr/{n}" for n in range(20)]
    judged = url_filter.judge_urls(_rows(spark, [*urls, "http://casino.info/x", "http://news.info/x"]))
    assert [r.verdict for r in judged.where("page_id >= 40").orderBy("page_id").collect()] == ["block", "allow"]


def test_odd_and_empty_tables(spark):
    row = ("http://a.net/", "w", "x", "y", "z")
    pages = spark.createDataFrame([row, row, (None, *row[1:])], "url string, host string, words string, verdict string, learned string")
    judged = url_filter.judge_urls(pages)
    assert judged.columns == ["url", "words", "learned", "host", "path", "rule", "verdict"]
    assert sorted(r.verdict for r in judged.collect()) == ["allow", "block", "block"]
    assert url_filter.judge_urls(pages.limit(0)).count() == 0
