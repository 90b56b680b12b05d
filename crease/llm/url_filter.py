"""Verdicts on web addresses: site rules set by hand, and association rules for all other addresses.

A site rule such as ``example.net/en/`` holds for a host, its subdomains and every path that starts
like the rule's; the longest rule that fits decides. The addresses under these rules are labelled
examples. FP-growth finds the combinations of words in host and path that nearly always go with one
verdict, and these judge the addresses that no site rule covers.

An inverted index leads from each word to the learned rules it is part of. A rule fires when all of
its words are found. Addresses with the same words are judged once.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.corpus import free_name, read_table, stored

ALLOW, BLOCK = "allow", "block"
SITE_RULES = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}
# Labelled addresses to learn from, chosen by hash, and the words of each that tell most about the verdict.
TRAINING_URLS = 100_000
TELLING_WORDS = 8
# A learned rule has at most three words, holds for this share of the addresses with them, and has been
# seen in this share of all examples, five at least.
MOST_WORDS = 3
LEAST_CONFIDENCE = 0.9
LEAST_SUPPORT, LEAST_EXAMPLES = 0.001, 5
# Up to this many rules go to every task; more are joined by a shuffle.
MOST_BROADCAST_RULES = 50_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"[^\x00-\x60\x7B-\x7F]+"
# Marks the verdict among the words of an example; no word holds a "=".
VERDICT = "verdict="


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands after the first ``://``: the host in lower case, and the path; both may be empty."""
    rest = F.coalesce(F.get(F.split(url, "://", 2), F.lit(1)), F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` that fits, else null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        site, slash, start = rule.partition("/")
        fits.append(F.when(((host == site) | host.endswith(f".{site}")) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def url_words(host: Column, path: Column) -> Column:
    """The distinct words of an address, sorted; words of the host and of the path are kept apart."""

    def words(part: Column, kind: str) -> Column:
        found = F.regexp_extract_all(F.translate(part, UPPER, LOWER), F.lit(WORD), F.lit(0))
        return F.transform(found, lambda w: F.concat(F.lit(kind), w))

    return F.array_sort(F.array_distinct(F.concat(words(host, "host:"), words(path, "path:"))))


def _examples(labelled: DataFrame) -> DataFrame:
    """``items`` to mine: the verdict of an address with its most telling words.

    A word tells more the further the verdicts of its addresses are from the verdicts of all.
    Taking a few words bounds the combinations, however long an address is.
    """
    sample = stored(labelled.distinct().orderBy(F.xxhash64("url"), "url").limit(TRAINING_URLS))
    blocked = F.avg((F.col("verdict") == BLOCK).cast("int"))
    all_blocked, count = sample.agg(blocked, F.count("*")).first()
    words = sample.select("url", "verdict", F.explode("words").alias("word"))
    about = words.groupBy("word").agg(blocked.alias("blocked"), F.count("*").alias("n"))
    about = about.where(F.col("n") >= max(LEAST_EXAMPLES, LEAST_SUPPORT * count))
    telling = about.select("word", (-F.abs(F.col("blocked") - (all_blocked or 0.0)) * F.sqrt("n")).alias("rank"))
    # Few words are seen often enough: at most a thousand times the words of an address.
    found = words.join(F.broadcast(telling), "word").groupBy("url", "verdict").agg(F.sort_array(F.collect_list(F.struct("rank", "word"))).alias("found"))
    best = F.transform(F.slice("found", 1, TELLING_WORDS), lambda x: x["word"])
    return found.select(F.concat(best, F.array(F.concat(F.lit(VERDICT), "verdict"))).alias("items"))


def learn_rules(labelled: DataFrame) -> DataFrame:
    """Rules ``needs`` (words), ``verdict``, ``confidence``, ``support`` from ``url``, ``words``, ``verdict``.

    A rule goes if part of its words alone gives the same verdict at least as surely. Without
    examples there are no rules.
    """
    examples = stored(_examples(labelled))
    count = examples.count()
    if not count:
        return examples.sparkSession.createDataFrame([], "needs array<string>, verdict string, confidence double, support double")
    support = min(1.0, max(LEAST_SUPPORT, LEAST_EXAMPLES / count))
    mined = FPGrowth(itemsCol="items", minSupport=support, minConfidence=LEAST_CONFIDENCE).fit(examples).associationRules
    needs, verdict = F.array_sort("antecedent"), F.get("consequent", F.lit(0))
    rules = mined.where(verdict.startswith(VERDICT) & (F.size("antecedent") <= MOST_WORDS))
    rules = stored(rules.select(needs.alias("needs"), F.substring(verdict, len(VERDICT) + 1, 99).alias("verdict"), "confidence", "support"))
    parts = F.concat(F.transform("needs", lambda w: F.array(w)), F.transform("needs", lambda w: F.array_remove("needs", w)))
    wider = rules.select("needs", "verdict", "confidence", F.explode(F.array_distinct(parts)).alias("part")).where("part != needs")
    known = rules.select(F.col("needs").alias("part"), "verdict", F.col("confidence").alias("surely"))
    idle = wider.join(known, ["part", "verdict"]).where("surely >= confidence").select("needs", "verdict")
    return stored(rules.join(idle, ["needs", "verdict"], "left_anti"))


def apply_rules(word_lists: DataFrame, rules: DataFrame) -> DataFrame:
    """The learned ``verdict`` for each distinct list in ``words``; lists on which no rule fires are left out.

    Of several rules the surest decides, then the one with more words, then the one seen more often.
    """
    index = rules.select("*", F.explode("needs").alias("word"))
    if rules.count() <= MOST_BROADCAST_RULES:
        index = F.broadcast(index)
    hits = word_lists.select("words").distinct().select("words", F.explode("words").alias("word")).join(index, "word")
    fired = hits.groupBy("words", "needs", "verdict", "confidence", "support").count().where(F.col("count") == F.size("needs"))
    surest = F.max(F.struct("confidence", F.size("needs"), "support", "verdict")).getField("verdict")
    return fired.groupBy("words").agg(surest.alias("verdict"))


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, the site ``rule`` that fits (or null) and the ``verdict``.

    Columns of ``pages`` that have one of these names are replaced. An address that is null or has no
    ``://`` has neither host nor path. Where neither a site rule nor a learned one applies, the
    verdict is ``allow``. Repeated rows are judged alike and all kept.
    """
    rules = SITE_RULES if rules is None else rules
    results = ("host", "path", "rule", "verdict")
    host, path, rule, words, learned = (free_name(pages, n) for n in ("url_host", "url_path", "url_rule", "url_words", "learned"))
    parts = pages.withColumns(dict(zip((host, path), host_and_path(F.col(url)), strict=True)))
    parts = parts.withColumns({rule: fitting_rule(F.col(host), F.col(path), rules), words: url_words(F.col(host), F.col(path))})
    ruled = F.coalesce(*[F.when(F.col(rule) == r, F.lit(verdict)) for r, verdict in rules.items()], F.lit(None).cast("string"))
    seen = parts.select(F.col(url).alias("url"), F.col(words).alias("words"), ruled.alias("verdict"))
    found = apply_rules(seen, learn_rules(seen.where("verdict IS NOT NULL")))
    judged = parts.join(found.select(F.col("words").alias(words), F.col("verdict").alias(learned)), words, "left")
    verdict = F.coalesce(ruled, F.col(learned), F.lit(ALLOW))
    kept = [c for c in pages.columns if c.lower() not in results]
    return judged.select(*kept, *[c.alias(n) for n, c in zip(results, (F.col(host), F.col(path), F.col(rule), verdict), strict=True)])


def page_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page."""
    return judge_urls(read_table(spark, location, "pages").select("page_id", "url")).drop("url")
