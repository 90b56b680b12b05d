"""Format-preserving pseudonyms for personal data inside texts.

Validated values (payment card numbers that pass the Luhn check, phone numbers, IPv4 addresses,
real calendar dates) and the names in e-mail addresses and quoted credentials are replaced by
other values of the same format. The replacement is a keyed permutation: a Feistel network over
the digits, letters, address bytes or day numbers of the value. Under one key equal values get
equal pseudonyms in every document, different values never collide, and the holder of the key
can turn them back with ``reveal=True``. What looks like a number but fails its validation stays.

Everything is a Spark SQL expression; a text without a digit or an ``@`` is passed through after
one scan for such a character.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.corpus import free_name, read_table

# "secret" in a setting's name makes Spark hide its value in logs.
KEY_SETTING = "spark.crease.pseudonymSecret"
FEISTEL_ROUNDS = 8

EMAIL = r"(?<![A-Za-z0-9._%+\-])[A-Za-z0-9._%+\-]{1,64}@[A-Za-z0-9\-]{1,63}(?:\.[A-Za-z0-9\-]{1,63}){1,8}"
CREDENTIAL = r"\b(?i:password|passwd|secret|token|api_key)\s{0,3}[=:]\s{0,3}[\x22']?[A-Za-z0-9+/_\-]{8,256}"
IPV4 = r"(?<![0-9.])[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}(?!\.?[0-9])"
DATE = r"(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4})(?![0-9])"
CARD = r"(?<![0-9+])[0-9](?:[ \-]?[0-9]){12,18}(?![0-9])"
PHONE = (
    r"\+[0-9]{1,3}[ .\-]?\(?[0-9]{2,4}\)?(?:[ .\-]?[0-9]{2,4}){2,3}(?![0-9])"
    r"|(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .\-])[0-9]{3}[ .\-][0-9]{4}(?![0-9])"
)
# Usual ways to write a card number. They are tried at every number, as others may stand before or behind it.
CARD_FORMS = (
    r"[0-9]{13,19}",
    r"(?:[0-9]{4}[ \-]){3}[0-9]{4}",
    r"[0-9]{4}[ \-][0-9]{6}[ \-][0-9]{4,5}",
    r"(?:[0-9]{4}[ \-]){4}[0-9]{3}",
)
BEFORE_CARDS = "|".join((EMAIL, CREDENTIAL, IPV4, DATE))

# Days are permuted within spans of 135 * 487 days (180 years) that start in 1901.
DAY_FACTORS = (135, 487)
FIRST_DAY = "1901-01-01"
# The first format that gives back a date as it is written is its own: month first, where both can be meant.
DATE_FORMATS = (
    *("yyyy-MM-dd", "dd.MM.yyyy", "d.M.yyyy", "dd.M.yyyy", "d.MM.yyyy"),
    *("MM/dd/yyyy", "dd/MM/yyyy", "M/d/yyyy", "d/M/yyyy", "MM/d/yyyy", "M/dd/yyyy"),
)
# At least a fifth of all days can be written in each format, so that this many steps always reach one.
MOST_STEPS = 200


def _whole(value) -> Column:
    """An integer literal array, typed like the arrays the permutation works on."""
    return F.array(*[F.lit(v).cast("int") for v in value])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def permuted(values: Column, moduli: Column, key: Column, reveal: bool = False) -> Column:
    """A keyed permutation of integer vectors whose i-th value lies in ``[0, moduli[i])``.

    Alternate rounds add a hash of one half to the other half, value by value, so that each round
    can be undone. ``reveal`` undoes them.
    """
    half = F.floor((F.size(values) + 1) / 2).cast("int")
    sign = -1 if reveal else 1

    def feistel_round(state: Column, number: Column) -> Column:
        first = number % 2 == 0
        other = F.when(first, F.slice(state, half + 1, F.size(state))).otherwise(F.slice(state, F.lit(1), half))
        digest = F.sha2(F.concat_ws("|", key, number, F.size(state), F.array_join(other, ",")), 512)

        def moved(hashed: Column) -> Column:
            def add(value: Column, i: Column) -> Column:
                step = F.conv(F.substring(hashed, (i % 32) * 4 + 1, F.lit(4)), 16, 10).cast("int")
                return F.when((i < half) == first, F.pmod(value + step * sign, F.get(moduli, i))).otherwise(value)

            return F.transform(state, add)

        return let(digest, moved)

    order = range(FEISTEL_ROUNDS - 1, -1, -1) if reveal else range(FEISTEL_ROUNDS)
    return F.aggregate(_whole(order), values, feistel_round)


# First letter and size of each class of symbols; a-f stay among themselves, so hexadecimal text stays so.
SYMBOLS = ((ord("0"), 10), (ord("A"), 6), (ord("G"), 20), (ord("a"), 6), (ord("g"), 20))


def _permuted_symbols(part: Column, key: Column, reveal: bool) -> Column:
    """Digits become digits and letters letters of the same class; separators stay in place."""

    def of_class(code: Column, field: int) -> Column:
        result = F.lit(SYMBOLS[0][field])
        for symbol_class in SYMBOLS[1:]:
            result = F.when(code >= symbol_class[0], symbol_class[field]).otherwise(result)
        return result

    def new_symbols(core: Column) -> Column:
        def moved(codes: Column) -> Column:
            values = F.transform(codes, lambda c: c - of_class(c, 0))
            new = let(F.transform(codes, lambda c: of_class(c, 1)), lambda m: permuted(values, m, key, reveal))
            return F.array_join(F.zip_with(codes, new, lambda c, v: F.char(of_class(c, 0) + v)), "")

        codes = F.transform(F.sequence(F.lit(1), F.length(core)), lambda i: F.ascii(F.substring(core, i, F.lit(1))))
        return F.when(core == "", core).otherwise(let(codes, moved))

    def spread(new: Column) -> Column:
        def placed(i: Column) -> Column:
            char = F.substring(part, i, F.lit(1))
            rank = F.length(F.regexp_replace(F.substring(part, F.lit(1), i), "[^0-9A-Za-z]", ""))
            return F.when(char.rlike("[0-9A-Za-z]"), F.substring(new, rank, F.lit(1))).otherwise(char)

        placed_all = F.array_join(F.transform(F.sequence(F.lit(1), F.length(part)), placed), "")
        return F.when(F.length(new) == F.length(part), new).when(new == "", part).otherwise(placed_all)

    return let(let(F.regexp_replace(part, "[^0-9A-Za-z]", ""), new_symbols), spread)


def _new_card(value: Column, key: Column, reveal: bool) -> Column:
    """The issuer's first digit stays, the middle is permuted, the check digit is worked out anew."""

    def checked(middle: Column) -> Column:
        body = F.concat(F.substring(value, 1, 1), middle)
        digits = F.regexp_replace(body, "[^0-9]", "")
        check = F.filter(_whole(range(10)), lambda d: F.call_function("luhn_check", F.concat(digits, d.cast("string"))))
        return F.concat(body, F.get(check, 0).cast("string"))

    return let(_permuted_symbols(F.substring(value, F.lit(2), F.length(value) - 2), key, reveal), checked)


def _new_address(value: Column, key: Column, reveal: bool) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("int"))
    new = permuted(parts, _whole([256] * 4), key, reveal)
    return F.when(F.forall(parts, lambda p: p < 256), F.array_join(new, ".")).otherwise(value)


def _moved(date: Column, key: Column, reveal: bool) -> Column:
    day = F.date_diff(date, F.lit(FIRST_DAY).cast("date"))
    within = F.pmod(day, F.lit(DAY_FACTORS[0] * DAY_FACTORS[1]))
    parts = F.array(F.floor(within / DAY_FACTORS[1]).cast("int"), (within % DAY_FACTORS[1]).cast("int"))
    start = F.date_sub(date, within)
    new = permuted(parts, _whole(DAY_FACTORS), key, reveal)
    return let(new, lambda n: F.date_add(start, F.get(n, 0) * DAY_FACTORS[1] + F.get(n, 1)))


def _written(date: Column, pattern: Column) -> Column:
    return F.call_function("date_format", date, pattern)


def _date_format(value: Column) -> Column:
    """The format of a written date; null if it is no real date."""
    formats = F.array(*map(F.lit, DATE_FORMATS))
    return F.get(F.filter(formats, lambda p: _written(F.try_to_timestamp(value, p), p) == value), 0)


def _new_date(value: Column, key: Column, reveal: bool) -> Column:
    """Days are moved until one is reached that reads in the same format, so that it can be moved back."""

    def moved(pattern: Column) -> Column:
        def step(state: Column, _: Column) -> Column:
            def reached(day: Column) -> Column:
                return F.struct(day.alias("day"), F.coalesce(_date_format(_written(day, pattern)) == pattern, F.lit(False)).alias("done"))

            return F.when(state["done"], state).otherwise(let(_moved(state["day"], key, reveal), reached))

        first = F.struct(F.try_to_timestamp(value, pattern).cast("date").alias("day"), F.lit(False).alias("done"))
        return _written(F.aggregate(F.sequence(F.lit(1), F.lit(MOST_STEPS)), first, step)["day"], pattern)

    return F.coalesce(let(_date_format(value), lambda pattern: F.when(pattern.isNotNull(), moved(pattern))), value)


def pseudonym(value: Column, key: Column, reveal: bool = False) -> Column:
    """The pseudonym of one found value; a value that fails its validation is returned as it is."""

    def kept_head(pattern: str) -> Column:
        rest = F.regexp_replace(value, pattern, "")
        return F.concat(F.regexp_extract(value, pattern, 0), _permuted_symbols(rest, key, reveal))

    name = F.substring_index(value, "@", 1)
    return (
        F.when(
            value.rlike(f"^(?:{EMAIL})$"),
            F.concat(_permuted_symbols(name, key, reveal), F.substring(value, F.length(name) + 1, F.length(value))),
        )
        .when(value.rlike(r"^[A-Za-z_]+\s*[=:]"), kept_head(r"^[A-Za-z_]+\s*[=:]\s*[\x22']?"))
        .when(value.rlike(f"^(?:{IPV4})$"), _new_address(value, key, reveal))
        .when(value.rlike(f"^(?:{DATE})$"), _new_date(value, key, reveal))
        .when(F.call_function("luhn_check", F.regexp_replace(value, "[^0-9]", "")) & value.rlike(f"^(?:{CARD})$"), _new_card(value, key, reveal))
        .when(value.rlike(f"^(?:{PHONE})$"), kept_head(r"^(?:\+[0-9]{1,3}(?=[^0-9]))?"))
        .otherwise(value)
    )


def _personal(text: Column) -> Column:
    """The pattern of personal data in ``text``, in which valid card numbers stand as they are written there."""
    written = [F.regexp_extract_all(text, F.lit(rf"(?<![0-9+])(?=({form})(?![0-9]))"), F.lit(1)) for form in CARD_FORMS]
    shaped = F.array_distinct(F.concat(*written, F.regexp_extract_all(text, F.lit(CARD), F.lit(0))))
    valid = F.filter(shaped, lambda c: F.call_function("luhn_check", F.regexp_replace(c, "[^0-9]", "")))

    def with_cards(cards: Column) -> Column:
        pattern = F.concat(F.lit(rf"{BEFORE_CARDS}|(?<![0-9+])(?=[0-9])(?:"), F.array_join(cards, "|"), F.lit(rf")(?![0-9])|{PHONE}"))
        return F.when(F.size(cards) > 0, pattern)

    return F.coalesce(F.when(text.rlike(CARD), let(valid, with_cards)), F.lit(f"{BEFORE_CARDS}|{PHONE}"))


def pseudonymize(
    documents: DataFrame, key: str, text: str = "text", count: str | None = None, reveal: bool = False
) -> DataFrame:
    """``documents`` with the personal data in ``text`` replaced by pseudonyms under ``key``.

    All columns and rows are kept in place. ``count`` names an extra column for the number of
    values replaced (it replaces a column of that name). A null text stays null and counts 0; an
    empty table stays empty; repeated rows are treated alike. The key is read as data, so that query
    plans and event logs don't show it.
    """
    suspect = F.when(F.col(text).rlike("[0-9@]"), F.col(text))
    names = {k: free_name(documents, k) for k in ("secret", "parts", "found", "gaps", "new")}
    secret = documents.sparkSession.createDataFrame([(key,)], "secret string").select("secret").scalar()

    def cut(pattern: Column) -> Column:
        return F.struct(F.regexp_extract_all(suspect, pattern, F.lit(0)).alias("found"), F.split(suspect, pattern, -1).alias("gaps"))

    parts = F.when(suspect.isNotNull(), let(_personal(suspect), cut))
    found, gaps, new = (F.col(names[k]) for k in ("found", "gaps", "new"))
    split = documents.withColumns({names["secret"]: secret, names["parts"]: parts})
    split = split.withColumns({names[k]: F.col(names["parts"])[k] for k in ("found", "gaps")})
    split = split.withColumn(names["new"], F.transform(found, lambda value: pseudonym(value, F.col(names["secret"]), reveal)))
    replaced = F.array_join(F.zip_with(gaps, new, lambda gap, value: F.concat(gap, F.coalesce(value, F.lit("")))), "")
    columns = {text: F.when(F.size(found) > 0, replaced).otherwise(F.col(text))}
    if count:
        changed = F.filter(F.zip_with(found, new, lambda old, value: old != value), lambda c: c)
        columns[count] = F.greatest(F.size(changed), F.lit(0)).cast("long")
    return split.withColumns(columns).drop(*names.values())


def pseudonym_key(spark: SparkSession) -> str:
    """The key in ``spark.crease.pseudonymSecret``, or a new random one that links values within this run."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def pseudonymized_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every document with its personal data under pseudonyms, and how many values were replaced."""
    return pseudonymize(read_table(spark, location, "documents"), pseudonym_key(spark), count="n_pseudonyms")
