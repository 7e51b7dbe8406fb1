"""Pseudonyms that keep the format of personal numbers and dates.

Card, phone, social security and network numbers and dates are found, checked
for validity, and replaced through a keyed Feistel permutation of their own
format.  A card number becomes another valid card number, a date another date.
Under one key equal values get equal pseudonyms, so records stay linked across
documents, and different values never share one.  Mail addresses have no fixed
format; theirs come from a keyed digest.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

ROUNDS = 8

MAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
NETWORK = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
PHONE = r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)"
# Ten digits with an area code, as written within the country.
NATIONAL = r"(?<![\d+-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}(?![\d-])"
# International calling codes: 1 and 7, the given ones of two digits, and otherwise three digits.
CALLING_CODE = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
DATE = r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])"
# Groups of digits with 13 or more in all, up to a group that belongs to another value; cards are looked for inside.
OTHER = r"\d+-(?!\d)|(?<= )(?:\d{4}-\d{2}-\d{2}|\d{3}-\d{2}-\d{4})(?![\d-])|(?:\d{1,3}\.){3}\d|[\w.%+-]{1,64}@"
CARD = rf"(?<![\d.+-])(?!\d+-(?!\d))\d(?:\d|[ -](?!{OTHER})\d){{12,}}+"
CARD_DIGITS = 19  # the most digits, and so groups, of a card number
ANY = "|".join([MAIL, NETWORK, PHONE, SOCIAL, DATE, NATIONAL, CARD])

FIRST_DAY, DAYS = -25567, 73049  # 1900-01-01 to 2099-12-31, counted from 1970-01-01


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _feistel(left: Column, right: Column, sizes: Callable[[Column], tuple[Column, Column]], key: str, label: Column) -> Column:
    """Permute the pair (left, right): every round adds a keyed digest of one half to the other, modulo that half's size.

    ``sizes`` gives the two halves' sizes; the result is a struct (a, b) within them.
    """
    def step(pair: Column, turn: Column) -> Column:
        even = turn % 2 == 0
        fixed, moved = F.when(even, pair["b"]).otherwise(pair["a"]), F.when(even, pair["a"]).otherwise(pair["b"])
        digest = F.sha2(F.concat_ws("|", F.lit(key), label, turn.cast("string"), fixed.cast("string")), 256)
        shift = F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
        size = F.when(even, sizes(pair)[0]).otherwise(sizes(pair)[1])
        new = (moved + shift % size) % size
        return F.struct(F.when(even, new).otherwise(pair["a"]).alias("a"), F.when(even, pair["b"]).otherwise(new).alias("b"))

    start = F.struct(left.cast("bigint").alias("a"), right.cast("bigint").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many decimal digits (2 to 36), one to one for each length."""
    half = (F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("bigint")
    mixed = _feistel(F.substr(digits, F.lit(1), half), F.substr(digits, half + 1, rest),
                     lambda _: (power(half), power(rest)), key, F.concat_ws("|", F.lit(kind), F.length(digits).cast("string")))
    return _let(mixed, lambda m: F.concat(F.lpad(m["a"].cast("string"), half, "0"), F.lpad(m["b"].cast("string"), rest, "0")))


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """Sum of the digits, with every second one doubled from the last (``doubled`` = 0) or the last but one (1)."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == doubled, F.get(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int"))).otherwise(d.cast("int")))
    return F.aggregate(places, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0)))


def _in_format(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in turn by ``digits``."""
    signs = F.split(value, "")
    place = lambda i: F.length(F.regexp_replace(F.substr(value, F.lit(1), i + 1), "[^0-9]", ""))
    return F.array_join(F.transform(signs, lambda s, i: F.when(s.rlike("[0-9]"), F.substr(digits, place(i), F.lit(1))).otherwise(s)), "")


def _card(value: Column, key: str) -> Column:
    """Keep the first digit, permute the rest and set the check digit."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    body = F.concat(F.substring(digits, 1, 1), permuted_digits(F.substr(digits, F.lit(2), F.length(digits) - 2), key, "card"))
    new = _let(body, lambda b: F.concat(b, ((10 - _luhn_sum(b, 0) % 10) % 10).cast("string")))
    return _in_format(value, new)


def _is_card(value: Column) -> Column:
    return _let(F.regexp_replace(value, "[^0-9]", ""), lambda d: F.length(d).between(13, 19) & (_luhn_sum(d, 1) % 10 == 0))


def _cards(value: Column, key: str) -> Column:
    """A run of digit groups with its card numbers replaced, as (text, n).

    The whole run is taken if it is valid.  Otherwise other numbers, such as an
    expiry date or a code, stand beside the card: then the valid stretches of
    whole groups are replaced, the longer one where two overlap.
    """
    def longest(groups: Column, i: Column) -> Column:
        counts = F.sequence(F.lit(1), F.least(F.size(groups) - i, F.lit(CARD_DIGITS)))
        return F.array_max(F.transform(counts, lambda n: _let(F.array_join(F.slice(groups, i + 1, n), ""), lambda text: F.when(_is_card(text), F.struct(
            F.length(F.regexp_replace(text, "[^0-9]", "")).alias("digits"), n.alias("n"), text.alias("text"))))))

    def replaced(both: Column) -> Column:
        groups, best = both["groups"], both["best"]

        def step(state: Column, i: Column) -> Column:
            own = F.get(best, i)
            rival = F.array_max(F.transform(F.slice(best, i + 2, F.coalesce(own["n"], F.lit(1)) - 1), lambda other: other["digits"]))
            taken = own.isNotNull() & (own["digits"] >= F.coalesce(rival, F.lit(0)))
            return F.when(i < state["next"], state).when(taken, F.struct(
                (i + own["n"]).alias("next"), F.concat(state["text"], _card(own["text"], key)).alias("text"), (state["n"] + 1).alias("n"))).otherwise(
                F.struct((i + 1).alias("next"), F.concat(state["text"], F.get(groups, i)).alias("text"), state["n"].alias("n")))

        start = F.struct(F.lit(0).alias("next"), F.lit("").alias("text"), F.lit(0).alias("n"))
        return F.aggregate(F.sequence(F.lit(0), F.size(groups) - 1), start, step, lambda s: F.struct(s["text"].alias("text"), s["n"].alias("n")))

    groups = F.split(value, r"(?<=\d)(?=[ -])")
    apart = _let(_let(groups, lambda g: F.struct(g.alias("groups"), F.transform(g, lambda _, i: longest(g, i)).alias("best"))), replaced)
    return F.when(_is_card(value), F.struct(_card(value, key).alias("text"), F.lit(1).alias("n"))).otherwise(apart)


def _phone(value: Column, key: str) -> Column:
    """Keep the country code, permute the digits after it; how a number is grouped makes no difference."""
    def renumbered(digits: Column) -> Column:
        code = F.when(value.startswith("+"), F.regexp_extract(digits, CALLING_CODE, 0)).otherwise("")
        return F.concat(code, permuted_digits(F.substr(digits, F.length(code) + 1, F.length(digits)), key, "phone"))

    return _in_format(value, _let(F.regexp_replace(value, "[^0-9]", ""), renumbered))


def _network(value: Column, key: str) -> Column:
    """Permute the 32-bit address; values with a part over 255 stay."""
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("int"))
    whole = _let(parts, lambda p: _feistel(p[0] * 256 + p[1], p[2] * 256 + p[3], lambda _: (F.lit(65536), F.lit(65536)), key, F.lit("network")))
    text = _let(whole, lambda m: F.concat_ws(".", *[x.cast("int").cast("string") for x in (
        F.floor(m["a"] / 256), m["a"] % 256, F.floor(m["b"] / 256), m["b"] % 256)]))
    return F.when(F.array_max(parts) <= 255, text).otherwise(value)


def _date(value: Column, key: str) -> Column:
    """Another day from 1900 to 2099: permute numbers below 2**18 until one falls on such a day; invalid dates stay."""
    day = F.datediff(F.try_to_timestamp(value, F.lit("yyyy-MM-dd")).cast("date"), F.lit("1970-01-01").cast("date")) - FIRST_DAY
    mix = lambda d: _let(_feistel(F.floor(d / 512), d % 512, lambda _: (F.lit(512), F.lit(512)), key, F.lit("date")),
                         lambda m: m["a"] * 512 + m["b"])
    start = F.struct(day.cast("bigint").alias("day"), F.lit(False).alias("done"))
    walk = lambda s, _: F.when(s["done"], s).otherwise(
        _let(mix(s["day"]), lambda d: F.struct(d.alias("day"), (d < DAYS).alias("done"))))
    found = F.aggregate(F.sequence(F.lit(1), F.lit(128)), start, walk)["day"]
    return F.when((day >= 0) & (day < DAYS), F.date_add(F.lit("1970-01-01").cast("date"), (found + FIRST_DAY).cast("int")).cast("string")).otherwise(value)


def _social(value: Column, key: str) -> Column:
    return _in_format(value, permuted_digits(F.regexp_replace(value, "-", ""), key, "social"))


def _mail(value: Column, key: str) -> Column:
    return F.concat(F.lit("user"), F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit("mail"), F.lower(value)), 256), 1, 16), F.lit("@example.invalid"))


def pseudonym(value: Column, key: str) -> Column:
    """What replaces one match of ``ANY``, as (text, n) with ``n`` values replaced; what is not valid in its format stays."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    single = (F.when(value.contains("@"), _mail(value, key)).when(whole(NETWORK), _network(value, key))
              .when(value.startswith("+") | whole(NATIONAL), _phone(value, key)).when(whole(SOCIAL), _social(value, key))
              .when(whole(DATE), _date(value, key)))
    return _let(single, lambda new: F.when(new.isNull(), _cards(value, key)).otherwise(
        F.struct(new.alias("text"), (new != value).cast("int").alias("n"))))


def secret_key(spark: SparkSession) -> str:
    """The key in ``spark.corpus.pseudonymKey``, which links pseudonyms across runs.

    Whoever has the key can undo pseudonyms.  Without the setting, this process
    draws one at random and keeps it to itself, so nobody can.
    """
    return spark.conf.get("spark.corpus.pseudonymKey", None) or _drawn_key()


@cache
def _drawn_key() -> str:
    return secrets.token_hex(32)


def with_pseudonyms(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal values in ``text`` replaced, and ``n_replaced``, how many were.

    Null texts stay null with a count of 0; the rest of each text stays as it
    is, byte for byte.  Other columns are kept, except one named ``n_replaced``.
    """
    found = F.when(F.col("text").rlike("[0-9@]"), F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))
    marked = docs.drop("n_replaced").withColumn("_found", found)
    marked = marked.withColumn("_new", F.when(F.size("_found") > 0, F.transform("_found", lambda v: pseudonym(v, key))))
    between = F.split("text", ANY)
    text = F.array_join(F.zip_with(between, F.col("_new"), lambda rest, new: F.concat(rest, F.coalesce(new["text"], F.lit("")))), "")
    changed = F.aggregate("_new", F.lit(0), lambda total, new: total + new["n"])
    return marked.withColumns({
        "text": F.when(F.col("_new").isNull(), F.col("text")).otherwise(text),
        "n_replaced": F.when(F.col("_new").isNull(), F.lit(0)).otherwise(changed),
    }).drop("_found", "_new")
