"""Format-preserving pseudonyms for personal data in texts.

Validated numbers, dates and addresses are permuted by a keyed Feistel
network inside their own format: a card number becomes another valid card
number, a date another date. One key maps equal values to equal pseudonyms
in every document, so they stay linked, and whoever holds the key can map
them back. Everything runs as built-in column expressions, and the key does
not show in query plans, which logs keep.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What is replaced. Each pattern starts and ends where no letter or digit goes on.
# A domain name has at most 127 labels; the last dot may belong to the sentence.
EMAIL = r"[\p{L}\p{N}._%+-]++@(?:[A-Za-z0-9-]++\.){1,127}[A-Za-z]{2,}+"
ACCESS_KEY = r"AKIA[0-9A-Z]{16}"
# The name may end a longer one, as in DB_PASSWORD. A quoted secret ends at the quote, another one before blanks or marks.
SECRET_NAME = r"(?i:password|passwd|passphrase|token|secret|api[_-]?key)(?i:[_-]key)?[\"']?\s?[=:]\s?"
ASSIGNED_SECRET = SECRET_NAME + r"(?:[\"'][^\s\"']{7,}[A-Za-z0-9]|[^\s\"'<>(){},;]{7,}[A-Za-z0-9])"
IPV4 = r"(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
HEX = "[0-9A-Fa-f]{1,4}"
IPV6 = rf"(?:{HEX}:){{7}}{HEX}|(?=[A-Fa-f:]*\d)(?:{HEX}:){{1,6}}(?::{HEX}){{1,6}}"
IBAN = r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
DATE = r"\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4}"
SOCIAL_SECURITY = r"\d{3}-\d\d-\d{4}"
PHONE = r"(?:\+\d{1,3}[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]\d{4}|\+\d{1,3}(?:[ .-]\d{2,8}){1,4}|\d{3}[ .-]\d{3}[ .-]\d{4}"
CARD = r"\d{13,19}|(?:\d{4} ){3}\d{4}|(?:\d{4}-){3}\d{4}|\d{4} \d{6} \d{5}|\d{4}-\d{6}-\d{5}"
FOUND = (
    rf"(?:{ASSIGNED_SECRET}|(?<![A-Za-z0-9])(?:"
    + "|".join((EMAIL, ACCESS_KEY, IPV4, DATE, SOCIAL_SECURITY, PHONE, CARD, IPV6, IBAN))
    + r"))(?![A-Za-z0-9])"
)

#: Environment variable with the secret key.
KEY_VARIABLE = "PSEUDONYM_KEY"

ROUNDS = 10
#: Days from 1900 to 2099: 17 * 4297, so a day is a pair of digits to these bases.
FIRST_DAY, DAY_BASES = "1900-01-01", (17, 4297)


def _permuted(values: Column, bases: Column, key: Column, kind: str, reveal: bool) -> Column:
    """A keyed permutation of numbers ``values``, each below its entry in ``bases``.

    In a round, the right half is hashed with the key and added to the left
    half, entry by entry; then the halves change places.
    """
    size = F.size(values)
    half = F.floor(size / 2).cast("int")

    def shift(own: Column, own_bases: Column, other: Column, turn: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", key, F.lit(kind), turn.cast("string"), other.cast("array<string>")), 256)

        def entry(value: Column, at: Column) -> Column:
            base = F.get(own_bases, at)
            drawn = F.pmod(F.xxhash64(digest, at), base)
            return F.pmod(value - drawn if reveal else value + drawn, base)

        return F.transform(own, entry)

    def turn_round(state: Column, turn: Column) -> Column:
        left, right = state["left"], state["right"]
        lower, upper = state["left_bases"], state["right_bases"]
        new = (shift(right, upper, left, turn), left) if reveal else (right, shift(left, lower, right, turn))
        return F.struct(new[0].alias("left"), new[1].alias("right"), upper.alias("left_bases"), lower.alias("right_bases"))

    turns = F.sequence(F.lit(ROUNDS - 1), F.lit(0)) if reveal else F.sequence(F.lit(0), F.lit(ROUNDS - 1))
    halves = [F.slice(x, start, n) for x in (values, bases) for start, n in ((F.lit(1), half), (half + 1, size - half))]
    names = ("left", "right", "left_bases", "right_bases")
    start = F.struct(*[h.alias(n) for h, n in zip(halves, names)])
    return F.aggregate(turns, start, turn_round, lambda s: F.concat(s["left"], s["right"]))


def _characters(text: Column, key: Column, kind: str, reveal: bool, letters: int = 26) -> Column:
    """``text`` with digits, capitals and small letters permuted among their like; others stay.

    ``letters`` is the length of the alphabet, 6 for hexadecimal numbers.
    """
    parts = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.substring(text, i, F.lit(1)))
    codes = F.transform(parts, F.ascii)
    lowest = lambda c: F.when(c.between(48, 57), 48).when(c.between(65, 90), 65).when(c.between(97, 122), 97).otherwise(c)
    base = lambda c: F.when(c.between(48, 57), 10).when(c.between(65, 90) | c.between(97, 122), letters).otherwise(1)
    moved = _permuted(
        F.transform(codes, lambda c: (c - lowest(c)).cast("long")),
        F.transform(codes, lambda c: base(c).cast("long")),
        key, kind, reveal,
    )
    shown = lambda x, v: F.when(base(F.ascii(x)) == 1, x).otherwise(F.char(lowest(F.ascii(x)) + v))
    return F.array_join(F.zip_with(parts, moved, shown), "")


def _account_check(country: Column, account: Column) -> Column:
    """The two check digits of an international account number (ISO 13616)."""
    plain = F.concat(F.regexp_replace(account, " ", ""), country, F.lit("00"))

    def rest(total: Column, at: Column) -> Column:
        code = F.ascii(F.substring(plain, at, F.lit(1)))
        return F.when(code < 58, total * 10 + code - 48).otherwise(total * 100 + code - 55) % 97

    total = F.aggregate(F.sequence(F.lit(1), F.length(plain)), F.lit(0), rest)
    return F.lpad((98 - total).cast("string"), 2, "0")


def _check_digit(payload: Column) -> Column:
    """The digit that completes ``payload`` to a number valid under the Luhn rule."""
    digits = F.reverse(F.regexp_replace(payload, r"\D", ""))

    def add(total: Column, at: Column) -> Column:
        digit = F.substring(digits, at, F.lit(1)).cast("int")
        twice = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(at % 2 == 1, twice).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)
    return F.pmod(-total, F.lit(10)).cast("string")


def _date(text: Column, form: str, key: Column, reveal: bool) -> Column:
    """The pseudonym of a real date from 1900 to 2099 in format ``form``, else null."""
    first = F.to_date(F.lit(FIRST_DAY))
    day = F.datediff(F.try_to_timestamp(text, F.lit(form)).cast("date"), first).cast("long")
    small, large = DAY_BASES
    pair = F.array(F.floor(day / large), day % large)
    moved = _permuted(pair, F.array(F.lit(small).cast("long"), F.lit(large).cast("long")), key, "date", reveal)
    shown = F.date_format(F.date_add(first, (moved[0] * large + moved[1]).cast("int")), form)
    return F.when(day.between(0, small * large - 1), shown)


def pseudonym(found: Column, key: Column, reveal: bool = False) -> Column:
    """What stands for one value matched by ``FOUND``; the value itself if it fails validation."""
    whole = lambda pattern: found.rlike(f"^(?:{pattern})$")
    chars = lambda text, kind: _characters(text, key, kind, reveal)
    local = F.substring_index(found, "@", 1)
    octets = F.split(found, r"\.").cast("array<long>")
    bytes_ = F.transform(octets, lambda _: F.lit(256).cast("long"))
    country = F.regexp_extract(found, r"^(\+\d{1,3}(?!\d))?", 0)
    payload = F.substring(found, F.lit(1), F.length(found) - 1)
    new_payload = chars(payload, "card")
    secret_name = F.regexp_extract(found, rf"^(AKIA|{SECRET_NAME}[\"']?)", 0)
    account_country, account = F.substring(found, 1, 2), F.substring(found, F.lit(5), F.length(found))
    new_account = chars(account, "account")
    after = lambda head: F.substring(found, F.length(head) + 1, F.length(found))
    return (
        F.when(whole(f"{ACCESS_KEY}|{ASSIGNED_SECRET}"), F.concat(secret_name, chars(after(secret_name), "secret")))
        .when(found.contains("@"), F.concat(chars(local, "email"), after(local)))
        .when(
            whole(IPV4),
            F.when(F.forall(octets, lambda o: o < 256), F.array_join(_permuted(octets, bytes_, key, "ip", reveal), ".")),
        )
        .when(whole(r"\d{4}-\d\d-\d\d"), _date(found, "yyyy-MM-dd", key, reveal))
        .when(whole(r"\d\d\.\d\d\.\d{4}"), _date(found, "dd.MM.yyyy", key, reveal))
        .when(
            whole(r"\d\d/\d\d/\d{4}"),
            F.coalesce(_date(found, "MM/dd/yyyy", key, reveal), _date(found, "dd/MM/yyyy", key, reveal)),
        )
        .when(whole(SOCIAL_SECURITY), chars(found, "social"))
        .when(whole(PHONE), F.concat(country, chars(after(country), "phone")))
        .when(whole(IPV6), _characters(found, key, "ipv6", reveal, letters=6))
        .when(
            whole(IBAN),
            F.when(
                _account_check(account_country, account) == F.substring(found, 3, 2),
                F.concat(account_country, _account_check(account_country, new_account), new_account),
            ),
        )
        .when(
            _check_digit(payload) == F.substring(found, -1, 1),
            F.concat(new_payload, _check_digit(new_payload)),
        )
    )


def secret_key() -> str:
    """The key in ``PSEUDONYM_KEY``, or else a new one that nobody knows.

    With a new one, equal values stay linked within one result, but not with
    those of other runs, and nobody can turn the pseudonyms back.
    """
    return os.environ.get(KEY_VARIABLE) or secrets.token_hex(32)


def pseudonymise(
    docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = "n_replaced", reveal: bool = False
) -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced, and the number of values replaced.

    Replaced are e-mail addresses (the name before the @), IP addresses, dates
    from 1900 to 2099, phone and social security numbers, card and account
    numbers with right check digits, access keys, and passwords, tokens or
    other secrets of at least 8 characters after their name. Letters beyond
    a to z stay as they are.
    All else stays as it is, byte for byte. ``reveal`` with the same key turns
    pseudonyms back; of dates with slashes, only those readable month first.
    Null texts stay null with count 0. ``count_col=None`` adds no column; one
    of that name is replaced otherwise.
    """
    text = F.col(text_col)
    # Plans show literals, but not the rows of a local table.
    hidden = docs.sparkSession.sql("SELECT * FROM VALUES (:key)", args={"key": key}).scalar()
    # A text is cut at the values found; what lies between is put back with their pseudonyms.
    found = F.regexp_extract_all(text, F.lit(FOUND), F.lit(0))
    between = F.split(text, FOUND, -1)
    joined = F.array_join(
        F.transform(F.col("_between"), lambda part, i: F.concat(part, F.coalesce(F.get(F.col("_new"), i), F.lit("")))), ""
    )
    out = docs.withColumn("_found", found).withColumn("_key", hidden)
    touched = F.size("_found") > 0
    out = out.withColumn("_new", F.when(touched, F.transform("_found", lambda m: F.coalesce(pseudonym(m, F.col("_key"), reveal), m))))
    out = out.withColumn("_between", F.when(touched, between)).withColumn(text_col, F.when(touched, joined).otherwise(text))
    changed = F.size(F.filter(F.zip_with("_found", "_new", lambda a, b: a != b), lambda x: x))
    if count_col:
        out = out.withColumn(count_col, F.greatest(F.coalesce(changed, F.lit(0)), F.lit(0)))
    return out.drop("_found", "_key", "_new", "_between")
