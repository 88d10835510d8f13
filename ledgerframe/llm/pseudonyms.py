"""Format-preserving pseudonyms for personal data, in DataFrame expressions only.

Card numbers (with a valid check digit), phone numbers, IPv4 addresses, social
security numbers and dates are permuted within their own format by a keyed
Feistel network: a card becomes another valid card, a date another date.  The
permutation is one to one, so equal values stay equal across documents and
different ones stay different.  Mail names and quoted hexadecimal secrets have
no numeric format; they get keyed digests of the same kind.

Numbers that fail validation, such as a 16-digit order number, stay as they are.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.workspace import free_name, table

ROUNDS = 8
MAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
SECRET = r"""(?=[0-9a-fA-F]{32})(?<=[=:] {0,2}["'])[0-9a-fA-F]{32,64}(?=["'])"""
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
TEN_DIGITS = r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
CARD = r"(?<!\d)(?:\d{13,19}|\d{4}-\d{4}-\d{4}-\d{4}|\d{4} \d{4} \d{4} \d{4}|\d{4}-\d{6}-\d{4,5}|\d{4} \d{6} \d{4,5})(?!\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
DATE = r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4})(?!\d)"
#: Country codes; none is the start of another.
COUNTRY = r"(?>[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-689]\d\d)"
GAP = r"[ \u00a0\u202f./()\u2010-\u2013-]"
#: A zero in brackets is dialled only within the country and is no part of the number.
TRUNK = r"\(0\)"
#: Seven to 14 digits in any grouping; after seven, a number of another kind is not taken for a further group.
INTERNATIONAL = (
    rf"(?<![\w+])\+{COUNTRY}(?:{GAP}{{0,4}}{TRUNK})?(?:{GAP}{{0,4}}\d){{7}}"
    rf"(?:\d|{GAP}{{1,4}}(?!{'|'.join((ADDRESS, TEN_DIGITS, CARD, SOCIAL, DATE))})\d){{0,7}}(?!\d)"
)
PHONE = f"{TEN_DIGITS}|{INTERNATIONAL}"
FOUND = f"{MAIL}|{SECRET}|(?=[\\d(+])(?:{'|'.join((ADDRESS, PHONE, CARD, SOCIAL, DATE))})"
#: Texts without these hold nothing to find and are not searched further.
HINT = "[0-9@]"
#: Dates are permuted among the 270 x 270 days from this one.
FIRST_DAY, DAY_SIDE = "1900-01-01", 270
DATE_FORMATS = ("yyyy-MM-dd", "dd.MM.yyyy", "MM/dd/yyyy", "dd/MM/yyyy")


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *(p.cast("string") for p in parts)), 256)


def feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the pairs 0 <= left < left_size, 0 <= right < right_size."""

    def turn(pair: Column, k: Column) -> Column:
        def mixed(side: str, other: str, size: Column) -> Column:
            value = F.conv(F.substring(_digest(key, F.lit(kind), left_size, right_size, k, pair[other]), 1, 15), 16, 10).cast("long")
            return ((pair[side] + value) % size).cast("long")

        return F.when(k % 2 == 0, F.struct(mixed("l", "r", left_size).alias("l"), pair["r"].alias("r"))).otherwise(
            F.struct(pair["l"].alias("l"), mixed("r", "l", right_size).alias("r"))
        )

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """A permutation of the digit strings of the same length (two digits or more)."""
    size = F.length(digits)
    half = F.floor(size / 2).cast("int")
    power = lambda n: F.pow(F.lit(10.0), n).cast("long")
    turned = feistel(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, size - half), power(half), power(size - half), key, kind)
    return _using(turned, lambda t: F.concat(F.lpad(t["l"].cast("string"), half, F.lit("0")), F.lpad(t["r"].cast("string"), size - half, F.lit("0"))))


def _using(value: Column, make) -> Column:
    """``make(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), make)[0]


def _luhn(digits: Column, doubled: int) -> Column:
    """Sum of the digits, every second one doubled; ``doubled`` is 0 to start with the last, 1 with the one before."""

    def add(total: Column, k: Column) -> Column:
        digit = F.substring(digits, -k, F.lit(1)).cast("int")
        twice = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(k % 2 == 1 - doubled, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def _refilled(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order; all else stays."""
    one = lambda k: F.substring(value, k, F.lit(1))
    put = lambda k: F.when(one(k).rlike(r"\d"), F.substring(digits, F.length(_digits(F.substring(value, F.lit(1), k))), F.lit(1))).otherwise(one(k))
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), put), "")


def _card(value: Column, key: str) -> Column:
    def make(digits: Column) -> Column:
        body = F.concat(F.substring(digits, 1, 1), _permuted_digits(F.substring(digits, F.lit(2), F.length(digits) - 2), key, "card"))
        checked = _using(body, lambda b: F.concat(b, ((10 - _luhn(b, 0) % 10) % 10).cast("string")))
        return F.when(digits.rlike("^[2-6]") & (_luhn(digits, 1) % 10 == 0), _using(checked, lambda d: _refilled(value, d))).otherwise(value)

    return _using(_digits(value), make)


def _phone(value: Column, key: str) -> Column:
    def make(digits: Column) -> Column:
        size = F.length(digits)
        country = F.when(value.rlike(f"^(?:{TEN_DIGITS})$"), size - 10).otherwise(F.length(F.regexp_extract(digits, f"^{COUNTRY}", 0)))
        return F.concat(F.substring(digits, F.lit(1), country), _permuted_digits(F.substring(digits, country + 1, size - country), key, "phone"))

    bare = F.regexp_replace(value, TRUNK, "(_)")
    return F.replace(_using(_using(_digits(bare), make), lambda d: _refilled(bare, d)), F.lit("(_)"), F.lit("(0)"))


def _address(value: Column, key: str) -> Column:
    def make(octets: Column) -> Column:
        turned = feistel(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], F.lit(65_536), F.lit(65_536), key, "address")
        parts = lambda t: F.concat_ws(".", *(x.cast("string") for side in "lr" for x in (F.shiftright(t[side], 8), t[side] % 256)))
        return F.when(F.forall(octets, lambda o: o < 256), _using(turned, parts)).otherwise(value)

    return _using(F.split(value, r"\.").cast("array<int>"), make)


def _social(value: Column, key: str) -> Column:
    def make(parts: Column) -> Column:
        area, rest = parts[0], (parts[1] - 1) * 9_999 + parts[2] - 1
        valid = (area > 0) & (area < 900) & (area != 666) & (parts[1] > 0) & (parts[2] > 0)
        turned = feistel(area - F.when(area > 666, 2).otherwise(1), rest, F.lit(898), F.lit(99 * 9_999), key, "social")

        def written(t: Column) -> Column:
            area = t["l"] + F.when(t["l"] >= 665, 2).otherwise(1)
            return F.format_string("%03d-%02d-%04d", area, F.floor(t["r"] / 9_999) + 1, t["r"] % 9_999 + 1)

        return F.when(valid, _using(turned, written)).otherwise(value)

    return _using(F.split(value, "-").cast("array<int>"), make)


def _moved_day(form: str, key: str):
    def move(day: Column) -> Column:
        turned = feistel(F.floor(day / DAY_SIDE), day % DAY_SIDE, F.lit(DAY_SIDE), F.lit(DAY_SIDE), key, "date")
        return _using(turned, lambda t: F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), (t["l"] * DAY_SIDE + t["r"]).cast("int")), form))

    return move


def _date(value: Column, key: str) -> Column:
    made = value
    for form in reversed(DATE_FORMATS):
        day = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), F.lit(FIRST_DAY).cast("date"))
        shape = "^" + "".join(r"\d" if c.isalpha() else "[" + c + "]" for c in form) + "$"
        made = F.when(value.rlike(shape) & day.between(0, DAY_SIDE * DAY_SIDE - 1), _using(day, _moved_day(form, key))).otherwise(made)
    return made


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that ``FOUND`` matches; the value itself if it is not valid."""
    mail = F.concat(F.lit("u"), F.substring(_digest(key, F.lit("mail"), F.lower(value)), 1, 15), F.regexp_extract(value, "@.*", 0))
    secret = F.substring(_digest(key, F.lit("secret"), F.lower(value)), F.lit(1), F.length(value))
    made = value
    for shape, new in ((DATE, _date), (SOCIAL, _social), (CARD, _card), (PHONE, _phone), (ADDRESS, _address)):
        made = F.when(value.rlike(f"^(?:{shape})$"), new(value, key)).otherwise(made)
    return F.when(value.contains("@"), mail).when(value.rlike("^[0-9a-fA-F]{32,64}$"), secret).otherwise(made)


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; all other columns and rows stay.

    Null and empty texts stay as they are.
    """
    columns, found, between = docs.columns, free_name(docs, "found"), free_name(docs, "between")
    docs = docs.withColumn(found, F.when(F.col("text").rlike(HINT), F.regexp_extract_all("text", F.lit(FOUND), F.lit(0))))
    docs = docs.withColumn(between, F.when(F.size(found) > 0, F.split("text", FOUND, -1)))
    joined = F.array_join(F.zip_with(between, F.transform(found, lambda v: pseudonym(v, key)), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return docs.withColumn("text", F.when(F.size(found) > 0, joined).otherwise(F.col("text"))).select(*columns)


def pseudonym_key() -> str:
    """The key from PSEUDONYM_KEY; without one, a new key that is kept nowhere, so that values link within one run only."""
    return os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)


def pseudonymized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms."""
    return pseudonymize(table(spark, sf_dir, "documents"), pseudonym_key())
