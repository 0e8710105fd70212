"""Personal data replaced by pseudonyms of the same format.

Card numbers and bank accounts (IBANs) with valid check digits, telephone numbers
(international ones, and national ones as grouped in North America, Britain, France,
Germany and Spain), social security numbers, IPv4 addresses, numeric dates with a
four-digit year and e-mail addresses are found by pattern and validated. Each is split in
two numbers that a keyed Feistel network permutes within the format: equal values get
equal pseudonyms in every document and every notation, different ones different
pseudonyms, and check digits stay valid.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
#: A date keeps its place in a period of so many years, after which the calendar
#: repeats, and which has so many days after the 12th of a month.
PERIOD_YEARS = 28
_LATE_DAYS = 10_227 - PERIOD_YEARS * 12 * 12

_EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]++\.)+[A-Za-z]{2,}"
_YEAR = r"(?:18|19|20|21)\d\d"
_DATE = rf"(?<![\w.-])(?:{_YEAR}-\d\d-\d\d|\d\d?\.\d\d?\.{_YEAR}|(?<!/)\d\d?/\d\d?/{_YEAR}(?!/))(?![\w-]|\.\d)"
_IPV4 = r"(?<![\w.-])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?![\w-]|\.\d)"
_DIGITS = r"(?<![\w.-])\d[\d -]{11,}\d(?![\w-]|\.\d)"
_CARD = r"\d(?:[ -]?\d){12,18}[ -]*"
#: How many characters an IBAN has in each country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = r"(?<!\w)(?=[A-Z]{2}\d\d)(?:" + "|".join(
    rf"(?:{names.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{n - 4}}}" for n, names in IBAN_LENGTHS.items()) + r")(?!\w)"
#: Area 001 to 899 but for 666, group and serial number from 1.
_SOCIAL = r"(?<![\w.-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-]|\.\d)"
#: Country codes are one, two or three digits long.
_COUNTRY = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: North American numbers have ten digits after the 1, others seven to fourteen after their first.
_INTERNATIONAL = r"(?<![\w.-])\+(?:1(?:[ ()./-]{0,3}\d){10}(?!\d)|\d(?:[ ()./-]{0,3}\d){7,14})(?![\w-]|\.\d)"
#: North America; France; Spain; Germany, Britain and others with a leading 0.
_NATIONAL = (
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3,4}[ .-]\d{4}",
    r"0\d(?:[ .-]\d\d){4}",
    r"[6-9]\d\d(?:(?:[ -]\d{3}){2}|(?:[ -]\d\d){3})", r"[89]\d[ -]\d{3}(?:[ -]\d\d){2}",
    r"(?=\(?0(?:[ ()/-]{0,3}\d){7})\(?0\d{1,4}\)?(?:[ /-]{1,3}\d{2,8}){1,3}",
)
_PHONE = rf"{_INTERNATIONAL}|(?<![\w.-])(?:{'|'.join(_NATIONAL)})(?![\w-]|\.\d)"
PATTERN = "|".join((_EMAIL, _DATE, _IPV4, _SOCIAL, _PHONE))
#: Finished card and account numbers are written in these characters, which Unicode reserves
#: for use inside programs, until all else is replaced.
_DONE = "".join(map(chr, range(0xFDD0, 0xFDDA)))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of ``value``, which is worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: Column, kind: str) -> Column:
    """The pair (left, right) permuted among all pairs below the two sizes."""
    def mixed(state: Column, i: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", key, F.lit(kind), i, state.b, state.m, state.n), 256)
        noise = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
        return F.struct(state.b.alias("a"), ((state.a + noise % state.m) % state.m).alias("b"), state.n.alias("m"), state.m.alias("n"))

    start = F.struct(*(c.cast("long").alias(name) for c, name in ((left, "a"), (right, "b"), (left_size, "m"), (right_size, "n"))))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, mixed)


def _permuted(text: Column, base: int, key: Column, kind: str) -> Column:
    """A string of at least two base-``base`` digits permuted among those of its
    length, in blocks of at most 16 digits."""
    def permuted(text: Column) -> Column:
        size = F.length(text)
        blocks = F.ceil(size / 16).cast("int")

        def block(i: Column) -> Column:
            first, last = F.floor(i * size / blocks).cast("int"), F.floor((i + 1) * size / blocks).cast("int")
            half = F.floor((last - first) / 2).cast("int")
            rest = last - first - half

            def number(at: Column, n: Column) -> Column:
                return F.conv(F.substr(text, at + 1, n), base, 10).cast("long")

            out = feistel(number(first, half), number(first + half, rest), F.round(F.pow(F.lit(float(base)), half)), F.round(F.pow(F.lit(float(base)), rest)), key, f"{kind}{base}")
            return F.transform(F.array(F.struct(out.alias("o"), half.alias("h"), rest.alias("r"))), lambda x: F.concat(
                F.lpad(F.conv(x.o.a.cast("string"), 10, base), x.h, "0"), F.lpad(F.conv(x.o.b.cast("string"), 10, base), x.r, "0")))[0]

        return F.array_join(F.transform(F.sequence(F.lit(0), blocks - 1), block), "")

    return _bound(text, permuted)


def _refill(shape: Column, symbols: Column, places: str) -> Column:
    """``shape`` with the characters that match ``places`` replaced by ``symbols`` in order."""
    chars = F.split(shape, "")
    filled = F.aggregate(chars, F.struct(F.lit("").alias("text"), F.lit(1).alias("next")), lambda state, c: F.when(
        c.rlike(places), F.struct(F.concat(state.text, F.substr(symbols, state.next, F.lit(1))).alias("text"), (state.next + 1).alias("next"))
    ).otherwise(F.struct(F.concat(state.text, c).alias("text"), state.next.alias("next"))))
    return filled.text


def check_digit(digits: Column) -> Column:
    """The Luhn check digit that makes ``digits`` a valid card number."""
    n = F.length(digits)
    total = F.aggregate(F.sequence(F.lit(1), n), F.lit(0), lambda total, i: total + F.element_at(
        F.when((n - i) % 2 == 0, F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)))).otherwise(F.array(*map(F.lit, range(10)))),
        F.substr(digits, i, F.lit(1)).cast("int") + 1))
    return ((10 - total % 10) % 10).cast("string")


def _card(value: Column, key: Column) -> Column:
    digits = F.regexp_replace(value, r"\D", "")
    body = F.substr(digits, F.lit(1), F.length(digits) - 1)
    new = F.transform(F.array(_permuted(body, 10, key, "card")), lambda b: F.concat(b, check_digit(b)))[0]
    return _refill(value, new, r"\d")


def _is_card(value: Column) -> Column:
    digits = F.regexp_replace(value, r"\D", "")
    return value.rlike(f"^{_CARD}$") & (check_digit(F.substr(digits, F.lit(1), F.length(digits) - 1)) == F.right(digits, F.lit(1)))


def _cards(value: Column, key: Column) -> Column:
    """Digits in groups, with each card number among them replaced: from the left,
    the longest one that begins and ends with a group."""
    def replaced(groups: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            parts = F.transform(F.sequence(i, F.least(F.size(groups), i + 18)), lambda j: F.struct(F.array_join(F.slice(groups, i, j - i + 1), "").alias("text"), (j + 1).alias("next")))
            card = F.try_element_at(F.filter(parts, lambda part: _is_card(part.text)), F.lit(-1))
            found = F.transform(F.array(card), lambda c: F.when(c.isNull(), F.struct(F.concat(state.text, F.element_at(groups, i)).alias("text"), (i + 1).alias("next"))).otherwise(
                F.struct(F.concat(state.text, F.translate(_card(c.text, key), "0123456789", _DONE)).alias("text"), c.next.alias("next"))))[0]
            return F.when(i < state.next, state).otherwise(found)

        return F.aggregate(F.sequence(F.lit(1), F.size(groups)), F.struct(F.lit("").alias("text"), F.lit(1).alias("next")), step).text

    return F.transform(F.array(F.regexp_extract_all(value, F.lit(r"\d+[ -]*"), F.lit(0))), replaced)[0]


def _remainder(symbols: Column) -> Column:
    """Digits and letters (A is 10, Z is 35) read as one number, modulo 97."""
    return F.aggregate(F.regexp_extract_all(symbols, F.lit("."), F.lit(0)), F.lit(0), lambda rest, c: F.when(
        c.rlike(r"\d"), rest * 10 + F.ascii(c) - 48).otherwise(rest * 100 + F.ascii(c) - 55) % 97)


def _iban(value: Column, key: Column) -> Column:
    """The account's digits are permuted, its letters and the country stay."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    country, account = F.left(plain, F.lit(2)), F.substr(plain, F.lit(5))
    digits = F.regexp_replace(account, r"\D", "")
    valid = (F.length(digits) > 1) & (_remainder(F.concat(account, F.left(plain, F.lit(4)))) == 1)
    new = _bound(_refill(account, _permuted(digits, 10, key, "iban"), r"\d"), lambda a: F.concat(
        country, F.lpad((98 - _remainder(F.concat(a, country, F.lit("00")))).cast("string"), 2, "0"), a))
    return F.when(valid, F.translate(_refill(value, new, "[A-Z0-9]"), "0123456789", _DONE)).otherwise(value)


def _phone(value: Column, key: Column) -> Column:
    """The country code stays, and so does the 0 that stands for it within a country;
    the other digits are permuted."""
    digits = F.regexp_replace(value, r"\D", "")
    country = F.regexp_extract(digits, _COUNTRY, 0)
    kept = F.when(~value.startswith("+"), F.regexp_extract(digits, "^0?", 0)).when(value.contains("(0)"), F.concat(country, F.lit("0"))).otherwise(country)
    return _refill(value, F.concat(kept, _permuted(F.substr(digits, F.length(kept) + 1), 10, key, "phone")), r"\d")


def _social(value: Column, key: Column) -> Column:
    """Numbered through without the areas, groups and serial numbers that aren't given out."""
    parts = F.transform(F.split(value, "-"), lambda p: p.cast("int"))
    area = parts[0] - F.when(parts[0] > 666, 2).otherwise(1)
    return _bound(feistel(area, (parts[1] - 1) * 9999 + parts[2] - 1, F.lit(898), F.lit(99 * 9999), key, "social"), lambda o: F.format_string(
        "%03d-%02d-%04d", o.a + F.when(o.a >= 665, 2).otherwise(1), F.floor(o.b / 9999) + 1, o.b % 9999 + 1))


def _address(value: Column, key: Column) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("int"))
    out = feistel(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], F.lit(65536), F.lit(65536), key, "ipv4")
    text = F.transform(F.array(out), lambda o: F.concat_ws(".", F.floor(o.a / 256), o.a % 256, F.floor(o.b / 256), o.b % 256))[0]
    return F.when(F.forall(parts, lambda p: p < 256), text)


def _moved(number: Column, rows: int, columns: int, key: Column, kind: str) -> Column:
    """``number`` permuted within its period of ``rows`` * ``columns`` numbers."""
    size = rows * columns

    def moved(number: Column) -> Column:
        period = F.floor(number / size)
        at = number - period * size
        out = feistel(F.floor(at / columns), at % columns, F.lit(rows), F.lit(columns), key, kind)
        return _bound(out, lambda o: o.a * columns + o.b) + period * size

    return _bound(number, moved)


def _moved_date(date: Column, key: Column) -> Column:
    """``date`` (year, month, day) permuted.

    Where both day and month are up to 12, a text may not tell which is which. So such
    dates are permuted among themselves, and if two differ only in the order of day
    and month, then so do their pseudonyms.
    """
    def result(year: Column, month: Column, day: Column) -> Column:
        return F.struct(*(c.cast("int").alias(name) for c, name in ((year, "year"), (month, "month"), (day, "day"))))

    years, low, high = date.year - 1901, F.least(date.month, date.day), F.greatest(date.month, date.day)
    equal = _bound(_moved(years * 12 + low - 1, PERIOD_YEARS, 12, key, "equal"), lambda n: result(F.floor(n / 12) + 1901, F.pmod(n, F.lit(12)) + 1, F.pmod(n, F.lit(12)) + 1))

    # There are 66 pairs of different numbers up to 12.
    def apart(n: Column) -> Column:
        pair = F.pmod(n, F.lit(66))
        high = F.floor((F.sqrt(pair * 8 + 1) + 3) / 2)
        low = pair - (high - 1) * (high - 2) / 2 + 1
        return F.when(date.day > date.month, result(F.floor(n / 66) + 1901, low, high)).otherwise(result(F.floor(n / 66) + 1901, high, low))

    unequal = _bound(_moved(years * 66 + ((high - 1) * (high - 2) / 2).cast("int") + low - 1, PERIOD_YEARS, 66, key, "unequal"), apart)

    # Late days are numbered through, without the first 12 of each month.
    start = F.lit("1901-01-01").cast("date")

    def before(month: Column) -> Column:
        return F.datediff(F.add_months(start, month), start) - month * 12

    def late_day(n: Column) -> Column:
        near = F.floor(n * PERIOD_YEARS * 12 / _LATE_DAYS).cast("int")
        month = F.element_at(F.filter(F.sequence(near - 1, near + 1), lambda m: before(m) <= n), -1)
        return _bound(month, lambda m: result(F.floor(m / 12) + 1901, F.pmod(m, F.lit(12)) + 1, n - before(m) + 13))

    late = _bound(_moved(before(years * 12 + date.month - 1) + date.day - 13, _LATE_DAYS // 59, 59, key, "late"), late_day)
    return F.when(date.day > 12, late).when(low == high, equal).otherwise(unequal)


def _date(value: Column, key: Column) -> Column:
    """Year-month-day, day.month.year, day/month/year and month/day/year."""
    parts = F.transform(F.split(value, "[./-]"), lambda p: p.cast("int"))
    year_first, month_first = value.contains("-"), value.contains("/") & (parts[1] > 12)
    order = F.when(year_first, F.array(*map(F.lit, (0, 1, 2)))).when(month_first, F.array(*map(F.lit, (2, 0, 1)))).otherwise(F.array(*map(F.lit, (2, 1, 0))))
    date = _bound(order, lambda o: F.struct(*(F.get(parts, o[i]).alias(name) for i, name in enumerate(("year", "month", "day")))))
    short, mark = value.rlike(r"(?<!\d)\d(?!\d)"), F.when(value.contains("/"), "/").otherwise(".")

    def written(d: Column) -> Column:
        month, day = (F.when(short, c.cast("string")).otherwise(F.lpad(c.cast("string"), 2, "0")) for c in (d.month, d.day))
        return F.when(year_first, F.concat_ws("-", d.year, month, day)).when(month_first, F.concat_ws("/", month, day, d.year)).otherwise(
            F.concat(day, mark, month, mark, d.year))

    return _bound(date, lambda d: F.when(F.try_to_date(F.concat_ws("-", d.year, d.month, d.day), "y-M-d").isNotNull(), _bound(_moved_date(d, key), written)))


def _email(value: Column, key: Column) -> Column:
    """The part before the @ is permuted, its punctuation and the domain stay.
    A single letter or digit gives way to one that depends on it and the key."""
    name = F.substring_index(value, "@", 1)
    symbols = F.lower(F.regexp_replace(name, "[^A-Za-z0-9]", ""))
    single = F.conv(((F.conv(symbols, 36, 10).cast("long") + 1 + F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long") % 35) % 36).cast("string"), 10, 36)
    new = F.when(F.length(symbols) > 1, F.lower(_permuted(symbols, 36, key, "email"))).otherwise(F.lower(single))
    return F.concat(_refill(name, new, "[A-Za-z0-9]"), F.substr(value, F.length(name) + 1, F.length(value)))


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one string that matches ``PATTERN``; itself if it isn't valid."""
    def is_a(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    kinds = ((_EMAIL, _email), (_DATE, _date), (_IPV4, _address), (_SOCIAL, _social), (_PHONE, _phone))
    chosen = reduce(lambda rest, kind: F.when(is_a(kind[0]), kind[1](value, key)).otherwise(rest), reversed(kinds), F.lit(None))
    return F.coalesce(chosen, value)


def _replaced(text: Column, pattern: str, change: Callable[[Column], Column]) -> Column:
    """``text`` with every match of ``pattern`` changed."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.array_join(F.zip_with(F.split(text, pattern, -1), F.transform(found, change), lambda piece, name: F.concat(piece, F.coalesce(name, F.lit("")))), "")


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by keyed pseudonyms.

    All other columns and rows stay; a column named n_chars, if there is one,
    gets the new length where it had one, which differs only for IPv4 addresses.
    What looks like personal data but fails validation (a card number with a
    wrong check digit, a 31st of April, an octet above 255) stays as it is. Null
    and empty texts stay. The same key gives the same pseudonyms in every run.
    """
    if not key:
        raise ValueError("a secret key is needed")
    # The key is read from a table of one row, so that no plan or log shows it.
    columns, hidden = docs.columns, f"key-{uuid4().hex}"
    docs = docs.withColumn(hidden, docs.sparkSession.createDataFrame([(key,)], "key string").scalar())
    text, secret = F.col("text"), F.col(hidden)
    # These are no part of a card number that begins in them.
    others = f"{_EMAIL}|{_DATE}|{_SOCIAL}|{_INTERNATIONAL}"

    def cards(t: Column) -> Column:
        return F.when(t.rlike(_DIGITS), _replaced(t, f"{others}|{_DIGITS}", lambda v: F.when(v.rlike(f"^(?:{others})$"), v).otherwise(_cards(v, secret)))).otherwise(t)

    accounts = F.when(text.rlike(_IBAN), _replaced(text, _IBAN, lambda v: _iban(v, secret))).otherwise(text)
    new = _bound(_bound(accounts, cards), lambda t: F.translate(_replaced(t, PATTERN, lambda v: pseudonym(v, secret)), _DONE, "0123456789"))
    # Only texts with a digit or an @ can hold a match.
    docs = docs.withColumn("text", F.when(text.rlike("[0-9@]"), new).otherwise(text)).select(columns)
    if "n_chars" in docs.columns:
        docs = docs.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text")).cast(docs.schema["n_chars"].dataType))
    return docs


def pseudonymized_documents(spark: SparkSession, tables: str, key: str = "corpus") -> DataFrame:
    """``documents`` with pseudonyms in place of personal data."""
    return pseudonymize(spark.read.parquet(f"{tables}/documents.parquet"), key).select("doc_id", "text")
