"""Replacing personal numbers and dates in texts by pseudonyms of the same format.

A keyed Feistel network permutes each value within its own format: a card number
becomes another card number with a right check digit, an IP address another
address, a date another date, a phone number keeps its punctuation. The
permutation depends on nothing but key and value, so equal values stay equal in
all documents, different ones stay different, and the holder of the key can turn
them back. E-mail names and secret tokens become keyed hashes, which are as
stable but can't be turned back.

Everything is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflat.sources.tables import read_table

ROUNDS = 8
FIRST_DATE, YEARS_A, YEARS_B = "1900-01-01", 250, 292   # 73,000 days, up to 2099

EMAIL = r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+"
ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)"
DATES = {
    "yyyy-MM-dd": r"(?<!\d)(?:19|20)\d\d-\d\d-\d\d(?!\d)",
    "yyyy/MM/dd": r"(?<![\d/])(?:19|20)\d\d/\d\d/\d\d(?![\d/])",
    "dd.MM.yyyy": r"(?<![\d.])\d\d\.\d\d\.(?:19|20)\d\d(?!\d|\.\d)",
}
TOKEN = r"(?<![A-Za-z0-9])(?=[0-9]{0,39}[A-Fa-f])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![A-Za-z0-9])"
# Card numbers, also in groups. The shorter ones have known first digits.
NUMBER = (r"(?<![A-Za-z0-9])(?:\d{16,19}|4\d{12}|3\d{13,14}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}"
          r"|3\d{3} \d{6} \d{5}|3\d{3}-\d{6}-\d{5})(?![A-Za-z0-9])")
PHONE = (r"(?<![A-Za-z0-9])(?:\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}"
         r"|\(\d{2,5}\) ?\d{3,4}[ -]\d{3,4}|\d{3}-\d{3}-\d{4})(?![\d-])")
ANY = "|".join((EMAIL, TOKEN, *DATES.values(), ADDRESS, PHONE, NUMBER))


def _keyed(key: str, *parts: Column) -> Column:
    """A number below 2**60 that only the key's holder can foretell."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *(p.cast("string") for p in parts)), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def feistel(high: Column, low: Column, size_high: Column, size_low: Column, key: str,
            back: bool = False) -> tuple[Column, Column]:
    """Permute the pair (``high`` below ``size_high``, ``low`` below ``size_low``).

    Each round adds to one half a keyed number drawn from the other half; with
    ``back`` the rounds are undone.
    """
    state = F.struct(high.alias("high"), low.alias("low"))

    def turn(pair: Column, step: Column) -> Column:
        on_high = step % 2 == 0
        other = F.when(on_high, pair["low"]).otherwise(pair["high"])
        size = F.when(on_high, size_high).otherwise(size_low)
        shift = _keyed(key, step, size_high, size_low, other) % size
        shift = size - shift if back else shift
        return F.struct(
            F.when(on_high, (pair["high"] + shift) % size_high).otherwise(pair["high"]).alias("high"),
            F.when(on_high, pair["low"]).otherwise((pair["low"] + shift) % size_low).alias("low"))

    steps = range(ROUNDS - 1, -1, -1) if back else range(ROUNDS)
    result = F.aggregate(F.array(*map(F.lit, steps)), state, turn)
    return result["high"], result["low"]


def permute_digits(digits: Column, key: str, back: bool = False) -> Column:
    """Permute a text of 2 to 20 digits among all texts of that many digits."""
    front = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - front
    high, low = feistel(
        F.left(digits, front).cast("long"), F.right(digits, rest).cast("long"),
        F.pow(F.lit(10), front).cast("long"), F.pow(F.lit(10), rest).cast("long"), key, back)
    return F.concat(F.lpad(high.cast("string"), front, "0"), F.lpad(low.cast("string"), rest, "0"))


def _with_digits(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in turn by ``digits``; all else stays in place."""

    def put(state: Column, letter: Column) -> Column:
        is_digit = letter.between("0", "9")
        return F.struct(
            F.concat(state["text"], F.when(is_digit, F.substr(digits, state["n"], F.lit(1)))
                     .otherwise(letter)).alias("text"),
            (state["n"] + is_digit.cast("int")).alias("n"))

    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("n"))
    return F.aggregate(F.split(value, ""), start, put)["text"]


def _number(value: Column, key: str, back: bool) -> Column:
    """Numbers with a right Luhn check digit get one again; others are no card numbers
    and stay. The first digit, which names the kind of card, stays too."""
    digits = F.regexp_replace(value, r"\D", "")
    body = F.concat(F.left(digits, F.lit(1)), permute_digits(
        F.substr(digits, F.lit(2), F.length(digits) - 2), key, back))
    endings = F.transform(F.array(*(F.lit(str(d)) for d in range(10))), lambda d: F.concat(body, d))
    changed = F.get(F.filter(endings, lambda n: F.call_function("luhn_check", n)), 0)
    return F.when(F.call_function("luhn_check", digits), _with_digits(value, changed)).otherwise(value)


def _address(value: Column, key: str, back: bool) -> Column:
    parts = [F.get(F.split(value, r"\."), k).cast("long") for k in range(4)]
    size = F.lit(65536).cast("long")
    high, low = feistel(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], size, size, key, back)
    octets = [F.floor(high / 256), high % 256, F.floor(low / 256), low % 256]
    changed = F.concat_ws(".", *(o.cast("string") for o in octets))
    valid = F.greatest(*parts) < 256
    return F.when(valid, changed).otherwise(value)


def _date(value: Column, key: str, back: bool, form: str) -> Column:
    first = F.lit(FIRST_DATE).cast("date")
    day = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), first)
    high, low = feistel(F.floor(day / YEARS_B), (day % YEARS_B).cast("long"),
                        F.lit(YEARS_A).cast("long"), F.lit(YEARS_B).cast("long"), key, back)
    changed = F.date_format(F.date_add(first, (high * YEARS_B + low).cast("int")), form)
    return F.coalesce(F.when(day < YEARS_A * YEARS_B, changed), value)


def _phone(value: Column, key: str, back: bool) -> Column:
    """The digits after the country code, if there is one, change."""
    code = F.regexp_extract(value, r"^(?:\+\d{1,3})?", 0)
    rest = F.substr(value, F.length(code) + 1)
    return F.concat(code, _with_digits(
        rest, permute_digits(F.regexp_replace(rest, r"\D", ""), key, back)))


def _hashed(value: Column, key: str, back: bool) -> Column:
    """Tokens keep length and case; names of addresses become 16 hex digits."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), value), 256)
    token = F.left(digest, F.length(value))
    token = F.when(value.rlike("[A-F]"), F.upper(token)).otherwise(token)
    email = F.concat(F.lit("user"), F.left(digest, F.lit(16)), F.regexp_extract(value, "@.*", 0))
    return value if back else F.when(value.contains("@"), email).otherwise(token)


KINDS: list[tuple[str, Callable[[Column, str, bool], Column]]] = [
    (f"^(?:{EMAIL}|{TOKEN})$", _hashed),
    *((f"^{pattern}$", partial(_date, form=form)) for form, pattern in DATES.items()),
    (f"^{ADDRESS}$", _address),
    (f"^{PHONE}$", _phone),
    (f"^{NUMBER}$", _number),
]


def replace_personal(text: Column, key: str, back: bool = False) -> Column:
    """The text with every value that is found replaced by its pseudonym."""

    def pseudonym(value: Column) -> Column:
        result = value
        for pattern, change in reversed(KINDS):
            result = F.when(value.rlike(pattern), change(value, key, back)).otherwise(result)
        return result

    found = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    between = F.split(text, ANY, -1)
    pieces = F.zip_with(between, F.transform(found, pseudonym),
                        lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    return F.when(text.rlike(ANY), F.array_join(pieces, "")).otherwise(text)


def pseudonymise(docs: DataFrame, key: str, back: bool = False) -> DataFrame:
    """``docs`` with pseudonyms in ``text``; all other columns and rows stay.

    ``back`` restores numbers, dates and addresses. Null texts stay null. Text
    that only looks like one of the formats (an impossible date, an address part
    over 255, a long number whose check digit is wrong) stays as it is. An empty
    ``key`` is refused, since anyone could undo its pseudonyms.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    return docs.select(*(replace_personal(F.col(c), key, back).alias(c) if c == "text" else F.col(c)
                         for c in docs.columns))


def documents_with_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their personal values replaced.

    The secret key is the session setting ``shopflat.pseudonym.key``. Without it the run
    draws a key of its own: equal values stay linked within its result, but no later run
    gives the same pseudonyms and nobody can turn them back.
    """
    key = spark.conf.get("shopflat.pseudonym.key", None) or secrets.token_hex(32)
    return pseudonymise(read_table(spark, tables_dir, "documents").select("doc_id", "text"), key)
