"""Text column expressions: agency-code checks, literal splitting, delimited lines."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space at either end of a field.
_EDGE_WHITE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"
# One letter or decimal digit from the Basic Multilingual Plane.
_BMP_LETTER_OR_DIGIT = r"[\p{L}\p{Nd}&&[^\x{10000}-\x{10FFFF}]]"
_SUPPLEMENTARY = r"[\x{10000}-\x{10FFFF}]"


def text_or_empty(c: Column) -> Column:
    """Null text read as the empty string."""
    return F.coalesce(c, F.lit(""))


def utf16_length(c: Column) -> Column:
    """Length in UTF-16 code units, as a Java string counts it."""
    return F.length(F.regexp_replace(c, _SUPPLEMENTARY, "??"))


def is_letters_or_digits(c: Column) -> Column:
    """Non-empty and made only of Unicode letters and decimal digits."""
    return c.rlike(r"\A" + _BMP_LETTER_OR_DIGIT + r"+\z")


def equals_ignore_case(a: Column, b: Column) -> Column:
    return F.lower(a) == F.lower(b)


def trim_white_space(c: Column) -> Column:
    """Strip Unicode white space from both ends."""
    return F.regexp_replace(c, _EDGE_WHITE_SPACE, "")


def split_literal(c: Column, sep: str) -> Column:
    """Split at every literal occurrence of ``sep``, keeping empty fields."""
    return F.split(c, re.escape(sep), -1)


def split_trim(c: Column, sep: str) -> Column:
    """Literal split, then each field trimmed of Unicode white space."""
    return F.transform(split_literal(c, sep), trim_white_space)


def delimited_line(values: Sequence[Column], sep: str, null_text: str = "") -> Column:
    """Join values with ``sep`` without quoting or escaping; nulls print as ``null_text``."""
    return F.concat_ws(sep, *[F.coalesce(v.cast("string"), F.lit(null_text)) for v in values])
