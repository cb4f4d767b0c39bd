"""Text rules the shop applies to request fields, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JavaScript's \s class: ASCII whitespace, no-break space, the Unicode space
# separators, line and paragraph separators and the byte-order mark.
JS_SPACE = r"\t\n\x{0B}\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}"

# An email: non-space, non-@ characters, '@', such characters, '.', such characters.
EMAIL_RE = rf"^[^{JS_SPACE}@]+@[^{JS_SPACE}@]+\.[^{JS_SPACE}@]+\z"
# A phone: optional '+', then ten or more digits, spaces, dashes or parentheses.
PHONE_RE = rf"^\+?[0-9{JS_SPACE}()\-]{{10,}}\z"


def blank(value: Column) -> Column:
    """Missing, NULL or empty text."""
    return value.isNull() | (value == "")


def valid_email(value: Column) -> Column:
    return value.rlike(EMAIL_RE)


def valid_phone(value: Column) -> Column:
    return value.rlike(PHONE_RE)


def utf16_length(value: Column) -> Column:
    """Length in UTF-16 code units: characters outside the BMP count twice."""
    return F.length(value) + F.length(F.regexp_replace(value, r"[\x{0}-\x{FFFF}]", ""))


def strong_password(value: Column) -> Column:
    """Eight or more UTF-16 units with an ASCII upper-case letter, lower-case letter and digit."""
    return ((utf16_length(value) >= 8) & value.rlike("[A-Z]") & value.rlike("[a-z]") & value.rlike("[0-9]"))


def js_parse_int(value: Column) -> Column:
    """JavaScript parseInt of a text: optional leading spaces and sign, then leading digits.

    '12abc' gives 12, '3.9' gives 3, text without leading digits gives NULL.
    """
    digits = F.regexp_extract(value, rf"^[{JS_SPACE}]*([+-]?[0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def positive_int_text(value: Column) -> Column:
    """The integer value of a text made only of digits when it is positive, else NULL."""
    number = F.when(value.rlike(r"^[0-9]+\z"), value.try_cast("bigint"))
    return F.when(number > 0, number)
