"""Number parsing expressions with explicit validity, so bad fields are reported, not thrown."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablelearn.functions.text import strip_control

# A finite decimal number: optional sign, digits with an optional fraction (or a bare fraction),
# optional exponent. ASCII digits only; no hex, no type suffix, no NaN or Infinity spellings.
DECIMAL_NUMBER = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\\z"

# A base-10 integer of ASCII digits with an optional minus sign.
SIGNED_INTEGER = "^-?[0-9]+\\z"

# ASCII digits only: one count of a count-matrix line.
DIGITS = "^[0-9]+\\z"


def parse_finite_double(field: Column) -> Column:
    """The field, trimmed of characters <= U+0020, as a finite double; null when it is not one.

    Overflowing exponents read as infinity and are rejected like NaN. `try_cast` keeps a bad
    field from failing the job, so the line can be quarantined with a reason instead.
    """
    return finite_double(strip_control(field))


def finite_double(s: Column) -> Column:
    """`s` (already trimmed) as a finite double when it is a well-formed decimal, else null."""
    d = s.try_cast("double")
    return F.when(s.rlike(DECIMAL_NUMBER) & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def _decimal_digit_table() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) up to U+FFFF that is not ASCII, with its ASCII value.

    Built from the Unicode database rather than listed by hand; used to read typed numbers the
    way a JVM integer parser reads them: any script's digits count, but it reads 16-bit units, so
    those above U+FFFF, such as mathematical digits, don't.
    """
    src, dst = [], []
    for code in range(0x80, 0x10000):
        ch = chr(code)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


_NON_ASCII_DIGITS, _ASCII_VALUES = _decimal_digit_table()


def parse_int32_any_script(text: Column) -> Column:
    """Read an optional single sign and decimal digits of any script as a 32-bit integer.

    No white space is allowed; leading zeros are. Out-of-range values and anything else give
    null.
    """
    ok = text.rlike("^[+-]?[\\p{Nd}&&[\\x{0}-\\x{FFFF}]]+\\z")
    ascii_text = F.translate(text, _NON_ASCII_DIGITS, _ASCII_VALUES)
    sign = F.when(ascii_text.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    digits = F.regexp_replace(ascii_text, "^[+-]", "")
    significant = F.regexp_replace(digits, "^0+(?=[0-9])", "")
    magnitude = F.when(F.length(significant) <= 10, significant.try_cast("long"))
    value = magnitude * sign
    in_range = (value >= F.lit(-(2**31))) & (value <= F.lit(2**31 - 1))
    return F.when(ok & in_range, value.cast("int"))


def parse_int64(field: Column) -> Column:
    """A base-10 integer with optional minus, white space around it ignored; null if it does
    not fit 64 bits or is not an integer."""
    s = F.regexp_replace(field, "^\\s+|\\s+\\z", "")
    return F.when(s.rlike(SIGNED_INTEGER), s.try_cast("long"))
