"""Number tokens parsed with the rules of the JVM's text-to-number parsers.

Sensor jobs read numbers with ``Integer.parseInt``, ``Long.parseLong`` and
``Double.parseDouble``.  Spark's casts accept more (surrounding blanks,
``nan``, ``inf``) and fewer (digits of non-Latin scripts) spellings, so each
parser here is a regular-expression guard that decides *whether* a token is a
number, followed by a Spark cast that computes *which* number it is.  All of it
stays inside whole-stage code generation.

Integer tokens: an optional ``+`` or ``-`` followed by one or more decimal
digits of any script (full-width ``１２``, Arabic-Indic ``٣٤`` ...), nothing
else, within the 32- or 64-bit range.  The JVM parsers read UTF-16 code units,
so only digits of the Basic Multilingual Plane count.

Decimal tokens: trimmed of characters up to U+0020; an optional sign; then
ASCII digits with an optional point and exponent, or ``NaN``, ``Infinity``,
or a hexadecimal significand with a binary exponent (``0x1p3``); an optional
``f``/``F``/``d``/``D`` suffix after a numeric form.  Overflow gives an
infinity; ``nan`` and ``inf`` are not numbers.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _non_ascii_bmp_digits() -> tuple[str, str]:
    """Every non-ASCII decimal digit of the BMP and its ASCII equivalent.

    Built from the Unicode database by rule (general category ``Nd``), so the
    table covers every script rather than a hand-picked list.
    """
    src, dst = [], []
    for cp in range(0x80, 0x10000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


NON_ASCII_DIGITS, ASCII_DIGITS_FOR = _non_ascii_bmp_digits()

# One or more decimal digits of the BMP, optionally signed.
INTEGER_TOKEN = r"^[+-]?[\p{Nd}&&[\x{0}-\x{FFFF}]]+\z"

# The grammar of Double.parseDouble after trimming. Possessive repeats keep the
# time linear in the length of the token.
DECIMAL_TOKEN = (
    r"^[+-]?(?:NaN|Infinity|(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
    r"|0[xX](?:[0-9a-fA-F]++\.?|[0-9a-fA-F]*+\.[0-9a-fA-F]++)[pP][+-]?[0-9]++)[fFdD]?)\z"
)

# Characters the JVM trims from a decimal token: U+0000 to U+0020.
_JVM_TRIM = "".join(map(chr, range(0x21)))

_INT_TYPES = {32: "int", 64: "bigint"}


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_token(token: Column | str) -> Column:
    """True when the token has integer syntax (range is checked on cast)."""
    return _as_col(token).rlike(INTEGER_TOKEN)


def parse_integer(token: Column | str, bits: int = 64) -> Column:
    """The token as a 32- or 64-bit integer, or null when it is not one."""
    token = _as_col(token)
    ascii_token = F.translate(token, NON_ASCII_DIGITS, ASCII_DIGITS_FOR)
    return F.when(is_integer_token(token), ascii_token.try_cast(_INT_TYPES[bits]))


def trim_control(token: Column | str) -> Column:
    return F.btrim(_as_col(token), F.lit(_JVM_TRIM))


def is_decimal_token(token: Column | str) -> Column:
    return trim_control(token).rlike(DECIMAL_TOKEN)


def parse_decimal(token: Column | str) -> Column:
    """The token as a double, or null when it is not a decimal token."""
    trimmed = trim_control(token)
    return F.when(trimmed.rlike(DECIMAL_TOKEN), trimmed.try_cast("double"))


def parses(kind: str, token: Column) -> Column:
    """Dispatch on a field kind: ``int``, ``long`` or ``double``."""
    if kind == "int":
        return parse_integer(token, 32)
    if kind == "long":
        return parse_integer(token, 64)
    if kind == "double":
        return parse_decimal(token)
    raise ValueError(f"unknown field kind {kind!r}")

