"""Rendering readings and alerts as text.

Alert text reproduces what the sensor jobs print:

* ``double_text`` - a double joined to a string: the shortest digits that
  read back as the same double, at least one decimal, and computerized
  scientific notation outside ``[1e-3, 1e7)`` (``54.0``, ``3.0E9``, ``1.0E-4``,
  ``NaN``, ``-Infinity``).
* ``fixed6`` - ``%f``: six decimals, rounded half up, a point as the decimal
  mark whatever the locale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark renders a double with the JVM's Double.toString, which is shortest
# except for some long mantissas; values whose text has at least this many
# significant digits are re-derived by a round-trip search over 1..17 digits.
_LONG_MANTISSA = 16
_MAX_DIGITS = 17


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _significant_digits(jvm_text: Column) -> Column:
    mantissa = F.regexp_extract(jvm_text, r"^-?([0-9.]+)", 1)
    digits = F.regexp_replace(F.regexp_replace(mantissa, r"\.", ""), r"^0+", "")
    return F.length(F.regexp_replace(digits, r"0+\z", ""))


def _bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable."""
    return F.get(F.transform(F.array(value), body), 0)


def _layout(sci: Column, d: Column) -> Column:
    """Lay out ``%.Ne`` text (``-2.5e+17``) the way Double.toString does."""
    sign = F.when(d < 0, F.lit("-")).otherwise(F.lit(""))
    mantissa = F.regexp_extract(sci, r"^-?([0-9.]+)e", 1)
    stripped = F.regexp_replace(F.regexp_replace(mantissa, r"\.", ""), r"(?<=.)0+\z", "")
    exponent = F.regexp_extract(sci, r"e([+-][0-9]+)\z", 1).cast("int")

    def laid_out(digits: Column, exp: Column) -> Column:
        n = F.length(digits)
        tail = F.when(n > 1, F.substr(digits, F.lit(2), n - 1)).otherwise(F.lit("0"))
        scientific = F.concat(sign, F.substr(digits, F.lit(1), F.lit(1)), F.lit("."), tail,
                              F.lit("E"), exp.cast("string"))
        int_len = exp + 1
        padded = F.rpad(digits, F.greatest(int_len, n), F.lit("0"))
        fraction = F.when(n > int_len, F.substr(digits, int_len + 1, n - int_len)).otherwise(F.lit("0"))
        at_least_one = F.concat(sign, F.substr(padded, F.lit(1), int_len), F.lit("."), fraction)
        below_one = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
        plain = F.when(exp >= 0, at_least_one).otherwise(below_one)
        return F.when((exp >= -3) & (exp < 7), plain).otherwise(scientific)

    return _bind(stripped, lambda digits: _bind(exponent, lambda exp: laid_out(digits, exp)))


def _shortest(d: Column) -> Column:
    """Shortest ``%.Ne`` text of ``d`` that reads back as ``d``."""
    candidates = F.array(*[F.format_string(f"%.{p - 1}e", d) for p in range(1, _MAX_DIGITS + 1)])
    return F.get(F.filter(candidates, lambda s: s.try_cast("double") == d), 0)


def double_text(d: Column | str) -> Column:
    """A double as the JVM joins it to a string, with shortest digits."""
    d = _as_col(d)
    jvm = d.cast("string")
    finite = ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))
    long_mantissa = _significant_digits(jvm) >= _LONG_MANTISSA
    # The search is rare; the lambda keeps it out of the generated code.
    searched = _bind(d, lambda x: _bind(_shortest(x), lambda s: _layout(s, x)))
    return F.when(finite & long_mantissa, searched).otherwise(jvm)


def fixed6(d: Column | str) -> Column:
    """``%f`` of a double: six decimals, half up."""
    return F.format_string("%f", _as_col(d))
