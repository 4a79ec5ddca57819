"""Splitting a delimited line into positional fields.

Sensor lines have no header, quoting or escaping: a line is split on a single
delimiter character and fields are taken by position.  The split follows the
JVM ``String.split(delim)`` contract, which differs from Spark's ``split``:

* trailing empty fields are removed (``"42,"`` has one field, ``"42,,"`` too);
* a line made only of delimiters has no fields at all (``","``);
* an empty line keeps one empty field (``""`` -> ``[""]``);
* leading and inner empty fields are kept (``",7"`` -> ``["", "7"]``).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str, delimiter: str = ",") -> Column:
    """Array of the line's fields, with trailing empty fields removed."""
    if len(delimiter) != 1:
        raise ValueError("the delimiter must be a single character")
    line = _as_col(line)
    d = re.escape(delimiter)
    stripped = F.rtrim(line, F.lit(delimiter))
    return (
        F.when((line != F.lit("")) & (stripped == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, d, -1))
    )


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) or null when the line has too few fields."""
    return F.get(fields, index)


def field_count(fields: Column) -> Column:
    return F.size(fields)
