"""One-step threshold patterns and their matches.

Every alert pattern has a single named step whose condition looks at one
reading, so a match is exactly one reading and matching is a filter plus a
projection.  Keyed matching (per station) and global matching give the same
rows: the key never changes which readings match, so no shuffle or state is
needed - the station simply stays a column.

A match can be kept as a record shaped like the pattern library's result,
``map<step, array<reading>>``, then turned into outputs with ``select``
(exactly one output per match) or ``process`` (zero or more outputs, from an
array-valued expression).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Pattern:
    """A named step and the condition a reading must meet."""

    step: str
    condition: Column


def below(threshold: float, column: str = "co") -> Column:
    """``column < threshold``, strictly; NaN never matches."""
    c = F.col(column)
    return (c < F.lit(threshold)) & ~F.isnan(c.cast("double"))


def above(threshold: float, column: str = "co") -> Column:
    """``column > threshold``, strictly.  Spark orders NaN above every
    number, so NaN is excluded explicitly, as comparisons with NaN are false
    for the sensor jobs."""
    c = F.col(column)
    return (c > F.lit(threshold)) & ~F.isnan(c.cast("double"))


def valid_station(column: str = "station") -> Column:
    """The reading carries a station, which rules out placeholder readings."""
    return F.col(column) != F.lit("")


def match(df: DataFrame, pattern: Pattern) -> DataFrame:
    """Readings that match the pattern's single step, keyed or not."""
    return df.where(pattern.condition)


def as_match_record(df: DataFrame, pattern: Pattern, reading_cols: list[str], out_col: str = "match") -> DataFrame:
    """Add the match record ``{step: [reading]}``."""
    reading = F.struct(*[F.col(c) for c in reading_cols])
    return df.withColumn(out_col, F.create_map(F.lit(pattern.step), F.array(reading)))


def select_matches(df: DataFrame, outputs: list[Column]) -> DataFrame:
    """Exactly one output row per match."""
    return df.select(*outputs)


def process_matches(df: DataFrame, emitted: Column, keep: list[str], out_col: str) -> DataFrame:
    """Zero or more output rows per match, from an array-valued expression."""
    return df.select(*keep, F.explode(emitted).alias(out_col))
