"""Merging feeds, counting lines and keeping arrival order.

* ``union_feeds`` - bag union of same-shaped feeds; duplicates stay and
  nothing is deduplicated across feeds (two stations reading one directory
  each keep every line).
* ``connect_feeds`` - two feeds, each through its own transformation, then
  merged; the record-at-a-time co-flat-map of a streaming engine is simply a
  per-side ``DataFrame -> DataFrame`` function followed by a union.
* ``line_counts`` - lines, good, malformed per station, as partial
  aggregates (map-side combine), so a hot station costs one row per task.
* ``arrival_order`` - number rows by arrival; ordering happens at the sink,
  not by running on one thread.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fumewatch.operators.layouts import BAD_NUMBER, SHORT_LINE
from fumewatch.operators.ordered import running_sum

# Lines of a file that are numbered together.
BLOCK_LINES = 1 << 16


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates stay."""
    return reduce(lambda a, b: a.unionByName(b), feeds)


def connect_feeds(
    left: DataFrame,
    right: DataFrame,
    on_left: Callable[[DataFrame], DataFrame] = lambda df: df,
    on_right: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Each feed through its own function, then one merged feed."""
    return left.transform(on_left).unionByName(right.transform(on_right))


def line_counts(parsed: DataFrame, keys: Sequence[str] = ("station",)) -> DataFrame:
    """Per key: ``lines``, ``good``, ``short_line``, ``bad_number`` and
    ``malformed`` (= lines - good) from parsed lines with an ``error``."""
    err = F.col("error")
    return parsed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(err.isNull(), 1)).alias("good"),
        F.count(F.when(err == SHORT_LINE, 1)).alias("short_line"),
        F.count(F.when(err == BAD_NUMBER, 1)).alias("bad_number"),
    ).withColumn("malformed", F.col("lines") - F.col("good"))


def arrival_order(df: DataFrame, out: str = "arrival") -> DataFrame:
    """Number every row 1, 2, ... by ``modified_at, source, line_no`` over the whole feed.

    Rows are numbered within blocks of a file's lines.  Only the blocks' row
    counts, a small table, are summed up in order."""
    block = ["modified_at", "source", "_block"]
    rows = df.withColumn("_block", F.expr(f"line_no div {BLOCK_LINES}"))
    ahead = running_sum(rows.groupBy(*block).agg(F.count(F.lit(1)).alias("_rows")), [], block, "_rows", "_ahead")
    ahead = ahead.select(*(F.col(c).alias(f"_of{c}") for c in block), "_ahead")
    same = reduce(lambda x, y: x & y, (F.col(c).eqNullSafe(F.col(f"_of{c}")) for c in block))
    within = F.row_number().over(Window.partitionBy(*block).orderBy("line_no"))
    numbered = rows.withColumn("_within", within).join(ahead, same)
    return numbered.select(*df.columns, (F.col("_ahead") + F.col("_within")).alias(out))
