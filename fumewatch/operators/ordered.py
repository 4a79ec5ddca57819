"""Scans over an ordered sequence that stay parallel under skew.

Running aggregates "over all earlier rows of the same key" are window
functions with ``rowsBetween(unboundedPreceding, -1)``.  Written directly,
Spark evaluates each key's window in one task, so a key holding a third of
the rows becomes one task holding a third of the data.  These helpers run the
classic two-level parallel scan instead:

1. ``repartitionByRange`` over ``(keys, order)`` cuts the sequence into
   contiguous, balanced ranges; a hot key spans many ranges.  The range id is
   the partition id.
2. Each ``(key, range)`` group is scanned locally by a window (groups are
   bounded by the range size).
3. Each ``(key, range)`` group is summarised; a window over those summaries
   (at most ``ranges + keys`` rows) gives the carry from earlier ranges.
4. The carry joins back on ``(key, range)`` and combines with the local scan.

Ranges hold a bounded number of rows, so a task's memory does not grow with the
input.  The range-assigned rows are stored once, so the scan and the summaries
agree on every row's range whatever re-execution happens, and the result does
not depend on the number of ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fumewatch.session import stored
from fumewatch.sources.sinks import sized_broadcast

_RANGE = "_range"
# Rows of a range.  A task scans a few ranges at most.
RANGE_ROWS = 1 << 17


def tasks_for(df: DataFrame, n_rows: int, rows_each: int) -> int:
    """Tasks that share ``n_rows`` so that each has about ``rows_each`` at most, and every core of the cluster has one."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-n_rows // rows_each))


def _ranged(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n_ranges: int | None) -> tuple[DataFrame, DataFrame]:
    """Rows with a ``_range`` id, stored, and the same rows with each range in one task.

    The range id is a partition id, so both consumers (the range summaries and
    the local scan) must see the same assignment.  The input is stored first:
    its rows are counted and its order is sampled without computing it again.
    """
    rows = stored(df)
    n = n_ranges or tasks_for(df, rows.count(), RANGE_ROWS)
    ranged = stored(rows.repartitionByRange(n, *keys, *order).withColumn(_RANGE, F.spark_partition_id()))
    return ranged, ranged.repartition(n, _RANGE)


def _join_back(rows: DataFrame, carry: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Fresh names on the summary side: both sides derive from the same scan.
    renamed = {k: f"_carry_key_{i}" for i, k in enumerate([*keys, _RANGE])}
    right = sized_broadcast(stored(carry.select(*[F.col(c).alias(renamed.get(c, c)) for c in carry.columns])))
    on = [F.col(k).eqNullSafe(F.col(renamed[k])) for k in keys] + [F.col(_RANGE) == F.col(renamed[_RANGE])]
    return rows.join(right, on, "left").drop(*renamed.values())


def exclusive_running_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: str,
    out: str,
    n_ranges: int | None = None,
) -> DataFrame:
    """Add ``out``: the largest ``value`` over the earlier rows of the same
    ``keys`` in ``order`` (null when there is none).  Rows that tie in
    ``order`` are not earlier than each other; they always share a range."""
    ranged, in_tasks = _ranged(df, keys, order, n_ranges)
    local_w = Window.partitionBy(*keys, _RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ties = Window.partitionBy(*keys, _RANGE, *order)
    local = in_tasks.withColumn("_row_max", F.max(value).over(local_w))
    # The running maximum only grows, so the first of the tied rows has the smallest, or none.
    first_of_ties = F.when(F.count("_row_max").over(ties) == F.count(F.lit(1)).over(ties), F.min("_row_max").over(ties))
    local = local.withColumn("_local_max", first_of_ties).drop("_row_max")
    summary = ranged.groupBy(*keys, _RANGE).agg(F.max(value).alias("_range_max"))
    carry_w = Window.partitionBy(*keys).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.withColumn("_carry_max", F.max("_range_max").over(carry_w)).drop("_range_max")
    joined = _join_back(local, carry, keys)
    return joined.withColumn(out, F.greatest("_carry_max", "_local_max")).drop("_carry_max", "_local_max", _RANGE)


def sequence_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    out: str,
    n_ranges: int | None = None,
) -> DataFrame:
    """Add ``out``: the 1-based position of each row among the rows of the
    same ``keys`` in ``order`` (ties get distinct, consecutive numbers)."""
    ranged, in_tasks = _ranged(df, keys, order, n_ranges)
    local_w = Window.partitionBy(*keys, _RANGE).orderBy(*order)
    local = in_tasks.withColumn("_local_no", F.row_number().over(local_w))
    summary = ranged.groupBy(*keys, _RANGE).agg(F.count(F.lit(1)).alias("_range_rows"))
    carry_w = Window.partitionBy(*keys).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.withColumn("_carry_rows", F.sum("_range_rows").over(carry_w)).drop("_range_rows")
    joined = _join_back(local, carry, keys)
    number = F.coalesce(F.col("_carry_rows"), F.lit(0)) + F.col("_local_no")
    return joined.withColumn(out, number.cast("bigint")).drop("_carry_rows", "_local_no", _RANGE)


def _carried(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], local: Column, summary: Column, carry: Column,
    combined: Column, out: str, n_ranges: int | None, sorts: bool = False,
) -> DataFrame:
    """Two-level scan over strictly earlier rows.  ``local`` runs over the rows of
    a range, ``summary`` condenses a range to ``_part``, ``carry`` runs over the
    parts of earlier ranges, and ``combined`` joins ``_carry`` and ``_local``.
    ``sorts`` says that Spark sorts rows for the summary, which tasks of bounded size then do."""
    ranged, in_tasks = _ranged(df, keys, order, n_ranges)
    in_range = Window.partitionBy(*keys, _RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranges = Window.partitionBy(*keys).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    parts = (in_tasks if sorts else ranged).groupBy(*keys, _RANGE).agg(summary.alias("_part"))
    carried = parts.withColumn("_carry", carry.over(ranges)).drop("_part")
    joined = _join_back(in_tasks.withColumn("_local", local.over(in_range)), carried, keys)
    return joined.withColumn(out, combined).drop("_carry", "_local", _RANGE)


def carried_value(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str, n_ranges: int | None = None
) -> DataFrame:
    """Add ``out``: the ``value`` of the last earlier row of the same ``keys``
    that has one, null when there is none.  ``order`` must tell all rows apart."""
    filled = F.when(F.col(value).isNotNull(), F.struct(*order))
    last = lambda column: F.last(column, ignorenulls=True)
    return _carried(df, keys, order, last(value), F.max_by(value, filled), last("_part"),
                    F.coalesce("_local", "_carry"), out, n_ranges, sorts=True)


def running_count(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], condition: Column, out: str, n_ranges: int | None = None
) -> DataFrame:
    """Add ``out``: how many earlier rows of the same ``keys`` meet
    ``condition``.  ``order`` must tell all rows apart."""
    met = F.count_if(condition)
    zero = F.lit(0).cast("bigint")
    total = F.coalesce(F.col("_carry"), zero) + F.coalesce(F.col("_local"), zero)
    return _carried(df, keys, order, met, met, F.sum("_part"), total, out, n_ranges)


def running_sum(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str, n_ranges: int | None = None
) -> DataFrame:
    """Add ``out``: the sum of ``value``, a whole number, over the earlier rows of
    the same ``keys``, 0 when there is none.  ``order`` must tell all rows apart."""
    zero = F.lit(0).cast("bigint")
    total = F.coalesce(F.col("_carry"), zero) + F.coalesce(F.col("_local"), zero)
    return _carried(df, keys, order, F.sum(value), F.sum(value), F.sum("_part"), total, out, n_ranges)
