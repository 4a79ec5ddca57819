"""Rescan cycles: the mark that one hands to the next, and what is never read."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from fumewatch.plans import jobs
from fumewatch.sources.tables import floor_div, read_registry, read_table


def _at(day, hour=0):
    return datetime.datetime(2026, 1, 1) + datetime.timedelta(days=day - 1, hours=hour)


def test_floor_div_is_exact(spark):
    values = [3_599_999, 3_600_000, -1, -3_600_000, 2**63 - 1, -(2**63)]
    rows = spark.createDataFrame([(v,) for v in values], "x long").select("x", floor_div(F.col("x"), 3_600_000).alias("q")).collect()
    assert [r.q for r in rows] == [v // 3_600_000 for v in values]


def test_weekly_rescans_by_hand(spark):
    registry = spark.createDataFrame([("A", "/live/a/"), ("B", "/live/b")], "station string, feed_dir string")
    # 2026-01-05 and 2026-01-12 are Mondays.
    rows = [
        ("/live/a/x", _at(2), _at(2), 1, "replaced before the first cycle"),
        ("/live/a/x", _at(3), _at(5), 1, "lands just in time"),
        ("/live/a/x", _at(8), _at(8), 1, "grown"), ("/live/a/x", _at(8), _at(8), 2, "grown"),
        ("/live/b/y", _at(3), _at(9), 1, "lands at the mark"),
        ("/live/b/z", _at(4), _at(9), 1, "lands above the mark"),
        ("/live/c/w", _at(4), _at(4), 1, "read by no station"),
        ("/live/a/_t", _at(4), _at(4), 1, "hidden"),
    ]
    lines = spark.createDataFrame(rows, "source string, modified_at timestamp, landed_at timestamp, line_no long, line string")
    found = jobs.weekly_rescans(lines, registry).orderBy("cycle", "station", "line_no").collect()
    got = [(r.cycle, r.mark, r.station, r.line_no, r.line) for r in found]
    assert got == [(_at(5), None, "A", 1, "lands just in time"), (_at(12), _at(3), "A", 1, "grown"),
                   (_at(12), _at(3), "A", 2, "grown"), (_at(12), _at(3), "B", 1, "lands above the mark")]
    assert jobs.run_weekly_rescans(lines, registry)[1] == _at(8)
    assert jobs.run_weekly_rescans(lines.limit(0), registry)[1] is None


def test_weekly_rescans_equal_a_chain_of_cycles(spark, small_tables):
    """Each cycle run by itself, from the mark that the one before returned."""
    lines, registry = read_table(spark, small_tables, "live_lines").cache(), read_registry(spark, small_tables)
    got = jobs.weekly_rescans(lines, registry).groupBy("cycle", "mark").agg(F.count("*"), F.sum(F.xxhash64("station", "source", "modified_at", "line_no").cast("decimal(38,0)")))
    got = sorted((tuple(r) for r in got.collect()), key=lambda r: r[0])
    mark, cycle, chained = None, _at(5), []
    end = lines.agg(F.max("landed_at")).first()[0]
    while cycle < end + datetime.timedelta(days=7):
        visible = lines.where(F.col("landed_at") <= F.lit(cycle))
        visible = visible.join(visible.groupBy("source").agg(F.max("modified_at").alias("modified_at")), ["source", "modified_at"], "left_semi")
        changed, after = jobs.rescan(visible, registry, mark or datetime.datetime(1970, 1, 1))
        n, digest = changed.agg(F.count("*"), F.sum(F.xxhash64("station", "source", "modified_at", "line_no").cast("decimal(38,0)"))).first()
        if n:
            chained.append((cycle, mark, n, digest))
            mark = after
        cycle += datetime.timedelta(days=7)
    assert len(chained) > 3 and got == chained
