"""Station jobs on small hand-built landings, against brute force.

The landing below is made up for the test: two stations share a directory,
one registry row repeats and one ends in '/', a hidden upload, a nested
archive copy, a rewritten file, late and tied readings and malformed lines.
"""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from fumewatch.operators import event_time
from fumewatch.plans import jobs

UTC = datetime.timezone.utc


def ts(day: int, hour: int = 0) -> datetime.datetime:
    return datetime.datetime(2026, 1, day, hour, tzinfo=UTC)


REGISTRY = [
    ("AAA-1", "/landing/co-t/site-a", None),
    ("AAA-1", "/landing/co-t/site-a", None),
    ("BBB-2", "/landing/co-t/site-b/", None),
    ("BBB-2-B", "/landing/co-t/site-b", None),
    ("RET-9", "/landing/co-t/site-empty", None),
]

LINES = [
    # site-a, file 1: ascending, one tie, one malformed
    ("/landing/co-t/site-a/f1.csv", ts(1), 1, "10,1000"),
    ("/landing/co-t/site-a/f1.csv", ts(1), 2, "60,5000"),
    ("/landing/co-t/site-a/f1.csv", ts(1), 3, "20,5000"),
    ("/landing/co-t/site-a/f1.csv", ts(1), 4, "n/a,5100"),
    # site-a, file 2 lands later but holds earlier readings: late
    ("/landing/co-t/site-a/f2.csv", ts(2), 1, "30,2000"),
    ("/landing/co-t/site-a/f2.csv", ts(2), 2, "40,4999"),
    ("/landing/co-t/site-a/f2.csv", ts(2), 3, "4//s5,6000"),
    ("/landing/co-t/site-a/f2.csv", ts(2), 4, ""),
    # hidden and nested copies are never read by a station
    ("/landing/co-t/site-a/_tmp-f3.csv", ts(3), 1, "1,7000"),
    ("/landing/co-t/site-a/archive/f1.csv", ts(3), 1, "1,7000"),
    # site-b read by two stations; rewritten: the latest version counts
    ("/landing/co-t/site-b/g1.csv", ts(1), 1, "50,100"),
    ("/landing/co-t/site-b/g1.csv", ts(1), 2, "51,200"),
    ("/landing/co-t/site-b/g1.csv", ts(4), 1, "52,100"),
    ("/landing/co-t/site-b/g1.csv", ts(4), 2, "53,50"),
    ("/landing/co-t/site-b/g1.csv", ts(4), 3, "53,50"),
    # a directory nobody reads
    ("/landing/co-t/site-x/h.csv", ts(1), 1, "1,1"),
]


@pytest.fixture(scope="module")
def landing(spark):
    lines = spark.createDataFrame(LINES, "source string, modified_at timestamp, line_no long, line string")
    registry = spark.createDataFrame(REGISTRY, "station string, feed_dir string, registered_at timestamp")
    return lines, registry


def test_station_lines_resolve_directories(landing):
    got = sorted((r.station, r.source.rsplit("/", 1)[1], r.line_no)
                 for r in jobs.tag_station_lines(*landing, latest_only=True).collect())
    a = [("AAA-1", "f1.csv", i) for i in range(1, 5)] + [("AAA-1", "f2.csv", i) for i in range(1, 5)]
    b = [(s, "g1.csv", i) for s in ("BBB-2", "BBB-2-B") for i in range(1, 4)]
    assert got == sorted(a + b)


def test_event_time_gate_and_alerts(landing):
    late = sorted((r.station, r.t, r.prior_max_t) for r in jobs.late_readings(*landing).collect())
    # site-a: 2000 and 4999 arrive after 5000 (ties are not late); 45 at 6000 is kept.
    # site-b latest version: 100 then 50 and 50 again: both 50s are late, per station.
    assert late == sorted([("AAA-1", 2000, 5000), ("AAA-1", 4999, 5000)]
                          + [(s, 50, 100) for s in ("BBB-2", "BBB-2-B") for _ in range(2)])
    alerts = sorted((r.station, r.co, r.t) for r in jobs.low_co_event_time(*landing).collect())
    assert alerts == sorted([("AAA-1", 10.0, 1000), ("AAA-1", 20.0, 5000), ("AAA-1", 45.0, 6000),
                             ("BBB-2", 52.0, 100), ("BBB-2-B", 52.0, 100)])
    # Without the gate: every good reading below 55, for each reading station.
    assert jobs.low_co_all_arrivals(*landing).count() == 5 + 3 * 2


def test_counts_and_rejects(landing):
    counts = {r.station: (r.lines, r.good, r.short_line, r.bad_number)
              for r in jobs.station_line_counts(*landing, root="/landing/co-t/").collect()}
    assert counts == {"AAA-1": (8, 6, 1, 1), "BBB-2": (3, 3, 0, 0), "BBB-2-B": (3, 3, 0, 0), "RET-9": (0, 0, 0, 0)}
    reports = sorted(r.report for r in jobs.malformed_report(*landing).collect())
    assert reports == ["AAA-1 - Error with line number: 4", "AAA-1 - Error with line number: 4"]


def test_watermarks(landing):
    got = {r.station: (r.max_t, r.watermark, r.merged_watermark) for r in jobs.station_watermarks(*landing).collect()}
    assert got == {"AAA-1": (6000, 5999, 99), "BBB-2": (100, 99, 99), "BBB-2-B": (100, 99, 99)}


def test_reading_monitor_reads_every_version(landing):
    rows = jobs.monitor_readings(*landing).collect()
    b = [r for r in rows if r.feed_station == "BBB-2"]
    assert len(b) == 5
    texts = sorted(r.text for r in rows if r.feed_station == "AAA-1")
    assert "station name: , carbon monoxide: 0.0" in texts
    assert "station name: AAA-1, carbon monoxide: 60.0" in texts


def test_high_co_fails_on_lone_number(spark, landing):
    lines, registry = landing
    # A made-up truncated line: a lone number with no time field.
    extra = spark.createDataFrame([("/landing/co-t/site-a/f9.csv", ts(5), 1, "42")],
                                  "source string, modified_at timestamp, line_no long, line string")
    # 60 at site-a, and 52, 53, 53 for each of the two site-b stations.
    assert jobs.high_co_per_station(lines, registry).count() == 1 + 3 * 2
    with pytest.raises(Exception, match="f9.csv"):
        jobs.high_co_per_station(lines.unionByName(extra), registry).collect()
    # The same line in a hidden upload is never read, so nothing fails.
    hidden = extra.withColumn("source", F.lit("/landing/co-t/site-a/_tmp-f9.csv"))
    assert jobs.high_co_per_station(lines.unionByName(hidden), registry).count() == 1 + 3 * 2


def test_short_line_below_the_threshold_still_fails(spark, landing):
    lines, registry = landing
    # A made-up truncated line whose reading would not alert.
    extra = spark.createDataFrame([("/landing/co-t/site-a/f9.csv", ts(5), 1, "7")],
                                  "source string, modified_at timestamp, line_no long, line string")
    with pytest.raises(Exception, match="f9.csv"):
        jobs.high_co_per_station(lines.unionByName(extra), registry).select("station").collect()


def test_stateless_jobs_do_not_shuffle_lines(landing):
    plan = jobs.monitor_readings(*landing)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan
    assert "hashpartitioning(source" not in plan


@pytest.mark.parametrize("job, step", [("late_readings", -1), ("low_co_event_time", 0), ("low_co_matches", 0)])
def test_tasks_of_gated_jobs_are_bounded(spark, monkeypatch, job, step):
    monkeypatch.setattr(event_time, "TASK_ROWS", 500)
    lines = spark.range(40_000).select(
        F.format_string("/a/%d", F.expr("id div 100")).alias("source"), F.lit(ts(1)).alias("modified_at"), (F.col("id") % 100).alias("line_no"))
    lines = lines.withColumn("line", F.format_string("10,%d", 1000 + step * F.col("line_no")))
    if step < 0:  # at most the first reading of a file is not late
        expected = 39_600
    else:
        lines, expected = lines.withColumn("line", F.lit("10,1000")), 40_000
    found = getattr(jobs, job)(lines, spark.createDataFrame([("A", "/a")], "station string, feed_dir string"))
    sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) >= expected and max(sizes) < 5_000


@pytest.mark.parametrize("job", ["late_readings", "low_co_event_time", "low_co_matches"])
def test_gated_jobs_shuffle_to_no_more_tasks_than_spark_writes_without_buffers(spark, monkeypatch, job):
    monkeypatch.setattr(event_time, "TASK_ROWS", 100)
    lines = spark.range(40_000).select(
        F.format_string("/a/%d", F.expr("id div 50")).alias("source"), F.lit(ts(1)).alias("modified_at"), (F.col("id") % 50).alias("line_no"),
        F.lit("10,1000").alias("line"))
    found = getattr(jobs, job)(lines, spark.createDataFrame([("A", "/a")], "station string, feed_dir string"))
    assert found.rdd.getNumPartitions() == 200
