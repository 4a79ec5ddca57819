"""Ordered scans against brute force, with a hot key and ties."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from fumewatch.operators import event_time, exclusive_running_max, ordered, sequence_number
from fumewatch.operators.ordered import running_sum


def _rows(seed: int, n: int = 3000):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 30)}"
        if rnd.random() < 0.02:
            key = None
        out.append((key, rnd.randint(0, 200), i, rnd.randint(-50, 1000)))
    return out


def _brute_max(rows):
    seen, out = {}, {}
    for key, pos, i, v in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1], r[2])):
        out[i] = seen.get(key)
        seen[key] = v if seen.get(key) is None else max(seen[key], v)
    return out


@pytest.mark.parametrize("n_ranges", [1, 3, 16])
def test_exclusive_running_max(spark, n_ranges):
    rows = _rows(n_ranges)
    df = spark.createDataFrame(rows, "k string, pos int, i int, v int")
    got = exclusive_running_max(df, ["k"], ["pos", "i"], "v", "prior", n_ranges=n_ranges)
    result = {r.i: r.prior for r in got.collect()}
    assert len(result) == len(rows)
    assert result == _brute_max(rows)


@pytest.mark.parametrize("n_ranges", [1, 5, 16])
def test_sequence_number(spark, n_ranges):
    rows = _rows(100 + n_ranges)
    df = spark.createDataFrame(rows, "k string, pos int, i int, v int")
    got = sequence_number(df, ["k"], ["pos", "i"], "n", n_ranges=n_ranges).collect()
    expected, counters = {}, {}
    for key, pos, i, v in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1], r[2])):
        counters[key] = counters.get(key, 0) + 1
        expected[i] = counters[key]
    assert {r.i: r.n for r in got} == expected


def test_tied_rows_are_not_earlier_than_each_other(spark):
    rows = [("a", 1, 5), ("a", 2, 9), ("a", 2, 3), ("a", 3, 4), ("b", 1, 7), ("b", 1, 8)]
    for n in (1, 4):
        df = spark.createDataFrame(rows, "k string, seq long, t long").repartition(n)
        got = exclusive_running_max(df, ["k"], ["seq"], "t", "prior", n_ranges=n)
        assert {tuple(r) for r in got.select("k", "seq", "t", "prior").collect()} == {
            ("a", 1, 5, None), ("a", 2, 9, 5), ("a", 2, 3, 5), ("a", 3, 4, 9), ("b", 1, 7, None), ("b", 1, 8, None)}


@pytest.mark.parametrize("n_ranges", [1, 5, 16])
@pytest.mark.parametrize("keys", [[], ["k"]])
def test_running_sum(spark, n_ranges, keys):
    rows = _rows(200 + n_ranges)
    df = spark.createDataFrame(rows, "k string, pos int, i int, v int")
    expected, sums = {}, {}
    for key, _, i, v in sorted(rows, key=lambda r: (r[1], r[2])):
        group = key if keys else ""
        expected[i] = sums.get(group, 0)
        sums[group] = expected[i] + v
    assert {r.i: r.before for r in running_sum(df, keys, ["pos", "i"], "v", "before", n_ranges=n_ranges).collect()} == expected


def _most_rows_in_a_task(df):
    return max(df.groupBy(F.spark_partition_id()).count().toPandas()["count"])


def test_tasks_hold_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(ordered, "RANGE_ROWS", 500)
    rows = spark.range(40_000).select(F.lit("hot").alias("k"), "id", (F.col("id") % 7).alias("v"))
    for scan in (ordered.running_sum, ordered.carried_value):
        assert _most_rows_in_a_task(scan(rows, ["k"], ["id"], "v", "out")) < 5_000


def test_gate_tasks_grow_in_number_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(event_time, "TASK_ROWS", 500)
    files = spark.range(400).select(F.concat(F.lit("/a/"), "id").alias("source"), F.timestamp_seconds("id").alias("modified_at"))
    lines = files.crossJoin(spark.range(100).select(F.col("id").alias("line_no"), F.col("id").alias("t")))
    gated = event_time.gate_station_files(lines, files.withColumn("station", F.lit("hot")))
    assert gated.count() == 40_000
    assert _most_rows_in_a_task(gated) < 5_000
