"""Reports over readings and file versions, worked by hand."""

from __future__ import annotations

import datetime

import pytest
from pyspark.errors import PySparkException

from fumewatch.plans import file_versions, readings

LINES = "source string, modified_at timestamp, line_no long, line string"
HOUR = 3_600_000


def _at(minute):
    return datetime.datetime(2026, 1, 1) + datetime.timedelta(minutes=minute)


@pytest.fixture(scope="module")
def registry(spark):
    return spark.createDataFrame([("A", "/a/"), ("B", "/b"), ("B", "/b")], "station string, feed_dir string")


def _file(name, minute, texts):
    return [(name, _at(minute), i, text) for i, text in enumerate(texts, 1)]


def _rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


@pytest.mark.parametrize("n_ranges", [1, 3, 7])
def test_episodes_do_not_depend_on_the_ranges(spark, registry, n_ranges):
    values = [60, 70, 50, 51, 90, 90, 10, 55]
    late = _file("/a/late", 9, ["99,1", "40,5", "bad,6"])  # takes its place between the first two
    lines = spark.createDataFrame(_file("/a/x", 0, [f"{co},{t}" for t, co in enumerate(values)]) + late + _file("/b/y", 0, ["80,-5"]), LINES)
    got = _rows(readings.high_co_episodes(lines, registry, n_ranges=n_ranges), "station", "start_t")
    assert got == [("A", "/a/x", 1, 0, 1, 3, 99), ("A", "/a/x", 4, 3, 5, 3, 90), ("A", "/a/x", 8, 7, 7, 1, 55), ("B", "/b/y", 1, -5, -5, 1, 80)]


def test_one_endless_episode_spans_all_ranges(spark, registry):
    lines = spark.range(2000).selectExpr("'/a/x' source", "timestamp'2026-01-01' modified_at", "id + 1 line_no", "concat('77,', id) line")
    assert _rows(readings.high_co_episodes(lines, registry, n_ranges=5), "station") == [("A", "/a/x", 1, 0, 1999, 2000, 77)]


def test_alerts_at_most_once_an_hour(spark, registry):
    # One endless chain of alerts, a pause, two readings of one time, and the ends of 64-bit time.
    times = [*range(-HOUR * 3, HOUR * 40, 700_000), HOUR * 50 + 5, HOUR * 50 + 5, HOUR * 51 + 4, HOUR * 51 + 5, HOUR * 53 + 3, 2**63 - 1, -(2**63)]
    lines = spark.createDataFrame(_file("/a/x", 0, [f"{60 + i},{t}" for i, t in enumerate(times)] + ["50,0", "9,x"]) + _file("/b/y", 0, ["80,7"]), LINES)
    expected, free = [], None
    for t, i in sorted((t, i) for i, t in enumerate(times)):
        if free is None or t >= free:
            expected.append(["A", "/a/x", i + 1, t, f"Station alert - CO: {60 + i}, Name: A", 0])
            free = t + HOUR
        else:
            expected[-1][-1] += 1
    got = _rows(readings.throttled_alerts(lines, registry), "station", "t")
    assert got == [tuple(row) for row in expected] + [("B", "/b/y", 1, 7, "Station alert - CO: 80, Name: B", 0)]


def test_peak_needs_six_of_eight_hours(spark, registry):
    def hours(name, present):
        return _file(name, 0, [f"{h * HOUR + 5},{co}" for h, co in present])

    six = [(0, 10), (1, 20), (2, 30), (3, 40), (4, 50), (5, 60)]
    lines = spark.createDataFrame(hours("/a/x", six) + hours("/b/y", six[:5]), LINES)
    # At hour 7 all six still count; at hour 8 only five do.
    assert _rows(readings.daily_peak_8h_mean(lines, registry), "station") == [("A", 0, 35.0)]
    # Before 1970, hours and days are rounded down: these end on day -1, with hours 22 and 23 empty.
    early = spark.createDataFrame(hours("/a/x", [(-8 + h, co) for h, co in six]), LINES)
    assert _rows(readings.daily_peak_8h_mean(early, registry), "station") == [("A", -1, 35.0)]


def test_alert_changes_of_grown_cut_and_corrected_versions(spark, registry):
    versions = [
        ("/a/x", 0, ["1,10", "2,500"]),
        ("/a/x", 5, ["1,10", "2,20", "3,30"]),  # corrected and grown
        ("/a/x", 9, ["1,11"]),  # altered, and cut back
        ("/a/x", 3, ["bad,7"]),  # landed late, between the first two; alerts with id 0
        ("/c/z", 0, ["short"]),  # read by no station
    ]
    lines = spark.createDataFrame([row for v in versions for row in _file(*v)], LINES)
    got = _rows(file_versions.alert_changes(lines, registry), "modified_at", "line_no")
    assert got == [
        ("A", "/a/x", _at(0), 1, None, 10),
        ("A", "/a/x", _at(3), 1, 10, 0),
        ("A", "/a/x", _at(5), 1, 0, 10), ("A", "/a/x", _at(5), 2, None, 20), ("A", "/a/x", _at(5), 3, None, 30),
        ("A", "/a/x", _at(9), 1, 10, 11), ("A", "/a/x", _at(9), 2, 20, None), ("A", "/a/x", _at(9), 3, 30, None),
    ]
    with pytest.raises(PySparkException, match="too few fields"):
        file_versions.alert_changes(lines.union(spark.createDataFrame(_file("/b/y", 0, ["7,"]), LINES)), registry).collect()


def test_background_reading_as_of_a_time(spark, registry):
    level = spark.createDataFrame(_file("/b/y", 0, ["5,40", "9,70", "9,71"]) + _file("/a/q", 0, ["6,1"]), LINES)
    lines = spark.createDataFrame(_file("/a/x", 0, ["30,4", "30,5", "90,9", "10,99"]), LINES)
    got = _rows(readings.local_excess(lines, level, registry, "B").drop("source", "line_no"), "t")
    assert got == [("A", 4, 30, None, None, None), ("A", 5, 30, 5, 40, -10), ("A", 9, 90, 9, 71, 19), ("A", 99, 10, 9, 71, -61)]


def test_rises_within_an_hour(spark, registry):
    steps = [(0, 50), (10, 80), (HOUR, 121), (HOUR + 1, 130), (HOUR + 2, 54), (2 * HOUR + 3, 200)]
    lines = spark.createDataFrame(_file("/a/x", 0, [f"{t},{co}" for t, co in steps]), LINES)
    assert _rows(readings.rapid_rises(lines, registry), "t") == [("A", "/a/x", 3, HOUR, 121, 0, 50)]


def test_same_lines_in_another_order_are_no_repeat(spark, registry):
    files = [("/a/x", 0, ["1,2", "3,4"]), ("/a/y", 1, ["3,4", "1,2"]), ("/a/z", 2, ["1,2", "3,4"]), ("/b/x", 3, ["1,2", "3,4"]), ("/a/w", 2, ["1,2", "3,4 "])]
    lines = spark.createDataFrame([row for f in files for row in _file(*f)], LINES)
    assert _rows(file_versions.repeated_uploads(lines, registry), "source") == [("A", "/a/z", "/a/x", 2)]


def test_a_watcher_sees_the_newest_version_of_each_minute(spark, registry):
    second = datetime.timedelta(seconds=1)
    landed = [("/a/x", 0, _at(1), "7,1"), ("/a/x", 1, _at(1) + second, "7,2"), ("/a/x", 2, _at(2), "7,x"), ("/a/x", -5, _at(3), "7,4")]
    rows = [(source, _at(minute), at, 1, line) for source, minute, at, line in landed]
    lines = spark.createDataFrame(rows, "source string, modified_at timestamp, landed_at timestamp, line_no long, line string")
    got = _rows(file_versions.monitored_cycles(lines, registry).select("modified_at", "seen_at", "text"), "seen_at")
    assert got == [(_at(0), _at(1), "station name: A, carbon monoxide: 1.0"), (_at(2), _at(2), "station name: , carbon monoxide: 0.0")]
