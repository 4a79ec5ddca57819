"""Jobs write their alerts; reports over hand-made landings."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from fumewatch.plans import delivery, jobs
from fumewatch.sources.sinks import write_per_key
from fumewatch.streaming.jobs import change_writer, current_totals, directory_alert_stream
from fumewatch.streaming.watch import strip_prefix


def _lines(spark, files):
    """Landed lines of (source, day, lines)."""
    rows = [(source, datetime.datetime(2026, 1, day), i, line) for source, day, lines in files for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "source string, modified_at timestamp, line_no long, line string")


@pytest.fixture(scope="module")
def registry(spark):
    return spark.createDataFrame([("A", "/co/a"), ("B", "/co/b/"), ("C", "/t/c")], "station string, feed_dir string")


@pytest.fixture(scope="module")
def co_lines(spark):
    return _lines(spark, [("/co/a/1", 1, ["99,1"]), ("/co/a/1", 2, ["54,3000", "x,1", "60,4000"]),
                          ("/co/a/2", 3, ["10,3999", "11,4000//s"]), ("/co/b/1", 1, ["70,5"])])


@pytest.fixture(scope="module")
def interval_lines(spark):
    return _lines(spark, [("/t/c/1", 1, ["1000,30"]), ("/t/c/1", 2, ["1000,99", "2000,100", "3000,119", "4000,x", "5000,120"])])


def _texts(spark, path):
    return sorted(r.value for r in spark.read.text(path).collect())


def test_alert_texts_are_written(spark, registry, co_lines, interval_lines, tmp_path):
    delivery.deliver_low_co_alerts(co_lines, registry, str(tmp_path / "low"))
    assert _texts(spark, str(tmp_path / "low")) == ["Low CO Alert: 11.000000, Station Name: A", "Low CO Alert: 54.000000, Station Name: A"]
    delivery.deliver_pollution_alerts(interval_lines, registry, str(tmp_path / "pollution"))
    assert _texts(spark, str(tmp_path / "pollution")) == ["Pollution Alert: C, carbon: 99"]


def test_each_station_has_its_own_output(spark, registry, co_lines, tmp_path):
    delivery.deliver_station_alerts(co_lines, registry, str(tmp_path / "high"))
    assert _texts(spark, str(tmp_path / "high" / "station=A")) == ["Station alert - CO: 54, Name: A", "Station alert - CO: 60, Name: A"]
    assert _texts(spark, str(tmp_path / "high" / "station=B")) == ["Station alert - CO: 70, Name: B"]


def test_a_short_line_leaves_no_finished_output(spark, registry, tmp_path):
    with pytest.raises(Exception, match="/t/c/1"):
        delivery.deliver_pollution_alerts(_lines(spark, [("/t/c/1", 1, ["1000,500", "1000"])]), registry, str(tmp_path / "out"))
    assert not (tmp_path / "out" / "_SUCCESS").exists()


def test_monitor_writes_rewritten_files_again(spark, registry, tmp_path):
    landing = tmp_path / "in"
    (landing / "co" / "a").mkdir(parents=True)
    run = lambda: delivery.monitor_directory(spark, str(landing), registry, str(tmp_path / "record"), str(tmp_path / "out"), strip_prefix(f"file:{landing}"))
    (landing / "co" / "a" / "1").write_text("54,1\nx,2\n10,3\n")
    assert run() == 1
    # Arrival order, without sorting here.
    assert [r.value for r in spark.read.text(str(tmp_path / "out" / "cycle=1")).collect()] == [
        "station name: A, carbon monoxide: 54.0", "station name: , carbon monoxide: 0.0", "station name: A, carbon monoxide: 10.0"]
    (landing / "co" / "a" / "new").write_text("55,1\n")
    (landing / "co" / "a" / "new").rename(landing / "co" / "a" / "1")
    assert run() == 2 and run() == 2
    assert _texts(spark, str(tmp_path / "out" / "cycle=2")) == ["station name: A, carbon monoxide: 55.0"]


def test_interval_summary_by_hand(spark, registry, interval_lines):
    (row,) = jobs.interval_station_summary(interval_lines, registry).collect()
    # The latest version has 5 lines; alerts below 120 count both versions and the placeholder.
    assert row.asDict() == {"station": "C", "lines": 5, "dropped": 1, "alerts_100": 1, "alerts_120": 5, "sentinel_alerts": 1}


def test_feed_health_by_hand(spark, registry, co_lines):
    rows = sorted(tuple(r) for r in jobs.station_feed_health(co_lines, registry).collect())
    # station, lines, good, malformed, late, alerts
    assert rows == [("A", 5, 4, 1, 1, 2), ("B", 1, 1, 0, 0, 0)]


def test_late_files_by_hand(spark, registry):
    lines = _lines(spark, [("/co/a/1", 1, ["1,500", "1,900"]), ("/co/a/2", 2, ["1,499", "1,2000"]), ("/co/a/3", 3, ["1,500"])])
    rows = [(r.source, r.first_t, r.prior_first_t) for r in jobs.late_file_arrivals(lines, registry).collect()]
    assert rows == [("/co/a/2", 499, 500)]


def test_arrival_numbers_by_hand(spark):
    lines = _lines(spark, [("/d/2", 1, ["1,5", "2,900", "x"]), ("/d/1", 2, ["1,7.5"]), ("/d/1", 1, ["1,6"])])
    rows = [(r.arrival, r.source, r.line_no, r.alert) for r in jobs.alert_arrival_order(lines).orderBy("arrival").collect()]
    assert rows == [(1, "/d/1", 1, "Low pollution alert: 6.0"), (2, "/d/2", 1, "Low pollution alert: 5.0"),
                    (3, "/d/2", 3, "Low pollution alert: 0.0"), (4, "/d/1", 1, "Low pollution alert: 7.5")]


def test_both_layouts_make_one_feed(spark, registry, co_lines, interval_lines):
    rows = jobs.canonical_readings_union(co_lines, interval_lines, registry).groupBy("station").count().collect()
    # The mark //s is removed by the event-time job only, so that line of A is malformed here.
    assert {r.station: r["count"] for r in rows} == {"A": 3, "B": 1, "C": 4}


def test_running_jobs_report_their_bad_lines(spark, registry, co_lines, tmp_path):
    delivery.deliver_low_co_alerts(co_lines, registry, str(tmp_path / "low"), reports=str(tmp_path / "reports"))
    assert _texts(spark, str(tmp_path / "reports" / "rejects")) == ["A - Error with line number: 2"]
    counts = spark.read.parquet(str(tmp_path / "reports" / "counts")).orderBy("station").collect()
    assert [tuple(r) for r in counts] == [("A", 5, 4, 0, 1), ("B", 1, 1, 0, 0), ("C", 0, 0, 0, 0)]
    (tmp_path / "in" / "co" / "a").mkdir(parents=True)
    (tmp_path / "in" / "co" / "a" / "1").write_text("54,1\nx,2\n10\n")
    paths = [str(tmp_path / name) for name in ("record", "out")]
    delivery.monitor_directory(spark, str(tmp_path / "in"), registry, *paths, strip_prefix(f"file:{tmp_path}/in"), rejects=str(tmp_path / "rejects"))
    assert _texts(spark, str(tmp_path / "rejects")) == ["A - Error with line number: 2", "A - Error with line number: 3"]


def test_rewritten_files_alert_once_per_version(spark, registry, tmp_path):
    folder, state, out = tmp_path / "in" / "t" / "c", str(tmp_path / "state"), str(tmp_path / "out")
    folder.mkdir(parents=True)

    def land(name, text, modified):
        (tmp_path / "new").write_text(text)
        os.utime(tmp_path / "new", (modified, modified))
        (tmp_path / "new").rename(folder / name)

    def run():
        alerts = lambda lines: directory_alert_stream(lines, registry)
        delivery.alert_directory(spark, str(tmp_path / "in"), alerts, state, out, strip_prefix(f"file:{tmp_path}/in"))
        rows = spark.read.parquet(out).select(F.unix_seconds("modified_at"), "source", "line_no", "id").collect()
        return sorted(tuple(r) for r in rows)

    land("1", "1,30\n2,500\n3,x\n", 1000)
    first = [(1000, "/t/c/1", 1, 30), (1000, "/t/c/1", 3, 0)]
    assert run() == first and run() == first
    land("1", "1,30\n2,50\n", 2000)
    land("2", "7,7\n", 500)  # lands late with an old date
    again = sorted([*first, (2000, "/t/c/1", 1, 30), (2000, "/t/c/1", 2, 50), (500, "/t/c/2", 1, 7)])
    assert run() == again and run() == again


def test_a_failed_batch_finds_the_lines_it_had(spark, tmp_path):
    """The file is rewritten between a failed batch and its repetition."""
    folder, state, out = tmp_path / "in", str(tmp_path / "state"), str(tmp_path / "out")
    folder.mkdir()
    (folder / "1").write_text("1,30\n")
    with pytest.raises(Exception, match="made to fail"):
        delivery.alert_directory(spark, str(folder), lambda lines: lines.select("*", F.raise_error(F.lit("made to fail")).alias("x")), state, out)
    (tmp_path / "new").write_text("1,31\n2,32\n")
    (tmp_path / "new").rename(folder / "1")
    delivery.alert_directory(spark, str(folder), lambda lines: lines, state, out)
    assert sorted(r.line for r in spark.read.parquet(out).collect()) == ["1,30", "1,31", "2,32"]


def test_files_follow_the_data_not_the_tasks(spark, tmp_path):
    rows = spark.range(0, 20_000, 1, 40).selectExpr("if(id % 3 = 0, 'hot', concat('s', id % 50)) station", "cast(id as string) alert")
    write_per_key(rows, str(tmp_path / "out"), fmt="text")
    files = list((tmp_path / "out").rglob("part-*"))
    assert len(files) == 51 and spark.read.text(str(tmp_path / "out")).count() == 20_000


def test_totals_are_complete_while_a_batch_is_written(spark, tmp_path):
    out, schema = str(tmp_path / "out"), "station string, lines long"
    write = change_writer(out, full_every=2)
    for batch, rows in enumerate([[("A", 1), ("B", 1)], [("A", 5)], [("C", 2)], [("B", 9)]]):
        write(spark.createDataFrame(rows, schema), batch)
    totals = lambda: sorted(tuple(r) for r in current_totals(spark, out, spark.createDataFrame([], schema).schema).collect())
    assert totals() == [("A", 5), ("B", 9), ("C", 2)]
    # Changes of a batch that is not published yet.
    spark.createDataFrame([("A", 6)], schema).write.parquet(f"{out}/changes/batch=4")
    assert totals() == [("A", 5), ("B", 9), ("C", 2)]
    write(spark.createDataFrame([("A", 7)], schema), 4)
    assert totals() == [("A", 7), ("B", 9), ("C", 2)]


def test_match_records_and_placeholders_by_hand(spark, registry, co_lines):
    records = jobs.low_co_matches(co_lines, registry).orderBy("line_no").collect()
    assert [(r.source, r.line_no, {step: [tuple(x) for x in found] for step, found in r.match.items()}) for r in records] == [
        ("/co/a/2", 2, {"first": [("A", 11.0, 4000)]}), ("/co/a/1", 1, {"first": [("A", 54.0, 3000)]})][::-1]
    lines = _lines(spark, [("/d/1", 1, ["5,7.5", "x,1", "9", "6,200"]), ("/d/_hidden", 1, ["1,1"]), ("/d/.h/2", 1, ["1,1"])])
    readings = jobs.decimal_readings(lines).orderBy("line_no").collect()
    assert [(r.line_no, r.co, r.t) for r in readings] == [(1, 7.5, 5), (2, 0.0, 0), (3, 0.0, 0), (4, 200.0, 6)]
    records = jobs.global_matches(lines).orderBy("line_no").collect()
    assert [tuple(r.match["uno"][0]) for r in records] == [(7.5, 5), (0.0, 0), (0.0, 0)]
