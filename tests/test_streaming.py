"""Watching a directory: numbered lines, hidden files, restart, batch equality."""

from __future__ import annotations

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from fumewatch.plans import jobs
from fumewatch.streaming import gate
from fumewatch.streaming import jobs as streams
from fumewatch.streaming.versions import read_new_versions
from fumewatch.streaming.watch import read_lines_once, strip_prefix, watch_lines


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_watch_lines_numbers_lines_and_skips_hidden(spark):
    root = tempfile.mkdtemp(prefix="run-")
    landing = os.path.join(root, "landing")
    _write(f"{landing}/t-co-dec/2026/01/01/a.csv", "1000,40.5\n2000,abc\n\n")
    _write(f"{landing}/t-co-dec/2026/01/01/_tmp-b.csv", "3000,1")
    _write(f"{landing}/t-co-dec/2026/01/01/.c.inprogress", "3000,1")
    _write(f"{landing}/t-co-dec/2026/01/01/e.csv", "")
    source_of = strip_prefix(f"file:{landing}")
    stream = watch_lines(spark, f"{landing}/t-co-dec", source_of=source_of)
    out, chk = os.path.join(root, "out"), os.path.join(root, "chk")
    streams.start_appending(stream, out, chk).awaitTermination()
    got = sorted((r.source, r.line_no, r.line) for r in spark.read.parquet(out).collect())
    assert got == [("/t-co-dec/2026/01/01/a.csv", 1, "1000,40.5"), ("/t-co-dec/2026/01/01/a.csv", 2, "2000,abc"),
                   ("/t-co-dec/2026/01/01/a.csv", 3, "")]
    # A second file lands; the restarted query reads only the new one.
    _write(f"{landing}/t-co-dec/2026/01/02/d.csv", "4000,10\n")
    streams.start_appending(watch_lines(spark, f"{landing}/t-co-dec", source_of=source_of), out, chk).awaitTermination()
    assert spark.read.parquet(out).count() == 4


def test_stream_alerts_equal_batch(spark):
    root = tempfile.mkdtemp(prefix="run-")
    landing = os.path.join(root, "landing")
    # Made-up station files, one bad number and one nested copy.
    _write(f"{landing}/t-co/site-1/a.csv", "1000,40\n2000,130\n3000,x\n")
    _write(f"{landing}/t-co/site-1/archive/a.csv", "1000,1\n")
    _write(f"{landing}/t-co/site-2/b.csv", "1000,119\n2000,120\n")
    registry = spark.createDataFrame([("S1", "/t-co/site-1"), ("S2", "/t-co/site-2/")], "station string, feed_dir string")
    source_of = strip_prefix(f"file:{landing}")
    out, chk = os.path.join(root, "out"), os.path.join(root, "chk")
    alerts = streams.directory_alert_stream(watch_lines(spark, f"{landing}/t-co", source_of=source_of), registry)
    streams.start_appending(alerts, out, chk).awaitTermination()
    streamed = sorted((r.feed_station, r.line_no, r.id, r.alert) for r in spark.read.parquet(out).collect())
    batch_lines = read_lines_once(spark, f"{landing}/t-co", source_of=source_of)
    batch = sorted((r.feed_station, r.line_no, r.id, r.alert)
                   for r in jobs.directory_alerts(batch_lines, registry).collect())
    assert streamed == batch == [("S1", 1, 40, "Alert{id=40}"), ("S1", 3, 0, "Alert{id=0}"),
                                 ("S2", 1, 119, "Alert{id=119}")]
    assert spark.read.parquet(out).where(F.col("source").contains("archive")).count() == 0


def test_watcher_reads_odd_directories_and_old_files(spark, tmp_path):
    out, chk = str(tmp_path / "out"), str(tmp_path / "chk")

    def land(folder, name, modified):
        (tmp_path / "in" / folder).mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / folder / name).write_text("1,2\n")
        os.utime(tmp_path / "in" / folder / name, (modified, modified))

    land("site 1", "a.csv", 1_700_000_000)
    land("site%2+b", "a.csv", 1_700_000_000)
    stream = watch_lines(spark, str(tmp_path / "in"), source_of=strip_prefix(f"file:{tmp_path}/in"))
    streams.start_appending(stream, out, chk).awaitTermination()
    land("site 1", "late.csv", 0)  # dated 1970, landed last
    streams.start_appending(stream, out, chk).awaitTermination()
    got = sorted(r.source for r in spark.read.parquet(out).collect())
    assert got == ["/site 1/a.csv", "/site 1/late.csv", "/site%2+b/a.csv"]


def test_rewritten_files_are_read_again_once(spark, tmp_path):
    landing, out, record = tmp_path / "in", str(tmp_path / "out"), str(tmp_path / "record")

    def land(name, text, modified):
        (landing / name).parent.mkdir(parents=True, exist_ok=True)
        (landing / name).write_text(text)
        os.utime(landing / name, (modified, modified))

    def cycle():
        return read_new_versions(spark, str(landing), record, streams.ordered_batch_writer(out),
                                 source_of=strip_prefix(f"file:{landing}"), files_per_cycle=1)

    def seen():
        rows = spark.read.parquet(out).select("source", F.unix_seconds("modified_at"), "line_no", "line").collect()
        return sorted(tuple(r) for r in rows)

    land("site 1/a[1].csv", "1,2\n\n3,4", 1_700_000_000)
    land("site 1/empty.csv", "", 1_700_000_000)
    land("site%2+b/b.csv", "5,6\n", 1_700_000_100)
    first = [("/site 1/a[1].csv", 1_700_000_000, 1, "1,2"), ("/site 1/a[1].csv", 1_700_000_000, 2, ""),
             ("/site 1/a[1].csv", 1_700_000_000, 3, "3,4"), ("/site%2+b/b.csv", 1_700_000_100, 1, "5,6")]
    assert cycle() == 2 and seen() == first
    assert cycle() == 2 and seen() == first
    land("site 1/a[1].csv", "7,8\n", 1_700_000_200)
    land("site 1/old.csv", "9,9\n", 0)  # dated 1970, landed last
    assert cycle() == 4
    assert seen() == sorted([*first, ("/site 1/a[1].csv", 1_700_000_200, 1, "7,8"), ("/site 1/old.csv", 0, 1, "9,9")])


def test_lines_are_numbered_across_blocks(spark, tmp_path):
    (tmp_path / "in").mkdir()
    expected = [f"{i},{'x' * (i % 40)}" for i in range(3000)]
    (tmp_path / "in" / "long.csv").write_text("\n".join(expected))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_lines_once(spark, str(tmp_path / "in")).orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [(r.line_no, r.line) for r in rows] == list(enumerate(expected, 1))


def _land_files(spark, folder, files):
    """Station files as (name, day, lines), landed as one batch."""
    rows = [(f"/co-t/a/{name}", datetime.datetime(2026, 1, day), i, line)
            for name, day, lines in files for i, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, "source string, modified_at timestamp, line_no long, line string").write.mode("append").parquet(folder)
    return spark.readStream.schema("source string, modified_at timestamp, line_no long, line string").parquet(folder)


def test_gate_stream_remembers_earlier_batches(spark, tmp_path):
    registry = spark.createDataFrame([("A", "/co-t/a")], "station string, feed_dir string")
    landed, out, state, chk = (str(tmp_path / n) for n in ("landed", "out", "state", "chk"))
    for files in ([("1.csv", 1, ["40,1000", "41,3000", "42,2000"])],
                  # 2999 is late, 3000 ties; 3500 is late only by the earlier line of its own file.
                  [("2.csv", 2, ["1,2999", "2,3000", "3,4000", "4,3500", "x,9999"]), ("3.csv", 3, ["5,3999", "6,4000"])]):
        stream = _land_files(spark, landed, files)
        streams.start_writer(stream, gate.late_gate_writer(registry, out, state), chk).awaitTermination()
    got = sorted((r.source[-5:], r.line_no, r.t, r.batch_late) for r in spark.read.parquet(out).collect())
    assert got == [("1.csv", 1, 1000, False), ("1.csv", 2, 3000, False), ("1.csv", 3, 2000, True), ("2.csv", 2, 3000, False),
                   ("2.csv", 3, 4000, False), ("2.csv", 4, 3500, True), ("3.csv", 2, 4000, False)]


def test_alert_rates_publish_closed_hours_once(spark, tmp_path):
    registry = spark.createDataFrame([("A", "/co-t/a")], "station string, feed_dir string")
    landed, out, state, chk = (str(tmp_path / n) for n in ("landed", "out", "state", "chk"))
    hour = 3_600_000
    published = []
    for files in ([("1.csv", 1, ["40,10", "60,20", f"10,{hour - 1}"])],
                  [("2.csv", 2, [f"10,{hour - 1}", f"70,{hour}", "1,5"])]):
        stream = _land_files(spark, landed, files)
        streams.start_writer(stream, gate.alert_rate_writer(registry, out, state), chk).awaitTermination()
        published.append(sorted(tuple(r)[:4] for r in spark.read.parquet(out).collect()))
    assert published == [[], [("A", 0, 4, 3)]]
    gate.publish_open_hours(spark, out, state)
    assert sorted(tuple(r)[:4] for r in spark.read.parquet(out).collect()) == [("A", 0, 4, 3), ("A", 1, 1, 0)]
