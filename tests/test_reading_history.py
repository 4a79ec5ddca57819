"""The stored reading history while files land, are rewritten and land late."""

from __future__ import annotations

import datetime

from fumewatch.operators.layouts import CO_T_INT
from fumewatch.streaming.history import history_writer, landed_readings, reading_history

LINES = "source string, modified_at timestamp, line_no long, line string"


def test_history_follows_the_latest_versions(spark, tmp_path):
    registry = spark.createDataFrame([("A", "/a"), ("A", "/a/")], "station string, feed_dir string")
    write = history_writer(str(tmp_path))

    def land(batch, *files):
        rows = [(name, datetime.datetime(2026, 1, day), i, text) for name, day, texts in files for i, text in enumerate(texts, 1)]
        write(landed_readings(spark.createDataFrame(rows, LINES), registry, CO_T_INT), batch)
        return sorted(tuple(row) for row in reading_history(spark, str(tmp_path)).collect())

    assert land(0, ("/a/x", 3, ["10,1", "20,2", "bad,3"]), ("/a/_y", 9, ["99,1"])) == [("A", 1, 10, 1), ("A", 2, 20, 1)]
    assert land(1, ("/a/y", 2, ["11,1", "11,1", "30,4"])) == [("A", 1, 10, 3), ("A", 2, 20, 1), ("A", 4, 30, 1)]
    # The new version corrects one reading and no longer holds the other.
    rewritten = [("A", 1, 12, 3), ("A", 4, 30, 1)]
    assert land(2, ("/a/x", 5, ["12,1"])) == rewritten
    assert land(2, ("/a/x", 5, ["12,1"])) == rewritten  # the batch runs again
    assert land(3, ("/a/x", 4, ["77,1", "77,7"])) == rewritten  # an older version lands late
    assert land(4, ("/a/y", 6, ["5"])) == [("A", 1, 12, 1)]  # nothing good is left of the file
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine").orderBy("batch").select("source", "line", "error").collect()
    assert [tuple(row) for row in quarantine] == [("/a/x", "bad,3", "bad_number"), ("/a/y", "5", "short_line")]
