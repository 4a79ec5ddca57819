"""Each query with a SQL statement of its result agrees with DuckDB."""

from __future__ import annotations

import os

import pytest

from fumewatch.plans import queries as q
from fumewatch.plans.sql import ORACLE_SQL
from tests.helpers import duckdb_rows, rows_of

QUERIES = {
    "parse_co_time_long": q.parse_co_time_long,
    "parse_co_time_cleaned": q.parse_co_time_cleaned,
    "parse_co_time_int": q.parse_co_time_int,
    "parse_second_field_int": q.parse_second_field_int,
    "parse_time_co_int": q.parse_time_co_int,
    "clean_lines": q.clean_lines,
    "station_lines": q.station_lines,
    "rescan_changed_files": q.rescan_changed_files,
    "good_readings": q.good_readings,
    "low_co_all_arrivals": q.low_co_all_arrivals,
    "low_co_event_time": q.low_co_event_time,
    "late_readings": q.late_readings,
    "malformed_report": q.malformed_report,
    "station_feed_health": q.station_feed_health,
    "station_line_counts": q.station_line_counts,
    "feed_watermarks": q.feed_watermarks,
    "batch_pollution_alerts": q.batch_pollution_alerts,
    "interval_rejects": q.interval_rejects,
    "sentinel_readings": q.sentinel_readings,
    "directory_alerts": q.directory_alerts_batch,
    "sentinel_false_alerts": q.sentinel_false_alerts,
    "short_line_check": q.short_line_check,
    "visible_feed_files": q.visible_feed_files,
    "recursive_visible_files": q.recursive_visible_files,
    "skipped_files": q.skipped_files,
    "unregistered_feeds": q.unregistered_feeds,
    "events_as_readings": q.events_as_readings_query,
    "high_co_episodes": q.high_co_episodes,
    "throttled_alerts": q.throttled_alerts,
    "alert_changes": q.alert_changes,
    "daily_peak_8h_mean": q.daily_peak_8h_mean,
    "rapid_rises": q.rapid_rises,
    "local_excess": q.local_excess,
    "unusual_readings": q.unusual_readings,
    "station_outages": q.station_outages,
    "repeated_uploads": q.repeated_uploads,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, data_dir, scale, name):
    tables = os.path.join(data_dir, scale)
    df = QUERIES[name](spark, tables)
    expected = duckdb_rows(ORACLE_SQL[name], tables, df.columns)
    got = rows_of(df, df.columns)
    assert len(got) == len(expected)
    assert got == expected
