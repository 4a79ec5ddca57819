"""The sensor jobs over a generic ordered feed of lines.

A *feed* here is any DataFrame with a ``station`` column, a ``line`` column
and one or more columns that give arrival order (a sequence number, or a
source and line number).  Unlike :mod:`fumewatch.plans.jobs`, nothing is
known about files, so the event-time gate and line numbering use the
range-partitioned scans of :mod:`fumewatch.operators.ordered` directly on the
lines: still parallel when one station holds most of the feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fumewatch.operators.feeds import line_counts as count_lines
from fumewatch.operators.layouts import (
    default_malformed,
    drop_malformed,
    fail_on_short_line,
    parse_readings,
    rejects,
)
from fumewatch.operators.ordered import exclusive_running_max, sequence_number
from fumewatch.operators.patterns import match
from fumewatch.plans.alerts import (
    batch_pollution_preset,
    directory_alerts_preset,
    error_report_text,
    global_low_pollution_preset,
    high_co_per_station_preset,
    low_co_event_time_preset,
    low_co_text,
    low_pollution_text,
    pollution_alert_text,
    reading_monitor_preset,
    reading_text,
    station_alert_text,
    structured_alert_text,
)


def event_time_good(feed: DataFrame) -> DataFrame:
    """Good readings of the event-time job's layout (``<co>,<t>``, 64-bit)."""
    return drop_malformed(parse_readings(feed, low_co_event_time_preset().layout))


def gate(feed: DataFrame, order: Sequence[str]) -> DataFrame:
    """Good readings with ``prior_max_t`` and ``late`` per station."""
    good = event_time_good(feed)
    with_prior = exclusive_running_max(good, ["station"], list(order), "t", "prior_max_t")
    late = F.coalesce(F.col("t") < F.col("prior_max_t"), F.lit(False))
    return with_prior.withColumn("late", late)


def low_co_alerts(feed: DataFrame, order: Sequence[str], drop_late: bool) -> DataFrame:
    """Low-CO alerts (``co < 55``), optionally behind the event-time gate."""
    readings = gate(feed, order).where(~F.col("late")) if drop_late else event_time_good(feed)
    alerts = match(readings, low_co_event_time_preset().pattern)
    return alerts.withColumn("alert", low_co_text(F.col("co"), F.col("station")))


def late_readings(feed: DataFrame, order: Sequence[str]) -> DataFrame:
    """Good readings the gate drops as late, with the ``prior_max_t``."""
    return gate(feed, order).where(F.col("late"))


def malformed_report(feed: DataFrame, order: Sequence[str]) -> DataFrame:
    """Lines the event-time job drops, reported with their 1-based position
    in the station's arrival order."""
    numbered = sequence_number(feed, ["station"], list(order), "line_position")
    bad = rejects(parse_readings(numbered, low_co_event_time_preset().layout))
    return bad.withColumn("report", error_report_text(F.col("station"), F.col("line_position")))


def line_counts(feed: DataFrame) -> DataFrame:
    """Lines, good and malformed per station, for the event-time layout."""
    parsed = parse_readings(feed, low_co_event_time_preset().layout)
    return count_lines(parsed).select("station", "lines", "good", "malformed")


def reading_monitor(feed: DataFrame) -> DataFrame:
    """Every line rendered as text; bad lines as the placeholder."""
    preset = reading_monitor_preset()
    readings = default_malformed(parse_readings(feed, preset.layout), preset.sentinel)
    return readings.withColumn("text", reading_text(F.col("station"), F.col("co")))


def high_co_alerts(feed: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """``co > 50`` on a real station; short lines fail the job."""
    preset = high_co_per_station_preset()
    parsed = parse_readings(feed, preset.layout)
    parsed = fail_on_short_line(parsed, tuple(id_cols))
    alerts = match(default_malformed(parsed, preset.sentinel), preset.pattern)
    return alerts.withColumn("alert", station_alert_text(F.col("co"), F.col("station")))


def pollution_alerts(feed: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """``co < 100`` from field 1; bad numbers dropped, short lines fail."""
    preset = batch_pollution_preset()
    parsed = parse_readings(feed, preset.layout)
    parsed = fail_on_short_line(parsed, tuple(id_cols))
    alerts = match(drop_malformed(parsed), preset.pattern)
    return alerts.withColumn("alert", pollution_alert_text(F.col("station"), F.col("co")))


def structured_alerts(feed: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """``Alert{id=<co>}`` below 120; placeholders (station '') alert too."""
    preset = directory_alerts_preset()
    parsed = parse_readings(feed, preset.layout)
    parsed = fail_on_short_line(parsed, tuple(id_cols))
    alerts = match(default_malformed(parsed, preset.sentinel), preset.pattern)
    alert_id = F.col("co").cast("bigint")
    return alerts.withColumn("id", alert_id).withColumn("alert", structured_alert_text(alert_id))


def low_pollution_alerts(feed: DataFrame) -> DataFrame:
    """``Low pollution alert: <co>`` below 200, unkeyed; placeholders alert."""
    preset = global_low_pollution_preset()
    readings = default_malformed(parse_readings(feed, preset.layout), preset.sentinel)
    alerts = match(readings, preset.pattern)
    return alerts.withColumn("alert", low_pollution_text(F.col("co")))
