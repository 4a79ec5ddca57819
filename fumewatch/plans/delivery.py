"""Whole jobs: from landed lines to alerts in their outputs.

Each function runs one job of :mod:`fumewatch.plans.jobs` and writes what it
finds.  A job that fails, for example on a short line, leaves no finished output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from fumewatch.operators.layouts import Layout
from fumewatch.plans import jobs
from fumewatch.sources.sinks import write_alert_text, write_per_key
from fumewatch.streaming.jobs import ordered_batch_writer, start_writer
from fumewatch.streaming.versions import read_new_versions, record_versions, version_writer, watch_versions


def deliver_low_co_alerts(lines: DataFrame, registry: DataFrame, out: str, reports: str | None = None) -> None:
    """Event-time low-CO alerts as text, one a line.

    ``reports`` names a folder for what the job says about its input: the text of
    every dropped line in ``rejects``, and the lines read per station in ``counts``.
    """
    write_alert_text(jobs.low_co_event_time(lines, registry), out)
    if reports:
        write_alert_text(jobs.malformed_report(lines, registry), f"{reports}/rejects", column="report")
        jobs.station_line_counts(lines, registry).write.mode("overwrite").parquet(f"{reports}/counts")


def deliver_pollution_alerts(lines: DataFrame, registry: DataFrame, out: str) -> None:
    """Alerts of the bounded pollution job as text, one a line."""
    write_alert_text(jobs.batch_pollution_alerts(lines, registry), out)


def deliver_station_alerts(lines: DataFrame, registry: DataFrame, out: str) -> None:
    """High-CO alerts, each station's in its own folder ``station=<name>``, as text."""
    write_per_key(jobs.high_co_per_station(lines, registry).select("station", "alert"), out, fmt="text")


def monitor_directory(spark: SparkSession, root: str, registry: DataFrame, record: str, out: str,
                      source_of: Callable[[Column], Column] | None = None, rejects: str | None = None,
                      layout: Layout | None = None) -> int:
    """Write every reading below ``root`` that has not been written yet as text.

    New and rewritten files are read in full.  Call it as often as the monitor
    should look; ``record`` remembers what has been read.  Each cycle's text is in
    ``<out>/cycle=<n>``, in arrival order, and the report of its bad lines, where
    wanted, in ``<rejects>/cycle=<n>``.  Lines are ``<co>,<t>`` unless ``layout`` is given.
    """
    def write(lines: DataFrame, cycle: int) -> None:
        readings = jobs.monitor_readings(lines, registry, layout).orderBy("modified_at", "source", "line_no")
        write_alert_text(readings, f"{out}/cycle={cycle}", column="text")
        if rejects:
            write_alert_text(jobs.monitor_rejects(lines, registry, layout), f"{rejects}/cycle={cycle}", column="report")

    return read_new_versions(spark, root, record, write, source_of=source_of)


def alert_directory(spark: SparkSession, root: str, alerts: Callable[[DataFrame], DataFrame], state: str, out: str,
                    source_of: Callable[[Column], Column] | None = None) -> None:
    """Write the alerts of every file version below ``root`` that has none yet.

    ``alerts`` turns landed lines into alerts, for example
    ``lambda lines: directory_alert_stream(lines, registry)`` or ``low_pollution_stream``.
    A file rewritten in place alerts again in full, once per version.  Call it as
    often as the job should look; it resumes from the folder ``state``.  Alerts are in
    ``<out>/batch=<n>``, in arrival order.
    """
    record_versions(spark, root, f"{state}/record", source_of=source_of)
    write = version_writer(f"{state}/record", alerts, ordered_batch_writer(out))
    start_writer(watch_versions(spark, f"{state}/record"), write, f"{state}/checkpoint").awaitTermination()
