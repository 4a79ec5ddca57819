"""Runnable queries over a folder of stored tables.

Each function takes a Spark session and the folder that holds the tables
(``<folder>/<table>.parquet``) and returns the result DataFrame, unexecuted.
The landing layout the station queries assume:

* ``co_lines``        ``<co>,<t>`` files under ``/landing/co-t/<feed>/``
* ``interval_lines``  ``<t>,<co>`` files under ``/landing/t-co/<feed>/``
* ``decimal_lines``   ``<t>,<co>`` decimal files anywhere below ``/landing/t-co-dec/``
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fumewatch.operators.layouts import CO_T_INT, CO_T_LONG, SECOND_FIELD_INT, T_CO_DECIMAL, T_CO_INT
from fumewatch.plans import file_versions, jobs, readings
from fumewatch.plans.alerts import low_co_text
from fumewatch.sources import listing
from fumewatch.sources.tables import events_as_readings, read_lines, read_listing, read_registry, read_table

CO_T_ROOT = "/landing/co-t/"
T_CO_ROOT = "/landing/t-co/"
DECIMAL_ROOT = "/landing/t-co-dec/"
# The station whose readings stand for the general level of carbon monoxide.
BACKGROUND_STATION = "OST-000003"
STATION_ROOTS = [CO_T_ROOT, T_CO_ROOT]

# The default high-water mark of a changed-file rescan.
RESCAN_HIGH_WATER_MARK = datetime.datetime(2026, 2, 15, tzinfo=datetime.timezone.utc)


def _co(spark: SparkSession, d: str) -> tuple[DataFrame, DataFrame]:
    return read_lines(spark, d, "co_lines"), read_registry(spark, d)


def _interval(spark: SparkSession, d: str) -> tuple[DataFrame, DataFrame]:
    return read_lines(spark, d, "interval_lines"), read_registry(spark, d)


# -- parsing every row of a line table --------------------------------------

def parse_co_time_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """co_lines as ``<co>,<t>``, both 64-bit, co held as a double."""
    return jobs.parse_all(read_lines(spark, tables_dir, "co_lines"), CO_T_LONG)


def parse_co_time_cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """co_lines as the event-time job reads them: ``//s`` removed first."""
    return jobs.parse_all(read_lines(spark, tables_dir, "co_lines"), CO_T_LONG, removes="//s")


def parse_co_time_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """co_lines with co read first as a 32-bit integer, then t."""
    return jobs.parse_all(read_lines(spark, tables_dir, "co_lines"), CO_T_INT)


def parse_second_field_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """interval_lines by field 1 only, a 32-bit integer CO reading."""
    return jobs.parse_all(read_lines(spark, tables_dir, "interval_lines"), SECOND_FIELD_INT)


def parse_time_co_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """interval_lines as ``<t>,<co>``, co read first as a 32-bit integer."""
    return jobs.parse_all(read_lines(spark, tables_dir, "interval_lines"), T_CO_INT)


def parse_time_co_decimal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """decimal_lines as ``<t>,<co>``, co read first as a decimal."""
    return jobs.parse_all(read_lines(spark, tables_dir, "decimal_lines"), T_CO_DECIMAL)


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """co_lines with every literal ``//s`` removed, as ``cleaned``."""
    lines = read_lines(spark, tables_dir, "co_lines")
    return lines.select("source", "modified_at", "line_no", F.replace("line", F.lit("//s"), F.lit("")).alias("cleaned"))


# -- event-time low-CO job over co_lines -----------------------------------

def low_co_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.low_co_event_time(*_co(spark, tables_dir))


def low_co_all_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.low_co_all_arrivals(*_co(spark, tables_dir))


def low_co_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.low_co_matches(*_co(spark, tables_dir))


def good_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.good_readings(*_co(spark, tables_dir))


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.late_readings(*_co(spark, tables_dir))


def malformed_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.malformed_report(*_co(spark, tables_dir))


def station_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.station_line_counts(*_co(spark, tables_dir), root=CO_T_ROOT)


def station_feed_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.station_feed_health(*_co(spark, tables_dir))


def feed_watermarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.station_watermarks(*_co(spark, tables_dir))


def late_file_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.late_file_arrivals(*_co(spark, tables_dir))


def station_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.tag_station_lines(*_co(spark, tables_dir), latest_only=True)


def rescan_changed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One batch cycle of the changed-file watcher from the default mark."""
    return jobs.changed_station_lines(*_co(spark, tables_dir), RESCAN_HIGH_WATER_MARK)


def rescan_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly rescans of files that are rewritten as they grow."""
    return jobs.weekly_rescans(read_table(spark, tables_dir, "live_lines"), read_registry(spark, tables_dir))


# -- per-station high-CO job over co_lines ---------------------------------

def high_co_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.high_co_per_station(*_co(spark, tables_dir))


# -- reading monitor over co_lines ----------------------------------------

def reading_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.monitor_readings(*_co(spark, tables_dir))


def reading_monitor_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.monitor_rejects(*_co(spark, tables_dir))


# -- readings of each station in order of time ------------------------------

def high_co_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of co_lines readings above 50, one row per run."""
    return readings.high_co_episodes(*_co(spark, tables_dir))


def throttled_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """co_lines readings above 50, at most one an hour for each station."""
    return readings.throttled_alerts(*_co(spark, tables_dir))


def daily_peak_8h_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The highest 8-hour mean of each station and day in interval_lines."""
    return readings.daily_peak_8h_mean(*_interval(spark, tables_dir))


def rapid_rises(spark: SparkSession, tables_dir: str) -> DataFrame:
    """interval_lines readings that rose from below 55 to above 120 within an hour."""
    return readings.rapid_rises(*_interval(spark, tables_dir))


def local_excess(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every co_lines reading against the latest one of the background station."""
    co, registry = _co(spark, tables_dir)
    return readings.local_excess(co, read_lines(spark, tables_dir, "interval_lines"), registry, BACKGROUND_STATION)


def unusual_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings above the 99th percentile of their station's last seven days."""
    interval, registry = _interval(spark, tables_dir)
    return readings.unusual_readings(interval, read_lines(spark, tables_dir, "live_lines"), registry)


def station_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silences of a day or more, over all line tables of the stations."""
    tables = (read_lines(spark, tables_dir, name) for name in ("co_lines", "interval_lines", "live_lines"))
    return readings.station_outages(*tables, read_registry(spark, tables_dir))


# -- versions of files ------------------------------------------------------

def alert_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts added, withdrawn or altered by each version of the growing files."""
    return file_versions.alert_changes(read_lines(spark, tables_dir, "live_lines"), read_registry(spark, tables_dir))


def repeated_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that a station received again under another name."""
    co, registry = _co(spark, tables_dir)
    return file_versions.repeated_uploads(co.unionByName(read_lines(spark, tables_dir, "interval_lines")), registry)


def reading_monitor_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of the growing files as a watcher renders them who looks once a minute."""
    return file_versions.monitored_cycles(read_table(spark, tables_dir, "live_lines"), read_registry(spark, tables_dir))


# -- interval_lines jobs ---------------------------------------------------

def batch_pollution_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.batch_pollution_alerts(*_interval(spark, tables_dir))


def interval_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.interval_rejects(*_interval(spark, tables_dir))


def sentinel_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.sentinel_readings(*_interval(spark, tables_dir))


def sentinel_false_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.sentinel_false_alerts(*_interval(spark, tables_dir))


def short_line_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.short_lines(*_interval(spark, tables_dir))


def interval_station_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.interval_station_summary(*_interval(spark, tables_dir))


def directory_alerts_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The watched-directory alerts computed over every stored version."""
    return jobs.directory_alerts(*_interval(spark, tables_dir))


def canonical_readings_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    co, registry = _co(spark, tables_dir)
    return jobs.canonical_readings_union(co, read_lines(spark, tables_dir, "interval_lines"), registry)


# -- decimal_lines jobs ----------------------------------------------------

def decimal_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.decimal_readings(read_lines(spark, tables_dir, "decimal_lines"), DECIMAL_ROOT)


def global_low_pollution_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The watched-tree alerts computed over every stored version."""
    return jobs.global_low_pollution(read_lines(spark, tables_dir, "decimal_lines"), DECIMAL_ROOT)


def global_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.global_matches(read_lines(spark, tables_dir, "decimal_lines"), DECIMAL_ROOT)


def alert_arrival_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.alert_arrival_order(read_lines(spark, tables_dir, "decimal_lines"), DECIMAL_ROOT)


# -- listing reports -------------------------------------------------------

def visible_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing.visible_feed_files(read_listing(spark, tables_dir), read_registry(spark, tables_dir))


def recursive_visible_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing.recursive_visible_files(read_listing(spark, tables_dir), DECIMAL_ROOT)


def skipped_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing.skipped_files(read_listing(spark, tables_dir), STATION_ROOTS)


def unregistered_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing.unregistered_feeds(read_listing(spark, tables_dir), read_registry(spark, tables_dir), STATION_ROOTS)


# -- a table of events as a feed -------------------------------------------

def events_as_readings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event as a canonical reading."""
    return events_as_readings(read_table(spark, tables_dir, "events"))


def events_low_co_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low-CO alerts (``co < 55``) over events used as readings."""
    readings = events_as_readings(read_table(spark, tables_dir, "events"))
    alerts = readings.where(F.col("co") < 55)
    return alerts.withColumn("alert", low_co_text(F.col("co"), F.col("station")))
