"""Line tables and other stored inputs.

The landing log is kept as tables of lines, one row per line of a landed file
version: ``source`` (full file path), ``modified_at`` (modification time of
the version), ``line_no`` (1-based) and ``line`` (text without terminator).
Three such tables hold the three line layouts; ``landed_files`` lists every
file version seen in the landing roots and ``station_feeds`` says which
station reads which feed directory.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

LINE_COLUMNS = ("source", "modified_at", "line_no", "line")


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table of a tables folder (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A line table (``co_lines``, ``interval_lines``, ``decimal_lines``)."""
    return spread_scan(read_table(spark, tables_dir, name).select(*LINE_COLUMNS))


def spread_scan(df: DataFrame) -> DataFrame:
    """Spread a scan that splits into fewer tasks than the cluster has cores.

    Parsing is the heavy per-row work and runs before any shuffle, so a table
    stored as one unsplittable file would be parsed by one task.  Such a scan
    is redistributed round-robin; a scan that already splits is left alone.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def read_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "station_feeds")


def read_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_files")


def events_as_readings(events: DataFrame) -> DataFrame:
    """Use a table of events as a feed of canonical readings.

    One reading per event, repeats kept: the station is the user id as
    decimal text, the CO value is ``value`` and ``t`` is the event time read
    as UTC in epoch milliseconds, rounded toward negative infinity.  Null
    inputs give null outputs.
    """
    return spread_scan(events).select(
        "event_id",
        F.col("user_id").cast("string").alias("station"),
        F.col("value").cast("double").alias("co"),
        epoch_millis(events, "ts").alias("t"),
    )


def epoch_millis(df: DataFrame, column: str) -> Column:
    """Epoch milliseconds of a timestamp column, floored; wall-clock
    timestamps (``timestamp_ntz``) are read as UTC."""
    if isinstance(df.schema[column].dataType, TimestampNTZType):
        micros = F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.col(column))
    else:
        micros = F.unix_micros(F.col(column))
    return floor_div(micros, 1000)


def floor_div(x: Column, n: int) -> Column:
    """Integer division rounded toward negative infinity."""
    n = F.lit(n).cast("bigint")
    return F.call_function("div", x, n) - (x % n < 0).cast("bigint")
