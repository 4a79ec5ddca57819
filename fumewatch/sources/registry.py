"""Which station reads which file.

A station reads the files directly inside each feed directory registered to
it: the file's directory (its path before the last ``/``) must equal the
registered ``feed_dir`` with one trailing ``/`` removed, exactly and with case,
and the file name must not start with ``_`` or ``.``.  Files in subfolders of a
feed directory are never read.  Repeated registry rows count once, and a
directory registered to two stations is read by both, so each of its lines
belongs to two stations.

A line's directory is part of its row, so lines join the registry directly.
The registry is broadcast after a check of its size, and so are the few file
versions that a newer one replaced: lines are tagged where they are read,
without a shuffle, however many of them one station has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fumewatch.session import stored
from fumewatch.sources.paths import is_visible_file, parent_dir, strip_one_trailing_slash
from fumewatch.sources.sinks import sized_broadcast


def feed_registry(station_feeds: DataFrame) -> DataFrame:
    """Distinct ``(station, feed_dir)`` pairs, one trailing ``/`` removed."""
    return (
        station_feeds.where(F.col("station").isNotNull() & F.col("feed_dir").isNotNull())
        .select("station", strip_one_trailing_slash("feed_dir").alias("feed_dir"))
        .distinct()
    )


def file_versions(lines: DataFrame) -> DataFrame:
    """Distinct ``(source, modified_at)`` versions present in a line table."""
    return lines.select("source", "modified_at").distinct()


def latest_versions(versions: DataFrame) -> DataFrame:
    """The latest ``modified_at`` of each source."""
    return versions.groupBy("source").agg(F.max("modified_at").alias("modified_at"))


def version_chain(lines: DataFrame) -> DataFrame:
    """Each version with the ``modified_at`` of the next newer one of its source
    as ``newer``, null for the latest."""
    chain = Window.partitionBy("source").orderBy("modified_at")
    return file_versions(lines).withColumn("newer", F.lead("modified_at").over(chain))


def station_files(versions: DataFrame, registry: DataFrame, station_col: str = "station") -> DataFrame:
    """File versions a station reads, one row per (station, version)."""
    visible = versions.where(is_visible_file("source")).withColumn("_dir", parent_dir("source"))
    return (
        visible.join(registry.withColumnRenamed("feed_dir", "_dir"), "_dir")
        .select(F.col("station").alias(station_col), "source", "modified_at")
    )


def station_lines(
    lines: DataFrame,
    station_feeds: DataFrame,
    latest_only: bool,
    station_col: str = "station",
) -> DataFrame:
    """Every line each station reads, tagged with the station.

    ``latest_only`` keeps only each source's latest version, the view of a
    bounded read of the current files; otherwise every landed version counts
    in full, the view of a watcher that re-reads rewritten files.
    """
    # Each line finds its station by its own directory, so with a registry of
    # checked size no line is shuffled.
    registry = sized_broadcast(feed_registry(station_feeds)).withColumnRenamed("feed_dir", "_dir").withColumnRenamed("station", station_col)
    if latest_only:
        old = version_chain(lines).where("newer is not null").select("source", "modified_at")
        lines = lines.join(sized_broadcast(stored(old)), ["source", "modified_at"], "left_anti")
    visible = lines.where(is_visible_file("source")).withColumn("_dir", parent_dir("source"))
    return visible.join(registry, "_dir").drop("_dir")
