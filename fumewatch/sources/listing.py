"""Reports over the listing of landed file versions.

These answer "what does a read of the landing roots see, and what does it
miss?" from the file listing alone, without reading any file content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fumewatch.sources.paths import file_name, has_hidden_segment, is_hidden_name, parent_dir
from fumewatch.sources.registry import feed_registry

LISTING_COLUMNS = ("source", "modified_at", "landed_at", "n_bytes")


def visible_feed_files(landed_files: DataFrame, station_feeds: DataFrame) -> DataFrame:
    """Per station, every file version a non-recursive read of its feed
    directories sees: direct children, hidden names skipped, empty files and
    every version kept."""
    listing = landed_files.where(~is_hidden_name(file_name("source"))).withColumn("_dir", parent_dir("source"))
    registry = feed_registry(station_feeds).withColumnRenamed("feed_dir", "_dir")
    return listing.join(registry, "_dir").select("station", *LISTING_COLUMNS)


def recursive_visible_files(landed_files: DataFrame, root: str) -> DataFrame:
    """Every file version a recursive read of ``root`` sees: no folder or
    file name below the root may start with ``_`` or ``.``."""
    prefix = root if root.endswith("/") else root + "/"
    under = landed_files.where(F.col("source").startswith(prefix))
    return under.where(~has_hidden_segment("source", prefix)).select(*LISTING_COLUMNS)


def _feed_dir_below(roots: list[str]) -> F.Column:
    """The first folder below one of the station roots, or null."""
    expr = None
    for root in roots:
        prefix = root if root.endswith("/") else root + "/"
        rest = F.substr(F.col("source"), F.lit(len(prefix) + 1), F.lit(1 << 30))
        candidate = F.when(
            F.col("source").startswith(prefix) & rest.contains("/"),
            F.concat(F.lit(prefix), F.substring_index(rest, "/", 1)),
        )
        expr = candidate if expr is None else F.coalesce(expr, candidate)
    return expr


def skipped_files(landed_files: DataFrame, station_roots: list[str]) -> DataFrame:
    """File versions under the station roots that a non-recursive feed read
    never sees: ``hidden`` names, or ``nested`` in a subfolder of a feed
    directory."""
    feed_dir = _feed_dir_below(station_roots)
    located = landed_files.withColumn("_feed_dir", feed_dir).where(F.col("_feed_dir").isNotNull())
    hidden = is_hidden_name(file_name("source"))
    nested = parent_dir("source") != F.col("_feed_dir")
    return (
        located.where(hidden | nested)
        .select("source", "modified_at", F.when(hidden, "hidden").otherwise("nested").alias("reason"))
    )


def unregistered_feeds(landed_files: DataFrame, station_feeds: DataFrame, station_roots: list[str]) -> DataFrame:
    """Feed directories holding readable files that no station reads, with
    the number of visible file versions directly inside them."""
    feed_dir = _feed_dir_below(station_roots)
    direct = (
        landed_files.withColumn("feed_dir", feed_dir)
        .where(F.col("feed_dir").isNotNull())
        .where(parent_dir("source") == F.col("feed_dir"))
        .where(~is_hidden_name(file_name("source")))
    )
    registered = feed_registry(station_feeds).select("feed_dir").distinct()
    return (
        direct.join(registered, "feed_dir", "left_anti")
        .groupBy("feed_dir")
        .agg(F.count(F.lit(1)).alias("n_versions"))
    )
