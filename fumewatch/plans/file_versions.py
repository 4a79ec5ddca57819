"""What changed between the versions of files, and which files came twice.

Growing files are uploaded again and again in full.  These reports compare a
version with the one before it, or whole files with each other, without ever
bringing a file's lines together in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fumewatch.operators.layouts import T_CO_LONG
from fumewatch.operators.patterns import match
from fumewatch.plans import jobs
from fumewatch.plans.alerts import directory_alerts_preset
from fumewatch.session import stored
from fumewatch.sources.registry import station_lines, version_chain
from fumewatch.sources.sinks import sized_broadcast
from fumewatch.sources.tables import floor_div

MINUTE_US = 60_000_000


def alert_changes(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Alerts below 120 that a file version adds, withdraws or alters, line by
    line against the version before it; the first one is compared with nothing.

    Each alert counts as new in its own version and as old in the next one.  A
    line whose two entries agree is no change, so a line may be absent on either
    side and no version is joined with another.  A short line fails the job.
    """
    preset = directory_alerts_preset()
    alerts = match(jobs.directory_readings(lines, registry), preset.pattern)
    alerts = alerts.select("feed_station", "source", "modified_at", "line_no", F.col("co").cast("bigint").alias("id"))
    chain = sized_broadcast(stored(version_chain(lines)))
    none = F.lit(None).cast("bigint")
    entry = lambda at, old, new: F.struct(at.alias("modified_at"), old.alias("old_id"), new.alias("new_id"))
    own, next_one = entry(F.col("modified_at"), none, F.col("id")), entry(F.col("newer"), F.col("id"), none)
    entries = alerts.join(chain, ["source", "modified_at"]).select("feed_station", "source", "line_no", F.inline(F.array(own, next_one)))
    changes = entries.where("modified_at is not null").groupBy("feed_station", "source", "modified_at", "line_no").agg(
        F.max("old_id").alias("old_id"), F.max("new_id").alias("new_id"))
    return changes.where(~F.col("old_id").eqNullSafe(F.col("new_id")))


def repeated_uploads(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Files that hold the same numbered lines as an earlier file of the same station.

    A file's fingerprint adds up 32-bit parts of the SHA-256 of every line with
    its number: sums meet in any order, while a moved line changes them.  Files
    are compared by fingerprint only, and only with those of their own station.
    """
    digest = F.sha2(F.concat_ws(":", "line_no", "line"), 256)
    hashed = station_lines(lines, registry, latest_only=True).select("station", "source", "modified_at", digest.alias("_sha"))
    part = lambda i: F.sum(F.conv(F.substring("_sha", 1 + 8 * i, 8), 16, 10).cast("bigint")).alias(f"_part{i}")
    files = hashed.groupBy("station", "source", "modified_at").agg(F.count(F.lit(1)).alias("lines"), *(part(i) for i in range(8)))
    alike = Window.partitionBy("station", "lines", *(f"_part{i}" for i in range(8))).orderBy("modified_at", "source")
    return files.withColumn("original", F.first("source").over(alike)).where("source != original").select(
        "station", "source", "original", "lines")


def seen_versions(lines: DataFrame) -> DataFrame:
    """The versions that a watcher finds who looks at every whole minute (UTC),
    with the minute ``seen_at`` when it first sees each one.

    It sees the latest ``modified_at`` of a source among the versions that have
    landed, so a version replaced within its minute is never seen, nor is one
    that lands after a newer one.
    """
    landed = lines.groupBy("source", "modified_at").agg(F.max("landed_at").alias("landed_at"))
    minute = -floor_div(-F.unix_micros("landed_at"), MINUTE_US) * MINUTE_US
    landed = landed.withColumn("seen_at", F.timestamp_micros(minute))
    so_far = Window.partitionBy("source").orderBy("seen_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    newest = landed.withColumn("_newest", F.max("modified_at").over(so_far))
    return newest.where("modified_at = _newest").select("source", "modified_at", "seen_at")


def monitored_cycles(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Readings of growing files, rendered as the reading monitor finds them when
    it looks once a minute; a bad line gives a placeholder."""
    seen = sized_broadcast(stored(seen_versions(lines)))
    return jobs.monitor_readings(lines.join(seen, ["source", "modified_at"]), registry, T_CO_LONG, keep=["seen_at"])
