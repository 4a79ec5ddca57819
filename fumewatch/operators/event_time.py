"""Event time: late readings, the late gate and feed watermarks.

The event-time job takes each reading's time from ``t`` (epoch milliseconds)
and assumes it ascends within a feed.  A feed's watermark trails its largest
time by one millisecond, so a reading is *late* when its ``t`` is below the
largest ``t`` of the good readings that arrived before it in the same feed;
a tie is not late.  Arrival order in a station feed is
``(modified_at, source, line_no)``: file versions in landing order, lines in
file order.

Batch gate, skew-safe by construction.  The running maximum is split at file
boundaries (files are bounded in size, stations are not):

* within a file: a window over the file's lines gives the largest earlier
  ``t`` in the same file;
* across files: each file is summarised by its largest ``t``, and a
  range-partitioned scan over the (much smaller) file table gives the
  largest ``t`` of all earlier files of the station;
* the two meet in the same window: a file's largest earlier ``t`` of each
  station that reads it is a row ahead of the file's lines.

The streaming form of the gate is in :mod:`fumewatch.streaming.gate`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fumewatch.operators.ordered import exclusive_running_max, tasks_for
from fumewatch.session import stored

FILE_ORDER = ("modified_at", "source")
# Readings that a task sorts, besides those of its last file.
TASK_ROWS = 1 << 19
# How many times as many a task may sort where more tasks would make the shuffle buffer whole input splits.
MOST_TIMES = 8


def _scan_tasks(good: DataFrame, n_rows: int) -> int:
    """Tasks that scan ``n_rows`` readings.

    Up to ``spark.shuffle.sort.bypassMergeThreshold`` tasks, a shuffle writes rows
    straight to files; for more, it first collects whole input splits in memory.  So
    the number of tasks stops there while each has at most ``MOST_TIMES`` the usual rows.
    """
    n = tasks_for(good, n_rows, TASK_ROWS)
    direct = int(good.sparkSession.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    capped = max(direct, good.sparkSession.sparkContext.defaultParallelism)
    return min(n, capped) if n_rows <= capped * TASK_ROWS * MOST_TIMES else n


def gate_station_files(good: DataFrame, station_files: DataFrame, t_col: str = "t", seen: DataFrame | None = None) -> DataFrame:
    """The late gate for untagged good readings and the station files that
    read them, with one shuffle of the readings.

    ``good`` holds parsed good readings keyed by ``source, modified_at,
    line_no``; ``station_files`` lists ``station, source, modified_at``.
    Everything station-level happens on the file table: per-file maxima, and
    the scan over earlier files of each station.  Its rows are then dealt out with
    the readings, by file, to as many tasks as the readings need, and each task
    sorts its files once.  ``seen`` (``station, max_t``) carries the
    largest times of files read before these.  Returns the readings tagged with
    each reading station, ``earlier_max_t`` over earlier files, ``prior_max_t``
    over all earlier lines, and ``late``.
    """
    file_key = ["source", "modified_at"]
    file_max = stored(good.groupBy(*file_key).agg(F.max(t_col).alias("_file_max"), F.count(F.lit(1)).alias("_rows")))
    files = station_files.join(file_max.drop("_rows"), file_key)
    earlier = exclusive_running_max(files, ["station"], list(FILE_ORDER), "_file_max", "_earlier_max")
    if seen is not None:
        before = seen.select("station", F.col("max_t").alias("_seen_max"))
        earlier = earlier.join(before, "station", "left").withColumn("_earlier_max", F.greatest("_earlier_max", "_seen_max"))
    readers = earlier.groupBy(*file_key).agg(F.collect_list(F.struct("station", F.col("_earlier_max").alias("earlier_max_t"))).alias("_readers"))
    n = _scan_tasks(good, file_max.agg(F.sum("_rows")).first()[0] or 0)
    rows = good.unionByName(readers, allowMissingColumns=True).withColumn("_is_line", F.col("_readers").isNull())
    before = Window.partitionBy(*file_key).orderBy("_is_line", "line_no").rowsBetween(Window.unboundedPreceding, -1)
    scanned = rows.repartition(n, *file_key).select(
        *good.columns, "_is_line", F.first("_readers").over(before).alias("_readers"), F.max(t_col).over(before).alias("_in_file"))
    tagged = scanned.where("_is_line").select(*good.columns, "_in_file", F.inline("_readers"))
    with_prior = tagged.withColumn("prior_max_t", F.greatest("earlier_max_t", "_in_file")).drop("_in_file")
    return with_prior.withColumn("late", F.coalesce(F.col(t_col) < F.col("prior_max_t"), F.lit(False)))


def feed_watermarks(readings: DataFrame, station_col: str = "station", t_col: str = "t") -> DataFrame:
    """Each feed's final watermark (largest ``t`` minus 1 ms) and the merged
    watermark, the minimum over the feeds, as a merge of feeds holds the
    slowest one back.  ``readings`` holds good readings only."""
    per_station = readings.groupBy(station_col).agg(F.max(t_col).alias("max_t"))
    per_station = per_station.withColumn("watermark", F.col("max_t") - F.lit(1))
    # A one-row aggregate joined on a constant key: broadcast, size bound 1 row.
    merged = per_station.agg(F.min("watermark").alias("merged_watermark")).withColumn("_one", F.lit(1))
    return (
        per_station.withColumn("_one", F.lit(1))
        .join(F.broadcast(merged), "_one")
        .drop("_one")
    )
