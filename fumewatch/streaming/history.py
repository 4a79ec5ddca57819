"""One clean reading history per station, kept current while files land.

A station's readings come from many files, which repeat each other and are rewritten.
The history has one row for each station and time.  It follows the latest version of
every file, so readings that a newer version no longer holds are taken back, and the
order in which files land does not matter.  Kept below one folder, by micro-batch:

* ``lines``       the good readings as they landed
* ``quarantine``  the lines that are not good readings, with the reason
* ``versions``    the file versions, with the range of time of their readings
* ``history``     the rows that changed
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fumewatch.operators.event_time import TASK_ROWS
from fumewatch.operators.layouts import Layout, drop_malformed, parse_readings, rejects
from fumewatch.operators.ordered import tasks_for
from fumewatch.sources.sinks import sized_broadcast
from fumewatch.streaming.jobs import change_writer, current_totals, tag_stations

KEY = ["station", "t"]
HISTORY = "station string, t bigint, co int, copies bigint"
LINES = "station string, source string, modified_at timestamp, line_no bigint, t bigint, co int, batch bigint"
VERSIONS = "source string, modified_at timestamp, first_t bigint, last_t bigint, batch bigint"


def landed_readings(lines: DataFrame, station_feeds: DataFrame, layout: Layout) -> DataFrame:
    """Lines of one layout, parsed and tagged with their stations; feeds of several layouts can be united."""
    parsed = parse_readings(tag_stations(lines, station_feeds), layout)
    return parsed.select("station", "source", "modified_at", "line_no", "t", "co", "line", "error")


def history_writer(out_dir: str):
    """A ``foreachBatch`` function that brings the history below ``out_dir`` up to date with a batch of :func:`landed_readings`.

    Only the times that the batch's files hold, or held in other versions, are worked
    out again.  A batch that runs again replaces what it wrote.
    """
    write_changes = change_writer(f"{out_dir}/history", KEY)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        to = lambda table: f"{out_dir}/{table}/batch={batch_id}"
        stored = lambda table, schema: spark.read.schema(schema).parquet(f"{out_dir}/{table}").where(F.col("batch") <= batch_id)
        batch = batch.persist()
        # In order of time, so that later batches read only the parts they need.
        drop_malformed(batch).drop("line", "error").sortWithinPartitions("t").write.mode("overwrite").parquet(to("lines"))
        rejects(batch).drop("t", "co").write.mode("overwrite").parquet(to("quarantine"))
        times = batch.groupBy("source", "modified_at").agg(F.min("t").alias("first_t"), F.max("t").alias("last_t"))
        times.write.mode("overwrite").parquet(to("versions"))
        batch.unpersist()

        versions = stored("versions", VERSIONS)
        landed = F.col("batch") == batch_id
        sources = versions.groupBy("source").agg(F.max("modified_at").alias("_newest"), F.max(landed).alias("_landed"))
        files = versions.join(sources, "source").withColumn("_old", F.col("modified_at") < F.col("_newest"))
        span = files.where("_landed").agg(F.min("first_t"), F.max("last_t")).first()
        nearby = stored("lines", LINES).where(F.col("t").between(*(F.lit(t).cast("bigint") for t in span)))
        # Few versions are replaced or get a new neighbour; the readings of all others say themselves what they are.
        replaced = files.where(F.col("_old") | (F.col("_landed") & ~landed)).select("source", "modified_at", "_old", "_landed").distinct()
        known = nearby.join(sized_broadcast(replaced), ["source", "modified_at"], "left")
        current = F.coalesce(~F.col("_old"), F.lit(True))
        newest = F.max_by("co", F.when(current, F.struct("modified_at", "source", "line_no"))).alias("co")
        touched = F.max(landed | F.coalesce("_landed", F.lit(False))).alias("_touched")
        # A time without any reading left stays as a row without copies.
        dealt = known.repartition(tasks_for(nearby, nearby.count(), TASK_ROWS), *KEY)
        times = dealt.groupBy(*KEY).agg(newest, F.count_if(current).alias("copies"), touched)
        write_changes(times.where("_touched").drop("_touched"), batch_id)
    return write


def reading_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """The history as of the last complete batch: ``station, t, co, copies``.  ``co``
    is that of the newest file; ``copies`` counts the readings with that time."""
    return current_totals(spark, f"{out_dir}/history", StructType.fromDDL(HISTORY), KEY).where("copies > 0")
