"""Checkpointed streaming jobs over watched landing directories.

The stateless jobs (directory alerts, the low-pollution tree, tagged lines)
are the batch presets applied to a stream of landed lines; station tagging is
a stream-static join against the registry.  The per-station line counts are
a stateful streaming aggregation.

Sinks are ``foreachBatch`` writers that are idempotent per micro-batch: batch
``n`` always writes ``<out>/batch=<n>`` with overwrite, so a batch replayed
after a failure or a restart replaces its own output and nothing repeats.
Each batch is sorted by arrival order before it is written (a stream cannot
be sorted as a whole), so reading the sink in batch order and file order
gives the alerts in arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from fumewatch.operators.feeds import line_counts
from fumewatch.operators.layouts import (
    clean_lines,
    default_malformed,
    fail_on_short_line,
    parse_readings,
)
from fumewatch.operators.patterns import match
from fumewatch.plans import jobs
from fumewatch.plans.alerts import directory_alerts_preset, low_co_event_time_preset, structured_alert_text
from fumewatch.sources.paths import is_visible_file, parent_dir
from fumewatch.sources.registry import feed_registry
from fumewatch.sources.sinks import sized_broadcast

ARRIVAL_ORDER = ("modified_at", "source", "line_no")


def tag_stations(lines: DataFrame, station_feeds: DataFrame, station_col: str = "station") -> DataFrame:
    """Stream-static join: each landed line of a registered feed directory,
    once per station reading it.  The registry is broadcast when its size
    is within bounds."""
    registry = feed_registry(station_feeds).select(F.col("station").alias(station_col), F.col("feed_dir").alias("_dir"))
    visible = lines.where(is_visible_file("source")).withColumn("_dir", parent_dir("source"))
    return visible.join(sized_broadcast(registry), "_dir").drop("_dir")


def directory_alert_stream(lines: DataFrame, station_feeds: DataFrame) -> DataFrame:
    """Structured alerts below 120 for every landed station file version;
    a short line fails the stream."""
    preset = directory_alerts_preset()
    tagged = tag_stations(lines, station_feeds, "feed_station")
    parsed = fail_on_short_line(parse_readings(tagged, preset.layout))
    readings = default_malformed(parsed.withColumn("station", F.col("feed_station")), preset.sentinel)
    alert_id = F.col("co").cast("bigint")
    return match(readings, preset.pattern).select(
        "feed_station", "source", "modified_at", "line_no",
        alert_id.alias("id"), structured_alert_text(alert_id).alias("alert"))


def low_pollution_stream(lines: DataFrame, root: str | None = None) -> DataFrame:
    """Unkeyed low-pollution alerts for every landed file version."""
    return jobs.global_low_pollution(lines, root)


def station_line_stream(lines: DataFrame, station_feeds: DataFrame) -> DataFrame:
    """Every landed line of a registered directory, tagged with its station."""
    return tag_stations(lines, station_feeds).select("station", "source", "modified_at", "line_no", "line")


def line_count_stream(lines: DataFrame, station_feeds: DataFrame) -> DataFrame:
    """Running per-station counts of lines read, good, short and bad, for
    the event-time layout (``//s`` removed first)."""
    preset = low_co_event_time_preset()
    tagged = clean_lines(tag_stations(lines, station_feeds), preset.removes)
    counts = line_counts(parse_readings(tagged, preset.layout))
    return counts.select("station", "lines", "good", "short_line", "bad_number")


def ordered_batch_writer(out_dir: str, order: Sequence[str] = ARRIVAL_ORDER, fmt: str = "parquet"):
    """A ``foreachBatch`` function writing each batch, sorted, idempotently."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.orderBy(*order).write.mode("overwrite").format(fmt)
         .save(f"{out_dir.rstrip('/')}/batch={batch_id}"))
    return write


def change_writer(out_dir: str, key: str | list[str] = "station", full_every: int = 32):
    """A ``foreachBatch`` function that keeps a table of totals current by its changes.

    Each batch writes only the rows it changed, under its own number.  It counts
    once ``published`` names it, so :func:`current_totals` finds a complete state
    while a batch is being written.  Every ``full_every`` batches all rows are written
    again, which bounds what a reader has to read.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, base = batch.sparkSession, batch_id - batch_id % full_every
        rows = batch.withColumn("_new", F.lit(True))
        if base == batch_id > 0:
            before = current_totals(spark, out_dir, batch.schema, key, batch_id - 1).withColumn("_new", F.lit(False))
            # The new row of a key, where there is one.
            latest = F.max_by(F.struct(*batch.columns), "_new").alias("row")
            rows = rows.unionByName(before).groupBy(key).agg(latest).select("row.*", F.lit(True).alias("_new"))
        rows.drop("_new").write.mode("overwrite").parquet(f"{out_dir}/changes/batch={batch_id}")
        state = spark.createDataFrame([(base,)], "base long").coalesce(1)
        state.write.mode("overwrite").parquet(f"{out_dir}/published/batch={batch_id}")
    return write


def current_totals(spark: SparkSession, out_dir: str, schema: StructType, key: str | list[str] = "station", upto: int | None = None) -> DataFrame:
    """The latest row of every ``key`` that :func:`change_writer` has published (up to batch ``upto``)."""
    published = spark.read.schema("base long, batch long").parquet(f"{out_dir}/published")
    published = published.where(F.col("batch") <= upto) if upto is not None else published
    last = published.orderBy(F.desc("batch")).first()
    changes = spark.read.schema(StructType([*schema.fields, StructField("batch", LongType())])).parquet(f"{out_dir}/changes")
    changes = changes.where(F.col("batch").between(last.base, last.batch))
    return changes.groupBy(key).agg(F.max_by(F.struct(*schema.names), "batch").alias("row")).select("row.*")


def start_writer(stream: DataFrame, write, checkpoint: str) -> StreamingQuery:
    """Run a ``foreachBatch`` function over everything that has landed since
    the checkpoint, then stop."""
    return stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def start_appending(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                    processing_time: str = "1 second", order: Sequence[str] = ARRIVAL_ORDER) -> StreamingQuery:
    """Start an append stream into an ordered, idempotent sink."""
    writer = stream.writeStream.foreachBatch(ordered_batch_writer(out_dir, order)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def start_totals(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                 processing_time: str = "1 second", key: str = "station") -> StreamingQuery:
    """Start a stateful aggregation whose totals :func:`current_totals` reads."""
    writer = (stream.writeStream.outputMode("update").foreachBatch(change_writer(out_dir, key))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
