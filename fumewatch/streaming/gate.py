"""The event-time gate as a stream: late readings and hourly alert rates.

Each micro-batch holds whole files, later ones in later batches.  A batch runs
the batch gate of :mod:`fumewatch.operators.event_time` on its own files, on
top of what the batches before it saw: a small state table, written once per
batch next to the output.  Batch ``n`` reads the state of batch ``n - 1`` and
overwrites its own output and state, so a batch that runs again after a failure
or a restart changes nothing.  No station's readings have to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fumewatch.plans.alerts import low_co_event_time_preset
from fumewatch.plans.jobs import gated_readings
from fumewatch.sources.tables import floor_div

HOUR_MS = 3_600_000
HOURS = "station string, hour bigint, readings bigint, alerts bigint, max_t bigint, closed boolean"


def _batch(folder: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/batch={batch_id}"


def late_gate_writer(station_feeds: DataFrame, out_dir: str, state_dir: str):
    """A ``foreachBatch`` function that writes the readings the gate keeps.

    A reading is dropped when its time is below the largest good time of its
    station's earlier files.  ``batch_late`` marks kept readings that the batch
    rule, which also looks at earlier lines of the same file, would drop.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = spark.read.schema("station string, max_t bigint").parquet(_batch(state_dir, batch_id - 1)) if batch_id else None
        gated = gated_readings(batch, station_feeds, latest_only=False, seen=seen)
        kept = gated.where(F.col("earlier_max_t").isNull() | (F.col("t") >= F.col("earlier_max_t")))
        kept = kept.select("station", "source", "modified_at", "line_no", "co", "t", F.col("late").alias("batch_late"))
        kept.orderBy("modified_at", "source", "line_no").write.mode("overwrite").parquet(_batch(out_dir, batch_id))
        # A new largest time is never late, so the rows just written hold it.
        largest = spark.read.schema(kept.schema).parquet(_batch(out_dir, batch_id)).select("station", F.col("t").alias("max_t"))
        largest = largest.union(seen) if seen is not None else largest
        largest.groupBy("station").agg(F.max("max_t").alias("max_t")).write.mode("overwrite").parquet(_batch(state_dir, batch_id))
    return write


def alert_rate_writer(station_feeds: DataFrame, out_dir: str, state_dir: str):
    """A ``foreachBatch`` function that counts each station's readings and
    low-CO alerts by hour of event time, late readings left out.

    An hour is written once its station's watermark has passed it; until then
    it stays in the state.  :func:`publish_open_hours` writes the rest.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = spark.read.schema(HOURS).parquet(_batch(state_dir, batch_id - 1)).where("not closed").drop("closed") if batch_id else None
        # The hour that holds a station's largest time is always open.
        seen = before.groupBy("station").agg(F.max("max_t").alias("max_t")) if before is not None else None
        kept = gated_readings(batch, station_feeds, latest_only=False, seen=seen).where(~F.col("late"))
        hours = kept.groupBy("station", floor_div(F.col("t"), HOUR_MS).alias("hour")).agg(
            F.count(F.lit(1)).alias("readings"),
            F.count(F.when(low_co_event_time_preset().pattern.condition, 1)).alias("alerts"),
            F.max("t").alias("max_t"),
        )
        if before is not None:
            hours = hours.union(before).groupBy("station", "hour").agg(
                F.sum("readings").alias("readings"), F.sum("alerts").alias("alerts"), F.max("max_t").alias("max_t"))
        newest = F.max("hour").over(Window.partitionBy("station"))
        hours.withColumn("closed", F.col("hour") < newest).write.mode("overwrite").parquet(_batch(state_dir, batch_id))
        _publish(spark, state_dir, batch_id, "closed", out_dir, batch_id)
    return write


def publish_open_hours(spark: SparkSession, out_dir: str, state_dir: str) -> None:
    """Write the hours that are still open when the input has ended.

    They stand in for the next batch.  Should more input come after all, that
    batch replaces them and the hours are written again when they close.
    """
    last = spark.read.schema(HOURS + ", batch bigint").parquet(state_dir).agg(F.max("batch")).first()[0]
    if last is not None:
        _publish(spark, state_dir, last, "not closed", out_dir, last + 1)


def _publish(spark: SparkSession, state_dir: str, state_batch: int, which: str, out_dir: str, out_batch: int) -> None:
    hours = spark.read.schema(HOURS).parquet(_batch(state_dir, state_batch)).where(which)
    hours.select("station", "hour", "readings", "alerts").write.mode("overwrite").parquet(_batch(out_dir, out_batch))
