"""Streams over files that are rewritten in place.

Spark's file stream reads every path once.  Here a record is kept of all file
versions, as pairs of path and modification time, and the lines of each version are
stored with it when it is first seen:

* ``versions/cycle=<n>``  the versions that cycle ``n`` found
* ``lines/cycle=<n>``     their lines, as they were read
* ``blocks/cycle=<n>``    what gives those lines their numbers, by block of a file

:func:`record_versions` adds new files, rewritten files, and files that land late
with an old date.  :func:`watch_versions` streams the record, so the offsets of a
stream are file versions, and :func:`version_writer` hands their stored lines to a job.
A batch that runs again after a failure finds the same lines under the same numbers,
even if the file has been rewritten since.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fumewatch.streaming.watch import DEFAULT_MAX_FILE_AGE, block_index, numbered_lines, text_lines

VERSION = "path string, modified_at timestamp"
LINES = "source string, modified_at timestamp, block long, row long, line string, cycle int"
BLOCKS = "source string, modified_at timestamp, block long, shift long, cycle int"


def record_versions(
    spark: SparkSession,
    root: str,
    record: str,
    recursive: bool = True,
    source_of: Callable[[Column], Column] | None = None,
    files_per_cycle: int = 10_000,
    deliver: Callable[[DataFrame, int], None] | None = None,
) -> int:
    """Store every file version under ``root`` that the folder ``record`` lacks.

    Up to ``files_per_cycle`` versions form a cycle, oldest first; the number of the
    last cycle is returned.  Call it whenever files may have changed.  A cycle counts
    once its ``versions`` are written, after ``deliver(lines, cycle)``, where given;
    one that failed before runs again under the same number.  Empty files have no
    lines.  Uploads should replace a file by a rename, so that no half-written one is
    read.
    """
    spark.createDataFrame([], VERSION).coalesce(1).write.mode("ignore").parquet(f"{record}/versions/cycle=0")
    while True:
        known = spark.read.schema(VERSION + ", cycle int").parquet(f"{record}/versions")
        files = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower()).load(root)
        listed = files.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("modified_at"))
        unread = listed.join(known, ["path", "modified_at"], "left_anti").orderBy("modified_at", "path").limit(files_per_cycle).collect()
        last = max((int(row[0]) for row in known.select("cycle").distinct().collect()), default=0)
        if not unread:
            return last
        cycle = last + 1
        # A file that has changed since it was listed is left to the next cycle.
        text_lines(spark, root, recursive, source_of, only=unread).write.mode("overwrite").parquet(f"{record}/lines/cycle={cycle}")
        block_index(_cycles(spark, record, "lines", LINES, [cycle])).write.mode("overwrite").parquet(f"{record}/blocks/cycle={cycle}")
        if deliver:
            deliver(recorded_lines(spark, record, [cycle]), cycle)
        # One file, which appears at once as a whole.
        spark.createDataFrame(unread, VERSION).coalesce(1).write.mode("overwrite").parquet(f"{record}/versions/cycle={cycle}")


def read_new_versions(spark: SparkSession, root: str, record: str, deliver: Callable[[DataFrame, int], None], **options) -> int:
    """:func:`record_versions` that hands the lines of every cycle to ``deliver``.

    A ``deliver`` that overwrites what it wrote under the same number, as
    ``ordered_batch_writer`` does, gets each version exactly once.
    """
    return record_versions(spark, root, record, deliver=deliver, **options)


def _cycles(spark: SparkSession, record: str, table: str, schema: str, cycles: Sequence[int]) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{record}/{table}").where(F.col("cycle").isin(list(cycles)))


def recorded_lines(spark: SparkSession, record: str, cycles: Sequence[int]) -> DataFrame:
    """Numbered lines of all versions that these cycles found: ``source, modified_at, line_no, line``."""
    lines, blocks = _cycles(spark, record, "lines", LINES, cycles), _cycles(spark, record, "blocks", BLOCKS, cycles)
    return numbered_lines(lines, blocks.drop("cycle"))


def watch_versions(spark: SparkSession, record: str) -> DataFrame:
    """Stream of the recorded file versions, one cycle in a micro-batch."""
    reader = spark.readStream.schema(VERSION + ", cycle int").option("maxFilesPerTrigger", "1")
    return reader.option("maxFileAge", DEFAULT_MAX_FILE_AGE).parquet(f"{record}/versions")


def version_writer(record: str, job: Callable[[DataFrame], DataFrame], write: Callable[[DataFrame, int], None]):
    """A ``foreachBatch`` function for :func:`watch_versions`: runs ``job`` on the
    lines of each batch's versions and writes its result."""
    def run(batch: DataFrame, batch_id: int) -> None:
        cycles = [row.cycle for row in batch.select("cycle").distinct().collect()]
        write(job(recorded_lines(batch.sparkSession, record, cycles)), batch_id)
    return run
