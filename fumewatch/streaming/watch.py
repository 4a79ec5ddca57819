"""Watching landing directories with the Structured Streaming file source.

:func:`watch_lines` turns the text files that land below a root into a stream
of landed lines - ``source, modified_at, line_no, line`` - the same shape
as the stored line tables, so every batch job runs on it unchanged.

* Each file is read whole (``wholetext``) and split into numbered lines, as
  text scans carry no line index; a file must fit in a task's memory, which
  holds for sensor files that grow in number, not in size.
* ``modified_at`` is the file's modification time from the file metadata.
* Files and folders whose names start with ``_`` or ``.`` are skipped by the
  file source, as are in-progress uploads named that way.
* The file source reads every path once.  Where files are rewritten in place or
  are too large for one task, use :mod:`fumewatch.streaming.versions`.
* ``maxFileAge`` is raised so that files landing days late are still read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from fumewatch.session import stored
from fumewatch.sources.sinks import sized_broadcast

# Late files may land long after newer ones; never ignore them for age.  A
# thousand years is more than lies between any file and the epoch.
DEFAULT_MAX_FILE_AGE = "365000d"


def decoded_path(path: Column) -> Column:
    """The path as it is in the file system; the metadata column is URL-encoded."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def strip_prefix(prefix: str) -> Callable[[Column], Column]:
    """A ``source_of`` that removes a fixed physical prefix (``file:/mnt``)."""
    def source_of(path: Column) -> Column:
        return F.when(path.startswith(prefix), F.substr(path, F.lit(len(prefix) + 1), F.lit(1 << 30))).otherwise(path)
    return source_of


def split_numbered_lines(text: Column) -> Column:
    """Array of ``(pos, line)`` structs for a whole file's text: lines end at
    ``\\n``; a final terminator does not start an empty line; an empty file
    has no lines."""
    body = F.regexp_replace(text, r"\n\z", "")
    lines = F.when(text == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1))
    return lines


def landed_lines(files: DataFrame, source_of: Callable[[Column], Column] | None = None) -> DataFrame:
    """Whole-file rows (``value`` + ``_metadata``) to numbered lines."""
    path = decoded_path(F.col("_metadata.file_path"))
    source = source_of(path) if source_of else path
    per_file = files.select(
        source.alias("source"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        split_numbered_lines(F.col("value")).alias("_lines"),
    )
    return per_file.select(
        "source", "modified_at",
        F.posexplode("_lines").alias("_pos", "line"),
    ).select("source", "modified_at", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "line")


def watch_lines(
    spark: SparkSession,
    root: str,
    recursive: bool = True,
    source_of: Callable[[Column], Column] | None = None,
    max_files_per_trigger: int | None = None,
    max_file_age: str = DEFAULT_MAX_FILE_AGE,
) -> DataFrame:
    """Stream of the lines of every file landing below ``root``."""
    reader = (
        spark.readStream.option("recursiveFileLookup", str(recursive).lower())
        .option("maxFileAge", max_file_age)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.text(root, wholetext=True).select("value", "_metadata")
    return landed_lines(files, source_of)


def read_lines_once(
    spark: SparkSession,
    root: str,
    recursive: bool = True,
    source_of: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """The same lines from one bounded read of the files under ``root``."""
    placed = stored(text_lines(spark, root, recursive, source_of))
    return numbered_lines(placed, block_index(placed))


def text_lines(
    spark: SparkSession,
    root: str,
    recursive: bool = True,
    source_of: Callable[[Column], Column] | None = None,
    only: Sequence[Row] | None = None,
) -> DataFrame:
    """Lines of all files under ``root`` as a scan finds them: ``source``,
    ``modified_at``, ``block`` (where its part of the file begins), ``row`` and ``line``.

    Files are read in blocks, so no task holds a whole file.  ``row`` ascends
    within a block.  As another scan may cut files elsewhere, store these rows
    before numbering them.  ``only`` lists the file versions to read, as rows of
    ``path`` and ``modified_at`` from the file metadata.
    """
    text = spark.read.option("recursiveFileLookup", str(recursive).lower()).text(root, lineSep="\n")
    rows = text.select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))
    if only is not None:
        # The list of paths prunes the files before they are opened.
        rows = rows.where(F.col("path").isin([version.path for version in only]))
        rows = rows.join(F.broadcast(spark.createDataFrame(only, "path string, modified_at timestamp")), ["path", "modified_at"], "left_semi")
    path = decoded_path(F.col("path"))
    return rows.select((source_of(path) if source_of else path).alias("source"), "modified_at", "block", F.monotonically_increasing_id().alias("row"), "line")


def block_index(placed: DataFrame) -> DataFrame:
    """What turns a ``row`` of each block into a line number: ``shift``, from the
    lines of the blocks before it."""
    blocks = placed.groupBy("source", "modified_at", "block").agg(F.min("row").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("source", "modified_at").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1
    return blocks.select("source", "modified_at", "block", shift.alias("shift"))


def numbered_lines(placed: DataFrame, index: DataFrame) -> DataFrame:
    """Stored :func:`text_lines` with ``line_no`` from 1 in each file version."""
    numbered = placed.join(sized_broadcast(index), ["source", "modified_at", "block"])
    return numbered.select("source", "modified_at", (F.col("row") + F.col("shift")).alias("line_no"), "line")
