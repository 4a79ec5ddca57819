"""Web archives (WARC) written and read back as Spark tables.

Writing: records are text whose terminator is the line separator of Spark's
text files, so executors write valid archives through any file system that
Spark knows.  A page whose payload another page already holds becomes a
revisit record without the payload.

Reading: archives are split at the record magic, in parallel and at any byte
boundary.  Payloads can hold the magic too.  Every occurrence is therefore only
a candidate with the offset of its successor (its own offset plus the lengths
that it declares), and pointer jumping from the start of the file keeps the
candidates on the chain.  The pieces of a payload that was split are joined
again.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fumewatch.session import checkpoint_dir
from fumewatch.sources.sinks import sized_broadcast

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
# Smaller payloads are stored again rather than referred to.
MIN_REVISIT_BYTES = 100
# Bounds the candidates of one file, 32 bytes each, that one task holds.
MAX_RECORDS_PER_FILE = 200_000


def write_archives(pages: DataFrame, path: str, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) to files in ``path``.

    Among equal payloads of at least ``MIN_REVISIT_BYTES`` bytes the smallest
    page_id is stored as a response and the others refer to it.  A null html is
    an empty payload, a null url gives no target header, and a null page_id an
    empty number.  Other columns are ignored; an empty table gives no records.
    """
    checkpoint_dir(pages.sparkSession)
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("bytes"))
    copies = rows.filter(F.col("bytes") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    copies = copies.filter("n > 1 and first is not null").select("digest", "first").checkpoint()
    rows = rows.join(sized_broadcast(copies), "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    number = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">\r\n"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit(END))
    block_bytes = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))
    record = F.concat(
        F.lit(f"{MAGIC}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), number("page_id"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), number("first"))).otherwise(""),
        F.coalesce(F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"\s+", "%20"), F.lit("\r\n")), F.lit("")),
        F.lit(f"WARC-Date: {captured_at}\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), block_bytes, F.lit(END),
        http, F.when(revisit, "").otherwise(F.col("payload")),
    )
    rows.select(record.alias("value")).write.option("lineSep", END).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).text(path)


def _head(text: Column) -> Column:
    return F.substring_index(text.cast("string"), END, 1)


def _body(text: Column) -> Column:
    """Bytes after the first blank line."""
    return F.substring(text.cast("binary"), F.octet_length(_head(text)) + len(END) + 1, F.lit(2**31 - 1))


def _field(head: Column, name: str) -> Column:
    found = F.regexp_extract(head, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def _inner_pieces(file: pd.DataFrame) -> pd.DataFrame:
    """Pieces of one file that do not begin a record, with the record that holds them (-1: none)."""
    rows = file.sort_values(["block", "piece"])
    # The first piece of a file is what stands before its first magic.
    sizes = rows["bytes"].to_numpy(np.int64)
    offsets = np.cumsum(sizes)[:-1] + len(MAGIC) * np.arange(len(sizes) - 1)
    successors = offsets + rows["span"].to_numpy(np.int64)[1:]
    n = len(offsets)
    jump = np.searchsorted(offsets, successors)
    jump = np.where((jump < n) & (np.append(offsets, -1)[jump] == successors), jump, n)
    jump = np.append(jump, n)
    reached = np.zeros(n + 1, bool)
    reached[0] = n > 0 and offsets[0] == 0
    while True:  # after k rounds, everything within 2^k records of the start is reached
        found = np.unique(jump[reached])
        if reached[found].all():
            break
        reached[found] = True
        jump = jump[jump]
    pieces = rows["piece"].to_numpy(np.int64)
    begins = np.append(False, reached[:n])
    record = np.maximum.accumulate(np.where(begins, np.arange(n + 1), -1))
    return pd.DataFrame({"inner": pieces[~begins], "record": np.where(record < 0, -1, pieces[record])[~begins]})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the uncompressed WARC files in ``path``.

    Returns ``record_type``, ``record_id``, ``refers_to``, ``target_uri``,
    ``payload_digest`` as declared, ``payload_bytes`` of the full payload as
    declared by the HTTP header, and ``payload`` (binary, empty for revisits).
    Bytes that are on no chain from a file's start are no records.  The result
    reads a copy of the files' content in the checkpoint folder.
    """
    # Piece numbers ascend in reading order.  They depend on how a scan splits the files, so one scan numbers and stores them.
    stored = f"{checkpoint_dir(spark)}/pieces-{uuid.uuid4().hex}"
    numbered = spark.read.option("lineSep", MAGIC).text(path).select(
        F.monotonically_increasing_id().alias("piece"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    numbered.write.option("compression", "zstd").parquet(stored)
    pieces = spark.read.schema(numbered.schema).parquet(stored)
    head = _head(F.col("value"))
    span = F.octet_length(head) + len(MAGIC) + 2 * len(END) + F.coalesce(_field(head, "Content-Length").cast("long"), F.lit(0))
    candidates = pieces.select("file", "block", "piece", F.octet_length("value").cast("long").alias("bytes"), span.cast("long").alias("span"))
    inner = candidates.groupBy("file").applyInPandas(_inner_pieces, "inner long, record long").checkpoint()
    owners = inner.filter("record >= 0").select("record", "record").distinct()
    marked = pieces.join(sized_broadcast(inner.union(owners)), F.col("piece") == F.col("inner"), "left")
    in_order = F.array_sort(F.collect_list(F.struct("piece", "value")))
    joined = marked.filter("record >= 0").groupBy("record").agg(F.array_join(F.transform(in_order, lambda x: x["value"]), MAGIC).alias("value"))
    records = marked.filter("inner is null").select("value").union(joined.select("value"))
    head, http = F.col("head"), _head(F.col("block"))
    blocks = records.select(_head(F.col("value")).alias("head"), _body(F.col("value")).alias("rest"))
    blocks = blocks.select("head", F.substring("rest", F.lit(1), _field(head, "Content-Length").cast("int")).alias("block"))
    return blocks.select(
        _field(head, "WARC-Type").alias("record_type"),
        _field(head, "WARC-Record-ID").alias("record_id"),
        _field(head, "WARC-Refers-To").alias("refers_to"),
        _field(head, "WARC-Target-URI").alias("target_uri"),
        _field(head, "WARC-Payload-Digest").alias("payload_digest"),
        _field(http, "Content-Length").cast("long").alias("payload_bytes"),
        _body(F.col("block")).alias("payload"),
    )
