"""Near-duplicate documents by consistent weighted sampling.

A text is its set of five-word shingles.  A shingle weighs its count in the
text times the mean inverse document frequency of its words, so that passages
of everyday words weigh less than rare ones.  Improved consistent weighted
sampling draws shingles from this set such that two texts draw the same one
with the probability of their weighted Jaccard similarity.  Texts that agree in
all samples of a band share a bucket.  Bucket mates are candidates only:
the weighted Jaccard similarity of their whole texts decides, and the
classes are the connected components of the links it leaves.

Every two different texts of a bucket are compared, and equal texts are one.
The pairs of small buckets are gathered, so that texts that share several
buckets are compared once.  Large buckets are split into blocks whose texts are
compared by matrix products inside a task, which returns one link per text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fumewatch.llm.components import connected_components, with_totals
from fumewatch.llm.text import BLOCK_BYTES, Words, mix64, slices
from fumewatch.session import checkpoint_dir

SHINGLE_WORDS = 5
BANDS, BAND_SAMPLES = 9, 4
# Word frequencies are counted by hash, in a table of fixed size.
WORD_SLOTS = 1 << 18
VARIATES = 1 << 16
# Buckets up to SMALL texts are compared pair by pair, larger ones in blocks.
SMALL, BLOCK_TEXTS, BLOCK_SHINGLES = 8, 512, 4096


def text_key(column: str = "text") -> Column:
    """16 bytes that stand for a text."""
    return F.unhex(F.md5(F.col(column).cast("binary")))


def word_rarity(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of the words of each hash slot, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, texts = np.zeros(WORD_SLOTS, np.int64), 0
        for batch in slices(batches, "text", BLOCK_BYTES):
            words = Words(batch.column(0))
            doc = np.repeat(np.arange(len(batch)), np.diff(words.first))
            pairs = np.unique(doc * WORD_SLOTS + (words.hashes() % np.uint64(WORD_SLOTS)).astype(np.int64))
            seen += np.bincount(pairs % WORD_SLOTS, minlength=WORD_SLOTS)
            texts += len(batch)
        slots = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(slots, -1), pa.int32()), pa.array(np.append(seen[slots], texts))], ["slot", "n"])

    counts = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    slots, n = counts["slot"].to_numpy(), counts["n"].to_numpy()
    found = np.zeros(WORD_SLOTS)
    found[slots[slots >= 0]] = n[slots >= 0]
    return (1 + np.log((1 + n[slots < 0].sum()) / (1 + found))).astype(np.float32)


class Shingles:
    """Distinct shingles of each text, with their weights.

    ``row``, ``shingle`` and ``weight`` run parallel, sorted by row.  A text of
    fewer than five words is one shingle, a text without words has none.
    """

    def __init__(self, column: pa.Array, rarity: np.ndarray):
        words = Words(column)
        hashes, n = words.hashes(), np.diff(words.first)
        rare = np.append(0, np.cumsum(rarity[(hashes % np.uint64(WORD_SLOTS)).astype(np.int64)], dtype=np.float64))
        count = np.where(n > 0, np.maximum(n - SHINGLE_WORDS + 1, 1), 0)
        row = np.repeat(np.arange(len(n)), count)
        start = words.first[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        length = np.minimum(n[row], SHINGLE_WORDS)
        value = np.zeros(len(row), np.uint64)
        for i in range(SHINGLE_WORDS):
            value = np.where(i < length, mix64(value * np.uint64(3) + hashes[np.minimum(start + i, len(hashes) - 1)]) if len(hashes) else value, value)
        order = np.lexsort((value, row))
        row, value, mean = row[order], value[order], ((rare[start + length] - rare[start]) / np.maximum(length, 1))[order]
        first = np.flatnonzero(np.append(True, (np.diff(row) != 0) | (value[1:] != value[:-1]))[: len(row)])
        self.row, self.shingle = row[first], value[first]
        self.times = np.diff(np.append(first, len(row)))
        self.weight = (mean[first] * self.times).astype(np.float32)


_RANDOM = np.random.default_rng(20)
_SCALE = _RANDOM.gamma(2, 1, VARIATES).astype(np.float32)
_LOG_SHAPE = np.log(_RANDOM.gamma(2, 1, VARIATES)).astype(np.float32)
_SHIFT = _RANDOM.random(VARIATES, np.float32)


def band_keys(shingles: Shingles, rows: int) -> np.ndarray:
    """Bucket of each text in each band; texts without shingles get 0."""
    starts = np.flatnonzero(np.append(True, np.diff(shingles.row) != 0)[: len(shingles.row)])
    counts, log_weight = np.diff(np.append(starts, len(shingles.row))), np.log(shingles.weight)
    keys = np.zeros((rows, BANDS), np.uint64)
    if not len(starts):
        return keys
    present = shingles.row[starts]
    for sample in range(BANDS * BAND_SAMPLES):
        odd = np.uint64(0x9E3779B97F4A7C15 * (2 * sample + 1) % 2**64 | 1)
        at = ((shingles.shingle * odd) >> np.uint64(48)).astype(np.int64)
        scale, shift = _SCALE[at], _SHIFT[at]
        step = np.floor(log_weight / scale + shift)
        height = _LOG_SHAPE[at] - scale * (step - shift + 1)
        lowest = np.flatnonzero(height == np.repeat(np.minimum.reduceat(height, starts), counts))
        chosen = lowest[np.searchsorted(lowest, starts)]
        drawn = mix64(shingles.shingle[chosen] + step[chosen].astype(np.int64).astype(np.uint64))
        band = sample // BAND_SAMPLES
        keys[present, band] = mix64(keys[present, band] * np.uint64(5) + drawn + np.uint64(band))
    return keys


def _similarities(first: Shingles, second: Shingles, rows: int) -> np.ndarray:
    """Weighted Jaccard similarity of each row's two texts."""
    row, value = np.append(first.row, second.row), np.append(first.shingle, second.shingle)
    weight = np.append(first.weight, second.weight).astype(np.float64)
    order = np.lexsort((value, row))
    row, value, weight = row[order], value[order], weight[order]
    both = np.flatnonzero((row[1:] == row[:-1]) & (value[1:] == value[:-1]))
    shared = np.bincount(row[both], np.minimum(weight[both], weight[both + 1]), rows)
    return shared / np.maximum(np.bincount(row, weight, rows) - shared, 1e-30)


def similar_texts(pairs: DataFrame, texts: DataFrame, rarity, threshold: float) -> DataFrame:
    """``pairs`` (a, b) with ``alike``, whether their whole texts reach the threshold."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "first", BLOCK_BYTES // 2):
            one, two = (Shingles(batch.column(batch.schema.get_field_index(c)), rarity.value) for c in ("first", "second"))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(_similarities(one, two, len(batch)) >= threshold)], ["a", "b", "alike"])

    both = pairs.join(texts.toDF("a", "first"), "a").join(texts.toDF("b", "second"), "b")
    return both.select("a", "b", "first", "second").mapInArrow(verify, "a binary, b binary, alike boolean")


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The class of near-duplicates of every document.

    Takes ``doc_id`` and ``text``; other columns are ignored.  One row per
    input row: ``doc_id``, ``class_id``, the smallest id of the class, and
    ``class_size`` in rows.  Equal texts are always in one class, except that
    null and empty texts are in no class but their own id's.  Texts without any
    letter or digit are near-duplicates of equal texts only.  A null id stays null and never names a class that has others.
    """
    rows, texts = _classified_texts(docs, threshold)
    found = rows.select("doc_id", F.when(F.col("some"), F.col("key")).alias("key")).join(texts, "key", "left")
    return found.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size"))


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One document of each class, with all its columns: the one with the smallest id.

    Null and empty texts all stay.  Rows that repeat both id and
    text stay once.
    """
    texts = _classified_texts(docs, threshold)[1].select("key", "least", "stays")
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", text_key().alias("key")).join(texts, "key", "left")
    kept = rows.filter(F.col("stays").isNull() | (F.col("stays") & F.col("doc_id").eqNullSafe(F.col("least"))))
    return kept.withColumn("copy", F.row_number().over(Window.partitionBy("key", "doc_id").orderBy(F.lit(0)))).filter("copy = 1").select("row.*")


def _classified_texts(docs: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """All rows with the key of their text, and the class of each different text.

    ``least`` is the smallest id with that text, ``stays`` marks the text that
    has the smallest id of its class.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    rarity = spark.sparkContext.broadcast(word_rarity(texts))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BLOCK_BYTES):
            shingles = Shingles(batch.column(2), rarity.value)
            keys = pa.array(band_keys(shingles, len(batch)).view(np.int64).reshape(-1))
            some = pc.fill_null(pc.greater(pc.binary_length(batch.column(2)), 0), False)
            worded = pa.array(np.bincount(shingles.row, minlength=len(batch)) > 0)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), some, worded, pa.FixedSizeListArray.from_arrays(keys, BANDS).cast(pa.list_(pa.int64()))], ["doc_id", "key", "some", "worded", "bands"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    rows = texts.select("doc_id", text_key().alias("key"), "text").mapInArrow(sketch, f"doc_id {id_type}, key binary, some boolean, worded boolean, bands array<long>").checkpoint()
    members = rows.filter("worded").groupBy("key").agg(F.any_value("bands").alias("bands")).select("key", F.explode("bands").alias("band"))
    roots = connected_components(_verified_links(members, texts, rarity, threshold)).toDF("key", "root")
    named = rows.filter("some").groupBy("key").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("n")).join(roots, "key", "left")
    named = named.withColumn("root", F.coalesce("root", "key")).checkpoint()
    first = F.min(F.struct(F.col("least").isNull(), "least", "key"))["key"]
    classes = with_totals(named, "root", "key", class_id=F.min("least"), class_size=F.sum("n"), first=first)
    return rows, classes.select("key", "class_id", "class_size", "least", (F.col("key") == F.col("first")).alias("stays"))


def _block_links(texts: pa.Array, rarity: np.ndarray, threshold: float) -> np.ndarray:
    """For each text, the first text that it is linked to, directly or through others of the block."""
    shingles, n = Shingles(texts, rarity), len(texts)
    # A shingle that occurs twice counts as two, so that shared weight is a plain product.
    row, times = np.repeat(shingles.row, shingles.times), shingles.times
    level = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
    unit = mix64(np.repeat(shingles.shingle, times) + level.astype(np.uint64))
    weight = np.repeat(shingles.weight / times, times)
    total = np.bincount(row, weight, n)
    _, column, seen = np.unique(unit, return_inverse=True, return_counts=True)
    several = seen > 1
    number = np.cumsum(several) - 1
    kept = several[column]
    row, column, weight = row[kept], number[column[kept]], np.sqrt(weight[kept])
    order = np.argsort(column, kind="stable")
    row, column, weight = row[order], column[order], weight[order]
    shared = np.zeros((n, n), np.float32)
    for start in range(0, int(several.sum()), BLOCK_SHINGLES):
        lo, hi = np.searchsorted(column, [start, start + BLOCK_SHINGLES])
        part = np.zeros((n, BLOCK_SHINGLES), np.float32)
        part[row[lo:hi], column[lo:hi] - start] = weight[lo:hi]
        shared += part @ part.T
    alike = shared >= threshold * (total[:, None] + total - shared) - 1e-3
    np.fill_diagonal(alike, True)
    first = np.arange(n)
    while True:
        least = np.where(alike, first, n).min(1)
        if (least == first).all():
            return first
        first = least


def _verified_links(members: DataFrame, texts: DataFrame, rarity, threshold: float) -> DataFrame:
    """Links (a, b) that connect the texts which share a bucket and are similar."""

    def compare(block: pa.Table) -> pa.Table:
        first = _block_links(block["text"].combine_chunks(), rarity.value, threshold)
        linked = np.flatnonzero(first != np.arange(len(first)))
        return pa.table({"a": block["key"].take(pa.array(linked)), "b": block["key"].take(pa.array(first[linked]))})

    sizes = members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = members.join(sizes, "band").checkpoint()
    staged = texts.withColumn("key", text_key()).join(shared.select("key").distinct(), "key", "left_semi")
    staged = staged.groupBy("key").agg(F.any_value("text").alias("text")).checkpoint()

    mates = shared.filter(F.col("n") <= SMALL).groupBy("band").agg(F.collect_list("key").alias("keys"))
    pairs = mates.select(F.explode("keys").alias("a"), "keys").select("a", F.explode("keys").alias("b")).filter("a < b").distinct()
    near = similar_texts(pairs, staged, rarity, threshold).filter("alike").select("a", "b")

    chunks = F.ceil(F.col("n") / BLOCK_TEXTS)
    large = shared.filter(F.col("n") > SMALL).select("band", "key", F.pmod(F.xxhash64("key"), chunks).alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)).alias("other"))
    blocks = large.select("band", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).join(staged, "key")
    return near.union(blocks.groupBy("band", "i", "j").applyInArrow(compare, "a binary, b binary"))
