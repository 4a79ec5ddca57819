"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected ``target / source size`` times in the
mix.  The expected copies are summed along the source's documents, one offset
is added to all sums, and a document is taken once for each whole number that
its sum crosses.  Documents run from the smallest up to the largest and back
down, so a source's taken words stay close to its target whatever its sizes.

Positions come from a two-level ordered scan, so a source that holds a third of
all documents is spread over many tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fumewatch.operators.ordered import sequence_number
from fumewatch.session import checkpoint_dir

KEYS = ("doc_id", "source", "size")


def word_count(column: str = "text"):
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(column).cast("string"), F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def mixture_targets(sizes: Mapping[str | None, int], weights: Sequence[float], total: float, most: float) -> dict[str | None, float]:
    """Each source's target: ``total`` times all sizes, shared by weight.

    Weights go round over the sources by code point, null last.  No target
    exceeds ``most`` times its source's size; the excess is shared among the
    other sources by weight until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, rest, open_sources = dict.fromkeys(order, 0.0), total * sum(sizes.values()), set(order)
    while open_sources:
        unit = rest / sum(weight[s] for s in order if s in open_sources)
        full = [s for s in order if s in open_sources and weight[s] * unit > most * sizes[s]]
        for s in full or order:
            if s in open_sources:
                targets[s] = most * sizes[s] if full else weight[s] * unit
        if not full:
            break
        rest -= sum(most * sizes[s] for s in full)
        open_sources -= set(full)
    return targets


def sampling_plan(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), total: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """How often each document is taken.

    Takes ``doc_id``, ``source`` and ``text``; other columns are ignored.  One
    row per input row: ``doc_id``, ``source``, ``size`` in words, the source's
    ``source_size`` and ``target``, and ``copies``.  A null source is a source
    of its own, a null text has no words, and rows that agree in id, source
    and size have places of their own.  The same rows and seed give the same
    plan, however they are partitioned.  Sources pass through the driver as
    one row each, as the weights do.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    sized = docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count().alias("size"))
    # Rows that agree in all keys are spread over tasks by their number.
    sized = sized.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows")).collect()
    targets = mixture_targets({r["source"]: r["source_size"] for r in sources}, weights, total, most)
    # Offsets are multiples of 2^-20, so sums of whole numbers and offsets are exact.
    table = [(r["source"], r["source_size"], r["rows"], targets[r["source"]], zlib.crc32(f"{seed}:{r['source']}".encode()) % (1 << 20) / (1 << 20)) for r in sources]
    by_source = spark.createDataFrame(table, "_source string, source_size long, rows long, target double, shift double")
    ranked = sequence_number(sized, ["source"], ["size", "doc_id", "_row"], "rank").join(F.broadcast(by_source), F.col("source").eqNullSafe(F.col("_source")))
    rank = F.col("rank")
    place = F.when(rank % 2 == 1, F.expr("(rank + 1) div 2")).otherwise(F.col("rows") + 1 - F.expr("rank div 2"))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    crossed = F.floor(place * expected + F.col("shift")) - F.floor((place - 1) * expected + F.col("shift"))
    return ranked.select(*KEYS, "source_size", "target", F.least(crossed, F.ceil(expected)).cast("long").alias("copies"))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix: every row as often as the plan takes it, with all its columns."""
    units = sampling_plan(docs, **options).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("rows"), F.sum("copies").alias("copies")).filter("copies > 0").checkpoint()
    shares = units.select(*(F.col(k).alias(f"__{k}") for k in KEYS), F.expr("copies div rows").alias("__copies"), F.expr("copies % rows").alias("__more"))
    same = F.col("doc_id").eqNullSafe(F.col("__doc_id")) & F.col("source").cast("string").eqNullSafe(F.col("__source")) & (word_count() == F.col("__size"))
    row = F.struct(*(F.col(c) for c in docs.columns)).alias("__row")
    taken = docs.join(shares.filter("__more = 0"), same).select(row, "__copies")
    uneven = shares.filter("__more > 0")
    if not uneven.isEmpty():
        # The first rows of a unit, by text, are taken once more than the others.
        some = docs.join(uneven, same).select(row, *uneven.columns, F.xxhash64("text").alias("__text")).withColumn("__tie", F.monotonically_increasing_id())
        numbered = sequence_number(some, ["__doc_id", "__source", "__size"], ["__text", "__tie"], "__number")
        taken = taken.union(numbered.select("__row", F.col("__copies") + (F.col("__number") <= F.col("__more")).cast("long")))
    copied = taken.filter("__copies > 0").select("__row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__copies"))))
    return copied.select(*(F.col("__row")[c].alias(c) for c in docs.columns))
