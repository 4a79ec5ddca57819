"""Connected components of a graph that no machine has to hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fumewatch.session import checkpoint_dir


# Rows of one key are dealt to up to this many tasks where a result for the key joins them.
PARTS = 64


def with_totals(rows: DataFrame, key: str, spread: str, **totals: Column) -> DataFrame:
    """``rows`` with aggregates over their ``key``, which may hold any part of all rows.

    The aggregates combine before they are shuffled.  They come back once for each
    part that the key's rows are dealt to by ``spread``, so no task gets them all.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(spread), F.lit(PARTS)))
    found = dealt.groupBy(key).agg(*(value.alias(name) for name, value in totals.items()), F.collect_set("_part").alias("_part"))
    return dealt.join(found.withColumn("_part", F.explode("_part")), [key, "_part"]).drop("_part")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node but the roots.

    ``edges`` has the columns ``a`` and ``b`` of any one ordered type.  In each
    round every node links its larger neighbours, and then itself and its
    smaller ones, to the smallest node it sees; a few rounds leave one star for
    each component.  The links of a star's centre are spread over tasks.  Rounds
    are checkpointed.
    """
    checkpoint_dir(edges.sparkSession)
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("root", "node")).toDF("u", "v")
        seen = with_totals(both, "u", "v", m=F.min("v")).filter("v > u")
        larger = seen.select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        seen = with_totals(larger, "u", "v", m=F.min("v"))
        smaller = seen.select(F.col("v").alias("u"), "m").union(seen.select("u", "m")).filter("u <> m").distinct()
        edges = smaller.toDF("node", "root").checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        before = now
