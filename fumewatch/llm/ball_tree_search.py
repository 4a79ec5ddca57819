"""Exact maximum inner product search with ball trees.

Candidates are dealt to shards of bounded size.  A task builds a ball tree over
its shard and runs branch and bound for a block of queries: a node's bound is
the query's product with the centre plus the radius times the query's norm,
nodes are entered in the order of their bounds, and a node is skipped when its
bound is below the query's kth score so far.  Each query first searches the
shard that holds its own row; the kth score found there goes with it to all
other shards, so that they prune from the start.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fumewatch.llm.vectors import FOUND, TopK, matrix, merged
from fumewatch.session import checkpoint_dir

SHARD_ROWS, BLOCK_QUERIES, LEAF_ROWS = 4096, 8192, 128
_MOST = np.iinfo(np.int64).max


def exact_products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole-numbered vectors as 64-bit integers (clipped to their range)."""
    largest = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * queries.shape[1]
    if largest < 2**53:  # every partial sum is exact in double precision
        return (queries @ rows.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(queries) @ whole(rows).T, -_MOST, _MOST).astype(np.int64)


class BallTree:
    """Nodes as (centre, radius, children or row range) over reordered rows."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.order, self.nodes = np.arange(len(rows)), []
        self._split(rows, 0, len(rows))
        self.ids, self.rows = ids[self.order], rows[self.order]
        self.centres = np.stack([n[0] for n in self.nodes])
        self.radii = np.array([n[1] for n in self.nodes])

    def _split(self, rows: np.ndarray, start: int, end: int) -> int:
        own = rows[self.order[start:end]]
        centre = own.mean(0)
        away = np.linalg.norm(own - centre, axis=1)
        number = len(self.nodes)
        self.nodes.append((centre, away.max(), (), start, end))
        if end - start > LEAF_ROWS and away.max() > 0:
            far = own[away.argmax()]
            side = own @ (own[np.linalg.norm(own - far, axis=1).argmax()] - far)
            self.order[start:end] = self.order[start:end][np.argsort(side, kind="stable")]
            middle = (start + end) // 2
            self.nodes[number] = (*self.nodes[number][:2], (self._split(rows, start, middle), self._split(rows, middle, end)), start, end)
        return number

    def search(self, queries: np.ndarray, best: TopK) -> None:
        """Offer all rows that can matter to the queries, which are handled together."""
        norms = np.linalg.norm(queries, axis=1)
        bounds = queries @ self.centres.T + norms[:, None] * self.radii
        bounds += 1 + 1e-9 * np.abs(bounds)  # rounding never hides a row
        waiting = [(0, np.arange(len(queries)))]
        while waiting:
            node, some = waiting.pop()
            some = some[bounds[some, node] >= best.least()[some]]
            if not len(some):
                continue
            _, _, children, start, end = self.nodes[node]
            if not children:
                best.add(some, exact_products(queries[some], self.rows[start:end]), self.ids[start:end])
                continue
            left, right = children
            left_first = bounds[some, left] >= bounds[some, right]
            for near, far, part in ((left, right, some[left_first]), (right, left, some[~left_first])):
                waiting += [(far, part), (near, part)]  # the nearer child is taken up first


def _distinct(ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Positions of one row for each id: the smallest vector."""
    order = np.lexsort((*rows.T[::-1], ids))
    return order[np.append(True, np.diff(ids[order]) != 0)] if len(ids) else order


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k candidates with the largest inner product for every query.

    Both tables have ``vec_id`` and ``embedding``, an array of whole-numbered
    doubles without nulls.  A query meets only vectors of its own length, and
    not those with its own id; rows that repeat an id count once (the smallest
    vector).  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``,
    ties to the smaller id; a query without candidates gives no row.
    """
    checkpoint_dir(vectors.sparkSession)
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    dealt = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n))
    upto = lambda n: F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))
    lowest = F.lit(-_MOST)
    rows = vectors.select("vec_id", "embedding", F.size("embedding").alias("width"), dealt(shards, 0).alias("shard"))
    asked = queries.select("vec_id", "embedding", F.size("embedding").alias("width"), dealt(shards, 0).alias("home"), dealt(blocks, 1).alias("block"))

    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(candidates) or not len(queries):
            return TopK(np.zeros(0, np.int64), k, np.zeros(0, np.int64)).table()
        (ids, found), (own, wanted) = ((t["vec_id"].to_numpy(), matrix(t["embedding"])) for t in (candidates, queries))
        one, each = _distinct(ids, found), _distinct(own, wanted)
        best = TopK(own[each], k, queries["least"].to_numpy()[each])
        BallTree(ids[one], found[one]).search(wanted[each], best)
        return best.table()

    def searched(queries: DataFrame) -> DataFrame:
        keys = ("width", "shard", "block")
        copies = rows.withColumn("block", F.explode(upto(blocks)))
        apart = queries.toDF(*queries.columns)  # both sides can stem from one table
        return copies.groupBy(*keys).cogroup(apart.groupBy(*keys)).applyInArrow(search, FOUND.format("long"))

    at_home = searched(asked.withColumn("shard", F.col("home")).withColumn("least", lowest)).checkpoint()
    known = at_home.select("query_id", F.when(F.size("found") == k, -F.element_at("found", -1)["order"]).otherwise(lowest).alias("least"))
    others = F.filter(upto(shards), lambda s: s != F.col("home"))
    away = asked.join(known, F.col("vec_id") == F.col("query_id")).withColumn("shard", F.explode(others))
    return merged(at_home.union(searched(away)), k)
