"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on the driver to a bounded sample and has a bounded size;
every vector is then filed under one of its leaves.  A query walks the tree
best bin first: a priority queue holds the nodes seen so far, the one whose
centre has the largest inner product with the query is opened next, and the
leaves met first are searched in full.

How many leaves are enough is measured, not guessed.  The true neighbours of a
bounded number of calibration queries are found by brute force over all rows,
and the visit is widened leaf by leaf until it holds the wanted share of them.
A query whose first leaves are small goes on until they hold enough rows.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fumewatch.llm.vectors import FOUND, TopK, matrix, merged
from fumewatch.session import checkpoint_dir

# Leaves grow with the square root of the table, up to about MOST_SAMPLED / LEAF_SAMPLE.
LEAST_SAMPLED, MOST_SAMPLED, LEAST_LEAVES = 16_384, 65_536, 128
BRANCHES, LEAF_SAMPLE = 8, 16
CALIBRATION_QUERIES = 200
CHUNK_ROWS, BLOCK_QUERIES = 8192, 8192


class KMeansTree:
    """Centres of all nodes, and for each node its children or its leaf number."""

    def __init__(self, sample: np.ndarray, leaf_rows: int):
        self.centres, self.children, self.leaf = [], [], []
        self.random, self.leaves = np.random.default_rng(0), 0
        self._grow(sample, leaf_rows)
        self.centres = np.stack(self.centres)
        del self.random

    def _grow(self, rows: np.ndarray, leaf_rows: int) -> int:
        node = len(self.centres)
        self.centres.append(rows.mean(0))
        self.children.append([])
        self.leaf.append(-1)
        group = self._clusters(rows) if len(rows) > leaf_rows else np.zeros(len(rows), int)
        if group.max() == 0:
            self.leaf[node], self.leaves = self.leaves, self.leaves + 1
        else:
            self.children[node] = [self._grow(rows[group == g], leaf_rows) for g in np.unique(group)]
        return node

    def _clusters(self, rows: np.ndarray) -> np.ndarray:
        centres = np.unique(rows[self.random.choice(len(rows), BRANCHES, replace=False)], axis=0)
        for _ in range(8):
            group = (rows @ centres.T - (centres**2).sum(1) / 2).argmax(1)
            present = np.unique(group)
            centres = np.stack([rows[group == g].mean(0) for g in present])
        return np.unique((rows @ centres.T - (centres**2).sum(1) / 2).argmax(1), return_inverse=True)[1]

    def file(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row: down the tree by the nearest centre."""
        out, waiting = np.zeros(len(rows), np.int64), [(0, np.arange(len(rows)))]
        while waiting:
            node, some = waiting.pop()
            if self.leaf[node] >= 0:
                out[some] = self.leaf[node]
                continue
            centres = self.centres[self.children[node]]
            group = (rows[some] @ centres.T - (centres**2).sum(1) / 2).argmax(1)
            waiting += [(child, some[group == g]) for g, child in enumerate(self.children[node]) if (group == g).any()]
        return out

    def visit(self, query: np.ndarray, leaves_wanted: int, sizes: np.ndarray | None = None, rows_wanted: int = 0) -> list[int]:
        """The first leaves, best bin first: as many as wanted, and more until their ``sizes`` add up to the wanted rows."""
        products = (self.centres @ query).tolist()
        queue, leaves, rows = [(-products[0], 0)], [], 0
        while queue and (len(leaves) < leaves_wanted or rows < rows_wanted):
            _, node = heapq.heappop(queue)
            if self.leaf[node] >= 0:
                leaves.append(self.leaf[node])
                rows += 0 if sizes is None else sizes[self.leaf[node]]
            for child in self.children[node]:
                heapq.heappush(queue, (-products[child], child))
        return leaves


def _offer(best: TopK, some: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
    """Offer rows to queries; equal vectors get exactly equal scores."""
    rough = queries[some] @ rows.T
    k = min(best.k + 1, rough.shape[1])
    least = np.maximum(np.partition(rough, -k, axis=1)[:, -k], best.least()[some])
    near = rough >= (least - 1e-9 * (1 + np.abs(least)))[:, None] if np.isfinite(least).all() else np.ones(rough.shape, bool)
    row, col = np.nonzero(near)
    scores = np.full(rough.shape, -np.inf)
    # Matrix products round by position; a product of its own for each pair does not.
    for i in range(0, len(row), 1 << 16):
        r, c = row[i : i + (1 << 16)], col[i : i + (1 << 16)]
        scores[r, c] = (queries[some[r]] * rows[c]).sum(1)
    best.add(some, scores, ids)


def _true_neighbours(index: DataFrame, queries: pa.Table, k: int) -> list[list[int]]:
    """Leaves of the k nearest of each query among all rows, by brute force."""
    own, wanted = queries["vec_id"].to_numpy(), matrix(queries["embedding"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, leaf_of = TopK(own, k, np.full(len(own), -np.inf)), {}
        for batch in batches:
            ids, leaves = batch.column("vec_id").to_numpy(), batch.column("leaf").to_numpy()
            for i in range(0, len(ids), CHUNK_ROWS):
                _offer(best, np.arange(len(own)), wanted, ids[i : i + CHUNK_ROWS], matrix(batch.column("embedding").slice(i, CHUNK_ROWS)))
            kept = np.isin(ids, best.ids[best.filled])
            leaf_of.update(zip(ids[kept].tolist(), leaves[kept].tolist(), strict=True))
        query, rank = np.nonzero(best.filled)
        found = best.ids[query, rank]
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(-best.scores[query, rank]), pa.array(found), pa.array([leaf_of[i] for i in found.tolist()], pa.int64())], ["query", "order", "vec_id", "leaf"])

    found = index.mapInArrow(scan, "query long, order double, vec_id long, leaf long")
    nearest = found.groupBy("query").agg(F.slice(F.array_sort(F.collect_list(F.struct("order", "vec_id", "leaf"))), 1, k)["leaf"].alias("leaves"))
    return [(r["query"], r["leaves"]) for r in nearest.collect()]


def approximate_top_k(vectors: DataFrame, queries: DataFrame, k: int, recall: float = 0.95) -> DataFrame:
    """About the k candidates with the largest inner product for every query.

    Both tables have ``vec_id`` (unique) and ``embedding``, arrays of doubles
    without nulls.  A query meets only vectors of its own length; each length has a
    tree of its own.  ``recall`` is the share of true neighbours that
    the calibration queries must reach; at 1.0 the visit covers all that they
    need.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    inner product in double precision, ties to the smaller id; a query is not
    its own candidate.  An empty table gives no rows.

    A tree is fitted to at most ``MOST_SAMPLED`` vectors.  Its leaves grow in number
    with the square root of the table, so a query meets a shrinking part of it; a leaf
    with many rows is searched in chunks.
    """
    checkpoint_dir(vectors.sparkSession)
    width = F.size("embedding")
    found = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    for (length,) in queries.select(width).distinct().collect():
        found = found.union(_search_tree(vectors.filter(width == length), queries.filter(width == length), k, recall))
    return found


def _search_tree(vectors: DataFrame, queries: DataFrame, k: int, recall: float) -> DataFrame:
    """:func:`approximate_top_k` for vectors of one length."""
    spark, leaves = vectors.sparkSession, max(LEAST_LEAVES, math.isqrt(vectors.count()) // 2)
    by_hash = lambda table, n, salt: table.select("vec_id", "embedding").orderBy(F.xxhash64("vec_id", F.lit(salt)), "vec_id").limit(n).toArrow()
    sample = by_hash(vectors, min(MOST_SAMPLED, max(LEAST_SAMPLED, 32 * leaves)), 0)
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = spark.sparkContext.broadcast(KMeansTree(matrix(sample["embedding"]), max(LEAF_SAMPLE, len(sample) // (leaves // 2))))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaf", pa.array(tree.value.file(matrix(batch.column("embedding")))))

    index = vectors.select("vec_id", "embedding").mapInArrow(file, "vec_id long, embedding array<double>, leaf long").checkpoint()
    asked = by_hash(queries, CALIBRATION_QUERIES, 1)
    wanted = matrix(asked["embedding"]) if len(asked) else None
    needed = []
    for query, leaves in _true_neighbours(index, asked, k) if len(asked) else []:
        place = {leaf: i + 1 for i, leaf in enumerate(tree.value.visit(wanted[query], tree.value.leaves))}
        needed += [place[leaf] for leaf in leaves]
    visits = int(np.quantile(needed, recall, method="higher")) if needed else 1

    # One row per leaf.
    counts = index.groupBy("leaf").count().collect()
    leaf_rows = np.zeros(tree.value.leaves, np.int64)
    for r in counts:
        leaf_rows[r["leaf"]] = r["count"]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # One row more than k, as a query may meet itself.
            leaves = [tree.value.visit(q, visits, leaf_rows, k + 1) for q in matrix(batch.column("embedding"))]
            yield batch.append_column("leaves", pa.array(leaves, pa.list_(pa.int64())))

    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        best = TopK(queries["vec_id"].to_numpy(), k, np.full(len(queries), -np.inf))
        if len(candidates) and len(queries):
            _offer(best, np.arange(len(queries)), matrix(queries["embedding"]), candidates["vec_id"].to_numpy(), matrix(candidates["embedding"]))
        return best.table()

    sizes = F.broadcast(spark.createDataFrame([(r["leaf"], -(-r["count"] // CHUNK_ROWS)) for r in counts], "leaf long, chunks long"))
    upto = lambda n: F.sequence(F.lit(0).cast("long"), n - 1)
    blocks = F.lit(max(1, -(-queries.count() // BLOCK_QUERIES))).cast("long")
    rows = index.join(sizes, "leaf").select("vec_id", "embedding", "leaf", F.pmod(F.xxhash64("vec_id"), "chunks").alias("chunk"), F.explode(upto(blocks)).alias("block"))
    routed = queries.select("vec_id", "embedding").mapInArrow(route, "vec_id long, embedding array<double>, leaves array<long>")
    routed = routed.select("vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), blocks).alias("block"), F.explode("leaves").alias("leaf"))
    routed = routed.join(sizes, "leaf").withColumn("chunk", F.explode(upto(F.col("chunks"))))
    keys = ("leaf", "chunk", "block")
    found = rows.groupBy(*keys).cogroup(routed.toDF(*routed.columns).groupBy(*keys)).applyInArrow(search, FOUND.format("double"))
    return merged(found, k)
