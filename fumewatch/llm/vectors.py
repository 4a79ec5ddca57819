"""Shared pieces of the vector searches: clean vectors, running top-k, merging."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOUND = "query_id long, found array<struct<order:{0},vec_id:long>>"


def usable_vectors(table: DataFrame, nonzero: bool = False) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows that can be searched.

    Rows with a null id, a null vector or a null or non-finite component take
    no part, nor do zero vectors if ``nonzero``.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("embedding")).filter(finite & F.col("vec_id").isNotNull())
    return rows.filter(F.exists("embedding", lambda x: x != 0)) if nonzero else rows


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as rows."""
    flat = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


class TopK:
    """The k best (score, id) pairs of each query, ties to the smaller id.

    ``floor`` is a score that k candidates elsewhere are known to reach; what
    is below it is not kept.
    """

    def __init__(self, own: np.ndarray, k: int, floor: np.ndarray):
        self.own, self.k, self.floor = own, k, floor
        lowest = np.iinfo(floor.dtype).min if floor.dtype.kind == "i" else -np.inf
        self.scores = np.full((len(own), k), lowest, floor.dtype)
        self.ids = np.zeros((len(own), k), np.int64)
        self.filled = np.zeros((len(own), k), bool)

    def least(self) -> np.ndarray:
        """The score that a candidate must reach to matter, for each query."""
        return np.maximum(self.scores[:, -1], self.floor)

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer every id to each of these queries."""
        least = self.least()[queries]
        if scores.shape[1] > self.k + 1:  # one more, as a query may meet itself
            least = np.maximum(least, np.partition(scores, -self.k - 1, axis=1)[:, -self.k - 1])
        row, col = np.nonzero((scores >= least[:, None]) & (ids != self.own[queries][:, None]))
        if not len(row):
            return
        old_row, old_col = np.nonzero(self.filled[queries])
        old = queries[old_row], old_col
        row, score, vec = np.append(row, old_row), np.append(scores[row, col], self.scores[old]), np.append(ids[col], self.ids[old])
        # ~score descends as score ascends, also for the smallest integer
        order = np.lexsort((vec, ~score if score.dtype.kind == "i" else -score, row))
        row, score, vec = row[order], score[order], vec[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        keep = rank < self.k
        at = queries[row[keep]], rank[keep]
        self.scores[at], self.ids[at], self.filled[at] = score[keep], vec[keep], True

    def table(self) -> pa.Table:
        """One row per query with its pairs, best first; ``order`` is the negated score."""
        values = pa.StructArray.from_arrays([pa.array(-self.scores[self.filled]), pa.array(self.ids[self.filled])], ["order", "vec_id"])
        offsets = np.append(0, np.cumsum(self.filled.sum(1))).astype(np.int32)
        return pa.table({"query_id": pa.array(self.own, pa.int64()), "found": pa.ListArray.from_arrays(pa.array(offsets), values)})


def merged(found: DataFrame, k: int) -> DataFrame:
    """The k best of all partial results of each query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``."""
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, k).alias("found"))
    ranked = best.select("query_id", F.posexplode("found").alias("rank", "pair"))
    return ranked.select("query_id", (F.col("rank") + 1).cast("int").alias("rank"), "pair.vec_id", (-F.col("pair.order")).alias("score"))
