"""Best-fit-decreasing packing of token ids into fixed-length rows.

Each task packs the documents of its partition chunk by chunk.  The longest
pieces go first, each into the open row with the least room that still holds
it; a segment tree over capacities finds that row in logarithmic time.
Documents longer than a row fill whole rows, and only their rest is packed.
No document moves between tasks, so nothing is shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fumewatch.llm.segments import Vocabulary, worker_id_table
from fumewatch.llm.text import slices

# Tokens packed together: many rows to choose from, little memory.
CHUNK_TOKENS = 1 << 21


class CapacityTree:
    """Segment tree over the capacities 0 to ``most``, counting open rows of each."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.counts = [0] * (2 * self.leaves)

    def add(self, capacity: int, n: int) -> None:
        node = self.leaves + capacity
        while node:
            self.counts[node] += n
            node >>= 1

    def smallest(self, least: int) -> int | None:
        """The smallest capacity of an open row that is at least ``least``."""
        node = self.leaves + least
        if self.counts[node]:
            return least
        while node > 1 and (node & 1 or not self.counts[node + 1]):
            node >>= 1
        if node <= 1:
            return None
        node += 1
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_decreasing(lengths: np.ndarray, width: int) -> list[list[int]]:
    """Rows of item numbers, each row's lengths adding up to at most ``width``."""
    tree, rows, open_rows = CapacityTree(width), [], defaultdict(list)
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        room = tree.smallest(length)
        if room is None:
            rows.append([])
            room, row = width, len(rows) - 1
        else:
            row = open_rows[room].pop()
            tree.add(room, -1)
        rows[row].append(item)
        if room > length:
            open_rows[room - length].append(row)
            tree.add(room - length, 1)
    return rows


def _packed(ids: np.ndarray, offsets: np.ndarray, doc_ids: pa.Array, width: int, pad_id: int) -> pa.RecordBatch:
    """Rows for the documents whose ids lie between consecutive offsets."""
    lengths = np.diff(offsets)
    pieces = -(-lengths // width)
    doc = np.repeat(np.arange(len(lengths)), pieces)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * width
    size = np.minimum(lengths[doc] - start, width)
    rows = best_fit_decreasing(size, width)
    order, counts = np.concatenate(rows).astype(np.int64), np.array([len(r) for r in rows])
    size, start, doc = size[order], start[order], doc[order]
    row_ends = np.cumsum(counts)
    before = np.cumsum(size) - size
    place = before - np.repeat(before[row_ends - counts], counts)  # of a piece in its row
    row = np.repeat(np.arange(len(rows)), counts)
    within = np.arange(size.sum()) - np.repeat(before, size)
    matrix = np.full(len(rows) * width, pad_id, ids.dtype)
    positions = np.zeros(len(rows) * width, "<u4")
    target = np.repeat(row * width + place, size) + within
    matrix[target] = ids[np.repeat(offsets[doc] + start, size) + within]
    positions[target] = within
    binary = lambda values: pa.Array.from_buffers(pa.binary(width * values.itemsize), len(rows), [None, pa.py_buffer(values)]).cast(pa.binary())
    listed = lambda values, n: pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n)), pa.int32()), values)
    bounds = np.insert(place + size, row_ends - counts, 0).astype(np.int32)
    columns = [binary(matrix), binary(positions), listed(pa.array(bounds), counts + 1), listed(doc_ids.take(pa.array(doc)), counts), listed(pa.array(start), counts)]
    return pa.RecordBatch.from_arrays(columns, ["token_ids", "position_ids", "cu_seqlens", "doc_ids", "doc_starts"])


def pack_best_fit(docs: DataFrame, definition: bytes, end_id: int, width: int = 2048, pad_id: int = 0) -> DataFrame:
    """Pack all documents into rows of ``width`` token ids.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Every row of the
    table is a document of its own, repeats and null ids included; a null text
    is empty and holds only ``end_id``, which closes each document.  Returns
    per packed row: ``sequence_id``; ``token_ids``, a matrix row of
    little-endian unsigned ids (16-bit if the vocabulary allows, else 32-bit),
    padded with ``pad_id``; ``position_ids`` (32-bit), which restart at 0 with
    each segment; ``cu_seqlens``, the cumulative segment lengths from 0; and
    each segment's document and first token in it (``doc_ids``,
    ``doc_starts``), from which documents can be restored without loss.  An
    empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, held, tokens = worker_id_table(shared.value), [], 0

        def flush() -> pa.RecordBatch:
            lengths = np.concatenate([n for _, n, _ in held])
            doc_ids = pa.concat_arrays([d for _, _, d in held])
            return _packed(np.concatenate([i for i, _, _ in held]), np.append(0, np.cumsum(lengths)), doc_ids, width, pad_id)

        for batch in slices(batches, "text"):
            values, offsets = table(batch.column("text"))
            held.append((np.insert(values, offsets[1:], end_id), np.diff(offsets) + 1, batch.column("doc_id")))
            tokens += len(held[-1][0])
            if tokens >= CHUNK_TOKENS:
                yield flush()
                held, tokens = [], 0
        if held:
            yield flush()

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = f"token_ids binary, position_ids binary, cu_seqlens array<int>, doc_ids array<{id_type}>, doc_starts array<long>"
    return rows.mapInArrow(pack, schema).select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def end_of_text_id(definition: bytes) -> int:
    """Id of the vocabulary's first special token."""
    return min(Vocabulary(definition).special.values())
