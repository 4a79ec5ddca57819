"""Packing documents into fixed windows that keep a mixture of sources.

Deficit round-robin over one queue per source.  In every round, a round being
one window of tokens, a source is owed its share of the window.  It sends the
documents that it has been owed in full and carries the rest over as its
deficit.  When a queue runs dry the others share its part.  Documents stay whole
but for the edges of windows; only those longer than a window are queued in
parts of one window, so that none holds up the mixture.  At the end of any round
a source has been sent all that it is owed but for less than a window.

The round in which a document goes follows from the tokens up to its end in its
source.  Its place is the number of tokens that go before it, a running sum over
rounds, sources and queues that is spread over all tasks, so deficits carry
across windows and partitions without tasks waiting for each other.

Token ids are written once to the checkpoint folder, by column, so that the steps
which place documents read only their lengths.  From there on a lost executor costs
only the tasks it held, and positions cannot change on a rerun.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fumewatch.llm.segments import worker_id_table
from fumewatch.llm.text import slices
from fumewatch.operators.ordered import running_sum
from fumewatch.session import stored
from fumewatch.sources.sinks import sized_broadcast


def tokenized(docs: DataFrame, definition: bytes, end_id: int, window: int) -> DataFrame:
    """Token ids of every row in parts of at most ``window``, each text followed by ``end_id``, stored.

    Takes the columns ``doc_id``, ``source`` and ``text``.  ``item`` numbers the
    parts, ``start`` is where one begins in its document and ``n`` its length.
    ``task`` and ``before`` say where it stands in its source's queue: the
    partition, and the tokens of the same source before it there.  ``ids``
    holds little-endian ids of ``width`` bytes.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, task = worker_id_table(shared.value), TaskContext.get().partitionId()
        seen: dict[str | None, int] = defaultdict(int)
        items = task << 40
        for batch in slices(batches, "text"):
            values, offsets = table(batch.column("text"))
            with_end = np.insert(values, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            tokens = np.diff(offsets)
            parts = -(-tokens // window)
            doc = np.repeat(np.arange(len(tokens)), parts)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)) * window
            lengths, before = np.minimum(tokens[doc] - start, window), []
            for source, n in zip(batch.column("source").take(pa.array(doc)).to_pylist(), lengths.tolist(), strict=True):
                before.append(seen[source])
                seen[source] += n
            width = with_end.dtype.itemsize
            bounds = np.append(offsets[doc] + start, offsets[-1]) * width
            ids = pa.Array.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(with_end))])
            columns = [batch.column("doc_id").take(pa.array(doc)), batch.column("source").take(pa.array(doc)), items + np.arange(len(doc)), np.full(len(doc), task),
                       np.array(before, np.int64), start, lengths, tokens[doc], np.full(len(doc), width), ids.cast(pa.binary())]
            items += len(doc)
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns],
                                             ["doc_id", "source", "item", "task", "before", "start", "n", "doc_tokens", "width", "ids"])

    rows = docs.select("doc_id", F.col("source").cast("string").alias("source"), F.col("text").cast("string").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, source string, item long, task long, before long, start long, n long, doc_tokens long, width long, ids binary"
    return stored(rows.mapInArrow(encode, schema))


def owed_by_round(totals: Mapping[str | None, int], window: int, weights: Mapping[str | None, float] | None = None) -> dict[str | None, tuple[list[float], list[float]]]:
    """What each source has been owed by when: tokens, and the rounds after which they were reached.

    ``totals`` are the tokens of each source, ``weights`` its target share of a
    window (default: its share of all tokens).  Between two points a source is
    owed evenly; a point lies where a queue runs dry.  Sources without a weight
    follow when all others are dry.
    """
    left = {s: float(n) for s, n in totals.items() if n}
    points = {s: ([0.0], [0.0]) for s in left}
    now = 0.0
    while left:
        share = {s: float(weights.get(s, 0)) if weights else float(totals[s]) for s in left}
        if not any(share.values()):
            share = dict(left)
        a_round = {s: window * x / sum(share.values()) for s, x in share.items()}
        first_dry = min((s for s in left if a_round[s]), key=lambda s: left[s] / a_round[s])
        spent = left[first_dry] / a_round[first_dry]
        now += spent
        for s in list(left):
            left[s] -= spent * a_round[s]
            if s == first_dry or left[s] < 0.5:
                del left[s]
            points[s][0].append(totals[s] - left.get(s, 0.0))
            points[s][1].append(now)
    return points


def cut_runs(runs: tuple[np.ndarray, ...], edges: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs cut in two where an edge (one for each run) lies inside them."""
    row, at, length, place = runs
    left = edges - place
    inside = (left > 0) & (left < length)
    tail = (row[inside], (at + left)[inside], (length - left)[inside], edges[inside])
    return tuple(np.concatenate(x) for x in zip((row, at, np.where(inside, left, length), place), tail, strict=True))


def tail_windows(tokens: int, window: int) -> list[int]:
    """Starts of the sequences that hold the last ``tokens % window`` tokens.

    Their lengths are the descending powers of two in the remainder: a
    sequence whose length is a power of two needs no padding.
    """
    start, starts = tokens - tokens % window, []
    while start < tokens:
        starts.append(start)
        start += 1 << ((tokens - start).bit_length() - 1)
    return starts


def pack_mixture(docs: DataFrame, definition: bytes, end_id: int = 1, window: int = 2048, weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """Pack every document into sequences of ``window`` tokens that mix sources.

    Takes ``doc_id``, ``source`` and ``text``; other columns are ignored.  Each
    row is one document, repeated rows and null ids included; a null text is
    empty and a null source is a source of its own.  Returns one row per piece:
    ``doc_id``, ``source``, ``start`` and ``length`` in the document's ids,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and
    ``token_ids`` (little-endian unsigned 32-bit).  Only the last windows are
    shorter than ``window``; their lengths are powers of two.  An empty table
    gives no rows.

    The driver sees one row per source, the same size as the mixture itself.
    """
    tokens = tokenized(docs, definition, end_id, window)
    sums = tokens.groupBy("task", "source").agg(F.sum("n").alias("n"))
    earlier = Window.partitionBy("source").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select(F.col("task").alias("_task"), F.col("source").alias("_source"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("carried"))
    totals = {r["source"]: r["n"] for r in sums.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    owed, last = owed_by_round(totals, window, weights), sum(totals.values())
    numbers = {s: i for i, s in enumerate(sorted(totals, key=lambda s: (s is None, s or "")))}
    tail = np.array(tail_windows(last, window), np.int64)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queue = np.array([numbers[s] for s in batch.column("source").to_pylist()], np.int64)
            end, rounds = batch.column("end").to_numpy(), np.zeros(len(batch))
            for source, number in numbers.items():
                mine = queue == number
                rounds[mine] = np.ceil(np.interp(end[mine], *owed[source]))
            yield pa.RecordBatch.from_arrays([batch.column("item"), pa.array(rounds.astype(np.int64)), pa.array(queue), batch.column("end"), batch.column("n")], ["item", "round", "queue", "end", "n"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids"):
            begin, n, ahead = (batch.column(c).to_numpy() for c in ("start", "n", "ahead"))
            runs = cut_runs((np.arange(len(n)), begin, n, ahead), ahead - ahead % window + window)
            for start in tail.tolist():
                runs = cut_runs(runs, np.full(len(runs[3]), start))
            order = np.lexsort((runs[1], runs[0]))
            row, at, length, place = (x[order] for x in runs)
            in_tail = np.searchsorted(tail, place, side="right")
            first = np.where(in_tail > 0, np.append(tail, 0)[in_tail - 1], place - place % window)
            sequence = np.where(in_tail > 0, last // window + in_tail - 1, place // window)
            # Sorted pieces follow each other as the ids do, so the ids are cut without copying them piece by piece.
            ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), f"<u{batch.column('width')[0].as_py()}").astype("<u4")
            cuts = np.concatenate([np.zeros(1, np.int64), np.cumsum(length)]) * 4
            pieces = pa.Array.from_buffers(pa.large_binary(), len(length), [None, pa.py_buffer(cuts), pa.py_buffer(ids)]).cast(pa.binary())
            taken = [batch.column(c).take(pa.array(row)) for c in ("doc_id", "source", "doc_tokens")]
            columns = [*taken[:2], pa.array(at), pa.array(length), taken[2], pa.array(sequence), pa.array(place - first), pieces]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "source", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"])

    queued = tokens.select("item", "source", "task", "before", "n").join(sized_broadcast(carried), (F.col("task") == F.col("_task")) & F.col("source").eqNullSafe(F.col("_source")))
    queued = queued.select("item", "source", (F.col("before") + F.col("carried") + F.col("n")).alias("end"), "n")
    turns = queued.mapInArrow(turn, "item long, round long, queue long, end long, n long")
    places = running_sum(turns, [], ["round", "queue", "end"], "n", "ahead").select("item", "ahead")
    rows = tokens.join(places.hint("shuffle_hash"), "item").select("doc_id", "source", "start", "n", "doc_tokens", "width", "ids", "ahead")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(place, f"doc_id {id_type}, source string, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary")
