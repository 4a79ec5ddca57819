"""Benchmark passages in training texts, found with suffix arrays.

Every task sorts the word suffixes of its share of the texts into suffix arrays
and looks up each suffix of the benchmark items by binary search.  Neighbouring
finds join into the longest verbatim matches.  No text is shuffled.

A window is ``window`` successive words of an item; an item with fewer words, but
not none, is one window.  Words are runs of letters and digits, ASCII case ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from fumewatch.llm.text import Words, slices
from fumewatch.llm.word_index import WordIndex, item_blocks
from fumewatch.session import stored

# Words in one suffix array.
ARRAY_WORDS = 1 << 20


class TestSuffixes:
    """The distinct windows of some items, and where they stand in them.

    ``rows`` holds word numbers from 1, ended by 0 where an item is short.
    """

    __test__ = False

    def __init__(self, items: pa.Table, window: int):
        self.window, self.ids = window, items["item_id"].combine_chunks()
        words = Words(items["text"].combine_chunks())
        self.index = WordIndex(words)
        numbers = np.append(self.index.find(words) + 1, np.zeros(window, np.int64))
        n = np.diff(words.first)
        starts = np.maximum(n - window + 1, n > 0)
        self.item = np.repeat(np.arange(len(n)), starts)
        self.place = np.arange(len(self.item)) - np.repeat(np.cumsum(starts) - starts, starts)
        rows = numbers[words.first[self.item][:, None] + self.place[:, None] + np.arange(window)]
        rows[np.arange(window) >= n[self.item][:, None]] = 0
        self.rows, same = np.unique(rows, axis=0, return_inverse=True)
        self.lengths = (self.rows > 0).sum(1)
        # The places of each distinct window lie together.
        order = np.argsort(same.reshape(-1), kind="stable")
        self.item, self.place = self.item[order], self.place[order]
        self.owners = np.searchsorted(same.reshape(-1)[order], np.arange(len(self.rows) + 1))


def suffix_array(numbers: np.ndarray, depth: int) -> np.ndarray:
    """Positions of all words but 0 in the order of the ``depth`` words that begin there.

    Each round doubles the number of words by which the suffixes are ranked.
    What follows a 0 makes no difference.
    """
    live = np.flatnonzero(numbers)
    rank, known = numbers, 1
    while known < depth:
        ahead = np.append(rank[known:], np.zeros(min(known, len(rank)), np.int64))
        _, order = np.unique(rank[live] * (len(numbers) + int(rank.max(initial=0)) + 2) + ahead[live], return_inverse=True)
        rank = np.zeros(len(numbers), np.int64)
        rank[live] = order + 1
        known *= 2
    return live[np.argsort(rank[live], kind="stable")]


def _bound(numbers: np.ndarray, suffixes: np.ndarray, tests: TestSuffixes, after: bool) -> np.ndarray:
    """For every window, the number of suffixes that sort before it (``after``: or begin with it)."""
    low, high = np.zeros(len(tests.rows), np.int64), np.full(len(tests.rows), len(suffixes))
    column = np.arange(tests.window)
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        here, wanted = numbers[suffixes[middle][:, None] + column], tests.rows[open_]
        differ = (here != wanted) & (column < tests.lengths[open_][:, None])
        first = differ.argmax(1)[:, None]
        smaller = np.take_along_axis(here, first, 1)[:, 0] < np.take_along_axis(wanted, first, 1)[:, 0]
        forward = np.where(differ.any(1), smaller, after)
        low[open_[forward]], high[open_[~forward]] = middle[forward] + 1, middle[~forward]
        open_ = open_[low[open_] < high[open_]]
    return low


def find_windows(numbers: np.ndarray, tests: TestSuffixes) -> tuple[np.ndarray, np.ndarray]:
    """All places of benchmark windows in a row of word numbers: position and window, by position."""
    positions, windows = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    padded = np.append(numbers, np.zeros(tests.window, np.int64))
    for begin in range(0, len(numbers) if len(tests.rows) else 0, ARRAY_WORDS):
        # Windows that begin in this part may end in the next one.
        part = padded[begin : begin + ARRAY_WORDS + tests.window]
        suffixes = suffix_array(part, tests.window)
        suffixes = suffixes[suffixes < ARRAY_WORDS]
        part = np.append(part, np.zeros(tests.window, np.int64))
        first = _bound(part, suffixes, tests, after=False)
        count = _bound(part, suffixes, tests, after=True) - first
        hit = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
        positions.append(suffixes[hit] + begin)
        windows.append(np.repeat(np.arange(len(count)), count))
    position, window = np.concatenate(positions), np.concatenate(windows)
    order = np.argsort(position, kind="stable")
    return position[order], window[order]


def _longest(position: np.ndarray, window: np.ndarray, tests: TestSuffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Verbatim matches, each as long as possible: item, first word and number of words."""
    count = tests.owners[window + 1] - tests.owners[window]
    owner = np.repeat(tests.owners[window] - (np.cumsum(count) - count), count) + np.arange(count.sum())
    item, at, length = tests.item[owner], np.repeat(position, count), np.repeat(tests.lengths[window], count)
    shift = at - tests.place[owner]
    order = np.lexsort((at, shift, item))
    item, at, shift, length = item[order], at[order], shift[order], length[order]
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(item) != 0) | (np.diff(shift) != 0) | (np.diff(at) != 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1 if len(first) else first
    return item[first], at[first], at[last] + length[last] - at[first]


def _overlap(texts: pa.Array, tests: TestSuffixes, before: pa.Array | None) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Number of words, hit ranges of words and matches of every text; ``before`` holds ranges hit by other items."""
    words = Words(texts)
    first, n = words.first, np.diff(words.first)
    # A 0 after every text keeps matches inside it.
    text = np.repeat(np.arange(len(n)), n)
    numbers = np.zeros(len(text) + len(n), np.int64)
    numbers[np.arange(len(text)) + text] = tests.index.find(words) + 1
    begins = first[:-1] + np.arange(len(n))
    position, window = find_windows(numbers, tests)
    edges = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(edges, position, 1)
    np.add.at(edges, position + tests.lengths[window], -1)
    if before is not None:
        earlier, base = before.flatten(), np.repeat(begins, before.value_lengths().to_numpy(zero_copy_only=False))
        np.add.at(edges, earlier.field("start").to_numpy() + base, 1)
        np.add.at(edges, earlier.field("end").to_numpy() + base, -1)
    hit = np.diff(np.concatenate([[0], (np.cumsum(edges) > 0).astype(np.int8), [0]]))
    start, end = np.flatnonzero(hit == 1), np.flatnonzero(hit == -1)
    of = np.searchsorted(begins, start, side="right") - 1
    ranges = _lists(of, len(n), {"start": start - begins[of], "end": end - begins[of]})
    found = [np.zeros(0, np.int64)] * 3
    cuts = np.searchsorted(position, begins)
    parts = [_longest(position[a:b], window[a:b], tests) for a, b in _portions(cuts, len(position), tests, window)]
    if parts:
        found = [np.concatenate(column) for column in zip(*parts, strict=True)]
    of = np.searchsorted(begins, found[1], side="right") - 1
    order = np.lexsort((found[1], of))
    item, at, length, of = found[0][order], found[1][order], found[2][order], of[order]
    return n, ranges, _lists(of, len(n), {"item_id": tests.ids.take(pa.array(item)), "start": at - begins[of], "length": length})


def _portions(cuts: np.ndarray, end: int, tests: TestSuffixes, window: np.ndarray, most: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Finds of whole texts, cut so that about ``most`` places in items belong to each portion."""
    places = np.append(0, np.cumsum(tests.owners[window + 1] - tests.owners[window]))
    bounds = np.unique(np.append(cuts, end))
    group = places[bounds] // most
    chosen = bounds[np.append(True, np.diff(group) != 0)] if len(bounds) else bounds
    chosen = np.append(chosen, end)
    yield from ((int(a), int(b)) for a, b in zip(chosen[:-1], chosen[1:], strict=True) if b > a)


def _lists(of: np.ndarray, n: int, columns: dict) -> pa.Array:
    offsets = np.searchsorted(of, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays([pa.array(c) for c in columns.values()], list(columns)))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Which words of each document lie in windows of benchmark items, and the longest verbatim matches.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside windows) and ``matches``, an array of ``item_id``, ``start`` and
    ``length`` in words.  Null texts, like texts and items without words, match
    nothing.  Rows that share an ``item_id`` each have windows of their own.
    """
    id_type = benchmark.schema["item_id"].dataType
    ranges = StructType.fromDDL("hit array<struct<start:long,end:long>>")
    match = StructType([StructField("item_id", id_type), *StructType.fromDDL("start long, length long")])
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    blocks = list(item_blocks(benchmark))
    for i, block in enumerate(blocks):
        suffixes = rows.sparkSession.sparkContext.broadcast(TestSuffixes(block, window))
        last = i == len(blocks) - 1
        schema = StructType([f for f in rows.schema if f.name in ("doc_id", *(() if last else ("text",)))]
                            + [*StructType.fromDDL("n_words long"), *ranges, StructField("matches", ArrayType(match))])
        rows = rows.mapInArrow(_matcher(suffixes, last), schema)
        rows = rows if last else stored(rows)
    n_hit = F.aggregate("hit", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return rows.select("doc_id", "n_words", n_hit.alias("n_hit"), "matches")


def _matcher(suffixes, last: bool):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            column = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
            n, hit, matches = _overlap(column["text"], suffixes.value, column.get("hit"))
            if "matches" in column:
                matches = _joined(column["matches"], matches)
            kept = {"doc_id": column["doc_id"]} if last else {"doc_id": column["doc_id"], "text": column["text"]}
            yield pa.RecordBatch.from_pydict({**kept, "n_words": pa.array(n), "hit": hit, "matches": matches})
    return match


def _joined(left: pa.Array, right: pa.Array) -> pa.Array:
    """Lists of two columns, row by row."""
    sizes = [side.value_lengths().to_numpy(zero_copy_only=False) for side in (left, right)]
    row = np.concatenate([np.repeat(np.arange(len(n)), n) for n in sizes])
    values = pa.concat_arrays([left.flatten(), right.flatten().cast(left.type.value_type)])
    offsets = np.append(0, np.cumsum(sizes[0] + sizes[1])).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values.take(pa.array(np.argsort(row, kind="stable"))))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a window of a benchmark item; columns and other rows stay as they are."""
    for block in item_blocks(benchmark):
        suffixes = docs.sparkSession.sparkContext.broadcast(TestSuffixes(block, window))
        docs = docs.mapInArrow(_filter(suffixes), docs.schema)
    return docs


def _filter(suffixes):
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            _, hit, _ = _overlap(batch.column(batch.schema.get_field_index("text")), suffixes.value, None)
            yield batch.filter(pa.array(hit.value_lengths().to_numpy(zero_copy_only=False) == 0))
    return clean
