"""The documents that match each item best by their words, found through upper bounds.

A document's share in the score of a word depends on how often it holds the word
and on its length.  These shares are folded into a short vector, the sketch: every
word has a coordinate, and each coordinate keeps the largest share among its words.
Looking up an item's words in the sketches bounds the scores of all documents of a
batch at once.  Documents are then scored exactly from the highest bound down, until
no bound reaches the item's k-th score.

The score of an item for a document adds up ``weight * share`` over the item's
distinct words, in whole numbers:

* ``weight = floor(1000 * ln((2N + 2) / (2df + 1)))``, for N documents with words, df of which hold the word
* ``share = 10^9 * tf div (1000 * tf + 8 * m)``, for tf occurrences in the document
* ``m = 10 + 90 * n * N div L``, for n words in the document and L in all
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fumewatch.llm.text import Words, slices
from fumewatch.llm.word_index import WordIndex, item_blocks

# Coordinates of a sketch, items looked up at a time, and documents scored between two looks at the bounds.
COORDINATES = 1024
ITEMS = 1024
STEP = 64


class Items:
    """Distinct words of each item; rows that share an ``item_id`` are one item."""

    def __init__(self, table: pa.Table):
        words = Words(table["text"].combine_chunks())
        self.index = WordIndex(words)
        ids = table["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        self.ids = ids.dictionary
        row = np.repeat(ids.indices.to_numpy(), np.diff(words.first))
        pairs = np.unique(row.astype(np.int64) * max(1, self.index.size) + self.index.find(words))
        self.item, self.word = np.divmod(pairs, max(1, self.index.size))
        self.first = np.searchsorted(self.item, np.arange(len(self.ids) + 1))
        self.weights = np.zeros(self.index.size, np.int64)


class Occurrences:
    """How often each text holds each word of the items; ``key`` is text * words + word, ascending."""

    def __init__(self, texts: pa.Array, index: WordIndex):
        words = Words(texts)
        self.n = np.diff(words.first)
        number = index.find(words)
        text = np.repeat(np.arange(len(self.n)), self.n)[number >= 0]
        self.key, self.tf = np.unique(text * index.size + number[number >= 0], return_counts=True)
        self.text, self.word = np.divmod(self.key, max(1, index.size))


class Best:
    """The k best documents of every item so far, ties to the smaller id."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in range(items)]
        self.least = np.ones(items, np.int64)  # scores of 0 do not count

    def add(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least[item]
        if good.any():
            scores, ids = np.append(self.found[item][0], scores[good]), np.append(self.found[item][1], ids[good])
            order = np.lexsort((ids, -scores))[: self.k]
            self.found[item] = scores[order], ids[order]
            if len(order) == self.k:
                self.least[item] = scores[order[-1]]


def _search(texts: pa.Array, ids: np.ndarray, items: Items, documents: int, words: int, best: Best) -> None:
    """Offer a batch of texts to all items."""
    held = Occurrences(texts, items.index)
    sizes, same = np.unique(held.n, return_inverse=True)
    m = np.array([10 + 90 * n * documents // words for n in sizes.tolist()], np.int64)[same.reshape(-1)]
    share = 10**9 * held.tf // (1000 * held.tf + 8 * m[held.text])
    sketches = np.zeros((len(ids), COORDINATES))
    np.maximum.at(sketches, (held.text, held.word % COORDINATES), share)
    for begin in range(0, len(items.ids), ITEMS):
        end = min(begin + ITEMS, len(items.ids))
        own = slice(items.first[begin], items.first[end])
        lookup = np.zeros((COORDINATES, end - begin))
        np.add.at(lookup, (items.word[own] % COORDINATES, items.item[own] - begin), items.weights[items.word[own]])
        bounds = (sketches @ lookup).T
        for item in range(begin, end):
            bound = bounds[item - begin]
            near = np.flatnonzero(bound >= best.least[item])
            near = near[np.argsort(-bound[near], kind="stable")]
            word = items.word[items.first[item] : items.first[item + 1]]
            for at in range(0, len(near), STEP):
                if bound[near[at]] < best.least[item]:
                    break
                chosen = near[at : at + STEP]
                wanted = chosen[:, None] * items.index.size + word
                place = np.minimum(np.searchsorted(held.key, wanted), len(held.key) - 1)
                exact = (np.where(held.key[place] == wanted, share[place], 0) * items.weights[word]).sum(1)
                best.add(item, exact, ids[chosen])


def lexical_top_k(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of every item: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    Equal scores go to the smaller ``doc_id``; documents without a word in common
    with an item are not returned for it.  Null texts have no words.  Documents
    without an id count in the statistics but cannot be returned.  Each row of
    ``docs`` is a document; rows of ``items`` that share an ``item_id`` are one item.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    id_field = StructField("item_id", items.schema["item_id"].dataType)
    found = reduce(DataFrame.union, (_block_top_k(rows, block, id_field, k) for block in item_blocks(items)))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def _block_top_k(docs: DataFrame, block: pa.Table, id_field: StructField, k: int) -> DataFrame:
    items = Items(block)
    context = docs.sparkSession.sparkContext
    index = context.broadcast(items.index)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents holding each word; -1 stands for all with words, -2 for all words."""
        df, documents, words = np.zeros(index.value.size, np.int64), 0, 0
        for batch in slices(batches, "text"):
            held = Occurrences(batch.column(batch.schema.get_field_index("text")), index.value)
            df += np.bincount(held.word, minlength=len(df))
            documents, words = documents + int((held.n > 0).sum()), words + int(held.n.sum())
        word = np.flatnonzero(df)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(word, [-1, -2])), pa.array(np.append(df[word], [documents, words]))], ["word", "n"])

    counts = docs.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    total = {row.word: row.n for row in counts.collect()}  # one row per distinct word of the block
    documents, words = total.get(-1, 0), max(1, total.get(-2, 0))
    items.weights[:] = [math.floor(1000 * math.log((2 * documents + 2) / (2 * total.get(i, 0) + 1))) for i in range(items.index.size)]
    shared = context.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        best = Best(len(items.ids), k)
        for batch in slices(batches, "text"):
            batch = batch.filter(batch.column("doc_id").is_valid())
            if items.index.size and len(batch):
                _search(batch.column("text"), batch.column("doc_id").to_numpy(), items, documents, words, best)
        n = np.array([len(scores) for scores, _ in best.found], np.int64)
        scores, ids = (np.concatenate([np.zeros(0, np.int64), *side]) for side in zip(*best.found, strict=True)) if len(n) else (n, n)
        yield pa.RecordBatch.from_arrays([items.ids.take(pa.array(np.repeat(np.arange(len(n)), n))), pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"])

    return docs.mapInArrow(search, StructType([id_field, *StructType.fromDDL("doc_id long, score long")]))
