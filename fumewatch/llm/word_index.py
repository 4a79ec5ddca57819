"""Numbers for a known set of words, and blocks of items small enough for every task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fumewatch.llm.text import Words, same_bytes

# Items go to every task in blocks of about this many bytes of text.
ITEM_BYTES = 16 << 20


def item_blocks(items: DataFrame, max_bytes: int = ITEM_BYTES) -> Iterator[pa.Table]:
    """``item_id`` and ``text`` of all items, in blocks that may be broadcast.

    Usually there is one block.  A larger table is dealt by a hash of its texts.
    """
    rows = items.select("item_id", F.col("text").cast("string").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = size // max_bytes + 1
    for i in range(n):
        yield (rows if n == 1 else rows.filter(F.pmod(F.xxhash64("text"), F.lit(n)) == i)).toArrow()


class WordIndex:
    """The distinct words of some texts, numbered from 0; ASCII case is ignored.

    Words are found by hash and then compared byte by byte.
    """

    def __init__(self, words: Words):
        distinct = sorted({words.data[s:e].tobytes().lower() for s, e in zip(words.starts, words.ends, strict=True)})
        own = Words(pa.array([b" ".join(distinct).decode("utf-8")]))
        keys = own.hashes()
        order = np.argsort(keys, kind="stable")
        self.keys, self.starts, self.lengths = keys[order], own.starts[order], (own.ends - own.starts)[order]
        self.data = own.data
        self.size = len(order)

    def find(self, words: Words) -> np.ndarray:
        """The number of every word, -1 for words that are not in the index."""
        keys = words.hashes()
        found = np.full(len(keys), -1, np.int64)
        at = np.searchsorted(self.keys, keys)
        left = np.flatnonzero(self._same_key(at, keys))
        while len(left):
            equal = self._equal(words, left, at[left])
            found[left[equal]] = at[left[equal]]
            # Another word may share the hash.
            left = left[~equal]
            at[left] += 1
            left = left[self._same_key(at[left], keys[left])]
        return found

    def _same_key(self, at: np.ndarray, keys: np.ndarray) -> np.ndarray:
        inside = at < self.size
        inside[inside] = self.keys[at[inside]] == keys[inside]
        return inside

    def _equal(self, words: Words, which: np.ndarray, at: np.ndarray) -> np.ndarray:
        lengths = words.ends[which] - words.starts[which]
        equal = lengths == self.lengths[at]
        which, at = which[equal], at[equal]
        equal[equal] = same_bytes(words.folded(), words.starts[which], self.data, self.starts[at], lengths[equal])
        return equal
