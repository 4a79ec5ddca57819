"""Vectorised text primitives for Arrow batches inside Spark tasks.

Texts are handled as the UTF-8 buffer of an Arrow column: word boundaries and
64-bit hashes of any byte ranges come from a few numpy passes over the whole
buffer, with no Python work per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are hashed in blocks of about this many bytes, which bounds memory.
BLOCK_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Finalise 64-bit hashes so that every output bit depends on every input bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))


_BYTE_CODES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
_UP, _DOWN = _powers(_MULTIPLIER, BLOCK_BYTES), _powers(_INVERSE, BLOCK_BYTES)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the n + 1 offsets of its texts (null: empty)."""
    filled = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = filled.buffers()
    at = np.frombuffer(offsets, np.int64, len(filled) + 1, filled.offset * 8) if len(filled) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = _BYTE_CODES) -> np.ndarray:
    """64-bit hashes of the byte ranges [starts, ends) of ``data``; starts ascend.

    A prefix sum of byte codes times powers gives each range's polynomial, so
    the cost is linear in the buffer however many ranges there are.
    """
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        lo = int(starts[i])
        j = max(i + 1, int(np.searchsorted(starts, lo + BLOCK_BYTES // 2)))
        j = i + max(1, int(np.searchsorted(np.maximum.accumulate(ends[i:j]), lo + BLOCK_BYTES, side="right")))
        hi = int(ends[i:j].max())
        up, down = (_UP, _DOWN) if hi - lo <= BLOCK_BYTES else (_powers(_MULTIPLIER, hi - lo), _powers(_INVERSE, hi - lo))
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(codes[data[lo:hi]] * up[: hi - lo], out=sums[1:])
        s, e = starts[i:j] - lo, ends[i:j] - lo
        out[i:j] = (sums[e] - sums[s]) * down[s]
        i = j
    return mix64(out)


def same_bytes(left: np.ndarray, left_starts: np.ndarray, right: np.ndarray, right_starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Which byte ranges of ``left`` equal those of ``right``; the ranges of a pair have one length, at least 1."""
    equal = np.ones(len(lengths), bool)
    eights = [np.ndarray(len(x) + 1, "<u8", np.append(x, np.zeros(8, np.uint8)), strides=(1,)) for x in (left, right)] if len(equal) else []
    for begin in range(0, len(lengths), BLOCK_BYTES // 16):  # in parts, which bounds memory
        rest = np.arange(begin, min(begin + BLOCK_BYTES // 16, len(lengths)))
        for at in range(0, 64, 8):  # eight bytes at a time, as most ranges are short
            differ = eights[0][left_starts[rest] + at] ^ eights[1][right_starts[rest] + at]
            over = np.maximum(8 - (lengths[rest] - at), 0).astype(np.uint64) * np.uint64(8)
            equal[rest] = differ << over == 0
            rest = rest[equal[rest] & (lengths[rest] > at + 8)]
        for i in rest.tolist():
            a, b, n = int(left_starts[i]), int(right_starts[i]), int(lengths[i])
            equal[i] = np.array_equal(left[a : a + n], right[b : b + n])
    return equal


# Letters and digits in ASCII and every byte of a non-ASCII character make words.
_WORD = np.zeros(256, bool)
for _low, _high in ((48, 58), (65, 91), (97, 123), (128, 256)):
    _WORD[_low:_high] = True
_FOLDED = _BYTE_CODES.copy()
_FOLDED[65:91] = _BYTE_CODES[97:123]


class Words:
    """The words of a string column: runs of letters and digits, ASCII case ignored.

    ``starts`` and ``ends`` are byte ranges in ``data``; text i has the words
    ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, column: pa.Array):
        self.data, self.offsets = text_buffer(column)
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = _WORD[self.data]
        opens = inside[1:] & ~inside[:-1]
        closes = inside[:-1] & ~inside[1:]
        # A word also ends where a text ends, even when the next text begins with a word.
        seams = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        seams = seams[inside[seams] & inside[seams + 1]]
        opens[seams] = closes[seams] = True
        self.starts, self.ends = np.flatnonzero(opens), np.flatnonzero(closes)
        self.first = np.searchsorted(self.starts, self.offsets)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends, _FOLDED)

    def folded(self) -> np.ndarray:
        """The bytes of the texts with A-Z in lower case."""
        return np.where((self.data >= 65) & (self.data < 91), self.data + np.uint8(32), self.data)

    def prefix_hashes(self, n: int) -> np.ndarray:
        """Hashes of the first ``n`` bytes of each word."""
        return span_hashes(self.data, self.starts, np.minimum(self.ends, self.starts + n), _FOLDED)


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4 * BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds at most ``max_bytes`` of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        i = 0
        while i < len(sizes):
            done = ends[i - 1] if i else 0
            j = max(i + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            yield batch.slice(i, j - i)
            i = j
