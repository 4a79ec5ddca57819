"""Exact tokenizing by segments that recur.

A byte-level BPE tokenizer treats a text piece by piece, and a piece never
spans a space that stands before a visible character.  Texts are therefore
cut at such spaces, and each distinct segment is resolved once per Python
worker.  Later it is found by a 64-bit hash and compared byte by byte.  Nothing is
truncated: the values of all segments together are those of the whole text.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from fumewatch.llm.text import same_bytes, span_hashes, text_buffer

# The published split pattern of byte-level BPE vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

TABLE_SLOTS = 1 << 21
# A large corpus has many rare words, so the pools hold those of many texts.
POOL_VALUES = 1 << 24
# Bytes of remembered segments, and the longest segment worth remembering.
POOL_BYTES = 1 << 25
LONGEST = 1 << 12


class Vocabulary:
    """Token bytes, ids and special strings of a byte-level BPE ``tokenizers`` file."""

    def __init__(self, definition: bytes):
        spec = json.loads(definition)
        kinds = (spec["model"]["type"], (spec["pre_tokenizer"] or {}).get("type"), spec["normalizer"])
        if kinds != ("BPE", "ByteLevel", None) or spec["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError(f"expected a byte-level BPE tokenizer without normalizer or prefix space, found {kinds}")
        # Printable bytes stand for themselves, the others for characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        to_bytes = lambda token: bytes(letters[c] for c in token)
        self.ids = {to_bytes(token): i for token, i in spec["model"]["vocab"].items() if token not in self.special}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        order = [self.ids[to_bytes(a + b)] for a, b in merges]
        if order != sorted(order):
            raise ValueError("token ids must follow the order of the merges")
        self.size = max(*self.ids.values(), *self.special.values()) + 1
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")


class SegmentTable:
    """Values of whole texts, resolved segment by segment.

    ``resolve`` takes distinct segments as bytes and returns their values end
    to end and the number of values of each.  Memory is bounded: a full pool
    is emptied and segments are resolved again when they next occur.
    """

    def __init__(self, resolve: Callable[[Sequence[bytes]], tuple[np.ndarray, np.ndarray]], dtype: np.dtype, special: Sequence[str] = ()):
        self.resolve = resolve
        # White space outside ASCII begins with one of these bytes, a special string with its first.
        self.visible = np.ones(257, bool)
        self.visible[[*range(33), 0xC2, 0xE1, 0xE2, 0xE3, 256, *(s.encode()[0] for s in special)]] = False
        self.keys = np.zeros(TABLE_SLOTS, np.uint64)
        self.at, self.count = np.zeros(TABLE_SLOTS, np.int32), np.zeros(TABLE_SLOTS, np.int32)
        self.pool, self.used = np.empty(POOL_VALUES, dtype), 0
        self.text_at, self.text_n = np.zeros(TABLE_SLOTS, np.int32), np.zeros(TABLE_SLOTS, np.int16)
        self.text, self.text_used = np.empty(POOL_BYTES, np.uint8), 0

    def _starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        cut = np.zeros(len(data) + 1, bool)
        cut[:-2] = (data[:-1] == 32) & self.visible[data[1:]]
        cut[offsets[1:] - 1] = False  # a text's last space has nothing after it
        cut[offsets[:-1]] = True
        cut[-1] = False
        return np.flatnonzero(cut)

    def _learn(self, segments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        values, counts = self.resolve(segments)
        if self.used + len(values) > len(self.pool):
            self.pool = np.concatenate([self.pool[: self.used], np.empty(len(values) + POOL_VALUES, self.pool.dtype)])
        self.pool[self.used : self.used + len(values)] = values
        at = self.used + np.cumsum(counts) - counts
        self.used += len(values)
        return at, counts

    def _remember(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, keys: np.ndarray, slots: np.ndarray, at: np.ndarray, count: np.ndarray) -> None:
        ends = self.text_used + np.cumsum(np.where(lengths <= LONGEST, lengths, 0))
        kept = np.flatnonzero((lengths <= LONGEST) & (ends <= POOL_BYTES))
        if len(kept):
            n, to = lengths[kept], ends[kept] - lengths[kept]
            before = np.cumsum(n) - n
            self.text[self.text_used : self.text_used + n.sum()] = data[np.repeat(starts[kept] - before, n) + np.arange(n.sum())]
            self.text_used += int(n.sum())
            # Of two segments for one slot the last one stays, with all that belongs to it.
            _, last = np.unique(slots[kept][::-1], return_index=True)
            kept, to = kept[::-1][last], to[::-1][last]
            slot = slots[kept]
            self.keys[slot], self.at[slot], self.count[slot] = keys[kept], at[kept], count[kept]
            self.text_at[slot], self.text_n[slot] = to, lengths[kept]

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Values of all texts end to end, and the n + 1 offsets of the texts in them."""
        data, offsets = text_buffer(column)
        if not len(data):
            return self.pool[:0], np.zeros(len(offsets), np.int64)
        if self.used > POOL_VALUES // 2 or self.text_used > POOL_BYTES // 2:
            self.keys[:], self.used, self.text_used, self.pool = 0, 0, 0, self.pool[:POOL_VALUES]
        starts = self._starts(data, offsets)
        lengths = np.diff(starts, append=len(data))
        keys = np.maximum(span_hashes(data, starts, starts + lengths), np.uint64(1))
        slots = (keys & np.uint64(TABLE_SLOTS - 1)).astype(np.int64)
        at, count = self.at[slots], self.count[slots]
        known = (self.keys[slots] == keys) & (self.text_n[slots] == lengths)
        known[known] = same_bytes(data, starts[known], self.text, self.text_at[slots[known]], lengths[known])
        missing, raw = np.flatnonzero(~known), data.tobytes()
        while len(missing):
            _, first, inverse = np.unique(keys[missing], return_index=True, return_inverse=True)
            new = missing[first]
            new_at, new_count = self._learn([raw[s : s + n] for s, n in zip(starts[new].tolist(), lengths[new].tolist(), strict=True)])
            # Segments that only share the hash are left to the next turn.
            alike = lengths[missing] == lengths[new][inverse]
            alike[alike] = same_bytes(data, starts[missing[alike]], data, starts[new[inverse[alike]]], lengths[missing[alike]])
            at[missing[alike]], count[missing[alike]] = new_at[inverse[alike]], new_count[inverse[alike]]
            self._remember(data, starts[new], lengths[new], keys[new], slots[new], new_at, new_count)
            missing = missing[~alike]
        before = np.concatenate([np.zeros(1, np.int64), np.cumsum(count, dtype=np.int64)])
        values = self.pool[np.repeat(at - before[:-1], count) + np.arange(before[-1])]
        return values, before[np.searchsorted(starts, offsets)]


def id_table(vocabulary: Vocabulary) -> SegmentTable:
    """A table that gives token ids; special strings in texts become their special tokens."""
    import tiktoken

    encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.ids, special_tokens=vocabulary.special)
    lengths = np.zeros(vocabulary.size, np.int64)
    for token, i in [*vocabulary.ids.items(), *((s.encode(), i) for s, i in vocabulary.special.items())]:
        lengths[i] = len(token)
    encode = lambda raw: encoding.encode_to_numpy(raw.decode("utf-8"), allowed_special="all")

    def resolve(segments: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # Segments that begin with a space tokenize alike alone and side by side.
        inner = np.array([s[:1] == b" " and s[1:2] > b" " for s in segments], bool)
        joined = encode(b"".join(s for s, i in zip(segments, inner.tolist(), strict=True) if i))
        ends = np.cumsum(np.array([len(s) for s in segments], np.int64)[inner])
        token_ends = np.searchsorted(np.cumsum(lengths[joined]), ends, side="left") + 1
        counts = np.zeros(len(segments), np.int64)
        counts[inner] = np.diff(token_ends, prepend=0)
        alone = [encode(s) for s, i in zip(segments, inner.tolist(), strict=True) if not i]
        counts[~inner] = [len(a) for a in alone]
        values = np.empty(counts.sum(), np.int64)
        from_joined = np.repeat(inner, counts)
        values[from_joined] = joined
        values[~from_joined] = np.concatenate(alone) if alone else []
        return values, counts

    return SegmentTable(resolve, vocabulary.dtype, [*vocabulary.special])


@functools.lru_cache(maxsize=2)
def worker_id_table(definition: bytes) -> SegmentTable:
    """The Python worker's id table for a tokenizer file's content, kept between tasks."""
    return id_table(Vocabulary(definition))
