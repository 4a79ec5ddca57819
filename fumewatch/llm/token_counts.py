"""Token counts from a compiled finite-state tokenizer.

A byte-level BPE vocabulary is compiled into a deterministic transducer over
bytes.  BPE gives every prefix of a piece exactly one tokenization, in which
each adjacent pair of tokens is one that BPE itself would leave apart.  A state
therefore holds the last token of the prefix and the tokens still open inside
it, each with its count relative to the prefix, and every transition is
annotated with the number of tokens it adds (a byte that completes a longer
token can take some back).  States are built when a text first needs them.

A cut before a space that stands before a visible character returns the
transducer to its start state from any state.  The state map of such a chunk is
constant, so maps compose by adding their counts: chunks are counted
independently, each distinct one once, and a prefix sum over all chunks gives
the count of every text, however long.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fumewatch.llm.segments import SPLIT_PATTERN, SegmentTable, Vocabulary
from fumewatch.llm.text import slices

# States kept per Python worker; beyond, they are dropped and built anew.
MAX_TRANSITIONS = 1 << 18


class CountingTransducer:
    """Deterministic transducer whose transitions emit numbers of tokens."""

    def __init__(self, ids: dict[bytes, int]):
        self.ids = ids
        self.open = {token[:i] for token in ids for i in range(1, len(token))}
        self.apart: dict[tuple[bytes, bytes], bool] = {}
        self._reset()

    def _reset(self) -> None:
        self.states = [((b"", b"", 0),)]
        self.numbers = {self.states[0]: 0}
        self.moves: dict[int, tuple[int, int]] = {}

    def _merged(self, piece: bytes) -> list[bytes]:
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            ranks = [self.ids.get(a + b, len(self.ids) + 1) for a, b in zip(parts, parts[1:], strict=False)]
            best = min(ranks)
            if best > len(self.ids):
                break
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _stays_apart(self, left: bytes, right: bytes) -> bool:
        known = self.apart.get((left, right))
        if known is None:
            known = self.apart[left, right] = self._merged(left + right) == ([left, right] if left else [right])
        return known

    def _build(self, state: int, byte: int) -> tuple[int, int]:
        still_open, last, added = [], b"", 0
        for left, part, count in self.states[state]:
            token = part + bytes((byte,))
            if not last and token in self.ids and self._stays_apart(left, token):
                last, added = token, count + 1
            if token in self.open:
                still_open.append((left, token, count))
        items = ((last, b"", 0), *((left, part, count - added) for left, part, count in still_open))
        number = self.numbers.setdefault(items, len(self.states))
        if number == len(self.states):
            self.states.append(items)
        return number, added

    def count(self, piece: bytes) -> int:
        """Number of tokens of one piece."""
        if len(self.moves) > MAX_TRANSITIONS:
            self._reset()
            self.apart.clear()
        state = total = 0
        for byte in piece:
            key = state << 8 | byte
            move = self.moves.get(key)
            if move is None:
                move = self.moves[key] = self._build(state, byte)
            state, added = move
            total += added
        return total


@functools.lru_cache(maxsize=2)
def worker_count_table(definition: bytes) -> SegmentTable:
    """The Python worker's count table for a tokenizer file's content, kept between tasks."""
    import regex

    vocabulary = Vocabulary(definition)
    transducer = CountingTransducer(vocabulary.ids)
    pieces = regex.compile(SPLIT_PATTERN).findall
    around = regex.compile("|".join(map(regex.escape, vocabulary.special)) or "(?!)").split

    def resolve(segments: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        counts = np.empty(len(segments), np.int64)
        for i, segment in enumerate(segments):
            # A special string is one token and parts its neighbours.
            parts = around(segment.decode("utf-8"))
            counts[i] = len(parts) - 1 + sum(transducer.count(piece.encode()) for part in parts for piece in pieces(part))
        return counts, np.ones(len(segments), np.int64)

    return SegmentTable(resolve, np.dtype(np.int32), [*vocabulary.special])


def count_tokens(docs: DataFrame, definition: bytes, limit: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Bytes and tokens of every whole text.

    ``definition`` is the content of a byte-level BPE ``tokenizers`` file.
    Returns one row per input row: the id (null ids and repeated rows stay),
    ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).
    A null text counts as empty; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = worker_count_table(shared.value)
        for batch in slices(batches, "text"):
            counts, offsets = table(batch.column("text"))
            sums = np.concatenate([np.zeros(1, np.int64), np.cumsum(counts, dtype=np.int64)])
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n_bytes"), pa.array(np.diff(sums[offsets]))], ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"), F.col(text_column).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"id {id_type}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
