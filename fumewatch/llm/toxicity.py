"""Toxic spans and document scores from a linear-chain conditional random field.

The chain has two states, clean and toxic.  A word's evidence is a sum of
weights found by hashes of the word and its beginnings, and neighbouring words
prefer the same state.  Only documents carry labels, so the tokens of labelled
documents are labelled first, by how much more often their features occur in
toxic documents; the field then learns from these tokens.  Forward-backward
marginals give the offending spans, and their sums and maxima the score.

The model is fitted on the driver from a bounded sample of labelled documents
and has a fixed size; scoring runs over whole texts wherever they lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fumewatch.llm.text import Words, slices

TABLE = 1 << 18
PREFIX_BYTES = (6, 8)
# Words scored in one step of the lock-step recursion, and the context read on
# both sides.  With COUPLING_MAX the weight of evidence falls by at least a
# quarter per word, so what lies beyond the context changes nothing visible.
BLOCK, CONTEXT, COUPLING_MAX = 256, 48, 2.0


def _features(words: Words) -> np.ndarray:
    """Table slots of each word's features."""
    hashes = [words.hashes(), *(words.prefix_hashes(n) + np.uint64(n) for n in PREFIX_BYTES)]
    return np.stack([(h >> np.uint64(20)) & np.uint64(TABLE - 1) for h in hashes]).astype(np.int32)


def marginals(evidence: np.ndarray, first: np.ndarray, coupling: float) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many texts at once.

    ``evidence`` holds the log-odds of each word and text i has the words
    ``first[i]`` to ``first[i + 1]``.  Returns each word's probability of being
    toxic and of differing from the next word (0 for a text's last word).
    """
    blocks = -(-np.diff(first) // BLOCK)
    text = np.repeat(np.arange(len(blocks)), blocks)
    start = first[text] + (np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * BLOCK
    lo, hi = first[text], first[text + 1]
    differ, toxic = np.zeros(len(evidence)), np.zeros(len(evidence))
    q = np.exp(-coupling)
    for i in range(0, len(text), 2048):
        at = np.arange(-CONTEXT, BLOCK + CONTEXT)[:, None] + start[i : i + 2048]
        inside = (at >= lo[i : i + 2048]) & (at < hi[i : i + 2048])
        odds = np.where(inside, np.exp(np.clip(evidence[np.clip(at, 0, len(evidence) - 1)], -15, 15)), 1.0)
        forward, backward = np.ones_like(odds), np.ones_like(odds)
        ahead = np.ones(odds.shape[1])
        for t in range(len(odds)):
            ahead = odds[t] * (q + ahead) / (1 + q * ahead)
            forward[t] = ahead
        for t in range(len(odds) - 2, -1, -1):
            behind = odds[t + 1] * backward[t + 1]
            backward[t] = (q + behind) / (1 + q * behind)
        own = np.zeros_like(inside)
        own[CONTEXT : CONTEXT + BLOCK] = inside[CONTEXT : CONTEXT + BLOCK]
        both = forward * backward
        toxic[at[own]] = (both / (1 + both))[own]
        nxt = np.ones_like(odds)
        nxt[:-1] = odds[1:] * backward[1:]
        apart = q * (forward + nxt)
        differ[at[own]] = (apart / (1 + forward * nxt + apart))[own]
    differ[first[1:][np.diff(first) > 0] - 1] = 0
    return toxic, differ


@dataclass
class ToxicityModel:
    """Feature weights, bias and coupling of the field, and the weights of the document score."""

    weights: np.ndarray
    bias: float
    coupling: float
    document: np.ndarray

    def tag(self, words: Words) -> np.ndarray:
        """Each word's probability of being toxic."""
        evidence = self.weights[_features(words)].sum(0) + self.bias
        return marginals(evidence, words.first, self.coupling)[0]

    def score(self, toxic: np.ndarray, first: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-_summary(toxic, first) @ self.document))


def _summary(toxic: np.ndarray, first: np.ndarray) -> np.ndarray:
    """What a document's score depends on: its toxic words, their share, and the surest one."""
    sums = np.append(0, np.cumsum(toxic))[first]
    total, n = np.diff(sums), np.diff(first)
    most = np.zeros(len(n))
    full = n > 0
    if full.any():
        most[full] = np.maximum.reduceat(toxic, first[:-1][full])
    return np.stack([np.ones(len(n)), np.log1p(total * 4), np.sqrt(total / np.maximum(n, 1)) * 10, most], 1)


def _token_labels(slots: np.ndarray, first: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Words of toxic documents with a feature that occurs far more often there."""
    doc = np.repeat(np.arange(len(toxic)), np.diff(first))
    odds = np.zeros(TABLE)
    for kind in slots:
        pairs = np.unique(doc.astype(np.int64) * TABLE + kind)
        bad = toxic[pairs // TABLE] == 1
        seen = [np.bincount(pairs[side] % TABLE, minlength=TABLE) for side in (bad, ~bad)]
        rate = (seen[0] + 0.5) / (toxic.sum() + 1) * ((toxic == 0).sum() + 1) / (seen[1] + 0.5)
        odds = np.maximum(odds, np.where(seen[0] >= 4, np.log(rate), 0))
    return ((odds[slots] > 2.5).any(0) & (toxic[doc] == 1)).astype(float)


def fit_toxicity(texts: pa.Array, toxic: np.ndarray, prior: float, steps: int = 40) -> ToxicityModel:
    """Fit the field on half of the texts and the document score on the other half.

    ``prior`` is the share of toxic documents where the model will be used.
    """
    words = Words(texts)
    slots, first = _features(words), words.first
    labels = _token_labels(slots, first, toxic)
    changes = np.append(labels[1:] != labels[:-1], False)
    changes[first[1:][np.diff(first) > 0] - 1] = False
    half = np.repeat(np.arange(len(toxic)) % 2 == 0, np.diff(first))
    weights, bias, coupling = np.zeros(TABLE), -3.0, 0.5
    mean, spread = np.zeros(TABLE + 2), np.zeros(TABLE + 2)
    for step in range(1, steps + 1):  # Adam on the conditional likelihood
        tagged, apart = marginals(weights[slots].sum(0) + bias, first, coupling)
        error = (labels - tagged) * half
        slope = np.zeros(TABLE + 2)
        for kind in slots:
            slope[:TABLE] += np.bincount(kind, error, TABLE)
        slope[:TABLE] -= 0.02 * weights
        slope[TABLE:] = error.sum(), ((apart - changes) * half).sum()
        mean, spread = 0.8 * mean + 0.2 * slope, 0.95 * spread + 0.05 * slope**2
        move = 0.3 * (mean / (1 - 0.8**step)) / (np.sqrt(spread / (1 - 0.95**step)) + 1e-6)
        weights, bias, coupling = weights + move[:TABLE], bias + move[TABLE], float(np.clip(coupling + move[-1] / 4, 0, COUPLING_MAX))
    model = ToxicityModel(weights.astype(np.float32), float(bias), coupling, np.zeros(4))
    rest = np.arange(len(toxic)) % 2 == 1
    x, y = _summary(model.tag(words), first)[rest], toxic[rest]
    weight = np.where(y == 1, prior / max(y.mean(), 1e-9), (1 - prior) / max(1 - y.mean(), 1e-9))
    for _ in range(25):  # Newton steps of a weighted logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ model.document, -30, 30)))
        slope = x.T @ (weight * (y - p)) - 0.1 * model.document
        model.document = model.document + np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(4), slope)
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame, max_per_label: int = 1500) -> ToxicityModel:
    """Fit on at most ``max_per_label`` toxic and as many clean documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0, 1 or null); the sample is fixed
    by a hash of the ids.  Without labels of both kinds nothing can be learned
    and every document scores the share of toxic labels.
    """
    known = labels.filter("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    prior = counts.get(1, 0) / max(1, sum(counts.values()))
    chosen = [known.filter(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_per_label) for y in (0, 1)]
    sample = chosen[0].union(chosen[1]).withColumnRenamed("doc_id", "_id")
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(sample), F.col("doc_id") == F.col("_id")).select("doc_id", "text", "toxic")
    table = rows.toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    toxic = table["toxic"].to_numpy()
    if len(set(toxic.tolist())) < 2:
        edge = float(np.clip(prior, 1e-3, 1 - 1e-3))
        return ToxicityModel(np.zeros(TABLE, np.float32), -15.0, 0.0, np.array([np.log(edge / (1 - edge)), 0, 0, 0]))
    order = np.random.default_rng(0).permutation(len(toxic))
    return fit_toxicity(table["text"].combine_chunks().take(pa.array(order)), toxic[order], prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel, span_threshold: float = 0.5) -> DataFrame:
    """Score every whole text and mark its toxic spans.

    Adds to the columns of ``docs``: ``toxicity`` (0 to 1) and ``toxic_spans``,
    the runs of words at or above ``span_threshold`` as start and end in code
    points.  Null and empty texts have no spans and get the score of a text
    without toxic words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column(batch.schema.get_field_index("text")))
            toxic = shared.value.tag(words)
            scores = shared.value.score(toxic, words.first)
            bad = np.flatnonzero(toxic >= span_threshold)
            doc = np.searchsorted(words.first, bad, side="right") - 1
            joined = np.append(False, (np.diff(bad) == 1) & (np.diff(doc) == 0)) if len(bad) else np.zeros(0, bool)
            begin = np.flatnonzero(~joined)
            last = np.append(begin[1:], len(bad)) - 1 if len(begin) else begin
            points = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))
            base = points[words.offsets[doc[begin]]]
            spans = pa.StructArray.from_arrays([pa.array(points[x] - base, pa.int64()) for x in (words.starts[bad[begin]], words.ends[bad[last]])], ["start", "end"])
            offsets = np.searchsorted(doc[begin], np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores), pa.ListArray.from_arrays(pa.array(offsets), spans)], [*batch.schema.names, "toxicity", "toxic_spans"])

    rows = docs.drop("toxicity", "toxic_spans").withColumn("text", F.col("text").cast("string"))
    schema = StructType([*rows.schema, *StructType.fromDDL("toxicity double, toxic_spans array<struct<start:long,end:long>>")])
    return rows.mapInArrow(score, schema)
