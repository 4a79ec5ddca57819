"""The queries over stored tables against plain Python versions of what they return."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fumewatch.llm import queries
from fumewatch.llm.queries import tokenizer_definition

# All credentials here are made up for the test.
SECRETS = [
    "password = hunter22 and API_KEY:'abc/def+1' then token=short",
    "secret: x1",
    "AKIA" + "ABCD1234" * 2 + " AKIA12 " + "0123456789abcdef" * 2 + " deadbeef",
    "PassWD\"  :  \"Zz9_zz.=-\" é api-key=none apikey=" + "ab12" * 8,
]
TEXTS = [None, "", "  \n", "one", "naïve café 🙂 " * 40, "word " * 900, "same text here", "same text here", *SECRETS]


@pytest.fixture(scope="module")
def documents():
    rnd = random.Random(3)
    texts = TEXTS + [" ".join(rnd.choices(["river", "stone", "cloud", "amber", "quiet", "seven"], k=rnd.randint(1, 60))) for _ in range(120)]
    return [(i, t, None if i % 11 == 0 else "en", ["news", "forum", None, "wiki"][i % 4 if i % 3 else 0]) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string").repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


@pytest.fixture(scope="module")
def vectors(spark, folder):
    random_state = np.random.default_rng(5)
    rows = [(i, (random_state.normal(size=8) / 3).astype(np.float32).astype(float).tolist()) for i in range(400)]
    rows[7], rows[50], rows[60], rows[61] = (7, None), (50, rows[51][1]), (60, [None] + rows[60][1][1:]), (61, [float("nan")] * 8)
    rows[100] = (100, [0.0] * 8)
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4).write.parquet(f"{folder}/embeddings.parquet")
    return {i: v for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}


def nearest(vectors, every, k, score):
    return {
        (q, rank): (other, value)
        for q in vectors if q % every == 0
        for rank, (value, other) in enumerate(sorted(((score(vectors[q], v), i) for i, v in vectors.items() if i != q), key=lambda x: (-x[0], x[1]))[:k], 1)
    }


def test_exact_nearest_vectors(spark, folder, vectors):
    steps = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()}
    expected = nearest(steps, 50, 5, lambda a, b: sum(x * y for x, y in zip(a, b, strict=True)))
    found = queries.exact_nearest_vectors(spark, folder).collect()
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found} == expected and len(found) == len(expected)


def test_approximate_nearest_vectors(spark, folder, vectors):
    usable = {i: v for i, v in vectors.items() if any(v)}
    product = lambda a, b: float(np.dot(np.array(a), np.array(b)))
    expected, found = nearest(usable, 20, 20, product), defaultdict(list)
    for r in queries.approximate_nearest_vectors(spark, folder).orderBy("query_id", "rank").collect():
        assert r.vec_id != r.query_id and r.score == pytest.approx(product(usable[r.query_id], usable[r.vec_id]), abs=1e-12)
        found[r.query_id].append((r["rank"], -r.score, r.vec_id))
    best = defaultdict(set)
    for (query, _), (other, _) in expected.items():
        best[query].add(other)
    assert found.keys() == best.keys()
    for rows in found.values():
        assert [rank for rank, _, _ in rows] == list(range(1, 21)) and [x[1:] for x in rows] == sorted(x[1:] for x in rows)
    assert np.mean([len(best[q] & {x[2] for x in rows}) / 20 for q, rows in found.items()]) >= 0.9


def test_document_secrets(spark, folder, documents):
    forms = {
        "assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), lambda m: len(m[1]) >= 6),
        "access": (re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
        "hex": (re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 24),
    }
    found = {r.doc_id: r for r in queries.document_secrets(spark, folder).collect()}
    assert len(found) == len(documents)
    for doc_id, text, *_ in documents:
        spans = [(m.start(), i, m.end(), kind) for i, (kind, (form, keeps)) in enumerate(forms.items()) for m in form.finditer(text or "") if keeps(m)]
        listed = [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)]
        row, counts = found[doc_id], Counter(kind for *_, kind in spans)
        assert (row.n_assign, row.n_access, row.n_hex) == (counts["assign"], counts["access"], counts["hex"])
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row.spans.split(",")) | {""}


def test_mixed_source_words(spark, folder, documents):
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in documents}
    sizes = Counter()
    for i, _, _, source in documents:
        sizes[source] += size[i]
    weight = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), [3, 1, 2, 3], strict=True))
    targets, still, rest = {}, set(sizes), 1.5 * sum(sizes.values())
    while still:
        unit = rest / sum(weight[s] for s in still)
        full = {s for s in still if weight[s] * unit > 2 * sizes[s]}
        targets |= {s: 2.0 * sizes[s] if full else weight[s] * unit for s in full or still}
        rest -= sum(targets[s] for s in full)
        still = still - full if full else set()
    taken = Counter()
    rows = queries.mixed_source_words(spark, folder).collect()
    for r in rows:
        assert (r.size, r.source_size) == (size[r.doc_id], sizes[r.source]) and r.target == pytest.approx(targets[r.source])
        assert r.taken <= 2 * r.size and (r.size == 0 or r.taken % r.size == 0)
        taken[r.source] += r.taken
    assert sorted(r.doc_id for r in rows) == sorted(size)
    assert all(abs(taken[s] - targets[s]) <= max(size.values()) for s in sizes)
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, queries.mixed_source_words(spark, folder).collect()), key=str)


def test_packed_and_counted_tokens(spark, folder, documents):
    tokenizer = Tokenizer.from_str(tokenizer_definition().decode())
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t, *_ in documents}
    for r in queries.document_token_counts(spark, folder).collect():
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((documents[r.doc_id][1] or "").encode()), len(ids[r.doc_id]), len(ids[r.doc_id]) > 512)
    places, sequences = defaultdict(list), defaultdict(list)
    for r in queries.mixture_packed_documents(spark, folder).collect():
        piece = [*ids[r.doc_id], 1][r.start : r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(np.array(piece, "<u4").tobytes()) and r.doc_tokens == len(ids[r.doc_id]) + 1
        places[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts, total in [*((places[i], len(x) + 1) for i, x in ids.items()), *((x, None) for x in sequences.values())]:
        end = 0
        for start, length in sorted(parts):
            assert start == end and length > 0
            end += length
        assert end == total or total is None and (end == 2048 or end.bit_count() == 1)


def test_archived_pages(spark, folder):
    long = "<p>" + "é" * 60 + "</p>"
    html = [None, "", "short", "short", long, long, "WARC/1.1\r\nWARC-Type: response\r\n\r\n" * 5, long, "x" * 99, "x" * 99, "y" * 100, "y" * 100]
    spark.createDataFrame([(i, None if i == 3 else f"http://example.org/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string").repartition(3).write.parquet(f"{folder}/pages.parquet")
    expected = set()
    for i, h in enumerate(html):
        data = (h or "").encode()
        first = html.index(h) if len(data) >= 100 else i
        expected.add((i, len(data), hashlib.sha256(data).hexdigest(), "response" if first == i else "revisit", None if first == i else first))
    found = queries.archived_pages(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_pipeline_keeps_clean_documents_and_drops_copies(spark, folder, documents):
    spark.createDataFrame([(i, 3, int(i % 40 == 39)) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("toxicity", F.lit("kept"))  # scoring has a column of this name too
    kept = corpus_pipeline.drop_copies(spark, docs, folder)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert 6 in ids and 7 not in ids and {0, 1, 2, 3, 4, 5} <= ids
    blanked = {r.doc_id: r.text for r in corpus_pipeline.blank_secrets(spark, docs, folder).collect()}
    assert "hunter22" not in blanked[8] and blanked[0] is None and blanked[6] == "same text here"
    scored = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert scored.columns == docs.columns and {r.toxicity for r in scored.collect()} <= {"kept"}
    packed = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "sequence_id", "offset", "token_ids"} <= set(packed.columns) and packed.count() > 0
