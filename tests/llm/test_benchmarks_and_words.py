"""Benchmark overlap, lexical search and spelling variants against brute force on invented rows."""

import math
import random
import re
from collections import Counter

import pytest

from fumewatch.llm import benchmark_overlap, lexical_search, spelling_variants, word_index

WORDS = ["the", "river", "Stone", "élan", "42", "quiet", "lamp", "under", "soft", "north", "glass", "paper", "oak", "salt", "wind", "clay"]
SCHEMA = "doc_id long, text string, item_id string, hit string"


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    passages = [" ".join(draw.choices(WORDS, k=n)) for n in (30, 12, 10, 9, 3, 1, 25)]
    docs = [" ".join(draw.choices(WORDS, k=draw.randrange(60))) for _ in range(80)]
    docs += [f"{a}... {passages[i % 7].upper()}! {b}" for i, (a, b) in enumerate(zip(docs[:40], docs[40:], strict=True))]
    docs += [" ".join(passages[0].split()[3:20]), passages[0] * 3, "oak " * 3000, None, "", "?!", docs[0]]
    return docs, [*passages, passages[1], passages[0] + " " + passages[6], "", None, "!!"]


def frames(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts[0])], SCHEMA)
    return docs, spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts[1])], "item_id int, text string, score int")


@pytest.mark.parametrize("item_bytes", [1 << 24, 300])
def test_overlap_equals_brute_force(spark, texts, monkeypatch, item_bytes):
    monkeypatch.setattr(benchmark_overlap, "ARRAY_WORDS", 64)
    monkeypatch.setattr(benchmark_overlap, "item_blocks", lambda items: word_index.item_blocks(items, item_bytes))
    docs, items = frames(spark, texts)
    windows = {}
    for item, text in enumerate(texts[1]):
        own = words_of(text)
        for i in range(max(len(own) - 9, len(own) > 0)):
            windows.setdefault(tuple(own[i : i + 10]), set()).add(item)
    found = {r.doc_id: r for r in benchmark_overlap.benchmark_overlap(docs, items).collect()}
    assert len(found) == len(texts[0])
    clean = []
    for i, text in enumerate(texts[0]):
        own, hit, owners = words_of(text), set(), set()
        for n in {len(w) for w in windows}:
            for at in range(len(own) - n + 1):
                if tuple(own[at : at + n]) in windows:
                    hit |= set(range(at, at + n))
                    owners |= windows[tuple(own[at : at + n])]
        assert (found[i].n_words, found[i].n_hit, {m.item_id for m in found[i].matches}) == (len(own), len(hit), owners)
        for m in found[i].matches:  # verbatim, and as long as possible
            passage, match = words_of(texts[1][m.item_id]), own[m.start : m.start + m.length]
            assert any(passage[at : at + m.length] == match for at in range(len(passage)))
        clean += [] if hit else [i]
    kept = benchmark_overlap.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == clean


def test_longest_match_of_a_partial_passage(spark, texts):
    docs, items = frames(spark, texts)
    found = benchmark_overlap.benchmark_overlap(docs.where("doc_id = 120"), items.where("item_id = 0")).first()
    assert [tuple(m) for m in found.matches] == [(0, 0, 17)]


def test_overlap_of_empty_tables(spark, texts):
    docs, items = frames(spark, texts)
    assert benchmark_overlap.benchmark_overlap(docs.limit(0), items).count() == 0
    assert {r.n_hit for r in benchmark_overlap.benchmark_overlap(docs, items.limit(0)).collect()} == {0}


def ranking(docs, items, k):
    held = [Counter(words_of(t)) for t in docs]
    documents, total = sum(1 for c in held if c), sum(sum(c.values()) for c in held)
    df = Counter(w for c in held for w in c)
    for item, text in enumerate(items):
        scores = []
        for i, c in enumerate(held):
            m = 10 + 90 * sum(c.values()) * documents // total
            weight = lambda w: math.floor(1000 * math.log((2 * documents + 2) / (2 * df[w] + 1)))
            scores.append((-sum(weight(w) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in set(words_of(text))), i))
        for rank, (score, i) in enumerate(sorted(s for s in scores if s[0])[:k], 1):
            yield item, rank, i, -score


@pytest.mark.parametrize(("item_bytes", "coordinates"), [(1 << 24, 4), (1 << 24, 1024), (300, 1024)])
def test_ranking_equals_brute_force(spark, texts, monkeypatch, item_bytes, coordinates):
    monkeypatch.setattr(lexical_search, "COORDINATES", coordinates)
    monkeypatch.setattr(lexical_search, "ITEMS", 3)
    monkeypatch.setattr(lexical_search, "STEP", 5)
    monkeypatch.setattr(lexical_search, "item_blocks", lambda items: word_index.item_blocks(items, item_bytes))
    docs, items = frames(spark, texts)
    got = sorted(tuple(r) for r in lexical_search.lexical_top_k(docs, items, k=7).collect())
    assert got == sorted(ranking(*texts, 7))


def test_ranking_of_odd_rows(spark, texts):
    docs, items = frames(spark, texts)
    assert lexical_search.lexical_top_k(docs.limit(0), items).count() == 0
    assert lexical_search.lexical_top_k(docs, items.limit(0)).count() == 0
    unnamed = spark.createDataFrame([(None, "oak"), (3, "oak"), (3, "oak"), (4, "salt")], "doc_id long, text string")
    found = lexical_search.lexical_top_k(unnamed, spark.createDataFrame([("a", "oak"), ("a", "lamp")], "item_id string, text string"))
    assert [(r.item_id, r.rank, r.doc_id) for r in found.orderBy("rank").collect()] == [("a", 1, 3), ("a", 2, 3)]


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def forms_of(occurrences, min_length=7, min_count=2, ratio=10):
    n = {w: c for w, c in Counter(occurrences).items() if w and len(w) >= min_length and c >= min_count}
    close = {w: [v for v in n if near(w, v)] for w in n}
    best = {w: min(close[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= ratio * n[w] else None for w, v in best.items()}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        yield w, form[w], root, n[w], len(close[w]), n.get(form[w])


@pytest.mark.parametrize("leaf_words", [1, 6, 128])
def test_variants_equal_brute_force(spark, monkeypatch, leaf_words):
    monkeypatch.setattr(spelling_variants.one_edit_pairs, "__defaults__", (leaf_words,))
    draw = random.Random(leaf_words)
    stems = ["".join(draw.choices("abé", k=draw.randrange(6, 10))) for _ in range(60)] + ["a" * n for n in range(6, 14)]
    words = [w for w in stems for _ in range(draw.choice((1, 2, 3, 20, 400)))] + [None, "", "short"]
    got = spelling_variants.spelling_variants(spark.createDataFrame([(w,) for w in words], "word string"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(forms_of(words), key=repr)


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Über-ÄRGER naïve_x2Yz"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in spelling_variants.letter_runs(docs).collect()] == ["Über", "Ärger", "naïve", "x", "yz"]
