"""Token ids, counts and packing against the tokenizers library."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fumewatch.llm.best_fit_packing import CapacityTree, best_fit_decreasing, pack_best_fit
from fumewatch.llm.mixture_packing import owed_by_round, pack_mixture, tokenized
from fumewatch.llm.queries import tokenizer_definition
from fumewatch.llm.segments import worker_id_table
from fumewatch.llm.text import span_hashes, text_buffer
from fumewatch.llm.token_counts import count_tokens

TEXTS = [None, "", " ", "a  b", "don't  \n stop", "x <|endoftext|> y", "a  <|endoftext|>", "ÄÖ ß 　 z", "🙂 🙂🙂 !!", "q" * 3000, "word " * 3000, "tail  ", "tail  "]
SCHEMA = "doc_id long, text string, source string, n_tokens string"


@pytest.fixture(scope="module")
def definition():
    return tokenizer_definition()


@pytest.fixture(scope="module")
def docs(spark):
    # The extra column has the name of a result; the last row repeats, one id is null.
    rows = [(i if i != 3 else None, t, [None, "a", "b"][i % 3], "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA).repartition(3)


def expected(definition, end=None):
    tokenizer = Tokenizer.from_str(definition.decode())
    ids = {i if i != 3 else None: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}
    return {i: x + [end] for i, x in ids.items()} if end is not None else ids


def test_counts_are_those_of_the_library(docs, definition):
    ids = expected(definition)
    found = count_tokens(docs, definition, limit=5).collect()
    assert len(found) == len(TEXTS) + 1
    for r in found:
        assert (r.n_tokens, r.over_limit) == (len(ids[r.doc_id]), len(ids[r.doc_id]) > 5)


def test_mixture_packing_keeps_every_token_once(docs, definition):
    ids, pieces, rows = expected(definition, 1), defaultdict(set), defaultdict(list)
    for r in pack_mixture(docs, definition, window=64).collect():
        assert list(np.frombuffer(r.token_ids, "<u4")) == ids[r.doc_id][r.start : r.start + r.length]
        assert r.doc_tokens == len(ids[r.doc_id])
        pieces[r.doc_id] |= set(range(r.start, r.start + r.length))
        rows[r.sequence_id].append((r.offset, r.length))
    assert {i: len(x) for i, x in pieces.items()} == {i: len(x) for i, x in ids.items()}
    for parts in rows.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [at for at, _ in sorted(parts)] == ends[:-1]
        assert ends[-1] == 64 or ends[-1].bit_count() == 1
    assert sum(n for parts in rows.values() for _, n in parts) == sum(map(len, ids.values())) + len(ids[5])


@pytest.mark.parametrize("weights", [None, {"a": 3, "b": 1}])
def test_packing_holds_the_mixture_and_keeps_documents_whole(spark, definition, weights):
    rows = [(i, "ab"[i % 5 == 0], "word " * (7 * i % 90)) for i in range(1500)] + [(-1, "b", "long " * 4000), (-2, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    window, found = 256, pack_mixture(docs, definition, window=256, weights=weights).collect()
    totals, sent = defaultdict(int), defaultdict(lambda: defaultdict(int))
    for r in found:
        totals[r.source] += r.length
        sent[r.sequence_id][r.source] += r.length
    owed, so_far = owed_by_round(totals, window, weights), defaultdict(int)
    tokenizer = Tokenizer.from_str(definition.decode())
    assert sum(totals.values()) == sum(len(tokenizer.encode(t, add_special_tokens=False).ids) + 1 for _, _, t in rows)
    for number in range(len(sent)):
        for source, (tokens, rounds) in owed.items():
            so_far[source] += sent[number][source]
            # Each of three sources lags by less than a window, so the others are at most as far ahead.
            assert abs(so_far[source] - np.interp(number + 1, rounds, tokens)) <= 4 * window
    assert len(found) < len(rows) + 3 * len(sent)


@pytest.mark.parametrize("weights", [None, {"0": 2, "1": 1}])
@pytest.mark.parametrize("totals", [{"0": 10**14}, {str(i): 10**14 + i for i in range(20)}, {"0": 10**14, "1": 3, None: 10**9 + 7}])
def test_every_token_of_a_huge_corpus_is_owed_in_order(totals, weights):
    owed = owed_by_round(totals, 2048, weights)
    assert owed.keys() == totals.keys()
    for source, (tokens, rounds) in owed.items():
        n = totals[source]
        assert tokens[0] == 0 and tokens[-1] == n
        for first in {0, n // 2, max(n - 5000, 0)}:
            turns = np.interp(np.arange(first + 1, min(first + 5001, n + 1)), tokens, rounds)
            assert (np.diff(turns) >= 0).all() and 0 < turns[0] and turns[-1] <= sum(totals.values()) / 2048 * (1 + 1e-9)


def test_texts_with_equal_hashes_keep_their_own_tokens(spark, definition):
    """The Thue-Morse word and its inverse have the same polynomial modulo 2^64."""
    word = "".join("th"[i.bit_count() % 2] for i in range(2048))
    texts = [word, word.translate(str.maketrans("th", "ht"))]
    column = pa.array(texts)
    data, offsets = text_buffer(column)
    assert len(set(span_hashes(data, offsets[:-1], offsets[1:]).tolist())) == 1
    tokenizer = Tokenizer.from_str(definition.decode())
    expected = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    table = worker_id_table(definition)
    for given in (column, column[:1], column[1:]):
        values, ends = table(given)
        assert [values[a:b].tolist() for a, b in zip(ends, ends[1:], strict=False)] == [expected[texts.index(t)] for t in given.to_pylist()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.n_tokens for r in count_tokens(docs, definition, 512).collect()} == dict(enumerate(map(len, expected)))


def test_best_fit_rows_restore_documents(docs, definition):
    ids, got = expected(definition, 9), defaultdict(dict)
    for r in pack_best_fit(docs, definition, end_id=9, width=256).collect():
        row, positions = np.frombuffer(r.token_ids, "<u2"), np.frombuffer(r.position_ids, "<u4")
        assert len(row) == len(positions) == 256
        for i, (a, b) in enumerate(zip(r.cu_seqlens, r.cu_seqlens[1:], strict=False)):
            assert list(positions[a:b]) == list(range(b - a))
            got[r.doc_ids[i]][r.doc_starts[i]] = list(row[a:b])
    assert {i: sum((x[k] for k in sorted(x)), []) for i, x in got.items()} == ids


def test_capacity_tree_finds_the_tightest_row():
    tree, random = CapacityTree(100), np.random.default_rng(0)
    capacities = random.integers(0, 101, 40).tolist()
    for c in capacities:
        tree.add(c, 1)
    for least in range(101):
        assert tree.smallest(least) == min((c for c in capacities if c >= least), default=None)
    rows = best_fit_decreasing(np.array([60, 50, 40, 50]), 100)
    assert sorted(map(sorted, rows)) == [[0, 2], [1, 3]]


def test_empty_tables(spark, definition):
    none = spark.createDataFrame([], SCHEMA)
    assert count_tokens(none, definition, 5).count() == pack_mixture(none, definition).count() == pack_best_fit(none, definition, 1).count() == 0


def test_placing_documents_does_not_read_token_ids(docs, definition):
    lengths = tokenized(docs, definition, 1, 64).select("source", "n")
    plan = lengths._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<source:string,n:bigint>" in plan
