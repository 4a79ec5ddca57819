"""Toxicity, near duplicates, secrets, mixing and archives on small invented rows."""

import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from fumewatch.llm import near_duplicates, secrets, source_mixing, toxicity, web_archives

SCHEMA = "doc_id long, text string, source string, score string"
WORDS = [a + b + c for a, b, c in itertools.product(("ka", "lo", "mi", "ter"), ("na", "so", "vel"), ("", "t", "ri", "gon"))]


def prose(seed, n):
    return random.Random(seed).choices(WORDS, k=n)


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate(texts)], SCHEMA)


def test_marginals_equal_enumeration():
    evidence, coupling = np.array([0.5, -2.0, 1.5, 0.3]), 1.2
    weight = {y: np.exp(np.dot(evidence, y) - coupling * sum(a != b for a, b in itertools.pairwise(y))) for y in itertools.product((0, 1), repeat=4)}
    total = sum(weight.values())
    toxic, differ = toxicity.marginals(evidence, np.array([0, 0, 4, 4]), coupling)
    # Words beyond the text are neutral and add the same factor to both states of a single edge word.
    assert np.allclose(toxic, [sum(w for y, w in weight.items() if y[i]) / total for i in range(4)], atol=1e-6)
    assert np.allclose(differ[:3], [sum(w for y, w in weight.items() if y[i] != y[i + 1]) / total for i in range(3)], atol=1e-6)


def test_toxicity_on_held_out_documents(spark):
    # The insults are made up for this test.
    texts = [" ".join([*prose(i, 60), *(["blarghead", "snotwit"] * 2 if i % 3 == 0 else [])]) for i in range(600)]
    docs = frame(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(0, 600, 2)] + [(1, None), (None, 1)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).collect()
    assert all((r.toxicity >= 0.3) == (r.doc_id < 600 and r.doc_id % 3 == 0) for r in found)
    marked = next(r for r in found if r.doc_id == 3)
    assert "blarghead" in " ".join(marked.text[s.start : s.end] for s in marked.toxic_spans)
    assert toxicity.score_toxicity(docs.limit(0), toxicity.train_toxicity(docs, labels.limit(0))).count() == 0


def test_near_duplicates_of_every_kind(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 16)
    base = prose(1, 200)
    near = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(5, 195, 5)]
    texts = [" ".join(base), *near, *(" ".join(prose(i, 200)) for i in range(50, 80)), "two words", "two  Words", None, "", None]
    docs = frame(spark, texts)
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    group, pair = range(len(near) + 1), len(near) + 31
    assert classes == {i: 0 if i in group else pair if i == pair + 1 else i for i in range(len(texts))}
    kept = near_duplicates.drop_near_duplicates(docs.union(docs.limit(1)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(classes.values()))
    assert kept.columns == docs.columns
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_columns_of_any_name_stay(spark):
    names = ["_key", "_least", "_stays", "_copy", "key", "least", "stays", "copy", "row", "known", "secrets", "candidates"]
    docs = frame(spark, ["one two three four five six", None, "one two three four five six"]).select("*", *(F.concat(F.lit(n), "doc_id").alias(n) for n in names))
    rows = sorted(tuple(r) for r in docs.collect())
    for kept, expected in ((near_duplicates.drop_near_duplicates(docs), rows[:2]), (secrets.redact_secrets(docs), rows)):
        assert kept.columns == docs.columns
        assert sorted(tuple(r) for r in kept.collect()) == expected


def test_equal_texts_without_words_share_a_class(spark):
    docs = frame(spark, ["-----", "* * *", "-----", "", "", None, "----", "-----"])
    classes = {r.doc_id: (r.class_id, r.class_size) for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert classes == {0: (0, 3), 1: (1, 1), 2: (0, 3), 3: (3, 1), 4: (4, 1), 5: (5, 1), 6: (6, 1), 7: (0, 3)}
    assert sorted(r.doc_id for r in near_duplicates.drop_near_duplicates(docs).collect()) == [0, 1, 3, 4, 5, 6]


def test_secrets_and_redaction(spark):
    # All credentials here are made up for this test.
    key = "".join(random.Random(5).choices(secrets.BASE64[:62], k=60))
    texts = [f"é🙂 password = hunter22x and AKIA{'A1' * 8} end", "token=key=value1", "0a" * 13, f"see {key} here", "w" * 50, "thequickbrownfoxjumpsoverthelazydogagain", None, "", "plain \x01 text"]
    docs = frame(spark, texts)
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secrets.find_secrets(docs).collect()}
    assert found[0] == [("assign", 3, 23), ("access", 28, 48)]
    assert found[1] == [("assign", 0, 16)]
    assert found[2] == [("hex", 0, 26)]
    assert found[3] == [("random", 4, 64)]
    assert not any(found[i] for i in range(4, 9))
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(docs).collect()}
    assert clean[0] == "é🙂 [SECRET] and [SECRET] end"
    assert clean[3] == "see [SECRET] here"
    assert [clean[i] for i in range(4, 9)] == texts[4:]


def test_known_forms_equal_a_plain_search(spark):
    # Random pieces of made-up credentials, so that forms touch, overlap and fail.
    draw, pieces = random.Random(11), ["password", "Token: ", "api_key=", '"', "=", " ", "é", "AKIA", "A1B2C3D4", "0123456789abcdef", "beef", "xyz", "\n"]
    texts = ["".join(draw.choices(pieces, k=draw.randrange(400))) for _ in range(60)]
    for row in secrets.find_secrets(frame(spark, texts)).collect():
        spans = []
        for order, (kind, pattern, least) in enumerate(secrets.KNOWN):
            for m in re.finditer(pattern.replace("{24,}+", "+"), texts[row.doc_id]):
                if len(m[2] if kind == "assign" else m[0]) >= least:
                    spans.append((m.start(), order, m.end(), kind))
        assert [tuple(s) for s in row.known] == sorted(spans)
        fresh = [s for s in row.secrets if s.kind == "random"]
        assert not any(s.start < end and start < s.end for s in fresh for start, _, end, _ in spans)


def test_blanking_in_a_long_text(spark):
    # Made-up keys on both sides of every border between blocks of text.
    key, gap = "AKIA" + "Z9" * 8, "é " * 2041
    text = (gap + key + " ") * 12 + key
    (row,) = secrets.redact_secrets(frame(spark, [text])).collect()
    assert row.text == text.replace(key, secrets.PLACEHOLDER)


def test_random_strings_of_every_encoding(spark):
    # All keys here are made up for this test, and so are the ordinary strings beside them.
    draw, digits, lower = random.Random(7), "0123456789", "abcdefghijklmnopqrstuvwxyz"
    alphabets = [digits + "abcdef", digits + "ABCDEF", secrets.ALPHABETS[32], digits + lower, digits + lower.upper(), secrets.BASE64]
    keys = ["".join(draw.choices(a, k=n)) for a in alphabets for n in (20, 32, 64) for _ in range(100)]
    number = lambda n: "".join(draw.choices(digits, k=n))
    plain = [f(i) for i in range(60) for f in (
        lambda i: number(20 + i % 4),
        lambda i: "".join(prose(i, 6)) + number(4),
        lambda i: "".join(prose(i, 6)).upper(),
        lambda i: "".join(w.title() for w in prose(i, 7)) + number(2),
        lambda i: "/".join(prose(i, 5)) + f"/{number(4)}-{number(2)}/Index",
    )]
    found = {r.doc_id: len(r.secrets) for r in secrets.find_secrets(frame(spark, [f"see {t} here" for t in keys + plain])).collect()}
    # The battery takes about one random string in a hundred for an uneven one.
    for i in range(0, len(keys), 100):
        assert sum(found[j] for j in range(i, i + 100)) >= 95, keys[i]
    assert not [plain[i] for i in range(len(plain)) if found[len(keys) + i]]


def test_targets_share_the_excess():
    assert source_mixing.mixture_targets({"b": 100, "a": 10, None: 100}, (3, 1, 2), 1.5, 2.0) == {"a": 20.0, "b": 295 / 3, None: 590 / 3}


def test_mix_meets_targets_and_repeats_alike(spark):
    docs = spark.createDataFrame([(i, " ".join(prose(i, 1 + i % 90)), "abc"[i % 3] if i % 7 else None, "x") for i in range(900)] + [(900, None, "a", "x"), (1, "k n", "b", "x")], SCHEMA)
    plan = source_mixing.sampling_plan(docs)
    sums = plan.groupBy("source", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    assert len(sums) == 4
    assert all(abs(r.taken - r.target) <= 0.02 * r.target + 90 for r in sums)
    assert sorted(plan.collect(), key=str) == sorted(source_mixing.sampling_plan(docs.repartition(5)).collect(), key=str)
    mixed = source_mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == plan.agg(F.sum("copies")).first()[0]
    assert source_mixing.mix_sources(docs.limit(0)).count() == 0


def test_repeated_rows_meet_the_target(spark):
    rows = [(i, " ".join(prose(i, 3)), "ab"[i % 2], "x") for i in range(20)] + [(7, " ".join(prose(i % 3, 10)), "a", "x") for i in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA)
    options = {"weights": (1, 1), "total": 0.7}
    plan = source_mixing.sampling_plan(docs, **options)
    assert plan.count() == len(rows)
    taken = {r.source: r for r in plan.groupBy("source", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("words")).collect()}
    assert all(abs(r.words - r.target) <= 20 for r in taken.values())
    mixed = source_mixing.mix_sources(docs, **options)
    words = {r.source: r.words for r in mixed.groupBy("source").agg(F.sum(source_mixing.word_count()).alias("words")).collect()}
    assert words == {s: r.words for s, r in taken.items()}


def test_archives_keep_payloads_that_hold_the_magic(spark, tmp_path):
    # A payload that imitates a record, made up for this test.
    evil = "x" * 90 + "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\nWARC/1.1\r\nfoo"
    pages = [(2, "u", evil), (1, "u\r\nX: 1", evil), (3, None, None), (4, "v", "é" * 3000 + "WARC/1.1\r\n"), (5, "w", "short"), (6, "w", "short")]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, payload string")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        web_archives.write_archives(table.coalesce(1), str(tmp_path / "w"))
        found = {int(re.search(r"\d+", r.record_id)[0]): r for r in web_archives.read_archives(spark, str(tmp_path / "w")).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(found) == len(pages)
    for page, _, html in pages:
        raw = (html or "").encode()
        assert bytes(found[page].payload) == (b"" if page == 2 else raw)
        assert (found[page].payload_bytes, found[page].payload_digest) == (len(raw), f"sha256:{hashlib.sha256(raw).hexdigest()}")
    assert (found[2].record_type, found[2].refers_to) == ("revisit", "<urn:page:1>")
    assert found[6].record_type == "response"


def test_archives_read_alike_when_file_splits_change(spark, tmp_path):
    # Payloads that imitate the start of a record, made up for this test.
    pages = [(i, "u", f"{i}" * 700 + "WARC/1.1\r\nfoo" * (i % 3)) for i in range(1, 40)]
    web_archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), str(tmp_path / "w"))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        records = web_archives.read_archives(spark, str(tmp_path / "w"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    found = [(int(re.search(r"\d+", r.record_id)[0]), "u", r.payload.decode()) for r in records.collect()]
    assert sorted(found) == pages


def test_word_boundaries_follow_texts():
    from fumewatch.llm.text import Words

    words = Words(pa.array(["ab cd", None, "ef", "", "Ab"]))
    assert words.first.tolist() == [0, 2, 2, 3, 3, 4]
    assert words.hashes()[0] == words.hashes()[3]
