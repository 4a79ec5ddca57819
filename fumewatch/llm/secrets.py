"""Secrets in texts: known forms, and strings that are too random for text.

Everything is built from DataFrame functions.  Three known forms are found by
pattern.  Every other long run of letters and digits is a candidate: its
encoding is inferred (base 16, 32, 36 or 64), and a battery of tests asks whether
it could be random in that alphabet: a chi-squared test of uniform use, a test of
the runs above and below the middle of the alphabet, and the serial correlation
of neighbours.  For a candidate that passes, its probability as a random string
of its encoding is compared with that as ordinary writing: words and numbers of
some length, with the usual letters.  Writing seems x times likelier to be random
in at most one of x cases.  Short strings give weak evidence, so the
false-discovery rate is controlled among strings of like length and encoding,
over all documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fumewatch.session import stored

MARK, PLACEHOLDER = "\u0001", "[SECRET]"
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kind, pattern, and the least length of the match (for assignments: of the value).
KNOWN = (("assign", ASSIGN, 6), ("access", r"AKIA[A-Z0-9]+", 20), ("hex", r"[0-9a-f]{24,}+", 24))
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"

BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
ALPHABETS = {16: "0123456789abcdef", 32: "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 36: "0123456789abcdefghijklmnopqrstuvwxyz", 64: BASE64}
# Letters a to z in 1000 letters of European languages.
LETTERS = (85, 14, 31, 44, 140, 15, 18, 30, 72, 3, 8, 45, 27, 78, 58, 24, 6, 67, 71, 70, 45, 12, 12, 3, 9, 5)
# Ordinary writing consists of words in three styles, numbers and signs, of five characters on average.
PART, PART_KINDS, PART_LENGTH = "[A-Z]?[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+", 5, 5
# Standard deviations from randomness at which a test of the battery rejects it.
REJECT = 3.0
STEPS = 20  # steps of the evidence histogram per power of ten
MOST_EVIDENCE = 30.0
BLOCK_CHARS = 8192


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, combine) -> Column:
    """Running totals of an array, by doubling the distance that each step reaches back.

    A text can hold a great many matches, so nothing may be done for every pair of them.
    """
    def step(totals: Column, back: Column) -> Column:
        rest = F.size(totals) - back
        return F.concat(F.slice(totals, F.lit(1), back), F.zip_with(F.slice(totals, back + 1, rest), F.slice(totals, F.lit(1), rest), combine))

    distances = F.array(*(F.lit(1 << i) for i in range(31)))
    return _bound(values, lambda v: F.aggregate(F.filter(distances, lambda d: d < F.size(v)), v, step))


def _matches(text: Column, pattern: str) -> Column:
    """Matches as (start, end, match), in code points; ``text`` must not hold the mark."""
    none = F.array().cast("array<struct<start:bigint,end:bigint,match:string>>")

    def located(parts: Column) -> Column:
        ends = _running(F.transform(parts, lambda p: F.char_length(p).cast("bigint")), lambda a, b: a + b)
        spans = F.zip_with(parts, ends, lambda p, end: F.struct((end - F.char_length(p)).alias("start"), end.alias("end"), p.alias("match")))
        # Most texts have no match and stay in one part; otherwise every second part is one.
        return F.when(F.size(parts) > 1, F.filter(spans, lambda _, i: i % 2 == 1)).otherwise(none)

    return _bound(F.split(F.regexp_replace(text, pattern, f"{MARK}$0{MARK}"), MARK), located)


def _apart(found: Column, known: Column) -> Column:
    """The matches in ``found`` that no ``known`` span overlaps."""
    end = lambda s: F.struct(s["end"].alias("at"), F.lit(False).alias("known"), s["start"].alias("start"), s["end"].alias("end"), s["match"].alias("match"))
    start = lambda s: F.struct(s["start"].alias("at"), F.lit(True).alias("known"), s["start"].alias("start"), s["end"].alias("end"), F.lit(None).cast("string").alias("match"))

    def kept(edges: Column) -> Column:
        # How far the known spans reach that start before a match ends.
        reach = _running(F.transform(edges, lambda e: F.when(e["known"], e["end"]).otherwise(0)), lambda a, b: F.greatest(a, b))
        free = F.zip_with(edges, reach, lambda e, upto: F.when(~e["known"] & (upto <= e["start"]), e))
        return F.filter(free, lambda e: e.isNotNull())

    return _bound(F.array_sort(F.concat(F.transform(found, end), F.transform(known, start))), kept)


def _rarity(base: int) -> Column:
    """For each character of an alphabet, log10 of how much likelier it is there than in a word, number or sign."""
    usual = lambda c: LETTERS[ord(c.lower()) - ord("a")] / 1000 if c.isalpha() else 1 / 10 if c.isdigit() else 1 / 2
    return F.array(*(F.lit(-math.log10(base * usual(c))) for c in ALPHABETS[base]))


def _battery(token: Column) -> Column:
    """Evidence against ordinary writing, -log10 of a probability; 0 if the string is not random."""
    base = F.when(token.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16).when(token.rlike("^[A-Z2-7]+$"), 32)
    base = base.when(token.rlike("[0-9]") & token.rlike("^([0-9a-z]+|[0-9A-Z]+)$"), 36)
    # Base 64 of this length has letters of both cases; other strings have no known encoding and no evidence.
    base = base.when(token.rlike("[a-z]") & token.rlike("[A-Z]"), 64)
    plain = F.when(base.isin(16, 36), F.lower(token)).otherwise(F.translate(token, "-_", "+/"))
    by_base = lambda of: F.when(base == 16, of(16)).when(base == 32, of(32)).when(base == 36, of(36)).otherwise(of(64))
    alphabet, rarity = by_base(lambda b: F.lit(ALPHABETS[b])), by_base(_rarity)
    parts = F.regexp_count(token, F.lit(PART)).cast("double")
    n, k = F.char_length(token).cast("double"), base.cast("double")

    def tests(x: Column) -> Column:
        values, n, k = x["values"], x["n"], x["k"]
        total = lambda terms: F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)
        squares = total(F.transform(F.array_distinct(values), lambda v: F.pow(F.size(F.filter(values, lambda w: w == v)).cast("double"), 2.0)))
        chi = k / n * squares - n
        uniform = (chi - (k - 1)) / F.sqrt(2 * (k - 1))
        high = F.transform(values, lambda v: v >= k / 2)
        ones = F.size(F.filter(high, lambda h: h)).cast("double")
        changes = total(F.zip_with(F.slice(high, F.lit(1), F.size(high) - 1), F.slice(high, F.lit(2), F.size(high) - 1), lambda a, b: (a != b).cast("double")))
        expected = 2 * ones * (n - ones) / n
        runs = F.when(expected > 1, (changes - expected) / F.sqrt(expected * (expected - 1) / (n - 1))).otherwise(99.0)
        mean = total(values) / n
        spread = total(F.transform(values, lambda v: F.pow(v - mean, 2.0)))
        along = total(F.zip_with(F.slice(values, F.lit(1), F.size(values) - 1), F.slice(values, F.lit(2), F.size(values) - 1), lambda a, b: (a - mean) * (b - mean)))
        serial = F.when(spread > 0, (along / spread + 1 / n) * F.sqrt(n)).otherwise(99.0)
        begun, continued = math.log10(PART_LENGTH * PART_KINDS), math.log10(PART_LENGTH / (PART_LENGTH - 1))
        evidence = total(F.transform(values, lambda v: F.get(x["rarity"], v.cast("int")))) + x["parts"] * begun + (n - x["parts"]) * continued
        random = (F.abs(uniform) <= REJECT) & (F.abs(runs) <= REJECT) & (F.abs(serial) <= REJECT)
        return F.when(random, F.least(F.greatest(evidence, F.lit(0.0)), F.lit(MOST_EVIDENCE))).otherwise(0.0)

    letters = F.split(plain, "")
    values = F.transform(F.filter(letters, lambda c: c != ""), lambda c: (F.instr(alphabet, c) - 1).cast("double"))
    group = F.concat_ws("/", base, F.floor(F.log2(n)))
    return F.struct(group.alias("group"), F.floor(_bound(F.struct(values.alias("values"), n.alias("n"), k.alias("k"), rarity.alias("rarity"), parts.alias("parts")), tests) * STEPS).alias("step"))


def _known_spans(text: Column, order: int, kind: str, pattern: str, least: int) -> Column:
    value = (lambda m: F.regexp_extract(m["match"], ASSIGN, 2)) if kind == "assign" else (lambda m: m["match"])
    kept = F.filter(_matches(text, pattern), lambda m: F.char_length(value(m)) >= least)
    return F.transform(kept, lambda m: F.struct(m["start"].alias("start"), F.lit(order).alias("order"), m["end"].alias("end"), F.lit(kind).alias("kind")))


def measured(docs: DataFrame) -> DataFrame:
    """Adds ``known``, the spans of known forms, and ``candidates`` with their evidence."""
    text = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), MARK, "\u0002")
    rows = docs.withColumn("_clean", text)
    known = [_known_spans(F.col("_clean"), order, *form) for order, form in enumerate(KNOWN)]
    rows = rows.withColumn("known", F.array_sort(F.concat(*known))).withColumn("candidates", _matches(F.col("_clean"), CANDIDATE))
    tested = lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), _battery(m["match"]).alias("test"))
    return rows.withColumn("candidates", F.transform(_apart(F.col("candidates"), F.col("known")), tested)).drop("_clean")


def decided(rows: DataFrame, rate: float = 0.05) -> DataFrame:
    """Adds ``secrets``: known spans and the candidates that pass at this false-discovery rate.

    Within each group of like length and encoding, the weakest accepted
    evidence is the smallest for which the expected false discoveries stay
    below ``rate`` times the accepted ones.
    """
    counts = rows.select(F.explode("candidates.test").alias("test")).groupBy("test.group", "test.step").count()
    groups: dict[str, dict[int, int]] = {}
    for r in counts.collect():  # a few steps for each of a few dozen groups
        groups.setdefault(r["group"], {})[r["step"]] = r["count"]
    accepted = F.lit(False)
    random = lambda m: accepted
    limits = {}
    for group, steps in groups.items():
        total, above = sum(steps.values()), 0
        for step in sorted(steps, reverse=True):
            above += steps[step]
            if step > 0 and total * 10 ** (-step / STEPS) <= rate * above:
                limits[group] = step
    if limits:
        least = F.create_map(*(F.lit(x) for pair in limits.items() for x in pair))
        random = lambda m: F.coalesce(m["test"]["step"] >= F.try_element_at(least, m["test"]["group"]), F.lit(False))
    as_span = lambda m: F.struct(m["start"].alias("start"), F.lit(len(KNOWN)).alias("order"), m["end"].alias("end"), F.lit("random").alias("kind"))
    return rows.withColumn("secrets", F.array_sort(F.concat("known", F.transform(F.filter("candidates", random), as_span))))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` with ``known`` and all ``secrets`` of every whole text.

    Spans are (start, order, end, kind) in code points, end exclusive, sorted
    by start and then by kind as listed in ``KNOWN``, with ``random`` last.  A
    null text has none; repeated rows and null ids stay.
    """
    return decided(measured(docs.select("doc_id", "text")).drop("text").checkpoint())


def redact_secrets(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs``, with each secret in ``text`` replaced by a placeholder.

    The texts are searched once and kept with what was found, as the
    false-discovery control needs the findings of all of them first.
    """
    found = measured(docs.select(F.struct(*docs.columns).alias("row"), F.col("text").alias("text"))).drop("text")
    rows = decided(stored(found))
    text = F.col("row")["text"].cast("string")
    length = F.char_length(text).cast("bigint")
    # Spark counts a place in a text from its beginning, so long texts are cut into blocks once.
    whole = F.transform(F.sequence(F.lit(0).cast("bigint"), length, F.lit(BLOCK_CHARS).cast("bigint")), lambda at: F.substring(text, (at + 1).cast("int"), F.lit(BLOCK_CHARS)))

    def clean(found: Column) -> Column:
        blocks, reach = found["blocks"], found["reach"]

        def between(a: Column, b: Column) -> Column:
            first, last = F.floor(a / BLOCK_CHARS), F.floor(b / BLOCK_CHARS)
            part = F.array_join(F.slice(blocks, (first + 1).cast("int"), (last - first + 1).cast("int")), "")
            return F.substring(part, (a - first * BLOCK_CHARS + 1).cast("int"), (b - a).cast("int"))

        blanked = lambda span, done: F.when(span["start"] >= done, F.concat(between(done, span["start"]), F.lit(PLACEHOLDER))).otherwise("")
        before = F.concat(F.array(F.lit(0).cast("bigint")), F.slice(reach, F.lit(1), F.size(reach) - 1))
        return F.concat(F.array_join(F.zip_with("secrets", before, blanked), ""), between(F.element_at(reach, -1), length))

    reach = _running(F.transform("secrets", lambda s: s["end"]), lambda a, b: F.greatest(a, b))
    redacted = F.when(F.size("secrets") > 0, _bound(F.struct(whole.alias("blocks"), reach.alias("reach")), clean)).otherwise(text)
    return rows.select(*(redacted.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
