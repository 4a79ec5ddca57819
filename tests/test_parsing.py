"""Golden lines through every layout and policy, and number rendering."""

from __future__ import annotations

import math
import random
import struct
import time

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fumewatch.functions import double_text, fixed6, parse_decimal, parse_integer, split_fields
from fumewatch.operators import (
    CO_T_INT,
    CO_T_LONG,
    SECOND_FIELD_INT,
    T_CO_DECIMAL,
    T_CO_INT,
    clean_lines,
    fail_on_short_line,
    parse_readings,
)

# Expected outcome per layout: a value, "bad" (bad_number) or "short" (short_line).
# Columns: co_t_long (<co>,<t> both 64-bit), co_t_int, second_field_int,
# t_co_int, t_co_decimal.
GOLDEN = [
    ("40,60", 40.0, 40, 60, 60, 60.0),
    ("40,60,9", 40.0, 40, 60, 60, 60.0),
    ("+40,-60", 40.0, 40, -60, -60, -60.0),
    ("co,time", "bad", "bad", "bad", "bad", "bad"),
    ('"40","60"', "bad", "bad", "bad", "bad", "bad"),
    ("7,x", "bad", "bad", "bad", "bad", "bad"),
    ("x,7", "bad", "bad", 7, "bad", "bad"),
    (",7", "bad", "bad", 7, "bad", "bad"),
    ("40, 60", "bad", "bad", "bad", "bad", 60.0),
    ("40,60.5", "bad", "bad", "bad", "bad", 60.5),
    ("40,NaN", "bad", "bad", "bad", "bad", "NaN"),
    ("40,3000000000", 40.0, 40, "bad", "bad", 3.0e9),
    ("3000000000,60", 3.0e9, "bad", 60, 60, 60.0),
    ("4//s0,60", "bad", "bad", 60, "bad", "bad"),
    ("abc", "short", "bad", "short", "short", "short"),
    ("", "short", "bad", "short", "short", "short"),
    ("42", "short", "short", "short", "short", "short"),
    ("42,", "short", "short", "short", "short", "short"),
    (",", "short", "short", "short", "short", "short"),
    ("１２,٣٤", 12.0, 12, 34, 34, "bad"),
    ("﻿12,60", "bad", "bad", 60, "bad", "bad"),
    ("007,+0060", 7.0, 7, 60, 60, 60.0),
]

# The decimal layout reads '<t>,<co>' with t an integer: a separate table.
DECIMAL_GOLDEN = [
    ("60,40", 40.0),
    ("60, 40.5 ", 40.5),
    ("60,NaN", "NaN"),
    ("60,-Infinity", -math.inf),
    ("60,1e400", math.inf),
    ("60,0x1p3", 8.0),
    ("60,2.5f", 2.5),
    ("60,.5", 0.5),
    ("60,nan", "bad"),
    ("60,inf", "bad"),
    ("60,12 ppm", "bad"),
    ("x,40", "bad"),
    ("60", "short"),
    ("", "short"),
    ("60,40,ok", 40.0),
]

LAYOUT_ORDER = [CO_T_LONG, CO_T_INT, SECOND_FIELD_INT, T_CO_INT, T_CO_DECIMAL]


def _outcome(row):
    if row.error == "short_line":
        return "short"
    if row.error == "bad_number":
        return "bad"
    return row.co


@pytest.mark.parametrize("position", range(5))
def test_golden_lines(spark, position):
    layout = LAYOUT_ORDER[position]
    lines = [(i, g[0]) for i, g in enumerate(GOLDEN)]
    df = spark.createDataFrame(lines, "i int, line string")
    got = {r.i: _outcome(r) for r in parse_readings(df, layout).collect()}
    for i, g in enumerate(GOLDEN):
        expected = g[position + 1]
        if expected == "NaN":
            assert math.isnan(got[i]), (layout.name, g[0])
        else:
            assert got[i] == expected, (layout.name, g[0], got[i])


def test_decimal_layout(spark):
    df = spark.createDataFrame(list(enumerate(g[0] for g in DECIMAL_GOLDEN)), "i int, line string")
    got = {r.i: r for r in parse_readings(df, T_CO_DECIMAL).collect()}
    for i, (line, expected) in enumerate(DECIMAL_GOLDEN):
        outcome = _outcome(got[i])
        if expected == "NaN":
            assert math.isnan(outcome), line
        else:
            assert outcome == expected, (line, outcome)


def test_event_time_layout_removes_literal_marker(spark):
    df = spark.createDataFrame([("4//s0,60",), ("4//S0,60",), ("4\\s0,60",)], "line string")
    out = parse_readings(clean_lines(df, "//s"), CO_T_LONG).collect()
    assert [r.co for r in out] == [40.0, None, None]


def test_error_nulls_every_parsed_column(spark):
    df = spark.createDataFrame([("40,x",)], "line string")
    row = parse_readings(df, T_CO_INT).first()
    assert (row.co, row.t, row.error) == (None, None, "bad_number")


def test_split_fields_jvm_rules(spark):
    cases = {"": [""], ",": [], ",,,": [], "a,,b,,": ["a", "", "b"], ",7": ["", "7"], " ,": [" "]}
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r.line: r.f for r in df.select("line", split_fields(F.col("line")).alias("f")).collect()}
    assert got == cases


def test_integer_ranges(spark):
    df = spark.createDataFrame([("2147483647",), ("2147483648",), ("-2147483648",), ("9223372036854775808",)], "s string")
    rows = df.select(parse_integer("s", 32).alias("i"), parse_integer("s", 64).alias("l")).collect()
    assert [(r.i, r.l) for r in rows] == [
        (2147483647, 2147483647), (None, 2147483648), (-2147483648, -2147483648), (None, None)]


def test_decimal_token_rejects_lowercase_specials(spark):
    df = spark.createDataFrame([("NaN",), ("nan",), ("Infinity",), ("infinity",), ("+NaN",), ("Infinityf",)], "s string")
    got = [r.d for r in df.select(parse_decimal("s").alias("d")).collect()]
    assert math.isnan(got[0]) and got[1] is None and got[2] == math.inf and got[3] is None
    assert math.isnan(got[4]) and got[5] is None


def _java_double_text(x: float) -> str:
    """Shortest round-trip digits laid out as the JVM's Double.toString."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    digits = repr(abs(x))
    # Recover shortest digits and the decimal exponent from repr.
    if "e" in digits:
        m, e = digits.split("e")
        e = int(e)
    else:
        m, e = digits, 0
    ip, _, fp = m.partition(".")
    all_digits = (ip + fp).lstrip("0")
    lead = len(ip + fp) - len((ip + fp).lstrip("0"))
    exp10 = len(ip) - 1 - lead + e
    ds = all_digits.rstrip("0") or "0"
    if 1e-3 <= abs(x) < 1e7:
        if exp10 >= 0:
            return sign + ds.ljust(exp10 + 1, "0")[: exp10 + 1] + "." + (ds[exp10 + 1:] or "0")
        return sign + "0." + "0" * (-exp10 - 1) + ds
    return sign + ds[0] + "." + (ds[1:] or "0") + "E" + str(exp10)


def test_double_text_matches_shortest_digits(spark):
    rnd = random.Random(7)
    values = [54.0, 3.0e9, 1.0e-4, 0.001, 1.0e7, 9999999.0, -0.0, 2.82879384806159e17, 0.1 + 0.2,
              math.nan, math.inf, -math.inf, 123456789012.0]
    values += [round(rnd.uniform(0, 600), rnd.randint(0, 4)) for _ in range(2000)]
    values += [struct.unpack("d", struct.pack("Q", rnd.getrandbits(64)))[0] for _ in range(2000)]
    df = spark.createDataFrame(list(enumerate(values)), "i int, d double")
    got = {r.i: r.t for r in df.select("i", double_text("d").alias("t")).collect()}
    realistic = range(0, 2013)
    assert all(got[i] == _java_double_text(values[i]) for i in realistic)
    # Random bit patterns: allow the rare tie between two shortest spellings.
    mismatches = [i for i in range(2013, len(values)) if got[i] != _java_double_text(values[i])]
    assert len(mismatches) <= 2


def test_fixed6_rounds_half_up(spark):
    df = spark.createDataFrame([(54.0,), (0.0000005,), (2.5e-7,), (3.0e9,)], "d double")
    assert [r.f for r in df.select(fixed6("d").alias("f")).collect()] == [
        "54.000000", "0.000001", "0.000000", "3000000000.000000"]


def test_fail_on_short_line_stops_the_job(spark):
    # Made-up lines for the test: one is a lone number.
    df = spark.createDataFrame([("a.csv", 1, "40,60"), ("a.csv", 2, "42")], "source string, line_no long, line string")
    checked = fail_on_short_line(parse_readings(df, T_CO_INT))
    with pytest.raises(PySparkException) as err:
        checked.where(F.col("co") < 0).collect()
    assert "a.csv" in str(err.value) and "line_no=2" in str(err.value)


def test_line_terminators_inside_tokens_are_bad(spark):
    # Made-up lines carrying a stray carriage return or line separator.
    df = spark.createDataFrame([("40,60\r",), ("40\r,60",), ("60,1.5 ",), ("42,\r",)], "line string")
    ints = [r.error for r in parse_readings(df, CO_T_INT).collect()]
    assert ints == ["bad_number", "bad_number", "bad_number", "bad_number"]
    decimal = [r.error for r in parse_readings(df, T_CO_DECIMAL).collect()]
    assert decimal == [None, "bad_number", "bad_number", "bad_number"]


def test_long_tokens_parse_in_linear_time(spark):
    # Made-up lines that once took time with the square of their length.
    lines = ["9" * 20_000 + "x,1", "1,2" + "," * 20_000 + "x", "1," + " " * 20_000 + "x"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    started = time.monotonic()
    assert [r.error for r in parse_readings(df, T_CO_DECIMAL).collect()].count(None) <= 1
    assert time.monotonic() - started < 5
