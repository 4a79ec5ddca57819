"""Line layouts and the parse into canonical readings.

A layout lists the fields a job reads, **in the order the job parses them**,
because the first field that fails decides what kind of error the line has:
a missing field is a ``short_line``, a field that is not a number of the
field's kind is a ``bad_number``.  Extra fields are ignored.

Canonical reading columns added by :func:`parse_readings`:

``co``     the CO value (``int`` or ``double`` by layout), null on error
``t``      the time field as ``bigint``, null on error or when not read
``error``  null on a good line, else ``short_line`` or ``bad_number``
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fumewatch.functions.fields import field, split_fields
from fumewatch.functions.numbers import parses

SHORT_LINE = "short_line"
BAD_NUMBER = "bad_number"


@dataclass(frozen=True)
class FieldSpec:
    """Field ``index`` read as ``kind`` (``int``, ``long``, ``double``) into ``name``."""

    index: int
    name: str
    kind: str


@dataclass(frozen=True)
class Layout:
    """Positional layout of a delimited sensor line."""

    name: str
    fields: tuple[FieldSpec, ...]
    co_type: str
    delimiter: str = ","

    def reads(self, name: str) -> bool:
        return any(f.name == name for f in self.fields)


# '<co>,<t>': t read first, then co, both 64-bit; co held as a double.
CO_T_LONG = Layout("co_t_long", (FieldSpec(1, "t", "long"), FieldSpec(0, "co", "long")), "double")
# '<co>,<t>': co read first as a 32-bit integer, then t as 64-bit.
CO_T_INT = Layout("co_t_int", (FieldSpec(0, "co", "int"), FieldSpec(1, "t", "long")), "int")
# '<t>,<co>': co read first, then t, both 64-bit; co held as a double.
T_CO_LONG = Layout("t_co_long", (FieldSpec(1, "co", "long"), FieldSpec(0, "t", "long")), "double")
# '<ignored>,<co>': only field 1 is read, as a 32-bit integer.
SECOND_FIELD_INT = Layout("second_field_int", (FieldSpec(1, "co", "int"),), "int")
# '<t>,<co>': co read first as a 32-bit integer, then t as 64-bit.
T_CO_INT = Layout("t_co_int", (FieldSpec(1, "co", "int"), FieldSpec(0, "t", "long")), "int")
# '<t>,<co>': co read first as a decimal, then t as 64-bit.
T_CO_DECIMAL = Layout("t_co_decimal", (FieldSpec(1, "co", "double"), FieldSpec(0, "t", "long")), "double")

LAYOUTS = {layout.name: layout for layout in (CO_T_LONG, CO_T_INT, T_CO_LONG, SECOND_FIELD_INT, T_CO_INT, T_CO_DECIMAL)}


def clean_lines(df: DataFrame, text: str = "//s", line_col: str = "line", out_col: str | None = None) -> DataFrame:
    """Remove every occurrence of a literal text from each line, scanning
    left to right without overlap.  The event-time job removes ``//s``."""
    return df.withColumn(out_col or line_col, F.replace(F.col(line_col), F.lit(text), F.lit("")))


def clean_pattern(df: DataFrame, pattern: str = r"\s", line_col: str = "line") -> DataFrame:
    """Remove every match of a regular expression from each line."""
    return df.withColumn(line_col, F.regexp_replace(F.col(line_col), pattern, ""))


def parse_readings(df: DataFrame, layout: Layout, line_col: str = "line") -> DataFrame:
    """Add ``co``, ``t`` and ``error`` parsed from ``line_col`` by ``layout``."""
    staged = df.withColumn("_fields", split_fields(F.col(line_col), layout.delimiter))
    for spec in layout.fields:
        token = field(F.col("_fields"), spec.index)
        staged = staged.withColumn(f"_tok_{spec.name}", token).withColumn(
            f"_val_{spec.name}", parses(spec.kind, F.col(f"_tok_{spec.name}"))
        )
    error: Column | None = None
    for spec in reversed(layout.fields):
        step = (
            F.when(F.col(f"_tok_{spec.name}").isNull(), F.lit(SHORT_LINE))
            .when(F.col(f"_val_{spec.name}").isNull(), F.lit(BAD_NUMBER))
        )
        error = step.otherwise(F.lit(None).cast("string")) if error is None else step.otherwise(error)
    good = error.isNull()
    co = F.when(good, F.col("_val_co").cast(layout.co_type)) if layout.reads("co") else F.lit(None)
    t = F.when(good, F.col("_val_t")) if layout.reads("t") else F.lit(None)
    kept = [c for c in df.columns if c not in ("co", "t", "error")]
    result = F.struct(error.alias("error"), co.cast(layout.co_type).alias("co"), t.cast("bigint").alias("t"))
    # One-row generator: later filters on co, t or error cannot be pushed
    # below it, so the parse is evaluated once per line, not once per filter.
    return staged.select(*kept, F.inline(F.array(result)))


def drop_malformed(df: DataFrame) -> DataFrame:
    """Skip lines that do not parse."""
    return df.where(F.col("error").isNull())


def rejects(df: DataFrame) -> DataFrame:
    """Only the lines that do not parse."""
    return df.where(F.col("error").isNotNull())


def default_malformed(df: DataFrame, sentinel: dict[str, object]) -> DataFrame:
    """Replace the whole reading of a bad line by a placeholder reading.

    Every column named in ``sentinel`` takes its placeholder value on a bad
    line, so no half-parsed row survives.  A ``sentinel`` flag column marks
    the placeholders.
    """
    bad = F.col("error").isNotNull()
    out = df
    for name, value in sentinel.items():
        dtype = df.schema[name].dataType
        out = out.withColumn(name, F.when(bad, F.lit(value).cast(dtype)).otherwise(F.col(name)))
    return out.withColumn("sentinel", bad)


def fail_on_short_line(
    df: DataFrame,
    id_cols: tuple[str, ...] = ("source", "line_no"),
) -> DataFrame:
    """Fail the job on a line that misses a field the layout needs; the
    error names the line by ``id_cols``.

    The parsed columns leave the check through a one-row generator.  Filters
    on them cannot move below it, so every line that is read is checked in the
    same pass, whatever later steps reject.
    """
    parts = [F.lit("line with too few fields:")]
    for name in id_cols:
        parts += [F.lit(f" {name}="), F.coalesce(F.col(name).cast("string"), F.lit("null"))]
    parsed = F.struct("error", "co", "t")
    checked = F.when(F.col("error") == SHORT_LINE, F.raise_error(F.concat(*parts))).otherwise(parsed)
    return df.select(*(c for c in df.columns if c not in ("error", "co", "t")), F.inline(F.array(checked)))
