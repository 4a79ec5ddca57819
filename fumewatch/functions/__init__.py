"""Column expressions used by every operator: fields, numbers and text."""

from fumewatch.functions.fields import field, field_count, split_fields
from fumewatch.functions.numbers import (
    is_decimal_token,
    is_integer_token,
    parse_decimal,
    parse_integer,
    parses,
)
from fumewatch.functions.text import double_text, fixed6

__all__ = [
    "double_text",
    "field",
    "field_count",
    "fixed6",
    "is_decimal_token",
    "is_integer_token",
    "parse_decimal",
    "parse_integer",
    "parses",
    "split_fields",
]
