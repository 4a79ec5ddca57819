"""Path expressions shared by the file-based sources.

A feed directory is the text of a file path before its last ``/``; a file is
hidden when its name starts with ``_`` or ``.`` (the convention for files
still being written and for metadata, which file readers skip).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parent_dir(path: Column | str) -> Column:
    """Everything before the last ``/``."""
    return F.regexp_extract(_as_col(path), r"(?s)^(.*)/[^/]*\z", 1)


def file_name(path: Column | str) -> Column:
    """Everything after the last ``/``."""
    return F.substring_index(_as_col(path), "/", -1)


def is_hidden_name(name: Column) -> Column:
    return name.startswith("_") | name.startswith(".")


def is_visible_file(path: Column | str) -> Column:
    """The file name does not start with ``_`` or ``.``."""
    return ~is_hidden_name(file_name(path))


def has_hidden_segment(path: Column | str, below: str) -> Column:
    """Some folder or file name after the ``below`` prefix is hidden."""
    rest = F.substr(_as_col(path), F.lit(len(below) + 1), F.lit(1 << 30))
    return F.concat(F.lit("/"), rest).rlike(r"/[_.]")


def strip_one_trailing_slash(path: Column | str) -> Column:
    return F.regexp_replace(_as_col(path), r"/\z", "")
