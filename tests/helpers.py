"""Comparison helpers: Spark results against DuckDB SQL or brute force."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = ("co_lines", "interval_lines", "decimal_lines", "live_lines", "landed_files", "station_feeds", "events")


def normalise(value):
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, float):
        return float(f"{value:.12g}")  # means may be summed in another order
    return value


def rows_of(df: DataFrame, columns: list[str]) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in df.select(*columns).collect()), key=repr)


def duckdb_rows(sql: str, tables_dir: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(f"SELECT {', '.join(columns)} FROM ({sql})")
    out = sorted((tuple(normalise(v) for v in r) for r in rel.fetchall()), key=repr)
    con.close()
    return out
