"""Sinks and size-checked broadcasts.

Alerts are written to complete, machine-readable outputs rather than
printed: ``show`` and the console sink cap the rows they display.

* :func:`write_alert_text` - one alert per line in text files.
* :func:`write_per_key` - each station's alerts in its own folder
  (``station=<name>``), one write for all stations.
* :func:`sized_broadcast` - broadcast a small side only after checking its
  size, otherwise leave the join to the planner (sort-merge, skew handling).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a side may have to be broadcast (a registry row is a few hundred bytes).
BROADCAST_MAX_ROWS = 200_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def write_alert_text(alerts: DataFrame, path: str, column: str = "alert", mode: str = "overwrite") -> None:
    """Alert text, one per line."""
    alerts.select(column).write.mode(mode).text(path)


def write_per_key(alerts: DataFrame, path: str, key: str = "station", mode: str = "overwrite", fmt: str = "parquet") -> None:
    """Each key's rows in its own output folder, written in one job.

    Rows are dealt to tasks by key and measured size: small keys share a task, and
    a hot one is split over several.  So the number of files follows the data.
    """
    alerts.hint("rebalance", key).write.mode(mode).partitionBy(key).format(fmt).save(path)
