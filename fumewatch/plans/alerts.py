"""Alert text templates and the presets of the six sensor jobs.

Each preset names a layout, a malformed-line policy, a pattern and an alert
format.  The quirks of the original jobs are kept on purpose where they
change which alerts are raised:

* the event-time job removes the literal text ``//s`` (not white space);
* placeholder readings of bad lines carry ``co = 0`` and so pass the
  ``< 120`` and ``< 200`` thresholds: the watched-directory jobs raise
  alerts for bad lines (``sentinel`` marks them);
* parse order decides between failing and defaulting on a short line;
* two stations reading one directory both alert on its lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from fumewatch.functions.text import double_text, fixed6
from fumewatch.operators.layouts import CO_T_INT, CO_T_LONG, SECOND_FIELD_INT, T_CO_DECIMAL, T_CO_INT, Layout
from fumewatch.operators.patterns import Pattern, above, below, valid_station


def low_co_text(co: Column, station: Column) -> Column:
    """``Low CO Alert: 54.000000, Station Name: Aarhus1``."""
    return F.concat(F.lit("Low CO Alert: "), fixed6(co), F.lit(", Station Name: "), station)


def station_alert_text(co: Column, station: Column) -> Column:
    """``Station alert - CO: 54, Name: Arhus1``."""
    return F.concat(F.lit("Station alert - CO: "), co.cast("string"), F.lit(", Name: "), station)


def pollution_alert_text(station: Column, co: Column) -> Column:
    """``Pollution Alert: Arhus1, carbon: 54``."""
    return F.concat(F.lit("Pollution Alert: "), station, F.lit(", carbon: "), co.cast("string"))


def structured_alert_text(alert_id: Column) -> Column:
    """``Alert{id=54}``: the alert record rendered as text."""
    return F.concat(F.lit("Alert{id="), alert_id.cast("string"), F.lit("}"))


def low_pollution_text(co: Column) -> Column:
    """``Low pollution alert: 54.0``."""
    return F.concat(F.lit("Low pollution alert: "), double_text(co))


def reading_text(station: Column, co: Column) -> Column:
    """``station name: station1, carbon monoxide: 54.0``."""
    return F.concat(F.lit("station name: "), station, F.lit(", carbon monoxide: "), double_text(co))


def error_report_text(station: Column, line_no: Column) -> Column:
    """``<station> - Error with line number: <n>``."""
    return F.concat(station, F.lit(" - Error with line number: "), line_no.cast("string"))


@dataclass(frozen=True)
class JobPreset:
    """Layout, threshold pattern and placeholder of one sensor job."""

    name: str
    layout: Layout
    pattern: Pattern
    sentinel: dict | None = None
    removes: str | None = None


def reading_monitor_preset() -> JobPreset:
    """Every reading rendered; bad lines become ``('', 0.0, 0)``."""
    return JobPreset("reading_monitor", CO_T_LONG, Pattern("all", F.lit(True)),
                     sentinel={"station": "", "co": 0.0, "t": 0})


def low_co_event_time_preset() -> JobPreset:
    """``co < 55`` per station in event time; bad lines dropped."""
    return JobPreset("low_co_event_time", CO_T_LONG, Pattern("first", below(55)), removes="//s")


def high_co_per_station_preset() -> JobPreset:
    """``co > 50`` on a real station, per station, in processing time."""
    return JobPreset("high_co_per_station", CO_T_INT,
                     Pattern("start", above(50) & valid_station()),
                     sentinel={"station": "", "co": 0})


def batch_pollution_preset() -> JobPreset:
    """``co < 100`` per station over a bounded read; bad numbers dropped."""
    return JobPreset("batch_pollution_alerts", SECOND_FIELD_INT, Pattern("one", below(100)))


def directory_alerts_preset() -> JobPreset:
    """``co < 120`` per station over watched directories; placeholders alert."""
    return JobPreset("directory_alerts", T_CO_INT, Pattern("start", below(120)),
                     sentinel={"station": "", "co": 0, "t": 0})


def global_low_pollution_preset() -> JobPreset:
    """``co < 200`` over one watched tree, unkeyed; placeholders alert."""
    return JobPreset("global_low_pollution", T_CO_DECIMAL, Pattern("uno", below(200)),
                     sentinel={"co": 0.0, "t": 0})
