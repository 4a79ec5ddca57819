"""The sensor alert jobs and their side outputs, over line DataFrames.

Inputs are DataFrames of landed lines (``source, modified_at, line_no,
line``) and the station registry (``station, feed_dir``), so the same jobs
run over stored line tables, over text files read with
:mod:`fumewatch.streaming.watch`, or inside a streaming micro-batch.

Plans are one scan of the lines, a file-keyed join to the (small) table of
station files, projections and filters; only the event-time gate and the
per-station reports shuffle, and those shuffle by file or aggregate first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fumewatch.operators.event_time import feed_watermarks, gate_station_files
from fumewatch.operators.feeds import arrival_order, connect_feeds, line_counts
from fumewatch.operators.layouts import (
    CO_T_LONG,
    SHORT_LINE,
    T_CO_INT,
    Layout,
    clean_lines,
    default_malformed,
    drop_malformed,
    fail_on_short_line,
    parse_readings,
    rejects,
)
from fumewatch.operators.patterns import as_match_record, match, process_matches, select_matches
from fumewatch.plans.alerts import (
    JobPreset,
    batch_pollution_preset,
    directory_alerts_preset,
    error_report_text,
    global_low_pollution_preset,
    high_co_per_station_preset,
    low_co_event_time_preset,
    low_co_text,
    low_pollution_text,
    pollution_alert_text,
    reading_monitor_preset,
    reading_text,
    station_alert_text,
    structured_alert_text,
)
from fumewatch.session import stored
from fumewatch.sources.paths import has_hidden_segment
from fumewatch.sources.registry import (
    feed_registry,
    file_versions,
    latest_versions,
    station_files,
    station_lines,
    version_chain,
)
from fumewatch.sources.sinks import sized_broadcast
from fumewatch.sources.tables import floor_div

# ---------------------------------------------------------------------------
# Parsing every row of a line table (no registry, every version)


def parse_all(lines: DataFrame, layout: Layout, removes: str | None = None) -> DataFrame:
    """Every row of a line table parsed by ``layout``; ``removes`` is a
    literal text deleted from the line first."""
    df = clean_lines(lines, removes) if removes else lines
    parsed = parse_readings(df, layout)
    cols = ["source", "modified_at", "line_no"]
    cols += ["co", "t"] if layout.reads("t") else ["co"]
    return parsed.select(*cols, "error")


# ---------------------------------------------------------------------------
# Station feeds


def _station_parsed(lines: DataFrame, registry: DataFrame, preset: JobPreset, latest_only: bool,
                    station_col: str = "station") -> DataFrame:
    tagged = station_lines(lines, registry, latest_only, station_col)
    if preset.removes:
        tagged = clean_lines(tagged, preset.removes)
    return parse_readings(tagged, preset.layout)


def tag_station_lines(lines: DataFrame, registry: DataFrame, latest_only: bool = True) -> DataFrame:
    """Lines each station reads, with the text unchanged."""
    cols = ["station", "source", "modified_at", "line_no", "line"] if not latest_only else \
        ["station", "source", "line_no", "line"]
    return station_lines(lines, registry, latest_only).select(*cols)


# -- event-time low-CO job (two feeds merged, keyed by station) -------------


def event_time_readings(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Parsed lines of the event-time job: latest version of each file,
    ``//s`` removed, ``<co>,<t>`` as 64-bit integers, co held as a double."""
    return _station_parsed(lines, registry, low_co_event_time_preset(), latest_only=True)


def good_readings(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Canonical readings of the event-time job; bad lines dropped."""
    return drop_malformed(event_time_readings(lines, registry)).select("station", "source", "line_no", "co", "t")


def gated_readings(lines: DataFrame, registry: DataFrame, latest_only: bool = True, seen: DataFrame | None = None) -> DataFrame:
    """Good readings with ``prior_max_t`` and ``late`` from the event-time
    gate (station arrival order ``modified_at, source, line_no``), and
    ``earlier_max_t``, which leaves out a reading's own file.  ``seen`` holds
    the largest time of each station in files read before these.

    Lines are parsed and filtered before any shuffle; station resolution and
    the cross-file scan run on the file table; the readings are shuffled
    once, by file, to meet it.
    """
    preset = low_co_event_time_preset()
    parsed = parse_readings(clean_lines(lines, preset.removes), preset.layout)
    good = drop_malformed(parsed).select("source", "modified_at", "line_no", "co", "t")
    versions = file_versions(lines)
    files = station_files(latest_versions(versions) if latest_only else versions, feed_registry(registry))
    gated = gate_station_files(good, files, seen=seen)
    return gated.select("station", "source", "modified_at", "line_no", "co", "t", "earlier_max_t", "prior_max_t", "late")


def low_co_event_time(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Low-CO alerts (``co < 55``) on readings the event-time gate keeps."""
    preset = low_co_event_time_preset()
    kept = gated_readings(lines, registry).where(~F.col("late"))
    alerts = match(kept, preset.pattern)
    return alerts.select("station", "source", "line_no", "co", "t",
                         low_co_text(F.col("co"), F.col("station")).alias("alert"))


def low_co_all_arrivals(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Low-CO alerts on every good reading: no event-time gate."""
    preset = low_co_event_time_preset()
    alerts = match(good_readings(lines, registry), preset.pattern)
    return alerts.withColumn("alert", low_co_text(F.col("co"), F.col("station")))


def low_co_matches(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Each event-time match as ``{"first": [(station, co, t)]}``."""
    preset = low_co_event_time_preset()
    kept = match(gated_readings(lines, registry).where(~F.col("late")), preset.pattern)
    return as_match_record(kept, preset.pattern, ["station", "co", "t"]).select("station", "source", "line_no", "match")


def late_readings(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Side output of the gate: good readings dropped as late."""
    return gated_readings(lines, registry).where(F.col("late")).select(
        "station", "source", "line_no", "co", "t", "prior_max_t")


def malformed_report(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Rejected lines of the event-time job with the job's error message."""
    bad = rejects(event_time_readings(lines, registry))
    return bad.select("station", "source", "line_no", "error",
                      error_report_text(F.col("station"), F.col("line_no")).alias("report"))


def station_line_counts(lines: DataFrame, registry: DataFrame, root: str | None = None) -> DataFrame:
    """Lines read per registered station, good and malformed by kind.

    Every station registered to a feed directory (under ``root`` when given)
    has a row, with zeros when it read nothing.
    """
    counts = line_counts(event_time_readings(lines, registry))
    stations = registry.where(F.col("station").isNotNull() & F.col("feed_dir").isNotNull())
    if root:
        stations = stations.where(F.col("feed_dir").startswith(root))
    stations = stations.select("station").distinct()
    out = stations.join(counts, "station", "left")
    zeros = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("lines", "good", "short_line", "bad_number")}
    return out.select("station", *[zeros[c].alias(c) for c in ("lines", "good", "short_line", "bad_number")])


def station_feed_health(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Per station: lines read, good, malformed, late and low-CO alerts.

    Malformed lines pass the event-time gate without a time, so that one pass
    counts everything."""
    preset = low_co_event_time_preset()
    good = F.col("error").isNull()
    parsed = parse_readings(clean_lines(lines, preset.removes), preset.layout)
    timed = parsed.select("source", "modified_at", "line_no", "error", "co", F.when(good, F.col("t")).alias("t"))
    gated = gate_station_files(timed, station_files(latest_versions(file_versions(lines)), feed_registry(registry)))
    return gated.groupBy("station").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(good).alias("good"),
        F.count_if(~good).alias("malformed"),
        F.count_if("late").alias("late"),
        F.count_if(good & ~F.col("late") & preset.pattern.condition).alias("alerts"),
    )


def station_watermarks(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Final event-time watermark per station and of the merged feeds."""
    good = drop_malformed(event_time_readings(lines, registry))
    return feed_watermarks(good).select("station", "max_t", "watermark", "merged_watermark")


def late_file_arrivals(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Station files that landed after a file holding later readings.

    A file's ``first_t`` is its smallest good ``t``; files of a station are
    ordered by ``modified_at, source``; a file is reported when its
    ``first_t`` is below the largest ``first_t`` of the files before it.
    """
    from fumewatch.operators.ordered import exclusive_running_max

    good = drop_malformed(event_time_readings(lines, registry))
    files = good.groupBy("station", "source", "modified_at").agg(F.min("t").alias("first_t"))
    scanned = exclusive_running_max(files, ["station"], ["modified_at", "source"], "first_t", "prior_first_t")
    return scanned.where(F.col("first_t") < F.col("prior_first_t")).select(
        "station", "source", "modified_at", "first_t", "prior_first_t")


# -- per-station high-CO job (processing time, fails on truncated lines) ----


def high_co_per_station(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """High-CO alerts (``co > 50``) on real stations.  A line with no field
    0, or a good field 0 and no field 1, fails the job; bad numbers become
    the placeholder reading, which never alerts."""
    preset = high_co_per_station_preset()
    parsed = _station_parsed(lines, registry, preset, latest_only=True)
    parsed = fail_on_short_line(parsed)
    readings = default_malformed(parsed, preset.sentinel)
    alerts = match(readings, preset.pattern)
    return select_matches(alerts, ["station", "source", "line_no", "co",
                                   station_alert_text(F.col("co"), F.col("station")).alias("alert")])


# -- bounded pollution-alert job (drop bad numbers, fail on short lines) ----


def _bounded_pollution_parsed(lines: DataFrame, registry: DataFrame) -> DataFrame:
    return _station_parsed(lines, registry, batch_pollution_preset(), latest_only=True)


def batch_pollution_alerts(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Pollution alerts (``co < 100``) from the latest version of each file;
    bad numbers dropped, a line with fewer than two fields fails the job."""
    preset = batch_pollution_preset()
    parsed = _bounded_pollution_parsed(lines, registry)
    parsed = fail_on_short_line(parsed)
    alerts = match(drop_malformed(parsed), preset.pattern)
    text = pollution_alert_text(F.col("station"), F.col("co"))
    return process_matches(alerts, F.array(text), keep=["station", "source", "line_no", "co"], out_col="alert")


def interval_rejects(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Lines the bounded job drops because field 1 is not an integer."""
    parsed = _bounded_pollution_parsed(lines, registry)
    return parsed.where(F.col("error") == "bad_number").select("station", "source", "line_no", "line")


# -- watched-directory job (structured alerts, placeholders alert) ----------


def directory_readings(lines: DataFrame, registry: DataFrame, fail: bool = True) -> DataFrame:
    """Readings of the watched station directories: every file version, a
    bad number gives the placeholder ``('', 0, 0)``, a short line fails."""
    preset = directory_alerts_preset()
    parsed = _station_parsed(lines, registry, preset, latest_only=False, station_col="feed_station")
    if fail:
        parsed = fail_on_short_line(parsed)
    parsed = parsed.withColumn("station", F.col("feed_station"))
    return default_malformed(parsed, preset.sentinel)


def directory_alerts(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Structured alerts ``Alert{id=<co>}`` for every reading below 120."""
    preset = directory_alerts_preset()
    alerts = match(directory_readings(lines, registry), preset.pattern)
    alert_id = F.col("co").cast("bigint")
    return alerts.select("feed_station", "source", "modified_at", "line_no",
                         alert_id.alias("id"), structured_alert_text(alert_id).alias("alert"))


def sentinel_readings(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Canonical readings of the watched station feeds, placeholders kept."""
    return directory_readings(lines, registry).select(
        "feed_station", "source", "modified_at", "line_no", "station", "co", "t")


def sentinel_false_alerts(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Per feed station: lines, structured alerts, and alerts raised by
    placeholder readings of bad lines."""
    preset = directory_alerts_preset()
    readings = directory_readings(lines, registry)
    hit = preset.pattern.condition
    return readings.groupBy("feed_station").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(hit, 1)).alias("alerts"),
        F.count(F.when(hit & F.col("sentinel"), 1)).alias("sentinel_alerts"),
    )


def short_lines(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Lines of the watched station feeds with fewer than two fields."""
    parsed = _station_parsed(lines, registry, directory_alerts_preset(), latest_only=False,
                             station_col="feed_station")
    return parsed.where(F.col("error") == SHORT_LINE).select(
        "feed_station", "source", "modified_at", "line_no", "line")


def interval_station_summary(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Per station, in one pass over every file version: the bounded job's
    lines, drops and alerts over the latest versions, and the watched job's
    alerts and placeholder alerts over every version."""
    old = version_chain(lines).where("newer is not null").select("source", "modified_at", F.lit(True).alias("_old"))
    tagged = station_lines(lines, registry, latest_only=False).join(sized_broadcast(stored(old)), ["source", "modified_at"], "left")
    tagged = tagged.withColumn("_is_latest", F.col("_old").isNull())
    bounded = parse_readings(tagged, batch_pollution_preset().layout).select(
        "station", "source", "modified_at", "line_no", "line", "_is_latest",
        F.col("co").alias("_co_bounded"), F.col("error").alias("_err_bounded"))
    both = parse_readings(bounded, T_CO_INT)
    watched = F.when(F.col("error").isNull(), F.col("co")).otherwise(F.lit(0))
    short = F.col("_err_bounded") == SHORT_LINE
    summary = stored(both.groupBy("station").agg(
        F.count(F.when(F.col("_is_latest"), 1)).alias("lines"),
        F.count(F.when(F.col("_is_latest") & (F.col("_err_bounded") == "bad_number"), 1)).alias("dropped"),
        F.count(F.when(F.col("_is_latest") & (F.col("_co_bounded") < 100), 1)).alias("alerts_100"),
        F.count(F.when(watched < 120, 1)).alias("alerts_120"),
        F.count(F.when((watched < 120) & F.col("error").isNotNull(), 1)).alias("sentinel_alerts"),
        F.count(F.when(short, 1)).alias("_short"),
    ))
    # A short line anywhere fails the jobs, and the report then has no rows.
    fails = not summary.where("_short > 0").isEmpty()
    return summary.where(F.lit(not fails)).drop("_short")


# -- unkeyed low-pollution job over one watched tree ------------------------


def decimal_readings(lines: DataFrame, root: str | None = None) -> DataFrame:
    """Readings of the watched tree: hidden files and folders skipped, every
    version; any failure, short lines included, gives ``(0.0, 0)``."""
    preset = global_low_pollution_preset()
    visible = lines.where(~has_hidden_segment("source", root)) if root else lines.where(
        ~F.col("source").rlike(r"/[_.][^/]*\z") & ~F.col("source").rlike(r"/[_.][^/]*/"))
    parsed = parse_readings(visible, preset.layout)
    readings = default_malformed(parsed, preset.sentinel)
    return readings.select("source", "modified_at", "line_no", "co", "t", "sentinel")


def global_low_pollution(lines: DataFrame, root: str | None = None) -> DataFrame:
    """``Low pollution alert: <co>`` for every reading below 200 (NaN never)."""
    preset = global_low_pollution_preset()
    alerts = match(decimal_readings(lines, root), preset.pattern)
    return alerts.select("source", "modified_at", "line_no", "co", low_pollution_text(F.col("co")).alias("alert"))


def global_matches(lines: DataFrame, root: str | None = None) -> DataFrame:
    """Each unkeyed match as ``{"uno": [(co, t)]}``."""
    preset = global_low_pollution_preset()
    alerts = match(decimal_readings(lines, root), preset.pattern)
    return as_match_record(alerts, preset.pattern, ["co", "t"]).select("source", "modified_at", "line_no", "match")


def alert_arrival_order(lines: DataFrame, root: str | None = None) -> DataFrame:
    """Low-pollution alerts numbered in arrival order
    (``modified_at, source, line_no``), 1-based over all alerts."""
    alerts = global_low_pollution(lines, root)
    numbered = arrival_order(alerts)
    return numbered.select("source", "modified_at", "line_no", "alert", "arrival")


# -- reading monitor (every reading rendered, rewritten files re-read) ------


def _monitored(lines: DataFrame, registry: DataFrame, layout: Layout | None) -> DataFrame:
    preset = reading_monitor_preset()
    tagged = station_lines(lines, registry, latest_only=False, station_col="feed_station")
    return parse_readings(tagged, layout or preset.layout)


def monitor_readings(lines: DataFrame, registry: DataFrame, layout: Layout | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Every line of every version, rendered; bad lines as placeholders.

    ``layout`` is ``<co>,<t>`` unless given; ``keep`` names columns of ``lines``
    to hand on."""
    parsed = _monitored(lines, registry, layout).withColumn("station", F.col("feed_station"))
    readings = default_malformed(parsed, reading_monitor_preset().sentinel)
    return readings.select("feed_station", "source", "modified_at", "line_no", *keep, "station", "co", "t",
                           reading_text(F.col("station"), F.col("co")).alias("text"))


def monitor_rejects(lines: DataFrame, registry: DataFrame, layout: Layout | None = None) -> DataFrame:
    """The monitor's error message for each line it turns into a placeholder."""
    return rejects(_monitored(lines, registry, layout)).select(
        "feed_station", "source", "modified_at", "line_no", error_report_text(F.col("feed_station"), F.col("line_no")).alias("report"))


# -- both station layouts as one canonical feed ----------------------------


def canonical_readings_union(co_lines: DataFrame, interval_lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Good readings of both station layouts, bag union, co as a double."""
    def good(layout: Layout) -> Callable[[DataFrame], DataFrame]:
        return lambda lines: drop_malformed(parse_readings(station_lines(lines, registry, latest_only=True), layout)).select(
            "station", "source", "line_no", F.col("co").cast("double").alias("co"), "t")

    return connect_feeds(co_lines, interval_lines, on_left=good(CO_T_LONG), on_right=good(T_CO_INT))


# -- a batch cycle of the changed-file watcher ------------------------------


def changed_station_lines(lines: DataFrame, registry: DataFrame, high_water_mark) -> DataFrame:
    """Every registered file version modified after ``high_water_mark``, in
    full; a rewritten file appears again."""
    tagged = station_lines(lines.where(F.col("modified_at") > F.lit(high_water_mark)), registry, latest_only=False)
    return tagged.select("station", "source", "modified_at", "line_no", "line")


def next_high_water_mark(changed: DataFrame, high_water_mark):
    """The largest ``modified_at`` read, or the old mark when nothing was."""
    row = changed.agg(F.max("modified_at").alias("m")).first()
    return row["m"] if row is not None and row["m"] is not None else high_water_mark


def rescan(lines: DataFrame, registry: DataFrame, high_water_mark) -> tuple[DataFrame, object]:
    """One cycle of the changed-file watcher: the changed lines, and the mark
    that the next cycle starts from."""
    changed = changed_station_lines(lines, registry, high_water_mark)
    return changed, next_high_water_mark(changed, high_water_mark)


def weekly_rescans(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """The lines that weekly rescans of growing files read, with each cycle's
    time and the mark it started from.

    ``lines`` has ``landed_at`` besides the line columns.  Cycles run on Mondays
    at 00:00 UTC.  A cycle sees the newest landed version of each file and reads
    it if it is newer than all that earlier cycles read, so the mark before a
    cycle is the largest modification time that landed before the last one, and
    only versions that landed since can be read.
    """
    landed = lines.groupBy("source", "modified_at").agg(F.max("landed_at").alias("landed_at"))
    week, monday = 7 * 86_400_000_000, 4 * 86_400_000_000
    number = floor_div(F.unix_micros("landed_at") - monday - 1, week) + 1
    landed = landed.select("source", "modified_at", F.timestamp_micros(number * week + monday).alias("cycle"))
    read = station_files(landed, feed_registry(registry)).select("source", "modified_at").distinct().join(landed, ["source", "modified_at"])
    newest = read.groupBy("source", "cycle").agg(F.max("modified_at").alias("modified_at"))
    # One row per week.
    weeks = newest.groupBy("cycle").agg(F.max("modified_at").alias("_largest"))
    earlier = Window.orderBy("cycle").rowsBetween(Window.unboundedPreceding, -1)
    marks = weeks.select("cycle", F.max("_largest").over(earlier).alias("mark"))
    chosen = newest.join(marks, "cycle").where(F.col("mark").isNull() | (F.col("modified_at") > F.col("mark")))
    tagged = station_lines(lines.join(chosen, ["source", "modified_at"]), registry, latest_only=False)
    return tagged.select("cycle", "mark", "station", "source", "modified_at", "line_no", "line")


def run_weekly_rescans(lines: DataFrame, registry: DataFrame) -> tuple[DataFrame, object]:
    """The lines of all :func:`weekly_rescans`, and the mark that the next cycle starts from (none if nothing was read)."""
    changed = weekly_rescans(lines, registry)
    return changed, next_high_water_mark(changed, None)
