"""Reports over the good readings of each station, in order of time.

Readings come from the latest version of every file a station reads.  Late
readings take their place by time: the order is ``t``, then ``modified_at,
source, line_no``, which tells all readings of a station apart.  Steps that look
along this order use the two-level scans of :mod:`fumewatch.operators.ordered`,
so a station with a large part of all readings is spread over many tasks.  The
others first reduce the readings to counts per hour or day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fumewatch.operators.feeds import union_feeds
from fumewatch.operators.layouts import CO_T_INT, T_CO_INT, Layout, drop_malformed, parse_readings
from fumewatch.operators.ordered import carried_value, running_count
from fumewatch.plans.alerts import station_alert_text
from fumewatch.session import stored
from fumewatch.sources.registry import feed_registry, station_lines
from fumewatch.sources.tables import floor_div

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
TIME_ORDER = ["t", "modified_at", "source", "line_no"]


def station_readings(lines: DataFrame, registry: DataFrame, layout: Layout) -> DataFrame:
    """Good readings of every station: ``station, source, modified_at, line_no, co, t``."""
    parsed = parse_readings(station_lines(lines, registry, latest_only=True), layout)
    return drop_malformed(parsed).select("station", "source", "modified_at", "line_no", "co", "t")


def high_co_episodes(lines: DataFrame, registry: DataFrame, above: int = 50, n_ranges: int | None = None) -> DataFrame:
    """Unbroken runs of ``<co>,<t>`` readings with ``co > above``, one row per run.

    Readings between the same two low ones have seen the same number of low ones,
    which names their run.  So a run that spans several ranges comes together by
    adding up one partial row per range.
    """
    readings = station_readings(lines, registry, CO_T_INT)
    placed = running_count(readings, ["station"], TIME_ORDER, F.col("co") <= above, "_run", n_ranges)
    runs = placed.where(F.col("co") > above).groupBy("station", "_run").agg(
        F.min(F.struct(*TIME_ORDER)).alias("_first"),
        F.max("t").alias("end_t"),
        F.count(F.lit(1)).alias("readings"),
        F.max("co").alias("peak_co"),
    )
    return runs.select("station", "_first.source", "_first.line_no", F.col("_first.t").alias("start_t"),
                       "end_t", "readings", "peak_co")


def rapid_rises(lines: DataFrame, registry: DataFrame, low: int = 55, high: int = 120, within_ms: int = HOUR_MS) -> DataFrame:
    """``<t>,<co>`` readings above ``high`` that follow one below ``low`` within
    ``within_ms``, with none above ``high`` between them."""
    readings = station_readings(lines, registry, T_CO_INT)
    is_low, is_high = F.col("co") < low, F.col("co") > high
    marked = readings.withColumn("_mark", F.when(is_low | is_high, F.struct("t", "co")))
    seen = carried_value(marked, ["station"], TIME_ORDER, "_mark", "_seen")
    # Decimals, as the distance between two 64-bit times can be wider than 64 bits.
    age = F.col("t").cast("decimal(20,0)") - F.col("_seen.t").cast("decimal(20,0)")
    rises = seen.where(is_high & (F.col("_seen.co") < low) & (age <= within_ms))
    return rises.select("station", "source", "line_no", "t", "co",
                        F.col("_seen.t").alias("low_t"), F.col("_seen.co").alias("low_co"))


def throttled_alerts(lines: DataFrame, registry: DataFrame, above: int = 50, every_ms: int = HOUR_MS) -> DataFrame:
    """``<co>,<t>`` readings above ``above`` that are sent when a station may alert
    once in ``every_ms``, with the number ``held_back`` until the next one is sent.

    Which reading is sent depends on the one sent before, but time cut into slots of
    ``every_ms`` has at most one in a slot, and the first after an empty slot is always
    sent.  From there on, each reading points to the one that would be sent next;
    doubling the pointers finds all that are reached in a few joins, also for a
    station whose alerts never pause.
    """
    high = station_readings(lines, registry, CO_T_INT).where(F.col("co") > above)
    times = high.groupBy("station", "t").agg(F.min(F.struct("modified_at", "source", "line_no", "co")).alias("reading"), F.count(F.lit(1)).alias("n"))
    times = stored(times.withColumn("slot", floor_div(F.col("t"), every_ms)))
    slots = times.groupBy("station", "slot").agg(F.min("t").alias("t"))
    before = F.lag("slot").over(Window.partitionBy("station").orderBy("slot"))
    slots = stored(slots.withColumn("opens", F.coalesce(before < F.col("slot") - 1, F.lit(True))))
    sent, jumps = slots.where("opens").select("station", "t"), stored(_next_sent(times, slots, every_ms))
    while not jumps.isEmpty():
        sent = stored(sent.union(sent.join(jumps, ["station", "t"]).select("station", "to")))
        onward = jumps.select("station", F.col("t").alias("to"), F.col("to").alias("further"))
        jumps = stored(jumps.join(onward, ["station", "to"]).select("station", "t", F.col("further").alias("to")))

    # A slot's readings from the sent one on belong to it, those before to the last one sent earlier.
    sent = sent.select("station", floor_div(F.col("t"), every_ms).alias("slot"), F.col("t").alias("sent_t"))
    placed = times.join(sent, ["station", "slot"], "left").withColumn("after", F.coalesce(F.col("t") >= F.col("sent_t"), F.lit(False)))
    is_sent = F.when(F.col("t") == F.col("sent_t"), F.struct("t", "reading"))
    parts = placed.groupBy("station", "slot", "after").agg(F.sum("n").alias("n"), F.max(is_sent).alias("sent"))
    latest = F.last("sent", ignorenulls=True).over(Window.partitionBy("station").orderBy("slot", "after"))
    alerts = parts.withColumn("sent", latest).groupBy("station", "sent").agg((F.sum("n") - 1).alias("held_back"))
    return alerts.select("station", "sent.reading.source", "sent.reading.line_no", "sent.t",
                         station_alert_text(F.col("sent.reading.co"), F.col("station")).alias("alert"), "held_back")


def _next_sent(times: DataFrame, slots: DataFrame, every_ms: int) -> DataFrame:
    """For each time the next one at least ``every_ms`` later, as ``to``, unless an empty slot lies between."""
    place = F.pmod("t", F.lit(every_ms)).alias("place")
    none = F.lit(None).cast("bigint")
    found = times.select("station", "slot", place, none.alias("t"), F.col("t").alias("to"))
    asking = times.select("station", (F.col("slot") + 1).alias("slot"), place, "t", none.alias("to"))
    # Downwards, so that what was seen last is the next later time; equal times come before who asks.
    downwards = Window.partitionBy("station", "slot").orderBy(F.desc("place"), F.col("t").isNotNull())
    in_slot = found.union(asking).withColumn("to", F.last("to", ignorenulls=True).over(downwards.rowsBetween(Window.unboundedPreceding, 0)))
    following = slots.where("not opens").select("station", (F.col("slot") - 1).alias("slot"), F.col("t").alias("first_t"))
    asked = in_slot.where("t is not null").join(following, ["station", "slot"], "left")
    return asked.select("station", "t", F.coalesce("to", "first_t").alias("to")).where("to is not null")


def local_excess(co_lines: DataFrame, interval_lines: DataFrame, registry: DataFrame, background: str) -> DataFrame:
    """Every ``<co>,<t>`` reading beside the latest ``<t>,<co>`` reading of the
    ``background`` station that is not newer; nulls when there is none.

    Both feeds are put in one order of time, background readings first where
    times are equal, and the last background reading is carried along.
    """
    level = station_readings(interval_lines, registry.where(F.col("station") == background), T_CO_INT)
    level = level.withColumn("_level", F.struct("t", "co")).withColumn("_later", F.lit(0))
    readings = station_readings(co_lines, registry, CO_T_INT)
    readings = readings.withColumn("_level", F.lit(None).cast(level.schema["_level"].dataType)).withColumn("_later", F.lit(1))
    order = ["t", "_later", "modified_at", "source", "line_no", "station"]
    seen = carried_value(union_feeds(readings, level), [], order, "_level", "_seen").where("_later = 1")
    return seen.select("station", "source", "line_no", "t", "co", F.col("_seen.t").alias("background_t"),
                       F.col("_seen.co").alias("background_co"),
                       (F.col("co").cast("bigint") - F.col("_seen.co")).alias("excess"))


def daily_peak_8h_mean(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Each station's highest 8-hour mean of a day, from ``<t>,<co>`` readings.

    The 8-hour mean of an hour is the mean of the hourly means of that hour and
    the seven before it, of which six must exist; the hour itself need not.
    """
    readings = station_readings(lines, registry, T_CO_INT)
    hours = readings.groupBy("station", floor_div(F.col("t"), HOUR_MS).alias("hour")).agg(F.avg("co").alias("mean"))
    # With six of eight hours present, the last present one is at most two hours back.
    ends = hours.select("station", F.explode(F.array(*(F.col("hour") + i for i in range(3)))).alias("hour")).distinct()
    eight = Window.partitionBy("station").orderBy("hour").rangeBetween(-7, 0)
    means = ends.join(hours, ["station", "hour"], "left").select(
        "station", "hour", F.count("mean").over(eight).alias("_hours"), F.avg("mean").over(eight).alias("_mean"))
    day = floor_div(F.col("hour"), 24).alias("day")
    return means.where("_hours >= 6").groupBy("station", day).agg(F.max("_mean").alias("peak_mean"))


def unusual_readings(interval_lines: DataFrame, live_lines: DataFrame, registry: DataFrame,
                     percent: int = 99, days: int = 7) -> DataFrame:
    """``<t>,<co>`` readings above their station's own limit of the day: the
    smallest co that ``percent`` of its readings of the ``days`` before do not exceed.

    Counts per station, day and co value stand for the readings, so the limits
    are exact and cost little, however many readings a station has.
    """
    readings = union_feeds(*(station_readings(lines, registry, T_CO_INT) for lines in (interval_lines, live_lines)))
    readings = readings.withColumn("day", floor_div(F.col("t"), DAY_MS))
    counts = readings.groupBy("station", "day", "co").agg(F.count(F.lit(1)).alias("n"))
    following = F.explode(F.array(*(F.col("day") + i for i in range(1, days + 1)))).alias("day")
    before = counts.select("station", following, "co", "n").groupBy("station", "day", "co").agg(F.sum("n").alias("n"))
    upward = Window.partitionBy("station", "day").orderBy("co")
    whole = Window.partitionBy("station", "day")
    reached = before.withColumn("_upto", F.sum("n").over(upward)).withColumn("_all", F.sum("n").over(whole))
    limits = reached.where(F.col("_upto") * 100 >= F.col("_all") * percent).groupBy("station", "day").agg(F.min("co").alias("day_limit"))
    over = readings.join(limits, ["station", "day"]).where("co > day_limit")
    return over.select("station", "source", "line_no", "t", "co", "day_limit")


def station_outages(co_lines: DataFrame, interval_lines: DataFrame, live_lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Silences of a day or more of every registered station, between the first
    and the last reading of all stations.

    Two readings a day apart lie in different days, so only the first and the
    last reading of each day can bound such a silence.
    """
    tables = ((co_lines, CO_T_INT), (interval_lines, T_CO_INT), (live_lines, T_CO_INT))
    readings = union_feeds(*(station_readings(lines, registry, layout).select("station", "t") for lines, layout in tables))
    days = stored(readings.groupBy("station", floor_div(F.col("t"), DAY_MS).alias("day")).agg(
        F.min("t").alias("first_t"), F.max("t").alias("last_t")).drop("day"))
    period = days.agg(F.min("first_t"), F.max("last_t")).first()
    stations = feed_registry(registry).select("station").distinct()
    bounds = stations.select("station", F.explode(F.array(*(F.lit(t).cast("bigint") for t in period))).alias("first_t"))
    edges = union_feeds(days, bounds.withColumn("last_t", F.col("first_t")))
    onward = Window.partitionBy("station").orderBy("first_t", "last_t")
    silences = edges.select("station", F.col("last_t").alias("start_t"), F.lead("first_t").over(onward).alias("end_t"))
    length = F.col("end_t").cast("decimal(20,0)") - F.col("start_t").cast("decimal(20,0)")
    return silences.where(length >= DAY_MS)

