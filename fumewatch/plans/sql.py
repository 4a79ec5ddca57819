"""DuckDB SQL stating what the station and listing queries return.

Each constant is a complete query over views named after the stored tables
(``co_lines``, ``interval_lines``, ``landed_files``, ``station_feeds``,
``events``).  Tests run them in DuckDB and compare with the Spark queries.
The SQL restates the rules independently: JVM-style split, integer tokens of
any script's digits, station resolution by directory, latest versions and
the event-time rule as a plain window.
"""

from __future__ import annotations

import re

from fumewatch.functions.numbers import ASCII_DIGITS_FOR, NON_ASCII_DIGITS


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


# Integer tokens: optional sign, then digits of any script (BMP).
_INT_RE = _q("^[+-]?[0-9" + NON_ASCII_DIGITS + "]+$")
_TRANSLATE = f"{_q(NON_ASCII_DIGITS)}, {_q(ASCII_DIGITS_FOR)}"


def _fields(line: str) -> str:
    stripped = f"regexp_replace({line}, ',+$', '')"
    return f"(CASE WHEN {line} <> '' AND {stripped} = '' THEN []::VARCHAR[] ELSE string_split({stripped}, ',') END)"


def _int(tok: str, sql_type: str) -> str:
    return f"(CASE WHEN regexp_matches({tok}, {_INT_RE}) THEN TRY_CAST(translate({tok}, {_TRANSLATE}) AS {sql_type}) END)"


def _station_files(table: str, latest: bool) -> str:
    versions = f"SELECT DISTINCT source, modified_at FROM {table}"
    if latest:
        versions = f"SELECT source, max(modified_at) AS modified_at FROM {table} GROUP BY source"
    return f"""
    reg AS (SELECT DISTINCT station, regexp_replace(feed_dir, '/$', '') AS feed_dir
            FROM station_feeds WHERE station IS NOT NULL AND feed_dir IS NOT NULL),
    ver AS ({versions}),
    files AS (SELECT reg.station, ver.source, ver.modified_at FROM ver JOIN reg
              ON regexp_extract(ver.source, '^(.*)/[^/]*$', 1) = reg.feed_dir
              WHERE NOT regexp_matches(regexp_extract(ver.source, '[^/]*$', 0), '^[_.]')),
    tagged AS (SELECT files.station, l.* FROM {table} l JOIN files USING (source, modified_at))"""


def _co_t_long(line: str) -> str:
    """Parse columns for '<co>,<t>' with t read first, both 64-bit."""
    f = _fields(line)
    t, co = _int(f"{f}[2]", "BIGINT"), _int(f"{f}[1]", "BIGINT")
    err = (f"CASE WHEN {f}[2] IS NULL THEN 'short_line' WHEN {t} IS NULL THEN 'bad_number' "
           f"WHEN {f}[1] IS NULL THEN 'short_line' WHEN {co} IS NULL THEN 'bad_number' END")
    return f"{err} AS error, {co}::DOUBLE AS co_raw, {t} AS t_raw"


def _parse_view(name: str, source_sql: str, line_expr: str) -> str:
    return f"{name} AS (SELECT *, {_co_t_long(line_expr)} FROM {source_sql})"


PARSE_CO_TIME_LONG = f"""
WITH p AS (SELECT source, modified_at, line_no, {_co_t_long('line')} FROM co_lines)
SELECT source, modified_at, line_no,
       CASE WHEN error IS NULL THEN co_raw END AS co,
       CASE WHEN error IS NULL THEN t_raw END AS t, error
FROM p"""

PARSE_CO_TIME_CLEANED = f"""
WITH c AS (SELECT source, modified_at, line_no, replace(line, '//s', '') AS line FROM co_lines),
p AS (SELECT source, modified_at, line_no, {_co_t_long('line')} FROM c)
SELECT source, modified_at, line_no,
       CASE WHEN error IS NULL THEN co_raw END AS co,
       CASE WHEN error IS NULL THEN t_raw END AS t, error
FROM p"""


def _second_field_int(line: str) -> str:
    f = _fields(line)
    co = _int(f"{f}[2]", "INTEGER")
    return f"CASE WHEN {f}[2] IS NULL THEN 'short_line' WHEN {co} IS NULL THEN 'bad_number' END AS error, {co} AS co_raw"


PARSE_SECOND_FIELD_INT = f"""
WITH p AS (SELECT source, modified_at, line_no, {_second_field_int('line')} FROM interval_lines)
SELECT source, modified_at, line_no, CASE WHEN error IS NULL THEN co_raw END AS co, error FROM p"""


def _t_co_int(line: str) -> str:
    f = _fields(line)
    co, t = _int(f"{f}[2]", "INTEGER"), _int(f"{f}[1]", "BIGINT")
    err = (f"CASE WHEN {f}[2] IS NULL THEN 'short_line' WHEN {co} IS NULL THEN 'bad_number' "
           f"WHEN {f}[1] IS NULL THEN 'short_line' WHEN {t} IS NULL THEN 'bad_number' END")
    return f"{err} AS error, {co} AS co_raw, {t} AS t_raw"


PARSE_TIME_CO_INT = f"""
WITH p AS (SELECT source, modified_at, line_no, {_t_co_int('line')} FROM interval_lines)
SELECT source, modified_at, line_no, CASE WHEN error IS NULL THEN co_raw END AS co,
       CASE WHEN error IS NULL THEN t_raw END AS t, error FROM p"""


def _co_t_int(line: str) -> str:
    f = _fields(line)
    co, t = _int(f"{f}[1]", "INTEGER"), _int(f"{f}[2]", "BIGINT")
    err = (f"CASE WHEN {f}[1] IS NULL THEN 'short_line' WHEN {co} IS NULL THEN 'bad_number' "
           f"WHEN {f}[2] IS NULL THEN 'short_line' WHEN {t} IS NULL THEN 'bad_number' END")
    return f"{err} AS error, {co} AS co_raw, {t} AS t_raw"


PARSE_CO_TIME_INT = f"""
WITH p AS (SELECT source, modified_at, line_no, {_co_t_int('line')} FROM co_lines)
SELECT source, modified_at, line_no, CASE WHEN error IS NULL THEN co_raw END AS co,
       CASE WHEN error IS NULL THEN t_raw END AS t, error FROM p"""

CLEAN_LINES = "SELECT source, modified_at, line_no, replace(line, '//s', '') AS cleaned FROM co_lines"

STATION_LINES = f"""
WITH {_station_files('co_lines', True)}
SELECT station, source, line_no, line FROM tagged"""

RESCAN_CHANGED_FILES = f"""
WITH {_station_files('co_lines', False)}
SELECT station, source, modified_at, line_no, line FROM tagged
WHERE modified_at > TIMESTAMPTZ '2026-02-15 00:00:00+00'"""

_EVENT_TIME = f"""
WITH {_station_files('co_lines', True)},
{_parse_view('p', "(SELECT station, source, modified_at, line_no, replace(line, '//s', '') AS line FROM tagged)", 'line')},
good AS (SELECT station, source, modified_at, line_no, co_raw AS co, t_raw AS t FROM p WHERE error IS NULL),
gated AS (SELECT *, max(t) OVER (PARTITION BY station ORDER BY modified_at, source, line_no
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_t FROM good)"""

GOOD_READINGS = _EVENT_TIME + "\nSELECT station, source, line_no, co, t FROM good"

LOW_CO_ALL_ARRIVALS = _EVENT_TIME + """
SELECT station, source, line_no, co, t, 'Low CO Alert: ' || printf('%f', co) || ', Station Name: ' || station AS alert
FROM good WHERE co < 55"""

LOW_CO_EVENT_TIME = _EVENT_TIME + """
SELECT station, source, line_no, co, t, 'Low CO Alert: ' || printf('%f', co) || ', Station Name: ' || station AS alert
FROM gated WHERE co < 55 AND NOT coalesce(t < prior_max_t, false)"""

LATE_READINGS = _EVENT_TIME + """
SELECT station, source, line_no, co, t, prior_max_t FROM gated WHERE t < prior_max_t"""

MALFORMED_REPORT = _EVENT_TIME + """
SELECT station, source, line_no, error, station || ' - Error with line number: ' || CAST(line_no AS VARCHAR) AS report
FROM p WHERE error IS NOT NULL"""

STATION_FEED_HEALTH = _EVENT_TIME + """,
counts AS (SELECT station, count(*) AS lines, count(*) FILTER (WHERE error IS NULL) AS good FROM p GROUP BY station),
lates AS (SELECT station, count(*) FILTER (WHERE t < prior_max_t) AS late,
                 count(*) FILTER (WHERE co < 55 AND NOT coalesce(t < prior_max_t, false)) AS alerts
          FROM gated GROUP BY station)
SELECT c.station, c.lines, c.good, c.lines - c.good AS malformed,
       coalesce(l.late, 0) AS late, coalesce(l.alerts, 0) AS alerts
FROM counts c LEFT JOIN lates l USING (station)"""

STATION_LINE_COUNTS = _EVENT_TIME + """,
counts AS (SELECT station, count(*) AS lines, count(*) FILTER (WHERE error IS NULL) AS good,
                  count(*) FILTER (WHERE error = 'short_line') AS short_line,
                  count(*) FILTER (WHERE error = 'bad_number') AS bad_number FROM p GROUP BY station),
stations AS (SELECT DISTINCT station FROM station_feeds
             WHERE station IS NOT NULL AND feed_dir IS NOT NULL AND starts_with(feed_dir, '/landing/co-t/'))
SELECT s.station, coalesce(lines, 0) AS lines, coalesce(good, 0) AS good,
       coalesce(short_line, 0) AS short_line, coalesce(bad_number, 0) AS bad_number
FROM stations s LEFT JOIN counts USING (station)"""

FEED_WATERMARKS = _EVENT_TIME + """,
w AS (SELECT station, max(t) AS max_t, max(t) - 1 AS watermark FROM good GROUP BY station)
SELECT station, max_t, watermark, min(watermark) OVER () AS merged_watermark FROM w"""

_INTERVAL_LATEST = f"""
WITH {_station_files('interval_lines', True)},
p AS (SELECT station, source, line_no, line, {_second_field_int('line')} FROM tagged)"""

BATCH_POLLUTION_ALERTS = _INTERVAL_LATEST + """
SELECT station, source, line_no, co_raw AS co, 'Pollution Alert: ' || station || ', carbon: ' || CAST(co_raw AS VARCHAR) AS alert
FROM p WHERE error IS NULL AND co_raw < 100"""

INTERVAL_REJECTS = _INTERVAL_LATEST + """
SELECT station, source, line_no, line FROM p WHERE error = 'bad_number'"""

_INTERVAL_ALL = f"""
WITH {_station_files('interval_lines', False)},
p AS (SELECT station AS feed_station, source, modified_at, line_no, line, {_t_co_int('line')} FROM tagged),
r AS (SELECT feed_station, source, modified_at, line_no, line, error,
             CASE WHEN error IS NULL THEN feed_station ELSE '' END AS station,
             CASE WHEN error IS NULL THEN co_raw ELSE 0 END AS co,
             CASE WHEN error IS NULL THEN t_raw ELSE 0 END AS t FROM p)"""

SENTINEL_READINGS = _INTERVAL_ALL + """
SELECT feed_station, source, modified_at, line_no, station, co, t FROM r"""

DIRECTORY_ALERTS = _INTERVAL_ALL + """
SELECT feed_station, source, modified_at, line_no, co::BIGINT AS id, 'Alert{id=' || CAST(co AS VARCHAR) || '}' AS alert
FROM r WHERE co < 120"""

SENTINEL_FALSE_ALERTS = _INTERVAL_ALL + """
SELECT feed_station, count(*) AS lines, count(*) FILTER (WHERE co < 120) AS alerts,
       count(*) FILTER (WHERE co < 120 AND error IS NOT NULL) AS sentinel_alerts
FROM r GROUP BY feed_station"""

SHORT_LINE_CHECK = _INTERVAL_ALL + """
SELECT feed_station, source, modified_at, line_no, line FROM r WHERE error = 'short_line'"""

WATCH_DIRECTORY = f"""
WITH {_station_files('interval_lines', False)}
SELECT station, source, modified_at, line_no, line FROM tagged"""

VISIBLE_FEED_FILES = """
WITH reg AS (SELECT DISTINCT station, regexp_replace(feed_dir, '/$', '') AS feed_dir
             FROM station_feeds WHERE station IS NOT NULL AND feed_dir IS NOT NULL)
SELECT reg.station, l.source, l.modified_at, l.landed_at, l.n_bytes
FROM landed_files l JOIN reg ON regexp_extract(l.source, '^(.*)/[^/]*$', 1) = reg.feed_dir
WHERE NOT regexp_matches(regexp_extract(l.source, '[^/]*$', 0), '^[_.]')"""

RECURSIVE_VISIBLE_FILES = """
SELECT source, modified_at, landed_at, n_bytes FROM landed_files
WHERE starts_with(source, '/landing/t-co-dec/')
  AND NOT regexp_matches(substr(source, length('/landing/t-co-dec/')), '/[_.]')"""

_FEED_DIR = """CASE WHEN regexp_matches(source, '^/landing/(co-t|t-co)/[^/]+/')
                THEN regexp_extract(source, '^(/landing/(co-t|t-co)/[^/]+)/', 1) END"""

SKIPPED_FILES = f"""
WITH l AS (SELECT source, modified_at, {_FEED_DIR} AS feed_dir FROM landed_files)
SELECT source, modified_at,
       CASE WHEN regexp_matches(regexp_extract(source, '[^/]*$', 0), '^[_.]') THEN 'hidden' ELSE 'nested' END AS reason
FROM l WHERE feed_dir IS NOT NULL
  AND (regexp_matches(regexp_extract(source, '[^/]*$', 0), '^[_.]')
       OR regexp_extract(source, '^(.*)/[^/]*$', 1) <> feed_dir)"""

UNREGISTERED_FEEDS = f"""
WITH l AS (SELECT source, {_FEED_DIR} AS feed_dir FROM landed_files),
reg AS (SELECT DISTINCT regexp_replace(feed_dir, '/$', '') AS feed_dir FROM station_feeds
        WHERE station IS NOT NULL AND feed_dir IS NOT NULL)
SELECT feed_dir, count(*) AS n_versions FROM l
WHERE feed_dir IS NOT NULL AND regexp_extract(source, '^(.*)/[^/]*$', 1) = feed_dir
  AND NOT regexp_matches(regexp_extract(source, '[^/]*$', 0), '^[_.]')
  AND feed_dir NOT IN (SELECT feed_dir FROM reg)
GROUP BY feed_dir"""

EVENTS_AS_READINGS = """
SELECT event_id, CAST(user_id AS VARCHAR) AS station, value AS co,
       CAST(floor(epoch_us(ts) / 1000) AS BIGINT) AS t FROM events"""



def _good(name: str, table: str, parse) -> str:
    """Good readings of the latest file versions, as ``name``."""
    files = _station_files(table, True)
    for part in ("reg", "ver", "files", "tagged"):
        files = re.sub(rf"\b{part}\b", f"{name}_{part}", files)
    return f"""{files},
    {name} AS (SELECT station, source, modified_at, line_no, co_raw AS co, t_raw AS t
               FROM (SELECT *, {parse('line')} FROM {name}_tagged) WHERE error IS NULL)"""


_BY_TIME = "PARTITION BY station ORDER BY t, modified_at, source, line_no"

HIGH_CO_EPISODES = f"""
WITH {_good('good', 'co_lines', _co_t_int)},
n AS (SELECT *, row_number() OVER ({_BY_TIME}) AS place FROM good),
h AS (SELECT *, place - row_number() OVER ({_BY_TIME}) AS run FROM n WHERE co > 50)
SELECT station, arg_min(source, place) AS source, arg_min(line_no, place) AS line_no, min(t) AS start_t,
       max(t) AS end_t, count(*) AS readings, max(co) AS peak_co FROM h GROUP BY station, run"""

THROTTLED_ALERTS = f"""
WITH RECURSIVE {_good('good', 'co_lines', _co_t_int)},
h AS (SELECT *, row_number() OVER ({_BY_TIME}) AS place, t::HUGEINT + 3600000 AS free_t FROM good WHERE co > 50),
f AS (SELECT station, t::HUGEINT AS t, min(place) AS place FROM h GROUP BY station, t),
n AS (SELECT h.station, h.place, f.place AS next FROM h ASOF LEFT JOIN f ON h.station = f.station AND h.free_t <= f.t),
s AS (SELECT station, place, next FROM n WHERE place = 1
      UNION ALL SELECT n.station, n.place, n.next FROM s JOIN n ON n.station = s.station AND n.place = s.next),
c AS (SELECT station, max(place) AS places FROM h GROUP BY station)
SELECT station, source, line_no, t, 'Station alert - CO: ' || CAST(co AS VARCHAR) || ', Name: ' || station AS alert,
       coalesce(next, places + 1) - place - 1 AS held_back FROM s JOIN h USING (station, place) JOIN c USING (station)"""

READING_HISTORY = f"""
WITH {_good('a', 'co_lines', _co_t_int)},
{_good('b', 'interval_lines', _t_co_int)},
{_good('c', 'live_lines', _t_co_int)}
SELECT station, t, arg_max(co, (modified_at, source, line_no)) AS co, count(*) AS copies
FROM (FROM a UNION ALL FROM b UNION ALL FROM c) GROUP BY station, t"""

DAILY_PEAK_8H_MEAN = f"""
WITH {_good('good', 'interval_lines', _t_co_int)},
h AS (SELECT station, CAST(floor(t::HUGEINT / 3600000) AS BIGINT) AS hour, avg(co) AS mean FROM good GROUP BY ALL),
e AS (SELECT DISTINCT station, hour + b AS hour FROM h, range(8) r(b)),
m AS (SELECT e.station, e.hour, avg(h.mean) AS mean FROM e JOIN h ON h.station = e.station AND h.hour BETWEEN e.hour - 7 AND e.hour
      GROUP BY ALL HAVING count(*) >= 6)
SELECT station, CAST(floor(hour / 24) AS BIGINT) AS day, max(mean) AS peak_mean FROM m GROUP BY ALL"""

RAPID_RISES = f"""
WITH {_good('good', 'interval_lines', _t_co_int)},
m AS (SELECT * FROM good WHERE co < 55 OR co > 120),
p AS (SELECT *, lag(t) OVER w AS low_t, lag(co) OVER w AS low_co FROM m WINDOW w AS ({_BY_TIME}))
SELECT station, source, line_no, t, co, low_t, low_co FROM p
WHERE co > 120 AND low_co < 55 AND t::HUGEINT - low_t <= 3600000"""

LOCAL_EXCESS = f"""
WITH {_good('good', 'co_lines', _co_t_int)},
{_good('level', 'interval_lines', _t_co_int)},
b AS (SELECT t, arg_max(co, (modified_at, source, line_no)) AS co FROM level WHERE station = 'OST-000003' GROUP BY t)
SELECT g.station, g.source, g.line_no, g.t, g.co, b.t AS background_t, b.co AS background_co,
       g.co::BIGINT - b.co AS excess FROM good g ASOF LEFT JOIN b ON g.t >= b.t"""

UNUSUAL_READINGS = f"""
WITH {_good('stored', 'interval_lines', _t_co_int)},
{_good('live', 'live_lines', _t_co_int)},
r AS (SELECT *, CAST(floor(t::HUGEINT / 86400000) AS BIGINT) AS day FROM (FROM stored UNION ALL FROM live)),
c AS (SELECT station, day, co, count(*) AS n FROM r GROUP BY ALL),
l AS (SELECT d.station, d.day, quantile_disc(r.co, 0.99) AS day_limit
      FROM (SELECT DISTINCT station, day FROM r) d JOIN r ON r.station = d.station AND r.day BETWEEN d.day - 7 AND d.day - 1 GROUP BY ALL)
SELECT station, source, line_no, t, co, day_limit FROM r JOIN l USING (station, day) WHERE co > day_limit"""

STATION_OUTAGES = f"""
WITH {_good('a', 'co_lines', _co_t_int)},
{_good('b', 'interval_lines', _t_co_int)},
{_good('c', 'live_lines', _t_co_int)},
r AS (SELECT station, t FROM a UNION ALL SELECT station, t FROM b UNION ALL SELECT station, t FROM c),
s AS (SELECT DISTINCT station FROM station_feeds WHERE station IS NOT NULL AND feed_dir IS NOT NULL),
e AS (FROM r UNION ALL SELECT station, (SELECT min(t) FROM r) FROM s UNION ALL SELECT station, (SELECT max(t) FROM r) FROM s),
g AS (SELECT station, t AS start_t, lead(t) OVER (PARTITION BY station ORDER BY t) AS end_t FROM e)
SELECT station, start_t, end_t FROM g WHERE end_t::HUGEINT - start_t >= 86400000"""

REPEATED_UPLOADS = f"""
WITH {_station_files("(FROM co_lines UNION ALL FROM interval_lines)", True)},
f AS (SELECT station, source, modified_at, count(*) AS lines, list((line_no, line) ORDER BY line_no) AS content FROM tagged GROUP BY ALL),
o AS (SELECT station, source, lines, first_value(source) OVER (PARTITION BY station, content ORDER BY modified_at, source) AS original FROM f)
SELECT station, source, original, lines FROM o WHERE source <> original"""

ALERT_CHANGES = f"""
WITH {_station_files('live_lines', False)},
a AS (SELECT station, source, modified_at, line_no, CASE WHEN error IS NULL THEN co_raw ELSE 0 END::BIGINT AS id
      FROM (SELECT *, {_t_co_int('line')} FROM tagged)),
v AS (SELECT station, source, modified_at, lag(modified_at) OVER (PARTITION BY station, source ORDER BY modified_at) AS older FROM files),
n AS (SELECT v.station, v.source, v.modified_at, line_no, id FROM v JOIN a USING (station, source, modified_at) WHERE id < 120),
o AS (SELECT v.station, v.source, v.modified_at, line_no, id FROM v
      JOIN a ON a.station = v.station AND a.source = v.source AND a.modified_at = v.older WHERE id < 120)
SELECT station AS feed_station, source, modified_at, line_no, o.id AS old_id, n.id AS new_id
FROM n FULL JOIN o USING (station, source, modified_at, line_no) WHERE o.id IS DISTINCT FROM n.id"""

ORACLE_SQL: dict[str, str] = {
    "parse_co_time_long": PARSE_CO_TIME_LONG,
    "parse_co_time_cleaned": PARSE_CO_TIME_CLEANED,
    "parse_co_time_int": PARSE_CO_TIME_INT,
    "parse_second_field_int": PARSE_SECOND_FIELD_INT,
    "parse_time_co_int": PARSE_TIME_CO_INT,
    "clean_lines": CLEAN_LINES,
    "station_lines": STATION_LINES,
    "rescan_changed_files": RESCAN_CHANGED_FILES,
    "good_readings": GOOD_READINGS,
    "low_co_all_arrivals": LOW_CO_ALL_ARRIVALS,
    "low_co_event_time": LOW_CO_EVENT_TIME,
    "late_readings": LATE_READINGS,
    "malformed_report": MALFORMED_REPORT,
    "station_feed_health": STATION_FEED_HEALTH,
    "station_line_counts": STATION_LINE_COUNTS,
    "feed_watermarks": FEED_WATERMARKS,
    "batch_pollution_alerts": BATCH_POLLUTION_ALERTS,
    "interval_rejects": INTERVAL_REJECTS,
    "sentinel_readings": SENTINEL_READINGS,
    "directory_alerts": DIRECTORY_ALERTS,
    "directory_alerts_restart": DIRECTORY_ALERTS,
    "sentinel_false_alerts": SENTINEL_FALSE_ALERTS,
    "short_line_check": SHORT_LINE_CHECK,
    "watch_directory": WATCH_DIRECTORY,
    "visible_feed_files": VISIBLE_FEED_FILES,
    "recursive_visible_files": RECURSIVE_VISIBLE_FILES,
    "skipped_files": SKIPPED_FILES,
    "unregistered_feeds": UNREGISTERED_FEEDS,
    "events_as_readings": EVENTS_AS_READINGS,
    "high_co_episodes": HIGH_CO_EPISODES,
    "throttled_alerts": THROTTLED_ALERTS,
    "reading_history": READING_HISTORY,
    "alert_changes": ALERT_CHANGES,
    "daily_peak_8h_mean": DAILY_PEAK_8H_MEAN,
    "rapid_rises": RAPID_RISES,
    "local_excess": LOCAL_EXCESS,
    "unusual_readings": UNUSUAL_READINGS,
    "station_outages": STATION_OUTAGES,
    "repeated_uploads": REPEATED_UPLOADS,
}
