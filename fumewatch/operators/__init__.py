"""DataFrame operators: parsing policies, patterns, feeds, ordered scans and
event time.  Each is a ``DataFrame -> DataFrame`` function usable on batch
and streaming frames alike (ordered scans are batch-only)."""

from fumewatch.operators.event_time import feed_watermarks, gate_station_files
from fumewatch.operators.feeds import arrival_order, connect_feeds, line_counts, union_feeds
from fumewatch.operators.layouts import (
    CO_T_INT,
    CO_T_LONG,
    LAYOUTS,
    SECOND_FIELD_INT,
    T_CO_DECIMAL,
    T_CO_INT,
    FieldSpec,
    Layout,
    clean_lines,
    clean_pattern,
    default_malformed,
    drop_malformed,
    fail_on_short_line,
    parse_readings,
    rejects,
)
from fumewatch.operators.ordered import carried_value, exclusive_running_max, running_count, sequence_number
from fumewatch.operators.patterns import (
    Pattern,
    above,
    as_match_record,
    below,
    match,
    process_matches,
    select_matches,
    valid_station,
)

__all__ = [
    "CO_T_INT",
    "CO_T_LONG",
    "LAYOUTS",
    "SECOND_FIELD_INT",
    "T_CO_DECIMAL",
    "T_CO_INT",
    "FieldSpec",
    "Layout",
    "Pattern",
    "above",
    "arrival_order",
    "as_match_record",
    "below",
    "carried_value",
    "clean_lines",
    "clean_pattern",
    "connect_feeds",
    "default_malformed",
    "drop_malformed",
    "exclusive_running_max",
    "fail_on_short_line",
    "feed_watermarks",
    "gate_station_files",
    "line_counts",
    "match",
    "parse_readings",
    "process_matches",
    "rejects",
    "running_count",
    "select_matches",
    "sequence_number",
    "union_feeds",
    "valid_station",
]
